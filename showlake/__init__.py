"""A medallion lakehouse for a TV catalogue, built from Spark DataFrame jobs."""

__version__ = "0.1.0"

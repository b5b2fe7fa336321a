"""Readers for the source tables, each a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros

from showlake.functions.dates import utc_month
from showlake.sources.schemas import ENTITIES, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw table of each entity."""
    return {entity: read_table(spark, data_dir, f"raw_{entity}") for entity in ENTITIES}


def split_by_ingest_month(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the first day (in days since the Unix epoch) and the rows of each UTC ingest month, oldest first."""
    ingest_micros = unix_micros("ingest_time")
    month_bounds = df.groupBy(unix_date(utc_month("ingest_time"))).agg(
        F.min(ingest_micros), F.max(ingest_micros)
    )
    for first_day, *bounds in sorted(month_bounds.collect()):
        # A range predicate directly on the column is pushed down, so the scan skips other months' files.
        yield first_day, df.filter(
            col("ingest_time").between(
                *(timestamp_micros(lit(bound)) for bound in bounds)
            )
        )


def split_by_ingest_time(
    df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows ingested before ``cutoff`` and rows ingested at or after it."""
    is_before_cutoff = col("ingest_time") < lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)

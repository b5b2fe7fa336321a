"""The bronze, silver and gold schemas that the jobs write to."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from showlake.scratch import register_cleanup, new_scratch_path
from showlake.tables.catalog import MissingTable, Schema, Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """The medallion layers: bronze holds raw records, silver the cleaned tables, and gold the aggregates."""

    bronze: Schema
    silver: Schema
    gold: Schema

    @property
    def spark(self) -> SparkSession:
        return self.bronze.spark

    @classmethod
    def named(
        cls, spark: SparkSession, prefix: str | None, root: str | None = None
    ) -> Lakehouse:
        """Return a lakehouse with schemas ``<prefix>_bronze``, ``<prefix>_silver`` and ``<prefix>_gold`` in ``root``.

        The names are used only by Spark SQL, and to locate a lakehouse stored in the warehouse rather than under a
        root. If no prefix is given, a unique one is generated.
        """
        prefix = prefix or f"lake_{uuid.uuid4().hex}"
        return cls(
            *(
                Schema(spark, f"{prefix}_{layer}", root and f"{root}/{layer}")
                for layer in LAYERS
            )
        )

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None, prefix: str | None = None
    ) -> Lakehouse:
        """Open a lakehouse written by an earlier application and register all its tables in the catalog.

        No data is read or written. Raises ``MissingTable`` if no tables are found.
        """
        house = cls.named(spark, prefix, root)
        tables = house.tables()
        if not tables:
            raise MissingTable(
                f"No table is stored in {house.bronze.folder()} or the schemas beside it"
            )
        for table in tables:
            table.register()
        return house

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return an empty, temporary lakehouse in the shared scratch directory, for a job with no output target."""
        house = cls.named(spark, None, new_scratch_path(spark, "tables"))
        for layer in LAYERS:
            register_cleanup(
                partial(
                    spark.sql,
                    f"DROP SCHEMA IF EXISTS {getattr(house, layer).name} CASCADE",
                )
            )
        return house

    def tables(self) -> list[Table]:
        """List the tables stored in all three schemas."""
        return [table for layer in LAYERS for table in getattr(self, layer).tables()]

"""Schema evolution jobs for the cast tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from showlake.operators.schema_rules import SchemaViolation, leaf_types
from showlake.plans.bronze import bronze_table
from showlake.plans.cleaning import CAST_FIELDS, with_person_uid
from showlake.plans.gold import CAST_MEMBERS, top_cast_members
from showlake.plans.silver import store_entity
from showlake.sources.delivered import read_table, read_tables
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

CAST_MEMBERS_WITH_UID = replace(
    CAST_MEMBERS,
    columns={
        "person_id": "bigint",
        "person_name": "string",
        "person_uid": "string",
        "show_count": "bigint",
        "cast_rank": "int",
    },
)


def overwrite_with_schema_evolution(table: Table, df: DataFrame) -> Table:
    """Overwrite a table with strict schema enforcement. On a violation, log it and retry with schema merging."""
    try:
        return table.overwrite(df, "strict")
    except SchemaViolation as violation:
        log.info("Merging schemas, because the strict write was refused. %s", violation)
        return table.overwrite(df, "merge")


def describe_fields(
    table: Table, existing_schema: StructType, incoming_schema: StructType
) -> DataFrame:
    """Report the type, source schema, and total and non-null row counts for each leaf field of a table."""
    df = table.read()
    existing_types = leaf_types(existing_schema)
    incoming_types = leaf_types(incoming_schema)

    def get_origin(path: str) -> str:
        return (
            "incoming"
            if path not in existing_types
            else "both" if path in incoming_types else "stored"
        )

    field_stats = [
        struct(
            lit(path).alias("field_path"),
            lit(data_type).alias("data_type"),
            lit(get_origin(path)).alias("origin"),
            count("*").alias("row_count"),
            count(path).alias("filled_count"),
        )
        for path, data_type in leaf_types(df.schema).items()
    ]
    return df.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def cast_schema_evolution(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write the silver cast table, add the surrogate key ``person_uid`` to it, and return the result."""
    table = store_entity(
        read_table(spark, data_dir, "raw_cast"),
        house or Lakehouse.scratch(spark),
        "cast",
    )
    return overwrite_with_schema_evolution(table, with_person_uid(table.read())).read()


def top_cast_members_uid(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write the cast ranking, overwrite it with ``person_uid`` added, and return the result.

    The key is derived from the ID and name, so the grouping is unchanged and no re-aggregation is needed.
    """
    house = house or Lakehouse.scratch(spark)
    return CAST_MEMBERS_WITH_UID.store(
        with_person_uid(top_cast_members(spark, data_dir, house)), house
    ).read()


def cast_append_merged_schema(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write the first cast batch, append the second with schema merging, and return the flattened table."""
    cast_v1_df, cast_v2_df = read_tables(spark, data_dir, "raw_cast", "raw_cast_v2")
    table = (
        bronze_table(house or Lakehouse.scratch(spark), "cast")
        .overwrite(cast_v1_df)
        .append(cast_v2_df, "merge")
    )
    flattened_df = table.read().withColumns(
        {name: col(path) for name, path in CAST_FIELDS.items()}
    )
    return flattened_df.select(
        "show_id",
        "person_id",
        "person_name",
        "birthday",
        "person.deathday",
        "country",
        "character_name",
        "self",
        "voice",
        "billing_order",
        "ingest_time",
    )


def cast_overwrite_schema_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merge and replace modes by overwriting scratch tables with a cast batch whose schema has changed."""
    existing_df, incoming_df = read_tables(spark, data_dir, "raw_cast", "raw_cast_v2")
    scratch_bronze = Lakehouse.scratch(spark).bronze

    def evaluate_mode(mode: str) -> DataFrame:
        table = (
            scratch_bronze.table(f"cast_{mode}")
            .overwrite(existing_df)
            .overwrite(incoming_df, mode)
        )
        return describe_fields(table, existing_df.schema, incoming_df.schema).select(
            lit(mode).alias("mode"), "*"
        )

    return evaluate_mode("merge").unionByName(evaluate_mode("replace"))

"""Bronze stage: parse landed JSON into typed, nested tables with row-level lineage metadata."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from showlake.operators.schema_rules import flatten_columns
from showlake.scratch import materialize
from showlake.session import run_concurrently
from showlake.sources.delivered import read_table
from showlake.sources.landing import (
    filter_files_by_entity,
    parse_typed_records,
    with_file_keys,
)
from showlake.sources.schemas import (
    ENTITIES,
    PER_SHOW_ENTITIES,
    RECORD_SCHEMAS,
    TABLE_SCHEMAS,
)
from showlake.tables.catalog import BatchId, Table
from showlake.tables.lakehouse import Lakehouse


def bronze_table(house: Lakehouse, entity: str) -> Table:
    """Return the bronze table that holds an entity's raw records."""
    return house.bronze.table(f"bronze_{entity}")


def parse_entity(
    files_df: DataFrame,
    entity: str,
    ingest_time: datetime | None = None,
    *,
    keep_source: bool = False,
) -> DataFrame:
    """Parse each object in the entity's readable files into a row with its source file and ingest time (default: now)."""
    schema = RECORD_SCHEMAS[entity]
    return parse_typed_records(
        with_file_keys(filter_files_by_entity(files_df, entity)),
        schema,
        keep_source=keep_source,
    ).select(
        *(["show_id"] if entity in PER_SHOW_ENTITIES else []),
        *(col(name).alias(name.lower()) for name in schema.names),
        col("file_path").alias("ingest_file_name"),
        lit(ingest_time or datetime.now(timezone.utc)).alias("ingest_time"),
        "landed_at",
        "record_index",
        *(["source_record"] if keep_source else []),
    )


def run_bronze(
    files_df: DataFrame, house: Lakehouse, *, keep_source: bool = False
) -> None:
    """Overwrite the data and schema of the three bronze tables from the landed files, using one ingest time.

    With ``keep_source``, each row also stores its raw JSON object, so new source fields aren't lost.
    """
    now = datetime.now(timezone.utc)

    def load_entity(entity: str) -> None:
        bronze_table(house, entity).overwrite(
            parse_entity(files_df, entity, now, keep_source=keep_source)
        )

    run_concurrently(
        house.spark, *(partial(load_entity, entity) for entity in ENTITIES)
    )


def create_bronze(house: Lakehouse) -> None:
    """Create an empty bronze table for each entity that doesn't have one yet."""
    empty_files_df = house.spark.createDataFrame([], TABLE_SCHEMAS["landing_files"])
    for entity in ENTITIES:
        bronze_table(house, entity).create(parse_entity(empty_files_df, entity).schema)


def parse_new_files(files_df: DataFrame, house: Lakehouse) -> dict[str, DataFrame]:
    """Parse the files not yet ingested into bronze and return the materialized records by entity.

    Files are identified by path and landing time. Only rows landed since the earliest input file are checked.
    """
    now = datetime.now(timezone.utc)
    file_keys = ["ingest_file_name", "landed_at"]
    min_landed_at = timestamp_micros(
        lit(files_df.select(F.min(unix_micros("landed_at"))).first()[0]).cast("bigint")
    )

    def parse_new_records(entity: str) -> DataFrame:
        existing_df = bronze_table(house, entity).read()
        records_df = parse_entity(
            files_df, entity, now, keep_source="source_record" in existing_df.columns
        )
        if "landed_at" in existing_df.columns:
            ingested_files_df = existing_df.filter(
                (col("landed_at") >= min_landed_at) & (col("record_index") == 0)
            )
            records_df = records_df.join(ingested_files_df, file_keys, "anti")
        return materialize(records_df)

    return dict(
        zip(
            ENTITIES,
            run_concurrently(
                house.spark,
                *(partial(parse_new_records, entity) for entity in ENTITIES),
            ),
        )
    )


def append_to_bronze(
    entity_dfs: Mapping[str, DataFrame], house: Lakehouse, batch_id: BatchId
) -> None:
    """Append each entity's records to its bronze table, skipping tables that already contain the batch."""
    tables = {entity: bronze_table(house, entity) for entity in entity_dfs}
    run_concurrently(
        house.spark,
        *(
            partial(tables[entity].append, entity_dfs[entity], "merge", batch_id)
            for entity in entity_dfs
        ),
    )


def summarize_bronze(house: Lakehouse) -> DataFrame:
    """Count the rows, source files, shows and rows with a null show key in each bronze table."""

    def summarize_entity(entity: str) -> DataFrame:
        table = bronze_table(house, entity)
        key = "show_id" if entity in PER_SHOW_ENTITIES else "id"
        return (
            table.read()
            .groupBy("ingest_file_name", key)
            .count()
            .select(
                lit(table.name).alias("table_name"),
                zeroifnull(F.sum("count")).alias("row_count"),
                count_distinct("ingest_file_name").alias("file_count"),
                count_distinct(key).alias("show_count"),
                zeroifnull(F.sum(when(col(key).isNull(), col("count")))).alias(
                    "keyless_rows"
                ),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_entity, ENTITIES))


def _load_and_flatten(
    spark: SparkSession, data_dir: str, house: Lakehouse | None, entity: str
) -> DataFrame:
    records_df = parse_entity(read_table(spark, data_dir, "landing_files"), entity)
    table = bronze_table(house or Lakehouse.scratch(spark), entity).overwrite(
        records_df
    )
    bronze_df = table.read().drop("ingest_time", "landed_at", "record_index")
    return bronze_df.select(*flatten_columns(bronze_df, *bronze_df.columns))


def bronze_shows(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Load the landed show lists into ``bronze_shows`` and return its flattened rows."""
    return _load_and_flatten(spark, data_dir, house, "shows")


def bronze_episodes(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Load the landed episode files into ``bronze_episodes`` and return its flattened rows."""
    return _load_and_flatten(spark, data_dir, house, "episodes")


def bronze_cast(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Load the landed cast files into ``bronze_cast`` and return its flattened rows."""
    return _load_and_flatten(spark, data_dir, house, "cast")


def bronze_layer_job(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Run the bronze stage and return a summary of each table."""
    house = house or Lakehouse.scratch(spark)
    run_bronze(read_table(spark, data_dir, "landing_files"), house)
    return summarize_bronze(house)

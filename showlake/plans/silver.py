"""The silver stage: three flattened, cleaned tables and the fact table that joins them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from showlake.plans.bronze import bronze_table
from showlake.plans.cleaning import (
    EPISODE_KEYS,
    SHOW_KEYS,
    clean_cast,
    clean_episodes,
    flatten_episodes,
    flatten_shows,
    get_latest_versions,
    with_air_date,
)
from showlake.plans.fact import fact_table, write_fact
from showlake.session import run_concurrently
from showlake.sources.delivered import read_table, read_tables
from showlake.sources.schemas import ENTITIES, TABLE_SCHEMAS
from showlake.tables.catalog import Table
from showlake.tables.keyed import VERSION
from showlake.tables.lakehouse import Lakehouse

# Shows and episodes keep their version column, so that a merge can distinguish updates from late-arriving rows.
_CLEANERS = {
    "shows": lambda records: get_latest_versions(flatten_shows(records), SHOW_KEYS),
    "episodes": lambda records: get_latest_versions(
        flatten_episodes(records), EPISODE_KEYS
    ),
    "cast": clean_cast,
}


def silver_table(house: Lakehouse, entity: str) -> Table:
    """Return the silver table for an entity."""
    return house.silver.table(f"silver_{entity}")


def silver_tables(house: Lakehouse) -> list[Table]:
    """Return the three silver entity tables and the fact table."""
    return [*(silver_table(house, entity) for entity in ENTITIES), fact_table(house)]


def store_entity(records: DataFrame, house: Lakehouse, entity: str) -> Table:
    """Clean an entity's records and overwrite its silver table's data and schema."""
    return silver_table(house, entity).overwrite(_CLEANERS[entity](records))


def get_or_create_entity_table(house: Lakehouse, entity: str) -> Table:
    """Return an entity's silver table. If missing, create it from bronze, or empty if there is no bronze table."""
    table = silver_table(house, entity)
    bronze = bronze_table(house, entity)
    if table.exists():
        return table
    empty_df = house.spark.createDataFrame([], TABLE_SCHEMAS[f"raw_{entity}"]).limit(0)
    return store_entity(bronze.read() if bronze.exists() else empty_df, house, entity)


def write_entities(
    shows: DataFrame, episodes: DataFrame, cast: DataFrame, house: Lakehouse
) -> None:
    """Overwrite the three silver entity tables from bronze or raw records."""
    records = {"shows": shows, "episodes": episodes, "cast": cast}
    run_concurrently(
        house.spark,
        *(partial(store_entity, records[entity], house, entity) for entity in ENTITIES),
    )


def run_silver(
    shows: DataFrame, episodes: DataFrame, cast: DataFrame, house: Lakehouse
) -> None:
    """Overwrite the three silver entity tables, then read them back to build the fact table."""
    write_entities(shows, episodes, cast, house)
    write_fact(*(silver_table(house, entity).read() for entity in ENTITIES), house)


def summarize_silver(house: Lakehouse) -> DataFrame:
    """Return each silver table's row count, distinct show count, and number of rows with a null ``show_id``."""

    def summarize_table(table: Table) -> DataFrame:
        rows_per_show = table.read().groupBy("show_id").count()
        return rows_per_show.select(
            lit(table.name).alias("table_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count("show_id").alias("show_count"),
            zeroifnull(F.sum(when(col("show_id").isNull(), col("count")))).alias(
                "keyless_rows"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, silver_tables(house)))


def _clean_and_write(
    spark: SparkSession, data_dir: str, house: Lakehouse | None, entity: str
) -> DataFrame:
    table = store_entity(
        read_table(spark, data_dir, f"raw_{entity}"),
        house or Lakehouse.scratch(spark),
        entity,
    )
    return table.read().drop(VERSION)


def silver_shows(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the flattened, cleaned shows, with one row per show and genre."""
    return _clean_and_write(spark, data_dir, house, "shows")


def silver_episodes(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the latest version of each episode, flattened."""
    return _clean_and_write(spark, data_dir, house, "episodes")


def silver_cast(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return all cast credits, flattened."""
    return _clean_and_write(spark, data_dir, house, "cast")


def episodes_by_air_year(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the episodes' parsed air dates, partitioned by air year."""
    house = house or Lakehouse.scratch(spark)
    episodes = clean_episodes(read_table(spark, data_dir, "raw_episodes")).select(
        "episode_id", "show_id", "airdate"
    )
    # Rebalancing coalesces a small year into one file and splits a skewed one, such as the unknown year.
    rebalanced = with_air_date(episodes).hint("rebalance", "airdate_year")
    return (
        house.silver.table("episodes_by_air_year", partition_by="airdate_year")
        .overwrite(rebalanced)
        .read()
    )


def silver_layer_job(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Run the silver stage on the raw tables and return a summary of each silver table."""
    house = house or Lakehouse.scratch(spark)
    run_silver(
        *read_tables(spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"), house
    )
    return summarize_silver(house)

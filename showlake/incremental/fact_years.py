"""Incremental fact table refresh that overwrites only the air-year partitions affected by an episode batch."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit

from showlake.functions.dates import air_year
from showlake.incremental.merges import plan_episode_upsert
from showlake.operators.skew import null_safe_join
from showlake.plans.fact import (
    AIRING_COLUMNS,
    ShowArrays,
    fact_table,
    count_rows_per_year,
    prepare_fact_for_write,
)
from showlake.plans.silver import run_silver, silver_table, silver_tables
from showlake.scratch import materialize
from showlake.session import run_concurrently
from showlake.sources.delivered import read_tables, split_by_ingest_time
from showlake.tables.catalog import require_tables
from showlake.tables.lakehouse import Lakehouse

DEFAULT_BATCH_START = datetime(2025, 6, 30, tzinfo=timezone.utc)


def refresh_fact(house: Lakehouse, episodes: DataFrame) -> DataFrame:
    """Merge raw episode rows into the fact and silver episodes tables. Raises if the silver stage hasn't run.

    Returns the fact table's ``rows_added`` and ``rows_removed`` per changed air year. The fact table is written first
    to keep retries safe: the existing episodes are needed to identify the partitions that an episode moves out of.
    """
    require_tables(silver_tables(house))
    upsert, show_arrays = run_concurrently(
        house.spark,
        lambda: plan_episode_upsert(house, episodes, recall=["airdate"]),
        lambda: ShowArrays.of(
            silver_table(house, "shows").read(), silver_table(house, "cast").read()
        ),
    )
    affected_years = [
        row[0]
        for row in upsert.touched("airdate")
        .select(air_year("airdate"))
        .distinct()
        .collect()
    ]
    existing = upsert.table.read().filter(air_year("airdate").isin(affected_years))
    airings = materialize(_diff_airings(existing, upsert.changes))
    if affected_years:
        current_airings = airings.filter("after").drop("before", "after")
        fact_table(house).replace_partitions(
            prepare_fact_for_write(show_arrays.pack(current_airings)), affected_years
        )
        upsert.commit()
    return _count_changed_rows(airings, show_arrays)


def _diff_airings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return distinct airings, flagged by whether they exist ``before`` and ``after`` applying ``updates``."""
    updated_ids = updates.select("episode_id", lit(True).alias("replaced"))
    joined = null_safe_join(existing, updated_ids, ["episode_id"], "left")
    old = joined.select(*AIRING_COLUMNS, lit(True), isnull("replaced"))
    new = updates.select(*AIRING_COLUMNS, lit(False), lit(True))
    flagged = old.union(new).toDF(*AIRING_COLUMNS, "before", "after")
    airings = flagged.groupBy(*AIRING_COLUMNS).agg(
        *(bool_or(flag).alias(flag) for flag in ("before", "after"))
    )
    return airings.withColumn("airdate_year", air_year("airdate"))


def _count_changed_rows(airings: DataFrame, show_arrays: ShowArrays) -> DataFrame:
    """Count fact rows added and removed per year from each airing's known fan-out, avoiding a fact table diff."""
    changes = (
        airings.filter(col("before") != col("after"))
        .groupBy("show_id", "airdate_year")
        .agg(count_if("after").alias("added"), count_if("before").alias("removed"))
    )
    return (
        changes.join(show_arrays.fan_out(), "show_id", "left")
        .fillna({"fan_out": 1})
        .groupBy("airdate_year")
        .agg(
            *(
                F.sum(col(change) * col("fan_out")).alias(f"rows_{change}")
                for change in ("added", "removed")
            )
        )
    )


def fact_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    house: Lakehouse | None = None,
    batch_start: datetime = DEFAULT_BATCH_START,
) -> DataFrame:
    """Build the fact table as of ``batch_start``, merge in later episode rows, and report row counts per air year."""
    house = house or Lakehouse.scratch(spark)
    shows, episodes, cast = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    initial_load, batch = split_by_ingest_time(episodes, batch_start)
    run_silver(shows, initial_load, cast, house)

    counts_before = count_rows_per_year(fact_table(house).read(), "rows_before")
    changes = refresh_fact(house, batch)
    metrics = [
        counts_before,
        count_rows_per_year(fact_table(house).read(), "rows_after"),
        changes,
    ]
    return reduce(
        lambda left, right: left.join(right, "airdate_year", "full"), metrics
    ).fillna(0)

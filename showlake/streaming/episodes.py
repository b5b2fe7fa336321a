"""Streaming jobs on raw episode rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showlake.functions.dates import epoch_day
from showlake.incremental.merges import plan_episode_upsert
from showlake.incremental.seasons import SeasonCountUpdater
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import clean_shows
from showlake.plans.silver import get_or_create_entity_table
from showlake.scratch import materialize
from showlake.sources.delivered import read_table
from showlake.streaming.runner import StreamJob, replay_table
from showlake.tables.catalog import BatchId
from showlake.tables.keyed import VERSION
from showlake.tables.lakehouse import Lakehouse

_ENRICHED_COLUMNS = (
    "episode_id bigint, ingest_time timestamp, show_id bigint, episode_runtime bigint, "
    "show_name string, language string, genre string, show_runtime bigint, load_day bigint"
)


def build_silver_episode_job(episodes: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that upserts each micro-batch into the silver episodes table, which is its only state."""
    table = get_or_create_entity_table(house, "episodes")
    return StreamJob(
        "silver_episodes",
        house.silver,
        episodes.drop("summary"),
        store_batch=lambda batch_df, _: plan_episode_upsert(house, batch_df).commit(),
        result=lambda: table.read().drop(VERSION),
    )


def build_season_count_job(episodes: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that updates silver episodes and gold season counts, decrementing a moved episode's old season."""
    updater = SeasonCountUpdater(house)
    return StreamJob(
        "episodes_per_season",
        house.gold,
        episodes.drop("summary"),
        updater.apply,
        updater.counts.read,
    )


def build_episode_enrichment_job(
    episodes: DataFrame, shows: DataFrame, house: Lakehouse
) -> StreamJob:
    """Build a job that left-joins new episode versions to silver ``shows`` and appends them to ``enriched_episodes``.

    Versions are deduplicated against the target table, scanning only the micro-batch's ``load_day`` partitions.
    """
    table = house.silver.table("enriched_episodes", partition_by="load_day").create(
        _ENRICHED_COLUMNS
    )
    show_runtime = col("runtime").alias("show_runtime")
    show_details = materialize(
        shows.select("show_id", "show_name", "language", "genre", show_runtime)
    )
    versions = episodes.select(
        col("id").alias("episode_id"),
        "ingest_time",
        "show_id",
        col("runtime").alias("episode_runtime"),
        epoch_day("ingest_time").alias("load_day"),
    )

    def store_batch(batch_df: DataFrame, _: BatchId) -> None:
        batch_df = materialize(batch_df.distinct())
        load_days = [
            row.load_day for row in batch_df.select("load_day").distinct().collect()
        ]
        new_versions = batch_df.join(
            table.read().filter(col("load_day").isin(load_days)),
            ["episode_id", "ingest_time"],
            "anti",
        )
        table.append(
            skew_join(
                new_versions, show_details, ["show_id"], "left", sized_by=batch_df
            ).hint("rebalance", "load_day")
        )

    return StreamJob(
        "episode_enrichment",
        house.silver,
        versions,
        store_batch,
        lambda: table.read().drop("load_day"),
    )


def stream_silver_episodes(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw episodes into the silver episodes table and return its contents."""
    house = house or Lakehouse.scratch(spark)
    return build_silver_episode_job(
        replay_table(house, data_dir, "raw_episodes"), house
    ).catch_up()


def stream_episodes_per_season(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw episodes into the table of season counts and ranks, and return its contents."""
    house = house or Lakehouse.scratch(spark)
    return build_season_count_job(
        replay_table(house, data_dir, "raw_episodes"), house
    ).catch_up()


def stream_episode_enrichment(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Enrich each streamed episode version with show name, language and genre, and return the stored rows."""
    house = house or Lakehouse.scratch(spark)
    shows = clean_shows(read_table(spark, data_dir, "raw_shows"))
    episodes = replay_table(
        house, data_dir, "raw_episodes", ["id", "show_id", "runtime", "ingest_time"]
    )
    return build_episode_enrichment_job(episodes, shows, house).catch_up()

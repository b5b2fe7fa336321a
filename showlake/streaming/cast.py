"""Streaming job that incrementally updates the cast ranking from cast credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showlake.incremental.derived import PERSON, correct_people
from showlake.plans.cleaning import clean_cast
from showlake.plans.gold import CAST_MEMBERS, count_shows, rank_cast
from showlake.plans.silver import get_or_create_entity_table
from showlake.streaming.runner import StreamJob, replay_table
from showlake.tables.catalog import BatchId
from showlake.tables.lakehouse import Lakehouse


def build_cast_count_job(cast: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that appends each micro-batch to the silver cast and updates the affected gold counts and ranks."""
    cast_table = get_or_create_entity_table(house, "cast")
    ranking_table = CAST_MEMBERS.table(house)
    if not ranking_table.exists():
        CAST_MEMBERS.store(rank_cast(count_shows(cast_table.read(), *PERSON)), house)

    def store_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        correct_people(
            house, cast_table.append(batch_df, batch=batch_id).read(), batch_df
        )

    return StreamJob(
        "top_cast_members",
        house.gold,
        clean_cast(cast),
        store_batch,
        ranking_table.read,
    )


def stream_top_cast_members(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw credits into the cast ranking table and return its contents."""
    house = house or Lakehouse.scratch(spark)
    return build_cast_count_job(
        replay_table(house, data_dir, "raw_cast"), house
    ).catch_up()

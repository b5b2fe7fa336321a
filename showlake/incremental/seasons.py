"""Incremental updates to the gold season counts, with a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, zeroifnull

from showlake.incremental.merges import plan_episode_upsert
from showlake.plans.gold import SEASONS, rank_seasons
from showlake.plans.silver import get_or_create_entity_table
from showlake.scratch import materialize, scratch_scope
from showlake.sources.delivered import split_by_ingest_month, read_table
from showlake.tables.catalog import BatchId
from showlake.tables.keyed import semi_join_keys
from showlake.tables.lakehouse import Lakehouse

_SEASON_KEY = ["show_id", "season"]
_CHANGE_LOG_SCHEMA = "show_id bigint, season bigint, count_before bigint, count_after bigint, load_id bigint"


class SeasonCountUpdater:
    """Keeps a lakehouse's silver episodes and gold season counts in sync.

    On initialization, creates any missing tables and recomputes the counts if another job has changed the episodes.
    """

    def __init__(self, house: Lakehouse) -> None:
        self._house = house
        self.counts = SEASONS.table(house)
        seasons = _rank_season_counts(
            get_or_create_entity_table(house, "episodes").read()
        )
        if (
            not self.counts.exists()
            or not _diff_season_counts(self.counts.read(), seasons).isEmpty()
        ):
            SEASONS.store(seasons, house)
        self.log = house.gold.table("season_count_changes").create(_CHANGE_LOG_SCHEMA)

    def apply(self, episodes: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of raw episode rows, and recompute the season counts of their previous and current shows.

        The change log is written first, once per batch, and the episodes last. A batch that fails at any point is
        therefore safe to retry, provided the retry runs before the next batch from the same source.
        """
        upsert = plan_episode_upsert(self._house, episodes, recall=["show_id"])
        if upsert.changes.isEmpty():
            return
        if self.log.has(BatchId(batch_id.source, batch_id.number + 1)):
            raise ValueError(
                f"Load {batch_id.number} brings new rows, but a later load has been applied"
            )
        show_ids = materialize(upsert.touched("show_id").distinct())
        affected_episodes = semi_join_keys(
            upsert.merged().select("episode_id", *_SEASON_KEY), show_ids
        )
        seasons = materialize(_rank_season_counts(affected_episodes))

        changes = _diff_season_counts(
            semi_join_keys(self.counts.read(), show_ids), seasons
        )
        self.log.append(
            changes.withColumn("load_id", lit(batch_id.number).cast("bigint")),
            batch=batch_id,
        )
        self.counts.replace(show_ids, seasons)
        upsert.commit()


def _rank_season_counts(episodes: DataFrame) -> DataFrame:
    return rank_seasons(
        episodes.groupBy(*_SEASON_KEY).agg(count("*").alias("episode_count"))
    )


def _diff_season_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = {"count_before": before, "count_after": after}
    old, new = (
        df.select(*_SEASON_KEY, col("episode_count").alias(name))
        for name, df in sides.items()
    )
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*_SEASON_KEY)
    return grouped.agg(*(zeroifnull(F.sum(name)).alias(name) for name in sides)).filter(
        "count_before != count_after"
    )


def seasons_incremental_refresh(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Update the season counts from the raw episodes, one ingest month at a time, and return the change log."""
    updater = SeasonCountUpdater(house or Lakehouse.scratch(spark))
    for month_start, episodes in split_by_ingest_month(
        read_table(spark, data_dir, "raw_episodes")
    ):
        with scratch_scope():
            updater.apply(episodes, BatchId("monthly_loads", month_start))
    load_month = date_from_unix_date(col("load_id").cast("int"))
    return updater.log.read().select(
        load_month.alias("load_month"), *_SEASON_KEY, "count_before", "count_after"
    )

"""Reports over the gold season and runtime tables. Window partitions hold one row per season of a show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from showlake.functions.numbers import rounded_mean
from showlake.operators.ranking import top_n_with_ties
from showlake.plans.cleaning import clean_episodes, clean_shows
from showlake.plans.gold import (
    RUNTIMES,
    SEASONS,
    compute_runtimes_with_names,
    aggregate_seasons,
)
from showlake.scratch import materialize
from showlake.sources.delivered import read_table, read_tables
from showlake.tables.lakehouse import Lakehouse

TOP_SHOWS = 20


def _episode_count_rank() -> Column:
    return rank().over(Window.partitionBy("show_id").orderBy(desc("episode_count")))


def _cumulative_episode_count() -> Column:
    """Return a show's running episode total by season, nulls first. Rows of the same season share a total."""
    return F.sum("episode_count").over(Window.partitionBy("show_id").orderBy("season"))


def report_show_totals(seasons: DataFrame, runtimes: DataFrame) -> DataFrame:
    """Report total episodes and mean runtime per show and name, most episodes first. Unmatched shows are kept."""
    totals = seasons.groupBy("show_id").agg(
        F.sum("episode_count").alias("total_episodes")
    )
    joined = totals.join(runtimes, "show_id", "left")
    return joined.select(
        "show_id", "show_name", "total_episodes", "avg_runtime"
    ).orderBy(desc("total_episodes"))


def report_seasons(seasons: DataFrame) -> DataFrame:
    """Report each season's episode count and rank, with its show's running total and mean episodes per season."""
    show_window = Window.partitionBy("show_id")
    mean_episodes = rounded_mean(
        F.sum("episode_count").over(show_window), count("*").over(show_window)
    )
    return seasons.select(
        "show_id",
        "season",
        "episode_count",
        _episode_count_rank().alias("rank_by_episodes"),
        _cumulative_episode_count().alias("running_total_episodes"),
        mean_episodes.alias("avg_episodes_per_season"),
    ).orderBy("show_id", "season")


def get_top_shows_by_runtime(runtimes: DataFrame, top: int = TOP_SHOWS) -> DataFrame:
    """Return shows ranked ``top`` or better by mean runtime. Ties are included, so the row count is unbounded."""
    return runtimes.filter(col("runtime_rank") <= top).select(
        "show_id", "show_name", "avg_runtime"
    )


def report_top_show_seasons(
    seasons: DataFrame, runtimes: DataFrame, top: int = TOP_SHOWS
) -> DataFrame:
    """Run ``report_leader_seasons`` for the shows with the longest mean runtime."""
    return report_leader_seasons(seasons, get_top_shows_by_runtime(runtimes, top))


def report_leader_seasons(seasons: DataFrame, top_shows: DataFrame) -> DataFrame:
    """Report per-season episode counts, ranks and running totals for ``top_shows``, with names and mean runtimes.

    Ties make the size of ``top_shows`` unbounded, so it gets no broadcast hint. Materializing it gives Spark
    accurate size statistics: if it is small, Spark broadcasts it and avoids shuffling all of ``seasons``.
    """
    top_show_seasons = seasons.join(materialize(top_shows), "show_id")
    return top_show_seasons.select(
        "show_id",
        "show_name",
        "season",
        "episode_count",
        "avg_runtime",
        _episode_count_rank().alias("season_rank"),
        _cumulative_episode_count().alias("running_total"),
    ).orderBy("show_id", "season")


# Maps each report name to its function and source gold tables.
REPORTS = {
    "show_totals": (report_show_totals, (SEASONS, RUNTIMES)),
    "season_windows": (report_seasons, (SEASONS,)),
    "top_runtime_show_seasons": (report_top_show_seasons, (SEASONS, RUNTIMES)),
}


def run_report(house: Lakehouse, name: str) -> DataFrame:
    """Run one of ``REPORTS`` on a lakehouse's gold tables."""
    report_fn, sources = REPORTS[name]
    return report_fn(*(spec.table(house).read() for spec in sources))


def show_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total episodes and mean runtime per show, most episodes first."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    seasons = materialize(aggregate_seasons(clean_episodes(episodes)))
    return report_show_totals(
        seasons, compute_runtimes_with_names(seasons, clean_shows(shows))
    )


def season_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's episode count and rank, with its show's running total and mean episodes per season."""
    return report_seasons(
        aggregate_seasons(clean_episodes(read_table(spark, data_dir, "raw_episodes")))
    )


def top_runtime_show_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasons of the top 20 shows by mean runtime, including ties."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    seasons = materialize(aggregate_seasons(clean_episodes(episodes)))
    top_shows = top_n_with_ties(
        compute_runtimes_with_names(seasons, clean_shows(shows)),
        "avg_runtime",
        TOP_SHOWS,
    )
    return report_leader_seasons(seasons, top_shows)

"""Standalone jobs that expose intermediate results, for tracing an unexpected value to the step that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showlake.operators.skew import skew_join
from showlake.plans.cleaning import (
    clean_cast,
    clean_episodes,
    clean_shows,
    get_show_ids,
    get_show_genres,
)
from showlake.plans.fact import get_distinct_roles, fact_show_data, count_rows_per_year
from showlake.plans.gold import (
    get_distinct_show_names,
    compute_mean_runtimes,
    rank_runtimes,
    aggregate_seasons,
)
from showlake.plans.reports import get_top_shows_by_runtime
from showlake.sources.delivered import read_table, read_tables
from showlake.sources.landing import with_file_keys
from showlake.tables.lakehouse import Lakehouse


def show_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the show ids for which episode and cast files are expected."""
    return get_show_ids(read_table(spark, data_dir, "raw_shows"))


def file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with the entity and show id parsed from its path, without reading its body."""
    return with_file_keys(read_table(spark, data_dir, "landing_files")).select(
        "file_path", "entity", "show_id"
    )


def genres_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each show's genres, with a null genre for a version that has none."""
    return get_show_genres(read_table(spark, data_dir, "raw_shows"))


def show_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names under which each show appears in the runtime ranking."""
    return get_distinct_show_names(
        clean_shows(read_table(spark, data_dir, "raw_shows"))
    )


def show_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each show's distinct performer and character pairs, as used in the fact table."""
    return get_distinct_roles(clean_cast(read_table(spark, data_dir, "raw_cast")))


def episode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each episode with its show's name and genres, or nulls if no show matches."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    show_attrs = clean_shows(shows).select("show_id", "show_name", "genre")
    episode_keys = clean_episodes(episodes).select("episode_id", "show_id")
    return skew_join(
        episode_keys, show_attrs, ["show_id"], "left", sized_by=episodes
    ).drop("show_id")


def runtime_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mean runtime of every show id with episodes, including unmatched ids that the ranking drops."""
    return compute_mean_runtimes(
        aggregate_seasons(clean_episodes(read_table(spark, data_dir, "raw_episodes")))
    )


def longest_runtime_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 shows by mean runtime, including ties."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    return get_top_shows_by_runtime(
        rank_runtimes(aggregate_seasons(clean_episodes(episodes)), clean_shows(shows))
    )


def fact_partition_counts(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write the fact table and count the rows in each air-year partition."""
    return count_rows_per_year(fact_show_data(spark, data_dir, house), "row_count")

"""Key quality checks: referential integrity, duplicates and join fan-out.

Each table is aggregated to one row per key before it is joined, so hot keys do not cause skewed tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from showlake.functions.text import normalize_name
from showlake.operators.dedupe import get_latest_per_key
from showlake.operators.skew import null_safe_join
from showlake.plans.cleaning import clean_cast, clean_episodes, get_show_genres
from showlake.plans.fact import AIRING_COLUMNS
from showlake.scratch import materialize
from showlake.sources.delivered import read_table, read_tables


def find_orphan_keys(
    shows: DataFrame, episodes: DataFrame, cast: DataFrame
) -> DataFrame:
    """Return the show keys that are null or missing from at least one of the three raw tables."""
    tables = {
        "show_rows": shows.withColumnRenamed("id", "show_id"),
        "episode_rows": episodes,
        "cast_rows": cast,
    }
    show_keys, episode_keys, cast_keys = (
        df.select("show_id", lit(name).alias("source")) for name, df in tables.items()
    )
    counts = (count_if(col("source") == name).alias(name) for name in tables)
    no_episodes = col("episode_rows") == 0
    no_cast = col("cast_rows") == 0
    problem = (
        when(col("show_id").isNull(), "no_key")
        .when(col("show_rows") == 0, "orphan")
        .when(no_episodes & no_cast, "no_children")
        .when(no_episodes, "no_episodes")
        .when(no_cast, "no_cast")
    )
    counts_per_key = (
        show_keys.union(episode_keys).union(cast_keys).groupBy("show_id").agg(*counts)
    )
    return counts_per_key.withColumn("problem", problem).dropna(subset="problem")


def reconcile_episodes(episodes: DataFrame) -> DataFrame:
    """Count each show's raw episode rows by outcome: duplicate, superseded, moved to another show or kept in silver."""
    versions = episodes.groupBy("id", "show_id", "ingest_time", "season").count()
    episode_show_stats = versions.groupBy("id", "show_id").agg(
        F.sum("count").alias("rows"),
        count("*").alias("versions"),
        F.max("ingest_time").alias("ingest_time"),
        max_by("season", "ingest_time").alias("season"),
    )
    episode_show_stats = materialize(episode_show_stats)
    raw_counts = episode_show_stats.groupBy("show_id").agg(
        F.sum("rows").alias("raw_rows"), F.sum("versions").alias("versions")
    )
    silver_counts = (
        get_latest_per_key(episode_show_stats, ["id"], ["ingest_time"])
        .groupBy("show_id")
        .agg(
            count("*").alias("silver_rows"),
            F.sum(col("versions") - 1).alias("superseded_rows"),
            count_distinct(struct("season")).alias("season_rows"),
        )
    )
    reconciled = null_safe_join(raw_counts, silver_counts, ["show_id"], "left").fillna(
        0, silver_counts.columns[1:]
    )
    return reconciled.select(
        "show_id",
        "raw_rows",
        (col("raw_rows") - col("versions")).alias("repeated_rows"),
        "superseded_rows",
        (col("versions") - col("superseded_rows") - col("silver_rows")).alias(
            "moved_rows"
        ),
        "silver_rows",
        "season_rows",
    )


def measure_fan_out(
    genres: DataFrame, episodes: DataFrame, cast: DataFrame
) -> DataFrame:
    """Compute the naive three-way join and fact table row counts per show with episodes, without building either."""

    def count_total_and_distinct(
        df: DataFrame, columns: tuple[str, ...], total_alias: str, distinct_alias: str
    ) -> DataFrame:
        group_counts = df.groupBy(*columns).count()
        return group_counts.groupBy("show_id").agg(
            F.sum("count").alias(total_alias), count("*").alias(distinct_alias)
        )

    def compute_join_size(episode_count_col: str, credit_count_col: str) -> Column:
        return (
            col(episode_count_col)
            * greatest("genre_count", lit(1))
            * greatest(credit_count_col, lit(1))
        )

    role_counts = count_total_and_distinct(
        cast, ("show_id", "person_name", "character_name"), "credit_count", "roles"
    )
    input_counts = (
        count_total_and_distinct(episodes, AIRING_COLUMNS, "episode_count", "airings")
        .join(
            genres.groupBy("show_id").agg(count("*").alias("genre_count")),
            "show_id",
            "left",
        )
        .join(role_counts, "show_id", "left")
        .fillna(0, ["genre_count", "credit_count"])
    )
    join_sizes = {
        "joined_rows": compute_join_size("episode_count", "credit_count"),
        "fact_rows": compute_join_size("airings", "roles"),
    }
    fan_out = materialize(input_counts.withColumns(join_sizes).drop("airings", "roles"))
    return fan_out.withColumn(
        "fact_share", col("fact_rows") / fan_out.select(F.sum("fact_rows")).scalar()
    )


def find_duplicate_people(cast: DataFrame) -> DataFrame:
    """Return the silver cast's name and birthday pairs with multiple person ids, ignoring case and spacing."""
    normalized = cast.withColumn("name_key", normalize_name("person_name"))
    matchable = normalized.filter(
        col("person_id").isNotNull() & (col("name_key") != "") & (col("birthday") != "")
    )
    groups = matchable.groupBy("name_key", "birthday").agg(
        count_distinct("person_id").alias("id_count"),
        F.min("person_id").alias("kept_person_id"),
        count_distinct("show_id").alias("show_count"),
    )
    return groups.filter(col("id_count") > 1)


def orphan_show_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the show keys that don't match across shows, episodes and cast."""
    return find_orphan_keys(
        *read_tables(spark, data_dir, "raw_shows", "raw_episodes", "raw_cast")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and silver episode row counts for each show."""
    return reconcile_episodes(read_table(spark, data_dir, "raw_episodes"))


def fact_fanout_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows each show produces, to find the keys that make the fact table large or skewed."""
    shows, episodes, cast = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    return measure_fan_out(
        get_show_genres(shows), clean_episodes(episodes), clean_cast(cast)
    )


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people listed under multiple ids, which splits their show counts in the cast ranking."""
    return find_duplicate_people(clean_cast(read_table(spark, data_dir, "raw_cast")))

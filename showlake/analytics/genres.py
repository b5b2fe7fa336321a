"""Genre analytics. A show is counted under every genre listed in any of its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from showlake.functions.text import UNKNOWN
from showlake.operators.ranking import with_rank
from showlake.operators.rollups import rollup_distinct_counts
from showlake.operators.skew import many_to_many_join, null_safe_join, skew_join
from showlake.plans.cleaning import (
    clean_cast,
    clean_episodes,
    distinct_credits,
    get_non_null_genres,
    get_show_genres,
)
from showlake.plans.fact import get_distinct_airings
from showlake.scratch import materialize
from showlake.sources.delivered import read_table, read_tables

TOP_PEOPLE = 20


def compute_genre_lift(genres: DataFrame) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for each pair of genres that share a show."""
    genres = materialize(genres)
    total_shows = genres.select(count_distinct("show_id")).scalar().cast("double")
    counts = genres.groupBy("genre").count()
    pairs = (
        many_to_many_join(
            genres.toDF("show_id", "genre_a"),
            genres.toDF("show_id", "genre_b"),
            ["show_id"],
        )
        .filter(col("genre_a") < col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(count("*").alias("show_count"))
    )
    joined = pairs.join(counts.toDF("genre_a", "shows_a"), "genre_a").join(
        counts.toDF("genre_b", "shows_b"), "genre_b"
    )
    lift = (
        col("show_count")
        * total_shows
        / (col("shows_a").cast("double") * col("shows_b"))
    )
    return joined.select(
        "genre_a", "genre_b", "show_count", "shows_a", "shows_b", lift.alias("lift")
    )


def get_top_people_by_genre(
    genres: DataFrame, credits: DataFrame, top_n: int = TOP_PEOPLE
) -> DataFrame:
    """Return the ``top_n`` people by show count in each genre, including ties."""
    counts = (
        skew_join(credits, genres, ["show_id"])
        .groupBy("genre", "person_id")
        .agg(count("*").alias("show_count"))
    )
    ranked = with_rank(materialize(counts), "show_count", "cast_rank", within=["genre"])
    return ranked.filter(col("cast_rank") <= top_n)


def summarize_cast_demographics(genres: DataFrame, cast: DataFrame) -> DataFrame:
    """Count distinct people, shows and voice actors by genre, gender and country, with subtotals at each ``depth``."""
    appearances = (
        cast.dropna(subset="person_id")
        .fillna(UNKNOWN, ["gender", "country"])
        .groupBy("show_id", "person_id", "gender", "country")
        .agg(bool_or("voice").alias("voice"))
    )
    measures = {
        "person_count": col("person_id"),
        "show_count": col("show_id"),
        "voice_person_count": when(col("voice"), col("person_id")),
    }
    genre_appearances = skew_join(appearances, genres, ["show_id"], sized_by=cast)
    return rollup_distinct_counts(
        genre_appearances, ["genre", "gender", "country"], measures
    )


def summarize_genre_years(
    genres: DataFrame, episodes: DataFrame, cast: DataFrame
) -> DataFrame:
    """Aggregate the fact table's distinct shows, airings, minutes and cast names by genre and air year.

    Metrics are computed from the fact table's inputs, pre-aggregated to one row per show and year. This avoids
    the join fan-out that would otherwise have to be corrected with distinct counts.
    """
    keys = ["genre", "airdate_year"]
    show_years = (
        get_distinct_airings(episodes)
        .groupBy("show_id", "airdate_year")
        .agg(count("*").alias("airings"), F.sum("runtime").alias("minutes"))
    )
    show_stats = materialize(show_years.join(genres, "show_id", "left"))
    totals = show_stats.groupBy(*keys).agg(
        count("show_id").alias("show_count"),
        F.sum("airings").alias("episode_count"),
        F.sum("minutes").alias("total_minutes"),
    )
    names = skew_join(
        cast.select("show_id", "person_name").dropna().distinct(),
        show_stats,
        ["show_id"],
        sized_by=cast,
    )
    name_counts = names.groupBy(*keys).agg(
        count_distinct("person_name").alias("cast_name_count")
    )
    return null_safe_join(totals, name_counts, keys, "left").fillna(
        0, ["total_minutes", "cast_name_count"]
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return compute_genre_lift(
        get_non_null_genres(read_table(spark, data_dir, "raw_shows"))
    )


def top_cast_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each genre's twenty most frequently cast people, keeping ties."""
    shows, cast = read_tables(spark, data_dir, "raw_shows", "raw_cast")
    return get_top_people_by_genre(get_non_null_genres(shows), distinct_credits(cast))


def cast_makeup_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and shows by genre, gender and country, with subtotals."""
    shows, cast = read_tables(spark, data_dir, "raw_shows", "raw_cast")
    return summarize_cast_demographics(get_non_null_genres(shows), clean_cast(cast))


def fact_genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact table by genre and air year without double counting."""
    shows, episodes, cast = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    return summarize_genre_years(
        get_show_genres(shows), clean_episodes(episodes), clean_cast(cast)
    )

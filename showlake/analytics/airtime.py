"""Airtime aggregates by channel, language and person.

Episodes are pre-aggregated per show to avoid join skew: even a show with a third of all episodes joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    try_divide,
    zeroifnull,
)

from showlake.functions.numbers import decimal_sum
from showlake.functions.text import UNKNOWN
from showlake.operators.dedupe import get_weighted_mode
from showlake.operators.ranking import with_rank
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import (
    clean_episodes,
    distinct_credits,
    get_latest_shows,
    clean_rating,
    with_air_date,
)
from showlake.scratch import materialize
from showlake.sources.delivered import read_tables

# Maps each channel kind to its struct column in the shows table.
CHANNEL_KINDS = {"network": "network", "web": "webchannel"}


def rank_channels_by_show_count(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rank networks and web channels by show count, with episode count, mean runtime and mean show rating."""
    channel_keys = ["channel_kind", "channel_id"]
    show_stats = episodes.groupBy("show_id").agg(
        count("*").alias("episodes"),
        count("runtime").alias("timed"),
        decimal_sum("runtime").alias("minutes"),
    )
    channels = (
        F.struct(lit(kind), f"{struct}.id", f"{struct}.name")
        for kind, struct in CHANNEL_KINDS.items()
    )
    show_channels = shows.join(show_stats, "show_id", "left").select(
        *show_stats.columns,
        clean_rating("rating.average").alias("rating"),
        inline(array(*channels)).alias(*channel_keys, "channel_name"),
    )
    show_channels = materialize(show_channels.dropna(subset="channel_id"))

    totals = show_channels.groupBy(*channel_keys).agg(
        count("*").alias("show_count"),
        zeroifnull(F.sum("episodes")).alias("episode_count"),
        try_divide(F.sum("minutes").cast("double"), F.sum("timed")).alias(
            "avg_runtime"
        ),
        avg("rating").alias("avg_show_rating"),
    )
    channel_names = get_weighted_mode(
        show_channels.dropna(subset="channel_name"), channel_keys, "channel_name"
    )
    ranked = with_rank(
        totals, "show_count", "channel_rank", dense=True, within=["channel_kind"]
    )
    return channel_names.join(ranked, channel_keys, "right")


def compute_language_growth(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Count episodes and shows by language and air year, with each language's running total and yearly share."""
    show_years = with_air_date(episodes).groupBy("show_id", "airdate_year").count()
    language_years = (
        show_years.join(shows.select("show_id", "language"), "show_id", "left")
        .fillna({"language": UNKNOWN})
        .groupBy("language", "airdate_year")
        .agg(
            F.sum("count").alias("episode_count"), count("show_id").alias("show_count")
        )
    )
    total_episodes = F.sum("episode_count")
    return language_years.withColumns(
        {
            "running_episodes": total_episodes.over(
                Window.partitionBy("language").orderBy("airdate_year")
            ),
            "year_share": col("episode_count")
            / total_episodes.over(Window.partitionBy("airdate_year")),
        }
    )


def rank_people_by_screen_time(credits: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rank people by the total runtime of their shows, with episode counts and first and last air dates."""
    show_stats = (
        with_air_date(episodes)
        .groupBy("show_id")
        .agg(
            count("*").alias("episodes"),
            F.sum("runtime").alias("minutes"),
            F.min("airdate_date").alias("first_aired"),
            F.max("airdate_date").alias("last_aired"),
        )
    )
    person_stats = (
        skew_join(credits, materialize(show_stats), ["show_id"], "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("show_count"),
            zeroifnull(F.sum("episodes")).alias("episode_count"),
            zeroifnull(F.sum("minutes")).alias("total_minutes"),
            F.min("first_aired").alias("first_aired"),
            F.max("last_aired").alias("last_aired"),
        )
    )
    return with_rank(
        materialize(person_stats), "total_minutes", "minutes_rank", rank_type="bigint"
    )


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare networks and web channels by shows, episodes, runtime and rating."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    return rank_channels_by_show_count(
        get_latest_shows(shows), clean_episodes(episodes)
    )


def language_year_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue growth by language and air year."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    return compute_language_growth(get_latest_shows(shows), clean_episodes(episodes))


def cast_screen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by the total episode minutes of their shows."""
    episodes, cast = read_tables(spark, data_dir, "raw_episodes", "raw_cast")
    return rank_people_by_screen_time(distinct_credits(cast), clean_episodes(episodes))

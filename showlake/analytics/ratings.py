"""Episode rating analytics. Ratings outside the ten-point scale are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, zeroifnull

from showlake.operators.ranking import rank_distinct_values
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import clean_episodes, clean_rating
from showlake.scratch import materialize
from showlake.sources.delivered import read_table


def rank_ratings(episodes: DataFrame) -> DataFrame:
    """Compute the overall rank, overall dense rank and within-show rank of each rated silver episode."""
    rating_col = "rating_average"
    rated = materialize(
        episodes.filter(clean_rating().isNotNull()).select(
            "episode_id", "show_id", rating_col
        )
    )
    overall_ranks = rank_distinct_values(rated, rating_col).toDF(
        rating_col, "overall_rank", "overall_dense_rank"
    )
    # Each window partition contains a show's distinct ratings rather than all of its episodes.
    window = (
        Window.partitionBy("show_id")
        .orderBy(desc(rating_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    show_rank = (zeroifnull(F.sum("count").over(window)) + 1).alias("show_rank")
    per_show_ranks = materialize(
        rated.groupBy("show_id", rating_col)
        .count()
        .select("show_id", rating_col, show_rank)
    )
    ranked = skew_join(
        rated, per_show_ranks, ["show_id", rating_col], "left", null_safe=True
    )
    ranked = skew_join(ranked, overall_ranks, [rating_col], "left", sized_by=rated)
    return ranked.select(
        *rated.columns, "overall_rank", "overall_dense_rank", "show_rank"
    )


def compute_rating_trend(episodes: DataFrame) -> DataFrame:
    """Compute each rated season's mean rating, the previous rated season's mean, and the show's running mean."""
    seasons = (
        episodes.dropna(subset=["show_id", "season"])
        .filter(clean_rating().isNotNull())
        .groupBy("show_id", "season")
        .agg(
            count("*").alias("rated_episodes"), F.sum("rating_average").alias("points")
        )
        .withColumn("avg_rating", col("points") / col("rated_episodes"))
    )
    window = Window.partitionBy("show_id").orderBy("season")
    return seasons.withColumns(
        {
            "previous_season": lag("season").over(window),
            "previous_avg_rating": lag("avg_rating").over(window),
            "running_avg_rating": F.sum("points").over(window)
            / F.sum("rated_episodes").over(window),
        }
    ).drop("points")


def episode_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated episode in the whole catalogue and within its show."""
    return rank_ratings(clean_episodes(read_table(spark, data_dir, "raw_episodes")))


def season_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season rating trend for each show."""
    return compute_rating_trend(
        clean_episodes(read_table(spark, data_dir, "raw_episodes"))
    )

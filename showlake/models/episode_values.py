"""Models of episode runtime and rating.

An episode is best predicted from the other episodes of its show, but there are far too many shows to fit one
coefficient each. Both models therefore aggregate episodes into small groups, estimate one value per group
with fallbacks for sparse groups, and join the estimates back to the episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    percentile,
    regr_intercept,
    regr_slope,
    sqrt,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from showlake.models.evaluation import report_score, assign_split
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import (
    MAX_RATING,
    MAX_RUNTIME,
    MIN_RATING,
    MIN_RUNTIME,
    clean_episodes,
    get_latest_shows,
    clean_runtime,
    clean_rating,
)
from showlake.scratch import materialize
from showlake.sources.delivered import read_tables
from showlake.tables.lakehouse import Lakehouse

# Fallback predictions when there is no training data.
DEFAULT_RUNTIME = 30.0
DEFAULT_RATING = 5.0

# A group's rating offset is shrunk towards zero as if it had this many extra episodes with zero residual.
PRIOR_EPISODES = 3


def _normalized_episode_type() -> Column:
    return lower(trim("episode_type")).alias("kind")


def _training_value(column: str) -> Column:
    return when(col("split") == "train", col(column))


def _clamp_and_round(value: Column, low: float, high: float) -> Column:
    return F.round(least(greatest(value, lit(float(low))), lit(float(high))), 3)


def predict_runtimes(episodes: DataFrame, shows: DataFrame) -> DataFrame:
    """Return ``split``, ``runtime``, ``predicted_runtime`` and the ``baseline`` prediction for each silver episode.

    The prediction is the show's median runtime times a factor for the episode type (specials run longer). A
    show without training episodes falls back to its listed runtime, and then to the global median.
    """
    split = assign_split("episode_id", clean_runtime().isNotNull(), "fill")
    examples = materialize(
        episodes.select(
            "episode_id",
            "show_id",
            _normalized_episode_type(),
            "runtime",
            split.alias("split"),
        )
    )
    # Known runtimes have at most 600 distinct values, which bounds the aggregation state of each exact median below.
    histogram = materialize(
        examples.groupBy(
            "show_id", "kind", _training_value("runtime").alias("minutes")
        ).count()
    )

    def weighted_median(value: Column | str) -> Column:
        return percentile(value, 0.5, col("count"))

    global_median = lit(
        histogram.select(weighted_median("minutes")).first()[0] or DEFAULT_RUNTIME
    )
    show_medians = histogram.groupBy("show_id").agg(
        weighted_median("minutes").alias("usual")
    )
    listed_runtimes = shows.select("show_id", clean_runtime().alias("listed"))
    histogram = materialize(
        histogram.join(show_medians, "show_id", "left").join(
            listed_runtimes, "show_id", "left"
        )
    )
    type_factors = histogram.groupBy("kind").agg(
        weighted_median(F.round(col("minutes") / col("usual"), 2)).alias("factor")
    )

    predicted_minutes = coalesce("usual", "listed", global_median) * coalesce(
        "factor", lit(1.0)
    )
    estimates = skew_join(
        histogram.drop("minutes", "count").distinct(), type_factors, ["kind"]
    ).select(
        "show_id",
        "kind",
        _clamp_and_round(predicted_minutes, MIN_RUNTIME, MAX_RUNTIME).alias(
            "predicted_runtime"
        ),
    )
    predictions = skew_join(
        examples, materialize(estimates), ["show_id", "kind"], null_safe=True
    )
    return predictions.select(
        "episode_id",
        "split",
        "runtime",
        "predicted_runtime",
        global_median.alias("baseline"),
    )


def predict_ratings(episodes: DataFrame, shows: DataFrame) -> DataFrame:
    """Return ``split``, valid ``rating_average``, ``predicted_rating`` and ``baseline`` for each silver episode.

    A regression on the show's own rating gives the initial estimate, which is then corrected with shrunken mean
    residuals by episode type, show and season, in that order.
    """
    group_keys = ["show_id", "season", "kind"]
    examples = episodes.select(
        "episode_id",
        "show_id",
        "season",
        _normalized_episode_type(),
        clean_rating().alias("rating_average"),
        assign_split("episode_id", clean_rating().isNotNull(), "unrated").alias(
            "split"
        ),
    )
    examples = materialize(examples)
    train_rating = _training_value("rating_average")
    group_stats = examples.groupBy(*group_keys).agg(
        count(train_rating).alias("rated"), avg(train_rating).alias("observed")
    )
    listed_ratings = shows.select(
        "show_id", clean_rating("rating.average").alias("listed")
    )
    group_stats = materialize(group_stats.join(listed_ratings, "show_id", "left"))

    global_mean, slope, intercept = group_stats.select(
        coalesce(
            try_divide(F.sum(col("rated") * col("observed")), F.sum("rated")),
            lit(DEFAULT_RATING),
        ),
        regr_slope("observed", "listed"),
        regr_intercept("observed", "listed"),
    ).first()
    group_stats = group_stats.withColumn(
        "estimate",
        coalesce(col("listed") * lit(slope) + lit(intercept), lit(global_mean)),
    )
    for correction_keys in (["kind"], ["show_id"], ["show_id", "season"]):
        group_stats = _apply_residual_correction(group_stats, correction_keys)

    estimates = group_stats.select(
        *group_keys,
        _clamp_and_round(col("estimate"), MIN_RATING, MAX_RATING).alias(
            "predicted_rating"
        ),
    )
    predictions = skew_join(examples, estimates, group_keys, null_safe=True)
    return predictions.select(
        "episode_id",
        "split",
        "rating_average",
        "predicted_rating",
        lit(global_mean).alias("baseline"),
    )


def _apply_residual_correction(group_stats: DataFrame, keys: list[str]) -> DataFrame:
    """Add the shrunken mean residual per ``keys`` to each estimate. Rows with a null key are unchanged."""
    residual_sum = F.sum(col("rated") * (col("observed") - col("estimate")))
    offsets = group_stats.groupBy(*keys).agg(
        (residual_sum / (F.sum("rated") + PRIOR_EPISODES)).alias("offset")
    )
    corrected = skew_join(group_stats, offsets, keys, "left").withColumn(
        "estimate", col("estimate") + zeroifnull("offset")
    )
    return materialize(corrected.drop("offset"))


def episode_runtime_imputation(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Predict every episode's runtime to impute missing and implausible values, and report the holdout error."""
    house = house or Lakehouse.scratch(spark)
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    predictions = predict_runtimes(clean_episodes(episodes), get_latest_shows(shows))
    stored = house.gold.table("predicted_runtimes").overwrite(predictions).read()
    mae_exprs = (
        avg(F.abs(col(prediction_col) - col("runtime")))
        for prediction_col in ("predicted_runtime", "baseline")
    )
    report_score(
        house,
        "episode_runtime",
        "mean absolute error",
        stored.filter(col("split") == "test"),
        *mae_exprs,
    )
    return stored.drop("baseline")


def episode_rating_model(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Predict a rating for every episode, including unrated ones, and report the holdout error."""
    house = house or Lakehouse.scratch(spark)
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    predictions = predict_ratings(clean_episodes(episodes), get_latest_shows(shows))
    stored = house.gold.table("predicted_ratings").overwrite(predictions).read()
    errors = (
        col(prediction_col) - col("rating_average")
        for prediction_col in ("predicted_rating", "baseline")
    )
    rmse_exprs = (sqrt(avg(error**2)) for error in errors)
    report_score(
        house,
        "episode_rating",
        "root mean squared error",
        stored.filter(col("split") == "test"),
        *rmse_exprs,
    )
    return stored.drop("baseline")

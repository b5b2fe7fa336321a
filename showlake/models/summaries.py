"""A naive Bayes-style classifier that predicts a genre from a show's summary.

The model is a sparse table of word-genre weights. Unlike a dense matrix in one process, it needs no limit
on vocabulary size or the number of genres, and common words that predict no genre add no scoring cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
)

from showlake.models.evaluation import report_score, assign_split
from showlake.operators.skew import skew_join
from showlake.plans.cleaning import get_latest_shows
from showlake.scratch import materialize
from showlake.sources.delivered import read_table
from showlake.tables.lakehouse import Lakehouse

# Minimum ratio of observed to expected co-occurrences for a word to be predictive of a genre.
MIN_LIFT = 1.5

# Added to the observed and expected counts so that a few chance co-occurrences carry little weight.
SMOOTHING = 0.5


def distinct_words(html_col: str) -> Column:
    """Strip HTML tags and tokenise the full text into distinct lowercase words."""
    text = lower(regexp_replace(html_col, r"<[^<>]*>", " "))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so sums are order-independent and identical summaries score equally."""
    return floor(log(value) * 1_000_000)


def compute_word_weights(train_df: DataFrame, genre_counts: DataFrame) -> DataFrame:
    """Return the log lift (``gain``) and log genre count (``prior``) for each predictive word-genre pair."""
    cooccurrences = (
        train_df.select("labels", explode("words").alias("word"))
        .select("word", explode("labels").alias("genre"))
        .groupBy("word", "genre")
        .agg(count("*").alias("seen"))
    )
    genre_share = col("count") / genre_counts.select(F.sum("count")).scalar()
    expected = F.sum("seen").over(Window.partitionBy("word")) * genre_share
    with_expected = skew_join(
        materialize(cooccurrences), genre_counts, ["genre"]
    ).withColumn("expected", expected)
    return with_expected.filter(col("seen") >= MIN_LIFT * col("expected")).select(
        "word",
        "genre",
        _fixed_point_log(
            (col("seen") + SMOOTHING) / (col("expected") + SMOOTHING)
        ).alias("gain"),
        _fixed_point_log(col("count")).alias("prior"),
    )


def select_top_genres(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the highest-scoring genre for each show with at least one predictive word."""
    matched_weights = skew_join(
        examples.select("show_id", explode("words").alias("word")), weights, ["word"]
    )
    scores = matched_weights.groupBy("show_id", "genre").agg(
        (F.max("prior") + F.sum("gain")).alias("score")
    )
    return scores.groupBy("show_id").agg(
        F.min(struct(-col("score"), "genre"))["genre"].alias("predicted_genre")
    )


def predict_genres(shows: DataFrame) -> DataFrame:
    """Return each latest show's ``split``, ``labels``, ``predicted_genre`` and ``baseline`` (the most frequent genre)."""
    labels = coalesce(array_distinct(array_compact("genres")), array())
    split = assign_split("show_id", size(labels) > 0, "unlabelled")
    words = distinct_words("summary").alias("words")
    examples = materialize(
        shows.select("show_id", split.alias("split"), labels.alias("labels"), words)
    )
    train_df = examples.filter(col("split") == "train")
    genre_counts = materialize(
        train_df.select(explode("labels").alias("genre")).groupBy("genre").count()
    )
    weights = materialize(compute_word_weights(train_df, genre_counts))
    most_frequent_genre = (
        genre_counts.orderBy(desc("count"), "genre").limit(1).select("genre").scalar()
    )
    return (
        examples.select(
            "show_id", "split", "labels", most_frequent_genre.alias("baseline")
        )
        .join(select_top_genres(examples, weights), "show_id", "left")
        .withColumn("predicted_genre", coalesce("predicted_genre", "baseline"))
    )


def genre_from_summary(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Predict a genre for every show from its summary alone, and report the holdout hit rate."""
    house = house or Lakehouse.scratch(spark)
    predictions = predict_genres(
        get_latest_shows(read_table(spark, data_dir, "raw_shows"))
    )
    stored = house.gold.table("predicted_genres").overwrite(predictions).read()
    hits = (
        array_contains("labels", col(prediction_col)).cast("int")
        for prediction_col in ("predicted_genre", "baseline")
    )
    report_score(
        house,
        "genre_from_summary",
        "hit rate",
        stored.filter(col("split") == "test"),
        *map(avg, hits),
    )
    return stored.select("show_id", "split", "predicted_genre")

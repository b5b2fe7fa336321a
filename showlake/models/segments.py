"""K-means segmentation of shows by episode count, runtime and rating."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from showlake.plans.cleaning import clean_episodes, clean_runtime, clean_rating
from showlake.scratch import materialize
from showlake.sources.delivered import read_table

NUM_SEGMENTS = 8

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def show_traits(episodes: DataFrame) -> DataFrame:
    """Return each show's silver episode count and mean valid runtime and rating, dropping shows missing either mean."""
    features = episodes.groupBy("show_id").agg(
        count("*").alias("episode_count"),
        avg(clean_runtime()).alias("avg_runtime"),
        avg(clean_rating()).alias("avg_rating"),
    )
    return features.dropna()


def with_segment(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each show's k-means ``segment``, using standardised log episode count, runtime and rating."""
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    feature_cols = [log("episode_count"), col("avg_runtime"), col("avg_rating")]
    means, stddevs = features.select(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    scaled_cols = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(feature_cols, means, stddevs)
    ]
    feature_vectors = features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments, seed=1, maxIter=50, tol=0.005, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def show_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the shows into eight segments by number of episodes, runtime and rating."""
    return with_segment(
        show_traits(clean_episodes(read_table(spark, data_dir, "raw_episodes")))
    )

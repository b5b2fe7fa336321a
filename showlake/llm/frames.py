"""Shared DataFrame helpers: temporary column names, hash-based random values, sampling and running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from showlake.operators.sequences import with_running_totals
from showlake.operators.skew import Salting
from showlake.scratch import materialize
from showlake.session import get_shuffle_partitions

_BLOCKS_PER_TASK = 8


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``, ignoring case."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by a count clamped to at least 1, so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def uniform(seed: str, *cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic uniform value strictly between 0 and 1, independent across seeds."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2.0**52


def assign_block(spark: SparkSession, uniform_value: Column) -> Column:
    """Bucket uniform values into enough contiguous blocks to spread one key across all shuffle partitions."""
    return floor(uniform_value * _BLOCKS_PER_TASK * get_shuffle_partitions(spark))


def with_hot_key_salt(docs: DataFrame, salt_col: str) -> DataFrame:
    """Add ``salt_col`` with a distinct salt for each row of a hot ``doc_id``, including exact duplicates.

    The salt is null for all other rows, leaving their hashes unchanged. Duplicates are numbered consecutively, so
    their salts do not depend on the partitioning.
    """
    regular_df, hot_df = Salting.measure(docs, ["doc_id"]).separate(docs)
    regular_df = regular_df.withColumn(salt_col, lit(None).cast("long"))
    if hot_df is None:
        return regular_df
    order_cols = spark_partition_id().alias(
        "part"
    ), monotonically_increasing_id().alias("serial")
    materialized_df = materialize(
        hot_df.select(
            struct("*").alias("row"),
            xxhash64("doc_id", "text").alias("content"),
            *order_cols,
        )
    )
    numbered_df = with_running_totals(
        materialized_df, ["content"], "serial", col("part"), {"copy": lit(1)}
    )
    return regular_df.union(numbered_df.select("row.*", xxhash64("content", "copy")))


def exclusive_running_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows of a window. The caller must ensure each window partition is small."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample: the ``max_rows`` distinct rows with the lowest hashes, or all if there are fewer.

    Rows are prefiltered before the shuffle, so the final sort sees about twice ``max_rows`` at any input size.
    """
    sample_key = uniform("sample", *df.columns)
    (distinct_count,) = df.select(approx_count_distinct(sample_key)).first()
    return (
        df.filter(sample_key * distinct_count < 2 * max_rows + 100)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def sample_by_id(df: DataFrame, id_col: str, max_ids: int) -> DataFrame:
    """Sample the ids in ``id_col`` with ``sample_by_hash`` and return their rows. Only ids are shuffled."""
    return df.join(
        broadcast(sample_by_hash(df.select(id_col), max_ids)), id_col, "semi"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_docs`` documents labelled 0 or 1 in ``labels``.

    Only ids are sampled and broadcast, so unsampled texts are never shuffled. Duplicate ids resolve to the
    maximum label and the minimum text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sample_by_hash(matched_labels, max_docs)), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(sanitize_text()).alias("text")
    )

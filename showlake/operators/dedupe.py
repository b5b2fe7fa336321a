"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` for each key, treating null as a regular key value.

    Rows that tie on ``keys`` and ``order_cols`` must be exact duplicates. Spark plans this as a partial group limit:
    each task emits one row per key however often the key repeats, so hot keys don't skew the window. On wide rows
    it is also faster than ``max_by``, which has to sort as well and copies every column.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_weighted_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight: Column | int = 1
) -> DataFrame:
    """Return the value of ``column`` with the highest total weight per key, breaking ties by smallest value.

    Spark's ``mode`` keeps all of a key's distinct values in one task's memory; two plain aggregations avoid that.
    """
    counts = df.groupBy(*keys, column).agg(F.sum(lit(weight)).alias("_weight"))
    return counts.groupBy(*keys).agg(
        F.min(struct(-col("_weight"), column))[column].alias(column)
    )

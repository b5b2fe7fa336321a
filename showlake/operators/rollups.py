"""Exact distinct counts at every level of a hierarchy.

Spark's rollup copies each row once per level and per distinct count before it shuffles. This module instead sorts
each value's distinct leaf groups and counts a group only at the levels where it differs from the previous one.
These counts are additive, so the rollup itself runs on a small pre-aggregated table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)


def rollup_distinct_counts(
    df: DataFrame, levels: Sequence[str], count_cols: Mapping[str, Column]
) -> DataFrame:
    """Count the distinct non-null values of each of ``count_cols`` for every prefix of ``levels``, of length ``depth``.

    All ``count_cols`` must have the same type. A value's window holds one row per leaf group, however often it occurs.
    """
    unpivoted_values = explode(
        map_from_arrays(lit(list(count_cols)), array(*count_cols.values()))
    )
    distinct_values = (
        df.select(*levels, unpivoted_values.alias("count_name", "member"))
        .dropna(subset="member")
        .distinct()
    )

    window = Window.partitionBy("count_name", "member").orderBy(*levels)
    previous_levels = lag(struct(*levels)).over(window)
    first_changed_depth = when(col("before").isNull(), 0)
    for depth, level in enumerate(levels, start=1):
        first_changed_depth = first_changed_depth.when(
            ~col("before")[level].eqNullSafe(col(level)), depth
        )
    partial_counts = (
        distinct_values.withColumn("before", previous_levels)
        .groupBy(*levels, "count_name", first_changed_depth.alias("new_from"))
        .count()
    )

    grouping_cols = (
        when(col("depth") > index, col(level)).alias(level)
        for index, level in enumerate(levels)
    )
    totals = (
        F.sum(when(col("count_name") == name, col("count")).otherwise(0)).alias(name)
        for name in count_cols
    )
    exploded_depths = explode(sequence("new_from", lit(len(levels))))
    return (
        partial_counts.withColumn("depth", exploded_depths)
        .groupBy("depth", *grouping_cols)
        .agg(*totals)
    )

"""Window functions over sequences that may be too long for one task.

A standard window sorts all rows of a key in a single task. Here the caller supplies a ``bucket``: an expression that
is non-decreasing in the order column, such as a timestamp truncated to the hour. Each bucket is its own window
partition, and only one or two rows per bucket enter a second window that spans the buckets. For keys that are known
to be small, pass ``None`` as the bucket to use a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from showlake.operators.skew import null_safe_join
from showlake.scratch import materialize

RANGE_ID = "_range"
_BLOCK = "_block"


def with_range_id(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition ID as ``RANGE_ID``, for values with no natural bucket.

    The range boundaries are sampled, so the result is materialized to keep later reads consistent.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(RANGE_ID, spark_partition_id())
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column | None,
    columns: Sequence[str],
    *,
    name: str = "previous",
    descending: bool = False,
) -> DataFrame:
    """Add a struct column ``name`` with ``columns`` from the key's previous row, or null for its first row.

    ``order_col`` must be unique within a key.
    """
    ordering = desc(order_col) if descending else asc(order_col)
    bucket_window = Window.partitionBy(*keys, _BLOCK).orderBy(ordering)
    key_window = Window.partitionBy(*keys).orderBy(ordering)
    lag_expr = lag(struct(*columns))
    if bucket is None:
        return df.withColumn(name, lag_expr.over(key_window))

    lagged_df = df.withColumn(_BLOCK, bucket).withColumns(
        {
            name: lag_expr.over(bucket_window),
            "_ends_block": lead(lit(False), 1, True).over(bucket_window),
        }
    )
    is_boundary = col(name).isNull() | col("_ends_block")
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        name, coalesce(name, lag_expr.over(key_window))
    )
    return (
        lagged_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop(_BLOCK, "_ends_block")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column | None,
    measures: Mapping[str, Column],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add a running total per key for each named measure, including the current row. Nulls sort lowest.

    ``order_col`` must be unique within a key, and measures must not be null. With no keys, the totals are global.
    """
    sort_fn = desc if descending else asc

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_fn(order_col))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(expr).over(window) for name, expr in measures.items()}

    if bucket is None:
        return df.withColumns(build_running_sums(*keys))

    partial_df = df.withColumn(_BLOCK, bucket).withColumns(
        build_running_sums(*keys, _BLOCK)
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_fn(_BLOCK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals_df = partial_df.groupBy(*keys, _BLOCK).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
            for name in measures
        )
    )
    return (
        null_safe_join(
            partial_df,
            bucket_totals_df.select(*keys, _BLOCK, offsets.alias("_carried")),
            [*keys, _BLOCK],
        )
        .withColumns({name: col(name) + col("_carried")[name] for name in measures})
        .drop(_BLOCK, "_carried")
    )

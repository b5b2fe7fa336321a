"""Exact ranks over a whole table or very large groups, without shuffling their rows into a single partition.

A rank depends only on the row count of each value, so the rows are aggregated to a histogram, the histogram is
ranked with blockwise running totals, and the ranks are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from showlake.functions.numbers import log_bucket
from showlake.operators.sequences import with_running_totals
from showlake.operators.skew import skew_join
from showlake.scratch import materialize


def rank_distinct_values(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rank`` and ``dense_rank`` of each distinct numeric value per group, descending with nulls last.

    A block holds the distinct values of one ``log_bucket``. For counts that sum to a trillion, that is at most
    32,000 values in each of at most 29,000 blocks. The result is materialised so that Spark has accurate size statistics.
    """
    histogram = df.groupBy(*within, value_col).agg(count("*").alias("_ties"))
    increments = {"_reached": col("_ties"), "dense_rank": lit(1)}
    running_totals = with_running_totals(
        histogram, within, value_col, log_bucket(value_col), increments, descending=True
    )
    rank = (col("_reached") - col("_ties") + 1).alias("rank")
    return materialize(running_totals.select(*within, value_col, rank, "dense_rank"))


def with_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    dense: bool = False,
    within: Sequence[str] = (),
    rank_type: str = "int",
) -> DataFrame:
    """Add the descending rank of a numeric column. Ties share a rank and leave gaps unless ``dense`` is set.

    ``df`` is read twice, so it should be materialised. It is shuffled only if the rank table is too large to broadcast.
    """
    rank = col("dense_rank" if dense else "rank").cast(rank_type).alias(output_col)
    ranks = rank_distinct_values(df, value_col, within).select(*within, value_col, rank)
    return skew_join(df, ranks, [*within, value_col], "left", null_safe=True)


def top_n_with_ties(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows, including ties. Each task emits only its top ``n`` values, which avoids a full ranking."""
    df = materialize(df)
    # Wrapping the value in a struct makes null compare as the lowest value.
    cutoff = (
        df.orderBy(desc(value_col)).limit(n).select(F.min(struct(value_col))).scalar()
    )
    return df.filter(struct(value_col) >= cutoff)

"""Numeric expressions for exact arithmetic, logarithmic bucketing and Z-ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    log1p,
    nullif,
    rint,
    signum,
    when,
)


def decimal_sum(column: str) -> Column:
    """Sum a bigint column as a decimal to avoid overflow on extreme source values."""
    return F.sum(col(column).cast("decimal(20,0)"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimal places, or null if ``count`` is 0.

    Both inputs must be integers. The quotient is computed in integer hundredths, because a floating-point or
    fixed-scale mean can round the wrong way near a midpoint and change a rank.
    """
    dividend = F.abs(total.cast("decimal(32,0)")) * 200 + count
    divisor = nullif(count, lit(0)) * 2
    hundredths = (dividend - dividend % divisor) / divisor
    return (when(total < 0, -hundredths).otherwise(hundredths) / 100).cast("double")


def fixed_point_reciprocal(count_column: str) -> Column:
    """Return the reciprocal of a count in integer billionths, so that sums are order-independent."""
    return ceil(1_000_000_000 / col(count_column))


def log_bucket(column: str) -> Column:
    """Map a number to a logarithmic bucket. The mapping is non-decreasing, and each bucket is 0.1% wide."""
    return rint(signum(column) * log1p(F.abs(col(column).cast("double"))) * 1024)


def interleave_bits(columns: Sequence[str], num_bits: int) -> Column:
    """Return the Z-order value of non-negative ``num_bits``-bit columns. The first column is the most significant."""
    terms = (
        f"shiftleft(bigint(getbit(`{column}`, {bit})), {bit * len(columns) + offset})"
        for offset, column in enumerate(reversed(columns))
        for bit in range(num_bits)
    )
    return expr(" | ".join(terms))

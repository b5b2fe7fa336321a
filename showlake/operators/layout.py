"""Range clustering and Z-ordering for writes, so that reads can skip files using Parquet's min/max statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from showlake.functions.numbers import interleave_bits
from showlake.operators.sequences import RANGE_ID, with_range_id, with_running_totals
from showlake.scratch import materialize

Z_KEY = "z_key"
Z_BITS = 10
Z_BUCKETS = 1 << Z_BITS


def cluster_by(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    files: int | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Range-partition and sort by ``keys``. Without ``files``, adaptive query execution sizes the partitions.

    A hash of ``spread_by`` (by default the whole row) breaks ties, so a hot key spans adjacent partitions and
    two ranges overlap on at most a boundary value.
    """
    partition_exprs = [*keys, xxhash64(*(spread_by or rows.columns))]
    partitioned = (
        rows.repartitionByRange(files, *partition_exprs)
        if files
        else rows.repartitionByRange(*partition_exprs)
    )
    return partitioned.sortWithinPartitions(*keys)


def z_order_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows along a Z-order curve over integer columns, so that a filter on any of them can skip files."""
    rows = materialize(rows)
    return ZOrderCurve.estimated(rows, columns).arrange(rows)


@dataclass(frozen=True)
class ZOrderCurve:
    """A Z-order curve over integer columns, each split into ``Z_BUCKETS`` equi-depth buckets.

    A value's bucket is the fraction of rows below it in 1024ths, which keeps the curve balanced however skewed
    the distribution is. ``starts`` holds the lower bound of each non-empty bucket: at most 1024 values per
    column, regardless of table size.
    """

    starts: Mapping[str, Mapping[int, int]]

    @classmethod
    def exact(cls, rows: DataFrame, columns: Sequence[str]) -> ZOrderCurve:
        """Build the curve from exact ranks, with nulls first. ``rows`` is read more than once."""
        histogram = (
            rows.unpivot([], list(columns), "column", "value")
            .groupBy("column", "value")
            .count()
        )
        cumulative_counts = with_running_totals(
            with_range_id(histogram, "column", "value"),
            ["column"],
            "value",
            col(RANGE_ID),
            {"reached": col("count")},
        )
        bucket = expr(f"(reached - count) * {Z_BUCKETS} div {max(rows.count(), 1)}")
        lower_bounds = (
            cumulative_counts.dropna(subset="value")
            .groupBy("column", bucket)
            .agg(F.min("value"))
        )
        starts: dict[str, dict[int, int]] = {column: {} for column in columns}
        for column, bucket_id, lower_bound in sorted(lower_bounds.collect()):
            starts[column][bucket_id] = lower_bound
        return cls(starts)

    @classmethod
    def estimated(cls, rows: DataFrame, columns: Sequence[str]) -> ZOrderCurve:
        """Build the curve from approximate quantiles of the non-null values, in one pass and without shuffling rows."""
        probabilities = _array_literal(
            (bucket_id / Z_BUCKETS for bucket_id in range(Z_BUCKETS)), "double"
        )
        quantiles = rows.select(
            *(percentile_approx(column, probabilities) for column in columns)
        ).first()

        def deduplicate_bounds(values: list[int]) -> dict[int, int]:
            return {
                bucket_id: value
                for bucket_id, value in enumerate(values)
                if bucket_id == 0 or value != values[bucket_id - 1]
            }

        return cls(
            {
                column: deduplicate_bounds(values or [])
                for column, values in zip(columns, quantiles)
            }
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_bucket`` for each column of the curve, and ``Z_KEY``, which interleaves their bits."""
        buckets = {
            f"{column}_bucket": _find_bucket(column, starts)
            for column, starts in self.starts.items()
        }
        return rows.withColumns(buckets).withColumn(
            Z_KEY, interleave_bits(list(buckets), Z_BITS)
        )

    def arrange(self, rows: DataFrame, files: int | None = None) -> DataFrame:
        """Range-partition and sort rows by their Z-order key."""
        return cluster_by(
            self.locate(rows).select(*rows.columns, Z_KEY), [Z_KEY], files=files
        ).drop(Z_KEY)


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one SQL string, because ``lit`` costs several JVM calls per element."""
    return expr(f"cast(array({', '.join(map(str, values))}) as array<{element_type}>)")


def _find_bucket(column: str, starts: Mapping[int, int]) -> Column:
    """Binary search for the last bucket that starts at or below the value. Nulls map to bucket 0."""
    lower_bounds = _array_literal(starts.values(), "bigint")
    bucket_ids = _array_literal([0, *starts], "int")
    strides = _array_literal((1 << bit for bit in range(Z_BITS, -1, -1)), "int")

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride - 1) <= col(column), index + stride
        ).otherwise(index)

    return get(bucket_ids, aggregate(strides, lit(0), advance))

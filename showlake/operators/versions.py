"""Operators on tables that hold multiple versions of each record, ordered by ``ingest_time``.

Duplicate versions count once, and comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from showlake.operators.sequences import (
    RANGE_ID,
    with_previous_row,
    with_range_id,
    with_running_totals,
)
from showlake.operators.skew import Salting
from showlake.scratch import materialize

_INGEST_TIME = "ingest_time"


def value_changes(versions: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Return each version that changes a tracked column, with the prior values in the ``previous`` struct."""
    change_dfs = (
        df.dropna(subset="previous").drop(RANGE_ID)
        for df, _ in _find_changed_versions(versions, key, tracked)
    )
    return reduce(DataFrame.unionByName, change_dfs)


def validity_periods(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods per key, numbered from 1. The current period has a null ``valid_to``."""

    def build_periods(changes_df: DataFrame, bucket: Column | None) -> DataFrame:
        with_next_df = with_previous_row(
            changes_df.drop("previous"),
            [key],
            _INGEST_TIME,
            bucket,
            [_INGEST_TIME],
            name="next",
            descending=True,
        )
        return with_running_totals(
            with_next_df, [key], _INGEST_TIME, bucket, {"version_no": lit(1)}
        ).select(
            key,
            col("version_no").cast("int"),
            *tracked,
            col(_INGEST_TIME).alias("valid_from"),
            col("next")[_INGEST_TIME].alias("valid_to"),
        )

    return reduce(
        DataFrame.unionByName,
        (
            build_periods(*part)
            for part in _find_changed_versions(versions, key, tracked)
        ),
    )


def latest_known(column: str) -> Column:
    """Return an aggregate expression for the latest non-null value, breaking ties by the greatest value."""
    return F.max(when(col(column).isNotNull(), struct(_INGEST_TIME, column)))[
        column
    ].alias(column)


def _find_changed_versions(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> Iterator[tuple[DataFrame, Column | None]]:
    """Yield initial and changed versions with the bucket for later windows: non-skewed keys first, then hot keys.

    Non-skewed keys need a single shuffle. Only the versions of hot keys are deduplicated and range-partitioned.
    """

    def detect_changes(df: DataFrame, bucket: Column | None) -> DataFrame:
        lagged_df = with_previous_row(df, [key], _INGEST_TIME, bucket, tracked)
        return lagged_df.filter(~col("previous").eqNullSafe(struct(*tracked)))

    non_skewed_df, skewed_df = Salting.measure(versions, [key]).separate(
        versions.select(key, _INGEST_TIME, *tracked)
    )
    yield detect_changes(non_skewed_df, None), None
    if skewed_df is not None:
        yield materialize(
            detect_changes(
                with_range_id(skewed_df.distinct(), key, _INGEST_TIME), col(RANGE_ID)
            )
        ), col(RANGE_ID)

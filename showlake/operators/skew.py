"""Salted joins and aggregations that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle. It does nothing
when the other side was just aggregated by the join key, which is typical of a lookup table, and it can't detect
join fan-out. These operators count the rows per key and salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from showlake.scratch import materialize
from showlake.session import get_int_setting

SLICE_ROWS_SETTING = "spark.showlake.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Maximum number of hot keys to broadcast. Larger sets are joined without a broadcast hint.
BROADCAST_HOT_KEYS = 100_000

SALT = "_salt"
_NUM_SALTS = "_slices"


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Salting:
    """A plan for splitting a table's hot keys into salt buckets.

    Hot-key rows get ``SALT`` values starting at 1, and all other rows get 0. With no hot keys, rows are unchanged.
    """

    keys: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], slice_rows: int | None = None
    ) -> Salting:
        """Detect hot keys eagerly, so that both sides of a join, and any retry, use the same salt buckets."""
        slice_rows = slice_rows or get_int_setting(
            rows.sparkSession, SLICE_ROWS_SETTING, DEFAULT_SLICE_ROWS
        )
        salt_counts_df = rows.groupBy(*keys).agg(
            ceil(count("*") / slice_rows).alias(_NUM_SALTS)
        )
        hot_keys_df = materialize(salt_counts_df.filter(col(_NUM_SALTS) > 1))
        if hot_keys_df.isEmpty():
            return cls(keys, None)
        return cls(
            keys,
            (
                broadcast(hot_keys_df)
                if hot_keys_df.count() <= BROADCAST_HOT_KEYS
                else hot_keys_df
            ),
        )

    @classmethod
    def for_lookup(
        cls, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> Salting:
        """Detect hot keys unless Spark can broadcast ``lookup_df``, in which case ``rows`` won't be shuffled."""
        return cls(keys, None) if can_broadcast(lookup_df) else cls.measure(rows, keys)

    @property
    def slice_keys(self) -> list[str]:
        """The key columns, plus ``SALT`` if there are hot keys."""
        return [*self.keys] if self.hot is None else [*self.keys, SALT]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its content, so that task retries are deterministic."""
        return self._salted(
            rows, zeroifnull(pmod(xxhash64(*rows.columns), col(_NUM_SALTS)) + 1)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(
            rows, explode(coalesce(sequence(lit(1), col(_NUM_SALTS)), array(lit(0))))
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Salt ``rows``, replicate ``lookup_df`` and join them on the salted key."""
        left_df = self.scatter(rows)
        right_df = self.replicate(lookup_df)
        on = self.slice_keys
        return (
            null_safe_join(left_df, right_df, on, how)
            if null_safe
            else left_df.join(right_df, on, how)
        ).drop(SALT)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-skewed and skewed rows. The latter is ``None`` if there are no hot keys."""
        if self.hot is None:
            return rows, None
        non_skewed_df, skewed_df = (
            null_safe_join(rows, self.hot, self.keys, how) for how in ("anti", "semi")
        )
        return non_skewed_df, skewed_df

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return rows
        return (
            null_safe_join(rows, self.hot, self.keys, "left")
            .withColumn(SALT, salt)
            .drop(_NUM_SALTS)
        )


def can_broadcast(rows: DataFrame, size_factor: int = 1) -> bool:
    """Check if the optimizer's size estimate times ``size_factor`` is within the broadcast threshold. Runs no job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) * size_factor <= threshold


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_df`` that has few rows per key.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, the hot keys of ``rows``
    (including the null key) are salted. ``how`` is inner, left, semi or anti. Exact duplicates get the same
    salt, so deduplicate or aggregate them first. If ``rows`` is expensive to compute, pass any DataFrame with a
    similar key distribution as ``sized_by`` to count the keys there instead; this never changes the result.
    """
    salting = Salting.for_lookup(
        rows if sized_by is None else sized_by, lookup_df, keys
    )
    return salting.join(rows, lookup_df, how, null_safe=null_safe)


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    slice_rows: int = 1_000,
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key, salting the left side's hot keys.

    Fan-out makes even modest keys expensive, so the salt buckets are small. A broadcast would not spread the work.
    """
    salting = Salting.measure(left_df, keys, slice_rows)
    if salting.hot is None:
        return left_df.join(right_df, list(keys))
    return (
        salting.scatter(left_df)
        .join(salting.replicate(right_df).hint("merge"), salting.slice_keys)
        .drop(SALT)
    )


def collect_salted_arrays(
    rows: DataFrame, keys: Sequence[str], name: str, size: int
) -> DataFrame:
    """Collect non-key columns into an array ``name`` per key. A hot key gets several arrays of about ``size`` items."""
    salting = Salting.measure(rows, keys, size)
    item = struct(*(column for column in rows.columns if column not in keys))
    return (
        salting.scatter(rows)
        .groupBy(*salting.slice_keys)
        .agg(collect_list(item).alias(name))
        .drop(SALT)
    )

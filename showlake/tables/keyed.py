"""Key-based merges into stored tables. They scan a table's key columns and write only the changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, isnull, sort_array, struct

from showlake.operators.dedupe import get_latest_per_key
from showlake.operators.skew import null_safe_join, skew_join
from showlake.scratch import materialize
from showlake.tables.catalog import Table
from showlake.tables.copies import KEY_NAMES, Snapshot

# The column that orders the versions of a record.
VERSION = "_version"


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct keys in ``keys_df``, using null-safe equality."""
    return skew_join(df, keys_df, keys_df.columns, "semi", null_safe=True)


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``: the complement of ``semi_join_keys``."""
    return skew_join(df, keys_df, keys_df.columns, "anti", null_safe=True)


def diff_snapshots(earlier: Snapshot, later: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the rows removed and the rows added between two snapshots of a table.

    Rows that both snapshots read from the same position in the same file are excluded. After an overwrite or any
    other change to the earlier parts, both snapshots are returned in full.
    """
    remaining_df = earlier.read()
    num_shared_parts = len(earlier.parts)
    if list(later.parts[:num_shared_parts]) != list(earlier.parts):
        return remaining_df, later.read()
    delta = replace(later, parts=later.parts[num_shared_parts:])
    removed_df = remaining_df.limit(0)
    for names in delta.key_names:
        keys_df = (
            delta.stored_keys()
            .filter(col(KEY_NAMES) == names)
            .select(*names.split(","))
            .distinct()
        )
        removed_df = removed_df.unionByName(semi_join_keys(remaining_df, keys_df))
        if names != delta.key_names[-1]:
            remaining_df = anti_join_keys(remaining_df, keys_df)
    return removed_df, delta.read() if delta.parts else removed_df


@dataclass(frozen=True)
class Upsert:
    """A pending upsert by key, in which the record with the latest ``VERSION`` replaces the entire row.

    ``compared`` holds the latest incoming version per key, with the key's existing rows, latest first, in ``previous``.
    Write downstream tables before calling ``commit``, after which the old values are no longer available.
    """

    table: Table
    keys: Sequence[str]
    compared: DataFrame

    @classmethod
    def plan(
        cls,
        table: Table,
        versions: DataFrame,
        keys: Sequence[str],
        prev_cols: Sequence[str] = (),
    ) -> Upsert:
        """Compare ``versions`` with the table, collecting the existing values of ``prev_cols`` in ``previous``.

        Only those columns, the keys and ``VERSION`` are read from the table.
        """
        target_df = table.read()
        latest_df = materialize(get_latest_per_key(versions, keys, [VERSION]))
        matched = null_safe_join(
            target_df, latest_df.select(*keys), keys, "semi"
        ).groupBy(*keys)
        prev_df = matched.agg(
            sort_array(collect_list(struct(VERSION, *prev_cols)), asc=False).alias(
                "previous"
            )
        )
        return cls(
            table, keys, materialize(null_safe_join(latest_df, prev_df, keys, "left"))
        )

    @property
    def changes(self) -> DataFrame:
        """The ``compared`` rows that have a new key or a newer version than the stored one."""
        return self.compared.filter(
            isnull("previous") | (col(VERSION) > col("previous")[0][VERSION])
        )

    def merged(self) -> DataFrame:
        """Return the table's rows as they will be after the commit."""
        unchanged_df = null_safe_join(
            self.table.read(), self.changes.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(self.changes.drop("previous"))

    def touched(self, column: str) -> DataFrame:
        """Return the incoming and existing values of a column collected in ``previous``. May contain duplicates."""
        return self.compared.select(column).union(
            self.compared.select(explode(f"previous.{column}"))
        )

    def commit(self) -> None:
        """Write the changes to the table."""
        if not self.changes.isEmpty():
            self.table.replace(
                self.changes.select(*self.keys), self.changes.drop("previous")
            )


@dataclass(frozen=True)
class DerivedTable:
    """An incrementally maintained table, computed per key from all distinct input rows received for that key.

    Updates are idempotent and independent of arrival order.
    """

    inputs: Table
    outputs: Table
    key: str
    derive: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame) -> None:
        """Store new input rows and recompute their keys, which updates or retracts the earlier output."""
        df = materialize(df.distinct())
        existing_df = materialize(
            semi_join_keys(self.inputs.read(), df.select(self.key).distinct())
        )
        new_df = materialize(null_safe_join(df, existing_df, df.columns, "anti"))
        if not new_df.isEmpty():
            keys_df = new_df.select(self.key).distinct()
            self.outputs.replace(
                keys_df,
                self.derive(semi_join_keys(existing_df, keys_df).unionByName(new_df)),
            )
            self.inputs.append(new_df)

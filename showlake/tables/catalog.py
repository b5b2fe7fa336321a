"""Catalog schemas and their Parquet tables.

Spark's built-in overwrite deletes the old files before it writes the new ones: a failed job loses the table, and a
table can't be rewritten from itself. Here every write creates a new snapshot, which shares all unchanged files with
the previous one. An append or a replacement by key writes only its own rows, as an additional part of the table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import dropwhile, islice
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from showlake.filesystem import list_directory, get_directory_size, qualify_path
from showlake.operators.schema_rules import (
    column_types,
    enforce_schema,
    align_to_merged_schema,
)
from showlake.session import get_int_setting
from showlake.tables import sql_names
from showlake.tables.copies import (
    KEY_NAMES,
    KEYS_FOLDER,
    WRITE_ID,
    Snapshot,
    Part,
    delete_unreferenced_writes,
    identifier,
    new_write_folder,
    iter_snapshots,
)

# Once a table has this many parts, the newest ones are compacted before another is added.
MAX_PARTS_SETTING = "spark.showlake.maxParts"
DEFAULT_MAX_PARTS = 12

# How a write handles a schema mismatch: fail, merge the two schemas, or replace the stored schema.
SchemaMode = Literal["strict", "merge", "replace"]


class MissingTable(LookupError):
    """Raised when a job requires tables that have never been written."""


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch for idempotent appends. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Schema:
    """A namespace of tables. ``location`` defaults to its location in the catalog, or else to the warehouse."""

    spark: SparkSession
    name: str
    location: str | None = None

    def folder(self) -> str:
        """Return the directory that holds the schema's tables."""
        if not self.location and self.spark.catalog.databaseExists(
            identifier(self.name)
        ):
            return unquote(
                self.spark.catalog.getDatabase(identifier(self.name)).locationUri
            )
        default_location = (
            f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name.lower()}.db"
        )
        return qualify_path(self.spark, self.location or default_location)

    def create(self) -> None:
        """Create the schema in the catalog if it doesn't exist."""
        if not self.spark.catalog.databaseExists(identifier(self.name)):
            location = sql_names.quote_string_literal(self.folder())
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {identifier(self.name)} LOCATION {location}"
            )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table in this schema. The table need not exist yet."""
        return Table(self, name, partition_by)

    def tables(self) -> list[Table]:
        """List the tables stored in the schema's directory."""
        snapshots = (
            (name, self.table(name).current())
            for name in list_directory(self.spark, self.folder())
        )
        return [
            self.table(name, snapshot.partition_by)
            for name, snapshot in snapshots
            if snapshot
        ]


class Table:
    """A single-writer table, optionally partitioned by a non-null integer column.

    Every write is atomic and may read from the table itself.
    """

    def __init__(
        self, schema: Schema, name: str, partition_by: str | None = None
    ) -> None:
        self.spark = schema.spark
        self.schema = schema
        self.name = name
        self.full_name = f"{schema.name}.{name}"
        self.partition_by = partition_by
        self.home = f"{schema.folder()}/{name}"

    def copies(self) -> list[Snapshot]:
        """List the stored snapshots, newest first."""
        return list(iter_snapshots(self.spark, self.home))

    def current(self) -> Snapshot | None:
        """Return the latest snapshot, or ``None`` if no write has been committed."""
        return next(iter_snapshots(self.spark, self.home), None)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.current() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises ``MissingTable`` if the table doesn't exist."""
        return self._existing().read()

    def partitions(self) -> set[int]:
        """Return the partition values that have data files."""
        return {
            value for part in self._existing().parts for value in part.partitions or ()
        }

    def has(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from its source, has been appended since the last overwrite."""
        snapshot = self.current()
        return snapshot is not None and batch.number <= snapshot.batches.get(
            batch.source, batch.number - 1
        )

    def create(self, columns: str | StructType) -> Table:
        """Create an empty table if it doesn't exist."""
        return (
            self
            if self.exists()
            else self.overwrite(self.spark.createDataFrame([], columns).limit(0))
        )

    def overwrite(self, df: DataFrame, schema_mode: SchemaMode = "replace") -> Table:
        """Replace all rows and partitions."""
        snapshot = self.current()
        df = self._admit(df, snapshot, schema_mode)
        return self._publish(df, [self._write(df, snapshot)], {})

    def rewrite(self, df: DataFrame) -> Table:
        """Rewrite the table's existing rows into new files. Unlike an overwrite, this preserves appended batch IDs."""
        snapshot = self._existing()
        df = self._admit(df, snapshot, "strict")
        return self._publish(df, [self._write(df, snapshot)], snapshot.batches)

    def append(
        self,
        df: DataFrame,
        schema_mode: Literal["strict", "merge"] = "strict",
        batch: BatchId | None = None,
    ) -> Table:
        """Append rows, unless ``batch`` is already committed. Fields added by a schema merge are null in older rows."""
        if schema_mode == "replace":
            raise ValueError(
                "An append keeps the stored rows, so it can't replace their schema"
            )
        if batch and self.has(batch):
            return self
        snapshot = self.current()
        df = self._admit(df, snapshot, schema_mode)
        snapshot = snapshot and self._with_room(snapshot)
        parts, batches = (
            (snapshot.parts, dict(snapshot.batches)) if snapshot else ([], {})
        )
        if batch:
            batches[batch.source] = batch.number
        return self._publish(df, [*parts, self._write(df, snapshot)], batches)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> Table:
        """Delete the rows that match ``keys_df`` on its columns, using null-safe equality, and insert ``df``.

        This is merge-on-read: only the keys and new rows are written, and readers skip the old rows until compaction.
        """
        df = self._admit(df, self._existing(), "strict")
        key_names = ",".join(keys_df.columns)
        snapshot = self._with_room(self._existing())
        typed_keys = (
            col(name).cast(snapshot.schema[name].dataType) for name in keys_df.columns
        )
        part = self._write(
            df,
            snapshot,
            keys_df.select(*typed_keys, lit(key_names).alias(KEY_NAMES)),
            [key_names],
        )
        return self._publish(df, [*snapshot.parts, part], snapshot.batches)

    def delete(self, keys_df: DataFrame) -> Table:
        """Delete the rows that match ``keys_df``, by calling ``replace`` with no new rows."""
        return self.replace(keys_df, self.read().limit(0))

    def replace_partitions(self, df: DataFrame, partitions: Collection[int]) -> Table:
        """Overwrite ``partitions`` with ``df``, dropping any left empty. Other partitions are untouched."""
        snapshot = self._existing()
        targets = set(partitions)
        df = self._admit(df, snapshot, "strict")
        new_part = self._write(df, snapshot)
        if unexpected := set(new_part.partitions) - targets:
            raise ValueError(
                f"Rows for {self.full_name} fall outside the partitions to replace: {sorted(unexpected)}"
            )

        def drop_target_partitions(part: Part) -> Part:
            existing = set(part.partitions)
            return replace(
                part,
                partitions=sorted(existing - targets),
                dropped=[*part.dropped, *existing & targets],
            )

        # An emptied part is needed only for its delete keys, and only while an earlier part still has rows.
        earlier_parts = dropwhile(
            lambda part: not part.partitions,
            map(drop_target_partitions, snapshot.parts),
        )
        parts = [part for part in earlier_parts if part.partitions or part.key_names]
        return self._publish(df, [*parts, new_part], snapshot.batches)

    def expire(self, keep: int = 1) -> list[str]:
        """Delete files not referenced by the latest ``keep`` snapshots, skipping any write in progress.

        Only files written by this run are deleted. Unreferenced directories from earlier runs are returned, and left
        for the storage retention policy to remove.
        """
        if keep < 1:
            raise ValueError("The current copy must be kept")
        retained = list(islice(iter_snapshots(self.spark, self.home), keep))
        return delete_unreferenced_writes(retained) if retained else []

    def register(self) -> None:
        """Register the table in the Spark catalog under its full name. Called on every write."""
        self.schema.create()
        sql_names.register(self._existing(), self.schema.name, self.name)

    def _existing(self) -> Snapshot:
        if (snapshot := self.current()) is None:
            raise MissingTable(f"There is no table {self.full_name} in {self.home}")
        return snapshot

    def _admit(
        self, df: DataFrame, snapshot: Snapshot | None, schema_mode: SchemaMode
    ) -> DataFrame:
        """Validate and align ``df`` against the stored schema before anything is written."""
        if schema_mode not in ("strict", "merge", "replace"):
            raise ValueError(f"Unknown schema mode {schema_mode!r}")
        sql_names.get_replaceable_entry_type(
            self.spark, identifier(self.schema.name, self.name)
        )
        if snapshot is None or schema_mode == "replace":
            return df
        if schema_mode == "merge":
            return align_to_merged_schema(
                df, self.spark.createDataFrame([], snapshot.schema), self.full_name
            )
        expected_types = column_types(snapshot.schema)
        return enforce_schema(df, expected_types, self.full_name).select(
            *map(identifier, expected_types)
        )

    def _write(
        self,
        df: DataFrame,
        parent: Snapshot | None,
        keys_df: DataFrame | None = None,
        key_names: Sequence[str] = (),
    ) -> Part:
        write_dir = new_write_folder(self.spark, self.home, parent)
        df.write.parquet(write_dir.path, partitionBy=self.partition_by)
        if key_names:
            keys_df.write.parquet(f"{write_dir.path}/{KEYS_FOLDER}")
        partitions = None
        if self.partition_by:
            partitions = [
                int(name.split("=")[1])
                for name in list_directory(self.spark, write_dir.path)
                if "=" in name
            ]
        return Part(
            write_dir.name,
            get_directory_size(self.spark, write_dir.path),
            partitions,
            key_names=key_names,
        )

    def _publish(
        self, df: DataFrame, parts: list[Part], batches: dict[str, int]
    ) -> Table:
        fields = sorted(
            df.schema.toNullable(), key=lambda field: field.name == self.partition_by
        )
        parts[0] = replace(parts[0], key_names=())
        Snapshot(
            self.spark, self.home, StructType(fields), self.partition_by, parts, batches
        ).publish()
        self.register()
        return self

    def _with_room(self, snapshot: Snapshot) -> Snapshot:
        """Return the current snapshot, first compacting its newest parts into one if it has reached the part limit.

        Compaction is size-tiered: a part is merged only with newer ones of similar total size, so large parts are
        rarely rewritten.
        """
        if snapshot.partition_by != self.partition_by:
            raise ValueError(
                f"{self.full_name} is partitioned by {snapshot.partition_by}, not {self.partition_by}"
            )
        max_parts = max(
            2, get_int_setting(self.spark, MAX_PARTS_SETTING, DEFAULT_MAX_PARTS)
        )
        if len(snapshot.parts) < max_parts:
            return snapshot
        self.expire(keep=max_parts)
        start = len(snapshot.parts) - 2
        sizes = [part.size for part in snapshot.parts]
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        to_compact = replace(snapshot, parts=snapshot.parts[start:])
        partition_columns = [self.partition_by] if self.partition_by else []
        df = to_compact.read().hint("rebalance", *partition_columns)
        if sort_columns := [*partition_columns, *to_compact.key_schema.names[:-1]]:
            df = df.sortWithinPartitions(*sort_columns)
        if start and to_compact.key_names:
            part = self._write(
                df,
                snapshot,
                to_compact.stored_keys().drop(WRITE_ID).distinct(),
                to_compact.key_names,
            )
        else:
            part = self._write(df, snapshot)
        return self._publish(
            df, [*snapshot.parts[:start], part], snapshot.batches
        )._existing()


def require_tables(tables: Iterable[Table]) -> None:
    """Raise ``MissingTable`` listing any of the tables that don't exist."""
    if missing := [table.full_name for table in tables if not table.exists()]:
        raise MissingTable(
            f"These tables have never been written: {', '.join(missing)}"
        )

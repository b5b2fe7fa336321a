"""Table snapshots and their storage layout.

Every write goes to a new numbered directory under the table directory, and commits by adding a small manifest: the
schema, and the directories that now make up the table. The newest directory with a manifest is the current snapshot.
A table can therefore be loaded from its path alone, and failed or in-progress writes are never visible.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from showlake.filesystem import ManagedDirectory, list_directory, read_text, write_text

# Write directories are named as partitions of this column, so a scan exposes the write that produced each row.
WRITE_ID = "_write"
KEYS_FOLDER = "_replaced_keys"
KEY_NAMES = "_key_names"

_MANIFEST_FILE = "_table.json"


def identifier(*names: str) -> str:
    """Build a quoted SQL identifier from one or more name parts."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


@dataclass(frozen=True)
class Part:
    """The output of one write: rows, and optional delete keys that hide matching rows in all earlier parts.

    ``partitions`` is ``None`` for an unpartitioned table. ``dropped`` lists the partitions replaced by a later write.
    """

    folder: str
    size: int
    partitions: Sequence[int] | None
    dropped: Sequence[int] = ()
    key_names: Sequence[str] = ()

    @property
    def write(self) -> str:
        """The ``WRITE_ID`` value of the part's rows. Later writes sort after earlier ones."""
        return self.folder.removeprefix(f"{WRITE_ID}=")


@dataclass(frozen=True)
class Snapshot:
    """The state of a table after one write. ``batches`` maps each source to its last appended batch number."""

    spark: SparkSession
    home: str
    schema: StructType
    partition_by: str | None
    parts: Sequence[Part]
    batches: Mapping[str, int]

    @property
    def folder(self) -> str:
        """The directory name of the write that created this snapshot."""
        return self.parts[-1].folder

    @property
    def number(self) -> int:
        """The snapshot's write sequence number, starting at 1."""
        return _write_number(self.folder)

    @property
    def key_names(self) -> list[str]:
        """The distinct sets of delete key columns used by the parts, each as a comma-separated string."""
        return sorted({names for part in self.parts for names in part.key_names})

    @property
    def key_schema(self) -> StructType:
        """The schema of the stored delete keys."""
        key_columns = {name for names in self.key_names for name in names.split(",")}
        return StructType(
            [field for field in self.schema if field.name in key_columns]
        ).add(KEY_NAMES, StringType())

    def read(self) -> DataFrame:
        """Read the snapshot. The result is unaffected by later writes until the snapshot expires."""
        if not self.key_names:
            return self.stored_rows().select(*map(identifier, self.schema.names))
        return self.spark.sql(
            self.statement("{rows}", "{keys}"),
            rows=self.stored_rows(),
            keys=self.stored_keys(),
        )

    def stored_rows(self) -> DataFrame:
        """Read all rows in the snapshot's data files, including replaced rows."""
        paths = []
        for part in self.parts:
            partition_paths = (
                f"{part.folder}/{self.partition_by}={value}"
                for value in part.partitions or ()
            )
            paths += partition_paths if part.dropped else [part.folder]
        return self._scan(self.schema, paths)

    def stored_keys(self) -> DataFrame:
        """Read the delete keys of all parts."""
        paths = [
            f"{part.folder}/{KEYS_FOLDER}/part-*"
            for part in self.parts
            if part.key_names
        ]
        return self._scan(self.key_schema, paths)

    def statement(self, rows_table: str, keys_table: str) -> str:
        """Build the SQL that reads the snapshot, given table names for its ``stored_rows`` and ``stored_keys``."""

        def build_anti_join(names: str) -> str:
            keys_match = " AND ".join(
                f"stored.{name} <=> later.{name}"
                for name in map(identifier, names.split(","))
            )
            delete_applies = f"later.{KEY_NAMES} = '{names}' AND later.{WRITE_ID} > stored.{WRITE_ID}"
            return (
                f"ANTI JOIN {keys_table} AS later ON {delete_applies} AND {keys_match}"
            )

        columns = ", ".join(map(identifier, self.schema.names))
        return " ".join(
            [
                f"SELECT {columns} FROM {rows_table} AS stored",
                *map(build_anti_join, self.key_names),
            ]
        )

    def publish(self) -> None:
        """Write the manifest, making this the current snapshot."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "parts": list(map(asdict, self.parts)),
            "batches": self.batches,
        }
        write_text(
            self.spark,
            f"{self.home}/{self.folder}/{_MANIFEST_FILE}",
            json.dumps(manifest),
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema, StructField(WRITE_ID, StringType())])
        )
        return reader.option("basePath", self.home).parquet(
            *(f"{self.home}/{path}" for path in paths)
        )


def new_write_folder(
    spark: SparkSession, table_dir: str, parent: Snapshot | None
) -> ManagedDirectory:
    """Return the directory for the next write after the ``parent`` snapshot."""
    return ManagedDirectory(
        spark, table_dir, f"{WRITE_ID}={parent.number + 1 if parent else 1:010d}"
    )


def iter_snapshots(spark: SparkSession, table_dir: str) -> Iterator[Snapshot]:
    """Yield a table's committed, unexpired snapshots, newest first."""
    for dir_name in reversed(_write_folders(spark, table_dir)):
        if manifest_json := read_text(
            spark, f"{table_dir}/{dir_name}/{_MANIFEST_FILE}"
        ):
            manifest = json.loads(manifest_json)
            parts = [Part(**part) for part in manifest["parts"]]
            schema = StructType.fromJson(manifest["schema"])
            yield Snapshot(
                spark,
                table_dir,
                schema,
                manifest["partition_by"],
                parts,
                manifest["batches"],
            )


def delete_unreferenced_writes(retained: Sequence[Snapshot]) -> list[str]:
    """Delete this run's files from older snapshots and failed writes, unless a ``retained`` snapshot references them.

    Returns the paths of unreferenced directories that were written by another run and are therefore left in place.
    """
    spark = retained[0].spark
    table_dir = retained[0].home
    latest_number = max(snapshot.number for snapshot in retained)
    parts = [
        (snapshot.partition_by, part)
        for snapshot in retained
        for part in snapshot.parts
    ]
    orphaned_paths = []
    for name in _write_folders(spark, table_dir):
        if _write_number(name) > latest_number or any(
            snapshot.folder == name for snapshot in retained
        ):
            continue
        refs, owned_dir = [
            (col, part) for col, part in parts if part.folder == name
        ], ManagedDirectory.named(name)
        if owned_dir and refs:
            partition_dirs = {
                f"{col}={value}"
                for col, part in refs
                for value in part.partitions or ()
            }
            other_entries = {
                entry
                for entry in list_directory(spark, owned_dir.path)
                if "=" not in entry
            } - {_MANIFEST_FILE}
            owned_dir.keep_only(partition_dirs | other_entries)
        elif owned_dir:
            owned_dir.remove()
        elif not refs:
            orphaned_paths.append(f"{table_dir}/{name}")
    return orphaned_paths


def _write_folders(spark: SparkSession, table_dir: str) -> list[str]:
    return [
        name
        for name in list_directory(spark, table_dir)
        if name.startswith(f"{WRITE_ID}=")
    ]


def _write_number(dir_name: str) -> int:
    return int(dir_name.removeprefix(f"{WRITE_ID}=").partition("-")[0])

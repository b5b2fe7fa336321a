"""File and directory utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import ClassVar

from pyspark.sql import SparkSession

# Spark's file sources ignore names that start with a dot or an underscore.
_PUBLISHED_MARKER = ".published"
_REPLACED = "_replaced"


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    return filesystem.getContentSummary(path).getLength()


def count_files(spark: SparkSession, location: str) -> int:
    """Count the files at ``location`` recursively, including marker files."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getContentSummary(path).getFileCount()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it doesn't exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_location = f"{location}.unfinished"
    filesystem, path = _get_filesystem_and_path(spark, temp_location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())
    _move(spark, temp_location, location)


class ManagedDirectory:
    """A uniquely named directory owned by the current run. This library never deletes any other directory."""

    _by_name: ClassVar[dict[str, ManagedDirectory]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._by_name[self.name] = self

    @classmethod
    def named(cls, name: str) -> ManagedDirectory | None:
        """Return the directory with this name, or ``None`` if the current run doesn't own one."""
        return cls._by_name.get(name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._by_name.pop(self.name, None)
        filesystem, path = _get_filesystem_and_path(self._spark, self.path)
        filesystem.delete(path, True)

    def keep_only(self, names_to_keep: set[str]) -> None:
        """Delete every immediate child whose name is not in ``names_to_keep``."""
        for name in set(list_directory(self._spark, self.path)) - names_to_keep:
            filesystem, path = _get_filesystem_and_path(
                self._spark, f"{self.path}/{name}"
            )
            filesystem.delete(path, True)


@contextmanager
def publishing(spark: SparkSession, root: str, folders: Sequence[str]) -> Iterator[str]:
    """Yield a hidden staging directory for writing ``folders``, then move them under ``root`` on success.

    Previously published versions are archived under ``_replaced``, which readers ignore. Raises ``FileExistsError``
    if a target exists but wasn't published by this function. Nothing else in ``root`` is modified.
    """
    for folder in folders:
        if exists(spark, f"{root}/{folder}") and not exists(
            spark, f"{root}/{folder}/{_PUBLISHED_MARKER}"
        ):
            raise FileExistsError(
                f"{root}/{folder} exists and is not an earlier export"
            )
    staging = ManagedDirectory(spark, root, "_unfinished")
    try:
        yield staging.path
        archive = f"{root}/{_REPLACED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        for folder in folders:
            write_text(spark, f"{staging.path}/{folder}/{_PUBLISHED_MARKER}", "")
            if exists(spark, f"{root}/{folder}"):
                _move(spark, f"{root}/{folder}", f"{archive}/{folder}")
            _move(spark, f"{staging.path}/{folder}", f"{root}/{folder}")
    finally:
        staging.remove()


def _move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_hadoop_path(spark, source), path):
        raise OSError(f"Could not move {source} to {target}")

"""Distributed writing, listing and reading of many small text files with custom names.

Spark's built-in sinks generate their own file names. Its sources hold every path on the driver, and skip empty files
and names that start with an underscore. Here, tasks access storage through Arrow, which supports local and mounted
file systems, HDFS, S3, GCS and Azure using the executor's own credentials.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, timestamp_millis

from showlake.filesystem import qualify_path
from showlake.scratch import materialize
from showlake.session import get_shuffle_partitions

_BYTES_PER_BATCH = 1_000_000
_NAMES_PER_BATCH = 10_000


def write_text_files(files: DataFrame, directory: str) -> None:
    """Write each row's ``body`` to its ``file_path`` under a new directory.

    Files are moved into place only once complete, so retried and speculative tasks are safe. Each task stages its
    files in its own hidden directory, because creating files in the same directory causes contention between tasks.
    """
    open_filesystem = _make_filesystem_factory(files.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem()
        staging_dir = f"{root}/.{uuid.uuid4().hex}"
        temp_path = f"{staging_dir}/.unfinished"
        filesystem.create_dir(staging_dir)
        try:
            for batch in batches:
                paths = [f"{root}/{path}" for path in batch["file_path"].to_pylist()]
                for parent in {path.rpartition("/")[0] for path in paths}:
                    filesystem.create_dir(parent)
                for path, body in zip(paths, batch["body"]):
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(body.as_buffer())
                    filesystem.move(temp_path, path)
                yield batch.select(["file_path"])
        finally:
            filesystem.delete_dir(staging_dir)

    written_paths = _repartition_files(files.select("file_path", "body")).mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return a snapshot of the relative ``file_path`` and ``modified_at`` of every file under a directory.

    Each subdirectory is listed by a task. Names that start with a dot, such as checksums and incomplete uploads, are
    skipped.
    """
    open_filesystem = _make_filesystem_factory(spark, directory)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem()
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(FileSelector(f"{root}/{parent}"))
            entries = [
                entry for entry in entries if not entry.base_name.startswith(".")
            ]
            for offset in range(0, len(entries), _NAMES_PER_BATCH):
                chunk = entries[offset : offset + _NAMES_PER_BATCH]
                paths = [
                    parent + entry.base_name + ("" if entry.is_file else "/")
                    for entry in chunk
                ]
                mtimes_ms = [(entry.mtime_ns or 0) // 1_000_000 for entry in chunk]
                yield pa.record_batch({"file_path": paths, "millis": mtimes_ms})

    is_directory = col("file_path").endswith("/")
    levels = []
    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while not levels or not (pending_dirs := levels[-1].filter(is_directory)).isEmpty():
        parents = _repartition_files(pending_dirs) if levels else pending_dirs
        levels.append(
            materialize(
                parents.mapInArrow(list_entries, "file_path string, millis bigint")
            )
        )
    files = reduce(DataFrame.union, levels).filter(~is_directory)
    return files.select("file_path", timestamp_millis("millis").alias("modified_at"))


def read_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``list_files`` rows with each file's ``body``. Files excluded by a path filter are never opened."""
    open_filesystem = _make_filesystem_factory(spark, directory)

    def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = open_filesystem()
        for paths in batches:
            bodies, buffered_size = [], 0
            for remaining, path in zip(reversed(range(len(paths))), paths.to_pylist()):
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    bodies.append(stream.read().decode(errors="replace"))
                buffered_size += len(bodies[-1])
                if buffered_size >= _BYTES_PER_BATCH or not remaining:
                    yield pa.array(bodies, pa.string())
                    bodies, buffered_size = [], 0

    return _repartition_files(list_files(spark, directory)).withColumn(
        "body", arrow_udf(read_bodies, "string")("file_path")
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by path with a fixed count to prevent AQE coalescing, as cost depends on file count, not bytes."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_path")


def _make_filesystem_factory(
    spark: SparkSession, directory: str
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a function that opens the directory's file system in a task. Maps Hadoop's ``s3a`` to Arrow's ``s3``."""
    uri = re.sub(r"^s3a:", "s3:", quote(qualify_path(spark, directory), safe=":/@"))
    return partial(FileSystem.from_uri, uri)

"""Table maintenance operations that change the file layout without changing any rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from showlake.operators.layout import ZOrderCurve, cluster_by
from showlake.operators.packed_sort import PartitionFileTarget, cluster_partitions
from showlake.session import with_settings
from showlake.tables.catalog import Table, require_tables

TARGET_FILE_BYTES = 256 * 1024 * 1024

# One task handles each file, and the fact table compresses to a few bytes per row, so a size limit alone would allow
# huge tasks.
MAX_FILE_ROWS = 10_000_000

# Every task holds the range boundaries of all partitions in its job, so large partitions are rewritten in batches.
PARTITIONS_PER_JOB = 64

# Spark can't tell that unpacked rows are already sorted, and sorts a partitioned write unless concurrent output
# writers are enabled.
_ORDERED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def with_file_path(table: Table) -> DataFrame:
    """Read a table with each row's source ``file_path``. The table must have no pending replacements."""
    return table.read().select("*", "_metadata.file_path")


def compact(
    table: Table,
    keys: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    *,
    spread_by: Sequence[str] = (),
) -> Table:
    """Compact a table into files of about the target size, each holding one range of ``keys``.

    Partitioning is preserved, no partition gains files, and replaced rows are purged. Readers use the old files until
    the new ones are committed, so an interruption loses no data. A key that spans files is split by a hash of
    ``spread_by``, which defaults to the whole row.
    """
    targets = _compute_file_targets(table, target_file_bytes)
    if table.partition_by is None:
        num_files = targets[None].files if targets else None
        return table.rewrite(
            cluster_by(table.read(), keys, files=num_files, spread_by=spread_by)
        )

    small = [value for value, target in targets.items() if target.files == 1]
    large = [value for value, target in targets.items() if target.files > 1]
    jobs = [
        small,
        *(
            large[start : start + PARTITIONS_PER_JOB]
            for start in range(0, len(large), PARTITIONS_PER_JOB)
        ),
    ]
    for partitions in filter(None, jobs):
        job_targets = {value: targets[value] for value in partitions}
        clustered_df = cluster_partitions(
            table.read(), table.partition_by, keys, job_targets, spread_by
        )
        table.replace_partitions(
            with_settings(clustered_df, _ORDERED_WRITE_SETTINGS), partitions
        )
    return table


def drop_empty_partitions(table: Table) -> None:
    """Drop the partitions in which every row has been replaced or deleted."""
    non_empty = {
        row[0] for row in table.read().select(table.partition_by).distinct().collect()
    }
    if empty := table.partitions() - non_empty:
        table.replace_partitions(table.read().limit(0), empty)


def z_order(
    table: Table, columns: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> ZOrderCurve:
    """Z-order an unpartitioned table by integer columns, and return the curve used.

    Files are about the target size, but there are always enough of them to split every column's range in two.
    """
    if table.partition_by is not None:
        raise ValueError(f"{table.full_name} is partitioned; compact it instead")
    table_bytes = sum(size for _, _, size, _ in _collect_partition_stats(table))
    num_files = max(2 ** len(columns), math.ceil(table_bytes / target_file_bytes))
    curve = ZOrderCurve.exact(table.read(), columns)
    table.rewrite(curve.arrange(table.read(), num_files))
    return curve


def _compute_file_targets(
    table: Table, target_file_bytes: int
) -> dict[int | None, PartitionFileTarget]:
    """Compute the target file count per partition value (``None`` if unpartitioned), capped at the current count."""
    return {
        value: PartitionFileTarget(
            min(files, math.ceil(max(size / target_file_bytes, rows / MAX_FILE_ROWS))),
            size,
            rows,
        )
        for value, files, size, rows in _collect_partition_stats(table)
    }


def _collect_partition_stats(table: Table) -> list[Row]:
    """Collect each partition's value, file count, size in bytes and row count, without reading any data columns."""
    require_tables([table])
    partition = (col(table.partition_by) if table.partition_by else lit(None)).alias(
        "value"
    )
    files_df = (
        table.current()
        .stored_rows()
        .groupBy(partition, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return (
        files_df.groupBy("value")
        .agg(count("*"), F.sum("file_size"), F.sum("count"))
        .collect()
    )

"""A range sort for tables that are many times larger in row format than in compressed columnar format.

Spark shuffles and sorts whole rows, so a denormalised table inflates the shuffle and spills in the sort. This module
splits the key space into small ranges, and each task serialises its rows for a range into compressed payloads. Spark
shuffles and sorts the payloads, and the receiving task deserialises and sorts one range at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, rand, xxhash64

# Approximate maximum rows and stored bytes per range.
RANGE_ROWS = 250_000
RANGE_BYTES = 8 << 20

_SAMPLES_PER_RANGE = 30
_PACK_BATCH_BYTES = 32 << 20
_ROWS_PER_BATCH = 10_000
_TIEBREAKER = "_tie"


@dataclass(frozen=True)
class PartitionFileTarget:
    """A partition's target number of ``files``, stored ``size`` in bytes and number of ``rows``."""

    files: int
    size: int
    rows: int

    @property
    def ranges(self) -> int:
        """The number of ranges to split the partition into, rounded up to a multiple of the file count."""
        return self.files * math.ceil(
            max(self.rows / RANGE_ROWS, self.size / RANGE_BYTES) / self.files
        )


def cluster_partitions(
    rows: DataFrame,
    partition_col: str,
    keys: Sequence[str],
    targets: Mapping[int, PartitionFileTarget],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of the partitions in ``targets``, range-partitioned and sorted by ``keys`` with one task per file.

    Keys must be integer, string or date/time columns. A hash of ``spread_by`` (by default the whole row) breaks ties,
    so a hot key spans adjacent tasks and two ranges overlap on at most a boundary value.
    """
    rows = rows.filter(col(partition_col).isin(list(targets)))
    lower_bounds, task_ids = _sample_range_bounds(rows, partition_col, keys, targets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            range_ids, payloads = zip(*_serialize_by_range(chunk, lower_bounds))
            yield pa.record_batch(
                {
                    "task": [task_ids[range_id] for range_id in range_ids],
                    "range": range_ids,
                    "packet": payloads,
                }
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_payloads = (
            pair
            for batch in batches
            for pair in zip(batch["range"].to_pylist(), batch["packet"])
        )
        for _, range_payloads in groupby(keyed_payloads, lambda pair: pair[0]):
            tables = [
                pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
                for _, payload in range_payloads
            ]
            range_table = pa.concat_tables(tables).combine_chunks()
            yield from range_table.take(
                _sort_indices(range_table.select([partition_col, *keys]))
            ).to_batches(_ROWS_PER_BATCH)

    with_tiebreaker = rows.withColumn(
        _TIEBREAKER, xxhash64(*(spread_by or rows.columns))
    )
    packed = with_tiebreaker.mapInArrow(
        pack, "task bigint, range bigint, packet binary"
    )
    shuffled = packed.repartitionById(
        task_ids[-1] + 1, col("task").cast("int")
    ).sortWithinPartitions("range")
    return shuffled.mapInArrow(unpack, rows.schema)


def _sample_range_bounds(
    rows: DataFrame,
    partition_col: str,
    keys: Sequence[str],
    targets: Mapping[int, PartitionFileTarget],
) -> tuple[pa.Table, list[int]]:
    """Return each range's lower bound and task id, in sort order. Sampling only affects how balanced the ranges are."""
    partition_values = sorted(targets)
    fractions = lit(
        [
            _SAMPLES_PER_RANGE * targets[value].ranges / targets[value].rows
            for value in partition_values
        ]
    )
    fraction = fractions[
        (array_position(lit(partition_values), col(partition_col)) - 1).cast("int")
    ]
    sample = (
        rows.select(partition_col, *keys)
        .filter(rand(0) < fraction)
        .withColumn(_TIEBREAKER, xxhash64(rand(1)))
        .toArrow()
    )
    sample = pa.table(
        sample.take(_sort_indices(sample)).columns, names=sample.column_names
    )
    lower_bounds, task_ids = [], []
    for value in partition_values:
        target, partition_sample = targets[value], sample.filter(
            pc.equal(sample[partition_col], value)
        )
        split_points = (
            partition_sample.take(
                np.arange(1, target.ranges) * len(partition_sample) // target.ranges
            )
            if len(partition_sample)
            else partition_sample
        )
        lower_bounds += [
            pa.Table.from_pylist([{partition_col: value}], sample.schema),
            split_points,
        ]
        first_task_id = task_ids[-1] + 1 if task_ids else 0
        task_ids += [
            first_task_id + range_index * target.files // target.ranges
            for range_index in range(len(split_points) + 1)
        ]
    return pa.concat_tables(lower_bounds).combine_chunks(), task_ids


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACK_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_by_range(
    chunk: pa.Table, lower_bounds: pa.Table
) -> Iterator[tuple[int, bytes]]:
    """Yield the id and Parquet bytes of each non-empty range. Sorting the bounds with the rows gives the split points."""
    sorted_indices = _sort_indices(
        pa.concat_tables(
            [
                lower_bounds,
                chunk.select(lower_bounds.column_names).cast(lower_bounds.schema),
            ]
        )
    )
    split_points = np.flatnonzero(sorted_indices < len(lower_bounds))
    data = chunk.drop_columns(_TIEBREAKER).combine_chunks()
    for range_id, (start, end) in enumerate(
        zip(split_points + 1, np.append(split_points[1:], len(sorted_indices)))
    ):
        if start < end:
            sink = pa.BufferOutputStream()
            range_table = data.take(sorted_indices[start:end] - len(lower_bounds))
            pq.write_table(
                range_table, sink, compression="zstd", write_statistics=False
            )
            yield range_id, sink.getvalue().to_pybytes()


def _sort_indices(keys: pa.Table) -> np.ndarray:
    """Return the indices of a stable ascending sort on all columns, with nulls first."""
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(
        keys.combine_chunks(), sort_keys, null_placement="at_start"
    ).to_numpy()

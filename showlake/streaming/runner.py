"""Shared utilities for streaming jobs: file sources, checkpoints and micro-batch handling."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from showlake.filesystem import exists, count_files, publishing
from showlake.scratch import scratch_scope
from showlake.session import rebind_to_session
from showlake.sources.delivered import read_table, table_path
from showlake.sources.schemas import TABLE_SCHEMAS
from showlake.tables.catalog import BatchId, Schema
from showlake.tables.lakehouse import Lakehouse

REPLAY_BATCHES = 3


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of a source table."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    house: Lakehouse,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream columns of a source table in about ``num_batches`` micro-batches, to backfill a streaming job.

    A file source reads only directories and never splits a file across batches. A table with too few files is
    therefore copied once into smaller files in the lakehouse, so that a resumed stream sees the same files.
    """
    spark = house.spark
    path = table_path(data_dir, table)
    if count_files(spark, path) < max(num_batches, 2):
        name = hashlib.sha256(repr((path, *columns)).encode()).hexdigest()[:16]
        df = read_table(spark, data_dir, table).select(*columns)
        replay_dir = f"{house.bronze.folder()}/replays"
        path = f"{replay_dir}/{name}"
        if not exists(spark, path):
            with publishing(spark, replay_dir, [name]) as staging:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / num_batches)
                ).parquet(f"{staging}/{name}")
    return stream_folder(
        spark, path, table, max(1, count_files(spark, path) // num_batches)
    ).select(*columns)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for the output written so far.

    On restart Spark replays the unfinished batch with the same ID, so ``store_batch`` must be idempotent.
    """

    name: str
    schema: Schema
    stream: DataFrame
    store_batch: Callable[[DataFrame, BatchId], object]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at ``interval`` (e.g. ``"5 minutes"``), or else run until caught up."""
        checkpoint = f"{self.schema.folder()}/_checkpoints/{self.name}"
        writer = self.stream.writeStream.foreachBatch(self._handle).option(
            "checkpointLocation", checkpoint
        )
        return writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then return the stored result."""
        self.start().awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        spark = self.schema.spark
        # The query ID is tied to the checkpoint, so batch numbers increase monotonically for a given ID.
        source = f"{self.name}-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        # Rebind the micro-batch: it belongs to a cloned session in which adaptive query execution may be disabled.
        with scratch_scope():
            self.store_batch(
                rebind_to_session(spark, batch_df), BatchId(source, batch_number)
            )

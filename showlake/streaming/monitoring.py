"""Volume metrics for the raw feeds over time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, window

from showlake.session import run_concurrently
from showlake.sources.schemas import ENTITIES, PER_SHOW_ENTITIES
from showlake.streaming.runner import StreamJob, replay_table
from showlake.tables.catalog import BatchId
from showlake.tables.keyed import DerivedTable
from showlake.tables.lakehouse import Lakehouse

WINDOW_LENGTH = "6 hours"

_WINDOW_KEYS = ["entity", "window_start"]
_WINDOW_COLUMNS = "entity string, window_start timestamp"
_FILE_COLUMNS = f"{_WINDOW_COLUMNS}, ingest_file_name string, batch string, row_count bigint, keyless_rows bigint"
_TOTAL_COLUMNS = (
    f"{_WINDOW_COLUMNS}, row_count bigint, file_count bigint, keyless_rows bigint"
)


def build_feed_monitor_job(
    feeds: Mapping[str, DataFrame], house: Lakehouse
) -> StreamJob:
    """Build the job that maintains row, file and null-key counts per entity and ingest window in ``ingest_windows``.

    Counts are stored per file and batch, because a file must count once even if its rows arrive weeks apart.
    """
    window_totals = DerivedTable(
        inputs=house.silver.table("ingested_files").create(_FILE_COLUMNS),
        outputs=house.gold.table("ingest_windows").create(_TOTAL_COLUMNS),
        key="window_start",
        derive=_aggregate_windows,
    )
    return StreamJob(
        "ingest_windows",
        house.gold,
        reduce(
            DataFrame.unionByName,
            (_assign_ingest_windows(entity, feed) for entity, feed in feeds.items()),
        ),
        store_batch=lambda batch_df, batch_id: window_totals.add(
            _count_rows_per_file(batch_df, batch_id)
        ),
        result=window_totals.outputs.read,
    )


def _assign_ingest_windows(entity: str, feed: DataFrame) -> DataFrame:
    return feed.select(
        lit(entity).alias("entity"),
        window("ingest_time", WINDOW_LENGTH)["start"].alias("window_start"),
        "ingest_file_name",
        (isnull("show_id") if entity in PER_SHOW_ENTITIES else lit(False)).alias(
            "keyless"
        ),
    )


def _count_rows_per_file(batch_df: DataFrame, batch_id: BatchId) -> DataFrame:
    per_file = batch_df.groupBy(*_WINDOW_KEYS, "ingest_file_name")
    counts = per_file.agg(
        count("*").alias("row_count"), count_if("keyless").alias("keyless_rows")
    )
    return counts.withColumn("batch", lit(f"{batch_id.source}/{batch_id.number}"))


def _aggregate_windows(file_counts: DataFrame) -> DataFrame:
    return file_counts.groupBy(*_WINDOW_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("ingest_file_name").alias("file_count"),
        F.sum("keyless_rows").alias("keyless_rows"),
    )


def stream_ingest_windows(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the three raw feeds into a table of row, file and null-key counts per six-hour window, and return it."""
    house = house or Lakehouse.scratch(spark)

    def replay_feed(entity: str) -> DataFrame:
        key_columns = ["show_id"] if entity in PER_SHOW_ENTITIES else []
        return replay_table(
            house,
            data_dir,
            f"raw_{entity}",
            [*key_columns, "ingest_file_name", "ingest_time"],
        )

    feeds = run_concurrently(
        spark, *(partial(replay_feed, entity) for entity in ENTITIES)
    )
    return build_feed_monitor_job(dict(zip(ENTITIES, feeds)), house).catch_up()

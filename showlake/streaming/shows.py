"""Detect show status changes, such as renewals and endings, from a stream of show versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showlake.operators.versions import value_changes
from showlake.streaming.runner import StreamJob, replay_table
from showlake.tables.keyed import DerivedTable
from showlake.tables.lakehouse import Lakehouse

_VERSION_COLUMNS = "show_id bigint, ingest_time timestamp, status string"
_CHANGE_COLUMNS = (
    "show_id bigint, changed_at timestamp, old_status string, new_status string"
)


def status_changes(versions: DataFrame) -> DataFrame:
    """Return one row per version whose status differs from the show's previous version."""
    return value_changes(versions, "show_id", ["status"]).select(
        "show_id",
        col("ingest_time").alias("changed_at"),
        col("previous.status").alias("old_status"),
        col("status").alias("new_status"),
    )


def build_status_change_job(shows: DataFrame, house: Lakehouse) -> StreamJob:
    """Build the job that maintains ``show_status_changes``.

    All versions are retained, because a late-arriving version can fall anywhere in a show's history.
    """
    changes = DerivedTable(
        inputs=house.silver.table("show_status_versions").create(_VERSION_COLUMNS),
        outputs=house.silver.table("show_status_changes").create(_CHANGE_COLUMNS),
        key="show_id",
        derive=status_changes,
    )
    return StreamJob(
        "show_status_changes",
        house.silver,
        shows.select(col("id").alias("show_id"), "ingest_time", "status"),
        store_batch=lambda batch_df, _: changes.add(batch_df),
        result=changes.outputs.read,
    )


def stream_show_status_changes(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw shows into the status change table, and return it."""
    house = house or Lakehouse.scratch(spark)
    shows = replay_table(house, data_dir, "raw_shows", ["id", "status", "ingest_time"])
    return build_status_change_job(shows, house).catch_up()

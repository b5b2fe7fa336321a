"""Snapshot retention: list and expire the table snapshots created by writes."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from showlake.plans.cleaning import EPISODE_KEYS, flatten_episodes, get_latest_versions
from showlake.plans.silver import silver_table
from showlake.scratch import materialize
from showlake.sources.delivered import split_by_ingest_month, read_table
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

SNAPSHOTS_TO_KEEP = 2


def list_snapshots(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return one row per table snapshot, with its ``copy_no``, ``current`` flag and data folders."""
    rows = [
        (
            table.full_name,
            snapshot.number,
            index == 0,
            [f"{snapshot.home}/{part.folder}" for part in snapshot.parts],
        )
        for table in tables
        for index, snapshot in enumerate(table.copies())
    ]
    return spark.createDataFrame(
        rows, "table_name string, copy_no int, current boolean, folders array<string>"
    )


def expire_snapshots(
    tables: Iterable[Table], keep: int = SNAPSHOTS_TO_KEEP
) -> list[str]:
    """Call ``Table.expire`` on each table. Return the expired folders from earlier runs, which are not deleted."""
    stale_folders = [folder for table in tables for folder in table.expire(keep)]
    if stale_folders:
        log.info(
            "%d folders of earlier runs are past retention and can be removed",
            len(stale_folders),
        )
    return stale_folders


def count_rows_per_snapshot(table: Table, alias: str) -> DataFrame:
    """Return each currently readable snapshot's ``copy_no``, with its row count in the column ``alias``."""
    counts = [
        snapshot.read().select(lit(snapshot.number), count("*"))
        for snapshot in table.copies()
    ]
    return materialize(
        reduce(
            DataFrame.union,
            counts,
            table.spark.createDataFrame([], f"copy_no int, {alias} bigint"),
        )
    )


def expire_table_copies(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Overwrite silver episodes once per ingest month, keep the latest two snapshots, and report on every snapshot."""
    table = silver_table(house or Lakehouse.scratch(spark), "episodes")
    months = []
    for epoch_day, episodes in split_by_ingest_month(
        read_table(spark, data_dir, "raw_episodes")
    ):
        versions = (
            table.read().unionByName(flatten_episodes(episodes))
            if months
            else flatten_episodes(episodes)
        )
        table.overwrite(get_latest_versions(versions, EPISODE_KEYS))
        months.append((table.current().number, date(1970, 1, 1) + timedelta(epoch_day)))

    counts_before = count_rows_per_snapshot(table, "row_count")
    expire_snapshots([table])
    snapshots = spark.createDataFrame(months, "copy_no int, load_month date").join(
        counts_before, "copy_no"
    )
    latest = max((number for number, _ in months), default=0)
    state = (
        when(isnull("rows_left"), "expired")
        .when(col("copy_no") == latest, "current")
        .otherwise("retained")
    )
    joined = snapshots.join(
        count_rows_per_snapshot(table, "rows_left"), "copy_no", "left"
    )
    return joined.select(
        *snapshots.columns,
        state.alias("state"),
        zeroifnull("rows_left").alias("rows_left"),
    )

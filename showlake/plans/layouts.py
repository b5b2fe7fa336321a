"""Table compaction and clustering, with reports on the resulting file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, regexp_extract

from showlake.operators.layout import Z_KEY, ZOrderCurve
from showlake.plans.bronze import bronze_table
from showlake.plans.cleaning import clean_episodes
from showlake.plans.fact import AIRING_COLUMNS, fact_table
from showlake.plans.gold import GOLD_TABLES, SEASONS, rank_seasons, aggregate_seasons
from showlake.plans.silver import silver_table
from showlake.sources.delivered import read_table
from showlake.sources.schemas import ENTITIES
from showlake.tables.lakehouse import Lakehouse
from showlake.tables.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    with_file_path,
    z_order,
)


def compact_entities(
    house: Lakehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the bronze and silver tables modified by incremental batches, and cluster them by show."""
    for table in (
        get_table(house, entity)
        for get_table in (bronze_table, silver_table)
        for entity in ENTITIES
    ):
        cluster_key = "show_id" if "show_id" in table.read().columns else "id"
        if len(table.current().parts) > 1:
            compact(table, [cluster_key], target_file_bytes)


def compact_fact(house: Lakehouse, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the fact table and cluster it by show, so that a single-show lookup reads few files."""
    compact(fact_table(house), ["show_id"], target_file_bytes, spread_by=AIRING_COLUMNS)


def compact_gold(house: Lakehouse, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite each gold table by its clustering keys: range clustering for one key, Z-order for several."""
    for spec in GOLD_TABLES:
        rewrite_fn = z_order if len(spec.cluster_keys) > 1 else compact
        rewrite_fn(spec.table(house), spec.cluster_keys, target_file_bytes)


def count_fact_files_per_show(house: Lakehouse) -> DataFrame:
    """Count the fact table's rows and data files per air year and show."""
    return (
        with_file_path(fact_table(house))
        .groupBy("airdate_year", "show_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def get_season_zorder_positions(house: Lakehouse, curve: ZOrderCurve) -> DataFrame:
    """Return each row of the season table with its Z-order key and data file number."""
    with_z_key = curve.locate(with_file_path(SEASONS.table(house)))
    return with_z_key.select(
        "show_id",
        "season",
        "episode_count",
        col("show_id_bucket").alias("show_bucket"),
        "season_bucket",
        Z_KEY,
        regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1)
        .cast("int")
        .alias("file_no"),
    )


def seasons_zorder_layout(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write the season table, Z-order it by show and season, and report each row's Z-order key and file."""
    house = house or Lakehouse.scratch(spark)
    seasons = rank_seasons(
        aggregate_seasons(clean_episodes(read_table(spark, data_dir, "raw_episodes")))
    )
    curve = z_order(SEASONS.table(house).overwrite(seasons), SEASONS.cluster_keys)
    return get_season_zorder_positions(house, curve)

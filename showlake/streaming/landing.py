"""Streaming jobs on landed files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    unix_micros,
)

from showlake.functions.dates import MICROS_PER_HOUR, epoch_hour
from showlake.incremental.batches import apply_batch
from showlake.operators.skew import many_to_many_join
from showlake.plans.bronze import (
    append_to_bronze,
    bronze_table,
    create_bronze,
    parse_new_files,
)
from showlake.plans.inventory import check_sums
from showlake.plans.refresh import complete_layers
from showlake.sources.landing import with_file_keys
from showlake.sources.schemas import ENTITIES, PER_SHOW_ENTITIES
from showlake.streaming.runner import StreamJob, replay_table
from showlake.tables.catalog import BatchId
from showlake.tables.keyed import DerivedTable
from showlake.tables.lakehouse import Lakehouse

_FILE_COLUMNS = "show_id bigint, entity string, file_path string, landed_at timestamp"
_PAIR_COLUMNS = (
    "show_id bigint, episodes_path string, cast_path string, ready_at timestamp"
)


def build_lakehouse_refresh_job(files: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that updates all eleven tables from new files, creating missing tables and skipping loaded files."""
    complete_layers(house)

    def store_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        apply_batch(house, parse_new_files(batch_df, house), batch_id)

    return StreamJob(
        "lakehouse", house.bronze, files, store_batch, partial(check_sums, house)
    )


def build_bronze_ingest_job(files: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that appends the records of incoming files to the three bronze tables, exactly once per file."""
    create_bronze(house)

    def store_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_to_bronze(parse_new_files(batch_df, house), house, batch_id)

    def count_rows_per_file(entity: str) -> DataFrame:
        show_id = (
            col("show_id") if entity in PER_SHOW_ENTITIES else lit(None).cast("bigint")
        )
        bronze_df = bronze_table(house, entity).read()
        grouped_by_file = bronze_df.groupBy(
            "ingest_file_name", lit(entity).alias("entity"), show_id.alias("show_id")
        )
        return grouped_by_file.agg(count("*").alias("row_count"))

    def get_row_counts() -> DataFrame:
        return reduce(DataFrame.unionByName, map(count_rows_per_file, ENTITIES))

    return StreamJob("bronze_ingest", house.bronze, files, store_batch, get_row_counts)


def pair_files(files: DataFrame) -> DataFrame:
    """Pair each show's episode and cast files that landed within an hour of each other, keeping unmatched files.

    The join key is the show and landing hour, so a file is only compared with those in the same or adjacent hours.
    """

    def select_entity_files(entity: str) -> DataFrame:
        entity_files = files.filter(col("entity") == entity).select(
            "show_id", "file_path", "landed_at"
        )
        return entity_files.toDF("show_id", f"{entity}_path", f"{entity}_at")

    episodes = select_entity_files("episodes")
    cast = select_entity_files("cast")
    cast_hour = epoch_hour("cast_at")
    candidates = many_to_many_join(
        episodes.withColumn("hour", epoch_hour("episodes_at")),
        cast.withColumn("hour", explode(sequence(cast_hour - 1, cast_hour + 1))),
        ["show_id", "hour"],
    )
    pairs = candidates.filter(
        F.abs(unix_micros("episodes_at") - unix_micros("cast_at")) <= MICROS_PER_HOUR
    ).select(
        "show_id",
        "episodes_path",
        "cast_path",
        greatest("episodes_at", "cast_at").alias("ready_at"),
    )
    unmatched = [
        entity_files.join(pairs.select(path_col).distinct(), path_col, "anti").select(
            "show_id", path_col
        )
        for entity_files, path_col in ((episodes, "episodes_path"), (cast, "cast_path"))
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), unmatched, pairs
    )


def build_file_pairing_job(files: DataFrame, house: Lakehouse) -> StreamJob:
    """Build a job that maintains ``file_pairs``. Unmatched rows are written immediately and replaced once matched."""
    pairs = DerivedTable(
        inputs=house.bronze.table("show_files").create(_FILE_COLUMNS),
        outputs=house.bronze.table("file_pairs").create(_PAIR_COLUMNS),
        key="show_id",
        derive=pair_files,
    )
    return StreamJob(
        "file_pairing",
        house.bronze,
        with_file_keys(files.select("file_path", "landed_at")).dropna(subset="show_id"),
        store_batch=lambda batch_df, _: pairs.add(batch_df),
        result=pairs.outputs.read,
    )


def stream_refresh_job(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the landed files through all eleven tables, and report each table's row count and checksums."""
    house = house or Lakehouse.scratch(spark)
    return build_lakehouse_refresh_job(
        replay_table(house, data_dir, "landing_files"), house
    ).catch_up()


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Stream the landed files into the bronze tables, and return the ingested row count per file."""
    house = house or Lakehouse.scratch(spark)
    return build_bronze_ingest_job(
        replay_table(house, data_dir, "landing_files"), house
    ).catch_up()


def stream_file_pairing(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Pair each show's episode and cast files as they land, and return the pairs and any unmatched files."""
    house = house or Lakehouse.scratch(spark)
    return build_file_pairing_job(
        replay_table(house, data_dir, "landing_files", ["file_path", "landed_at"]),
        house,
    ).catch_up()

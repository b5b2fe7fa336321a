"""The denormalized fact table: one row per airing, genre and cast credit of a show.

The fact has about twenty times as many rows as its inputs, so it is never shuffled or sorted. Each input is
deduplicated before the join, so the output needs no deduplication. A show's genres and credits are joined to
its airings as arrays, and are exploded only inside the task that writes the file.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    inline,
    inline_outer,
    lit,
    now,
    struct,
)

from showlake.functions.dates import air_year
from showlake.operators.layout import cluster_by
from showlake.operators.skew import (
    SALT,
    Salting,
    collect_salted_arrays,
    can_broadcast,
    skew_join,
)
from showlake.plans.cleaning import clean_cast, clean_episodes, clean_shows
from showlake.scratch import materialize
from showlake.session import run_concurrently, with_settings
from showlake.sources.delivered import read_tables
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse
from showlake.tables.maintenance import MAX_FILE_ROWS

# Episode columns in the fact. There is no episode id, so episodes that match on all of these count as one airing.
AIRING_COLUMNS = ("show_id", "season", "episode_name", "airdate", "runtime")
FACT_COLUMNS = (
    "show_id",
    "show_name",
    "language",
    "genre",
    "season",
    "episode_name",
    "airdate",
    "runtime",
    "cast_name",
    "character_name",
    "airdate_year",
)
FILE_SORT_KEYS = ("airdate_year", "show_id")

# Longer lists are split into several arrays, so that one packed row explodes to a bounded number of fact rows.
AIRINGS_PER_ARRAY = 100
GENRES_PER_BUNDLE = 50
CREDITS_PER_BUNDLE = 500
_CAST_PART = "cast_part"

# Approximate ratio of in-memory size to Parquet size for nested arrays.
_COMPRESSION_RATIO = 8

FACT_WRITE_SETTINGS = {
    "spark.sql.files.maxRecordsPerFile": str(MAX_FILE_ROWS),
    # Spark loses track of ordering after an explode, and sorts a partitioned write unless concurrent writers are on.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Packed rows cost far more to process than their size suggests, so let AQE keep smaller partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def fact_table(house: Lakehouse) -> Table:
    """Return the fact table, partitioned by air year."""
    return house.silver.table("fact_show_data", partition_by="airdate_year")


def get_distinct_airings(episodes: DataFrame) -> DataFrame:
    """Deduplicate silver episodes on ``AIRING_COLUMNS`` and add ``airdate_year``."""
    return (
        episodes.select(*AIRING_COLUMNS)
        .distinct()
        .withColumn("airdate_year", air_year("airdate"))
    )


def get_distinct_roles(cast: DataFrame) -> DataFrame:
    """Return the distinct show, performer and character combinations in the silver cast."""
    return cast.select(
        "show_id", col("person_name").alias("cast_name"), "character_name"
    ).distinct()


@dataclass(frozen=True)
class ShowArrays:
    """Per-show arrays of silver ``genres`` rows and distinct ``credits``; either is null if it has no source rows.

    A large cast is salted into chunks that are shuffled separately, so no task has to hold all of it.
    """

    rows: DataFrame
    cast_parts: Salting

    @classmethod
    def of(cls, shows: DataFrame, cast: DataFrame) -> ShowArrays:
        """Aggregate silver shows and cast into per-show arrays and materialize the result."""
        show_attrs = shows.dropna(subset="show_id").select(
            "show_id", "show_name", "language", "genre"
        )
        roles = get_distinct_roles(cast.dropna(subset="show_id"))
        genres, salting = run_concurrently(
            shows.sparkSession,
            lambda: collect_salted_arrays(
                show_attrs, ["show_id"], "genres", GENRES_PER_BUNDLE
            ),
            lambda: Salting.measure(roles, ["show_id"], CREDITS_PER_BUNDLE),
        )
        credit = struct("cast_name", "character_name")
        credits = (
            salting.scatter(roles)
            .groupBy(*salting.slice_keys)
            .agg(collect_list(credit).alias("credits"))
        )
        rows = (
            salting.replicate(genres)
            .join(credits, salting.slice_keys, "full")
            .withColumnRenamed(SALT, _CAST_PART)
        )
        return cls(materialize(_drop_empty_cast_parts(rows)), salting)

    def pack(self, airings: DataFrame, *, ordered: bool = True) -> DataFrame:
        """Left join airings to their show's arrays, range-partitioned and sorted by ``FILE_SORT_KEYS``.

        Callers that repartition the result can pass ``ordered=False`` to save a shuffle.
        """
        if self.cast_parts.hot is None and can_broadcast(self.rows, _COMPRESSION_RATIO):
            # Broadcast small arrays to avoid shuffling them. Spark drops a sort below a join, so sort again after it.
            clustered = cluster_by(airings, FILE_SORT_KEYS) if ordered else airings
            packed = clustered.join(broadcast(self.rows), "show_id", "left")
            return packed.sortWithinPartitions(*FILE_SORT_KEYS) if ordered else packed
        if not ordered:
            return self.match(airings).select("*", inline("airings")).drop("airings")
        joined = materialize(self.match(airings))
        row_count = (
            joined.select(
                F.sum(_exploded_row_count("airings", "genres", "credits"))
            ).first()[0]
            or 0
        )
        num_tasks = max(
            math.ceil(row_count / MAX_FILE_ROWS),
            joined.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            cluster_by(joined, FILE_SORT_KEYS, files=num_tasks)
            .select("*", inline("airings"))
            .drop("airings")
        )

    def match(self, airings: DataFrame) -> DataFrame:
        """Join ``airings`` as arrays per show and year, so credits are shuffled once per array, not per airing."""
        grouped = materialize(
            collect_salted_arrays(
                materialize(airings), FILE_SORT_KEYS, "airings", AIRINGS_PER_ARRAY
            )
        )
        replicated = self.cast_parts.replicate(grouped).withColumnRenamed(
            SALT, _CAST_PART
        )
        join_keys = [
            key for key in ("show_id", _CAST_PART) if key in replicated.columns
        ]
        return _drop_empty_cast_parts(
            skew_join(replicated, self.rows, join_keys, "left")
        )

    def fan_out(self) -> DataFrame:
        """Return the number of fact rows produced per airing for each show."""
        return self.rows.groupBy("show_id").agg(
            F.sum(_exploded_row_count("genres", "credits")).alias("fan_out")
        )


def _exploded_row_count(*array_columns: str) -> Column:
    """Return the row count after exploding all the given arrays. A null or empty array counts as one row."""
    return math.prod(
        greatest(array_size(name), lit(1)).cast("bigint") for name in array_columns
    )


def _drop_empty_cast_parts(rows: DataFrame) -> DataFrame:
    """Drop extra salt buckets that received no credits, which would otherwise look like a show with no cast."""
    return (
        rows.filter((col(_CAST_PART) == 0) | col("credits").isNotNull())
        if _CAST_PART in rows.columns
        else rows
    )


def explode_airings(packed: DataFrame) -> DataFrame:
    """Explode each airing's ``genres`` and ``credits`` arrays into fact rows."""
    return (
        packed.select("*", inline_outer("genres"))
        .select("*", inline_outer("credits"))
        .select(*FACT_COLUMNS)
    )


def prepare_fact_for_write(packed: DataFrame) -> DataFrame:
    """Explode packed airings, add ``_created_at`` and bind the result to a session with ``FACT_WRITE_SETTINGS``.

    Each file will hold one range of shows within a year, so no compaction is needed afterwards.
    """
    return with_settings(
        explode_airings(packed).withColumn("_created_at", now()), FACT_WRITE_SETTINGS
    )


def fact_rows(shows: DataFrame, episodes: DataFrame, cast: DataFrame) -> DataFrame:
    """Build write-ready fact rows from silver shows, episodes and cast."""
    return prepare_fact_for_write(
        ShowArrays.of(shows, cast).pack(get_distinct_airings(episodes))
    )


def write_fact(
    shows: DataFrame, episodes: DataFrame, cast: DataFrame, house: Lakehouse
) -> Table:
    """Overwrite the fact table's data and schema from the silver inputs."""
    return fact_table(house).overwrite(fact_rows(shows, episodes, cast))


def count_rows_per_year(fact: DataFrame, name: str) -> DataFrame:
    """Count the rows in each fact table partition. This needs only Parquet metadata, not a column scan."""
    return fact.groupBy("airdate_year").agg(count("*").alias(name))


def fact_show_data(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the fact table at episode, genre and cast grain, partitioned by air year."""
    house = house or Lakehouse.scratch(spark)
    shows, episodes, cast = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    table = write_fact(
        clean_shows(shows), clean_episodes(episodes), clean_cast(cast), house
    )
    return table.read().select(*FACT_COLUMNS)

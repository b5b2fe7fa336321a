"""Show history and person dimensions, built from all ingested record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trim

from showlake.operators.versions import latest_known, validity_periods
from showlake.plans.cleaning import CAST_FIELDS
from showlake.plans.gold import count_shows
from showlake.sources.delivered import read_table
from showlake.tables.lakehouse import Lakehouse

TRACKED_SHOW_COLUMNS = ("show_name", "status", "network_id")
PERSON_ATTRIBUTES = ("person_name", "gender", "birthday", "country")


def build_show_history(shows: DataFrame) -> DataFrame:
    """Build an SCD type 2 dimension that tracks each show's name, status and network."""
    versions = shows.select(
        col("id").alias("show_id"),
        trim("name").alias("show_name"),
        "status",
        col("network.id").alias("network_id"),
        "ingest_time",
    )
    periods = validity_periods(versions, "show_id", TRACKED_SHOW_COLUMNS)
    return periods.withColumn("is_current", col("valid_to").isNull())


def identified_credits(cast: DataFrame) -> DataFrame:
    """Flatten raw credits to person attributes, show id and ingest time, dropping rows with a null person id."""
    columns = (
        col(CAST_FIELDS[name]).alias(name) for name in ("person_id", *PERSON_ATTRIBUTES)
    )
    return cast.select(*columns, "show_id", "ingest_time").dropna(subset="person_id")


def get_person_versions(credits: DataFrame) -> DataFrame:
    """Return the distinct versions of each person in ``identified_credits``, with first and last ingest times.

    Aggregating string values requires a sort, so this cheaper hash aggregate removes the many duplicates first.
    """
    return credits.groupBy("person_id", *PERSON_ATTRIBUTES).agg(
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("ingest_time"),
    )


def build_person_dimension(cast: DataFrame) -> DataFrame:
    """Build one row per person id, resolving each attribute independently to its latest known value."""
    credits = identified_credits(cast)
    people = (
        get_person_versions(credits)
        .groupBy("person_id")
        .agg(
            *map(latest_known, PERSON_ATTRIBUTES),
            count_distinct("person_name").alias("name_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("ingest_time").alias("last_seen"),
        )
    )
    with_counts = people.join(count_shows(credits, "person_id"), "person_id")
    return with_counts.select(
        "person_id",
        *PERSON_ATTRIBUTES,
        "name_count",
        "show_count",
        "first_seen",
        "last_seen",
    )


def show_history(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return the validity periods of each show's name, status and network."""
    table = (house or Lakehouse.scratch(spark)).silver.table("show_history")
    return table.overwrite(
        build_show_history(read_table(spark, data_dir, "raw_shows"))
    ).read()


def person_dimension(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Write and return one row per person, consolidated from duplicate and conflicting credits."""
    table = (house or Lakehouse.scratch(spark)).silver.table("people")
    return table.overwrite(
        build_person_dimension(read_table(spark, data_dir, "raw_cast"))
    ).read()

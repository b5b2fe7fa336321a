"""Data quality checks on episode values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from showlake.functions.dates import parse_iso_date
from showlake.operators.profile import profile_columns
from showlake.operators.sequences import with_previous_row
from showlake.operators.skew import skew_join
from showlake.operators.versions import value_changes
from showlake.plans.cleaning import MAX_RATING, MIN_RATING, clean_episodes, get_show_ids
from showlake.scratch import materialize
from showlake.sources.delivered import read_table, read_tables
from showlake.tables.catalog import Table
from showlake.tables.lakehouse import Lakehouse

PROFILED_COLUMNS = (
    *("id", "show_id", "season", "number", "runtime", "rating.average"),
    *("url", "name", "airdate", "type", "summary"),
)
VERSIONED_FIELDS = (
    "show_id",
    "name",
    "season",
    "number",
    "airdate",
    "runtime",
    "type",
    "rating",
)

_NUMBER_BLOCK_BITS = 16


def with_rule_violations(episodes: DataFrame, show_ids: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the rules a silver episode violates, empty if it is valid."""
    rules = {
        "unknown_show": col("listed").isNull(),
        "no_season": col("season").isNull(),
        "bad_airdate": (col("airdate") != "") & parse_iso_date("airdate").isNull(),
        "bad_runtime": col("runtime") <= 0,
        "bad_rating": ~col("rating_average").between(MIN_RATING, MAX_RATING),
    }
    joined = skew_join(
        episodes, show_ids.withColumn("listed", lit(True)), ["show_id"], "left"
    )
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return joined.withColumn("reasons", reasons).drop("listed")


def validate_and_quarantine_episodes(
    episodes: DataFrame, show_ids: DataFrame, house: Lakehouse
) -> tuple[Table, Table]:
    """Validate each episode once, then overwrite the valid and quarantined episode tables."""
    validated = materialize(with_rule_violations(episodes, show_ids))
    is_valid = col("reasons") == ""
    return (
        house.silver.table("valid_episodes").overwrite(
            validated.filter(is_valid).drop("reasons")
        ),
        house.silver.table("quarantined_episodes").overwrite(
            validated.filter(~is_valid)
        ),
    )


def find_version_conflicts(episodes: DataFrame) -> DataFrame:
    """Return the distinct value count, change count and last change time for each changed field of a raw episode."""

    def cast_to_string(name: str, value: Column) -> Column:
        # Adding zero normalizes a rating of -0.0 to 0.0, so the two also compare equal as strings.
        return (value + 0 if name == "rating" else value).cast("string")

    transitions = [
        struct(
            lit(name).alias("field_name"),
            array(
                cast_to_string(name, col("previous")[name]),
                cast_to_string(name, col(name)),
            ).alias("old_and_new"),
        )
        for name in VERSIONED_FIELDS
    ]
    versions = episodes.withColumns(
        {"episode_id": col("id"), "rating": col("rating.average")}
    )
    changes = (
        value_changes(versions, "episode_id", VERSIONED_FIELDS)
        .select("episode_id", "ingest_time", inline(array(*transitions)))
        .filter(~col("old_and_new")[0].eqNullSafe(col("old_and_new")[1]))
    )
    # Every historical value of a changed field appears as the old or new value of at least one change.
    change_values = changes.select(
        "*", posexplode("old_and_new").alias("is_new", "value")
    )
    return change_values.groupBy("episode_id", "field_name").agg(
        count_distinct(struct("value")).alias("value_count"),
        F.sum("is_new").alias("change_count"),
        F.max("ingest_time").alias("last_change_at"),
    )


def find_numbering_errors(episodes: DataFrame) -> DataFrame:
    """Return the missing episode number ranges and duplicate numbers in each season of the silver episodes."""
    season_keys = ["show_id", "season"]
    number = col("episode_number")
    number_counts = (
        episodes.dropna(subset=season_keys)
        .filter(number >= 1)
        .groupBy(*season_keys, number)
        .count()
    )
    block = shiftright(number, _NUMBER_BLOCK_BITS)
    lagged = with_previous_row(
        number_counts, season_keys, "episode_number", block, ["episode_number"]
    )

    def build_error(
        first_number: Column, last_number: Column, problem: str, count: Column
    ) -> Column:
        return struct(
            first_number.alias("first_number"),
            last_number.alias("last_number"),
            lit(problem).alias("problem"),
            count.cast("bigint").alias("episode_count"),
        )

    expected_number = zeroifnull("previous.episode_number") + 1
    gap = when(
        number > expected_number,
        build_error(expected_number, number - 1, "gap", lit(0)),
    )
    duplicate = when(
        col("count") > 1, build_error(number, number, "double", col("count"))
    )
    return lagged.select(*season_keys, inline(array(gap, duplicate))).dropna(
        subset="problem"
    )


def episode_quality_gate(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Split the episodes into valid and quarantined tables, and return each episode's validation result."""
    shows, episodes = read_tables(spark, data_dir, "raw_shows", "raw_episodes")
    valid, quarantined = validate_and_quarantine_episodes(
        clean_episodes(episodes), get_show_ids(shows), house or Lakehouse.scratch(spark)
    )
    results = (
        valid.read().withColumn("reasons", lit("")).unionByName(quarantined.read())
    )
    return results.select(
        "episode_id", "show_id", (col("reasons") == "").alias("passed"), "reasons"
    )


def episode_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw episodes' columns: nulls, blanks, distinct values, ranges and lengths."""
    return profile_columns(
        read_table(spark, data_dir, "raw_episodes"), PROFILED_COLUMNS
    )


def episode_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field changes between fetches that are lost when deduplicating to the latest version."""
    return find_version_conflicts(read_table(spark, data_dir, "raw_episodes"))


def episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each season's episode numbers."""
    return find_numbering_errors(
        clean_episodes(read_table(spark, data_dir, "raw_episodes"))
    )

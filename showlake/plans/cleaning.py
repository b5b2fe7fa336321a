"""Cleaning rules that flatten nested, repeatedly ingested records and deduplicate them to one version each.

The functions accept either bronze tables or delivered raw tables, which have the same record columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from showlake.functions.dates import air_year, parse_iso_date
from showlake.functions.text import fill_unknown, surrogate_key
from showlake.operators.dedupe import get_latest_per_key
from showlake.operators.schema_rules import flatten_columns
from showlake.tables.keyed import VERSION

MIN_RATING, MAX_RATING = 0, 10
MIN_RUNTIME, MAX_RUNTIME = 1, 600

SHOW_KEYS = ("show_id", "genre")
EPISODE_KEYS = ("episode_id",)

_VERSION_FIELDS = ("at", "file", "place")

# Maps each silver cast column to its source field path.
CAST_FIELDS = {
    "show_id": "show_id",
    "person_id": "person.id",
    "person_name": "person.name",
    "gender": "person.gender",
    "country": "person.country.name",
    "birthday": "person.birthday",
    "character_name": "character.name",
    "self": "self",
    "voice": "voice",
}


def clean_rating(column: str = "rating_average") -> Column:
    """Return the rating if it is between 0 and 10, otherwise null."""
    return when(col(column).between(MIN_RATING, MAX_RATING), col(column))


def clean_runtime(column: str = "runtime") -> Column:
    """Return the runtime if it is between 1 and 600 minutes, otherwise null."""
    return when(col(column).between(MIN_RUNTIME, MAX_RUNTIME), col(column))


def build_version_column(df: DataFrame) -> Column:
    """Build the ``VERSION`` struct from landing time, source file and record index, falling back to ingest time."""
    fields = col("ingest_time"), lit(None).cast("string"), lit(None).cast("int")
    if "landed_at" in df.columns:
        source_file = when(isnotnull("landed_at"), col("ingest_file_name"))
        fields = coalesce("landed_at", "ingest_time"), source_file, col("record_index")
    return struct(
        *(field.alias(name) for field, name in zip(fields, _VERSION_FIELDS))
    ).alias(VERSION)


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``VERSION`` for each key."""
    return get_latest_per_key(
        df, keys, [f"{VERSION}.{field}" for field in _VERSION_FIELDS]
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each ``id``, with its columns unchanged."""
    return get_latest_versions(df.select("*", build_version_column(df)), ["id"]).drop(
        VERSION
    )


def get_latest_shows(shows_df: DataFrame) -> DataFrame:
    """Return the latest version of each show, still nested, with ``id`` renamed to ``show_id``."""
    return get_latest_records(shows_df).withColumnRenamed("id", "show_id")


def flatten_shows(shows_df: DataFrame) -> DataFrame:
    """Flatten each show version into the silver columns plus ``VERSION``, with one row per genre.

    A version without genres gets a null genre, so no show is dropped.
    """
    return shows_df.select(
        col("id").alias("show_id"),
        trim("name").alias("show_name"),
        fill_unknown("language").alias("language"),
        "type",
        "status",
        "premiered",
        "runtime",
        explode_outer("genres").alias("genre"),
        *flatten_columns(shows_df, "rating", "network", "webchannel"),
        build_version_column(shows_df),
    )


def clean_shows(shows_df: DataFrame) -> DataFrame:
    """Return one flattened row per show and genre, from the latest version that lists the genre."""
    return get_latest_versions(flatten_shows(shows_df), SHOW_KEYS).drop(VERSION)


def flatten_episodes(episodes_df: DataFrame) -> DataFrame:
    """Flatten each episode version into the silver columns plus ``VERSION``."""
    return episodes_df.select(
        "show_id",
        col("id").alias("episode_id"),
        "url",
        col("name").alias("episode_name"),
        "season",
        col("number").alias("episode_number"),
        "airdate",
        "runtime",
        fill_unknown("type").alias("episode_type"),
        *flatten_columns(episodes_df, "rating"),
        build_version_column(episodes_df),
    )


def clean_episodes(episodes_df: DataFrame) -> DataFrame:
    """Return one flattened row per episode, taken entirely from its latest version, without validation or filtering."""
    return get_latest_versions(flatten_episodes(episodes_df), EPISODE_KEYS).drop(
        VERSION
    )


def with_air_date(episodes_df: DataFrame) -> DataFrame:
    """Add ``airdate_date`` and ``airdate_year``. An invalid air date yields null and the unknown-year placeholder."""
    return episodes_df.withColumns(
        {"airdate_date": parse_iso_date("airdate"), "airdate_year": air_year("airdate")}
    )


def clean_cast(cast: DataFrame) -> DataFrame:
    """Return one flattened row per credit. Credits have no primary key, so duplicates are kept."""
    return cast.select(*(col(path).alias(name) for name, path in CAST_FIELDS.items()))


def with_person_uid(cast: DataFrame) -> DataFrame:
    """Add ``person_uid``, a surrogate key derived from the person's ID and name."""
    return cast.withColumn("person_uid", surrogate_key("person_id", "person_name"))


def get_show_ids(shows_df: DataFrame) -> DataFrame:
    """Return the distinct show IDs as ``show_id``."""
    return shows_df.select(col("id").alias("show_id")).distinct()


def get_show_genres(shows_df: DataFrame) -> DataFrame:
    """Return distinct ``show_id`` and ``genre`` pairs across all versions. A version without genres yields null."""
    return shows_df.select(
        col("id").alias("show_id"), explode_outer("genres").alias("genre")
    ).distinct()


def get_non_null_genres(shows_df: DataFrame) -> DataFrame:
    """Return the ``get_show_genres`` pairs, excluding null genres."""
    return get_show_genres(shows_df).filter(col("genre").isNotNull())


def distinct_credits(cast: DataFrame) -> DataFrame:
    """Return the distinct ``show_id`` and ``person_id`` pairs where neither is null."""
    credits_df = cast.select("show_id", col("person.id").alias("person_id"))
    return credits_df.filter(
        col("show_id").isNotNull() & col("person_id").isNotNull()
    ).distinct()

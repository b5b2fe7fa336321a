"""JSON export jobs: landing zone files, and one nested document per show.

Each export is written to a hidden staging directory and then replaces its entire target directory, so no stale files
remain for deleted shows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    listagg,
    lit,
    nullifzero,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from showlake.filesystem import publishing
from showlake.operators.skew import SALT, Salting
from showlake.plans.cleaning import (
    clean_episodes,
    distinct_credits,
    get_latest_records,
    get_latest_shows,
    get_show_ids,
)
from showlake.scratch import materialize, new_scratch_path
from showlake.sources.delivered import read_table, read_tables
from showlake.sources.landing import entity_folder
from showlake.sources.schemas import ENTITIES, PER_SHOW_ENTITIES, RECORD_SCHEMAS
from showlake.sources.text_files import read_text_files, write_text_files

RECORDS_PER_FILE = 5_000
SHOWS_PER_PAGE = 250
DOCUMENTS_FOLDER = "documents"

DOCUMENT_SCHEMA = (
    "id bigint, name string, genres array<string>, "
    "seasons array<struct<season: bigint, episodes: bigint>>, cast array<bigint>"
)


def build_show_files(
    show_ids_df: DataFrame,
    records_df: DataFrame,
    entity: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Build the ``file_path`` and ``body`` of each show's JSON array files. ``records_df`` must be a file scan.

    Only shows in ``show_ids_df`` are included. Shows without records get an empty array; large ones get numbered files.
    """
    # The source file's row index distinguishes exact duplicates, so salting also spreads them across a show's files.
    json_df = records_df.dropna(subset="show_id").select(
        "show_id", _record_to_json(entity), "_metadata.row_index"
    )
    salting = Salting.measure(json_df, ["show_id"], records_per_file)
    part_suffix = [] if salting.hot is None else [nullifzero(SALT)]
    path_stem = concat_ws(
        "_", lit(entity_folder(entity) + "show"), "show_id", lit(entity), *part_suffix
    )
    return _build_json_array_files(
        salting.replicate(show_ids_df), salting.scatter(json_df), path_stem
    )


def build_show_pages(
    shows_df: DataFrame, shows_per_page: int = SHOWS_PER_PAGE
) -> DataFrame:
    """Build the ``file_path`` and ``body`` of paginated JSON arrays of shows. Empty input yields one empty array."""
    json_df = materialize(shows_df.select("id", _record_to_json("shows")))
    num_pages = max(1, math.ceil(json_df.count() / shows_per_page))
    paged_df = json_df.withColumn("page", pmod(xxhash64("id"), lit(num_pages)))
    path_stem = concat(lit(entity_folder("shows") + "shows_"), "page")
    return _build_json_array_files(
        shows_df.sparkSession.range(num_pages).toDF("page"), paged_df, path_stem
    )


def export_catalogue_to_landing(entity_dfs: Mapping[str, DataFrame], root: str) -> None:
    """Export the latest shows, with their latest episodes and all credits, in the landing layout a refresh expects.

    ``entity_dfs`` maps each entity to its raw rows. Non-finite ratings, which JSON can't represent, become null.
    """
    spark = entity_dfs["shows"].sparkSession
    finite_rating = when(F.abs("rating.average") < math.inf, col("rating.average"))
    shows_df, episodes_df = (
        get_latest_records(entity_dfs[entity]).withColumn(
            "rating", col("rating").withField("average", finite_rating)
        )
        for entity in ("shows", "episodes")
    )
    with publishing(spark, root, list(map(entity_folder, ENTITIES))) as staging_dir:
        write_text_files(build_show_pages(shows_df), staging_dir)
        show_ids_df = materialize(
            get_show_ids(
                read_landed_entity(spark, staging_dir, "shows").select(
                    inline("records")
                )
            )
        )
        per_show_dfs = {
            "episodes": materialize(episodes_df),
            "cast": materialize(entity_dfs["cast"]),
        }
        write_text_files(_build_per_show_files(show_ids_df, per_show_dfs), staging_dir)


def read_landed_entity(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read an entity's landed files, one row each, with the path's ``show_id`` (if any) and the typed ``records``."""
    return read_text_files(spark, f"{root}/{entity_folder(entity)}").select(
        regexp_extract("file_path", rf"show_(-?\d+)_{entity}", 1)
        .try_cast("bigint")
        .alias("show_id"),
        from_json("body", ArrayType(RECORD_SCHEMAS[entity])).alias("records"),
    )


def _record_to_json(entity: str) -> Column:
    fields = (col(name.lower()).alias(name) for name in RECORD_SCHEMAS[entity].names)
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("json")


def _build_json_array_files(
    file_keys_df: DataFrame, json_df: DataFrame, path_stem: Column
) -> DataFrame:
    """Build one JSON array per row of ``file_keys_df`` from the ``json_df`` rows with matching keys."""
    arrays_df = json_df.groupBy(*file_keys_df.columns).agg(
        listagg("json", ",").alias("objects")
    )
    # Hint a sort-merge join: the optimizer underestimates the size of these strings and might broadcast them.
    return file_keys_df.join(
        arrays_df.hint("merge"), file_keys_df.columns, "left"
    ).select(
        concat(path_stem, lit(".json")).alias("file_path"),
        concat_ws("", lit("["), "objects", lit("]")).alias("body"),
    )


def _build_per_show_files(
    show_ids_df: DataFrame, entity_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            build_show_files(show_ids_df, df, entity)
            for entity, df in entity_dfs.items()
        ),
    )


def build_documents(
    shows_df: DataFrame, episodes_df: DataFrame, credits_df: DataFrame
) -> DataFrame:
    """Build one nested row in ``DOCUMENT_SCHEMA`` for the latest version of each show.

    Arrays are collected only after episodes are counted and credits deduplicated, so the data a task holds per
    show is bounded by the size of its final document.
    """
    episode_counts_df = episodes_df.groupBy("show_id", "season").agg(
        count("*").alias("episodes")
    )
    seasons_df = episode_counts_df.groupBy("show_id").agg(
        collect_list(struct("season", "episodes")).alias("seasons")
    )
    cast_df = credits_df.groupBy("show_id").agg(collect_list("person_id").alias("cast"))
    show_details_df = shows_df.select(
        "show_id", "name", array_distinct(array_compact("genres")).alias("genres")
    )
    sorted_arrays = (
        sort_array(coalesce(column, array())).alias(column)
        for column in ("genres", "seasons", "cast")
    )
    joined_df = show_details_df.join(seasons_df, "show_id", "left").join(
        cast_df, "show_id", "left"
    )
    return joined_df.select(col("show_id").alias("id"), "name", *sorted_arrays)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the exported documents as text, with their show IDs and genre, season, cast and episode counts."""
    lines_df = spark.read.text(f"{root}/{DOCUMENTS_FOLDER}")
    return lines_df.withColumn("parsed", from_json("value", DOCUMENT_SCHEMA)).select(
        col("parsed.id").alias("show_id"),
        col("value").alias("document"),
        size("parsed.genres").cast("bigint").alias("genre_count"),
        size("parsed.seasons").cast("bigint").alias("season_count"),
        size("parsed.cast").cast("bigint").alias("cast_count"),
        aggregate(
            "parsed.seasons.episodes", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("episode_count"),
    )


def land_show_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each listed show's episodes and cast to per-show JSON files, then read them back and count the records."""
    root = root or new_scratch_path(spark, "landing")
    show_ids_df = get_show_ids(read_table(spark, data_dir, "raw_shows"))
    entity_dfs = {
        entity: read_table(spark, data_dir, f"raw_{entity}")
        for entity in PER_SHOW_ENTITIES
    }
    with publishing(spark, root, list(map(entity_folder, entity_dfs))) as staging_dir:
        write_text_files(_build_per_show_files(show_ids_df, entity_dfs), staging_dir)

    def count_records_per_file(entity: str) -> DataFrame:
        landed_df = read_landed_entity(spark, root, entity)
        return landed_df.select(
            "show_id", lit(entity).alias("entity"), size("records").alias("size")
        )

    record_counts_df = reduce(
        DataFrame.union, map(count_records_per_file, PER_SHOW_ENTITIES)
    )
    return record_counts_df.groupBy("show_id", "entity").agg(
        F.sum("size").alias("record_count")
    )


def show_documents_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one JSON line per show, with its genres, seasons and cast, and read the documents back."""
    root = root or new_scratch_path(spark, "documents")
    shows_df, episodes_df, cast_df = read_tables(
        spark, data_dir, "raw_shows", "raw_episodes", "raw_cast"
    )
    documents_df = build_documents(
        get_latest_shows(shows_df),
        clean_episodes(episodes_df),
        distinct_credits(cast_df),
    )
    with publishing(spark, root, [DOCUMENTS_FOLDER]) as staging_dir:
        documents_df.write.json(f"{staging_dir}/{DOCUMENTS_FOLDER}")
    return read_documents(spark, root)

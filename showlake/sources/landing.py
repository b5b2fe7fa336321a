"""Read landed JSON files as rows of ``file_path``, ``landed_at`` and ``body``, and parse their records.

The landing zone has one directory per entity, ``raw/<entity>/``. A file is valid if its body is exactly one
JSON array of objects. Anything else (a truncated download, an error object, an HTML page) yields no records and
never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract,
    substr,
    to_variant_object,
    when,
)
from pyspark.sql.types import StructType

from showlake.filesystem import exists, qualify_path
from showlake.functions.binding import let
from showlake.functions.json_values import (
    VARIANT_MAP_SCHEMA,
    EMPTY_STRUCT_SCHEMA,
    allow_duplicate_json_keys,
    cast_to_variant_schema,
    parse_json_array,
    to_variant_schema,
    cast_fields,
)
from showlake.sources.schemas import ENTITIES, PER_SHOW_ENTITIES
from showlake.sources.text_files import read_text_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def entity_folder(entity: str) -> str:
    """Return the path prefix of an entity's files."""
    return f"raw/{entity}/"


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with paths relative to ``root``.

    Raises if ``root`` has no entity directory, because a refresh from a mistyped path would empty every table.
    """
    if not any(exists(spark, f"{root}/{entity_folder(entity)}") for entity in ENTITIES):
        raise FileNotFoundError(
            f"{root} holds none of {', '.join(map(entity_folder, ENTITIES))}"
        )
    return read_text_files(spark, root).withColumnRenamed("modified_at", "landed_at")


def stream_landing_folder(
    spark: SparkSession, root: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they land, with the same columns as ``read_landing_folder``.

    Spark's streaming file source skips empty files, which hold no records, and names with a leading underscore.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).load(root)
    return files.select(
        substr("path", lit(len(qualify_path(spark, root).rstrip("/")) + 2)).alias(
            "file_path"
        ),
        col("modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def filter_files_by_entity(files: DataFrame, entity: str) -> DataFrame:
    """Return one entity's files. The filter is pushed down to the scan or listing, so other bodies are not read."""
    return files.filter(col("file_path").startswith(entity_folder(entity)))


def extract_show_id(entity: str) -> Column:
    """Extract the id from the first ``show_<digits>_<entity>`` in the path; null if absent or too large for bigint."""
    return regexp_extract("file_path", rf"show_(\d+)_{entity}", 1).try_cast("bigint")


def with_file_keys(files: DataFrame) -> DataFrame:
    """Derive ``entity`` (null outside the entity directories) and, for per-show files, ``show_id`` from the path."""
    in_entity_dir = {
        entity: col("file_path").startswith(entity_folder(entity))
        for entity in ENTITIES
    }
    return files.withColumns(
        {
            "entity": coalesce(
                *(when(in_entity_dir[entity], entity) for entity in ENTITIES)
            ),
            "show_id": coalesce(
                *(
                    when(in_entity_dir[entity], extract_show_id(entity))
                    for entity in PER_SHOW_ENTITIES
                )
            ),
        }
    )


def with_records(
    files: DataFrame, record_schema: str = EMPTY_STRUCT_SCHEMA
) -> DataFrame:
    """Add ``records``: the JSON objects parsed from ``body``, or null if the file is invalid."""
    allow_duplicate_json_keys(files.sparkSession)
    parsed = parse_json_array(col("body")).try_cast(f"array<{record_schema}>")
    return files.withColumn(
        "records",
        let(parsed, lambda records: when(forall(records, isnotnull), records)),
    )


def explode_records(files: DataFrame, record_schema: str) -> DataFrame:
    """Explode valid files into one row per JSON object, replacing ``body`` with ``record_index`` and ``record``."""
    # An inner explode would make Spark add a filter on the array's size, which parses every body again.
    exploded = with_records(files, record_schema).select(
        *(column for column in files.columns if column != "body"),
        posexplode_outer("records").alias("record_index", "record"),
    )
    return exploded.filter(col("record_index").isNotNull())


def parse_typed_records(
    files: DataFrame, schema: StructType, *, keep_source: bool = False
) -> DataFrame:
    """Apply ``explode_records`` and replace ``record`` with one typed column per field of ``schema``.

    With ``keep_source``, the full object is retained as the variant ``source_record``, including undeclared fields.
    """
    if not keep_source:
        records = explode_records(files, to_variant_schema(schema))
    else:
        source_records = explode_records(files, VARIANT_MAP_SCHEMA).withColumn(
            "source_record", to_variant_object("record")
        )
        records = source_records.withColumn(
            "record",
            cast_to_variant_schema(col("source_record"), to_variant_schema(schema)),
        )
    return records.select("*", *cast_fields(col("record"), schema)).drop("record")

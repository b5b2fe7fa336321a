"""Data quality checks on landing files before ingestion."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from showlake.functions.json_values import (
    VARIANT_MAP_SCHEMA,
    cast_to_variant_schema,
    is_valid_json,
    json_type,
    truncate_long_numbers,
)
from showlake.operators.schema_rules import column_types
from showlake.operators.skew import skew_join
from showlake.scratch import materialize
from showlake.sources.delivered import read_table
from showlake.sources.landing import (
    explode_records,
    filter_files_by_entity,
    parse_typed_records,
    with_file_keys,
    with_records,
)
from showlake.sources.schemas import PER_SHOW_ENTITIES, RECORD_SCHEMAS
from showlake.tables.lakehouse import Lakehouse

QUARANTINE_STATUSES = ("blank", "malformed", "not_records")

_PATH = ["entity", "field_path"]


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``entity``, ``show_id``, a ``verdict`` status and, for loadable files, ``record_count``."""
    status = (
        when(col("entity").isNull(), "foreign")
        .when(col("body").rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(
            col("records").isNull(),
            when(is_valid_json(col("body")), "not_records").otherwise("malformed"),
        )
        .when(
            col("entity").isin(*PER_SHOW_ENTITIES) & col("show_id").isNull(), "no_key"
        )
        .otherwise("ok")
    )
    record_count = when(col("entity").isNotNull(), array_size("records").cast("bigint"))
    classified = with_records(with_file_keys(files)).withColumns(
        {"verdict": status, "record_count": record_count}
    )
    return classified.drop("records")


def quarantine_files(files: DataFrame, house: Lakehouse) -> DataFrame:
    """Overwrite the quarantine table with the files that can't be loaded, and return every file's status."""
    is_invalid = col("verdict").isin(*QUARANTINE_STATUSES)
    # Materialize so that each file is parsed once, keeping the body only for invalid files.
    classified = materialize(
        classify_files(files).withColumn("body", when(is_invalid, col("body")))
    )
    invalid_files = classified.filter(is_invalid).select(
        "file_path", "landed_at", "body", "verdict"
    )
    house.bronze.table("landing_quarantine").overwrite(invalid_files)
    return classified.select(
        "file_path", "entity", "show_id", "verdict", "record_count"
    )


def check_completeness(files: DataFrame) -> DataFrame:
    """Count files by show and per-show entity, and mark each pair as complete, unreadable, missing or stale."""
    shows = parse_typed_records(
        filter_files_by_entity(files, "shows"),
        StructType([RECORD_SCHEMAS["shows"]["id"]]),
    )
    expected = shows.select(
        col("id").alias("show_id"),
        explode(lit(list(PER_SHOW_ENTITIES))).alias("entity"),
        lit(1).alias("listing"),
    )
    actual = with_records(with_file_keys(files).dropna(subset="show_id")).select(
        "show_id", "entity", col("records").isNotNull().alias("readable")
    )
    file_count = count("readable")
    readable_count = count_if("readable")
    state = (
        when(count("listing") == 0, "stale")
        .when(file_count == 0, "missing")
        .when(readable_count == 0, "unreadable")
        .otherwise("complete")
    )
    return (
        actual.unionByName(expected.dropna(subset="show_id"), allowMissingColumns=True)
        .groupBy("show_id", "entity")
        .agg(
            file_count.alias("file_count"),
            readable_count.alias("readable_count"),
            state.alias("state"),
        )
    )


def check_contract(files: DataFrame, entity: str) -> DataFrame:
    """Count an entity's records with a missing, mistyped or unexpected top-level field, per file and field."""
    schema = {
        name: data_type.split("<")[0]
        for name, data_type in column_types(RECORD_SCHEMAS[entity]).items()
    }
    fields = map_zip_with(
        _string_map_literal(schema),
        "record",
        lambda name, dtype, value: struct(name, dtype, value),
    )
    # Pre-aggregating by type leaves a few rows per file to compare, instead of every field of every record.
    type_counts = (
        _parse_full_records(filter_files_by_entity(files, entity))
        .select(
            "file_path",
            inline_outer(map_values(fields)).alias("field_name", "expected", "value"),
        )
        .groupBy(
            "file_path",
            "field_name",
            "expected",
            json_type(col("value")).alias("found"),
        )
        .count()
    )
    violation = _classify_field_violation(col("expected"), col("found"))
    by_violation = type_counts.groupBy(
        "file_path", "field_name", violation.alias("problem")
    )
    return by_violation.agg(
        F.sum(when(violation.isNotNull(), col("count"))).alias("object_count")
    ).dropna()


def _parse_full_records(files: DataFrame) -> DataFrame:
    """Parse records with all their fields. For type inspection only, since long numbers are truncated."""
    return explode_records(
        files.withColumn("body", truncate_long_numbers(col("body"))), VARIANT_MAP_SCHEMA
    )


def _string_map_literal(entries: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def _classify_field_violation(expected: Column, actual: Column) -> Column:
    return (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when((actual != expected) & (actual != "null"), "type_mismatch")
    )


def infer_fields(files: DataFrame) -> DataFrame:
    """Infer the type and count occurrences and nulls for each entity and dotted field path, at any depth.

    The files are parsed once. Each later pass reads only the nested objects found by the previous pass.
    """
    objects = _parse_full_records(with_file_keys(files).dropna(subset="entity")).select(
        "entity",
        struct("file_path", "record_index").alias("object"),
        lit(None).cast("string").alias("field_path"),
        lit(False).alias("dotted"),
        col("record").alias("fields"),
    )
    levels = [_explode_object_fields(objects)]
    while not (objects := levels[-1].filter(col("type") == "struct")).isEmpty():
        levels.append(_explode_object_fields(objects))

    types = sort_array(array_distinct(flatten(collect_set("types"))))
    inferred_type = when(size(types) == 1, get(types, 0)).when(
        types == lit(["bigint", "double"]), "double"
    )
    return (
        _aggregate_field_paths(reduce(DataFrame.unionByName, levels))
        .groupBy(*_PATH)
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            *(
                F.sum(column).alias(column)
                for column in ("present_count", "null_count")
            ),
        )
    )


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    """Explode each object into one row per field, with its path, JSON type and any nested fields."""
    entries = objects.select("*", explode_outer("fields").alias("name", "value"))
    typed_fields = entries.dropna(subset="name").select(
        "entity",
        "object",
        concat_ws(".", "field_path", "name").alias("field_path"),
        (col("dotted") | col("name").contains(".")).alias("dotted"),
        json_type(col("value")).alias("type"),
        cast_to_variant_schema(col("value"), VARIANT_MAP_SCHEMA).alias("fields"),
    )
    return materialize(typed_fields)


def _aggregate_field_paths(fields: DataFrame) -> DataFrame:
    """Compute partial counts and ``types`` per field path.

    A dot in a field name can make a path occur twice in one record. Only such paths are deduplicated per record.
    """
    ambiguous_paths = materialize(
        fields.filter("dotted").select(*_PATH, lit(True).alias("ambiguous")).distinct()
    )
    flagged = skew_join(fields.drop("fields"), ambiguous_paths, _PATH, "left")
    is_null = col("type") == "null"
    count_cap = when(isnotnull("single"), 1)
    return (
        flagged.withColumn("single", when(col("ambiguous"), col("object")))
        .groupBy(*_PATH, "single")
        .agg(
            sort_array(collect_set(when(~is_null, col("type")))).alias("types"),
            least(count("*"), count_cap).alias("present_count"),
            least(count_if(is_null), count_cap).alias("null_count"),
        )
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Classify every landing file, and quarantine the blank, malformed and non-record ones."""
    return quarantine_files(
        read_table(spark, data_dir, "landing_files"), house or Lakehouse.scratch(spark)
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed show list with the per-show files, to find files that are stale or need refetching."""
    return check_completeness(read_table(spark, data_dir, "landing_files"))


def landing_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, mistyped and unexpected fields in each episode landing file."""
    return check_contract(read_table(spark, data_dir, "landing_files"), "episodes")


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's schema from all landing files, to detect rare fields and inconsistent types."""
    return infer_fields(read_table(spark, data_dir, "landing_files"))

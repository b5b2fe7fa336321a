"""Session catalog registration, so that Spark SQL can query a table's current snapshot by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from showlake.tables.copies import KEYS_FOLDER, WRITE_ID, Snapshot, identifier

_VIEW_COMMENT = "The rows of a table that is stored in several parts"


def quote_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_replaceable_entry_type(spark: SparkSession, name: str) -> str | None:
    """Return TABLE or VIEW for a catalog entry, or ``None`` if it is missing. Raises if it can't be dropped safely."""
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType != "EXTERNAL" and entry.description != _VIEW_COMMENT:
        raise ValueError(
            f"{name} is not an external table; replacing it would delete it"
        )
    return "VIEW" if entry.tableType == "VIEW" else "TABLE"


def register(copy: Snapshot, schema: str, table: str) -> None:
    """Register a snapshot as an external table, or as a view if it has multiple parts. No files are modified."""
    spark = copy.spark
    name, rows_table, keys_table = (
        identifier(schema, table + suffix) for suffix in ("", "__rows", "__keys")
    )
    for entry in (name, rows_table, keys_table):
        if entry_type := get_replaceable_entry_type(spark, entry):
            spark.sql(f"DROP {entry_type} {entry}")

    is_multipart = len(copy.parts) > 1
    partition_columns = [WRITE_ID] * is_multipart + (
        [identifier(copy.partition_by)] if copy.partition_by else []
    )
    paths = {}
    for part in copy.parts:
        write_spec = (quote_string_literal(part.write),) * is_multipart
        if copy.partition_by:
            paths |= {
                (*write_spec, value): f"{part.folder}/{copy.partition_by}={value}"
                for value in part.partitions
            }
        elif is_multipart:
            paths[write_spec] = part.folder
    _create(
        copy,
        rows_table if is_multipart else name,
        copy.schema.toDDL(),
        partition_columns,
        paths,
    )

    if is_multipart:
        if copy.key_names:
            key_parts = (part for part in copy.parts if part.key_names)
            key_paths = {
                (quote_string_literal(part.write),): f"{part.folder}/{KEYS_FOLDER}"
                for part in key_parts
            }
            _create(copy, keys_table, copy.key_schema.toDDL(), [WRITE_ID], key_paths)
        spark.sql(
            f"CREATE VIEW {name} COMMENT '{_VIEW_COMMENT}' AS {copy.statement(rows_table, keys_table)}"
        )


def _create(
    copy: Snapshot,
    name: str,
    columns: str,
    partition_columns: list[str],
    paths: Mapping[tuple, str],
) -> None:
    columns += f", {WRITE_ID} STRING" * (WRITE_ID in partition_columns)
    partitioning = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    location = quote_string_literal(f"{copy.home}/{copy.folder}")
    copy.spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partitioning} LOCATION {location}"
    )

    def build_partition_clause(values: tuple, path: str) -> str:
        spec = ", ".join(
            f"{column} = {value}" for column, value in zip(partition_columns, values)
        )
        return (
            f"PARTITION ({spec}) LOCATION {quote_string_literal(f'{copy.home}/{path}')}"
        )

    if paths:
        copy.spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(build_partition_clause(*item) for item in paths.items())}"
        )

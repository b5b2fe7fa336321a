"""Schema validation and schema merging. The checks use metadata only and do not scan any data."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, count, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnCheck:
    """The expected and actual type names of a column. A type is ``None`` if that schema lacks the column."""

    column: str
    expected: str | None
    found: str | None

    @property
    def verdict(self) -> str:
        """The check result: ``ok``, ``missing``, ``unexpected`` or ``type_mismatch``."""
        if self.found is None:
            return "missing"
        if self.expected is None:
            return "unexpected"
        return "ok" if self.expected == self.found else "type_mismatch"

    def __str__(self) -> str:
        return f"{self.column}: {self.verdict} (expected {self.expected or 'none'}, found {self.found or 'none'})"


class SchemaViolation(ValueError):
    """Raised when a DataFrame doesn't match a schema. The message and ``problems`` list every offending column."""

    def __init__(self, table_name: str, problems: Iterable[ColumnCheck]) -> None:
        self.problems = list(problems)
        super().__init__(
            "\n  ".join(
                [f"The schema of {table_name} is violated:", *map(str, self.problems)]
            )
        )


def column_types(schema: StructType) -> dict[str, str]:
    """Map each top-level column name to its lowercase type name."""
    return {field.name: field.dataType.simpleString() for field in schema}


def check_schema(df: DataFrame, expected_types: Mapping[str, str]) -> list[ColumnCheck]:
    """Return one check per expected or actual column. Names must match exactly; order and nullability are ignored."""
    actual_types = column_types(df.schema)
    return [
        ColumnCheck(name, expected_types.get(name), actual_types.get(name))
        for name in {**expected_types, **actual_types}
    ]


def enforce_schema(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` if it has exactly the expected columns and types, otherwise raise ``SchemaViolation``."""
    failed_checks = [
        check for check in check_schema(df, expected_types) if check.verdict != "ok"
    ]
    if failed_checks:
        raise SchemaViolation(table_name, failed_checks)
    return df


def build_schema_report(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return the ``check_schema`` results as a DataFrame, with the ``enforce_schema`` outcome and the row count."""
    checks = check_schema(df, expected_types)
    passed = True
    try:
        enforce_schema(df, expected_types)
    except SchemaViolation as violation:
        log.info("%s", violation)
        passed = False
    columns = {
        "column_name": [check.column for check in checks],
        "expected_type": [check.expected for check in checks],
        "found_type": [check.found for check in checks],
        "verdict": [check.verdict for check in checks],
    }
    check_results = arrays_zip(
        *(lit(values).cast("array<string>") for values in columns.values())
    )
    summary_df = df.select(lit(passed).alias("passed"), count("*").alias("row_count"))
    return summary_df.select(
        inline(check_results).alias(*columns), "passed", "row_count"
    )


def align_to_merged_schema(
    df: DataFrame, existing_df: DataFrame, table_name: str = "the table"
) -> DataFrame:
    """Align ``df`` to the union of both schemas, matching fields by name at any depth and null-filling missing ones.

    Existing fields keep their position. Conflicting types raise ``SchemaViolation`` and are never coerced.
    """
    conflicts = list(_find_type_conflicts(existing_df.schema, df.schema, ()))
    if conflicts:
        raise SchemaViolation(table_name, conflicts)
    return existing_df.limit(0).unionByName(df, allowMissingColumns=True)


def leaf_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    """Map the dotted path of each non-struct field to its type name."""
    types_by_path: dict[str, str] = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            types_by_path |= leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            types_by_path[prefix + field.name] = field.dataType.simpleString()
    return types_by_path


def flatten_columns(df: DataFrame, *columns: str) -> list[Column]:
    """Return the leaf fields of ``columns``, aliased by their underscore-joined paths. A null struct yields nulls."""
    return [
        col(path).alias(path.replace(".", "_"))
        for path in leaf_types(df.select(*columns).schema)
    ]


def _find_type_conflicts(
    existing: DataType, incoming: DataType, path: tuple[str, ...]
) -> Iterator[ColumnCheck]:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        # Spark resolves names case-insensitively, so names that differ only in case are the same field.
        incoming_types = {field.name.lower(): field.dataType for field in incoming}
        for field in existing:
            if field.name.lower() in incoming_types:
                yield from _find_type_conflicts(
                    field.dataType,
                    incoming_types[field.name.lower()],
                    (*path, field.name),
                )
    elif isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        yield from _find_type_conflicts(
            existing.elementType, incoming.elementType, (*path, "element")
        )
    elif existing.simpleString() != incoming.simpleString():
        yield ColumnCheck(
            ".".join(path), existing.simpleString(), incoming.simpleString()
        )

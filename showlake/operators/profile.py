"""Exact column statistics in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

# Each data type has its own value column, since large ids would collide if cast to double.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def profile_columns(df: DataFrame, column_paths: Sequence[str]) -> DataFrame:
    """Return one row of statistics per bigint, double or string column; ``column_paths`` may name nested fields.

    The data is first aggregated to counts by column and value. This distributes every column across all tasks
    and turns distinct counts into plain counts.
    """
    types = {
        path: field.dataType.simpleString()
        for path, field in zip(column_paths, df.select(*column_paths).schema)
    }
    if unsupported := [
        path for path in column_paths if types[path] not in _VALUE_COLUMN_TYPES.values()
    ]:
        raise ValueError(f"Can't profile the type of {unsupported}")

    def to_value_struct(path: str) -> Column:
        values = {
            name: col(path) if types[path] == dtype else lit(None)
            for name, dtype in _VALUE_COLUMN_TYPES.items()
        }
        value_cols = (
            value.cast(_VALUE_COLUMN_TYPES[name]).alias(name)
            for name, value in values.items()
        )
        return struct(lit(path).alias("column_name"), *value_cols)

    value_counts = (
        df.select(inline(array(*map(to_value_struct, column_paths))))
        .groupBy("column_name", *_VALUE_COLUMN_TYPES)
        .count()
    )
    # Placeholders don't affect the counts, but ensure one output row per column even if the table is empty.
    placeholders = df.sparkSession.tvf.explode(lit(list(column_paths))).toDF(
        "column_name"
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    is_null = isnull("whole") & isnull("real") & isnull("text")
    is_string_column = col("column_name").isin(
        [path for path in column_paths if types[path] == "string"]
    )
    numeric_value = coalesce(
        col("whole").cast("double"), when(~isnan("real"), col("real"))
    )
    per_column = value_counts.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("column_name")
    return per_column.agg(
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_string_column, count_rows_where(trim("text") == "")).alias(
            "blank_count"
        ),
        F.max(length("text")).cast("bigint").alias("max_length"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )

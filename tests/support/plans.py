"""Helpers for inspecting query plans, partition skew and file layout."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from showlake.tables.catalog import Table
from showlake.tables.maintenance import with_file_path


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. All columns are read so that no plan step is pruned."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def nulls_first_key(value) -> tuple:
    return value is not None, value


def assert_clustered(table: Table, key: str) -> None:
    """Assert that each file is sorted by ``key`` and file ranges within a partition overlap only at their endpoints."""
    partition_col = col(table.partition_by) if table.partition_by else lit(0)
    keys_by_file: dict[tuple, list] = {}
    for partition, path, key_value in (
        with_file_path(table).select(partition_col, "file_path", key).collect()
    ):
        keys_by_file.setdefault((partition, path), []).append(
            nulls_first_key(key_value)
        )
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    ranges = sorted(
        (partition, keys[0], keys[-1]) for (partition, _), keys in keys_by_file.items()
    )
    assert all(
        first[0] != second[0] or first[2] <= second[1]
        for first, second in pairwise(ranges)
    )

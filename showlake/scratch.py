"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from showlake.filesystem import ManagedDirectory
from showlake.session import with_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="showlake-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory configured for scratch data.

    Falls back to a temporary directory in local mode only.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_local_temp_root().name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data created in the block on exit. DataFrames that read it must not be used afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_active_scope.reset, _active_scope.set(cleanup_stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Run ``cleanup`` when the innermost scratch scope exits. Without an active scope, scratch data is retained."""
    scope = _active_scope.get()
    if scope is not None:
        scope.callback(cleanup)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    directory = ManagedDirectory(spark, get_scratch_root(spark), f"showlake-{label}")
    register_cleanup(directory.remove)
    return directory.path


def materialize(rows: DataFrame, *, drop_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    With ``drop_shuffles``, Spark deletes the query's shuffle files immediately instead of at garbage collection.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    (
        with_settings(rows, _SHUFFLE_CLEANUP_SETTINGS) if drop_shuffles else rows
    ).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Helpers for inspecting lakehouse tables on the local filesystem."""

from __future__ import annotations

from pathlib import Path
from showlake.tables.catalog import Table


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def stored_bytes(table: Table) -> int:
    """Return the total size in bytes of the Parquet files across all copies of a table."""
    return sum(
        path.stat().st_size for path in to_local_path(table.home).rglob("*.parquet")
    )

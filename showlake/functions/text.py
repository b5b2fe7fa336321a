"""Column expressions for string labels and names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    translate,
    trim,
)

# Placeholder label for a missing category.
UNKNOWN = "Unknown"


def fill_unknown(column: str) -> Column:
    """Replace null categories with ``UNKNOWN``. Blank strings are preserved."""
    return coalesce(col(column), lit(UNKNOWN))


def surrogate_key(*columns: str) -> Column:
    """Concatenate the columns with underscores, skipping nulls. All-null input yields an empty string."""
    return concat_ws("_", *(col(column).cast("string") for column in columns))


def normalize_name(column: str) -> Column:
    """Collapse repeated spaces, trim, and lowercase ASCII letters. Other characters are unchanged."""
    trimmed = trim(regexp_replace(column, " +", " "))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)

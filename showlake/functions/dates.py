"""Date expressions that tolerate malformed strings and don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_micros,
    when,
    year,
)

# Sentinel air year for episodes whose air date is missing or invalid.
UNKNOWN_YEAR = 9999

MICROS_PER_HOUR = 3_600_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null for other formats or invalid dates."""
    return when(col(column).rlike(_ISO_DATE_PATTERN), col(column).try_cast("date"))


def air_year(column: str) -> Column:
    """Return the year of a strict YYYY-MM-DD string, or ``UNKNOWN_YEAR`` if it can't be parsed."""
    return coalesce(year(parse_iso_date(column)), lit(UNKNOWN_YEAR))


def epoch_hour(column: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_micros(column) / MICROS_PER_HOUR)


def epoch_day(column: str) -> Column:
    """Convert a timestamp to whole days since the Unix epoch."""
    return floor(epoch_hour(column) / 24)


def utc_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its UTC calendar month."""
    return trunc(date_from_unix_date(epoch_day(column).cast("int")), "month")

"""Date and season expressions, and parsers for the source's timestamp format."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Source timestamp format: yyyy-MM-dd'T'HH:mm:ss.SSS.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"

# Sentinel inspection date that the source uses for locations not yet inspected.
UNINSPECTED_SENTINEL_DATE = dt.date(1900, 1, 1)

# Month numbers by season.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def date_literal(date: dt.date | None) -> Column:
    """Return ``date`` as a DATE literal, passed as a string to avoid time zone conversion."""
    return lit(date and date.isoformat()).cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact source format. Return null otherwise, even in ANSI mode."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a source-format timestamp to a date, or null if it is invalid."""
    return parse_timestamp(text).cast("date")


def inspection_day() -> Column:
    """Return ``inspection_date`` cast to a date."""
    return col("inspection_date").cast("date")


def is_inspected() -> Column:
    """Check whether a row is an actual inspection rather than a placeholder for an uninspected location."""
    return inspection_day() > date_literal(UNINSPECTED_SENTINEL_DATE)


def season_of(month: Column) -> Column:
    """Map a month number to its season, or null if it is outside 1 to 12."""
    return coalesce(
        *[when(month.isin(*months), season) for season, months in SEASON_MONTHS.items()]
    )

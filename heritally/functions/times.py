"""Event-time expressions. The contest uses UTC, so nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Leaderboard windows are aligned to the Unix epoch (1970-01-01 UTC), not to calendar months.
WINDOW_DAYS = 31
DEFAULT_WINDOW = f"{WINDOW_DAYS} days"

# Watermark delay: how long a stream waits for late events before emitting a window.
DEFAULT_DELAY = "1 day"

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d?:\d\d?"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d?(?:\.\d+)?"
_ZONED_PATTERN = _SECOND_PATTERN + r"(?:Z| UTC|[+-]\d\d(?::?\d\d)?)"

# Maps each format without a time zone to the suffix that makes it a full UTC timestamp.
_DEFAULT_SUFFIXES = {
    _SECOND_PATTERN: "Z",
    _MINUTE_PATTERN: ":00Z",
    _DATE_PATTERN: "T00:00:00Z",
}


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fractional seconds and time zone into a timestamp.

    Defaults to midnight and UTC. Invalid timestamps and other formats return null. The format is
    validated first because Spark's cast also accepts a year alone, or a time alone with today's date:
    a single bad value like "4000" would advance a stream's watermark past all future uploads.
    """
    zoned_text = when(text.rlike(rf"\A\s*{_ZONED_PATTERN}\s*\z"), text)
    for format_pattern, suffix in _DEFAULT_SUFFIXES.items():
        pattern = rf"\A\s*({format_pattern})\s*\z"
        zoned_text = zoned_text.when(
            text.rlike(pattern), regexp_replace(text, pattern, f"$1{suffix}")
        )
    return zoned_text.try_cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def window_number(timestamp: Column | str, days: int = WINDOW_DAYS) -> Column:
    """Return the index of the tumbling window containing the timestamp. Window 0 starts at the Unix epoch."""
    return floor(unix_seconds(timestamp) / (days * SECONDS_PER_DAY))


def window_start(window_index: Column, days: int = WINDOW_DAYS) -> Column:
    """Return the start timestamp of the window with the given index."""
    return timestamp_seconds(window_index * (days * SECONDS_PER_DAY))


def window_bounds() -> list[Column]:
    """Extract ``window_start`` and ``window_end`` from the ``window`` struct of a windowed aggregation."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]

"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"
_TIMESTAMP_BOUNDS = ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts year-only and time-only strings.
    Timestamps whose offset shifts them outside years 1 to 9999 are sentinels and also become null.
    """
    has_offset = _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _OFFSET_PATTERN)
    is_boundary_year = text.startswith("0001") | text.startswith("9999")
    bounds = [lit(bound).cast("timestamp") for bound in _TIMESTAMP_BOUNDS]
    with_offset = (
        when(
            is_boundary_year
            & has_offset
            & ~text.try_cast("timestamp").between(*bounds),
            None,
        )
        .when(has_offset, text)
        .when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN),
            concat(text, lit("Z")),
        )
        .when(_matches_pattern(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse the date part of an ISO string, ignoring any offset. Return null for invalid input."""
    is_iso = _matches_pattern(
        text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_OFFSET_PATTERN}?)?"
    )
    return when(is_iso, text).try_cast("date")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def day_start(date: Column | str) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def within_days(timestamp_col: str, start_date: Column, end_date: Column) -> Column:
    """Build an inclusive UTC date range filter on a timestamp that supports predicate pushdown."""
    return (col(timestamp_col) >= day_start(start_date)) & (
        col(timestamp_col) < day_start(end_date + 1)
    )


def format_utc(timestamp: Column, pattern: str = PLAIN_TIME_FORMAT) -> Column:
    """Format a timestamp in UTC. Uses `to_csv` because `date_format` takes no time zone."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": pattern,
        "timestampNTZFormat": pattern,
    }
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))

"""Date parsing and formatting. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, date_add, expr, lit, trunc, when

from lakegate.functions.text import matches

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP = _ISO_DATE + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_US_DATE = r"[0-9]{2}/[0-9]{2}/" + _YEAR

EPOCH = datetime(1970, 1, 1)

# The hour of the daily validation run.
RUN_HOUR = 5

# Inclusive bounds of the years 0001 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(ts: datetime | None = None) -> Column:
    """Build a timestamp literal, defaulting to now. ``lit`` would shift it by the system time zone."""
    ts = ts or utc_now()
    if ts.tzinfo:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return lit(ts.isoformat()).cast("timestamp_ntz")


def iso_day(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    return when(matches(text, _ISO_DATE), text.try_cast("date"))


def parse_us_date(text: Column) -> Column:
    """Strictly parse ``MM/dd/yyyy`` as a date, returning null if invalid."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(matches(text, _US_DATE), iso_text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse a *valid* date as a timestamp: ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return when(matches(text, _ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def readable_time(text: Column) -> Column:
    """Parse a *readable* date as a timestamp: ISO format, falling back to ``MM/dd/yyyy`` at midnight."""
    return coalesce(iso_time(text), parse_us_date(text).cast("timestamp_ntz"))


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds."""
    return ts.cast("string").substr(1, 19)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 0001 to 9999."""
    return when(
        millis.between(*_MILLIS_RANGE),
        timestamp_literal(EPOCH) + expr("INTERVAL '0.001' SECOND") * millis,
    )


def month_start(ts: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(ts.cast("date"), "month")


def format_month(ts: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return month_start(ts).cast("string").substr(1, 7)


def day_literal(day: date) -> Column:
    """Build a date literal. ``lit`` would fail on years below 1000 and shift dates before the Gregorian cutover."""
    return lit(day.isoformat()).cast("date")


def run_day(ts: Column, hour: int = RUN_HOUR) -> Column:
    """Return the date of the first daily run at or after a timestamp."""
    return date_add(
        (ts - expr(f"INTERVAL '{hour}:00:00.000001' HOUR TO SECOND")).cast("date"), 1
    )


def descending_time_key(ts: Column) -> Column:
    """Build a descending sort key for a timestamp, for use inside structs, which only sort ascending."""
    return timestamp_literal(EPOCH) - ts


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")

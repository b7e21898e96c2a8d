"""Date and time expressions that are independent of the current time and session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    when,
    year,
)

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(column.cast("date"), "month")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def month_number(day: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return year(day) * 12 + month(day)


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from one ``timestamp_ntz`` to another."""
    return (end - start).cast("decimal(18,6)")


def timestamp(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")

"""Calendar arithmetic on dates and on `timestamp_ntz` values that represent UTC.

Spark's `date_trunc`, `timestamp_diff` and `timestamp_seconds` use the session time zone and shift
values that fall in a DST gap. These functions are independent of the session time zone.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    floor,
    hour,
    lit,
    make_date,
    month,
    pmod,
    trim,
    unix_micros,
    when,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)

# Year-month-day with hyphens; month and day may be unpadded. Year 0000 is invalid.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def utc_timestamp_literal(value: date | datetime) -> Column:
    """Return a UTC timestamp literal. Dates map to midnight; naive datetimes are assumed UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day string, ignoring surrounding spaces. Return null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(DATE_PATTERN), trimmed.try_cast("date"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`: 23:59 to 00:01 is one day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date")).cast(
        "bigint"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(19,6)")).cast(
        "bigint"
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC `timestamp_ntz`."""
    return utc_timestamp_literal(EPOCH) + as_column(seconds).cast("interval second")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return from_epoch_seconds(unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + hour(timestamp).cast("interval hour")


def month_number(day: ColumnOrName) -> Column:
    """Return months since January of year 0: a cheap grouping key, consecutive across years."""
    return year(day).cast("bigint") * 12 + month(day) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a `month_number` value."""
    month_index = as_column(month_index)
    return make_date(floor(month_index / 12), pmod(month_index, lit(12)) + 1, lit(1))


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM`."""
    return date_format(day, "yyyy-MM")

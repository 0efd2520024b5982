"""Date parsing and calendar arithmetic that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    reverse,
    split,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Day, month and a four-digit year. Year 0000 is rejected because the calendar has no year zero.
_DAY_FIRST_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``5/3/2019`` (5 March 2019). Other formats and invalid dates give null.

    Casting the reversed parts is faster than a datetime pattern and unaffected by parser settings.
    """
    text = as_column(text)
    year_first = array_join(reverse(split(trim(text), "/")), "-")
    return when(text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date"))


def period_index(timestamp: ColumnOrName, days: int) -> Column:
    """Return the index of the timestamp's period, counting ``days``-day periods from the epoch."""
    return floor(unix_seconds(timestamp) / (days * SECONDS_PER_DAY))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, days=1).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_quarter(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC calendar quarter."""
    return trunc(utc_day(timestamp), "quarter")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def add_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + days * MICROS_PER_DAY)


def within_days(start: ColumnOrName, end: ColumnOrName, days: int) -> Column:
    """Return whether ``end`` is between 0 and ``days`` 24-hour days after ``start``, inclusive."""
    return (unix_micros(end) - unix_micros(start)).between(0, days * MICROS_PER_DAY)


def month_elapsed_fraction(timestamp: ColumnOrName) -> Column:
    """Return the fraction of the UTC month elapsed at a timestamp, in the range [0, 1)."""
    month = utc_month(timestamp)
    elapsed_micros = unix_micros(timestamp) - unix_micros(utc_midnight(month))
    return elapsed_micros / (dayofmonth(last_day(month)) * MICROS_PER_DAY)

"""Date and time arithmetic on `timestamp_ntz` values in UTC.

`date_trunc`, `date_format` and `timestampdiff` convert such values through the session time zone,
which shifts those that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
FIRST_MONDAY = date(1970, 1, 5)


def timestamp_ntz_lit(value: date | datetime | str | None) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of the timestamp."""
    return column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def week_number(timestamp: ColumnOrName) -> Column:
    """Return the number of weeks since `FIRST_MONDAY`, so consecutive weeks differ by one."""
    return F.floor(
        F.datediff(truncate_to_day(timestamp), F.lit(FIRST_MONDAY)) / 7
    ).cast("int")


def week_start(week_index: ColumnOrName) -> Column:
    """Return the Monday for a `week_number` index."""
    return F.date_add(F.lit(FIRST_MONDAY), column(week_index) * 7)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    day = truncate_to_day(timestamp)
    return (F.year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.add_months(F.lit(EPOCH.date()), column(month_index))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end).cast("double") / 60)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(timestamp_ntz_lit(EPOCH), timestamp)


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the Unix epoch.

    `duration` must be a whole number of seconds.
    """
    return F.floor(
        F.floor(epoch_seconds(timestamp)).cast("long") / duration.total_seconds()
    )


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the window start time for a `period_number` index."""
    return timestamp_ntz_lit(EPOCH) + F.lit(duration) * column(period_index)


def ntz_to_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to a time-zone-aware `timestamp`, the only type watermarks accept."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. This is the inverse of `ntz_to_timestamp`."""
    return period_start(F.unix_micros(timestamp), timedelta(microseconds=1))

"""Date and time arithmetic on local timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` all depend on the session time
zone. These helpers do not, so results are the same wherever a job runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    trunc,
    year,
)

from settlebook.functions.numbers import integer_divide
from settlebook.schema import TIME


def local_time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast(TIME)


def interval_literal(seconds: float) -> Column:
    """Create an interval literal to add to a timestamp or compare with a timestamp difference."""
    return lit(timedelta(seconds=seconds))


def interval_to_seconds(interval: Column, below_s: int = 10**12) -> Column:
    """Convert an interval to signed decimal seconds, sized for magnitudes under ``below_s``."""
    return interval.cast(f"decimal({len(str(below_s - 1)) + 6},6)")


def interval_to_days(interval: Column) -> Column:
    """Convert an interval to 24-hour days, truncated toward zero."""
    return extract(lit("DAY"), interval)


def to_calendar_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01, so the result is never negative."""
    return (timestamp - local_time_literal(datetime.min)).cast("bigint")


def time_bucket(timestamp: Column, width_s: int) -> Column:
    """Return the index of the ``width_s``-second bucket that contains the timestamp."""
    return integer_divide(to_calendar_seconds(timestamp), width_s)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast(TIME) + make_dt_interval(hours=hour(timestamp))


def hour_label(timestamp: Column) -> Column:
    """Format the hour of day as a sortable, zero-padded string, '00' to '23'."""
    return lpad(hour(timestamp).cast("string"), 2, "0")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)

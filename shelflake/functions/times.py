"""Date and time arithmetic for timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestampdiff` depend on the session time zone, and are off by
an hour around daylight saving transitions. These expressions give the same result in every time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def moment(value: datetime | str | None) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime or a timestamp string."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def truncate_to_date(column: str) -> Column:
    """Return the date part of the timestamp."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_date(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return truncate_to_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal, negative if `end` is earlier."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def to_epoch_micros(column: str) -> Column:
    """Convert the timestamp to microseconds since the Unix epoch, preserving order and uniqueness."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )

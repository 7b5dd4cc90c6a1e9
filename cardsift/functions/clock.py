"""Time-zone-independent timestamp arithmetic.

Transaction timestamps have no time zone. ``date_trunc`` and ``unix_micros`` would convert them using the
session time zone and shift values near a daylight-saving transition; these expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Spark would interpret a naive ``datetime`` in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        * MICROS_PER_SECOND
    ).cast("long")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")

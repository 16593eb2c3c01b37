"""Timestamp expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, pmod, unix_micros

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def exceeds_hours_after(
    timestamp: Column | str, start: Column | str, hours: int
) -> Column:
    """Return whether `timestamp` is more than `hours` after `start`."""
    return unix_micros(timestamp) - unix_micros(start) > hours * MICROS_PER_HOUR

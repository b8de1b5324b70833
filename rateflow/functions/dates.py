"""Date and time expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of the month. Group by this value and format it afterwards."""
    return F.trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide bucket containing ``timestamp``, counted from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)),
        F.lit(bucket_micros),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def offsets(length: Column) -> Column:
    """Return the array ``0 .. length - 1``, or null (which explodes to no rows) if ``length`` is not positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1))

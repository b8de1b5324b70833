"""Sets of days within a month, encoded as bitmasks. The least significant bit is the first of the month.

Bitmasks let a regular aggregation collect distinct dates while shuffling one row per month instead of one per day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday-to-Friday bits for six consecutive weeks, starting on a Monday.
_WEEKDAY_MASK = sum(0b11111 << 7 * week for week in range(6))


def collect_days(day: Column | str) -> Column:
    """Aggregate dates into a bitmask. All dates must be in the same month."""
    return F.bit_or(_bit_mask(F.dayofmonth(day) - 1))


def weekdays(month_start: Column | str) -> Column:
    """Return the bitmask of weekdays (Monday to Friday) in the month beginning on ``month_start``."""
    aligned_mask = F.call_function(
        "shiftright", F.lit(_WEEKDAY_MASK), F.weekday(month_start)
    )
    return common(aligned_mask, _bit_mask(F.dayofmonth(F.last_day(month_start))) - 1)


def days_before(day: Column | str) -> Column:
    """Return the bitmask of days before ``day`` in the same month."""
    return _bit_mask(F.dayofmonth(day) - 1) - 1


def common(left_mask: Column, right_mask: Column) -> Column:
    """Return the intersection of two day bitmasks."""
    return left_mask.bitwiseAND(right_mask)


def exclude_days(day_mask: Column, excluded_mask: Column) -> Column:
    """Return the days in ``day_mask`` but not in ``excluded_mask``. A null ``excluded_mask`` is treated as empty."""
    return common(day_mask, F.bitwise_not(F.coalesce(excluded_mask, F.lit(0))))


def day_set_to_dates(day_mask: Column, month_start: Column | str) -> Column:
    """Convert a day bitmask to an array of dates in ascending order."""
    day_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(30)), lambda offset: F.bit_get(day_mask, offset) == 1
    )
    return F.transform(day_offsets, lambda offset: F.date_add(month_start, offset))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

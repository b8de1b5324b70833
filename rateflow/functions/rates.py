"""Rate arithmetic. Stored rates are percentages: 0.21 means 0.21%."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_PERCENT = 10_000


def growth_factor(percent: Column) -> Column:
    """Convert a percentage rate to a growth factor, ``1 + percent / 100``."""
    return 1 + percent.cast("double") / 100


def positive_growth_factor(percent: Column) -> Column:
    """Return the growth factor, or null for rates of -100% and below, which are missing-data sentinels."""
    return F.when(percent > -100, growth_factor(percent))


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage."""
    return fraction * 100


def factor_to_percent(factor: Column) -> Column:
    """Convert a growth factor to a percentage rate."""
    return to_percent(factor - 1)


def real_rate(nominal: Column, inflation: Column) -> Column:
    """Compute the real rate as a fraction from two percentages, using the Fisher equation ``(1 + n) / (1 + i) - 1``.

    Uses a single division to stay exact on decimals. Returns null when inflation is -100%.
    """
    return F.try_divide(nominal - inflation, 100 + inflation)


def log_growth(percent: Column) -> Column:
    """Return the log of the positive growth factor, so that rates can be compounded by summing."""
    return F.log1p(percent.cast("double") / 100)


def from_log_growth(log_sum: Column) -> Column:
    """Convert a sum of `log_growth` values to a compounded rate, as a fraction."""
    return F.expm1(log_sum)


def round_rate(rate: Column, scale: int = 4) -> Column:
    """Round half away from zero, first to ten decimal places so that floating-point error cannot affect ties."""
    return F.round(F.round(rate, 10), scale)


def to_ticks(rate: Column) -> Column:
    """Convert a rate to whole ticks of 0.0001%. Integer-valued doubles sum exactly, and faster than decimals."""
    return F.rint(rate.cast("double") * TICKS_PER_PERCENT)


def from_ticks(ticks: Column) -> Column:
    """Convert whole ticks to a decimal percentage."""
    return (ticks.cast("decimal(22,0)") * F.lit(Decimal(1) / TICKS_PER_PERCENT)).cast(
        "decimal(22,4)"
    )


def exact_mean(rate: Column) -> Column:
    """Aggregate four-decimal rates into their mean, to twenty decimal places."""
    return F.try_divide(from_ticks(F.sum(to_ticks(rate))), F.count(rate))


def rounded_mean(rate: Column) -> Column:
    """Aggregate four-decimal rates into their mean, rounded half away from zero to four decimal places."""
    mean_ticks = F.avg(to_ticks(rate))
    return from_ticks((mean_ticks + F.signum(mean_ticks) / 2).cast("bigint")).cast(
        "decimal(10,4)"
    )


def clip(value: Column, limit: Column | float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)

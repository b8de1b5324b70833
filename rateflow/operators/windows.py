"""Window functions over monthly or daily time series.

Apply them after aggregation. A window partition then holds one row per month or day, so its size is bounded by
the date range, regardless of how many raw records a market has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rateflow.functions.dates import month_index
from rateflow.functions.rates import factor_to_percent, positive_growth_factor
from rateflow.schemas import MARKET_KEY


def time_ordered_window(
    keys: Sequence[str | Column] = MARKET_KEY, order: str | Column = "month"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by time."""
    return Window.partitionBy(*keys).orderBy(order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def calendar_frame(
    start: int, end: int, keys: Sequence[str] = MARKET_KEY
) -> WindowSpec:
    """Return the range frame from ``start`` to ``end`` calendar months relative to the current row."""
    return time_ordered_window(
        keys, month_index(F.col("month").cast("date"))
    ).rangeBetween(start, end)


def lag_months(column: str, months: int) -> Column:
    """Return the market's value ``months`` calendar months earlier, or null if that month has no row."""
    return F.max(column).over(calendar_frame(-months, -months))


def trailing_frame(
    length: int, keys: Sequence[str] = MARKET_KEY, frame: str = "rows"
) -> WindowSpec:
    """Return the frame of the last ``length`` rows (``"rows"``, ignoring gaps) or calendar months (``"calendar"``)."""
    if frame == "rows":
        return time_ordered_window(keys).rowsBetween(1 - length, Window.currentRow)
    if frame == "calendar":
        return calendar_frame(1 - length, 0, keys)
    raise ValueError(f"frame must be 'rows' or 'calendar', not {frame!r}")


def compound_over_window(
    percent: Column, frame: WindowSpec, min_periods: int = 1
) -> Column:
    """Compound the rates in ``frame`` and return the result as a percentage.

    Null rates and rates of -100 or less are skipped. The result is null if fewer than ``min_periods`` remain.
    """
    factor = positive_growth_factor(percent)
    compounded = factor_to_percent(F.product(factor).over(frame))
    return (
        compounded
        if min_periods <= 1
        else F.when(F.count(factor).over(frame) >= min_periods, compounded)
    )


def trailing_sum(
    monthly_df: DataFrame,
    column: str,
    length: int = 12,
    keys: Sequence[str] = MARKET_KEY,
    frame: str = "rows",
) -> DataFrame:
    """Add ``trailing_sum``, the sum of ``column`` over the `trailing_frame`."""
    return monthly_df.withColumn(
        "trailing_sum", F.sum(column).over(trailing_frame(length, keys, frame))
    )


def rolling_compound(
    monthly_df: DataFrame,
    column: str,
    length: int = 12,
    keys: Sequence[str] = MARKET_KEY,
    frame: str = "rows",
    min_periods: int = 1,
) -> DataFrame:
    """Add ``compounded``, the percentages in ``column`` compounded over the `trailing_frame`, unrounded."""
    window = trailing_frame(length, keys, frame)
    return monthly_df.withColumn(
        "compounded", compound_over_window(F.col(column), window, min_periods)
    )


def with_partial_window_aggregates(
    df: DataFrame,
    days: int,
    agg_fn: Callable[[WindowSpec], Column],
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Add partial aggregates for the ``older`` and ``newer`` parts of the window of ``days`` ending at ``obs_date``.

    Spark recomputes a sliding frame for every row. With time split into blocks of ``days``, each frame is a suffix
    of one block plus a prefix of the next, and running aggregates give both. ``older`` is null if its part is empty.
    """
    block_keys = (*keys, "_block")
    day_desc = F.desc("_day")
    bucketed = df.withColumn("_day", F.unix_date("obs_date")).withColumn(
        "_block", F.floor(F.col("_day") / days)
    )
    running = bucketed.withColumn(
        "newer", agg_fn(cumulative_frame(time_ordered_window(block_keys, "_day")))
    ).withColumn(
        "_rest",
        F.struct(
            "_block",
            agg_fn(cumulative_frame(time_ordered_window(block_keys, day_desc))).alias(
                "summary"
            ),
        ),
    )
    oldest = F.last("_rest").over(
        time_ordered_window(keys, day_desc).rangeBetween(
            Window.unboundedPreceding, days - 1
        )
    )
    older = F.when(F.col("_oldest._block") < F.col("_block"), F.col("_oldest.summary"))
    return running.withColumn("_oldest", oldest).select(
        *df.columns, older.alias("older"), "newer"
    )


def sort_latest_first(
    monthly_df: DataFrame, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Repartition by ``keys`` and sort each key's rows by month, descending.

    Unlike a global sort this needs no sampling, and after a window over the same keys it adds no shuffle.
    """
    if not keys:
        return monthly_df.orderBy(F.desc("month"))
    return monthly_df.repartition(*keys).sortWithinPartitions(*keys, F.desc("month"))

"""Exact quantiles, computed from a histogram instead of individual rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.windows import cumulative_frame


def with_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add one column per entry of ``percentiles``, holding the key's value at rank ``ceil(n * percentile / 100)``.

    Each row of ``histogram`` represents ``count`` equal values, so duplicates do not increase the work per key.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("count").over(cumulative_frame(window.orderBy(column))),
            "_total": F.sum("count").over(window),
        }
    )
    quantiles = {
        name: F.min(
            F.when(
                F.col("_through") * 100 >= F.col("_total") * percentile, F.col(column)
            )
        ).over(window)
        for name, percentile in percentiles.items()
    }
    return cumulative.withColumns(quantiles).drop("_through", "_total")

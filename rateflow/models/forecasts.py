"""Year-ahead inflation forecasts and nowcasts for unpublished months.

Both model inflation as a standardized *deviation*: centered on the market's median, scaled by its median absolute
deviation (MAD) and clipped. This lets one pooled regression cover both low- and high-volatility markets, and
limits the influence of outliers caused by unit errors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.arrays import lower_median
from rateflow.functions.dates import month_index, month_key
from rateflow.functions.rates import clip
from rateflow.models.regression import fit_linear
from rateflow.operators.joins import lookup_join
from rateflow.operators.monthly import (
    filter_non_null_rates,
    monthly_inflation,
    monthly_levels,
)
from rateflow.operators.windows import before, time_ordered_window
from rateflow.storage.scratch import materialize

DEVIATION_LIMIT = 5.0
MIN_SCALE = 0.01
# Decay factor: the fraction of a recent deviation that persists after one month.
MONTHLY_PERSISTENCE = 0.75
# Prior weights that shrink a market's area sensitivity towards 1 and the mean peer surprise towards 0.
SLOPE_PRIOR = 4.0
PEER_PRIOR = 0.5


def forecast_inflation(
    silver: DataFrame, year: int, min_months: int = 24, training_years: int = 4
) -> DataFrame:
    """Forecast each market's inflation for the twelve months of ``year``, using only data from earlier years.

    The model is trained on the preceding ``training_years``, each with features built from its own prior history:
    the seasonal deviation of the calendar month, the mean deviation and exponentially decayed recent deviations.
    The historical median is returned as ``baseline``.
    """
    monthly_df = materialize(monthly_inflation(silver))
    samples = materialize(
        _build_year_ahead_features(
            monthly_df, range(year - training_years, year + 1), min_months
        )
        .join(monthly_df, ["market_id", "month"], "left")
        .withColumn("deviation", _standardize_inflation(F.col("inflation")))
    )
    predicted = fit_linear(
        samples.filter(F.year("month") < year),
        ["level", "season", "momentum"],
        "deviation",
    )
    return samples.filter(F.year("month") == year).select(
        "market_id",
        month_key("month").alias("month"),
        _unstandardize_inflation(predicted).alias("forecast"),
        F.col("median").alias("baseline"),
        F.col("inflation").alias("actual"),
    )


def nowcast_inflation(
    silver: DataFrame, markets: DataFrame, from_year: int, min_months: int = 12
) -> DataFrame:
    """Estimate inflation for each month with interest data from ``from_year`` on, as an alternative to zero-filling.

    The first regression predicts inflation from the market's own history. The second corrects that prediction
    using the same month's residuals (surprises) of other markets, both in the same area and globally. Both are
    trained on earlier years. The last observed value before the month is returned as ``baseline``.
    """
    is_training = F.year("month") < from_year
    samples = materialize(
        _build_month_ahead_features(
            monthly_levels(filter_non_null_rates(silver)), min_months
        ).join(markets.select("market_id", "area"), "market_id", "left")
    )
    expected = fit_linear(
        samples.filter(is_training),
        ["latest", "recent", "season", "latest_season"],
        "deviation",
    )
    samples = samples.withColumn("expected", expected).withColumn(
        "surprise", F.col("deviation") - F.col("expected")
    )
    samples = _with_peer_surprise(
        _with_peer_surprise(samples, ["area", "month"], "in_area"),
        ["month"],
        "everywhere",
    )
    samples = materialize(
        samples.withColumn("followed", _area_sensitivity() * F.col("in_area"))
    )
    correction = fit_linear(
        samples.filter(is_training), ["in_area", "followed", "everywhere"], "surprise"
    )
    return samples.filter(~is_training & F.col("has_interest")).select(
        "market_id",
        month_key("month").alias("month"),
        _unstandardize_inflation(F.col("expected") + correction).alias("estimate"),
        "baseline",
        F.col("inflation").alias("actual"),
    )


def _with_median_and_scale(df: DataFrame, history: Column) -> DataFrame:
    abs_deviations = F.transform(
        "history", lambda value: F.abs(value - F.col("median")).cast("double")
    )
    return (
        df.withColumn("history", history)
        .withColumn("median", lower_median(F.col("history")))
        .withColumn("scale", F.greatest(lower_median(abs_deviations), F.lit(MIN_SCALE)))
    )


def _standardize_inflation(inflation: Column) -> Column:
    return clip(
        (inflation.cast("double") - F.col("median")) / F.col("scale"), DEVIATION_LIMIT
    )


def _unstandardize_inflation(deviation: Column) -> Column:
    return F.col("median") + F.col("scale") * deviation


def _build_year_ahead_features(
    monthly_df: DataFrame, years: range, min_months: int
) -> DataFrame:
    """Build one feature row per market and month of ``years``, using only the market's history before that year."""
    keys = ("market_id", "year")
    past_df = monthly_df.withColumn("year", F.explode(F.lit(list(years)))).filter(
        F.year("month") < F.col("year")
    )
    histories = past_df.groupBy(*keys).agg(
        F.collect_list(F.struct("month", "inflation")).alias("months")
    )
    scaled_df = _with_median_and_scale(
        histories.filter(F.size("months") >= min_months), F.col("months.inflation")
    )
    past_df = scaled_df.select(*keys, "median", "scale", F.inline("months"))

    deviation = F.col("deviation")
    month_window = Window.partitionBy(*keys, F.month("month"))
    # Dividing by n + 1 shrinks the seasonal effect towards zero for short histories.
    season = F.sum(deviation - F.col("level")).over(month_window) / (
        F.count("*").over(month_window) + 1
    )
    weight = F.pow(
        F.lit(MONTHLY_PERSISTENCE), F.col("year") * 12 - month_index("month")
    )
    summaries = (
        past_df.withColumn("deviation", _standardize_inflation(F.col("inflation")))
        .withColumn("level", F.avg(deviation).over(Window.partitionBy(*keys)))
        .withColumn("season", season)
        .groupBy(*keys, "median", "scale", "level")
        .agg(
            F.map_from_entries(
                F.collect_set(F.struct(F.month("month"), "season"))
            ).alias("seasons"),
            F.sum(weight * (deviation - F.col("level") - F.col("season"))).alias(
                "latest"
            ),
        )
    )
    horizon = F.col("ahead")
    return summaries.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(12)))
    ).select(
        "market_id",
        F.make_date("year", horizon, F.lit(1)).alias("month"),
        "median",
        "scale",
        "level",
        F.coalesce(F.try_element_at("seasons", horizon), F.lit(0.0)).alias("season"),
        (F.col("latest") * F.pow(F.lit(MONTHLY_PERSISTENCE), horizon)).alias(
            "momentum"
        ),
    )


def _build_month_ahead_features(levels: DataFrame, min_months: int) -> DataFrame:
    """Build features from prior months only, for months with at least ``min_months`` prior inflation values."""
    history_window = before(time_ordered_window())
    same_month_history = F.collect_list("inflation").over(
        before(time_ordered_window(["market_id", F.month("month")]))
    )
    monthly_df = levels.withColumn("same_months", same_month_history).withColumn(
        "latest_same_months",
        F.last(
            F.when(F.col("inflation").isNotNull(), F.col("same_months")),
            ignorenulls=True,
        ).over(history_window),
    )
    monthly_df = _with_median_and_scale(
        monthly_df, F.collect_list("inflation").over(history_window)
    )

    def mean_deviation(values: Column) -> Column:
        total = F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + _standardize_inflation(value)
        )
        return total / (F.size(values) + 1)

    latest = F.element_at("history", -1)
    return monthly_df.filter(F.size("history") >= min_months).select(
        "market_id",
        "month",
        "inflation",
        "median",
        "scale",
        F.col("interest").isNotNull().alias("has_interest"),
        latest.alias("baseline"),
        _standardize_inflation(F.col("inflation")).alias("deviation"),
        _standardize_inflation(latest).alias("latest"),
        mean_deviation(F.slice("history", -6, 6)).alias("recent"),
        mean_deviation(F.col("same_months")).alias("season"),
        mean_deviation(F.col("latest_same_months")).alias("latest_season"),
    )


def _with_peer_surprise(
    samples: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add the leave-one-out mean surprise per ``keys`` group, shrunk towards 0 when there are few peers."""
    # Decimal arithmetic is exact, so a market's own surprise cannot leak into the peer mean through rounding error.
    surprise = F.col("surprise").cast("decimal(8,4)")
    totals = samples.groupBy(*keys).agg(
        F.sum(surprise).alias("total"), F.count(surprise).alias("reporting")
    )
    peer_total = F.col("total") - F.coalesce(surprise, F.lit(0))
    peer_count = F.col("reporting") - surprise.isNotNull().cast("int")
    peer_mean = F.coalesce(
        peer_total.cast("double") / (peer_count + PEER_PRIOR), F.lit(0.0)
    )
    return (
        lookup_join(samples, totals, keys, "left")
        .withColumn(output_col, peer_mean)
        .drop("total", "reporting")
    )


def _area_sensitivity() -> Column:
    """Return the regression slope of a market's surprise on its area's over prior months, shrunk towards 1."""
    surprise = F.col("surprise")
    area_surprise = F.col("in_area")

    def sum_with_prior(value: Column) -> Column:
        return (
            F.zeroifnull(F.sum(value).over(before(time_ordered_window()))) + SLOPE_PRIOR
        )

    return sum_with_prior(surprise * area_surprise) / sum_with_prior(
        F.when(surprise.isNotNull(), area_surprise * area_surprise)
    )

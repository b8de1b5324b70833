"""Monetary policy models: the interest rate's response to inflation and the direction of its next move."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.analytics.interest import MIN_RATE_CHANGE, classify_rate_change
from rateflow.functions.dates import month_key, month_start
from rateflow.functions.rates import clip, rounded_mean
from rateflow.operators.monthly import filter_non_null_rates, monthly_levels
from rateflow.operators.windows import calendar_frame, lag_months
from rateflow.schemas import INTEREST
from rateflow.storage.scratch import materialize_with_metrics

MOVES = ("up", "hold", "down")


def fit_reaction_function(silver: DataFrame, min_samples: int = 24) -> DataFrame:
    """Fit a per-market OLS regression of monthly interest on the previous month's interest and inflation.

    With two regressors there is a closed-form solution in covariances, so one aggregation fits all markets.
    The fit is null if the regressors are collinear or the interest rate is constant.
    """
    y, x1, x2 = (
        F.col(name).cast("double")
        for name in ("interest", "before.interest", "before.inflation")
    )
    cov = F.covar_pop
    is_defined = F.bool_or("is_off_line") & (F.min(y) < F.max(y))
    determinant = F.when(is_defined, cov(x1, x1) * cov(x2, x2) - cov(x1, x2) ** 2)
    persistence = F.try_divide(
        cov(x1, y) * cov(x2, x2) - cov(x2, y) * cov(x1, x2), determinant
    )
    inflation_effect = F.try_divide(
        cov(x2, y) * cov(x1, x1) - cov(x1, y) * cov(x1, x2), determinant
    )
    return (
        _build_reaction_samples(silver)
        .groupBy("market_id")
        .agg(
            F.count("*").cast("int").alias("case_count"),
            (F.avg(y) - persistence * F.avg(x1) - inflation_effect * F.avg(x2)).alias(
                "intercept"
            ),
            persistence.alias("persistence"),
            inflation_effect.alias("inflation_effect"),
            F.try_divide(
                persistence * cov(x1, y) + inflation_effect * cov(x2, y), cov(y, y)
            ).alias("r_squared"),
        )
        .filter(F.col("case_count") >= min_samples)
    )


def predict_move_probabilities(silver: DataFrame, from_year: int) -> DataFrame:
    """Predict the probabilities that the monthly mean interest rate rises, holds or falls, from ``from_year`` on.

    A multinomial logistic regression is trained on earlier years. Its strongest feature is the previous month's
    closing rate minus its mean, because a rate change late in one month shifts the mean of the next.
    """
    is_training = F.year("month") < from_year
    samples, training_count = materialize_with_metrics(
        _build_move_samples(silver), F.count_if(is_training)
    )
    label = F.array_position(F.lit(list(MOVES)), F.col("actual")) - 1
    samples = samples.select(
        "*",
        array_to_vector(F.col("clues")).alias("features"),
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(MOVES)}}
        ),
    )
    scored_df, probabilities = samples.filter(~is_training), F.lit([0.0] * len(MOVES))
    if training_count:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.001, maxIter=25, tol=1e-4
        )
        scored_df = classifier.fit(samples.filter(is_training)).transform(scored_df)
        probabilities = vector_to_array(F.col("probability"))
    # Add-one smoothing gives a nonzero probability to classes that are missing from the training data.
    smoothed = [
        (probabilities[i] * training_count + 1) / (training_count + len(MOVES))
        for i in range(len(MOVES))
    ]
    return scored_df.select(
        "market_id",
        month_key("month").alias("month"),
        "actual",
        *[probability.alias(f"p_{move}") for move, probability in zip(MOVES, smoothed)],
    )


def _build_reaction_samples(silver: DataFrame) -> DataFrame:
    """Pair each month's ``interest`` with the previous month's interest and inflation in a ``before`` struct.

    A fit is unique unless all of a market's ``before`` points are collinear. ``is_off_line`` tests each point
    against the line through the minimum and maximum points, using decimals to avoid rounding error.
    """
    levels = monthly_levels(filter_non_null_rates(silver)).withColumn(
        "interest", F.col("interest").cast("decimal(14,8)")
    )
    lagged_rates = F.struct(
        *[lag_months(name, 1).alias(name) for name in ("interest", "inflation")]
    )
    samples = levels.withColumn("before", lagged_rates).filter(
        "interest IS NOT NULL AND before.interest IS NOT NULL AND before.inflation > -100"
    )
    market_window = Window.partitionBy("market_id")
    endpoints = {
        "low": F.min("before").over(market_window),
        "high": F.max("before").over(market_window),
    }
    is_off_line = F.expr(
        "(before.interest - low.interest) * (high.inflation - low.inflation)"
        " <> (before.inflation - low.inflation) * (high.interest - low.interest)"
    )
    return samples.withColumns(endpoints).withColumn("is_off_line", is_off_line)


def _build_move_samples(silver: DataFrame) -> DataFrame:
    """Build the label (``actual``) and lagged features (``clues``) for months whose prior month has interest data."""
    monthly_df = (
        filter_non_null_rates(silver, INTEREST)
        .groupBy("market_id", month_start("obs_date").alias("month"))
        .agg(
            rounded_mean(F.col("rate")).alias("level"),
            F.max(F.struct("obs_date", "rate"))["rate"].alias("closing"),
        )
        .withColumns(
            {
                "change": F.col("level") - lag_months("level", 1),
                "carry": F.col("closing") - F.col("level"),
            }
        )
    )
    has_moved = classify_rate_change(F.col("change")).isNotNull().cast("double")
    signals = {
        "last_carry": lag_months("carry", 1),
        "last_change": lag_months("change", 1),
        "earlier_change": lag_months("change", 2),
    }
    lagged_df = monthly_df.withColumns(
        {**signals, "activity": F.avg(has_moved).over(calendar_frame(-12, -1))}
    )

    features = [F.col("activity")]
    for name in signals:
        scaled = F.coalesce((F.col(name) / MIN_RATE_CHANGE).cast("double"), F.lit(0.0))
        features += [
            (scaled >= 1).cast("double"),
            (scaled <= -1).cast("double"),
            clip(scaled, 1.0),
            clip(scaled, 4.0),
        ]
    return lagged_df.filter(F.col("change").isNotNull()).select(
        "market_id",
        "month",
        F.coalesce(classify_rate_change(F.col("change")), F.lit("hold")).alias(
            "actual"
        ),
        F.array(*features).alias("clues"),
    )

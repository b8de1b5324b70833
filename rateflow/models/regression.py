"""A pooled linear model, shared by the inflation forecasts."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    reg_param: float = 0.01,
) -> Column:
    """Fit a ridge regression in one distributed pass, and return its prediction as a column expression.

    Rows with a null target are excluded. If no rows remain, the prediction is 0.
    """
    samples = training_df.filter(F.col(target_col).isNotNull()).select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(target_col).alias("label"),
    )
    if samples.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=reg_param).fit(samples)
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))

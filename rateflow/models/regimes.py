"""Clustering of markets by monetary regime."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.arrays import lower_median
from rateflow.operators.monthly import filter_non_null_rates, monthly_levels
from rateflow.storage.scratch import materialize_with_metrics

REGIME_FEATURES = ("median_inflation", "inflation_spread", "median_interest")


def cluster_markets_by_regime(
    silver: DataFrame,
    num_clusters: int = 4,
    min_months: int = 12,
    target_cost_ratio: float = 0.25,
    max_attempts: int = 8,
) -> DataFrame:
    """Cluster markets with k-means on median inflation, inflation MAD and median interest, scaled to unit variance.

    K-means can converge to a poor local optimum, so up to ``max_attempts`` seeds are tried, stopping once the ratio
    of within-cluster to total variance is at most ``target_cost_ratio``. The lowest-cost model is used.
    """
    abs_deviations = F.transform(
        "inflations", lambda value: F.abs(value - F.col("median_inflation"))
    )
    stats_df = (
        monthly_levels(filter_non_null_rates(silver))
        .groupBy("market_id")
        .agg(
            F.collect_list("inflation").alias("inflations"),
            F.collect_list(F.col("interest").cast("double")).alias("interests"),
        )
        .filter(F.least(F.size("inflations"), F.size("interests")) >= min_months)
        .withColumn("median_inflation", lower_median(F.col("inflations")))
        .select(
            "market_id",
            "median_inflation",
            lower_median(abs_deviations).alias("inflation_spread"),
            lower_median(F.col("interests")).alias("median_interest"),
        )
    )
    markets, count, *stddevs = materialize_with_metrics(
        stats_df, F.count("*"), *map(F.stddev_pop, REGIME_FEATURES)
    )
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(REGIME_FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return markets.withColumn("cluster", F.lit(0))

    samples = markets.withColumn("features", array_to_vector(F.array(*scaled_features)))
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=300,
                tol=1e-6,
                predictionCol="cluster",
            ).fit(samples)
        )
        if models[-1].summary.trainingCost <= target_cost_ratio * count * len(
            scaled_features
        ):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(samples)
        .drop("features")
    )

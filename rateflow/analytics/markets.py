"""Cross-market reports: currency area averages, hierarchy rollups and inflation correlation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.dates import month_index, month_key
from rateflow.functions.rates import round_rate
from rateflow.operators.graphs import connected_components, compute_subtree_totals
from rateflow.operators.joins import lookup_join
from rateflow.operators.matrices import (
    correlation_mask,
    build_spanning_edges,
    extract_ids_and_vectors,
)
from rateflow.operators.monthly import (
    filter_non_null_rates,
    monthly_inflation,
    monthly_levels,
)
from rateflow.operators.neighbors import nearest_neighbors
from rateflow.operators.tiles import TILE_SIDE, apply_to_tiles
from rateflow.storage.scratch import materialize

# Sums are also computed scaled down by this factor to avoid overflow. Using only the scaled sums would underflow
# for subtrees with very small weights.
_LARGE_WEIGHT_THRESHOLD = 2.0**512


def compute_area_weighted_rates(silver: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute size-weighted interest and inflation per currency area and month.

    ``coverage`` is the share of the area's weight held by markets that reported both series.
    """
    max_weights_df = (
        _filter_valid_weights(markets)
        .groupBy("area")
        .agg(F.max("weight").alias("largest"))
    )
    # Normalize by the area's maximum weight to avoid overflow at any scale.
    members_df = lookup_join(
        _filter_valid_weights(markets), max_weights_df, ["area"]
    ).withColumn("weight", F.expr("weight / largest"))
    reporting_df = (
        monthly_levels(filter_non_null_rates(silver))
        .dropna(subset=["interest", "inflation"])
        .join(members_df, "market_id")
    )
    monthly_df = reporting_df.groupBy("area", "month").agg(
        F.count("*").alias("market_count"),
        F.sum("weight").alias("weight"),
        *[
            F.sum(F.col("weight") * F.col(name)).alias(name)
            for name in ("interest", "inflation")
        ],
    )
    return monthly_df.join(
        members_df.groupBy("area").agg(F.sum("weight").alias("area_weight")), "area"
    ).select(
        "area",
        month_key("month").alias("month"),
        "market_count",
        round_rate(F.col("interest") / F.col("weight")).alias("nominal_rate"),
        round_rate(F.col("inflation") / F.col("weight")).alias("inflation_rate"),
        (F.col("weight") / F.col("area_weight")).alias("coverage"),
    )


def roll_up_inflation(silver: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute size-weighted inflation over each registered market and all its descendants."""
    registered_df = markets.select(F.col("market_id").alias("parent"))
    edges_df = markets.select("market_id", F.col("parent_id").alias("parent"))
    valid_edges_df = lookup_join(edges_df, registered_df, ["parent"], "left_semi")
    weight = F.col("weight")
    scaled_weight = F.col("weight") / _LARGE_WEIGHT_THRESHOLD
    measures = {
        "member_count": F.lit(1).cast("bigint"),
        "total_weight": weight,
        "weighted_inflation": weight * F.col("inflation"),
        "scaled_weight": scaled_weight,
        "scaled_inflation": scaled_weight * F.col("inflation"),
    }
    exceeds_threshold = F.col("total_weight") > _LARGE_WEIGHT_THRESHOLD
    weighted_mean = F.when(
        exceeds_threshold, F.expr("scaled_inflation / scaled_weight")
    ).otherwise(F.expr("weighted_inflation / total_weight"))
    weighted_df = (
        monthly_inflation(silver)
        .join(_filter_valid_weights(markets), "market_id")
        .withColumns(measures)
    )
    market_totals_df = materialize(weighted_df.select("market_id", "month", *measures))
    return compute_subtree_totals(
        market_totals_df, valid_edges_df, "market_id", measures
    ).select(
        "market_id",
        month_key("month").alias("month"),
        "member_count",
        "total_weight",
        round_rate(weighted_mean).alias("inflation_rate"),
    )


def find_correlated_market_groups(
    silver: DataFrame,
    markets: DataFrame,
    threshold: float = 0.85,
    min_months: int = 24,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Assign each registered market to a connected component of its area's inflation correlation graph.

    Each pair is correlated over its overlapping months, so no index can prune candidates and an exact result needs
    a matrix product per area. The product is computed in tiles, each returning at most one edge per market.
    """
    vectors_df, dimension = _build_inflation_vectors(silver, min_months)
    areas_df = markets.select(
        F.col("market_id").alias("id"), F.col("area").alias("group")
    ).dropna()
    members_df = vectors_df.select("id", "vector").join(areas_df, "id")

    def build_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        (left_ids, x), (right_ids, y) = extract_ids_and_vectors(
            left, dimension
        ), extract_ids_and_vectors(right, dimension)
        row_indices, col_indices = np.nonzero(
            correlation_mask(x, y, threshold, min_months)
        )
        return build_spanning_edges(left_ids[row_indices], right_ids[col_indices])

    edges_df = apply_to_tiles(
        members_df,
        members_df,
        build_tile_edges,
        "high bigint, low bigint",
        symmetric=True,
        tile_side=tile_side,
    )
    non_root_df = connected_components(edges_df).withColumnRenamed("node", "market_id")
    non_root_counts_df = non_root_df.groupBy(F.col("component").alias("group_id")).agg(
        F.count("*").alias("followers")
    )
    assignments_df = markets.join(non_root_df, "market_id", "left").withColumn(
        "group_id", F.coalesce("component", "market_id")
    )
    group_size = (F.zeroifnull("followers") + 1).alias("group_size")
    return lookup_join(assignments_df, non_root_counts_df, ["group_id"], "left").select(
        "market_id", "group_id", group_size
    )


def find_similar_markets(
    silver: DataFrame, num_neighbors: int = 5, min_months: int = 24
) -> DataFrame:
    """Find each market's ``num_neighbors`` approximate nearest neighbors by inflation history.

    Vectors are mean-centred per market, with 0 for missing months. ``similarity`` is the exact cosine similarity.
    """
    vectors_df, _ = _build_inflation_vectors(silver, min_months)

    def normalize(inflation: Column) -> Column:
        return F.coalesce((inflation - F.col("mean")) / F.col("norm"), F.lit(0.0))

    normalized_df = vectors_df.select(
        "id", F.transform("vector", normalize).alias("vector")
    )
    return nearest_neighbors(normalized_df, num_neighbors).select(
        F.col("id").alias("market_id"), "rank_no", "neighbor_id", "similarity"
    )


def _filter_valid_weights(markets: DataFrame) -> DataFrame:
    """Keep markets with a finite positive weight. Spark sorts NaN above infinity, so the upper bound excludes it."""
    weight = F.col("weight")
    return markets.filter((weight > 0) & (weight < float("inf"))).select(
        "market_id", "area", "weight"
    )


def _build_inflation_vectors(
    silver: DataFrame, min_months: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one inflation ``vector`` per market, and the vector dimension.

    Only markets with non-constant inflation and at least ``min_months`` months are included. Vectors have one
    element for each month observed in any of those markets.
    """
    inflation = F.col("inflation").cast("double")
    aggregated_df = (
        monthly_inflation(silver)
        .groupBy(F.col("market_id").alias("id"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(month_index("month"), inflation))
            ).alias("by_month"),
            F.avg(inflation).alias("mean"),
            F.sqrt(F.var_pop(inflation) * F.count("*")).alias("norm"),
            (F.min(inflation) < F.max(inflation)).alias("varies"),
        )
    )
    eligible_df = materialize(
        aggregated_df.filter(F.col("varies") & (F.size("by_month") >= min_months))
    )
    distinct_months_df = eligible_df.select(
        F.explode(F.map_keys("by_month")).alias("month")
    ).agg(F.collect_set("month"))
    month_indices = sorted(distinct_months_df.first()[0]) or [0]
    vector = F.transform(
        F.lit(np.array(month_indices, "int32")),
        lambda month: F.try_element_at("by_month", month),
    )
    return eligible_df.select("id", vector.alias("vector"), "mean", "norm"), len(
        month_indices
    )

"""Tests for graph, hierarchy and similarity search operators against brute-force references."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rateflow.analytics.markets import (
    find_correlated_market_groups,
    roll_up_inflation,
    find_similar_markets,
)
from rateflow.operators.graphs import connected_components, compute_subtree_totals
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from rateflow.operators.neighbors import nearest_neighbors
from tests import economies
from tests.builders import frame, markets, monthly, collect_sorted_rows, silver


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def build_inflation_matrix(rows, market_count):
    matrix = np.full((market_count, economies.MONTHS), np.nan)
    for market, _, obs_date, rate in rows:
        matrix[market, (obs_date.year - 2020) * 12 + obs_date.month - 1] = rate
    return matrix


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_pairwise_cosine_similarity(vectors):
    return np.where(np.eye(len(vectors), dtype=bool), -np.inf, vectors @ vectors.T)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1_000_000])
def test_connected_components_handles_long_chains_and_star_graphs(
    configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(250, spoke) for spoke in range(200, 250)]]
    edges += [rng.sample(range(300, 360), 2) for _ in range(40)]
    result_df = connected_components(
        frame("high bigint, low bigint", [(max(edge), min(edge)) for edge in edges * 2])
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_subtree_totals_count_each_node_once_in_deep_and_cyclic_hierarchies():
    rng = Random(1)
    parents = {node: node + 1 for node in range(40)} | {
        node: 100 + (node + 1) % 7 for node in range(100, 107)
    }
    parents |= {200: 200, 201: 200} | {
        node: rng.randrange(300, 340) for node in range(300, 340)
    }
    values = {node: rng.randrange(1, 100) for node in [*parents, 40, 999]}

    expected = Counter()
    for start, value in values.items():
        visited, node = set(), start
        while node is not None and node not in visited:
            visited.add(node)
            node = parents.get(node)
        expected.update(dict.fromkeys(visited, value))

    edges_df = frame("node bigint, parent bigint", parents.items())
    totals_df = compute_subtree_totals(
        frame("node bigint, value bigint", values.items()), edges_df, "node", ["value"]
    )
    assert collect_sorted_rows(totals_df) == sorted(expected.items())


def test_inflation_rollup_handles_extreme_weights():
    weights = {1: (None, 1.5e308), 2: (1, 5e307), 3: (1, 3e-300), 4: (3, 1e-300)}
    markets_df = markets(
        *[(market, None, None, *row) for market, row in weights.items()]
    )
    silver_df = silver(
        *[row for market in weights for row in monthly(market, "ipca", [10 * market])]
    )
    actual = collect_sorted_rows(
        roll_up_inflation(silver_df, markets_df), "market_id", "inflation_rate"
    )
    assert actual == [(1, 12.5), (2, 20), (3, 32.5), (4, 40)]


@pytest.mark.parametrize("tile_side", [7, 1000])
def test_correlated_groups_are_independent_of_tile_size(tile_side):
    # Sine waves with similar phases correlate, so groups form long chains. Some series are short or nearly constant.
    rng = np.random.default_rng(1)
    matrix = np.sin(
        np.arange(economies.MONTHS) + rng.uniform(0, 2 * np.pi, (40, 1))
    ).round(4)
    matrix[rng.random(matrix.shape) < 0.1] = np.nan
    matrix[:4, 24:] = np.nan
    matrix[4:8, 1:] = 0.3
    series = np.where(np.isnan(matrix), None, matrix)
    rows = [
        row
        for market, rates in enumerate(series)
        for row in monthly(market, "ipca", rates)
    ]

    def is_correlated(pair):
        overlap = matrix[list(pair)][:, ~np.isnan(matrix[list(pair)].sum(axis=0))]
        return (
            overlap.shape[1] >= 24
            and np.ptp(overlap, axis=1).all()
            and np.corrcoef(overlap)[0, 1] >= 0.85
        )

    group_ids = reference_connected_components(
        range(40), filter(is_correlated, combinations(range(35), 2))
    )
    sizes = Counter(group_ids.values())
    markets_df = markets(
        *[(market, None, "north" if market < 35 else None) for market in range(40)]
    )
    result_df = find_correlated_market_groups(
        silver(*rows), markets_df, tile_side=tile_side
    )
    assert max(sizes.values()) > 2
    assert collect_sorted_rows(result_df) == [
        (market, group_ids[market], sizes[group_ids[market]]) for market in range(40)
    ]


def test_similar_markets_ranks_eligible_markets_by_cosine_similarity():
    rows = economies.inflation_rows(30)
    matrix = build_inflation_matrix(rows, 30)
    similarity_matrix = compute_pairwise_cosine_similarity(
        normalize_rows(
            np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        )
    )
    constant_series = monthly(-1, "ipca", [1] * 30)
    short_series = monthly(-2, "ipca", range(23))
    assert collect_sorted_rows(
        find_similar_markets(silver(*rows, *constant_series, *short_series))
    ) == [
        (market, rank, neighbor, pytest.approx(similarity_matrix[market, neighbor]))
        for market in range(30)
        for rank, neighbor in enumerate(
            np.argsort(-similarity_matrix[market])[:5], start=1
        )
    ]


@pytest.mark.parametrize("market_count", [0, 1, 3, 6])
def test_small_inputs_return_all_other_markets_with_ties_broken_by_id(market_count):
    ids = range(market_count)
    result_df = find_similar_markets(
        silver(*[row for market in ids for row in monthly(market, "ipca", range(24))])
    )
    assert collect_sorted_rows(result_df, "market_id", "rank_no", "neighbor_id") == [
        (market, rank, neighbor)
        for market in ids
        for rank, neighbor in enumerate(sorted(set(ids) - {market}), start=1)
    ]


def test_nearest_neighbors_has_high_recall_with_duplicate_vectors():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(1500, 12)))
    vectors[1000:] = vectors[0]
    similarity_matrix = compute_pairwise_cosine_similarity(vectors)
    vectors_df = frame("id bigint, vector array<double>", enumerate(vectors.tolist()))
    actual = collect_sorted_rows(
        nearest_neighbors(vectors_df, 5, tile_side=100),
        "id",
        "neighbor_id",
        "similarity",
    )
    ids, neighbors, similarities = map(np.array, zip(*actual))

    assert len(set(zip(ids, neighbors))) == len(actual) == 5 * len(vectors)
    assert similarities == pytest.approx(similarity_matrix[ids, neighbors])
    assert (similarities >= np.sort(similarity_matrix)[ids, -5] - 1e-9).mean() > 0.93

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rateflow.llm import queries
from rateflow.llm.embedding_dedup import RecallAuditSettings, dedup_embeddings
from rateflow.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    find_medoid,
    range_search,
    robust_prune,
)
from rateflow.llm.vector_shards import (
    ShardSettings,
    assign_overlapping_shards,
    with_quantized_vectors,
)
from tests.llm.corpora import collect_by_id, reference_connected_components

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    return SparkSession.active().createDataFrame(table)


def collect_shard_members(vectors, settings):
    nodes_df = make_embeddings(
        (i, vector) for i, vector in enumerate(vectors.tolist())
    ).select(
        F.col("vec_id").alias("node"),
        F.col("embedding").alias("vector"),
        F.xxhash64("vec_id").alias("order"),
    )
    return assign_overlapping_shards(
        with_quantized_vectors(nodes_df).withColumn("scope", F.lit("all")),
        0.93,
        settings,
    ).collect()


def brute_force(vectors, labels):
    normalized = unit(np.asarray(vectors, np.float32).astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    return adjacency.sum(axis=1), reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )


def compare_with_brute_force(vectors, **settings):
    """Return edge recall and component ID accuracy, asserting that no degree is overcounted and no components are falsely merged."""
    actual = collect_by_id(
        dedup_embeddings(
            make_embeddings(
                (i, vector, 0) for i, vector in enumerate(vectors.tolist())
            ),
            **settings,
        )
    )
    degrees, components = brute_force(vectors, np.zeros(len(vectors)))
    assert all(
        row.n_links <= degrees[i] and components[row.component_id] == components[i]
        for i, row in actual.items()
    )
    assert all(
        row.kept == (i == row.component_id) for i, row in actual.items()
    ) and len(actual) == len(vectors)
    correct_count = sum(row.component_id == components[i] for i, row in actual.items())
    return sum(
        row.n_links for row in actual.values()
    ) / degrees.sum(), correct_count / len(vectors)


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0.0, 0.1, 0.12, 0.14, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, 4]]), GraphSettings(degree=3)
    )
    assert neighbours.tolist() == [[1, 4, 0]]


def test_range_search_from_medoid_expands_beyond_beam_width():
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(500, 16)))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                make_vectors_at_cosine(rng, np.tile(base_vectors[0], (99, 1)), 0.99),
            ]
        )
    ).astype(np.float32)
    graph = build_graph(vectors, GraphSettings())
    query_ids = np.arange(len(vectors))
    src, dst = range_search(
        vectors,
        graph,
        query_ids,
        np.full((len(vectors), 1), find_medoid(vectors)),
        0.93,
        beam=16,
    )
    assert ((vectors[src] * vectors[dst]).sum(axis=1) > 0.9299).all()
    assert len(src) >= 0.98 * (vectors @ vectors.T >= 0.93).sum()


def test_matches_only_pairs_above_threshold_across_shards():
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(2_400, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, base_vectors[:500], 0.9301),
            make_vectors_at_cosine(rng, base_vectors[500:1_000], 0.9299),
        ]
    )
    recall, _ = compare_with_brute_force(vectors)
    assert recall >= 0.95


def test_recall_stays_high_for_clusters_larger_than_shard_size():
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(600, 32)))
    core_vectors, border_vectors = (
        make_vectors_at_cosine(rng, np.tile(base_vectors[0], (count, 1)), cosine)
        for count, cosine in ((500, 0.995), (300, 0.96))
    )
    recall, accuracy = compare_with_brute_force(
        np.vstack([base_vectors, core_vectors, border_vectors, core_vectors[:50]]),
        shards=ShardSettings(size=200),
    )
    assert recall >= 0.97 and accuracy == 1


def test_near_duplicates_of_one_vector_are_fully_connected():
    rng = np.random.default_rng(5)
    base_vectors = unit(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, np.tile(base_vectors[0], (800, 1)), 0.995),
        ]
    )
    assert compare_with_brute_force(vectors, audit=RecallAuditSettings(attempts=1)) == (
        1,
        1,
    )


def test_vectors_with_identical_quantized_codes_are_fully_connected():
    rng = np.random.default_rng(7)
    base_vectors = unit(rng.normal(size=(1_000, 16)))
    clusters = [
        make_vectors_at_cosine(rng, np.tile(base_vectors[size], (size, 1)), 1 - 1e-9)
        for size in (2, 5, 20, 40, 90, 300)
    ]
    assert compare_with_brute_force(
        np.vstack([base_vectors, *clusters]), audit=RecallAuditSettings(attempts=1)
    ) == (1, 1)


def test_drift_bounds_angular_quantization_error():
    rng = np.random.default_rng(8)
    vectors = (
        rng.standard_cauchy(size=(200, 64))
        * 10.0 ** rng.integers(-30, 30, size=(200, 1))
    ).astype(np.float32)
    nodes_df = make_embeddings(enumerate(vectors.tolist())).withColumnRenamed(
        "embedding", "vector"
    )
    codes, drifts = map(
        np.array,
        zip(
            *with_quantized_vectors(nodes_df)
            .orderBy("vec_id")
            .select("code", "drift")
            .collect()
        ),
    )
    cosines = (unit(vectors.astype(np.float64)) * unit(codes)).sum(axis=1)
    assert (cosines >= np.cos(drifts) - 1e-12).all() and drifts.max() < 0.032


def test_quantization_does_not_create_false_cliques():
    # Quantization rounds away every difference between these vectors.
    vectors = np.random.default_rng(9).choice([-0.49, 0.49], size=(150, 6_000))
    vectors[:, 0] = 127
    assert not brute_force(vectors, np.zeros(len(vectors)))[0].any()
    assert {
        row.clique for row in collect_shard_members(vectors, ShardSettings(size=50))
    } == {None}


def test_large_cluster_is_split_across_shards():
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(1_000, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, np.tile(base_vectors[0], (1_000, 1)), 0.995),
        ]
    )
    members = collect_shard_members(vectors, ShardSettings(size=100))
    assert {row.node for row in members} == set(range(2_000))
    assert max(Counter((row.cell, row.block) for row in members).values()) < 150
    assert all(row.block >= row.mixed_blocks for row in members if row.node >= 1_000)


def test_sharding_bounds_replication_per_level_and_colocates_close_pairs(monkeypatch):
    monkeypatch.setattr("rateflow.llm.vector_shards.MAX_CENTRES", 8)
    rng = np.random.default_rng(6)
    settings = ShardSettings(size=100)
    base_vectors = unit(rng.normal(size=(4_000, 64)))
    members = collect_shard_members(
        np.vstack(
            [base_vectors, make_vectors_at_cosine(rng, base_vectors[:1_000], 0.9301)]
        ),
        settings,
    )
    replica_counts = Counter((row.node, row.cell.count("/")) for row in members)
    assert (
        max(depth for _, depth in replica_counts) >= 3
        and max(replica_counts.values()) == settings.beam
    )
    cells_by_node = defaultdict(set)
    for row in members:
        cells_by_node[row.node].add(row.cell)
    assert (
        len(cells_by_node) == 5_000
        and sum(bool(cells_by_node[i] & cells_by_node[4_000 + i]) for i in range(1_000))
        >= 970
    )


def test_failed_recall_audit_raises():
    rng = np.random.default_rng(4)
    base_vectors = unit(rng.normal(size=(300, 64)))
    settings = {
        "graph": GraphSettings(degree=1, beam=1),
        "audit": RecallAuditSettings(attempts=1),
    }
    with pytest.raises(RuntimeError, match="audited links"):
        compare_with_brute_force(
            np.vstack([base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.94)]),
            **settings,
        )


@pytest.mark.parametrize(("linked_id", "recall"), [(50, 1.0), (51, None)])
def test_audit_samples_every_fiftieth_id_and_recall_is_null_without_sampled_edges(
    linked_id, recall
):
    embeddings_df = make_embeddings(
        [(0, [0, 1], 0), (1, [1, 0], 0), (linked_id, [1, 0.1], 0)]
    )
    actual = dedup_embeddings(
        embeddings_df, audit=RecallAuditSettings(queries=0)
    ).collect()
    assert sorted((row.n_links, row.audit_recall) for row in actual) == [
        (0, recall),
        (1, recall),
        (1, recall),
    ]


def test_matches_only_valid_vectors_with_same_label_and_dimension():
    nan, inf = float("nan"), float("inf")
    connected_rows = [
        (1, [1, 0], 0),
        (2, [3e38, 1e37], 0),
        (3, [1, 0], 0),
        (3, [1, 0], 0),
        (None, [1e-40, 0], 0),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [inf, 0], [-inf, 0]]
    isolated_rows = [
        ([1, 0], 1),
        ([1, 0, 0], 0),
        ([-1, 0], 0),
        ([1, 0], None),
        ([1, 0], None),
    ]
    isolated_rows += [(vector, 0) for vector in invalid_vectors * 2]
    embeddings_df = make_embeddings(
        [
            *connected_rows,
            *[(vec_id, *row) for vec_id, row in enumerate(isolated_rows, 10)],
        ]
    )
    actual = dedup_embeddings(
        embeddings_df.selectExpr(
            "*", "1 AS node", "1 AS vector", "1 AS scope", "1 AS n_links"
        )
    ).collect()
    expected = [(vec_id, 4, 1, vec_id == 1) for vec_id, *_ in connected_rows]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(isolated_rows, 10)
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)


def test_empty_input_returns_no_rows():
    assert dedup_embeddings(make_embeddings([])).collect() == []


def test_query_equals_brute_force(spark, small_data):
    ids, vectors, labels = zip(
        *sorted(spark.read.parquet(f"{small_data}/embeddings.parquet").collect())
    )
    degrees, components = brute_force(vectors, labels)
    expected = [
        (vec_id, degrees[i], ids[components[i]], components[i] == i)
        for i, vec_id in enumerate(ids)
    ]
    assert (
        sorted(row[:4] for row in queries.embedding_groups(spark, small_data).collect())
        == expected
    )

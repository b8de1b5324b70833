"""Near-duplicate detection for embeddings using a flat proximity graph with robust pruning.

A graph is built on the quantized vectors of each overlapping shard, and each vector's adjacency lists are merged across
shards. Each shard is then searched from its medoid using the merged lists, and candidate pairs are verified against the
original vectors in double precision. Tasks emit only node degrees and a spanning forest, not the full edge list.
Finally, a recall audit against brute-force results determines whether to retry with a wider search.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.arrays import union_components
from rateflow.llm.proximity_graph import (
    QUERY_BATCH_SIZE,
    GraphSettings,
    build_adjacency,
    build_graph,
    find_medoid,
    pair_similarities,
    range_search,
)
from rateflow.llm.vector_shards import (
    ShardSettings,
    assign_overlapping_shards,
    normalize_vectors,
    with_quantized_vectors,
)
from rateflow.operators.graphs import connected_components
from rateflow.operators.joins import lookup_join
from rateflow.operators.tiles import apply_to_tiles
from rateflow.session import register_pickle_by_value
from rateflow.storage.scratch import materialize

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

SIMILARITY_THRESHOLD = 0.93
# The search runs in single precision, so its threshold is lowered by this tolerance to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class RecallAuditSettings:
    """Settings for the recall audit, which compares sampled rows against all rows with the same label.

    If recall is below ``min_recall``, the search is retried with wider settings. The sample contains every row whose
    ``vec_id`` is divisible by ``every``, plus ``queries`` random vectors to cover small tables and those without such ids.
    """

    queries: int = 1024
    min_recall: float = 0.95
    attempts: int = 3
    every: int = 50


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shards: ShardSettings = ShardSettings(),
    graph: GraphSettings = GraphSettings(),
    audit: RecallAuditSettings = RecallAuditSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the rows to keep.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id), ``kept`` and ``audit_recall`` for
    each input row. Extra input columns are ignored, and empty input produces empty output.

    Two rows are linked if they have the same ``label``, the same ``embedding`` dimension and a cosine similarity of at
    least ``threshold``. There are no false positives, and identical vectors are always linked. A row has no links if
    its label is null or its vector is null, all zeros or contains a null or non-finite value. Repeated rows count as
    duplicates of each other. A null ``vec_id`` is used as the component id only if the component has no other id.

    Raises ``RuntimeError`` if the last attempt fails the audit (see `RecallAuditSettings`). Recall is null if no
    audited vector has a true link to a different vector, since it cannot be measured in that case.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    rows = _with_scope_and_digest(embeddings)
    nodes = materialize(with_quantized_vectors(_deduplicate_vectors(rows, audit.every)))
    exact_degrees = materialize(_compute_exact_degrees(nodes, threshold, audit.queries))
    for _ in range(audit.attempts):
        degrees, edges = _find_similarity_edges(nodes, threshold, shards, graph)
        recall = _estimate_recall(exact_degrees, degrees)
        logger.info(
            "Recall is %s with %s and %s",
            "unknown" if recall is None else f"{recall:.4f}",
            shards,
            graph,
        )
        if recall is None or recall >= audit.min_recall:
            return _join_results_to_rows(rows, nodes, degrees, edges).withColumn(
                "audit_recall", F.lit(recall).cast("double")
            )
        shards = replace(
            shards,
            size=2 * shards.size,
            overlap=shards.overlap + 1,
            beam=2 * shards.beam,
        )
        graph = replace(graph, degree=2 * graph.degree, beam=2 * graph.beam)
    raise RuntimeError(
        f"The search found only {recall:.1%} of the audited links in {audit.attempts} attempts"
    )


def _with_scope_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add each row's blocking key (``scope``) and content hash (``digest``, null if the row cannot be linked)."""
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    scope = F.to_json(F.struct(label, F.size(vector).alias("length")))
    hash_cols = [
        F.xxhash64(F.lit(salt), scope, vector).alias(salt) for salt in ("high", "low")
    ]
    digest = F.when(is_valid, F.struct(*hash_cols))
    return embeddings.select(
        "vec_id", scope.alias("scope"), digest.alias("digest"), vector.alias("vector")
    )


def _deduplicate_vectors(rows: DataFrame, audit_every: int) -> DataFrame:
    """Collapse identical vectors into one ``node``. Node ids are arbitrary; ``order`` is a content-based sort key."""
    is_audited = F.bool_or(F.col("vec_id") % audit_every == 0).alias("is_audited")
    nodes = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "scope", "vector")
        .agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), is_audited
        )
    )
    return nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "order": F.col("digest.low")}
    )


def _find_similarity_edges(
    nodes: DataFrame, threshold: float, shards: ShardSettings, graph: GraphSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each linked node's ``degree``, including its neighbours' duplicates, and connectivity-preserving edges."""
    shard_assignments = assign_overlapping_shards(nodes, threshold, shards)
    adjacency = _merge_shard_graphs(
        shard_assignments.join(nodes.select("node", "code"), "node"), graph
    )
    # Join the vectors last so that they are replicated only in the shuffle that groups rows into tiles.
    graph_nodes = materialize(
        adjacency.join(nodes.select("node", "order", "vector", "copies"), "node")
    )

    # Search the blocks of a cell pairwise, skipping pairs where both blocks belong to the cell's clique.
    block = F.col("block")
    mixed_blocks = F.col("mixed_blocks")
    num_partners = F.when(block < mixed_blocks, F.col("blocks")).otherwise(mixed_blocks)
    tile_rows = graph_nodes.select(
        "*", F.col("shards.cell").alias("cells"), F.inline("shards")
    ).drop("shards")
    tile_rows = tile_rows.filter(num_partners > 0).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tiles = tile_rows.groupBy(
        "cell", F.least(block, "partner"), F.greatest(block, "partner")
    )
    tile_links = materialize(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, threshold, graph.beam),
            "node long, degree long, root long",
        )
    )

    cliques = graph_nodes.filter(F.col("clique").isNotNull()).select(
        "node", "clique", "copies"
    )
    clique_totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    clique_links = lookup_join(cliques, clique_totals, ["clique"]).select(
        "node", F.col("total") - F.col("copies"), "root"
    )
    links = tile_links.union(clique_links)
    edges = links.select(
        F.greatest("node", "root").alias("high"), F.least("node", "root").alias("low")
    )
    return links.groupBy("node").agg(F.sum("degree").alias("degree")), edges.filter(
        "high != low"
    )


def _merge_shard_graphs(
    shard_assignments: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Build a graph per shard and return each node's merged ``neighbours``, its ``shards`` and its ``clique``."""
    shard_cols = ["cell", "block", "mixed_blocks", "blocks"]

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        graph = build_graph(
            normalize_vectors(shard["code"]).astype(np.float32), settings
        )
        neighbours = pa.array(list(shard["node"].to_numpy()[graph]))
        return shard.select(["node", "clique", *shard_cols]).append_column(
            "neighbours", neighbours
        )

    adjacency = shard_assignments.groupBy("cell", "block").applyInArrow(
        build_shard_graph,
        "node long, clique string, cell string, block long, mixed_blocks long, blocks long, neighbours array<long>",
    )
    return adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list(F.struct(*shard_cols)).alias("shards"),
        F.min("clique").alias("clique"),
    )


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Range-search a tile (one or two shards) and return degrees and component roots for the verified links it owns."""
    tile = tile.sort_by("order").combine_chunks()
    exact_vectors = normalize_vectors(tile["vector"])
    vectors = exact_vectors.astype(np.float32)
    num_nodes = len(tile)
    block_ids = tile["block"].to_numpy()
    neighbours = tile["neighbours"].chunk(0)
    targets = (
        pc.index_in(neighbours.flatten(), tile["node"].chunk(0))
        .fill_null(-1)
        .to_numpy()
    )
    local_edges = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    graph = build_adjacency(
        num_nodes,
        neighbours.value_parent_indices().to_numpy()[local_edges],
        targets[local_edges],
    )
    shards = [
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ]
    medoids = [shard[find_medoid(vectors[shard])] for shard in shards]

    is_candidate = np.zeros((num_nodes, num_nodes), bool)
    for queries in np.split(
        np.arange(num_nodes), range(QUERY_BATCH_SIZE, num_nodes, QUERY_BATCH_SIZE)
    ):
        entry_points = np.column_stack([np.tile(medoids, (len(queries), 1)), queries])
        src, dst = range_search(
            vectors,
            graph,
            queries,
            entry_points,
            threshold - _ROUNDING_TOLERANCE,
            beam_width,
        )
        is_candidate[np.minimum(src, dst), np.maximum(src, dst)] = True
    src, dst = np.nonzero(np.triu(is_candidate, 1) & _tile_owns_pair(tile))
    is_verified = pair_similarities(exact_vectors, src, dst) >= threshold
    src, dst = src[is_verified], dst[is_verified]

    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = (
        np.bincount(src, copies[dst], num_nodes)
        + np.bincount(dst, copies[src], num_nodes)
    ).astype(np.int64)
    root_ids = node_ids[union_components(np.arange(num_nodes), src, dst)]
    return pa.table({"node": node_ids, "degree": degrees, "root": root_ids}).filter(
        degrees > 0
    )


def _tile_owns_pair(tile: pa.Table) -> np.ndarray:
    """Return a mask of the node pairs this tile owns, so that each pair is counted only once.

    Pairs that share a clique are counted there. Any other pair belongs to the tile of its two blocks in the first
    cell, in sort order, that contains both nodes.
    """
    cells = tile["cells"].chunk(0)
    is_earlier = pc.less(cells.flatten(), tile["cell"][0])
    earlier_cells = cells.flatten().filter(is_earlier).dictionary_encode()
    is_member = np.zeros((len(tile), len(earlier_cells.dictionary)), np.float32)
    is_member[
        cells.value_parent_indices().filter(is_earlier).to_numpy(),
        earlier_cells.indices.to_numpy(),
    ] = 1

    clique_ids = (
        tile["clique"].chunk(0).dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    shares_clique = (clique_ids[:, None] == clique_ids) & (clique_ids >= 0)
    is_own_tile = tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy()
    return is_own_tile & ~shares_clique & (is_member @ is_member.T == 0)


def _compute_exact_degrees(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Count ``links`` by brute force for the audited nodes and ``sample_size`` others, omitting nodes with no links."""

    def count_links(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        link_counts = np.zeros(len(queries), np.int64)
        if len(queries) and len(candidates):
            is_link = (
                normalize_vectors(queries["vector"])
                @ normalize_vectors(candidates["vector"]).T
                >= threshold
            )
            is_link &= queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()
            link_counts = is_link @ candidates["copies"].to_numpy()
        return pa.table({"node": queries["id"], "links": link_counts}).filter(
            link_counts > 0
        )

    columns = [
        F.col("scope").alias("group"),
        F.col("node").alias("id"),
        "vector",
        "copies",
    ]
    is_audited = F.col("is_audited").eqNullSafe(True)
    query_nodes = materialize(
        nodes.filter(is_audited).union(
            nodes.filter(~is_audited).orderBy("order").limit(sample_size)
        )
    )
    tile_counts = apply_to_tiles(
        query_nodes.select(*columns),
        nodes.select(*columns),
        count_links,
        "node long, links long",
    )
    return tile_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _estimate_recall(exact_degrees: DataFrame, degrees: DataFrame) -> float | None:
    """Estimate recall against the output of `_compute_exact_degrees`, or return None if it has no links.

    The search has no false positives, so comparing degrees is sufficient. Use the lower of micro-averaged (per-link)
    and macro-averaged (per-node) recall, so that one large cluster cannot mask missed isolated pairs.
    """
    audited = exact_degrees.join(degrees, "node", "left").fillna({"degree": 0})
    (recall,) = audited.select(
        F.expr("least(sum(degree) / sum(links), avg(degree / links))")
    ).first()
    return None if recall is None else min(recall, 1.0)


def _join_results_to_rows(
    rows: DataFrame, nodes: DataFrame, degrees: DataFrame, edges: DataFrame
) -> DataFrame:
    linked_nodes = (
        nodes.select("node", "digest", "first_id", "copies")
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("n_links", _coalesce_zero("degree") + F.col("copies") - 1)
        .withColumn("component", F.coalesce("component", "node"))
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_results = lookup_join(linked_nodes, component_ids, ["component"]).select(
        "digest", "n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"), node_results, ["digest"], "left"
    ).select(
        "vec_id",
        _coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _coalesce_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0))

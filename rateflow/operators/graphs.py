"""Hierarchy rollups and connected components, computed with O(log depth) joins.

Each iteration is materialized to shared storage, so losing an executor only requires recomputing one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.joins import Lookup, lookup_join, estimate_row_bytes
from rateflow.storage.scratch import materialize_with_metrics


def compute_subtree_totals(
    df: DataFrame, parents: DataFrame, node_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and its descendants, grouped by the remaining columns of ``df``.

    ``parents`` has at most one (``node_col``, ``parent``) row per node. Nodes in a cycle are descendants of each
    other and are counted once. Pointer jumping avoids building the transitive closure: after step k, a node holds
    the sum over 2**k levels and propagates it to the ancestor 2**k levels up.
    """
    keys = [name for name in df.columns if name not in (node_col, *measures)]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    *jump_tables, cyclic_paths = _build_ancestor_jump_tables(parents, node_col)

    totals = df
    for jump_df in jump_tables:
        targets = F.explode(F.array_compact(F.array(node_col, "ancestor")))
        messages = totals.join(
            jump_df.select(node_col, "ancestor"), node_col, "left"
        ).withColumn(node_col, targets)
        totals = messages.groupBy(node_col, *keys).agg(*sum_exprs)

    # Propagation overcounts within cycles, so give each cycle member the total of all nodes that reach its cycle.
    cycle_nodes = cyclic_paths.select(
        F.col("ancestor").alias(node_col), "loop"
    ).distinct()
    cycle_totals = (
        df.join(cyclic_paths.select(node_col, "loop"), node_col)
        .groupBy("loop", *keys)
        .agg(*sum_exprs)
    )
    cycle_node_totals = lookup_join(cycle_nodes, cycle_totals, ["loop"])
    return totals.join(cycle_nodes, node_col, "left_anti").unionByName(
        cycle_node_totals.drop("loop")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, omitting the minimum node itself.

    Each edge must go from ``high`` to a smaller ``low``. This iterates the connect, shortcut and alter steps of Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). These steps never increase
    the edge count, and aggregate with a minimum instead of collecting adjacency lists.
    """
    edges, pending_count = materialize_with_metrics(
        edges.select("high", "low"), F.count("*")
    )
    while pending_count:
        edges, pending_count = materialize_with_metrics(
            _rewire_edges_to_parents(edges), F.count_if("has_moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _build_ancestor_jump_tables(parents: DataFrame, node_col: str) -> list[DataFrame]:
    """Build tables of each node's ``ancestor`` 1, 2, 4, ... levels up. The last holds only nodes that reach a cycle.

    ``least`` is the minimum node visited in a jump, and ``loop`` is the minimum in its second half. Once ``loop``
    stops changing, the path has visited that node twice, so it is the minimum node of the cycle.
    """
    parent = F.col("parent")
    initial = Lookup.of(
        parents.select(
            node_col,
            parent.alias("ancestor"),
            parent.alias("least"),
            parent.alias("loop"),
        )
    )
    jump_tables = [initial.rows]
    size_bytes = initial.size
    pending = True
    while pending:
        next_hops = (
            jump_tables[-1]
            .select(node_col, "ancestor", "least")
            .toDF("ancestor", "far_ancestor", "far_least")
        )
        doubled_df = lookup_join(
            jump_tables[-1], Lookup(next_hops, size_bytes), ["ancestor"]
        ).select(
            node_col,
            F.col("far_ancestor").alias("ancestor"),
            F.least("least", "far_least").alias("least"),
            F.col("far_least").alias("loop"),
            (F.col("far_least") != F.col("loop")).alias("is_unsettled"),
        )
        jump_df, size_bytes, pending = materialize_with_metrics(
            doubled_df,
            F.sum(estimate_row_bytes(doubled_df)),
            F.count_if("is_unsettled"),
        )
        jump_tables.append(jump_df)
    return jump_tables


def _rewire_edges_to_parents(edges: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and all other edges to the parents of both endpoints.

    A node's parent is its minimum neighbor.
    """
    parents = Lookup.of(edges.groupBy("high").agg(F.min("low").alias("parent")))
    for side in ("high", "low"):
        edges = lookup_join(
            edges,
            Lookup(parents.rows.toDF(side, f"{side}_parent"), parents.size),
            [side],
            "left",
        )
    high, low = F.col("high"), F.col("low")
    new_src = F.when(low == F.col("high_parent"), high).otherwise(F.col("high_parent"))
    new_dst = F.coalesce("low_parent", low)
    rewired_edges = edges.filter(new_src != new_dst).select(
        F.greatest(new_src, new_dst).alias("high"),
        F.least(new_src, new_dst).alias("low"),
        ((new_src != high) | (new_dst != low)).alias("has_moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(
        F.max("has_moved").alias("has_moved")
    )

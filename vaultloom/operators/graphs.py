"""Iterative graph algorithms implemented as joins and aggregations over materialized edges.

Each iteration is checkpointed to scratch storage, which truncates lineage and lets results survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_count,
)

# Leaf pruning continues while an iteration removes at least this fraction of the edges.
MIN_PRUNED_FRACTION = 0.1
# The search compacts its frontiers into one table once it has this many.
MAX_FRONTIERS = 8


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from a `node` to a smaller `parent` so each node points to its connected component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither adds edges, and each iteration roughly halves the length of a chain.
    """

    def get_min_parents(graph: DataFrame, node_alias: str) -> DataFrame:
        return graph.groupBy(F.col("node").alias(node_alias)).agg(
            F.min("parent").alias("least")
        )

    checkpointer = IterationCheckpointer()
    edges, n_changed = checkpointer.add(edges.distinct())
    while n_changed:
        large_star = skew_aware_join(
            edges, get_min_parents(edges, "parent"), ["parent"], "left"
        ).selectExpr(
            "node", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
        )
        small_star = skew_aware_join(
            large_star, get_min_parents(large_star, "node"), ["node"], profile=edges
        ).selectExpr(
            "IF(parent = least, node, parent) AS node",
            "least AS parent",
            "moved OR parent != least AS moved",
        )
        deduplicated = small_star.groupBy("node", "parent").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, n_changed = checkpointer.replace(deduplicated, F.col("moved"))
        edges = edges.drop("moved")
    return edges


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with the `distance` and `label` of its nearest origin, breaking ties by smallest label.

    `edges` must be distinct and undirected, and `origins` has `node` and `label` columns. Leaves are pruned and
    non-branching paths are contracted, so the iteration count grows with the remaining branch nodes on a path and only
    logarithmically with its length.
    """
    terminals = origins.select("node")
    arcs, leaf_layers = _prune_leaves(
        union_all([edges.toDF("start", "node"), edges.toDF("node", "start")]), terminals
    )
    reached = _search_shortest_paths(
        _contract_paths(arcs, terminals),
        origins.selectExpr("node", "0L AS distance", "label"),
    )
    for leaves in reversed(leaf_layers):
        reached.append(
            materialize(
                _propagate_distances(
                    leaves.withColumn("length", F.lit(1)), _min_per_node(reached)
                )
            )
        )
    return _min_per_node(reached)


def _prune_leaves(
    arcs: DataFrame, terminals: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Prune non-terminal leaves, returning the remaining arcs and the leaf arcs removed in each iteration."""
    checkpointer = IterationCheckpointer()
    leaf_layers = []
    arcs, n_arcs = checkpointer.add(arcs)
    while n_arcs:
        degree_one_nodes = (
            arcs.groupBy("start")
            .agg(F.count("*").alias("degree"), F.min("node").alias("node"))
            .filter("degree = 1")
        )
        leaves, n_leaves = materialize_and_count(
            degree_one_nodes.drop("degree").join(
                terminals.toDF("start"), "start", "left_anti"
            )
        )
        if 2 * n_leaves < MIN_PRUNED_FRACTION * n_arcs:
            break
        leaf_layers.append(leaves)
        arcs_from_non_leaves = skew_aware_join(
            arcs, leaves.select("start"), ["start"], "left_anti"
        )
        remaining = skew_aware_join(
            arcs_from_non_leaves,
            leaves.selectExpr("start AS node"),
            ["node"],
            "left_anti",
            profile=arcs,
        )
        arcs, n_arcs = checkpointer.replace(remaining)
    return arcs, leaf_layers


def _contract_paths(arcs: DataFrame, terminals: DataFrame) -> DataFrame:
    """Extend each arc from its `start` to the first `node` that is a branch node, a leaf or a terminal.

    Uses pointer jumping: an open path stores its next hop in `onward` and doubles its `length` each iteration by
    joining the path that continues in that direction. Paths on an isolated cycle never terminate and are dropped.
    """
    pass_through_nodes = (
        arcs.groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.min("start").alias("one"),
            F.max("start").alias("other"),
        )
        .filter("degree = 2")
        .join(terminals, "node", "left_anti")
    )
    initial_paths = skew_aware_join(
        arcs, pass_through_nodes, ["node"], "left"
    ).selectExpr(
        "start",
        "node AS via",
        "node",
        "IF(one = start, other, one) AS onward",
        "1L AS length",
    )
    is_open = F.col("onward").isNotNull()
    checkpointer = IterationCheckpointer()
    paths, n_open = checkpointer.add(initial_paths, is_open)
    previous_n_open = None
    while n_open not in (0, previous_n_open):
        doubled = (
            paths.filter(is_open)
            .alias("a")
            .join(paths.alias("b"), F.expr("a.node = b.start AND a.onward = b.via"))
            .selectExpr(
                "a.start",
                "a.via",
                "b.node",
                "b.onward",
                "a.length + b.length AS length",
            )
        )
        previous_n_open = n_open
        paths, n_open = checkpointer.replace(
            union_all([doubled, paths.filter(~is_open)]).hint("rebalance"), is_open
        )
    return paths.filter(~is_open).select("start", "node", "length")


def _search_shortest_paths(paths: DataFrame, origins: DataFrame) -> list[DataFrame]:
    """Return DataFrames that together hold each node's shortest distance. Between compactions, only improvements are written."""
    checkpointer = IterationCheckpointer()
    frontier, n_improved = checkpointer.add(origins)
    reached = [frontier]
    while n_improved:
        candidates = _propagate_distances(paths, frontier).withColumn(
            "is_offer", F.lit(True)
        )
        best = _min_per_node(
            [union_all(reached).withColumn("is_offer", F.lit(False)), candidates]
        )
        if len(reached) < MAX_FRONTIERS:
            frontier, n_improved = checkpointer.add(
                best.filter("is_offer").drop("is_offer")
            )
            reached.append(frontier)
        else:
            compacted, n_improved = checkpointer.replace(best, F.col("is_offer"))
            frontier = compacted.filter("is_offer").drop("is_offer")
            reached = [compacted.drop("is_offer")]
    return reached


def _propagate_distances(paths: DataFrame, reached: DataFrame) -> DataFrame:
    return skew_aware_join(paths, reached, ["node"]).selectExpr(
        "start AS node", "distance + length AS distance", "label"
    )


def _min_per_node(results: list[DataFrame]) -> DataFrame:
    df = union_all(results)
    return (
        df.groupBy("node")
        .agg(F.min(F.struct(*df.columns[1:])).alias("best"))
        .select("node", "best.*")
    )

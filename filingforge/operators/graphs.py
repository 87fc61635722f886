"""Graph algorithms implemented as iterative joins.

Each runs to convergence, in a number of iterations logarithmic in the length of the longest path. Every iteration
is materialized to shared storage, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from filingforge.operators.lookup import salted_join, fits_broadcast, lookup_join
from filingforge.session import materialize

# Broadcast joins need no shuffle, so small graphs can take several hops per iteration at little extra cost.
BROADCAST_HOPS = 5


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` until it is null or not a known node.

    Returns ``node``, ``root``, ``depth`` and ``is_broken``, which is true if the root references a missing
    parent. The last three are null for nodes whose chain leads into a cycle.

    Uses pointer jumping, which at least doubles the distance covered in each iteration. Depths along a chain
    are contiguous, so once no resolved path comes close to that distance, all unresolved paths lead into cycles.
    """
    parents = materialize(parents)
    parent_lookup = parents.selectExpr(
        "node AS parent", "parent IS NULL AS parent_is_root"
    )
    children = lookup_join(
        parents.filter("parent IS NOT NULL"), parent_lookup, "parent", spread="node"
    )
    # is_broken stays null until a root is reached. Nodes without a parent, the vast majority, skip the iterations.
    initial_paths = children.selectExpr(
        "node",
        "if(parent_is_root IS NULL, node, parent) AS root",
        "if(parent_is_root IS NULL, 0L, 1L) AS depth",
        "CASE WHEN parent_is_root IS NULL THEN true WHEN parent_is_root THEN false END AS is_broken",
    )
    paths = materialize(initial_paths)
    search_depth = 1
    while True:
        num_unresolved, max_depth = paths.selectExpr(
            "count_if(is_broken IS NULL)", "max(nvl2(is_broken, depth, -1))"
        ).first()
        if not num_unresolved or max_depth < search_depth - 1:
            break
        next_paths = paths.toDF("via", "next_root", "next_depth", "next_is_broken")
        frontier = paths.filter("is_broken IS NULL")
        hops = BROADCAST_HOPS if fits_broadcast(next_paths) else 1
        for _ in range(hops):
            keyed_frontier = frontier.selectExpr(
                "*", "nvl2(is_broken, NULL, root) AS via"
            )
            frontier = lookup_join(
                keyed_frontier, next_paths, "via", spread="node"
            ).selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_is_broken, is_broken) AS is_broken",
            )
        paths = materialize(paths.filter("is_broken IS NOT NULL").union(frontier))
        search_depth = search_depth * (hops + 1)

    descendants = paths.selectExpr(
        "node",
        "nvl2(is_broken, root, NULL)",
        "nvl2(is_broken, depth, NULL)",
        "is_broken",
    )
    roots = parents.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth", "false AS is_broken"
    )
    return roots.union(descendants)


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Normalize two-column ``edges`` to distinct pairs with ``a`` < ``b``, dropping self-loops and nulls."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions, as ``node`` and ``neighbour``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _relabel_nodes(named: DataFrame, names: DataFrame) -> DataFrame:
    """Map each node's label in ``named`` through the ``names`` lookup, leaving unmatched labels unchanged."""
    joined_df = lookup_join(
        named, names.toDF("name", "next_name"), "name", spread="node"
    )
    return joined_df.selectExpr("node", "coalesce(next_name, name) AS name")


def _assign_random_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node of its closed neighbourhood, propagating further on small graphs."""
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    min_hash_neighbour = expr(
        f"min(struct(xxhash64(neighbour, {seed}), neighbour)).neighbour AS name"
    )
    labels = neighbourhoods.groupBy("node").agg(min_hash_neighbour)
    return materialize(
        reduce(_relabel_nodes, [labels] * BROADCAST_HOPS)
        if fits_broadcast(labels)
        else labels
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and ``size`` for edges from ``to_undirected_edges``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration labels every node with a nearby
    node and merges nodes that share a label, which shrinks the graph by a constant factor on average.
    Labels never cross components, so once no edges remain they identify the connected components.
    """
    labels = None
    for seed in count():
        label_map = _assign_random_labels(edges, seed)
        labels = label_map if labels is None else _relabel_nodes(labels, label_map)
        if seed and not fits_broadcast(label_map):
            labels = materialize(labels)
        a_mapped_df = lookup_join(edges, label_map.toDF("a", "new_a"), "a", spread="b")
        both_mapped_df = lookup_join(
            a_mapped_df, label_map.toDF("b", "new_b"), "b", spread="a", costly=True
        )
        edges = materialize(
            to_undirected_edges(both_mapped_df.select("new_a", "new_b"))
        )
        if edges.isEmpty():
            break
    labels = materialize(labels)
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "name", spread="node").drop("name")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from each ``source`` to every other reachable ``target``.

    ``edges`` are directed. Once all distances up to d are known, any longer shortest path of up to 2d hops is a
    path of exactly d hops followed by a known path. The search depth therefore doubles in each iteration, and
    trees produce no duplicate pairs.
    """
    distinct_edges = (
        edges.toDF("source", "target").filter("source != target").distinct()
    )
    paths = materialize(distinct_edges.withColumn("depth", lit(1)))
    search_depth = 1
    while True:
        frontier = paths.filter(col("depth") == search_depth).selectExpr(
            "source", "target AS via"
        )
        if frontier.isEmpty():
            return paths
        next_paths = paths.toDF("via", "target", "depth")
        if fits_broadcast(next_paths):
            joined_df = frontier.join(broadcast(next_paths), "via")
        else:
            joined_df = salted_join(frontier, next_paths, "via", "source", "target")
        new_paths = joined_df.filter("source != target").selectExpr(
            "source", "target", f"depth + {search_depth} AS depth"
        )
        paths = materialize(
            paths.union(new_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        search_depth *= 2

"""Exact top-k search by inner product or Euclidean distance, with one KD-tree per shard.

Each tree splits its points at the median of their widest dimension and stores a tight bounding box per node. A query
expands the node with the best score bound and stops once no node can match its kth result. The same pruning applies
across shards, which group nearby vectors (see ``shards``): a query probes cells in order of their bounds, in rounds of
increasing size, using its current kth result as the threshold for each round. Cells whose bounds cannot match that
result are skipped, and the rest return only rows that improve on it.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from filingforge.llm.arrays import list_array_to_matrix
from filingforge.llm.shards import (
    partition_vectors,
    compute_cell_stats,
    merge_top_k,
    plan_probes,
    search_shards,
    select_valid_vectors,
)
from filingforge.session import materialize, create_local_dataframe

WAVE_GROWTH = 16

_QUERY_BATCH_SIZE = 256
_MAX_COST = 2**63 - 2


class _Metric(NamedTuple):
    """A metric's ``cost`` to minimize, its lowest-cost point in a bounding box, and its cost-to-score ``sign``."""

    cost: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_point: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    sign: int


_METRICS = {
    "inner_product": _Metric(
        lambda points, queries: -np.einsum("qpd,qpd->qp", points, queries),
        lambda low, high, queries: np.where(queries > 0, high, low),
        -1,
    ),
    "squared_distance": _Metric(
        lambda points, queries: ((points - queries) ** 2).sum(axis=2),
        lambda low, high, queries: np.clip(queries, low, high),
        1,
    ),
}


class _KDTree(NamedTuple):
    """A KD-tree stored as a complete binary tree. The root is 1, node n has children 2n and 2n + 1, and leaves are last.

    ``low`` and ``high`` define each node's bounding box. The other arrays have one row per leaf, padded where
    ``is_filled`` is false.
    """

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    ids: np.ndarray
    keys: np.ndarray
    is_filled: np.ndarray


def exact_top_k(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    shard_rows: int = 8192,
    block_rows: int = 16384,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return up to ``k`` nearest neighbors per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ties are broken by the smaller id. Self-matches (same id and vector) and vectors of a different dimension are
    excluded. Queries that share an id get separate results. See ``shards.select_valid_vectors`` for which corpus rows
    and queries are filtered out. If both inputs hold integer vectors, scores are exact longs, clamped to
    ±(2**63 - 2) on overflow. Otherwise they are doubles. The result is empty if either input is empty.

    Args:
        metric: 'inner_product' (highest first) or 'squared_distance' (lowest first).
    """
    if metric not in _METRICS or k < 1 or leaf_rows < 2:
        raise ValueError(
            f"metric must be one of {', '.join(_METRICS)}, k positive and leaf_rows 2 at least"
        )
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (corpus_df, queries_df)
    )
    numeric_type, infinite_cost = (
        ("LONG", _MAX_COST + 1) if is_integral else ("DOUBLE", np.inf)
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        points = list_array_to_matrix(shard["vector"])
        queries = list_array_to_matrix(query_block["vector"])
        tree = _build_tree(
            points, shard["id"].to_numpy(), shard["row"].to_numpy(), leaf_rows
        )
        results = []
        safe_metric = (
            _overflow_safe_metric(_METRICS[metric], points, queries)
            if is_integral
            else _METRICS[metric]
        )
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = query_block[start : start + _QUERY_BATCH_SIZE]
            kth_best = (
                batch["kth_cost"].fill_null(infinite_cost).to_numpy(),
                batch["kth_id"].fill_null(-(2**63)).to_numpy(),
            )
            query_keys = batch["row"].to_numpy()
            costs, ids = _best_first_search(
                tree,
                safe_metric,
                queries[start : start + _QUERY_BATCH_SIZE],
                query_keys,
                kth_best,
                k,
                infinite_cost,
            )
            is_new = (costs != kth_best[0][:, None]) | (ids != kth_best[1][:, None])
            columns = [
                *batch.select(["id", "row"]).take(np.nonzero(is_new)[0]).columns,
                ids[is_new],
                costs[is_new],
            ]
            results.append(pa.table(columns, ["query_id", "query_row", "id", "cost"]))
        return pa.concat_tables(results)

    def select_probe_cells(
        probe_ranks: range, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = list_array_to_matrix(batch["vector"])
        corners = np.vstack([cells.low, cells.high])
        safe_metric = (
            _overflow_safe_metric(_METRICS[metric], corners, queries)
            if is_integral
            else _METRICS[metric]
        )
        lower_bounds = safe_metric.cost(
            safe_metric.best_point(cells.low, cells.high, queries[:, None]),
            queries[:, None],
        )
        order = np.argsort(lower_bounds, axis=1, kind="stable")
        kth_costs = batch["kth_cost"].fill_null(infinite_cost).to_numpy()
        in_round = np.isin(np.arange(order.shape[1]), probe_ranks)
        return order, in_round & (
            np.take_along_axis(lower_bounds, order, 1) <= kth_costs[:, None]
        )

    partitioned_df = partition_vectors(
        select_valid_vectors(corpus_df, id_col, vector_col, numeric_type), shard_rows
    )
    cells = compute_cell_stats(partitioned_df)
    valid_queries_df = select_valid_vectors(
        queries_df, id_col, vector_col, numeric_type
    )
    schema = f"query_id LONG, query_row LONG, id LONG, cost {numeric_type}"
    top_k_df, probe_ranks = create_local_dataframe(
        corpus_df.sparkSession, [], f"{schema}, rank INT"
    ), range(1)
    while probe_ranks:
        thresholds_df = top_k_df.filter(col("rank") == k).selectExpr(
            "query_row AS row", "id AS kth_id", "cost AS kth_cost"
        )
        probes_df = plan_probes(
            valid_queries_df.join(thresholds_df, "row", "left"),
            cells,
            partial(select_probe_cells, probe_ranks),
            0 in probe_ranks,
        )
        if probes_df.isEmpty():
            break
        candidates_df = search_shards(
            partitioned_df, probes_df, block_rows, search_shard, schema
        )
        top_k_df = materialize(
            merge_top_k(top_k_df.drop("rank").union(candidates_df), k)
        )
        probe_ranks = range(
            probe_ranks.stop, min(probe_ranks.stop * WAVE_GROWTH, len(cells.numbers))
        )
    return top_k_df.select(
        "query_id", "rank", "id", (col("cost") * _METRICS[metric].sign).alias("score")
    )


def _overflow_safe_metric(
    metric: _Metric, points: np.ndarray, queries: np.ndarray
) -> _Metric:
    """Return ``metric`` if its costs cannot overflow int64, otherwise a variant that uses Python integers and clamps."""
    magnitude_bound = sum(
        max(int(vectors.max()), -int(vectors.min())) for vectors in (points, queries)
    )
    if magnitude_bound**2 * points.shape[1] <= _MAX_COST:
        return metric

    def compute_clamped_cost(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        exact_costs = metric.cost(points.astype(object), queries.astype(object))
        return exact_costs.clip(-_MAX_COST, _MAX_COST).astype(np.int64)

    return metric._replace(cost=compute_clamped_cost)


def _build_tree(
    points: np.ndarray, ids: np.ndarray, keys: np.ndarray, leaf_rows: int
) -> _KDTree:
    num_leaves = 1 << ((len(points) - 1) // leaf_rows).bit_length()
    low, high = np.zeros((2, 2 * num_leaves, points.shape[1]), points.dtype)
    indices_by_node = {1: np.arange(len(points))}
    leaf_indices = np.full((num_leaves, -(-len(points) // num_leaves)), -1)
    for node in range(1, 2 * num_leaves):
        indices = indices_by_node.pop(node)
        node_points = points[indices]
        low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
        if node < num_leaves:
            split_dim = np.subtract(high[node], low[node], dtype=float).argmax()
            mid = len(indices) // 2
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = np.split(
                indices[np.argpartition(node_points[:, split_dim], mid)], [mid]
            )
        else:
            leaf_indices[node - num_leaves, : len(indices)] = indices
    return _KDTree(
        low,
        high,
        points[leaf_indices],
        ids[leaf_indices],
        keys[leaf_indices],
        leaf_indices >= 0,
    )


def _best_first_search(
    tree: _KDTree,
    metric: _Metric,
    queries: np.ndarray,
    query_keys: np.ndarray,
    kth_best: tuple[np.ndarray, np.ndarray],
    k: int,
    infinite_cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized best-first search. Each query's top ``k`` costs and ids are initialized from ``kth_best``.

    ``frontier`` is each query's priority queue: the lower bound of every queued node, and ``infinite_cost`` otherwise.
    """
    num_leaves, queries = len(tree.points), queries[:, None]
    costs, ids = (np.repeat(values[:, None], k, axis=1) for values in kth_best)
    frontier = np.full((len(queries), 2 * num_leaves), infinite_cost, costs.dtype)

    def enqueue(rows: np.ndarray, nodes: np.ndarray) -> None:
        best_points = metric.best_point(
            tree.low[nodes], tree.high[nodes], queries[rows]
        )
        frontier[rows[:, None], nodes] = metric.cost(best_points, queries[rows])

    def scan_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        is_candidate = tree.is_filled[leaves] & (
            tree.keys[leaves] != query_keys[rows, None]
        )
        leaf_costs = np.where(
            is_candidate, metric.cost(tree.points[leaves], queries[rows]), infinite_cost
        )
        can_improve = leaf_costs.min(axis=1) <= costs[rows, -1]
        rows = rows[can_improve]
        candidates = np.hstack([ids[rows], tree.ids[leaves[can_improve]]]), np.hstack(
            [costs[rows], leaf_costs[can_improve]]
        )
        order = np.lexsort(candidates)[:, :k]
        ids[rows], costs[rows] = (
            np.take_along_axis(values, order, 1) for values in candidates
        )

    active = np.arange(len(queries))
    enqueue(active, np.ones((len(active), 1), int))
    while active.size:
        nodes = frontier[active].argmin(axis=1)
        lower_bounds = frontier[active, nodes]
        should_expand = (lower_bounds < infinite_cost) & (
            lower_bounds <= costs[active, -1]
        )
        active, nodes = active[should_expand], nodes[should_expand]
        frontier[active, nodes] = infinite_cost
        is_leaf = nodes >= num_leaves
        enqueue(active[~is_leaf], 2 * nodes[~is_leaf, None] + [0, 1])
        scan_leaves(active[is_leaf], nodes[is_leaf] - num_leaves)
    return costs, ids

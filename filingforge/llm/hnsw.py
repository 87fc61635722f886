"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

The index uses hierarchical navigable small world graphs (Malkov and Yashunin, 2018). Nodes are numbered by descending
level, so each layer is a flat adjacency array over a prefix of the nodes, and node 0 is the entry point.
Insertions and queries are processed in batches, so every step is vectorized.

Shards group nearby vectors (see ``shards``), and each query probes only the nearest cells. The number of probes is
calibrated on a bounded sample of queries: few cells for clustered vectors, and most for uniform high-dimensional ones.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filingforge.llm.arrays import (
    list_array_to_matrix,
    to_list_array,
    matrix_to_list_array,
    mix,
    sizes_to_offsets,
    mark_run_starts,
)
from filingforge.llm.shards import (
    centroid_distances,
    partition_vectors,
    compute_cell_stats,
    merge_top_k,
    plan_probes,
    search_shards,
    select_valid_vectors,
)
from filingforge.session import materialize, shuffle_partitions

logger = logging.getLogger(__name__)

INDEX_SCHEMA = (
    "cell LONG, part LONG, dims INT, node LONG, level LONG, ids ARRAY<LONG>, rows ARRAY<LONG>, "
    "vector ARRAY<DOUBLE>, neighbours ARRAY<INT>"
)

_QUERY_BATCH_SIZE = 256
_BACKLINK_BATCH_SIZE = 8
_NO_NODE = -1


class _Beam(NamedTuple):
    """The nearest nodes found so far for each query, sorted by distance, and their squared distances."""

    nodes: np.ndarray
    distances: np.ndarray


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    shard_rows: int = 8192,
    degree: int = 16,
    build_width: int = 64,
) -> DataFrame:
    """Index all valid vectors (see ``shards.select_valid_vectors``). Write the result to reuse it across searches.

    The index has one row per graph node. ``ids`` and ``rows`` list the shard's rows that share the node's ``vector``.
    ``neighbours`` has 2 x ``degree`` slots for the bottom layer and ``degree`` for each of the ``level`` upper layers;
    -1 marks an unused slot.

    Args:
        build_width: beam width used when inserting a node (``efConstruction`` in the paper).
    """
    if degree < 2 or build_width < 1:
        raise ValueError("degree must be 2 at least, and build_width positive")
    shard_columns = ["cell", "part", "dims"]

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("row", "ascending")])
        ids = shard["id"].to_numpy()
        row_keys = shard["row"].to_numpy()
        vectors = list_array_to_matrix(shard["vector"])
        _, first_indices, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        uniform_hashes = (
            mix(row_keys[first_indices].view(np.uint64) + 1) + 1.0
        ) / 2.0**64
        order = np.argsort(uniform_hashes)
        levels = (-np.log(uniform_hashes[order]) / np.log(degree)).astype(np.int64)
        vectors = vectors[first_indices[order]]
        row_to_node = np.argsort(order)[inverse.ravel()]
        offsets = sizes_to_offsets((levels + 2) * degree)
        neighbours = np.empty(offsets[-1], np.int32)
        for level, links in enumerate(
            _build_layers(vectors, levels, degree, build_width)
        ):
            neighbours[_get_neighbour_slots(offsets, levels, degree, level)] = links
        rows_by_node = np.argsort(row_to_node, kind="stable")
        row_offsets = sizes_to_offsets(np.bincount(row_to_node))
        columns = {
            **{name: shard[name][: len(order)] for name in shard_columns},
            "node": np.arange(len(order)),
            "level": levels,
            "ids": to_list_array(ids[rows_by_node], row_offsets),
            "rows": to_list_array(row_keys[rows_by_node], row_offsets),
            "vector": matrix_to_list_array(vectors),
            "neighbours": to_list_array(neighbours, offsets),
        }
        return pa.table(columns)

    partitioned = partition_vectors(
        select_valid_vectors(df, key, vector, "DOUBLE"), shard_rows
    )
    shards = partitioned.repartition(
        shuffle_partitions(df.sparkSession), *shard_columns
    )
    return shards.groupBy(*shard_columns).applyInArrow(build_shard, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    search_width: int = 200,
    cell_recall: float = 0.99,
    trial_queries: int = 128,
    block_rows: int = 16384,
) -> DataFrame:
    """Search a persisted ``index`` for each query's ``k`` nearest rows: ``query_id``, ``rank``, ``id``, ``distance``.

    Distances are exact, in double precision, and ties are broken by the smaller id. Self-matches (same id and vector)
    and vectors of a different dimension are excluded. Queries that share an id each get their own results.
    Invalid queries, and all queries against an empty index, return no rows.

    Args:
        search_width: beam width within each shard (``ef`` in the paper). Higher values improve recall.
        cell_recall: the fraction of neighbours that the nearest cells must contain, measured on ``trial_queries`` queries
            that probe all cells. Every query then probes that many cells, or more if they contain too few rows.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = list_array_to_matrix(shard["vector"])
        layers = _read_layers(shard)
        query_vectors = list_array_to_matrix(block["vector"])
        # Keep k + 1 in case one of them is the query itself.
        ids, row_keys = (
            pc.list_slice(shard[name], 0, k + 1) for name in ("ids", "rows")
        )
        min_ids = pc.list_element(ids, 0).to_numpy()
        results = []
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = query_vectors[start : start + _QUERY_BATCH_SIZE]
            beam = _greedy_descent(vectors, layers[1:], batch)
            beam = _search_layer(
                vectors, layers[0], batch, beam, max(search_width, k + 1)
            )
            order = np.lexsort((min_ids[beam.nodes], beam.distances))[:, : k + 1]
            nodes, distances = (np.take_along_axis(values, order, 1) for values in beam)
            rows, slots = np.nonzero(nodes != _NO_NODE)
            query_keys = block.select(["id", "row"]).take(start + rows)
            matched_nodes = nodes[rows, slots]
            columns = [
                *query_keys.columns,
                ids.take(matched_nodes),
                row_keys.take(matched_nodes),
                np.sqrt(distances[rows, slots]),
            ]
            columns.append(block["turn"].take(start + rows))
            results.append(
                pa.table(
                    columns, ["query_id", "query_row", "id", "row", "cost", "turn"]
                )
            )
        return pa.concat_tables(results)

    def search(query_df: DataFrame, num_probes: int) -> DataFrame:
        def select_nearest_cells(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(
                centroid_distances(
                    list_array_to_matrix(batch["vector"]), cells.centres
                ),
                axis=1,
                kind="stable",
            )
            nodes_before = np.cumsum(cells.sizes[order], axis=1) - cells.sizes[order]
            return order, (np.arange(order.shape[1]) < num_probes) | (nodes_before <= k)

        schema = "query_id LONG, query_row LONG, id ARRAY<LONG>, row ARRAY<LONG>, cost DOUBLE, turn LONG"
        node_matches = search_shards(
            index,
            plan_probes(query_df, cells, select_nearest_cells),
            block_rows,
            search_shard,
            schema,
        )
        candidates = node_matches.selectExpr(
            "query_id", "query_row", "inline(arrays_zip(id, row))", "cost", "turn"
        )
        return merge_top_k(candidates.filter("row != query_row"), k)

    cells = compute_cell_stats(index)
    valid_queries = select_valid_vectors(queries, key, vector, "DOUBLE")
    num_probes = len(cells.numbers)
    if num_probes > 1 and valid_queries.count() > trial_queries:
        probe_ranks = (
            search(
                materialize(valid_queries.orderBy("row").limit(trial_queries)),
                num_probes,
            )
            .select("turn")
            .toArrow()["turn"]
        )
        num_probes = (
            int(np.quantile(probe_ranks.to_numpy(), cell_recall, method="higher")) + 1
            if len(probe_ranks)
            else num_probes
        )
    logger.info("each query visits %d of %d cells", num_probes, len(cells.numbers))
    return search(valid_queries, num_probes).selectExpr(
        "query_id", "rank", "id", "cost AS distance"
    )


def _get_neighbour_slots(
    offsets: np.ndarray, levels: np.ndarray, degree: int, level: int
) -> np.ndarray:
    """Return the indices of one layer's links in the flattened ``neighbours`` array."""
    local_slots = np.arange((level + 1) * degree if level else 0, (level + 2) * degree)
    return offsets[: np.count_nonzero(levels >= level), None] + local_slots


def _read_layers(shard: pa.Table) -> list[np.ndarray]:
    levels = shard["level"].to_numpy()
    neighbours = pc.list_flatten(shard["neighbours"]).to_numpy()
    degree = len(neighbours) // (levels + 2).sum()
    offsets = sizes_to_offsets((levels + 2) * degree)
    return [
        neighbours[_get_neighbour_slots(offsets, levels, degree, level)]
        for level in range(levels[0] + 1)
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _greedy_descent(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> _Beam:
    """Run a greedy search from the entry point down through ``layers``."""
    beam = _Beam(
        np.zeros((len(queries), 1), np.int32),
        _squared_norms(queries - vectors[0])[:, None],
    )
    for links in reversed(layers):
        beam = _search_layer(vectors, links, queries, beam, 1)
    return beam


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    initial_beam: _Beam,
    width: int,
) -> _Beam:
    """Run a beam search, expanding each query's nearest unexpanded node until the ``width`` nearest are all expanded."""
    padding = ((0, 0), (0, width - initial_beam.nodes.shape[1]))
    nodes = np.pad(initial_beam.nodes, padding, constant_values=_NO_NODE)
    distances = np.pad(initial_beam.distances, padding, constant_values=np.inf)
    is_unexpanded = nodes != _NO_NODE
    # The extra last column is a sentinel for unused slots.
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, _NO_NODE] = True
    np.put_along_axis(visited, nodes, True, 1)
    while (active := np.flatnonzero(is_unexpanded.any(axis=1))).size:
        nearest = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, nearest] = False
        neighbours = links[nodes[active, nearest]]
        rows, slots = np.nonzero(~visited[active[:, None], neighbours])
        query_indices = active[rows]
        unvisited_nodes = neighbours[rows, slots]
        visited[query_indices, unvisited_nodes] = True
        diffs = vectors.take(unvisited_nodes, axis=0)
        diffs -= queries.take(query_indices, axis=0)
        neighbour_distances = np.full(neighbours.shape, np.inf)
        neighbour_distances[rows, slots] = _squared_norms(diffs)

        improves_beam = neighbour_distances.min(axis=1) < distances[active, -1]
        active = active[improves_beam]
        neighbours = neighbours[improves_beam]
        neighbour_distances = neighbour_distances[improves_beam]
        merged_distances = np.hstack([distances[active], neighbour_distances])
        top_indices = (
            np.argsort(merged_distances, axis=1, kind="stable")[:, :width]
            + merged_distances.shape[1] * np.arange(len(active))[:, None]
        )
        distances[active] = merged_distances.take(top_indices)
        nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
        is_unexpanded[active] = np.hstack(
            [is_unexpanded[active], neighbour_distances < np.inf]
        ).take(top_indices)
    return _Beam(nodes, distances)


def _build_layers(
    vectors: np.ndarray, levels: np.ndarray, degree: int, width: int
) -> list[np.ndarray]:
    """Build the layers by inserting nodes in order, in single-level batches that at most double the graph size."""
    layer_sizes = [np.count_nonzero(levels >= level) for level in range(levels[0] + 1)]
    layers = [
        np.full((size, degree if level else 2 * degree), _NO_NODE, np.int32)
        for level, size in enumerate(layer_sizes)
    ]
    start = 1
    while start < len(vectors):
        level = levels[start]
        new_nodes = np.arange(
            start,
            min(2 * start, start + _QUERY_BATCH_SIZE, layer_sizes[level]),
            dtype=np.int32,
        )
        new_vectors = vectors[new_nodes]
        # Earlier nodes in the batch are not in the graph yet, so compute their distances by brute force.
        sq_norms = _squared_norms(new_vectors)
        earlier_distances = np.where(
            new_nodes[:, None] > new_nodes,
            sq_norms[:, None] + sq_norms - 2 * new_vectors @ new_vectors.T,
            np.inf,
        )
        earlier_nodes = np.where(new_nodes[:, None] > new_nodes, new_nodes, _NO_NODE)
        beam = _greedy_descent(vectors, layers[level + 1 :], new_vectors)
        for links in reversed(layers[: level + 1]):
            beam = _search_layer(vectors, links, new_vectors, beam, width)
            nearest = np.argsort(
                np.hstack([beam.distances, earlier_distances]), axis=1, kind="stable"
            )[:, :width]
            candidates = np.take_along_axis(
                np.hstack([beam.nodes, earlier_nodes]), nearest, 1
            )
            links[new_nodes, :degree] = _select_diverse_neighbours(
                vectors, new_nodes, candidates, degree
            )
            _add_backlinks(vectors, links, new_nodes)
        start += len(new_nodes)
    return layers


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select each node's neighbours nearest first, deferring candidates closer to a selected one than to the node.

    Deferred candidates still fill any remaining slots. Otherwise all near-duplicates of a vector would link only to
    that vector, which has too few slots to link back to them all.
    """
    diffs = vectors[candidates] - vectors[nodes, None]
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    rows = np.arange(len(nodes))
    distances = np.where(
        candidates != _NO_NODE, dot_products.diagonal(axis1=1, axis2=2), np.inf
    )
    preferred_distances = distances.copy()
    selected = np.empty((len(nodes), max_degree), np.int32)
    for slot in range(max_degree):
        best = preferred_distances.argmin(axis=1)
        best = np.where(
            preferred_distances[rows, best] < np.inf, best, distances.argmin(axis=1)
        )
        best_distances = distances[rows, best]
        selected[:, slot] = np.where(
            best_distances < np.inf, candidates[rows, best], _NO_NODE
        )
        preferred_distances[2 * dot_products[rows, best] > best_distances[:, None]] = (
            np.inf
        )
        preferred_distances[rows, best] = distances[rows, best] = np.inf
    return selected


def _add_backlinks(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Add reverse links for ``new_nodes``, pruning to a diverse set of neighbours when a node runs out of slots."""
    rows, slots = np.nonzero(links[new_nodes] != _NO_NODE)
    sources = new_nodes[rows]
    targets = links[new_nodes[rows], slots]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    batch_ids, batch_slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets),
        _BACKLINK_BATCH_SIZE,
    )
    max_degree = links.shape[1]
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        is_run_start = mark_run_starts(targets[in_batch])
        nodes = targets[in_batch][is_run_start]
        candidates = np.pad(
            links[nodes], ((0, 0), (0, _BACKLINK_BATCH_SIZE)), constant_values=_NO_NODE
        )
        candidates[np.cumsum(is_run_start) - 1, max_degree + batch_slots[in_batch]] = (
            sources[in_batch]
        )
        candidates = -np.sort(-candidates, axis=1)
        links[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflow_rows), _QUERY_BATCH_SIZE):
            chunk = overflow_rows[start : start + _QUERY_BATCH_SIZE]
            links[nodes[chunk]] = _select_diverse_neighbours(
                vectors, nodes[chunk], candidates[chunk], max_degree
            )

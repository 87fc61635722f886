"""Shared vector search utilities: cell partitioning, size-bounded shards and query blocks, and top-k merging.

Vectors are partitioned into cells by nearest centroid, so a query only needs to probe the relevant cells.
An oversized cell, such as one skewed by a very frequent vector, is hash-partitioned into several shards.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingforge.llm.arrays import list_array_to_matrix
from filingforge.operators.groups import top_n_per_group
from filingforge.session import materialize, shuffle_partitions

# Capped because every task receives all centroids and bounding boxes. Beyond the cap, each cell gets more shards.
MAX_CELLS = 4096

# Cell id for vectors whose dimension differs from the most common one.
OTHER_DIMS_CELL = -1

_SAMPLE_PER_CELL = 64
_MAX_SAMPLE_ENTRIES = 2**24
_LLOYD_STEPS = 8
_ENTRIES_PER_BATCH = 2**22


class CellStats(NamedTuple):
    """Per-cell ids (``numbers``), sizes, centroids and tight bounding boxes for vectors of the most common dimension."""

    numbers: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    low: np.ndarray
    high: np.ndarray


def select_valid_vectors(
    df: DataFrame, key: str, vector: str, element_type: str
) -> DataFrame:
    """Return the valid rows as ``id``, ``vector``, ``dims`` and ``row``, a deterministic key hashed from the row.

    A row is dropped if its id is null, or if its vector is null, empty or has a null or non-finite component.
    Duplicate ids and duplicate rows are kept as separate rows. Other columns are ignored.
    """
    projected = df.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(double(x)) < double('Infinity'))"
    valid_vectors = projected.where(
        f"id IS NOT NULL AND size(vector) > 0 AND {is_finite}"
    )
    copy_counts = valid_vectors.groupBy("id", "vector").count()
    copies = copy_counts.selectExpr(
        "id",
        f"CAST(vector AS ARRAY<{element_type}>) AS vector",
        "explode(sequence(1, count))",
    )
    return materialize(
        copies.selectExpr(
            "id", "vector", "size(vector) AS dims", "xxhash64(id, vector, col) AS row"
        )
    )


def partition_vectors(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Assign ``select_valid_vectors`` rows to a ``cell`` and a shard (``part``) of up to about ``shard_rows`` rows.

    Centroids come from k-means on a bounded sample. They only affect how much a search can prune.
    """
    dims, count = vectors.groupBy("dims").count().orderBy(
        desc("count"), "dims"
    ).first() or (0, 0)
    has_common_dims = col("dims") == dims
    cell = lit(0).cast("long")
    if count > shard_rows:
        # Cell sizes vary, so target cells smaller than a shard to let most fit in a single one.
        num_cells = min(3 * count // (2 * shard_rows) + 1, MAX_CELLS)
        sample_size = max(
            min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE_ENTRIES // dims), 1
        )
        sample = vectors.where(
            has_common_dims & (pmod("row", lit(count)) <= 2 * sample_size + 30)
        )
        centroids = _k_means(
            list_array_to_matrix(
                sample.orderBy("row").limit(sample_size).toArrow()["vector"]
            ).astype(float),
            num_cells,
        )

        @arrow_udf("long")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(_nearest_centroids(list_array_to_matrix(points), centroids))

        cell = assign_cell("vector")
    other_dims_vectors = vectors.where(~has_common_dims).withColumn(
        "cell", lit(OTHER_DIMS_CELL)
    )
    cell_vectors = materialize(
        vectors.where(has_common_dims)
        .withColumn("cell", cell)
        .union(other_dims_vectors)
    )
    shard_counts = cell_vectors.groupBy("cell").agg(
        ceil(F.count("*") / shard_rows).alias("shards")
    )
    shard_id = pmod(xxhash64("row"), "shards")
    return (
        cell_vectors.join(broadcast(shard_counts), "cell")
        .withColumn("part", shard_id)
        .drop("shards")
    )


def compute_cell_stats(cell_vectors: DataFrame) -> CellStats:
    """Compute statistics over all vectors in each ``cell``, excluding ``OTHER_DIMS_CELL``."""
    entries = cell_vectors.where(col("cell") != OTHER_DIMS_CELL).selectExpr(
        "cell", "posexplode(vector) AS (dim, entry)"
    )
    aggs = F.count("*"), avg("entry"), F.min("entry"), F.max("entry")
    stats = (
        entries.groupBy("cell", "dim")
        .agg(*aggs)
        .toArrow()
        .sort_by([(x, "ascending") for x in ("cell", "dim")])
    )
    dims = stats["dim"][-1].as_py() + 1 if len(stats) else 1
    cell_ids, _, sizes, *centroids_and_bounds = (
        column.to_numpy().reshape(-1, dims) for column in stats.columns
    )
    return CellStats(cell_ids[:, 0], sizes[:, 0], *centroids_and_bounds)


def centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, minus the point's squared norm."""
    with np.errstate(all="ignore"):
        return (centroids**2).sum(axis=1) - 2 * (points @ centroids.T)


def plan_probes(
    queries: DataFrame,
    cells: CellStats,
    select_probes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    include_other_dims: bool = True,
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the cell's 0-based rank in the probe order as ``turn``.

    Args:
        select_probes: given a batch of queries, returns each query's probe order as indices into ``cells``, and a
            mask of which positions in that order to probe.
    """
    chunk_size = max(1, _ENTRIES_PER_BATCH // max(cells.centres.size, 1))
    dims = cells.centres.shape[1]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            probe_order, probe_mask = select_probes(chunk)
            row_indices, ranks = np.nonzero(probe_mask)
            columns = [
                *chunk.take(row_indices).columns,
                cells.numbers[probe_order[row_indices, ranks]],
                ranks,
            ]
            yield pa.record_batch(columns, [*chunk.schema.names, "cell", "turn"])

    has_common_dims = col("dims") == (dims if len(cells.numbers) else 0)
    probes = queries.where(has_common_dims).mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cell LONG, turn LONG"
    )
    other_dims_probes = queries.where(~has_common_dims).select(
        "*", lit(OTHER_DIMS_CELL), lit(0)
    )
    return materialize(
        probes.union(other_dims_probes) if include_other_dims else probes
    )


def search_shards(
    cell_vectors: DataFrame,
    probes: DataFrame,
    block_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search`` on each (shard, query block) pair that shares a probed cell and vector dimension.

    A task holds only one shard and one block at a time, however many there are. Unprobed cells are not shuffled.
    """
    num_partitions = shuffle_partitions(cell_vectors.sparkSession)
    tile_keys = ["cell", "part", "block", "dims"]
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    block_counts = probes.groupBy("cell").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    tile_layout = broadcast(
        materialize(
            block_counts.join(
                cell_vectors.groupBy("cell").agg(F.max("part").alias("last_part")),
                "cell",
            )
        )
    )
    shard_side = cell_vectors.join(tile_layout, "cell").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    query_side = probes.join(tile_layout, "cell").selectExpr(
        "*", "pmod(row, blocks) AS block", "explode(sequence(0, last_part)) AS part"
    )
    sides = (
        side.drop("blocks", "last_part").repartition(num_partitions, *tile_keys)
        for side in (shard_side, query_side)
    )
    left, right = (side.groupBy(*tile_keys) for side in sides)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search(shard, block) if len(shard) and len(block) else empty_result

    return left.cogroup(right).applyInArrow(search_tile, schema)


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` lowest-``cost`` rows per ``query_row`` with a 1-based ``rank``. Ties go to the smaller ``id``."""
    return top_n_per_group(
        candidates, ["query_row"], ["cost", "id"], k
    ).withColumnRenamed("rank_no", "rank")


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, len(points) * len(centroids) // _ENTRIES_PER_BATCH + 1
    )
    return np.concatenate(
        [centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, initialised from the first ``k`` points. Empty clusters are dropped."""
    centroids = np.unique(sample[:k], axis=0)
    for _ in range(_LLOYD_STEPS):
        _, cluster_ids, sizes = np.unique(
            _nearest_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(centroids, cluster_ids, sample / sizes[cluster_ids, None])
    return centroids

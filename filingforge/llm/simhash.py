"""Find near-duplicate documents using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) is a set of bit masks such that, for any ``radius`` bits in which two fingerprints
differ, at least one mask excludes them all. Grouping by the masked bits therefore puts every such pair in a bucket.

Fingerprints are deduplicated first. Buckets that are still oversized are split with a new covering family over their
unmasked bits, which introduces no false negatives and terminates after a few levels. Each final bucket emits a
spanning forest of its edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    xxhash64,
)

from filingforge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_packed_ranges,
)
from filingforge.llm.frames import as_column, row_key, row_as_struct
from filingforge.operators.graphs import connected_components, to_undirected_edges
from filingforge.operators.lookup import lookup_join
from filingforge.session import materialize, eager_shuffle_cleanup, shuffle_partitions

BITS = 64
HASH_SEED = 42

# A covering family has 2**(radius + 1) - 1 masks.
MAX_RADIUS = 6

_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**22


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text as a long. A bit is set if over half the XXH64 shingle hashes set it.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` space-joined words, weighted
    by frequency. Shorter texts form a single shingle; null or blank texts return 0.
    """

    def compute_fingerprint(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    @arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(content.as_py()) for content in contents], pa.int64()
        )

    return simhash_udf(as_column(text).cast("binary"))


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks (signed longs) that all include ``fixed_bits``, with at least one excluding any ``radius`` others.

    Each free bit is labelled with a non-zero vector of ``radius + 1`` bits. Each such vector defines a mask of the
    bits whose label has an odd dot product with it, and some vector is orthogonal to any ``radius`` labels. Unit
    vectors are assigned first, so every mask gains a bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = [
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return [((fixed_bits | mask) + 2**63) % 2**64 - 2**63 for mask in masks]


def fingerprint_links(
    fingerprints: DataFrame, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges ``a`` < ``b`` with the same connected components as all pairs within Hamming distance ``radius``.

    Args:
        fingerprints: a single column of longs, which may contain duplicates.
        bucket_limit: maximum bucket size for pairwise comparison. Does not affect the connected components.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and bucket_limit 2**radius at least"
        )

    @arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        families = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)

    def iter_forest_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for start, stop in iter_packed_ranges(sizes**2, _PAIRS_PER_BATCH):
                members = batch["members"][start:stop].flatten().to_numpy()
                yield pa.record_batch(
                    list(_spanning_forest(members, sizes[start:stop], radius)),
                    ["a", "b"],
                )

    bucket_keys, searchable_dfs = ["mask", "bits"], []
    family = array(*[lit(mask).cast("long") for mask in covering_masks(radius)])
    pending = fingerprints.toDF("fingerprint").distinct().withColumn("family", family)
    while True:
        # Repartition explicitly, or Spark would size tasks before each fingerprint explodes into one row per mask.
        # Partition by a hash because Spark would optimize away a second shuffle on the fingerprint itself.
        repartitioned = pending.repartition(
            shuffle_partitions(pending.sparkSession), xxhash64("fingerprint")
        )
        entries = repartitioned.select("fingerprint", explode("family").alias("mask"))
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        oversized = (
            entries.groupBy(*bucket_keys).count().filter(col("count") > bucket_limit)
        )
        oversized = materialize(
            oversized.select(*bucket_keys, refine_masks_udf("mask").alias("family"))
        )
        if oversized.isEmpty():
            searchable_dfs.append(entries)
            break
        searchable_dfs.append(
            lookup_join(
                entries, oversized, bucket_keys, "left_anti", spread="fingerprint"
            )
        )
        pending = materialize(
            lookup_join(
                entries, oversized, bucket_keys, "inner", spread="fingerprint"
            ).drop(*bucket_keys)
        )
    buckets = (
        reduce(DataFrame.union, searchable_dfs)
        .groupBy(*bucket_keys)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return to_undirected_edges(
        buckets.select("members")
        .filter("size(members) > 1")
        .mapInArrow(iter_forest_edges, "a LONG, b LONG")
    )


def near_duplicate_groups(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component`` (the connected component's minimum key) for each input row.

    Fingerprints match within Hamming distance ``radius``. Null or blank texts share fingerprint 0 and are matched like
    any others. ``component`` is null only if all keys in the group are null. Duplicate rows each get the same result,
    other columns are ignored, and empty input produces no groups.
    """
    return _assign_duplicate_groups(
        docs, key_col, text_col, shingle_words, radius, bucket_limit
    ).select("key", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Keep exactly one row with the minimum key from each of the ``near_duplicate_groups``, preserving all columns."""
    dedup_keys = ["key_hash", "text_hash"]
    groups = _assign_duplicate_groups(
        docs, key_col, text_col, shingle_words, radius, bucket_limit
    )
    canonical = (
        groups.filter("key <=> component")
        .groupBy("label", "key_hash")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    deduplicated = docs.select(
        row_as_struct(docs), *row_key(key_col, text_col)
    ).dropDuplicates(dedup_keys)
    return deduplicated.join(canonical, dedup_keys, "left_semi").select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    key_col: str,
    text_col: str,
    shingle_words: int,
    radius: int,
    bucket_limit: int,
) -> DataFrame:
    """Compute each row's fingerprint, group ``label`` and minimum group key, scanning the texts only once."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    columns = [
        col(key_col).alias("key"),
        *row_key(key_col, text_col),
        simhash(text_col, shingle_words).alias("fingerprint"),
    ]
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprints = materialize(docs.select(*columns))
        edges = materialize(
            fingerprint_links(fingerprints.select("fingerprint"), radius, bucket_limit)
        )
        labels = materialize(
            connected_components(edges).selectExpr(
                "node AS fingerprint", "component AS label"
            )
        )
        labelled = lookup_join(fingerprints, labels, "fingerprint", spread="key_hash")
        labelled = materialize(
            labelled.withColumn("label", coalesce("label", "fingerprint"))
        )
    min_keys = labelled.groupBy("label").agg(F.min("key").alias("component"))
    return lookup_join(labelled, min_keys, "label", spread="key_hash")


def _spanning_forest(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint in the flattened buckets to the minimum fingerprint of its connected component."""
    values, nodes = np.unique(members, return_inverse=True)
    offsets = sizes_to_offsets(sizes)
    unsigned = members.view(np.uint64)
    remaining_in_bucket = (
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(members)) - 1
    )
    indices, pairs = np.arange(len(members)), []
    for gap in range(1, sizes.max()):
        indices = indices[remaining_in_bucket[indices] >= gap]
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + gap]) <= radius
        ]
        pairs.append(np.stack([nodes[matches], nodes[matches + gap]]))
    edges = np.hstack(pairs)
    roots = np.arange(len(values))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(values))
    return values[roots[has_parent]], values[has_parent]

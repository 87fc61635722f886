"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. The first scan computes a banded SuperMinHash signature per document. Identical shingle sets are deduplicated.
2. Sets that match in a band share an LSH bucket, whose most central set is its leader. Buckets with the same leader
   form one candidate group, so a set is verified roughly once rather than once per band.
3. A second scan computes the candidates' full shingle sets. Each task verifies a candidate group using union-find and
   emits a spanning forest of its edges, never all pairs.
4. Oversized groups are verified in slices that each include the leader. If several components remain, an exact filter
   finds the members that could still match across slices, and these are verified in batches against their potential
   matches. No candidate is dropped. This is quadratic only when very many sets are all just below the threshold.
5. The forests are merged into connected components.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from filingforge.llm.arrays import sizes_to_offsets
from filingforge.llm.frames import row_key
from filingforge.llm.superminhash import choose_banding, shingle_set, sketch
from filingforge.operators.graphs import connected_components, to_undirected_edges
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import salted_join, key_sizes, lookup_join
from filingforge.session import materialize, eager_shuffle_cleanup

# Target shingle count per slice, so candidate groups of very long documents are split into more slices.
SLICE_SHINGLES = 2**21

# Maximum size of the Bloom filter that drops most non-matching rows before a join: 16 MB regardless of corpus size.
BLOOM_FILTER_BITS = 2**27

_DOC_KEY_COLUMNS = ["key_hash", "text_hash"]


def jaccard_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_miss: float = 1e-6,
    slice_sets: int = 128,
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component`` (its connected component's minimum key) for each input row.

    Two documents match if the Jaccard similarity of their full sets (see ``shingle_set``) is at least ``similarity``,
    using integer arithmetic. A text that is null or has no words has no shingles and matches nothing. ``component`` is
    null only if all keys in the component are null. Duplicate rows get the same result, other columns are ignored, and
    empty input gives empty output.

    Args:
        max_miss: acceptable probability that a pair exactly at the threshold shares no band (a false negative).
            More similar pairs are less likely to be missed.
        slice_sets: approximate maximum number of sets compared in one task. Does not affect recall.
    """
    if shingle_words < 1 or slice_sets < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words and slice_sets must be positive, and similarity above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    banding = choose_banding(similarity, max_miss)
    texts = docs.select(
        col(key).alias("key"), *row_key(key, text), col(text).alias("text")
    )

    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = texts.select(
            "key",
            *_DOC_KEY_COLUMNS,
            sketch("text", shingle_words, banding).alias("sketch"),
        )
        rows = materialize(
            sketches.select(
                "key",
                *_DOC_KEY_COLUMNS,
                "sketch.*",
                monotonically_increasing_id().alias("id"),
            )
        )
        unique_sets = materialize(
            max_row_per_group(
                rows.filter("size > 0"),
                ["digest"],
                ["id", *_DOC_KEY_COLUMNS, "size", "bands"],
            )
        )
        candidate_groups = materialize(_build_candidate_groups(unique_sets))

        candidate_keys = materialize(
            unique_sets.join(candidate_groups, "id", "left_semi").select(
                "id", *_DOC_KEY_COLUMNS
            )
        )
        candidates = (
            _bloom_prefilter(texts, candidate_keys, "text_hash")
            .join(candidate_keys, _DOC_KEY_COLUMNS)
            .dropDuplicates(["id"])
        )
        shingles = materialize(
            candidates.select(
                "id", shingle_set("text", shingle_words).alias("shingles")
            )
        )
        verify = partial(_verified_links, threshold=threshold, slice_sets=slice_sets)

        labels = _component_labels(verify(candidate_groups, shingles=shingles))
        unresolved = materialize(
            _find_unresolved_members(candidate_groups, labels, slice_sets)
        )
        if not unresolved.isEmpty():
            unresolved_shingles = materialize(
                _bloom_prefilter(shingles, unresolved, "xxhash64(id)")
            )
            prefixes = materialize(
                _prefix_filter(unresolved, unresolved_shingles, threshold)
            )
            if not prefixes.isEmpty():
                new_edges = verify(
                    materialize(_regroup_candidates(prefixes, slice_sets)),
                    shingles=unresolved_shingles,
                )
                labels = merge_groups(labels, new_edges)

        set_labels = unique_sets.join(labels, "id", "left").selectExpr(
            "digest", "coalesce(label, id) AS label"
        )
        labelled = lookup_join(rows, set_labels, "digest", spread="id")
        labelled = materialize(
            labelled.selectExpr(
                "key", "id", "size AS n_shingles", "coalesce(label, id) AS label"
            )
        )
    min_keys = labelled.groupBy("label").agg(F.min("key").alias("component"))
    return lookup_join(labelled, min_keys, "label", spread="id").select(
        "key", "n_shingles", "component"
    )


def _bloom_prefilter(rows: DataFrame, build_side: DataFrame, hashed: str) -> DataFrame:
    """Keep the ``rows`` whose ``hashed`` value is in ``build_side``, plus false positives, without shuffling ``rows``.

    The false positive rate grows with ``build_side``. At worst, the downstream join shuffles every row once.
    """
    word = expr(f"pmod({hashed}, {BLOOM_FILTER_BITS}) DIV 64")
    bit = expr(f"shiftleft(1L, int(pmod({hashed}, 64)))")
    bitmap = build_side.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    return rows.join(
        broadcast(bitmap),
        (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


def _build_candidate_groups(unique_sets: DataFrame) -> DataFrame:
    """Return ``leader``, ``id``, ``size`` and ``meets_all``, such that any two sets in one bucket share a leader.

    A bucket's leader is the member with the largest total bucket size. Among edited copies of a document, this is the
    original or its closest copy, which is the set that most of the others match.
    """
    entries = unique_sets.select("id", "size", explode("bands").alias("bucket"))
    collisions = materialize(key_sizes(entries, ["bucket"]).filter("row_count > 1"))
    members = lookup_join(
        _bloom_prefilter(entries, collisions, "bucket"),
        collisions,
        "bucket",
        "inner",
        spread="id",
        sizes=collisions,
    )
    members = materialize(
        members.withColumn("company", F.sum("row_count").over(Window.partitionBy("id")))
    )
    leaders = max_row_per_group(
        members, ["bucket"], ["company", col("id").alias("leader")]
    ).drop("company")
    with_leader = lookup_join(
        members, leaders, "bucket", "inner", spread="id", sizes=collisions
    )
    return with_leader.selectExpr(
        "leader", "id", "size", "id = leader AS meets_all"
    ).distinct()


def _find_oversized_groups(circles: DataFrame, slice_sets: int) -> DataFrame:
    """Return ``leader``, ``row_count`` and the number of ``slices`` for candidate groups too large for one task."""
    slices = ceil(greatest(count("*") / slice_sets, F.sum("size") / SLICE_SHINGLES))
    return (
        circles.groupBy("leader")
        .agg(count("*").alias("row_count"), slices.alias("slices"))
        .filter("slices > 1")
    )


def _assign_slices(circles: DataFrame, slice_sets: int) -> DataFrame:
    """Hash each member to one ``slice`` of its candidate group, or replicate it to all slices if ``meets_all``."""
    oversized = materialize(_find_oversized_groups(circles, slice_sets))
    with_slice_counts = lookup_join(
        circles, oversized, "leader", spread="id", sizes=oversized
    ).fillna(1, "slices")
    slice_ids_expr = (
        "if(meets_all, sequence(0, slices - 1), array(pmod(xxhash64(id), slices)))"
    )
    return with_slice_counts.selectExpr(
        "leader", "id", "size", f"explode({slice_ids_expr}) AS slice"
    )


def _verified_links(
    circles: DataFrame, shingles: DataFrame, threshold: Fraction, slice_sets: int
) -> DataFrame:
    """Return edges that span each cluster of similar sets within each slice of each candidate group."""
    with_shingles = lookup_join(
        _assign_slices(circles, slice_sets),
        shingles,
        "id",
        "inner",
        spread=["leader", "slice"],
    )

    def cluster_slice(members: pa.Table) -> pa.Table:
        ids = members["id"].to_numpy()
        sizes = pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
        roots = cluster_similar_sets(
            pc.list_flatten(members["shingles"]).to_numpy(), sizes, threshold
        )
        return pa.table({"a": ids, "b": ids[roots]})

    return materialize(
        to_undirected_edges(
            with_shingles.groupBy("leader", "slice").applyInArrow(
                cluster_slice, "a LONG, b LONG"
            )
        )
    )


def cluster_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Cluster concatenated non-empty sets by similarity and return the lowest set index in each set's component.

    Uses union-find with full path compression. Comparisons stop once all remaining sets share a root.
    """
    distinct, codes = np.unique(elements, return_inverse=True)
    offsets = sizes_to_offsets(sizes)
    roots = np.arange(len(sizes))
    in_current_set = np.zeros(len(distinct), bool)
    for i in range(len(sizes) - 1):
        remaining = slice(i + 1, len(sizes))
        start = offsets[i]
        stop = offsets[i + 1]
        if (roots[remaining] == roots[i]).all():
            break
        in_current_set[codes[start:stop]] = True
        overlap = np.add.reduceat(
            in_current_set[codes[stop:]], offsets[remaining] - stop, dtype=np.int64
        )
        in_current_set[codes[start:stop]] = False
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[i] + sizes[remaining] - overlap) * threshold.numerator
        )
        roots_to_merge = np.append(roots[remaining][is_similar], roots[i])
        root_mapping = np.arange(len(sizes))
        root_mapping[roots_to_merge] = roots_to_merge.min()
        roots = root_mapping[roots]
    return roots


def _component_labels(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges).selectExpr("node AS id", "component AS label")
    )


def merge_groups(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its component ``label`` after adding ``edges``. Unlabelled ids start as singletons.

    Only edges between different components are contracted, so existing components are not recomputed.
    """
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = lookup_join(
            edges,
            labels.toDF(endpoint, f"label_{endpoint}"),
            endpoint,
            spread=other_endpoint,
        )
    cross_edges = materialize(
        to_undirected_edges(
            edges.select(coalesce("label_a", "a"), coalesce("label_b", "b"))
        )
    )
    if cross_edges.isEmpty():
        return labels
    merged_labels = _component_labels(cross_edges)
    members = lookup_join(
        labels, merged_labels.toDF("label", "new_label"), "label", spread="id"
    )
    new_members = merged_labels.join(labels, "id", "left_anti")
    return materialize(
        members.selectExpr("id", "coalesce(new_label, label) AS label").union(
            new_members
        )
    )


def _find_unresolved_members(
    circles: DataFrame, labels: DataFrame, slice_sets: int
) -> DataFrame:
    """Return the members, with their ``label``, of sliced candidate groups that still span multiple components."""
    members = lookup_join(
        circles,
        _find_oversized_groups(circles, slice_sets),
        "leader",
        "left_semi",
        spread="id",
    )
    labelled = materialize(
        members.join(labels, "id", "left").withColumn("label", coalesce("label", "id"))
    )
    unresolved = (
        labelled.groupBy("leader")
        .agg((F.min("label") < F.max("label")).alias("is_divided"))
        .filter("is_divided")
    )
    return lookup_join(labelled, unresolved, "leader", "left_semi", spread="id")


def _prefix_filter(
    members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the shingle join keys (``meeting``) on which a member may match another component in its candidate group.

    Implements the prefix and positional filters of Xiao et al. (2008), which have no false negatives. With a group's
    shingles ordered by ascending frequency, the overlap of two sets cannot exceed either set's suffix starting at
    their first shared shingle. This bounds the size of a set that can match on that shingle (``reach``). Sets that
    share only a passage produce no candidates, because their prefixes contain only their unique shingles.

    The leader's shingles make up most of every member, so they are treated as the most frequent without being counted.
    """
    key = ["leader", "shingle"]
    numerator = threshold.numerator
    denominator = threshold.denominator
    leader_shingles = materialize(
        shingles.toDF("leader", "usual").join(members, "leader", "left_semi")
    )
    group_sizes = key_sizes(members, ["leader"])
    with_leader = lookup_join(
        members.join(shingles, "id"),
        leader_shingles,
        "leader",
        spread="id",
        sizes=group_sizes,
    )
    min_overlap = f"int((size * {numerator} + {denominator - 1}) DIV {denominator})"
    split_sets = materialize(
        with_leader.selectExpr(
            *members.columns,
            "array_except(shingles, usual) AS unusual",
            f"slice(array_intersect(shingles, usual), {min_overlap}, int(size)) AS first_usual",
        )
    )
    frequent = split_sets.selectExpr("*", "posexplode(first_usual) AS (place, shingle)")
    rare = split_sets.selectExpr(
        *members.columns,
        "size - size(unusual) AS usual_count",
        "explode(unusual) AS shingle",
    )
    shared_counts = materialize(key_sizes(rare, key).filter("row_count > 1"))
    shared_rare = lookup_join(
        rare, shared_counts, key, "inner", spread="id", sizes=shared_counts
    )
    frequency_rank = row_number().over(
        Window.partitionBy("leader", "id").orderBy(desc("row_count"), "shingle")
    )
    entry_columns = [*key, "id", "label", "size"]
    prefixes = materialize(
        shared_rare.select(
            *entry_columns, (col("usual_count") + frequency_rank).alias("rest")
        )
        .union(frequent.selectExpr(*entry_columns, f"{min_overlap} + place"))
        .filter(f"rest >= {min_overlap}")
        .selectExpr(
            *entry_columns,
            f"(rest * {numerator + denominator}) DIV {numerator} - size AS reach",
        )
    )

    # The component with the most members for a shingle never probes on it, so those members are not paired together.
    component_stats = prefixes.groupBy(*key, "label").agg(
        count("*").alias("holders"), F.min("size"), F.max("reach")
    )
    shingle_stats = component_stats.groupBy(*key).agg(
        F.max(struct("holders", "label"))["label"].alias("largest_group"),
        F.min("min(size)").alias("least_size"),
        F.max("max(reach)").alias("longest_reach"),
        count("*").alias("groups"),
    )
    candidates = lookup_join(
        prefixes,
        materialize(shingle_stats.filter("groups > 1")),
        key,
        "inner",
        spread="id",
    )
    candidates = candidates.filter("reach >= least_size AND size <= longest_reach")
    join_key = "xxhash64(leader, shingle) AS meeting"
    return candidates.selectExpr(
        "leader",
        join_key,
        "id",
        "label",
        "size",
        "reach",
        "label != largest_group AS asks",
    )


def _regroup_candidates(prefixes: DataFrame, slice_sets: int) -> DataFrame:
    """Build new candidate groups, each with a batch of probe members (``meets_all``) and their potential matches.

    A potential match's shingle set is shuffled once per batch rather than once per pair.
    """
    probe_prefixes = prefixes.filter("asks")
    batch_id_expr = "xxhash64(leader, slice) AS team"
    probe_members = probe_prefixes.selectExpr(
        "leader", "id", "size", "false AS meets_all"
    ).distinct()
    batches = materialize(
        _assign_slices(probe_members, slice_sets).selectExpr(
            "leader", "id", "size", batch_id_expr
        )
    )
    probes = (
        probe_prefixes.join(batches, ["leader", "id", "size"])
        .groupBy("meeting", "team")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("longest_reach"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_group"),
        )
    )
    joined = salted_join(materialize(probes), prefixes, "meeting", "team", "id")
    candidates = joined.filter(
        "NOT label <=> only_group AND reach >= least_size AND size <= longest_reach"
    )
    members = batches.selectExpr("team AS leader", "id", "size", "true AS asks")
    all_members = members.union(candidates.selectExpr("team", "id", "size", "false"))
    return all_members.groupBy("leader", "id", "size").agg(
        F.max("asks").alias("meets_all")
    )

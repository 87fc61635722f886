import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from filingforge.llm import minhash
from filingforge.llm.arrays import mix, sizes_to_offsets
from filingforge.llm.minhash import jaccard_groups, merge_groups, cluster_similar_sets
from filingforge.llm.queries import similar_documents
from filingforge.llm.superminhash import (
    FRACTION_BITS,
    RANK_STEP,
    choose_banding,
    compute_signatures,
)
from tests.llm.support import (
    make_document,
    frame,
    find_connected_components,
    numbered,
    prose,
    table,
    tokenize_words,
    write,
)
from tests.support.compare import assert_same_rows, read_records


def reference_shingles(text, width):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(docs, width=3, percent=85):
    sets = [reference_shingles(doc["text"], width) for doc in docs]
    by_size = sorted(
        (index for index, shingles in enumerate(sets) if shingles),
        key=lambda index: len(sets[index]),
    )
    candidate_pairs = (
        (a, b)
        for a, b in combinations(by_size, 2)
        if 100 * len(sets[a]) >= percent * len(sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    clusters = find_connected_components(range(len(docs)), edges)
    doc_ids = {
        cluster: {docs[index]["doc_id"] for index in cluster} - {None}
        for cluster in set(clusters.values())
    }
    return [
        (doc["doc_id"], len(sets[n]), min(doc_ids[clusters[n]], default=None))
        for n, doc in enumerate(docs)
    ]


def reference_signature(elements, slots):
    """Compute a SuperMinHash signature without early termination, evaluating every slot for every element."""
    signature = [2**64 - 1] * slots
    for element in elements.tolist():
        order = list(range(slots))
        hashes = mix(
            np.array(
                [(element + (rank + 1) * RANK_STEP) % 2**64 for rank in range(slots)],
                np.uint64,
            )
        )
        for rank, value in enumerate(hashes.tolist()):
            swap_index = rank + (
                (value >> FRACTION_BITS) * (slots - rank) >> 64 - FRACTION_BITS
            )
            order[rank], order[swap_index] = order[swap_index], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]],
                rank * 2**FRACTION_BITS + value % 2**FRACTION_BITS,
            )
    return signature


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [
            f"x{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("slots", [1, 16, 256])
def test_early_termination_does_not_change_signatures(slots):
    sizes = [0, 1, 2, 300, 0, 7, 40]
    elements = np.random.default_rng(1).integers(0, 2**64, sum(sizes), np.uint64)
    offsets = sizes_to_offsets(sizes)
    expected = [
        reference_signature(set_elements, slots)
        for set_elements in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, slots).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    unions = np.random.default_rng(2).integers(0, 2**64, (2000, 40), np.uint64)
    offsets = np.arange(2001) * 30
    left, right = (
        compute_signatures(sets.ravel(), offsets, 128)
        for sets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.65 * 0.5 * 0.5 / 128
    )


def test_banding_maximizes_band_size_within_false_negative_limit():
    assert choose_banding(0.85, 1e-6) == (36, 7) and choose_banding(1, 1e-6) == (1, 256)
    with pytest.raises(ValueError, match="miss"):
        choose_banding(0.01, 1e-6)


def test_later_set_merges_two_existing_clusters():
    sets = [[1, 2], [3, 4], [9], [3, 4, 5], [1, 2, 3, 4]]
    roots = cluster_similar_sets(
        np.concatenate(sets), np.array(list(map(len, sets))), Fraction(1, 2)
    )
    assert roots.tolist() == [0, 0, 2, 0, 0]


def test_new_edges_merge_clusters_and_add_unlabeled_nodes(spark):
    labels_df = spark.createDataFrame(
        [(2, 2), (3, 2), (4, 4), (5, 4), (6, 6), (7, 6)], "id LONG, label LONG"
    )
    edges_df = spark.createDataFrame([(3, 5), (1, 5), (6, 7), (8, 9)], "a LONG, b LONG")
    assert_same_rows(
        merge_groups(labels_df, edges_df), enumerate([1, 1, 1, 1, 1, 6, 6, 8, 8], 1)
    )


def test_sample_data_clusters_match_all_pairs_reference(spark, sample):
    expected = [
        (*row, row[0] == row[2])
        for row in reference_clusters(read_records(sample, "documents"))
    ]
    assert_same_rows(similar_documents(spark, sample), expected)


def test_edge_cases_match_reference(spark):
    long_text = prose(random.Random(3), 150_000)
    texts = [
        *[
            None,
            None,
            "",
            " \t\r\n",
            "One",
            " one\x0b",
            "one\0",
            "one two",
            "ONE\ftwo",
            "one\xa0two",
            "É a b",
            "é a b",
        ],
        *["a a a a a", "a a a", "a a", long_text, f"{long_text} more"],
        # Jaccard 17/20 is exactly at the threshold and 16/19 is below it. The last three texts cluster transitively.
        *[
            make_numbered_words(0, 22),
            make_numbered_words(0, 19),
            make_numbered_words(100, 121),
            make_numbered_words(100, 118),
        ],
        *[
            make_numbered_words(200, 300),
            make_numbered_words(207, 307),
            make_numbered_words(214, 314),
        ],
    ]
    docs = [
        *numbered(texts),
        make_document(None, "one"),
        make_document(None, "alone"),
        make_document(3, "a a"),
        make_document(3, "a a"),
    ]
    expected = reference_clusters(docs)
    assert {
        (18, 17, 17),
        (20, 16, 20),
        (23, 98, 21),
        (1, 0, 1),
        (None, 1, None),
    } <= set(expected)
    assert_same_rows(
        jaccard_groups(frame(spark, docs), shingle_words=3, similarity=0.85), expected
    )


def test_finds_edges_across_slices_of_oversized_candidate_group(spark, as_if_large):
    rng = random.Random(4)
    variants = [
        edited(rng, make_numbered_words(0, 200), rng.randint(3, 7)) for _ in range(70)
    ]
    docs = numbered(
        [
            *variants,
            *(edited(rng, rng.choice(variants), rng.randint(2, 5)) for _ in range(130)),
        ]
    )
    expected = reference_clusters(docs, width=5, percent=80)
    assert 10 < len({row[2] for row in expected}) < 150
    assert_same_rows(jaccard_groups(frame(spark, docs), slice_sets=4), expected)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate sets submitted to each verification pass."""
    counts = []
    original_verify = minhash._verified_links

    def count_and_verify(candidates_df, **kwargs):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, **kwargs)

    monkeypatch.setattr(minhash, "_verified_links", count_and_verify)
    return counts


def test_verification_cost_is_linear_for_large_groups(spark, verified):
    near_duplicates = [
        f"{make_numbered_words(0, 60)} copy{number}" for number in range(1000)
    ]
    shared_prefix_texts = [
        f"{make_numbered_words(100, 160)} {make_numbered_words(1000 + 6 * number, 1006 + 6 * number)}"
        for number in range(1000)
    ]
    docs_df = frame(
        spark,
        numbered(
            [*near_duplicates, *shared_prefix_texts, *["the same words again"] * 1000]
        ),
    )
    clusters_df = jaccard_groups(docs_df, shingle_words=3, similarity=0.85)
    expected = [
        (key, key if 1000 <= key < 2000 else key // 1000 * 1000) for key in range(3000)
    ]
    assert_same_rows(clusters_df.select("key", "component"), expected)
    assert sum(verified) < 4 * 2000


def test_sets_just_below_threshold_are_verified_in_batches_not_pairs(spark, verified):
    rng = random.Random(5)
    edit_positions = [rng.sample(range(2, 98, 3), 2) for _ in range(400)]
    docs = numbered(
        " ".join(f"x{n}" if i in positions else f"w{i}" for i in range(100))
        for n, positions in enumerate(edit_positions)
    )
    assert_same_rows(
        jaccard_groups(frame(spark, docs), shingle_words=3, similarity=0.85),
        reference_clusters(docs),
    )
    assert len(verified) == 2 and verified[1] < 400**2 / 10


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert similar_documents(spark, write(tmp_path, documents=table([]))).count() == 0

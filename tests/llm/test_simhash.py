import random
from itertools import combinations

import pytest

from filingforge.llm.queries import near_duplicates
from filingforge.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_links,
)
from tests.llm.support import (
    find_hamming_pairs,
    make_document,
    frame,
    find_connected_components,
    numbered,
    reference_simhash,
    prose,
    table,
    write,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_radius_at_every_level(radius):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for bits in combinations(free_bits, radius):
            difference = sum(1 << bit for bit in bits)
            assert any(mask & difference == 0 for mask in masks)
        fixed_mask = min(masks, key=lambda mask: (mask % 2**64).bit_count())


def test_oversized_buckets_preserve_connected_components(spark):
    rng, fingerprints = random.Random(10), []
    for num_flips in (2, 4, 6):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 24)
        fingerprints += [
            centre ^ sum(1 << bit for bit in rng.sample(variable_bits, num_flips))
            for _ in range(80)
        ]
    signed = [value - 2**63 for value in fingerprints * 2]
    edges = collect_rows(
        fingerprint_links(
            spark.createDataFrame([(value,) for value in signed], "f LONG"),
            bucket_limit=8,
        )
    )
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_hamming_pairs(signed, 3)
    )


def test_fingerprints_and_components_match_reference(spark, tmp_path, as_if_large):
    rng = random.Random(11)
    words, texts = prose(rng, 400).split(), []
    for _ in range(40):
        words[rng.randrange(400)] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É a b",
        "é a b",
        "a b c\x0bd\x1ce",
        "a b " * 40_000,
    ]
    rows = numbered([*texts, *[texts[5]] * 30])
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    components = find_connected_components(
        hashes.values(), find_hamming_pairs(hashes.values(), 3)
    )
    assert any((a ^ b).bit_count() > 3 for a in components for b in components[a])
    expected = [
        (
            n,
            f"{hashes[n]:016x}",
            min(m for m in hashes if hashes[m] in components[hashes[n]]),
        )
        for n in [*hashes, 0]
    ]
    assert_same_rows(
        near_duplicates(spark, write(tmp_path, documents=table([*rows, rows[0]]))),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        make_document(5, "a b c"),
        make_document(3, "A  B C"),
        make_document(3, "A  B C"),
        make_document(None, "a b c"),
    ]
    rows += [
        make_document(None, "other words"),
        make_document(None, "Other words"),
        make_document(3, "an id used twice"),
    ]
    docs_df = frame(spark, [*rows, make_document(8, None), make_document(9, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, "a  b c"),
        (None, "other words"),
        (3, "an id used twice"),
        (8, None),
    ]
    assert_same_rows(deduplicated_df.selectExpr("doc_id", "lower(text)"), expected)


def test_empty_table_has_no_duplicate_groups(spark, tmp_path):
    assert (
        collect_rows(near_duplicates(spark, write(tmp_path, documents=table([])))) == []
    )

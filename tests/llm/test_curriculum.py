import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from filingforge.llm.curriculum import arrange, mix_sources, compute_document_sizes
from filingforge.llm.queries import TIER_SCHEDULES, curriculum_mix
from tests.llm.support import (
    make_document,
    frame,
    numbered,
    prose,
    table,
    tokenize_words,
    write,
)
from tests.support.compare import collect_records


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 3 * sizes[source]
            )
    return targets


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(1)
    counts = {
        "hot": 150,
        "Zed": 30,
        "tiny": 2,
        "small": 17,
        "～": 40,
        "\U0001f600": 25,
        None: 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        make_document(n, prose(rng, rng.randint(1, 40)), source=source)
        for n, source in enumerate(sources)
    ]
    rows += [
        make_document(900, None),
        make_document(901, " \t\x0b\n"),
        make_document(902, "a b\x0cc", source="hot"),
    ]
    rows += [
        make_document(903, "word " * 3000, source="Zed"),
        make_document(None, "no id", source="hot"),
        rows[0],
        rows[0],
    ]
    return rows, write(tmp_path_factory.mktemp("mix"), documents=table(rows))


@pytest.fixture(scope="module")
def mixed(spark, corpus):
    return collect_records(curriculum_mix(spark, corpus[1]))


def test_sizes_and_capped_targets_match_reference(corpus, mixed):
    expected = Counter(
        (row["doc_id"], len(tokenize_words(row["text"]))) for row in corpus[0]
    )
    assert Counter((row["doc_id"], row["size"]) for row in mixed) == expected
    sizes = Counter()
    for row in corpus[0]:
        sizes[row["source"]] += len(tokenize_words(row["text"]))
    targets = reference_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["web"] == 0
    for row in mixed:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )


def test_sources_meet_targets_with_whole_documents_and_balanced_epochs(mixed):
    by_source = defaultdict(list)
    for row in mixed:
        assert row["taken"] == row["size"] * len(row["steps"]) <= 3 * row["size"]
        by_source[row["source"]].append(row)
    for rows in by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        epoch_counts = [len(row["steps"]) for row in rows if row["size"]] or [0]
        assert max(epoch_counts) - min(epoch_counts) <= 1


def compute_shuffle_key(row, epoch):
    """Return a sort key: the epoch, then Spark's xxhash64 of the key hash, text hash, epoch and seed 0."""
    digest = 42
    for value, num_bytes in [
        (row["key_hash"], 8),
        (row["text_hash"], 8),
        (epoch, 8),
        (0, 4),
    ]:
        digest = xxhash.xxh64_intdigest(
            value.to_bytes(num_bytes, "little", signed=True), digest
        )
    return epoch, digest ^ 2**63


def reference_positions(rows, target, schedule):
    """Return (key, position) pairs for one source.

    Documents are sampled in shuffled epochs while they fit the target, then the rest are taken shortest first.
    """
    epochs = range(int(np.ceil(round(target / sum(row["size"] for row in rows), 9))))
    candidates = [
        row
        for _, row in sorted(
            ((compute_shuffle_key(x, n), x) for n in epochs for x in rows),
            key=lambda pair: pair[0],
        )
    ]
    cutoff = np.searchsorted(
        np.cumsum([row["size"] for row in candidates]), target + 1e-6
    )
    candidates[cutoff:] = sorted(candidates[cutoff:], key=lambda row: row["size"])
    sampled, epoch_counts = [], Counter()
    for row, end in zip(candidates, np.cumsum([row["size"] for row in candidates])):
        if end - row["size"] / 2 < target:
            sampled.append(
                (
                    compute_shuffle_key(row, epoch_counts[row["key"]]),
                    row["key"],
                    row["size"],
                )
            )
            epoch_counts[row["key"]] += 1
    _, keys, sizes = map(list, zip(*sorted(sampled)))
    grid = np.linspace(0, 1, 100_001)
    cum_weights = np.cumsum(np.interp(grid, np.linspace(0, 1, len(schedule)), schedule))
    return zip(
        keys,
        np.interp(
            (np.cumsum(sizes) - np.array(sizes) / 2) / sum(sizes),
            cum_weights / cum_weights[-1],
            grid,
        ),
    )


def test_sampled_documents_and_positions_match_reference(spark, corpus, mixed):
    by_source = defaultdict(list)
    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in collect_records(compute_document_sizes(frame(spark, corpus[0]))):
        by_source[row["source"]] += [row] * bool(row["size"])
    targets = reference_targets(
        {source: sum(row["size"] for row in rows) for source, rows in by_source.items()}
    )
    for index, source in enumerate(
        sorted(by_source, key=lambda source: (source is None, source))
    ):
        if targets[source]:
            for key, position in reference_positions(
                by_source[source], targets[source], TIER_SCHEDULES[index % 3]
            ):
                expected[key].append(position)
    for row in mixed:
        actual[row["doc_id"]] += row["positions"]
    assert all(
        sorted(positions) == pytest.approx(expected[key], abs=1e-4)
        for key, positions in actual.items()
    )


def test_steps_are_consecutive_and_ordered_by_position(mixed):
    steps, positions = zip(
        *sorted(pair for row in mixed for pair in zip(row["steps"], row["positions"]))
    )
    assert steps == tuple(range(len(steps)))
    assert (
        list(positions) == sorted(positions) and 0 < positions[0] and positions[-1] < 1
    )


def test_mix_is_independent_of_query_plan(spark, corpus, mixed, as_if_large):
    assert sorted(
        map(repr, collect_records(curriculum_mix(spark, corpus[1])))
    ) == sorted(map(repr, mixed))


def test_training_order_follows_schedules(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "level": [1.0],
        "late": [None, -1.0, 4.0],
    }
    rows = [
        make_document(n, "one two", source=[*schedules, "unlisted"][n % 5])
        for n in range(1000)
    ]
    docs_df = frame(spark, rows)
    weights_df = spark.createDataFrame(
        schedules.items(), "source STRING, weights ARRAY<DOUBLE>"
    )
    ordered_df = arrange(
        docs_df, mix_sources(compute_document_sizes(docs_df), weights_df, budget=1.6)
    )
    assert ordered_df.columns == docs_df.columns
    source_order = [row["source"] for row in collect_records(ordered_df)]
    assert Counter(source_order) == dict.fromkeys(schedules, 400)
    for t in np.linspace(0.1, 0.9, 9):
        expected_fractions = {
            "rising": t**2,
            "falling": 2 * t - t**2,
            "level": t,
            "late": max(0, 2 * t - 1) ** 2,
        }
        counts = Counter(source_order[: round(400 * sum(expected_fractions.values()))])
        assert all(
            abs(counts[source] - 400 * fraction) <= 2
            for source, fraction in expected_fractions.items()
        )


def make_uniform_weights(spark):
    return spark.createDataFrame(
        [("web", [1.0])], "source STRING, weights ARRAY<DOUBLE>"
    )


def test_short_documents_fill_remaining_budget_when_long_document_exceeds_it(spark):
    docs_df = frame(spark, numbered(["word " * 1000] * 10 + ["word"] * 300))
    mix = mix_sources(
        compute_document_sizes(docs_df),
        make_uniform_weights(spark),
        budget=5300 / 10300,
    )
    assert Counter(row["size"] for row in collect_records(mix.order)) == {
        1000: 5,
        1: 300,
    }


def test_heavily_duplicated_row_keeps_all_sampled_copies(spark, as_if_large):
    docs_df = frame(
        spark, numbered(["one two"] * 20) + [make_document(None, "the same")] * 40
    )
    ordered_df = arrange(
        docs_df,
        mix_sources(
            compute_document_sizes(docs_df), make_uniform_weights(spark), budget=2
        ),
    )
    assert Counter(
        row["doc_id"] for row in collect_records(ordered_df)
    ) == dict.fromkeys(range(20), 2) | {None: 80}


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None, source=None), make_document(2, "")]]
)
def test_corpus_without_words_yields_no_samples(spark, tmp_path, rows):
    result = collect_records(
        curriculum_mix(spark, write(tmp_path, documents=table(rows)))
    )
    assert [(row["size"], row["target"], row["taken"]) for row in result] == [
        (0, 0.0, 0)
    ] * len(rows)

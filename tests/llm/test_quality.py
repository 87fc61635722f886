import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from filingforge.llm.quality import (
    FtrlConfig,
    _extract_features,
    _train_ftrl,
    fit_quality_model,
    quality_score,
)
from filingforge.llm.queries import quality_predictions
from tests.llm.support import frame, numbered, prose, table, write
from tests.support.compare import read_records, collect_records, collect_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(8)
    config = FtrlConfig(alpha=0.3, beta=1.0, l1=0.2, l2=0.5, epochs=1, min_updates=0)
    examples = [(rng.choice(16, 5, replace=False), rng.random(5)) for _ in range(60)]
    labels = rng.integers(0, 2, 60)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for (indices, values), label in zip(examples, labels):
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
        )
        for i, x in zip(indices, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    assert _train_ftrl(examples, labels, 4, config) == pytest.approx(
        [compute_weight(i) for i in range(17)]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "b", "", "b b, é\nc", "a b"]
    batched = _extract_features(pa.array(texts), 20, 3)
    for index, text in enumerate(texts):
        single = _extract_features(pa.array([text]), 20, 3)
        row_slice = slice(*batched.offsets[index : index + 2])
        assert np.array_equal(batched.columns[row_slice], single.columns)
        assert np.array_equal(batched.values[row_slice], single.values)


def plain_features(text):
    words = text.split()

    def get_word_shape(index, word):
        for lag in (1, 2):
            if index >= lag and words[index - lag] == word:
                return lag
        return word[0].isupper(), word[-1].isupper(), min(len(word), 8)

    sequences = words, [get_word_shape(index, word) for index, word in enumerate(words)]
    ngram_counts = Counter(
        ngram
        for sequence in sequences
        for ngram in [*zip(sequence), *zip(sequence, sequence[1:])]
    )
    return {
        ngram: math.sqrt(count / (ngram_counts.total() + 1))
        for ngram, count in ngram_counts.items()
    } | {"bias": 1.0}


def test_scores_match_averaged_shard_models_on_unhashed_ngrams(spark):
    rng = random.Random(10)
    config = FtrlConfig(min_updates=0)
    texts = [
        rng.choice([str.lower, str.title, str.upper])(prose(rng, 12)) for _ in range(30)
    ]
    labels_df = frame(
        spark,
        [{"doc_id": n, "quality": int(texts[n].islower())} for n in range(24)],
        LABELS_SCHEMA,
    )
    hash_cols = pmod(xxhash64("doc_id"), 3).alias("shard"), pmod(
        xxhash64("doc_id", lit("sample")), 2**52
    )
    sharded_rows = sorted(
        collect_rows(labels_df.select(*hash_cols, "doc_id", "quality"))
    )
    features = list(map(plain_features, texts))
    vocab = {
        ngram: index
        for index, ngram in enumerate(
            {ngram for vector in features for ngram in vector}
        )
    }
    examples = [
        (np.array([vocab[ngram] for ngram in vector]), np.array(list(vector.values())))
        for vector in features
    ]
    shards = [
        [
            (examples[n], label)
            for shard, _, n, label in sharded_rows
            if shard == shard_id
        ]
        for shard_id in range(3)
    ]
    weights = np.mean(
        [_train_ftrl(*zip(*shard), 12, config) for shard in shards], axis=0
    )

    docs_df = frame(spark, numbered(texts))
    model = fit_quality_model(
        docs_df, labels_df, shard_examples=8, bits=23, ftrl=config
    )
    scores = dict(collect_rows(docs_df.select("doc_id", quality_score("text", model))))
    expected = {
        n: 1 / (1 + math.exp(-weights[indices] @ values))
        for n, (indices, values) in enumerate(examples)
    }
    assert scores == pytest.approx(expected, abs=1e-5)


def test_sharded_model_trains_on_edge_cases_and_scores_full_text(spark, as_if_large):
    rng = random.Random(9)

    def make_low_quality_text(num_words):
        # Deliberately corrupted synthetic text.
        return prose(rng, num_words).upper().replace(" ", "!!! ")

    rows = numbered(
        [prose(rng, 40) if n % 2 else make_low_quality_text(40) for n in range(200)]
        + [None, ""]
    )
    labels = [{"doc_id": n, "quality": n % 2} for n in [*range(202), 0, 999]]
    labels += [
        {"doc_id": None, "quality": 1},
        {"doc_id": 3, "quality": None},
        {"doc_id": 5, "quality": 7},
    ]
    docs_df = frame(spark, [*rows, rows[0], rows[1] | {"doc_id": None}])
    model = fit_quality_model(
        docs_df,
        frame(spark, labels, LABELS_SCHEMA),
        max_examples=120,
        shard_examples=40,
    )
    texts = [
        prose(rng, 30),
        make_low_quality_text(30),
        prose(rng, 2000) + make_low_quality_text(100_000),
        None,
        "",
    ]
    scores = dict(
        collect_rows(
            frame(spark, numbered(texts)).select("doc_id", quality_score("text", model))
        )
    )
    assert (
        scores[0] > 0.9
        and scores[1] < 0.1
        and scores[2] < 0.1
        and 0 < scores[3] == scores[4] < 1
    )


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_scores_default_to_one_half_without_labels(spark, tmp_path, texts):
    data_dir = write(
        tmp_path, documents=table(numbered(texts)), labels=table([], LABELS_SCHEMA)
    )
    assert [row[2:] for row in collect_rows(quality_predictions(spark, data_dir))] == [
        (0.5, 1)
    ] * len(texts)


def test_held_out_predictions_are_accurate_despite_flipped_labels(
    spark, large_sample, tmp_path
):
    labels = read_records(large_sample, "labels")
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    data_dir = write(
        tmp_path,
        documents=table(read_records(large_sample, "documents")),
        labels=table(flipped, LABELS_SCHEMA),
    )
    result = collect_records(quality_predictions(spark, data_dir))
    predicted = {row["doc_id"]: row["predicted"] for row in result if row["held_out"]}
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted[doc_id] == label
                    for doc_id in held_out
                    if held_out[doc_id] == label
                ]
            )
            > 0.9
        )

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from filingforge.llm.pieces import DEFAULT_MODEL
from filingforge.session import materialize
from tests.llm.support import (
    SYLLABLES,
    make_document,
    frame,
    numbered,
    prose,
    table,
    write,
)
from tests.support.compare import assert_same_rows, collect_records, collect_rows

CLEAN_DOC_COUNT = 90
UNIQUE_TEXTS = [prose(random.Random(seed), 60) for seed in (21, 22)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(20)
    languages = list(SYLLABLES) * (CLEAN_DOC_COUNT // 3)
    rows = [
        make_document(n, prose(rng, 60, lang), lang, "hot" if n % 4 else None)
        for n, lang in enumerate(languages)
    ]
    long_text = prose(rng, 3000)
    passage = prose(rng, 60)
    rows += [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, "12 34"),
        make_document(103, "ωμέγα", None),
    ]
    rows += [
        make_document(110, long_text, source="books"),
        make_document(111, long_text + " tako"),
    ]
    rows += [make_document(112, rows[0]["text"]), rows[1]]
    overlapping_texts = [
        f"{UNIQUE_TEXTS[0]}<{passage}>",
        f"{UNIQUE_TEXTS[1]}[{passage}]",
        passage[5:-5],
    ]
    rows += [
        make_document(n, text, source="hot")
        for n, text in enumerate(overlapping_texts, 120)
    ]
    return [*rows, make_document(None, prose(rng, 60, "bb"), None, "hot")]


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Run each stage on the previous stage's materialized output and return its rows in write order, keyed by stage."""
    docs_df, results = frame(spark, corpus), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = [
            row
            for file in sorted(docs_df.inputFiles())
            for row in pq.read_table(file).to_pylist()
        ]
    return results


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_preserve_input_columns(corpus, outputs):
    assert all(
        list(rows[0]) == table(corpus).column_names
        for rows in list(outputs.values())[:-1]
    )


def test_language_id_drops_documents_with_unknown_language(corpus, outputs):
    assert count_doc_ids(corpus) - count_doc_ids(outputs["language_id"]) == Counter(
        [100, 101, 102, 103]
    )
    assert [row["lang"] for row in outputs["language_id"] if row["doc_id"] is None] == [
        "bb"
    ]


def test_simhash_dedup_removes_exact_and_near_duplicates(outputs):
    assert count_doc_ids(outputs["language_id"]) - count_doc_ids(
        outputs["simhash_dedup"]
    ) == Counter([111, 112, 1])


def test_suffix_dedup_removes_only_repeated_passages(outputs):
    before, after = (
        {x["doc_id"]: x["text"] for x in outputs[name]}
        for name in ("simhash_dedup", "suffix_dedup")
    )
    del before[122]
    assert after == before | {120: f"{UNIQUE_TEXTS[0]}<>", 121: f"{UNIQUE_TEXTS[1]}[]"}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["suffix_dedup"])


def test_source_mixing_upsamples_small_source_and_downsamples_large_source(outputs):
    doc_counts = count_doc_ids(outputs["source_mixing"])
    assert {doc_counts[n] for n in range(CLEAN_DOC_COUNT) if n % 4} == {0, 1}
    assert {doc_counts[n] for n in range(0, CLEAN_DOC_COUNT, 4)} == {3}


def test_each_sampled_copy_is_tokenized_independently_and_losslessly(outputs):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    tokenized = outputs["sentencepiece"]
    mixed = [(row["doc_id"], row["text"]) for row in outputs["source_mixing"]]
    assert_same_rows(
        [(row["doc_id"], processor.decode(row["token_ids"])) for row in tokenized],
        mixed,
    )
    assert sorted(row["position"] for row in tokenized) == list(range(len(mixed)))
    assert (
        len({tuple(row["token_ids"]) for row in tokenized if row["doc_id"] == 0}) == 3
    )


def test_positions_follow_mix_regardless_of_row_order_and_partitioning(spark, outputs):
    def index_by_position(rows):
        return {
            row["position"]: (row["doc_id"], row["epoch"], row["token_ids"])
            for row in rows
        }

    mixed = outputs["source_mixing"]
    shuffled_df = materialize(
        frame(spark, random.Random(23).sample(mixed, len(mixed))).repartition(5)
    )
    actual = index_by_position(
        collect_records(corpus_pipeline.tokenise(spark, shuffled_df, ""))
    )
    assert actual == index_by_position(outputs["sentencepiece"])
    assert [actual[position][0] for position in range(len(mixed))] == [
        row["doc_id"] for row in mixed
    ]


def test_missing_tokenizer_fails_before_reading_input(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run_pipeline(spark, "absent")


def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark):
    rows = [
        make_document(None, None, None, None),
        make_document(1, "", None),
        *[make_document(2, "two words", None)] * 2,
    ]
    expected = {
        "language_id": [2, 2],
        "simhash_dedup": [1, 2],
        "suffix_dedup": [2, 2],
        "source_mixing": [2, 2],
    }
    for name, stage in corpus_pipeline.STAGES:
        assert count_doc_ids(
            collect_records(stage(spark, frame(spark, rows), ""))
        ) == Counter(expected.get(name, [None, 1, 2, 2]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run_pipeline(
                spark, write(tmp_path, documents=table(numbered([])))
            )
        )
        == []
    )

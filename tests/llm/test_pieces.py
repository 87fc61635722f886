import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from filingforge.llm import pieces as lattice
from filingforge.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    load_piece_model,
    sample_pieces,
)
from filingforge.llm.queries import sampled_pieces
from tests.llm.support import make_document, frame, numbered, prose, table, write
from tests.support.compare import read_records, collect_records, collect_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_documents(docs_df, model, **options):
    return dict(
        collect_rows(
            docs_df.select(
                "doc_id", sample_pieces("text", "doc_id", model, **options)["ids"]
            )
        )
    )


def enumerate_segmentations(content, vocab):
    if not content:
        return [()]
    prefixes = [
        content[:length]
        for length in range(1, len(content) + 1)
        if content[:length] in vocab
    ]
    return [
        (vocab[prefix], *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(content[len(prefix) :], vocab)
    ]


def test_edge_cases_round_trip_through_both_decoders(spark, model, processor):
    rng = random.Random(17)
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a▁b ▁",
        "\x00\t\r\n",
        "<s> <0x41> <unk>",
        "ﬁ① é \U0001f9ea 日本語",
    ]
    texts += [" " * 3000, "ab" * 300_000, prose(rng, 300_000, "cc")]
    texts += ["".join(chr(rng.randrange(0xD000)) for _ in range(999))]
    rows = [*numbered(texts), make_document(None, "no id"), make_document(3, texts[3])]
    encoded_df = frame(spark, rows).select(
        "text", sample_pieces("text", "doc_id", model).alias("pieces")
    )
    result = collect_rows(
        encoded_df.select("text", "pieces.*", decode_pieces("pieces.ids", model))
    )
    assert len(result) == len(rows)
    for text, ids, is_lossless, decoded in result:
        assert is_lossless and decoded == text
        assert (
            ids is None
            if text is None
            else processor.decode(ids) == text and bool(ids) == bool(text)
        )


def test_segmentations_are_sampled_in_proportion_to_weight(spark, model, processor):
    text = "théa in"
    alpha = 0.15
    num_samples = 30_000
    vocab = {
        surface: piece_id
        for piece_id, surface in enumerate(model.surfaces)
        if not processor.is_byte(piece_id)
    }
    paths = enumerate_segmentations(f" {text}".encode(), vocab)
    weights = {
        path: math.exp(alpha * model.log_chances[list(path)].sum()) for path in paths
    }
    docs_df = spark.range(num_samples).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    observed = Counter(
        map(tuple, encode_documents(docs_df, model, alpha=alpha).values())
    )
    assert len(paths) > 10 and observed.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) <= 4 * math.sqrt(expected) + 2


def test_segmentation_is_deterministic_for_key_and_seed(spark, model):
    rng = random.Random(18)
    rows = numbered(
        [prose(rng, 200, "bb")] * 2
        + [prose(rng, rng.randint(1, 99)) for _ in range(40)]
    )
    baseline = encode_documents(frame(spark, rows).coalesce(1), model)
    assert baseline == encode_documents(frame(spark, rows[::-1]).repartition(7), model)
    assert (
        baseline[0] != baseline[1]
        and baseline[0] != encode_documents(frame(spark, rows), model, seed=1)[0]
    )


def test_sequential_and_vectorized_segmentation_match(spark, model, monkeypatch):
    rng = random.Random(23)
    docs_df = frame(spark, numbered(f"{prose(rng, 50)} {'-' * n}" for n in range(100)))
    results = []
    for max_vectorized_bytes in (0, 1000):
        monkeypatch.setattr(lattice, "_LOCKSTEP_BYTES", max_vectorized_bytes)
        results.append(encode_documents(docs_df, model))
    assert results[0] == results[1]


def test_decodes_external_and_invalid_token_ids(spark, model, processor):
    id_lists = [
        [1, *processor.encode("Hello wörld"), 2],
        [None, -5, 10**6],
        [processor.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids ARRAY<INT>"
    ).select(decode_pieces("ids", model))
    assert [text for (text,) in collect_rows(decoded_df)] == [
        "Hello wörld",
        "",
        "�",
        "",
        None,
    ]


def test_sample_data_round_trips(spark, sample, processor):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    result = collect_records(sampled_pieces(spark, sample))
    assert {
        row["doc_id"]: processor.decode(row["token_ids"]) for row in result
    } == texts
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(sampled_pieces(spark, write(tmp_path, documents=table([])))) == []
    )

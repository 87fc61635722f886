import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from filingforge.llm.infilling import PieceTable, fill_in_middle, restore_text
from filingforge.llm.queries import infilled_documents
from tests.llm.support import make_document, frame, numbered, prose, table, write
from tests.support.compare import assert_same_rows, read_records, collect_rows
from tests.support.plans import get_query_plan


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infilling(doc):
    text, key = doc["text"] or "", doc["doc_id"]
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    hash_values = [
        int(digits, 16)
        for digits in re.findall(".{8}", sha256(f"42:{'' if key is None else key}"))
    ]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 50:
        return key, len(tokens), "plain", None, None, sha256(text), sha256(text)
    start, end = sorted(value % (len(tokens) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, [tokens[:start], tokens[start:end], tokens[end:]]
    )
    form = "spm" if hash_values[3] % 100 < 80 else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return (
        key,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        sha256(output),
        sha256(text),
    )


def make_edge_case_documents():
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "\0",
        "<",
        "<P",
        "S>",
        "M",
        ">",
        "é",
        "語",
        "😀",
        "word",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)
    ]
    basic_texts = [None, "", " ", "one", "one ", " one", "a <M> b", "<S>"] * 8
    long_texts = [prose(rng, 60_000, "cc")] * 4
    return [
        *numbered([*basic_texts, *long_texts, *random_texts]),
        make_document(None, "no key at all"),
        *[make_document(1, "twice over")] * 2,
    ]


def test_sample_data_matches_reference_without_shuffle(spark, sample, capsys):
    result_df = infilled_documents(spark, sample)
    assert_same_rows(result_df, map(plain_infilling, read_records(sample, "documents")))
    plan = get_query_plan(result_df, capsys)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_edge_cases_match_reference(spark, tmp_path):
    docs = make_edge_case_documents()
    assert_same_rows(
        infilled_documents(spark, write(tmp_path, documents=table(docs))),
        map(plain_infilling, docs),
    )


def test_round_trip_with_custom_sentinels(spark):
    docs = make_edge_case_documents()
    sentinels = ["<|prefix|>", "《中》", "[suffix]"]
    options = {"percent": 100, "spm_percent": 50, "seed": 7, "sentinels": sentinels}
    infilled_df = frame(spark, docs).select(
        "text", fill_in_middle("text", "doc_id", **options).alias("out")
    )
    actual = collect_rows(
        infilled_df.select(
            "text",
            "out.form",
            "out.text",
            restore_text("out.text", "out.form", sentinels),
        )
    )
    assert len(actual) == len(docs)
    for text, form, output, restored in actual:
        assert restored == (text or "") and (form == "plain") == (not text)
        assert output.startswith(
            {"plain": "", "psm": "<|prefix|>", "spm": "[suffix]"}[form]
        )


def test_restore_text_returns_null_on_format_mismatch(spark):
    cases = [
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<S>c<P>a<M>b", "plain", "<S>c<P>a<M>b"),
        ("<S>c<P>a<M>b", "psm", None),
        ("<S>c<P>a<M>b", "other", None),
        ("<S>c<P>a<M>b", None, None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c", "psm", None),
        (None, "plain", None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "text STRING, form STRING")
    assert_same_rows(df.withColumn("restored", restore_text("text", "form")), cases)


def test_piece_table_splits_and_permutes_without_copying_buffers():
    original = PieceTable.of(pa.array(["abcd", "ef"]))
    swapped = original.cut(np.array([[1], [5]])).permuted(np.array([[1, 0], [1, 0]]))
    assert swapped.buffers is original.buffers and swapped.render().to_pylist() == [
        "bcda",
        "fe",
    ]
    assert swapped.digests().to_pylist() == [sha256("bcda"), sha256("fe")]


@pytest.mark.parametrize(
    "sentinels",
    [["a", "b"], ["<a>", "<a>", "<b>"], ["", "<a>", "<b>"], ["|a|", "<b>", "<c>"]],
)
def test_rejects_missing_or_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="three sentinels"):
        fill_in_middle("text", "doc_id", sentinels=sentinels)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert infilled_documents(spark, write(tmp_path, documents=table([]))).count() == 0

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from filingforge.llm.arrays import flatten_bytes
from filingforge.llm.crosscheck import REPEATED_PASSAGES_SQL
from filingforge.llm.queries import repeated_passages
from filingforge.llm.repeats import remove_repeats, find_repeated_spans
from filingforge.llm.suffixes import iter_anchored_runs, find_repeated_suffixes
from tests.llm.support import (
    make_document,
    frame,
    numbered,
    reference_remove_repeats,
    prose,
    table,
    write,
)
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)

TEXT_STRATEGY = st.text("ab\x00é", max_size=60)


def collect_runs(texts, window, anchor_size):
    batches = iter_anchored_runs(
        *flatten_bytes(pa.array(texts, pa.string())), window, anchor_size
    )
    return [
        run for runs in batches for run in zip(*(column.tolist() for column in runs))
    ]


def assert_matches_reference(spark, rows, window, **options):
    reference = reference_remove_repeats([row["text"] for row in rows], window)
    expected = [
        (row["doc_id"], row["text"], str(spans), kept)
        for row, (spans, kept) in zip(rows, reference)
    ]
    actual = []
    for record in collect_records(
        find_repeated_spans(frame(spark, rows), window=window, **options)
    ):
        spans = [(span["start"], span["stop"]) for span in record["removed"]]
        actual.append(
            (
                record["row"]["doc_id"],
                record["row"]["text"],
                str(spans),
                record["kept_bytes"],
            )
        )
    assert_same_rows(actual, expected)


@settings(deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 20))
def test_radix_sort_returns_repeated_windows_in_order(text, depth):
    content = (text * 2).encode()
    windows = [
        content[start : start + depth] for start in range(len(content) - depth + 1)
    ]
    starts = find_repeated_suffixes(
        np.frombuffer(content, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        depth,
    )
    assert [windows[start] for start in starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5), st.integers(1, 12), st.integers(0, 8))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size, extra_bytes
):
    window = anchor_size + extra_bytes
    contents = [text.encode() for text in texts]
    runs = collect_runs(texts, window, anchor_size)
    anchor_by_window = {}
    anchor_counts = Counter()
    covered = [
        (row, offset, anchor)
        for row, start, stop, anchor, _ in runs
        for offset in range(start, stop)
    ]
    positions = [
        (row, offset)
        for row, content in enumerate(contents)
        for offset in range(len(content) - window + 1)
    ]
    assert [(row, offset) for row, offset, _ in covered] == positions
    for *_, anchor, occurrences in runs:
        anchor_counts[anchor] += occurrences
    for row, offset, anchor in covered:
        substring = contents[row][offset : offset + window]
        assert substring not in anchor_by_window or (
            anchor_by_window[substring] == anchor and anchor_counts[anchor] > 1
        )
        anchor_by_window[substring] = anchor


def test_runs_are_independent_of_batching():
    rng = random.Random(12)
    text = prose(rng, 30_000) + "ha " * 900
    batched_runs = [
        (0, *run[1:])
        for run in collect_runs(["short", prose(rng, 5000), text, "x" * 300], 200, 32)
        if run[0] == 2
    ]
    assert batched_runs == collect_runs([text], 200, 32)


def test_edge_case_texts_match_reference(spark):
    rng = random.Random(13)
    passage = prose(rng, 100)
    long_text = prose(rng, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        passage[:199] + "#",
        "$" + passage[300:500] + "%",
        f"<{passage}>",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "lead " + "word " * 2000 + "end",
        long_text,
        "=" + long_text[65_400:65_700],
        "é" * 70_000,
    ]
    texts += [
        long_text[100:250],
        long_text[250:400],
        long_text[1000:1200] + long_text[5000:5200] + "#" + long_text[9000:9200],
    ]
    rows = numbered(texts) + [
        make_document(doc_id, prose(rng, 80)) for doc_id in (None, None, 4)
    ]
    assert_matches_reference(spark, rows + [make_document(99, prose(rng, 80))] * 2, 200)


def test_skewed_passage_matches_reference_after_bucket_splitting(spark, as_if_large):
    rng = random.Random(14)
    passage = prose(rng, 20)
    line = prose(rng, 20)[:15]
    texts = [
        prose(rng, 8) + rng.choice([passage, line]) + prose(rng, 8) for _ in range(150)
    ]
    assert_matches_reference(spark, numbered(texts + texts[:5]), 24, bucket_limit=2)


def test_remove_repeats_preserves_character_boundaries_and_columns(spark):
    # The multibyte characters adjacent to each repeat share their last or first byte.
    texts = ["1é same words あ2", "3ũ same words い4", "� untouched �", None, ""]
    docs_df = frame(spark, numbered(texts))
    cleaned_df = remove_repeats(docs_df, window=12)
    assert cleaned_df.columns == docs_df.columns
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == dict(
        enumerate(["12", "34", *texts[2:]])
    )


def test_empty_table_has_no_repeats(spark, tmp_path):
    assert (
        collect_rows(repeated_passages(spark, write(tmp_path, documents=table([]))))
        == []
    )


def test_digests_match_reference_sql(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet")
    actual = repeated_passages(spark, sample).toArrow()
    expected = run_sql("", REPEATED_PASSAGES_SQL, documents=documents)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))

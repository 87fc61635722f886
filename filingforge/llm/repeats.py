"""Exact substring deduplication: remove every repeated passage from a corpus using a depth-limited suffix sort.

To find duplicate windows of a given length, suffixes only need to be sorted on that many leading bytes: the
remaining ties are exactly the duplicates. Shuffling every suffix would multiply the corpus size by the window
length, so the sort is partitioned by anchor (see ``suffixes``) and runs in four steps:

1. Count the anchor hashes. A window whose anchor occurs once is unique, which resolves most windows.
2. Extract the remaining windows as segments, one per run with the same anchor. Identical segments are
   deduplicated before the shuffle, however many copies there are.
3. Bucket the segments by anchor and radix-sort each bucket's suffixes in one task. Oversized buckets are
   repartitioned by longer anchors, up to the full window, so no frequent passage or line can overload a task.
4. Join the unique windows back to their documents; all other windows are duplicates. A unique window belongs to
   one document, which avoids a fan-out to the many documents that share a common passage.

Hashes are used only for partitioning. Windows are compared byte for byte, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from filingforge.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_packed_ranges,
    spread,
)
from filingforge.llm.frames import row_key, row_as_struct
from filingforge.llm.suffixes import MAX_WINDOW, iter_anchored_runs, find_unique_windows
from filingforge.operators.lookup import lookup_join
from filingforge.session import materialize, eager_shuffle_cleanup

# Long enough that chance matches are rare, and short enough that many windows share an anchor.
ANCHOR_BYTES = 32

_SORT_BYTES = 2**19
_DOC_KEY_COLUMNS = ["key_hash", "text_hash"]
_DOC_KEY_SCHEMA = "key_hash LONG, text_hash LONG"


def find_repeated_spans(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    window: int = 200,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Find the byte ranges covered by any ``window``-byte substring that occurs more than once in the corpus.

    Returns one row per input row: the original ``row``, its UTF-8 text length ``n_bytes``, the maximal ``removed``
    and ``kept`` byte ranges as arrays of (``start``, ``stop``), and the concatenated ``kept_bytes``.

    Matches may overlap or occur within one document, but never cross document boundaries. Every occurrence is
    removed, including all copies in duplicate rows. Null text is treated as empty, and text shorter than the window
    is kept. Keys may be null. Other columns are preserved in ``row`` regardless of name. Empty input returns no rows.

    Args:
        bucket_limit: maximum number of segments whose suffixes are sorted together. Does not affect the result.
    """
    return _with_kept_ranges(docs, key, text, window, bucket_limit).select(
        _replace_row_text(text, col("content")),
        "n_bytes",
        _complement_ranges(col("kept.start"), col("kept.stop"), col("n_bytes")).alias(
            "removed"
        ),
        "kept",
        _concat_spans(col("kept")).cast("binary").alias("kept_bytes"),
    )


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    window: int = 200,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all rows, columns and nulls.

    A character that loses any of its bytes is dropped entirely, so valid UTF-8 stays valid.
    """

    def find_char_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * step for step in range(4)]
        continuation_flags = [
            substring("content", pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return coalesce(
            *[when(~flag, pos) for flag, pos in zip(continuation_flags, candidates)],
            offset,
        )

    def trim_partial_chars(span: Column) -> Column:
        return struct(
            find_char_boundary(span.start, 1).alias("start"),
            find_char_boundary(span.stop, -1).alias("stop"),
        )

    deduped_text = when(
        col("content").isNotNull(), _concat_spans(transform("kept", trim_partial_chars))
    )
    return (
        _with_kept_ranges(docs, key, text, window, bucket_limit)
        .select(_replace_row_text(text, deduped_text))
        .select("row.*")
    )


def _replace_row_text(text: str, value: Column) -> Column:
    return col("row").withField(f"`{text}`", value.cast("string")).alias("row")


def _with_kept_ranges(
    docs: DataFrame, key: str, text: str, window: int, bucket_limit: int
) -> DataFrame:
    """Return each ``row`` with its text moved to ``content``, plus its length ``n_bytes`` and ``kept`` byte ranges."""
    if not 0 < window <= MAX_WINDOW or bucket_limit < 1:
        raise ValueError(
            f"window must be from 1 to {MAX_WINDOW}, and bucket_limit positive"
        )
    keyed_docs = docs.select(
        row_as_struct(docs),
        *row_key(key, text),
        col(text).cast("binary").alias("content"),
    )
    unique_runs = _find_unique_runs(
        keyed_docs.drop("row").filter(length("content") >= window), window, bucket_limit
    )
    # Keep a byte only if every window covering it is unique. Fewer windows cover the bytes at either end of a text.
    unique_spans_sql = f"""zip_with(starts, stops, (start, stop) -> struct(
        if(start = 0, 0L, start + {window - 1}) AS start, if(stop + {window - 1} = n_bytes, n_bytes, stop) AS stop))"""
    fallback_sql = (
        f"array(struct(0L AS start, if(n_bytes < {window}, n_bytes, 0L) AS stop))"
    )
    return (
        keyed_docs.withColumn("row", _replace_row_text(text, lit(None)))
        .join(unique_runs, _DOC_KEY_COLUMNS, "left")
        .withColumn("n_bytes", coalesce(length("content"), lit(0)).cast("long"))
        .withColumn(
            "kept",
            expr(
                f"filter(coalesce({unique_spans_sql}, {fallback_sql}), span -> span.start < span.stop)"
            ),
        )
    )


def _find_unique_runs(texts: DataFrame, window: int, bucket_limit: int) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the runs of unique windows, omitting documents that have none."""
    anchor_bytes = min(ANCHOR_BYTES, -(-window // 2))
    with eager_shuffle_cleanup(texts.sparkSession):
        resolved_runs = materialize(
            _merge_runs_per_document(
                _runs_with_unique_anchor(texts, window, anchor_bytes)
            )
        )
        segments = _split_into_segments(
            _find_unresolved_spans(texts, resolved_runs, window), window, anchor_bytes
        )
        buckets = reduce(
            DataFrame.union,
            _bounded_buckets(segments, window, anchor_bytes, bucket_limit),
        )
        exploded_runs = resolved_runs.select(
            *_DOC_KEY_COLUMNS, inline(arrays_zip("starts", "stops"))
        )
        return materialize(
            _merge_runs_per_document(
                _suffix_sort_buckets(buckets, window).union(exploded_runs)
            )
        )


def _complement_ranges(starts: Column, stops: Column, end: Column) -> Column:
    """Return the non-empty ranges from 0 to ``end`` that the given sorted ranges do not cover."""
    gaps = zip_with(
        array_prepend(stops, lit(0).cast("long")),
        array_append(starts, end.cast("long")),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return F.filter(gaps, lambda gap: gap.start < gap.stop)


def _concat_spans(spans: Column) -> Column:
    """Concatenate the byte ranges ``spans`` of ``content``. Spark joins strings without validating UTF-8."""
    substrings = transform(
        spans, lambda span: substring("content", span.start + 1, span.stop - span.start)
    )
    return array_join(substrings.cast("array<string>"), "")


def _merge_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect each document's disjoint window runs into sorted ``starts`` and ``stops``, merging adjacent runs."""
    doc_runs = runs.groupBy(*_DOC_KEY_COLUMNS).agg(
        collect_list("start").alias("starts"), collect_list("stop").alias("stops")
    )
    return doc_runs.select(
        *_DOC_KEY_COLUMNS,
        sort_array(array_except("starts", "stops")).alias("starts"),
        sort_array(array_except("stops", "starts")).alias("stops"),
    )


def _runs_with_unique_anchor(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    location_cols = [*_DOC_KEY_COLUMNS, "start", "stop"]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in iter_anchored_runs(
                *flatten_bytes(batch["content"]), window, anchor_bytes
            ):
                doc_keys = batch.select(_DOC_KEY_COLUMNS).take(runs.rows).columns
                yield pa.record_batch(
                    [*doc_keys, *runs[1:]], [*location_cols, "anchor", "occurrences"]
                )

    runs = texts.mapInArrow(
        find_runs,
        f"{_DOC_KEY_SCHEMA}, start LONG, stop LONG, anchor LONG, occurrences LONG",
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), *[F.max(x).alias(x) for x in location_cols]
    )
    return anchor_counts.filter("total = 1").select(*location_cols)


def _find_unresolved_spans(
    texts: DataFrame, resolved_runs: DataFrame, window: int
) -> DataFrame:
    """Return the ``content`` and ``start`` offset of each span of windows not yet known to be unique."""
    starts, stops = (
        coalesce(name, expr("CAST(array() AS ARRAY<LONG>)"))
        for name in ("starts", "stops")
    )

    def extract_span(gap: Column) -> Column:
        content = substring("content", gap.start + 1, gap.stop - gap.start + window - 1)
        return struct(
            gap.start.alias("start"),
            content.alias("content"),
            lit(1).cast("long").alias("copies"),
        )

    spans = transform(
        _complement_ranges(starts, stops, length("content") - window + 1), extract_span
    )
    return texts.join(resolved_runs, _DOC_KEY_COLUMNS, "left").select(
        *_DOC_KEY_COLUMNS, inline(spans)
    )


def _split_into_segments(spans: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split spans into one segment per anchor and deduplicate. Duplicated segments get a null document key and start."""
    location_cols = [*_DOC_KEY_COLUMNS, "start"]

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            for runs in iter_anchored_runs(data, offsets, window, anchor_bytes):
                key_hash, text_hash, start, copies = (
                    batch.select([*location_cols, "copies"]).take(runs.rows).columns
                )
                sizes = runs.stops - runs.starts + window - 1
                content = to_binary_array(
                    data[spread(offsets[runs.rows] + runs.starts, sizes)],
                    sizes_to_offsets(sizes),
                )
                columns = [
                    key_hash,
                    text_hash,
                    pc.add(start, runs.starts),
                    copies,
                    runs.anchors,
                    content,
                ]
                yield pa.record_batch(
                    columns, [*location_cols, "copies", "anchor", "content"]
                )

    segments = spans.mapInArrow(
        split_spans,
        f"{_DOC_KEY_SCHEMA}, start LONG, copies LONG, anchor LONG, content BINARY",
    )
    location_aggs = [
        when(F.sum("copies") == 1, F.max(name)).alias(name) for name in location_cols
    ]
    return materialize(
        segments.groupBy("anchor", "content").agg(
            *location_aggs, F.sum("copies").alias("copies")
        )
    )


def _bounded_buckets(
    segments: DataFrame, window: int, anchor_bytes: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield all windows as segments, with at most ``bucket_limit`` per (``anchor_bytes``, ``anchor``) bucket."""
    while anchor_bytes < window:
        skewed_anchors = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > bucket_limit)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_segments = lookup_join(
            segments, skewed_anchors, "anchor", "left_anti", spread="content"
        )
        yield unskewed_segments.withColumn("anchor_bytes", lit(anchor_bytes))
        anchor_bytes = window - (window - anchor_bytes) // 4
        segments = _split_into_segments(
            lookup_join(
                segments, skewed_anchors, "anchor", "left_semi", spread="content"
            ),
            window,
            anchor_bytes,
        )
    yield segments.withColumn("anchor_bytes", lit(anchor_bytes))


def _suffix_sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Suffix-sort each bucket and return the runs of unique windows."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            bucket_offsets = sizes_to_offsets(
                pc.list_value_length(batch["members"]).to_numpy()
            )
            bucket_bytes = np.diff(
                flatten_bytes(members.field("content"))[1][bucket_offsets]
            )
            for first, last in iter_packed_ranges(bucket_bytes, _SORT_BYTES):
                chunk = pa.RecordBatch.from_struct_array(
                    members[bucket_offsets[first] : bucket_offsets[last]]
                )
                bucket_ids = offsets_to_segment_ids(bucket_offsets[first : last + 1])
                row_indices, starts, stops = find_unique_windows(
                    *flatten_bytes(chunk["content"]), bucket_ids, window
                )
                key_hash, text_hash, segment_start = (
                    chunk.select([*_DOC_KEY_COLUMNS, "start"]).take(row_indices).columns
                )
                columns = [
                    key_hash,
                    text_hash,
                    pc.add(segment_start, starts),
                    pc.add(segment_start, stops),
                ]
                yield pa.record_batch(
                    columns, [*_DOC_KEY_COLUMNS, "start", "stop"]
                ).drop_null()

    members = collect_list(struct(*_DOC_KEY_COLUMNS, "start", "content")).alias(
        "members"
    )
    buckets = segments.groupBy("anchor_bytes", "anchor").agg(
        members, count("start").alias("owned")
    )
    return (
        buckets.filter("owned > 0")
        .select("members")
        .mapInArrow(sort_buckets, f"{_DOC_KEY_SCHEMA}, start LONG, stop LONG")
    )

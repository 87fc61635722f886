"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models share the same order, smoothing and vocabulary: a target model trained on a target corpus, and a
background model trained on all documents. A document's score is its mean per-token target loss minus its background
loss, so lower scores indicate text closer to the target than to the background. The vocabulary covers both corpora.

N-grams are identified by 64-bit hashes, and their counts stay distributed. Documents are scored in blocks. Each block
deduplicates its n-grams before requesting their counts, so even the most frequent n-gram is looked up once per block.

Counts are aggregated in buckets (hash ranges), whose number grows with the corpus. To bound fan-out, a block's requests
are routed through a tree of relays. Each relay merges its incoming requests and repartitions them into a bounded number
of narrower ranges, and responses follow the reverse path. The work per block is therefore bounded at every level, and
the number of levels is logarithmic in the corpus size: one up to 4 GB, two up to 4 TB and three beyond.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from filingforge.llm.arrays import extend_hashes, sizes_to_offsets, iter_text_slices
from filingforge.llm.frames import sanitize_utf8
from filingforge.llm.words import split_words
from filingforge.session import materialize, eager_shuffle_cleanup

_START, _END = 1, 2

_TASK_BYTES, _BUCKETS_PER_TASK = 2**25, 8

# A request holds the sorted n-grams from one sender (a block or a relay) that fall in one hash range.
_ROUTING_SCHEMA = "sender LONG, is_target BOOLEAN, bucket LONG"
_RESPONSE_COLUMNS = ["sender", "is_target", "bucket", "counts"]
_TOTAL_COLUMNS = ["distinct_grams", "target_total", "background_total"]


class _Route(NamedTuple):
    """Shape of the routing tree: each of its ``levels`` splits a hash range into ``width`` subranges."""

    levels: int
    width: int

    @classmethod
    def to(cls, num_buckets: int, fan_out: int) -> "_Route":
        levels = next(
            levels for levels in range(1, 64) if fan_out**levels >= num_buckets
        )
        return cls(levels, min(fan_out, math.ceil(num_buckets ** (1 / levels))))


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    order: int = 3,
    prior: float = 100.0,
    block_bytes: int = 2**22,
    fan_out: int = 1024,
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row of ``docs``.

    Losses are in bits per token, and the score is their difference. Tokens are the lower-cased ``words`` plus an end
    token; a null or empty text has only the end token. Duplicate rows are counted separately, and keys may be null.
    An empty target gives a uniform target model. Other columns are ignored, and empty input returns no rows.

    Args:
        target: the target corpus, with a ``text`` column.
        prior: smoothing strength, as a pseudo-count of target tokens, used to interpolate each estimate with the next
            lower-order one. The background prior is scaled by corpus size, so both models are smoothed equally.
        fan_out: maximum number of hash ranges a block or relay partitions its n-grams into. Does not affect scores.
    """
    if not 1 <= order <= 6 or prior <= 0 or fan_out < 2:
        raise ValueError(
            "order must be from 1 to 6, prior positive and fan_out 2 at least"
        )
    spark = docs.sparkSession
    texts = docs.select(col(key).alias("key"), sanitize_utf8(text).alias("text"))
    target = target.select(lit(0).alias("key"), sanitize_utf8(text).alias("text"))
    with eager_shuffle_cleanup(spark):
        doc_blocks, target_blocks = (
            materialize(_pack_text_blocks(corpus, block_bytes))
            for corpus in (texts, target)
        )
        all_blocks = doc_blocks.withColumn("is_target", lit(False)).union(
            target_blocks.withColumn("is_target", lit(True))
        )
        total_bytes = all_blocks.agg(F.sum("size")).first()[0] or 0
        num_tasks = max(
            spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )
        route = _Route.to(num_tasks * _BUCKETS_PER_TASK, fan_out)
        count_dfs, bucket_totals = zip(
            *(
                _count_ngrams(all_blocks, length, num_tasks, route)
                for length in range(1, order + 1)
            )
        )
    vocabulary_size, *token_totals = (
        bucket_totals[0].agg(*map(F.sum, _TOTAL_COLUMNS)).first()
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _deserialize_block(block["rows"][0])
        ngrams, offsets = _hash_ngrams(rows["text"], order)
        context_counts = np.array(token_totals)[:, None]
        priors, probs = (
            prior * context_counts.clip(1) / max(token_totals[0], 1),
            1 / vocabulary_size,
        )
        for length, hashes in enumerate(ngrams, 1):
            count_lookup = _merge_responses(
                responses.filter(pc.field("length") == length)
            )
            ngram_counts = count_lookup[np.unique(hashes, return_inverse=True)[1]].T
            probs = (ngram_counts + priors * probs) / (context_counts + priors)
            if length == 1:
                doc_counts = ngram_counts[:, -1:]
            # Each n-gram is the next token's context. The start-of-text context has the same count as the end token.
            context_counts = np.roll(ngram_counts, 1, axis=1)
            context_counts[:, offsets[:-1]] = doc_counts
        n_tokens = np.diff(offsets)
        mean_losses = [
            np.add.reduceat(loss, offsets[:-1]) / n_tokens for loss in -np.log2(probs)
        ]
        return pa.table(
            [rows["key"], n_tokens, *mean_losses],
            ["key", "n_tokens", "target_loss", "background_loss"],
        )

    responses = reduce(DataFrame.union, count_dfs).selectExpr(
        "sender AS block", "length", "bucket", "counts"
    )
    loss_schema = StructType.fromDDL(
        "n_tokens LONG, target_loss DOUBLE, background_loss DOUBLE"
    )
    cogrouped = doc_blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scored = cogrouped.applyInArrow(
        score_block, StructType([texts.schema["key"], *loss_schema])
    )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


def _pack_text_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack adjacent texts and their keys into blocks of about ``block_bytes``, one row each so they are never split."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            start = 0
            for chunk in iter_text_slices(batch["text"], block_bytes):
                rows = pa.record_batch(
                    [batch["key"][start : start + len(chunk)], pc.utf8_lower(chunk)],
                    ["key", "text"],
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "size": [rows.nbytes],
                        "rows": [bytes(sink.getvalue())],
                    }
                )
                start, block_id = start + len(chunk), block_id + 1

    return texts.mapInArrow(pack_batches, "block LONG, size LONG, rows BINARY")


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token, for each length up to ``order``, and the text offsets."""
    words = split_words(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], _END)
    offsets = sizes_to_offsets(np.diff(words.offsets) + 1)
    ngrams, contexts = [], np.zeros_like(tokens)
    for _ in range(order):
        ngrams.append(extend_hashes(contexts, tokens))
        contexts = np.roll(ngrams[-1], 1)
        contexts[offsets[:-1]] = _START
    return ngrams, offsets


def _count_ngrams(
    blocks: DataFrame, length: int, num_tasks: int, route: _Route
) -> tuple[DataFrame, DataFrame]:
    """Compute the target and background ``counts`` for every request from each document block.

    Counts are compressed and ordered by hash, so responses can omit the hashes. The second DataFrame holds the
    ``_TOTAL_COLUMNS`` for each bucket.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, is_target, payload in zip(
                batch["block"], batch["is_target"], batch["rows"]
            ):
                ngrams, counts = np.unique(
                    _hash_ngrams(_deserialize_block(payload)["text"], length)[0][-1],
                    return_counts=True,
                )
                yield _partition_ngrams(
                    block_id, is_target, ngrams, counts.astype(np.int32), route, level=1
                )

    def forward_requests(requests: pa.Table) -> pa.Table:
        ngrams, inverse = _merge_requests(requests)
        counts = np.bincount(
            inverse, pc.list_flatten(requests["counts"]).to_numpy()
        ).astype(np.int64)
        relay_id, is_target, level, parent_bucket = (
            requests[name][0] for name in ("relay", "is_target", "level", "bucket")
        )
        return pa.table(
            _partition_ngrams(
                relay_id,
                is_target,
                ngrams,
                counts,
                route,
                level.as_py(),
                parent_bucket.as_py(),
            )
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        ngrams, inverse = _merge_requests(requests)
        is_background = np.repeat(
            ~requests["is_target"].to_numpy(),
            pc.list_value_length(requests["grams"]).to_numpy(),
        )
        sums = np.bincount(
            2 * inverse + is_background,
            pc.list_flatten(requests["counts"]).to_numpy(),
            2 * len(ngrams),
        )
        sums = sums.astype(np.int64).reshape(-1, 2)
        totals = [
            np.full(len(requests), total) for total in (len(ngrams), *sums.sum(axis=0))
        ]
        return pa.table(
            [*_build_responses(requests, sums[inverse]).columns, *totals],
            [*_RESPONSE_COLUMNS, *_TOTAL_COLUMNS],
        )

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, _merge_responses(responses)[_merge_requests(requests)[1]]
        )

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(num_tasks, *keys).groupBy(*keys)

    requests, relay_inputs = (
        blocks.mapInArrow(
            build_requests, f"{_ROUTING_SCHEMA}, grams ARRAY<LONG>, counts ARRAY<INT>"
        ),
        [],
    )
    for level in range(2, route.levels + 1):
        relay_id = pmod(
            xxhash64("sender"), lit(route.width ** (route.levels - level + 1))
        )
        relay_inputs.append(
            materialize(requests.withColumns({"relay": relay_id, "level": lit(level)}))
        )
        requests_by_relay = repartition_and_group(
            relay_inputs[-1], "bucket", "relay", "is_target"
        )
        requests = requests_by_relay.applyInArrow(
            forward_requests,
            f"{_ROUTING_SCHEMA}, grams ARRAY<LONG>, counts ARRAY<LONG>",
        )
    response_schema = f"{_ROUTING_SCHEMA}, counts BINARY"
    aggregated_schema = ", ".join(
        [response_schema, *(f"{name} LONG" for name in _TOTAL_COLUMNS)]
    )
    aggregated = materialize(
        repartition_and_group(requests, "bucket").applyInArrow(
            aggregate_counts, aggregated_schema
        )
    )
    responses = aggregated.filter("NOT is_target").select(*_RESPONSE_COLUMNS)
    for relay_input in reversed(relay_inputs):
        responses_by_relay = repartition_and_group(
            responses.withColumn("wider", expr(f"bucket DIV {route.width}")),
            "wider",
            "sender",
        )
        requests_by_relay = repartition_and_group(
            relay_input.filter("NOT is_target"), "bucket", "relay"
        )
        responses = materialize(
            requests_by_relay.cogroup(responses_by_relay).applyInArrow(
                forward_responses, response_schema
            )
        )
    return (
        responses.withColumn("length", lit(length)),
        aggregated.select("bucket", *_TOTAL_COLUMNS).distinct(),
    )


def _partition_ngrams(
    sender: pa.Scalar,
    is_target: pa.Scalar,
    ngrams: np.ndarray,
    counts: np.ndarray,
    route: _Route,
    level: int,
    parent_bucket: int = 0,
) -> pa.RecordBatch:
    """Range-partition the sorted ``ngrams`` of ``parent_bucket`` into its child buckets at ``level``."""
    buckets = range(parent_bucket * route.width, (parent_bucket + 1) * route.width)
    lower_bounds = np.array(
        [(bucket << 64) // route.width**level for bucket in buckets], np.uint64
    )
    offsets = np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams)).astype(
        np.int32
    )
    columns = {
        "sender": pa.repeat(sender, route.width),
        "is_target": pa.repeat(is_target, route.width),
        "bucket": np.array(buckets),
        "grams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams in ``requests`` and the inverse index of each requested n-gram."""
    return np.unique(
        pc.list_flatten(requests["grams"]).to_numpy().view(np.uint64),
        return_inverse=True,
    )


def _build_responses(requests: pa.Table, counts: np.ndarray) -> pa.Table:
    """Split ``counts``, which has one row per requested n-gram, into one compressed response per request."""
    end_offsets = np.cumsum(pc.list_value_length(requests["grams"]).to_numpy())
    compressed = [
        zlib.compress(chunk.tobytes(), 1)
        for chunk in np.split(counts, end_offsets[:-1])
    ]
    return pa.table(
        [requests["sender"], requests["is_target"], requests["bucket"], compressed],
        _RESPONSE_COLUMNS,
    )


def _merge_responses(responses: pa.Table) -> np.ndarray:
    """Return the target and background counts of each n-gram requested by one sender, ordered by hash."""
    chunks = responses.sort_by("bucket")["counts"].to_pylist()
    return np.frombuffer(b"".join(map(zlib.decompress, chunks)), np.int64).reshape(
        -1, 2
    )

"""Score text quality with logistic regression on hashed word n-grams.

N-grams are built from both words and word shapes (case, length, whether the word repeats a recent one), so that
low-quality text made of out-of-vocabulary words is also detected. Each shard of labelled texts is trained with
FTRL-Proximal (follow-the-regularised-leader, McMahan et al., 2013), and Spark averages the per-shard weights.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from filingforge.llm.arrays import (
    extend_hashes,
    mix,
    offsets_to_segment_ids,
    mark_run_starts,
    iter_text_slices,
)
from filingforge.llm.frames import as_column, bounded_sample
from filingforge.llm.words import TokenizedTexts, split_words
from filingforge.session import materialize, shuffle_partitions

# Cap the sample size because the sampled labels are broadcast.
MAX_EXAMPLES = 5_000_000

_MAX_SHAPE_LENGTH = 8
_WEIGHT_UNIT = 2.0**-30


def _byte_shape(byte: int) -> str:
    char = chr(byte)
    return (
        "a"
        if byte >= 0x80 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


_BYTE_SHAPES = np.array([ord(_byte_shape(byte)) for byte in range(256)], np.uint64)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(sum of squared gradients))``, L1, L2 and epochs.

    Small shards train for extra epochs to reach roughly ``min_updates`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 4000


class QualityModel(NamedTuple):
    """Sparse model: non-zero ``weights`` of ``features`` among 2**``bits`` hashed n-grams of up to ``max_n`` words."""

    bits: int
    max_n: int
    features: np.ndarray
    weights: np.ndarray


class _SparseRows(NamedTuple):
    """CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    max_examples: int = 50_000,
    shard_examples: int = 4096,
    bits: int = 20,
    max_n: int = 2,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the full texts of at most ``max_examples`` labelled keys, sampled by key hash.

    Labels other than 0 and 1 are ignored, and multiple labels for a key are averaged. Null text is treated as empty,
    and rows are deduplicated. Null keys and other columns are ignored. With no training examples, all weights are 0
    and every score is 0.5.
    """
    if not 0 < max_examples <= MAX_EXAMPLES or not 0 < bits <= 26:
        raise ValueError(
            f"max_examples must be from 1 to {MAX_EXAMPLES}, and bits from 1 to 26"
        )
    raw_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    avg_labels = (
        raw_labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    matched_labels = materialize(
        avg_labels.join(docs.select(col(key).alias("key")), "key", "left_semi")
    )
    num_keys = matched_labels.count()
    num_shards = max(1, -(-min(num_keys, max_examples) // shard_examples))
    sharded_labels = matched_labels.withColumn(
        "shard", pmod(xxhash64("key"), num_shards)
    )
    sample = bounded_sample(
        sharded_labels,
        "key",
        max_examples // num_shards,
        lit(num_keys / num_shards),
        ["shard"],
    )
    texts = docs.select(col(key).alias("key"), col(text).cast("string").alias("text"))
    examples = texts.join(broadcast(sample), "key").distinct()

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank_no", "ascending"), ("text", "ascending")])
        weights = _train_ftrl(
            list(_iter_examples(shard, bits, max_n)),
            shard["label"].to_numpy(),
            bits,
            ftrl,
        )
        features = np.flatnonzero(weights)
        # Use fixed-point integers so the summed weights do not depend on aggregation order.
        return pa.table(
            {
                "feature": features,
                "units": np.round(weights[features] / _WEIGHT_UNIT).astype(np.int64),
            }
        )

    by_shard = examples.repartition(
        shuffle_partitions(docs.sparkSession), "shard"
    ).groupBy("shard")
    shard_weights = by_shard.applyInArrow(train_shard, "feature LONG, units LONG")
    totals = (
        shard_weights.groupBy("feature").agg(F.sum("units").alias("units")).toArrow()
    )
    return QualityModel(
        bits,
        max_n,
        totals["feature"].to_numpy(),
        totals["units"].to_numpy() * _WEIGHT_UNIT / num_shards,
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full ``text``, without a shuffle. Null is scored as empty text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(2**model.bits + 1)
        weights[model.features] = model.weights
        for texts in batches:
            matrices = (
                _extract_features(text_slice, model.bits, model.max_n)
                for text_slice in iter_text_slices(texts)
            )
            margins = [
                np.add.reduceat(weights[rows.columns] * rows.values, rows.offsets[:-1])
                for rows in matrices
            ]
            yield pa.array(_sigmoid(np.concatenate(margins)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    return score.asNondeterministic()(as_column(text).cast("string"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_word_shapes(words: TokenizedTexts, row_ids: np.ndarray) -> np.ndarray:
    """Hash each word's shape: first and last byte class, length, and whether it repeats one of the previous two."""
    shapes = _BYTE_SHAPES[words.first_bytes] << 16 | _BYTE_SHAPES[words.last_bytes] << 8
    shapes |= words.lengths.clip(max=_MAX_SHAPE_LENGTH).astype(np.uint64)
    for lag in (2, 1):
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        shapes[lag:][is_repeat] = lag
    return mix(shapes)


def _extract_features(texts: pa.Array, bits: int, max_n: int) -> _SparseRows:
    """Build L2-normalised hashed n-gram features (sqrt of relative frequency), plus a trailing bias column of ones."""
    words = split_words(texts)
    row_ids = offsets_to_segment_ids(words.offsets).astype(np.uint64)
    packed_keys = [np.arange(len(texts), dtype=np.uint64) << 32 | 2**bits]
    for token_hashes in (words.hashes, _hash_word_shapes(words, row_ids)):
        ngrams = token_hashes
        for n in range(max_n):
            ngrams = extend_hashes(ngrams[:-1], token_hashes[n:]) if n else ngrams
            packed_keys.append(
                (row_ids[n:] << 32 | ngrams >> (64 - bits))[
                    row_ids[n:] == row_ids[: len(ngrams)]
                ]
            )
    packed_keys = np.concatenate(packed_keys)
    packed_keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(packed_keys))
    row_ids = (packed_keys[run_starts] >> 32).astype(np.intp)
    columns = packed_keys[run_starts].astype(np.uint32).astype(np.intp)
    counts = np.diff(run_starts, append=len(packed_keys))
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    values = np.sqrt(
        counts / np.add.reduceat(counts, offsets[:-1])[row_ids], dtype=np.float32
    )
    values[offsets[1:] - 1] = 1
    return _SparseRows(columns, values, offsets)


def _iter_examples(
    shard: pa.Table, bits: int, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in shard["text"].chunks:
        for text_slice in iter_text_slices(texts):
            rows = _extract_features(text_slice, bits, max_n)
            yield from zip(
                np.split(rows.columns, rows.offsets[1:-1]),
                np.split(rows.values, rows.offsets[1:-1]),
            )


def _train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    bits: int,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Run FTRL-Proximal with one update per example, solving each weight in closed form from its z and n sums."""
    z_acc, sqrt_n_acc = np.zeros((2, 2**bits + 1))

    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    for _ in range(max(ftrl.epochs, ftrl.min_updates // len(examples))):
        for (columns, values), label in zip(examples, labels):
            z, sqrt_n = z_acc[columns], sqrt_n_acc[columns]
            weights = solve_weights(z, sqrt_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            sqrt_n_acc[columns] = new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z_acc[columns] = z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights
    return solve_weights(z_acc, sqrt_n_acc)

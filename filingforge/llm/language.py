"""Identify languages by kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, normalised so that
self-similarity is 1 (Popescu and Ionescu, 2013). The Nyström approximation restricts each language's
one-versus-rest regression to a fixed number of landmark texts, so training reduces to aggregating per-partition
sums, and the model size is independent of the corpus size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from filingforge.llm.arrays import (
    SLICE_BYTES,
    list_array_to_matrix,
    extend_hashes,
    matrix_to_list_array,
    mix,
    sizes_to_offsets,
    lookup_vocab_indices,
    mark_run_starts,
    iter_text_slices,
)
from filingforge.llm.frames import bounded_sample, sanitize_utf8
from filingforge.session import materialize

UNDETERMINED = "und"

# Minimum and maximum passage length, in characters, for landmarks and for short training excerpts.
LANDMARK_LENGTHS = (16, 2048)
EXCERPT_LENGTHS = (8, 256)
TRAINING_TASKS = 16

# Every language needs a landmark, and the driver solves one equation per landmark.
MAX_LANGUAGES = 4096

# If n-grams x languages is within this limit, landmarks are folded into per-n-gram weights for faster scoring.
MAX_FOLDED_WEIGHTS = 2**23

# Each n-gram in a batch is packed into one integer: its hash in the high bits and its row index in the low bits.
_ROW_BITS = 7
_BLOCK_COLUMNS = 4096


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    Attributes:
        vocabulary: sorted hashes of the landmark n-grams; at most landmark count x length x ``max_n`` entries.
        weights: one column per language. If ``landmarks`` is set, these are the per-landmark coefficients. Otherwise
            there is one row per n-gram (the landmark presence matrix times the coefficients), so multiplying a text's
            presence vector by it gives the weighted sum of the text's kernel values over all landmarks.
    """

    languages: list[str]
    max_n: int
    vocabulary: np.ndarray
    weights: np.ndarray
    landmarks: "_Landmarks | None" = None

    def responses(self, presence: "_Presence") -> np.ndarray:
        """Return the regression output for each text and language."""
        if self.landmarks:
            return self.landmarks.kernel(presence) @ self.weights
        return _sparse_matmul(
            presence, self.vocabulary, self.weights.__getitem__, len(self.languages)
        )


class _Presence(NamedTuple):
    """A sparse binary text-by-n-gram matrix in COO format, sorted by column, with the L2 norm of each row."""

    grams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    norms: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    max_per_language: int = 2000,
    landmarks: int = 512,
    landmark_lengths: tuple[int, int] = LANDMARK_LENGTHS,
    excerpt_lengths: tuple[int, int] = EXCERPT_LENGTHS,
    max_n: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on a hash-based sample of at most ``max_per_language`` distinct texts per language.

    Each text is used both in full and as a short excerpt, so the model also learns to classify short inputs.
    Rows with a null language or no letters are dropped before sampling; if no rows remain, the model has no
    languages. Texts are deduplicated, and other columns are ignored.

    Args:
        landmarks: number of landmarks, increased if needed so that every language has at least one.
        landmark_lengths: minimum and maximum landmark length, which bounds the model size.
        excerpt_lengths: minimum and maximum excerpt length.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    input_df = docs.select(
        sanitize_utf8(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    valid_df = (
        input_df.filter("lang IS NOT NULL")
        .filter(col("text").rlike(r"\p{L}"))
        .withColumn("key", xxhash64("text"))
    )
    counts_df = materialize(
        valid_df.groupBy("lang").agg(count_distinct("key").alias("population"))
    )
    if (language_count := counts_df.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has {language_count} values, but a model holds {MAX_LANGUAGES} languages at most"
        )
    with_counts_df = valid_df.join(broadcast(counts_df), "lang")
    sample_df = materialize(
        bounded_sample(
            with_counts_df, "key", max_per_language, col("population"), ["lang"]
        )
    )
    passages = sample_df.select(
        "rank_no", "lang", _sample_passage(*landmark_lengths).alias("text")
    )
    passages = (
        passages.orderBy("rank_no", "lang")
        .limit(max(landmarks, language_count))
        .toArrow()
    )
    languages = sorted(set(passages["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], max_n, np.empty(0, np.uint64), np.empty((1, 0)))

    basis = _Landmarks.of(passages["text"].combine_chunks(), max_n)
    examples_df = sample_df.select(
        "lang", explode(array("text", _sample_passage(*excerpt_lengths))).alias("text")
    )
    gram_matrix, rhs = np.hsplit(
        _normal_equations(examples_df, basis, languages), [len(passages)]
    )
    landmark_kernel = np.vstack(list(basis.kernels(passages["text"].combine_chunks())))
    coefficients = (
        np.linalg.pinv(
            gram_matrix + ridge * landmark_kernel, rcond=1e-12, hermitian=True
        )
        @ rhs
    )
    if len(basis.vocabulary) * len(languages) > MAX_FOLDED_WEIGHTS:
        return LanguageModel(languages, max_n, basis.vocabulary, coefficients, basis)
    return LanguageModel(languages, max_n, basis.vocabulary, basis.fold(coefficients))


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` of the full ``text`` and a ``score`` in [0, 1], without a shuffle.

    The score is the top language's share of all responses. It is also low when every response is low, such as for an
    unknown script. Ties resolve to the first language in code point order. Returns 'und' with score 0 if the text is
    null or has no letters, or if the model has no languages.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("lang STRING, score DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        predictions, scores = [], []
        for presence in _iter_presence_matrices(texts, model.max_n):
            responses = model.responses(presence)
            is_blank = presence.norms == 0
            predictions.append(
                np.column_stack(
                    [responses, np.where(is_blank, np.inf, -np.inf)]
                ).argmax(axis=1)
            )
            clipped = responses.clip(0)
            scores.append(clipped.max(axis=1, initial=0) / clipped.sum(axis=1).clip(1))
        fields = [
            labels.take(np.concatenate(predictions)),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return identify.asNondeterministic()(sanitize_utf8(text))


def _sample_passage(min_length: int, max_length: int) -> Column:
    """Sample a substring of ``text``, deriving its offset and log-uniform length from hashes of the text."""
    length_draw, offset_draw = (
        pmod(xxhash64("text", lit(max_length + salt)), 2**30) / 2**30 for salt in (0, 1)
    )
    length = (min_length * F.pow(max_length / min_length, length_draw)).cast("int")
    start = (offset_draw * greatest(F.length("text") - length, lit(0))).cast("int")
    return substring("text", start + 1, length)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[mark_run_starts(values)]


def _iter_presence_matrices(texts: pa.Array, max_n: int) -> Iterator[_Presence]:
    for chunk in iter_text_slices(texts):
        for start in range(0, len(chunk), 2**_ROW_BITS):
            yield _build_presence_matrix(chunk[start : start + 2**_ROW_BITS], max_n)


def _build_presence_matrix(texts: pa.Array, max_n: int) -> _Presence:
    """Build the n-gram presence matrix from each text's lowercased words (runs of letters, padded with spaces)."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    ends = sizes_to_offsets([len(text) for text in padded])[1:]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    packed_ngrams = np.empty(0, np.uint64)
    for start in range(0, len(code_points), SLICE_BYTES):
        block = code_points[start : start + SLICE_BYTES + max_n]
        is_letter = np.strings.isalpha(block.view("<U1"))
        symbols = (block * is_letter + 1).astype(np.uint64)
        rows = np.repeat(
            np.arange(len(ends), dtype=np.uint64),
            np.diff((ends - start).clip(0, len(block)), prepend=0),
        )
        hashes = mix(symbols)
        is_valid = is_letter
        entries = [packed_ngrams]
        for n in range(1, max_n + 1):
            entries.append((hashes << _ROW_BITS | rows[: len(hashes)])[is_valid])
            is_valid = (
                is_valid[:-1] | is_valid[1:]
                if n == 1
                else is_valid[:-1] & is_letter[n - 1 : -1]
            )
            hashes = extend_hashes(hashes[:-1], symbols[n:]) if n < max_n else hashes
        packed_ngrams = _sorted_unique(np.concatenate(entries))
    ngrams = packed_ngrams >> _ROW_BITS
    rows = (packed_ngrams & (2**_ROW_BITS - 1)).astype(np.intp)
    is_first = mark_run_starts(ngrams)
    return _Presence(
        ngrams[is_first],
        rows,
        np.cumsum(is_first) - 1,
        np.sqrt(np.bincount(rows, minlength=len(texts))),
    )


def _sparse_matmul(
    presence: _Presence,
    vocabulary: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Multiply the row-normalised presence matrix by a matrix whose rows ``get_rows`` returns by vocabulary index.

    Its entries are integer multiples of a power of two, so the sums are exact regardless of how texts are batched.
    """
    indices = lookup_vocab_indices(vocabulary, presence.grams)
    product = np.zeros((len(presence.norms), width))
    for start in range(0, len(indices), _BLOCK_COLUMNS):
        right = get_rows(indices[start : start + _BLOCK_COLUMNS])
        entries = slice(
            *np.searchsorted(presence.columns, [start, start + _BLOCK_COLUMNS])
        )
        left = np.zeros((len(product), len(right)), right.dtype)
        left[presence.rows[entries], presence.columns[entries] - start] = 1
        product += left @ right
    return product / presence.norms.clip(1)[:, None]


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.round(values * 2**bits) / 2**bits


class _Landmarks(NamedTuple):
    """The bit-packed landmark presence matrix: one row per ``vocabulary`` n-gram, plus a zero out-of-vocabulary row."""

    max_n: int
    vocabulary: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_n: int) -> "_Landmarks":
        ngram_sets = [
            _build_presence_matrix(texts[index : index + 1], max_n).grams
            for index in range(len(texts))
        ]
        vocabulary = _sorted_unique(np.concatenate(ngram_sets))
        bits = np.zeros((len(vocabulary) + 1, -(-len(texts) // 8)), np.uint8)
        for index, ngrams in enumerate(ngram_sets):
            bits[lookup_vocab_indices(vocabulary, ngrams), index // 8] |= (
                0x80 >> index % 8
            )
        return cls(
            max_n,
            vocabulary,
            bits,
            np.sqrt([max(len(ngrams), 1) for ngrams in ngram_sets]),
        )

    def rows_at(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[indices], axis=1, count=len(self.norms)).astype(
            np.float32
        )

    def kernel(self, presence: _Presence) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _sparse_matmul(presence, self.vocabulary, self.rows_at, len(self.norms))
            / self.norms
        )

    def kernels(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Compute the kernel matrix for any number of texts, in row blocks."""
        return map(self.kernel, _iter_presence_matrices(texts, self.max_n))

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = coefficients / self.norms[:, None]
        starts = range(0, len(self.bits), _BLOCK_COLUMNS)
        weights = [
            self.rows_at(slice(start, start + _BLOCK_COLUMNS)) @ scaled
            for start in starts
        ]
        return _quantize(np.vstack(weights), 30)


def _normal_equations(
    examples_df: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-hot language labels."""
    num_landmarks = len(basis.norms)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            # Quantized kernel values sum exactly, so the model does not depend on how the examples are partitioned.
            kernels = _quantize(np.vstack(list(basis.kernels(batch["text"]))), 16)
            one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            sums += kernels.T @ np.hstack([kernels, one_hot_labels])
        yield pa.record_batch(
            [np.arange(num_landmarks), matrix_to_list_array(sums)], ["row", "sums"]
        )

    partials_df = examples_df.repartition(TRAINING_TASKS).mapInArrow(
        compute_partial_sums, "row LONG, sums ARRAY<DOUBLE>"
    )
    sum_expr = "aggregate(collect_list(sums), array(0D), (sums, more) -> zip_with(sums, more, (a, b) -> nvl(a, 0) + b))"
    return list_array_to_matrix(
        partials_df.groupBy("row")
        .agg(expr(sum_expr).alias("sums"))
        .toArrow()
        .sort_by("row")["sums"]
    )

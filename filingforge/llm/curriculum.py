"""Mix data sources according to target weights that vary during training.

Each source has a piecewise-linear weight schedule, with evenly spaced knots from the start of training (0) to the end
(1). The schedule's integral determines how many words the source contributes, and its cumulative integral determines
how many should have been consumed at any point. Each source is read as a single stream of shuffled epochs. Inverting
the cumulative integral at a document's offset in that stream gives the document's position in training.

The order depends only on the sampled rows, so ``compute_training_order`` can recover it from a mixed table regardless
of how the table was stored. Planning shuffles only ids and sizes, and all ordering uses range-partitioned sorts, so
sources can be arbitrarily large.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from filingforge.llm.frames import row_key, row_as_struct
from filingforge.operators.lookup import has_hot_keys, lookup_join
from filingforge.operators.ordered import (
    group_total,
    with_window_measures,
    position,
    preceding_total,
)
from filingforge.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_KEY_COLUMNS = ["key_hash", "text_hash"]


class DataMixture(NamedTuple):
    """Result of ``mix_sources``.

    Attributes:
        documents: the document sizes, joined with their source's ``source_size`` and ``target`` in words.
        order: one row per sample (one occurrence of a document), with the document size columns, ``epoch`` (0-based
            index among samples of identical rows), ``position`` (training progress, from 0 to 1) and ``step`` (0-based
            rank among all samples).
    """

    documents: DataFrame
    order: DataFrame


def _build_row_key(key: str, source: str, text: str) -> list[Column]:
    return row_key(struct(key, source), text)


def compute_document_sizes(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Return each row's ``key``, ``source``, ``size`` in words and a unique ``row_no``, scanning the texts once.

    Null text has size 0, and keys may be null. Duplicate rows are separate documents. Other columns are ignored.
    """
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        col(key).alias("key"),
        col(source).alias("source"),
        word_count.alias("size"),
        *_build_row_key(key, source, text),
    )
    return materialize(doc_sizes.withColumn("row_no", monotonically_increasing_id()))


def mix_sources(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataMixture:
    """Determine how often and when each document from ``compute_document_sizes`` is sampled for training.

    The budget is allocated in proportion to the integrals of the schedules. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed to the others by weight. Documents are never split. Once a
    document would exceed the target, the shortest remaining ones in the epoch fill the gap, so a source misses its
    target by at most half of such a document. The result is deterministic for the same rows and seed.

    Null is treated as a regular source. Sources without a schedule and documents without words are never sampled.
    Ties in position are broken by document hash. Empty input returns an empty mixture.

    Args:
        schedules: one row per ``source``, with a ``weights`` array of one or more weights. Null and negative
            weights are treated as 0.
        budget: the number of words to sample, as a multiple of the total word count.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be 1 at least"
        )
    sources = _allocate_budget(
        _integrate_schedules(doc_sizes, schedules), budget, max_epochs
    )
    documents = lookup_join(
        _add_null_safe_key(doc_sizes),
        sources.drop("source"),
        "source_key",
        spread="row_no",
    )
    epochs = sequence(
        lit(0), least(ceil(try_divide("target", "source_size")), lit(max_epochs)) - 1
    )
    candidates = documents.filter("size > 0 AND target > 0").withColumn(
        "epoch", explode(epochs)
    )
    samples = _add_stream_offsets(candidates, seed).filter("offset + size / 2 < target")
    return DataMixture(
        documents.select(*doc_sizes.columns, "source_size", "target"),
        _schedule_samples(samples, sources, seed),
    )


def compute_training_order(
    doc_sizes: DataFrame, schedules: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute ``DataMixture.order`` for data that is already mixed, such as the output of ``arrange``.

    Each row from ``compute_document_sizes`` is one sample. Rows without words or a schedule have no position and sort last.
    """
    return _schedule_samples(
        doc_sizes, _integrate_schedules(doc_sizes, schedules), seed
    )


def join_training_order(
    docs: DataFrame,
    order: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Join each sample in ``order`` to its document, returning the ``row`` struct, ``epoch`` and ``step``."""
    unique_docs = docs.select(
        row_as_struct(docs), *_build_row_key(key, source, text)
    ).dropDuplicates(_ROW_KEY_COLUMNS)
    samples = order.select(*_ROW_KEY_COLUMNS, "epoch", "step")
    # Spreading hot keys across partitions costs an extra shuffle of the texts, so only do it when the join is skewed.
    is_skewed = has_hot_keys(samples, _ROW_KEY_COLUMNS)
    joined = (
        lookup_join(samples, unique_docs, _ROW_KEY_COLUMNS, "inner", spread="step")
        if is_skewed
        else samples.join(unique_docs, _ROW_KEY_COLUMNS)
    )
    return joined.select("row", "epoch", "step")


def arrange(
    docs: DataFrame,
    mixture: DataMixture,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, one per sample in ``mixture``, globally sorted into training order."""
    return (
        join_training_order(docs, mixture.order, key, source, text)
        .orderBy("step")
        .select("row.*")
    )


def _schedule_samples(samples: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Concatenate each source's samples in shuffled epochs and map each sample's midpoint to a training position."""
    projected = samples.select("row_no", "key", "source", "size", *_ROW_KEY_COLUMNS)
    with_copy_number = with_window_measures(
        projected, _ROW_KEY_COLUMNS, ["row_no"], copy=position()
    )
    shuffle_order = [
        "epoch",
        xxhash64(*_ROW_KEY_COLUMNS, "epoch", lit(seed)),
        *_ROW_KEY_COLUMNS,
    ]
    with_epoch = with_copy_number.withColumn("epoch", col("copy") - 1)
    streams = with_window_measures(
        with_epoch,
        ["source"],
        shuffle_order,
        offset=preceding_total("size"),
        total=group_total("size"),
    )
    weight_curves = sources.select("source_key", "weights", "areas", "weight")
    joined = lookup_join(
        _add_null_safe_key(streams), weight_curves, "source_key", spread="row_no"
    )
    joined = joined.withColumn(
        "share", expr("if(size > 0, (offset + size / 2) / total, NULL)")
    )
    with_position = joined.select(
        *projected.columns,
        "epoch",
        _invert_cumulative_share(col("share")).alias("position"),
    )
    order = with_window_measures(
        with_position,
        [],
        [asc_nulls_last("position"), *_ROW_KEY_COLUMNS, "epoch"],
        step=position(),
    )
    return order.withColumn("step", col("step") - 1)


def _add_stream_offsets(samples: DataFrame, seed: int) -> DataFrame:
    """Add each sample's word ``offset`` in its source's stream: shuffled while within the target, then shortest first."""
    shuffle_order = [
        "epoch",
        xxhash64(*_ROW_KEY_COLUMNS, "epoch", lit(seed)),
        *_ROW_KEY_COLUMNS,
        "row_no",
    ]
    streams = materialize(
        with_window_measures(
            samples, ["source"], shuffle_order, offset=preceding_total("size")
        )
    )
    within_target = expr("offset + size <= target")
    cutoffs = materialize(
        streams.filter(~within_target)
        .groupBy("source_key")
        .agg(F.min("offset").alias("filled"))
    )
    overflow = lookup_join(
        streams.filter(~within_target).drop("offset"),
        cutoffs,
        "source_key",
        spread="row_no",
    )
    fill_candidates = overflow.filter("filled + size / 2 < target")
    tail_samples = with_window_measures(
        fill_candidates,
        ["source"],
        ["size", *shuffle_order],
        rest=preceding_total("size"),
    )
    return streams.filter(within_target).union(
        tail_samples.withColumn("offset", expr("filled + rest")).select(
            *streams.columns
        )
    )


def _add_null_safe_key(df: DataFrame) -> DataFrame:
    """Add ``source_key``, a null-safe join key for ``source``."""
    return df.withColumn("source_key", struct("source"))


def _integrate_schedules(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, ``weights``, cumulative integral (``areas``) and total integral (``weight``)."""
    clamped = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    knots = _add_null_safe_key(schedules).select(
        "source_key",
        when(size(clamped) == 1, concat(clamped, clamped)).otherwise(clamped),
    )
    source_sizes = _add_null_safe_key(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    trapezoids_sql = "zip_with(slice(weights, 1, size(weights) - 1), slice(weights, 2, size(weights)), (a, b) -> a + b)"
    accumulate_sql = "(areas, twice) -> array_append(areas, element_at(areas, -1) + twice / 2 / (size(weights) - 1))"
    return materialize(
        source_sizes.join(knots.toDF("source_key", "weights"), "source_key", "left")
        .withColumn("weights", expr("if(size(weights) > 0, weights, array(0D, 0D))"))
        .withColumn(
            "areas", expr(f"aggregate({trapezoids_sql}, array(0D), {accumulate_sql})")
        )
        .withColumn("weight", element_at("areas", -1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: increase the words per unit weight until uncapped sources cover the remaining budget."""
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        # Sum integers and decimals so that the result does not depend on row order.
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_words_per_weight = (
            (total_words * budget - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _invert_cumulative_share(share: Column) -> Column:
    """Return the training position at which a source reaches ``share`` of its target (quadratic between knots)."""
    target_area = share * col("weight")
    num_intervals = size("weights") - 1
    knot_index = size(F.filter("areas", lambda area: area < target_area)) - 1
    start_weight = get("weights", knot_index)
    end_weight = get("weights", knot_index + 1)
    remaining_area = (target_area - get("areas", knot_index)) * num_intervals
    sqrt_discriminant = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        knot_index + 2 * remaining_area / (start_weight + sqrt_discriminant)
    ) / num_intervals

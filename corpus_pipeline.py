"""Convert raw documents to token ids in training order: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.

Each stage takes a session, the previous stage's output, and the input table directory. All stages but the last
preserve the input columns. ``run_pipeline`` materializes each intermediate result to shared storage, so losing an
executor recomputes at most part of one stage. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from filingforge.llm.curriculum import (
    arrange,
    compute_document_sizes,
    compute_training_order,
    join_training_order,
)
from filingforge.llm.frames import row_as_struct
from filingforge.llm.language import fit_language_model, identify_language
from filingforge.llm.pieces import load_piece_model, sample_pieces
from filingforge.llm.queries import (
    flatten_pieces,
    read,
    assign_tier_schedules,
    build_tiered_mix,
)
from filingforge.llm.repeats import remove_repeats
from filingforge.llm.simhash import drop_near_duplicates
from filingforge.session import build_session, materialize, eager_shuffle_cleanup

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and overwrite ``lang`` with each document's prediction.

    Drops texts that are null, contain no letters or score below ``MIN_LANGUAGE_SCORE``. If no document is labelled,
    there is no training data, so every text containing a letter is kept. Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = docs.select(
        row_as_struct(docs), identify_language("text", model).alias("found")
    )
    confident_predictions = predictions.filter(col("found.score") >= MIN_LANGUAGE_SCORE)
    return confident_predictions.select(
        col("row").withField("lang", col("found.lang")).alias("row")
    ).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document with the lowest id per cluster.

    Documents are linked if their SimHashes over three-word shingles are within Hamming distance 3. Duplicate rows
    share a cluster, as do all texts without words, including nulls.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any duplicated 200-byte substring and recompute ``n_chars``.

    Drops documents whose remaining text is null, empty or only whitespace.
    """
    deduplicated = remove_repeats(docs, window=200)
    return deduplicated.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_in_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to three times according to the curriculum and return the rows in training order.

    Null counts as a regular source, duplicate rows are separate documents, and texts without words are dropped.
    Sources with no sampled documents are excluded from the tier schedule, since the next stage cannot see them.
    """
    mix = build_tiered_mix(docs)
    if (
        not mix.documents.select("source")
        .subtract(mix.order.select("source"))
        .isEmpty()
    ):
        mix = mix._replace(
            order=compute_training_order(mix.order, assign_tier_schedules(mix.order))
        )
    return arrange(docs, mix)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled token ids for each row, with its training ``position`` and its ``epoch`` among its copies.

    Both values match the mixing stage and are independent of the input row order, so ``docs`` can be safely rewritten.
    Sampling is keyed by document id and epoch, so each copy is segmented independently. Texts without words sort
    last, and a null text yields null ids.
    """
    pieces = sample_pieces(
        "row.text", struct("row.doc_id", "epoch"), load_piece_model()
    )
    doc_sizes = compute_document_sizes(docs)
    ordered_docs = join_training_order(
        docs, compute_training_order(doc_sizes, assign_tier_schedules(doc_sizes))
    ).withColumnRenamed("step", "position")
    encoded = ordered_docs.select(
        "position",
        "row.doc_id",
        "epoch",
        "row.lang",
        "row.source",
        pieces.alias("pieces"),
    )
    return flatten_pieces(encoded)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_in_training_order),
    ("sentencepiece", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Fails fast if the tokenizer is missing."""
    load_piece_model()
    docs = read(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids in training order."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.folder).write.parquet(arguments.output)

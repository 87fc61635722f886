"""Queries that run each operator with its production settings on full tables in a ``NAME.parquet`` data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    length,
    lit,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from filingforge.llm.cross_entropy import cross_entropy_difference
from filingforge.llm.curriculum import DataMixture, mix_sources, compute_document_sizes
from filingforge.llm.hnsw import build_index, search_index
from filingforge.llm.infilling import fill_in_middle
from filingforge.llm.kdtree import exact_top_k
from filingforge.llm.language import fit_language_model, identify_language
from filingforge.llm.minhash import jaccard_groups
from filingforge.llm.pieces import load_piece_model, sample_pieces
from filingforge.llm.quality import fit_quality_model, quality_score
from filingforge.llm.repeats import find_repeated_spans
from filingforge.llm.simhash import near_duplicate_groups
from filingforge.llm.tag_paths import extract_main_text
from filingforge.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from filingforge.operators.ordered import with_window_measures, position
from filingforge.session import materialize

# Mixture weights for the three source tiers at the start, middle and end of training. The weights start equal,
# always sum to 6, and average 1, 2 and 3 over training.
TIER_SCHEDULES = ((2.0, 0.75, 0.5), (2.0, 2.0, 2.0), (2.0, 3.25, 3.5))

NEIGHBOURS = 10
QUERY_EVERY = 100
QUANTISATION = 1024
QUALITY_THRESHOLD = 0.3

# Scale (steps per unit) and offset of the integer grid that embeddings are quantised to before whitening.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000
WHITENED_COMPONENTS = 16


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def assign_tier_schedules(doc_sizes: DataFrame) -> DataFrame:
    """Assign the three tier schedules to sources round-robin, in code point order with nulls last."""
    sources = with_window_measures(
        doc_sizes.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        number=position(),
    )
    tiers = array(*[lit(list(schedule)) for schedule in TIER_SCHEDULES])
    weights = get(tiers, ((col("number") - 1) % len(TIER_SCHEDULES)).cast("int"))
    return sources.select("source", weights.alias("weights"))


def build_tiered_mix(docs: DataFrame) -> DataMixture:
    """Build a data mixture with the same word count as ``docs``, weighted by ``assign_tier_schedules``."""
    doc_sizes = compute_document_sizes(docs)
    return mix_sources(doc_sizes, assign_tier_schedules(doc_sizes))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, words ``taken``, and training steps and positions."""
    mix = build_tiered_mix(read(spark, data_dir, "documents"))
    doc_usage = mix.order.groupBy("row_no").agg(
        F.sum("size").alias("taken"),
        sort_array(collect_list(struct("step", "position"))).alias("uses"),
    )
    return mix.documents.join(doc_usage, "row_no", "left").selectExpr(
        "key AS doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "coalesce(uses.step, array()) AS steps",
        "coalesce(uses.position, array()) AS positions",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    prediction = identify_language(
        "text", fit_language_model(docs.filter(~is_held_out))
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector with HNSW, excluding self-matches and zero vectors."""
    vectors = (
        read(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .filter("exists(embedding, x -> x != 0)")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    neighbours = search_index(materialize(build_index(vectors)), queries, NEIGHBOURS)
    return neighbours.selectExpr(
        "query_id", "rank", "id AS vec_id", "distance AS score"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, find the top ten others by inner product, after flooring to multiples of 1/1024."""
    embeddings = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = embeddings.filter(
        "forall(embedding, x -> abs(x) < double('Infinity'))"
    ).selectExpr(
        "vec_id",
        f"transform(embedding, x -> floor({QUANTISATION} * double(x))) AS embedding",
    )
    neighbours = exact_top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the documents are ``held_out`` of training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = read(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    return near_duplicate_groups(read(spark, data_dir, "documents")).selectExpr(
        "key AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component AS component_id",
    )


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between ``benchmark`` and the corpus. Lower is more in-domain."""
    scores = cross_entropy_difference(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return scores.withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    return find_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "row.doc_id AS doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document, seeded by its id, and report whether it decodes losslessly."""
    pieces = sample_pieces("text", "doc_id", load_piece_model(model_path))
    return flatten_pieces(
        read(spark, data_dir, "documents").select("doc_id", pieces.alias("pieces"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and the smallest id in its connected component (Jaccard >= 0.85)."""
    groups = jaccard_groups(
        read(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )
    return groups.selectExpr(
        "key AS doc_id",
        "n_shingles",
        "component AS component_id",
        "key <=> component AS kept",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and the restored text."""
    fim_docs = read(spark, data_dir, "documents").select(
        "doc_id", fill_in_middle("text", "doc_id").alias("arranged")
    )
    return fim_docs.select("doc_id", "arranged.*").selectExpr(
        "doc_id",
        "n_tokens AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha256 AS output_sha256",
        "restored_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each vector to an integer grid and return its whitened coordinates on the first sixteen components.

    The model is fitted on the ``n`` distinct grid points. ``deviation`` is the exact squared distance from their
    mean, times n squared, or null if that overflows a long. Vectors outside the grid's range produce no rows.
    """
    quantise_sql = f"if(abs(double(x)) < {2.0**62 / GRID_STEPS}D, floor({GRID_STEPS} * double(x)) + {GRID_OFFSET}, NULL)"
    points = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_sql}) AS point"
    )
    distinct_points = materialize(
        points.select("point").filter(is_valid_vector("point")).distinct()
    )
    model = fit_whitening(distinct_points, "point", WHITENED_COMPONENTS)

    count, sums = model.centre
    # Compute n x - S as n (x - S div n) - S mod n, so intermediate values overflow only if the result does.
    means = array(*[lit(list(divmod(total, count))) for total in sums]).cast(
        "array<array<long>>"
    )
    n = lit(count).cast("long")

    def centre_and_scale(value: Column, mean: Column) -> Column:
        return try_subtract(try_multiply(n, try_subtract(value, mean[0])), mean[1])

    scaled_diffs = zip_with("point", means, centre_and_scale)
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened = points.select(
        "vec_id",
        deviation.alias("deviation"),
        whiten(spark, "point", model).alias("coordinates"),
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(coordinates) AS (place, whitened)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error(distinct_points, model, "point")).alias("identity_error"),
    )


def flatten_pieces(encoded: DataFrame) -> DataFrame:
    """Flatten the ``pieces`` struct into ``token_ids``, ``n_tokens`` (0 for null text) and ``is_lossless``."""
    columns = {
        "token_ids": col("pieces.ids"),
        "n_tokens": coalesce(array_size("pieces.ids"), lit(0)).cast("long"),
        "is_lossless": col("pieces.is_lossless"),
    }
    return encoded.withColumns(columns).drop("pieces")

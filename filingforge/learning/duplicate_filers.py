"""Find filer codes that belong to the same entity.

Blocking avoids an all-pairs comparison. Every name a filer has used yields a set of blocking keys, built so that two
spellings one typo apart share a key. Keys only generate candidates. Records that share a key are paired if they also
share evidence needed to reach the score threshold, and are then scored on the full name and address. Matching links
are pruned and clustered by transitive closure, without ever merging two different corporate numbers.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
)

from filingforge.analytics.filers import CORPORATE_NUMBER_PATTERN
from filingforge.functions.text import (
    NON_ALPHANUMERIC_PATTERN,
    character_bigrams,
    normalize_for_matching,
    normalize_nfkc,
)
from filingforge.operators.graphs import connected_components, to_undirected_edges
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import salted_join, key_sizes, lookup_join
from filingforge.session import materialize, shuffle_partitions
from filingforge.sources.tables import read_tables

# Legal forms and their abbreviations, after NFKC normalisation and lowercasing.
LEGAL_FORM_PATTERN = r"株式会社|有限会社|合同会社|\((株|有|同)\)|\b(co|corp|corporation|inc|ltd|limited|llc|l\.?p)\b"
POSTCODE_PATTERN = r"〒\s*\d{3}-?\d{4}|^\d{3}-\d{4}"
NUMERAL_CHARS = "0-9〇一二三四五六七八九十"

MIN_SCORE = 0.72

# An entity is flagged for review if any member's best link scores below this threshold.
HIGH_CONFIDENCE_SCORE = 0.85

# Profiles that share a key are compared in blocks of about this size, to spread a common name over many tasks.
BLOCK_SIZE = 200

# All columns used for blocking and scoring. Records with equal values share a profile, which is compared only once.
_COMPARISON_COLUMNS = [
    "corporate_number",
    "is_corporation",
    "name",
    "kana",
    "english",
    "place",
    "house",
    "capital",
    "trade",
]

# Base support when both addresses are present, and the weight of their squared similarity, which is added to it.
_ANY_ADDRESS, _ADDRESS_WEIGHT = 0.45, 1.5

# Scales name similarity by how well the other fields agree. If either address is missing, the name is strong evidence
# only for corporations. Different addresses need other matching fields to be accepted as a relocation.
_SUPPORT_SCORE_SQL = f"""least(1D, CASE WHEN address_similarity IS NOT NULL
                              THEN least(1D, {_ANY_ADDRESS} + {_ADDRESS_WEIGHT} * pow(address_similarity, 2))
                              WHEN ours.is_corporation OR theirs.is_corporation THEN 0.85 ELSE 0.5 END
                         + if(ours.capital = theirs.capital, 0.3, 0) + if(ours.trade = theirs.trade, 0.15, 0))"""

# Unless an address is missing, a pair must match on one of these to get more support than similar streets alone give.
_EVIDENCE_COLUMNS = ("house", "capital", "trade")
_MAX_SCORE_WITHOUT_EVIDENCE = 0.7

# Identifies a pair of blocks within one bucket (``room``). Each block pair is compared in a single task.
_BLOCK_PAIR_KEYS = ["room", "our_block", "their_block"]

# Score columns reported for each link, in the sort order used to select the best link.
_SCORE_COLUMNS = ["score", "name_similarity", "address_similarity", "numerals_differ"]


def _entries(raw_companies: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return one row per filer code and distinct name in the master or listings, enriched with master attributes."""

    def validate_corporate_number(value: Column) -> Column:
        return when(value.rlike(CORPORATE_NUMBER_PATTERN), value)

    listings = raw_documents.filter("filer_code IS NOT NULL").groupBy(
        "filer_code", "filer_name", "jcn"
    )
    listings = materialize(listings.agg(F.max("fetch_date").alias("fetch_date")))
    latest_numbers = max_row_per_group(
        listings.filter(validate_corporate_number(col("jcn")).isNotNull()),
        ["filer_code"],
        ["fetch_date", "jcn"],
    )
    names = (
        raw_companies.select("filer_code", "filer_name")
        .union(listings.select("filer_code", "filer_name"))
        .distinct()
    )
    filers = names.join(raw_companies.drop("filer_name"), "filer_code", "left").join(
        latest_numbers, "filer_code", "left"
    )

    def normalize_name(column: str) -> Column:
        abbreviated = regexp_replace(column, "ホールディングス?|holdings?", "hd")
        return nullif(
            regexp_replace(
                abbreviated, f"{LEGAL_FORM_PATTERN}|{NON_ALPHANUMERIC_PATTERN}|ー", ""
            ),
            lit(""),
        )

    normalized_address = regexp_replace(
        regexp_replace("place", POSTCODE_PATTERN, ""),
        r"(?<=\d)(丁目|番地?|[‐―−ー])(?=\d)",
        "-",
    )
    text_columns = {
        "name": "filer_name",
        "place": "address",
        "kana": "filer_name_kana",
        "english": "filer_name_en",
    }
    records = filers.withColumns(
        {alias: normalize_for_matching(name) for alias, name in text_columns.items()}
    ).select(
        "filer_code",
        "filer_name",
        "address",
        coalesce(
            validate_corporate_number(normalize_nfkc("corporate_number")), "jcn"
        ).alias("corporate_number"),
        col("name").rlike(LEGAL_FORM_PATTERN).alias("is_corporation"),
        *[normalize_name(name).alias(name) for name in ("name", "kana", "english")],
        nullif(
            regexp_replace(normalized_address, r"(?<=\d)(番地?|号)(?!\S)|[\s,.]", ""),
            lit(""),
        ).alias("place"),
        regexp_substr(normalized_address, lit(r"\d+(-\d+)*")).alias("house"),
        trim("capital").alias("capital"),
        concat("industry", regexp_substr("fiscal_year_end", lit(r"\d+"))).alias(
            "trade"
        ),
    )
    return records.withColumn(
        "profile", unhex(sha2(to_json(struct(*_COMPARISON_COLUMNS)), 256))
    )


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return one row per ``profile``, with its blocking ``keys`` and its filers' ``first_code`` and ``last_code``."""
    name_variants = "array_union(array(name), transform(sequence(1, length(name)), i -> overlay(name, '', i, 1)))"
    key_exprs = [
        "array(corporate_number)",
        name_variants,
        f"transform({name_variants}, spelling -> spelling || '@' || house)",
        "array(name, name || '@' || house, name || '$' || capital, english || '#' || house, kana || '%' || house)",
    ]
    hash_exprs = [
        f"transform(filter(coalesce({key_expr}, array()), text -> text != ''), text -> xxhash64({key_type}, text))"
        for key_type, key_expr in enumerate(key_exprs)
    ]
    code_aggs = [
        F.min("filer_code").alias("first_code"),
        F.max("filer_code").alias("last_code"),
    ]
    profiles = records.groupBy("profile", *_COMPARISON_COLUMNS).agg(*code_aggs)
    return profiles.withColumn("keys", array_distinct(concat(*map(expr, hash_exprs))))


def _filter_candidate_blocks(bucket_rows: DataFrame, block_size: int) -> DataFrame:
    """Keep buckets with multiple filers and a probe row (``asks``), adding their probe and total block counts."""
    bucket_stats = bucket_rows.groupBy("room").agg(
        ceil(count_if("asks") / block_size).alias("our_blocks"),
        ceil(count("*") / block_size).alias("their_blocks"),
        expr("min(ours.first_code) != max(ours.last_code) AS is_shared"),
    )
    candidate_buckets = materialize(
        bucket_stats.filter("is_shared AND our_blocks > 0").drop("is_shared")
    )
    return lookup_join(
        bucket_rows, candidate_buckets, "room", "inner", spread="profile"
    )


def _split_blocks_by_address(bucket_rows: DataFrame, min_score: float) -> DataFrame:
    """Split buckets that rely on address support alone into one bucket per address bigram (``piece``).

    This is prefix filtering: in a match, at most k bigrams of the shorter address can be missing from the longer one,
    so probing with k + 1 is enough. Using the rarest avoids comparing addresses that share only a prefecture.
    """
    min_overlap = sqrt(max(min_score - _ANY_ADDRESS, 0) / _ADDRESS_WEIGHT)
    addresses = materialize(bucket_rows.select("profile", "ours.place").distinct())
    bigrams = addresses.select(
        "profile", explode(character_bigrams(col("place"))).alias("piece")
    )
    bigram_counts = lookup_join(
        bigrams, materialize(key_sizes(bigrams, ["piece"])), "piece", spread="profile"
    )
    sorted_bigrams = bigram_counts.groupBy("profile").agg(
        expr("sort_array(collect_list((row_count, piece))).piece AS pieces")
    )
    min_shared = floor(size("pieces") * min(min_overlap, 1.0)).cast("int")
    sorted_bigrams = sorted_bigrams.withColumn(
        "rare_pieces", F.slice("pieces", 1, size("pieces") - min_shared + 1)
    )
    exploded = bucket_rows.join(materialize(sorted_bigrams), "profile").withColumn(
        "piece", explode("pieces")
    )
    return exploded.withColumns(
        {
            "room": xxhash64("room", "piece"),
            "asks": array_contains("rare_pieces", col("piece")),
        }
    ).drop("our_blocks", "their_blocks")


def _candidates(profiles: DataFrame, min_score: float, block_size: int) -> DataFrame:
    """Return each profile pair that shares a key and could match, once, as ``ours``, ``theirs`` and their block pair.

    Profiles with the same key are bucketed (``room``) by the value of each evidence column, so a shared name with no
    shared evidence is not compared. Buckets for one house number, or a null one, are split by address bigram if they
    exceed one block. A fallback bucket holds every profile with the key, but only those that could match without
    evidence are probes (``asks``). A profile shared by several filers is also paired with itself.
    Within a bucket, every probe block is joined to every block.
    """
    number_key = "xxhash64(0, ours.corporate_number)"
    is_low_threshold = min_score < _MAX_SCORE_WITHOUT_EVIDENCE
    needs_no_evidence = (
        f"ours.place IS NULL OR key = {number_key} OR {is_low_threshold}"
    )
    stack_args = ", ".join(
        [
            *(f"'{column}', ours.{column}, true" for column in _EVIDENCE_COLUMNS),
            f"'none', '', {needs_no_evidence}",
        ]
    )
    bucket_rows = (
        profiles.selectExpr("struct(*) AS ours", "profile", "explode(keys) AS key")
        .selectExpr(
            "*",
            f"stack({len(_EVIDENCE_COLUMNS) + 1}, {stack_args}) AS (kind, value, asks)",
        )
        .filter(f"if(kind = 'house', NOT ({needs_no_evidence}), value IS NOT NULL)")
        .withColumn("room", xxhash64("key", "kind", "value"))
    )
    filtered_rows = materialize(_filter_candidate_blocks(bucket_rows, block_size))
    is_oversized = expr("kind = 'house' AND their_blocks > 1")
    bigram_column_types = {
        "piece": "string",
        "pieces": "array<string>",
        "rare_pieces": "array<string>",
    }
    candidate_rows = filtered_rows.filter(~is_oversized).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in bigram_column_types.items()}
    )
    if not (oversized_rows := filtered_rows.filter(is_oversized)).isEmpty():
        candidate_rows = candidate_rows.unionByName(
            materialize(
                _filter_candidate_blocks(
                    _split_blocks_by_address(oversized_rows, min_score), block_size
                )
            )
        )

    def partition_by_block_pair(
        df: DataFrame, own_block: str, other_block: str, *columns: str
    ) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(profile), {own_block}s) AS {own_block}",
            f"explode(sequence(0, {other_block}s - 1)) AS {other_block}",
        )
        return df.selectExpr("room", *columns, *block_exprs).repartition(
            shuffle_partitions(df.sparkSession), *_BLOCK_PAIR_KEYS
        )

    canonical_kind = f"""CASE WHEN ours.capital = theirs.capital THEN 'capital' WHEN ours.trade = theirs.trade THEN 'trade'
                          WHEN {needs_no_evidence} OR theirs.place IS NULL THEN 'none' ELSE 'house' END"""
    min_shared_key = "array_min(array_intersect(ours.keys, theirs.keys))"
    canonical_key = f"if(ours.corporate_number = theirs.corporate_number, {number_key}, {min_shared_key})"
    is_shorter = "our_length < size(pieces) OR our_length = size(pieces) AND ours.profile <= theirs.profile"
    is_canonical_bigram = (
        f"({is_shorter}) AND piece = array_min(array_intersect(rare_pieces, pieces))"
    )
    probe_columns = [
        "ours",
        "key",
        "kind",
        "piece",
        "rare_pieces",
        "size(pieces) AS our_length",
    ]
    return (
        partition_by_block_pair(
            candidate_rows.filter("asks"), "our_block", "their_block", *probe_columns
        )
        .join(
            partition_by_block_pair(
                candidate_rows,
                "their_block",
                "our_block",
                "ours AS theirs",
                "asks AS they_ask",
                "pieces",
            ),
            _BLOCK_PAIR_KEYS,
        )
        .filter(
            f"if(piece IS NULL, ours.profile <= theirs.profile OR NOT they_ask, {is_canonical_bigram})"
        )
        .filter(
            "least(ours.first_code, theirs.first_code) != greatest(ours.last_code, theirs.last_code)"
        )
        .filter("(ours.corporate_number != theirs.corporate_number) IS NOT TRUE")
        .filter(f"kind = {canonical_kind} AND key = {canonical_key}")
        .select(*_BLOCK_PAIR_KEYS, "ours", "theirs")
    )


def _scored(pairs: DataFrame) -> DataFrame:
    """Add similarity features and a ``score`` from 0 to 1.

    Equal corporate numbers score 1. Otherwise, differing numerals in the names halve the score.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"ours.{name}"), col(f"theirs.{name}")

    (left_name, right_name), edit_distance = get_column_pair("name"), levenshtein(
        *get_column_pair("name")
    )
    is_transposition = (edit_distance == 2) & (
        sort_array(split(left_name, "")) == sort_array(split(right_name, ""))
    )
    # Measure overlap relative to the shorter address, since either may omit the prefecture or the building.
    address_bigrams = [
        character_bigrams(address) for address in get_column_pair("place")
    ]
    overlap = array_size(array_intersect(*address_bigrams)) / least(
        *map(array_size, address_bigrams)
    )
    left_numerals, right_numerals = (
        regexp_replace(name, f"[^{NUMERAL_CHARS}]", "")
        for name in get_column_pair("name")
    )
    features = {
        "name_similarity": 1
        - when(is_transposition, 1).otherwise(edit_distance)
        / greatest(length(left_name), length(right_name)),
        "address_similarity": overlap
        * when(equal_null(*get_column_pair("house")), 1).otherwise(0.4),
        "numerals_differ": left_numerals != right_numerals,
    }
    # A renamed entity often keeps its English name.
    name_score = (
        "greatest(name_similarity, if(ours.english = theirs.english, 0.8D, 0D))"
    )
    fuzzy_score = f"{name_score} * {_SUPPORT_SCORE_SQL} * if(numerals_differ, 0.5D, 1D)"
    score = f"if(ours.corporate_number = theirs.corporate_number, 1D, {fuzzy_score})"
    return pairs.withColumns(features).withColumn("score", expr(score))


def _thinned(links: DataFrame) -> DataFrame:
    """Prune the links in each block pair, preserving connectivity and each profile's best link.

    Each profile keeps the link to its hub, the neighbour with the highest code, and one link is kept between the
    profiles attached to any two hubs. If all pairs match, this leaves a few links per profile instead of one per pair.
    Links with a corporate number on only one side are always kept, since that assignment may be rejected later.
    """
    number_columns = ["ours.corporate_number", "theirs.corporate_number"]

    def build_window(*columns: str) -> WindowSpec:
        return Window.partitionBy(*_BLOCK_PAIR_KEYS, *number_columns, *columns)

    def is_top_ranked(window: WindowSpec, *order_by: str) -> Column:
        return (
            row_number().over(
                window.orderBy(
                    *map(desc, [*order_by, "ours.profile", "theirs.profile"])
                )
            )
            == 1
        )

    directions = [("ours", "theirs"), ("theirs", "ours")]
    hub_columns = {
        f"hub_of_{src}": F.max(struct(f"{dst}.first_code", f"{dst}.profile"))
        .over(build_window(f"{src}.profile"))
        .profile
        for src, dst in directions
    }
    should_keep = ~equal_null(*number_columns) | is_top_ranked(
        build_window(*hub_columns)
    )
    for src, dst in directions:
        is_best = is_top_ranked(
            build_window(f"{src}.profile"), *_SCORE_COLUMNS, f"{dst}.first_code"
        )
        should_keep |= is_best | (col(f"{dst}.profile") == col(f"hub_of_{src}"))
    return (
        links.withColumns(hub_columns)
        .withColumn("is_kept", should_keep)
        .filter("is_kept")
        .select(links.columns)
    )


def _bodies(matches: DataFrame) -> DataFrame:
    """Assign each matched ``filer_code`` to an entity (``body``), flagging conflicting numbers in ``had_claim``.

    Each corporate number identifies an entity. Codes without one are grouped into connected components, and each
    component is assigned the number with the best match to any of its codes, or no number if two numbers tie.
    """
    unnumbered = matches.filter("corporate_number IS NULL")
    edges = to_undirected_edges(
        unnumbered.filter("matched_number IS NULL").select("filer_code", "matched_code")
    )
    components = connected_components(materialize(edges)).selectExpr(
        "node AS filer_code", "component"
    )
    grouped = lookup_join(unnumbered, components, "filer_code", spread="matched_code")
    grouped = materialize(
        grouped.withColumn(
            "group", concat(lit("code "), coalesce("component", "filer_code"))
        )
    )
    has_number_filter = "FILTER (WHERE matched_number IS NOT NULL)"
    best_match, tie_check = (
        f"({agg}(struct({sign}score, matched_number)) {has_number_filter})"
        for agg, sign in [("max", ""), ("min", "-")]
    )
    assignments = grouped.groupBy("group").agg(
        expr(
            f"if({best_match}.matched_number = {tie_check}.matched_number, {best_match}.matched_number, group) AS body"
        ),
        expr("min(matched_number) IS DISTINCT FROM max(matched_number) AS had_claim"),
    )
    joined = lookup_join(
        grouped, assignments, "group", spread=["filer_code", "matched_code"]
    )
    numbered = matches.filter("corporate_number IS NOT NULL").selectExpr(
        "filer_code", "corporate_number", "false"
    )
    return materialize(
        joined.select("filer_code", "body", "had_claim").union(numbered).distinct()
    )


def link_filers(
    raw_companies: DataFrame,
    raw_documents: DataFrame,
    min_score: float = MIN_SCORE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each filer code that shares an entity with another, with its best ``matched_code``, ``score`` and evidence.

    ``body_code`` is the entity's lowest code. ``needs_review`` flags entities in which a code has only low-confidence
    links or also matches another corporate number. ``block_size`` affects parallelism only, not entities or scores.
    """
    records = materialize(_entries(raw_companies, raw_documents))
    pairs = _candidates(materialize(_build_profiles(records)), min_score, block_size)
    both_directions = (
        "stack(2, ours.profile, theirs, theirs.profile, ours) AS (profile, other)"
    )
    directed_links = _thinned(
        _scored(pairs).filter(col("score") >= min_score)
    ).selectExpr(*_SCORE_COLUMNS, both_directions)
    matched_columns = [
        "other.first_code",
        "other.last_code",
        "other.corporate_number AS matched_number",
    ]
    directed_links = materialize(
        directed_links.selectExpr(*_SCORE_COLUMNS, "profile", *matched_columns)
    )
    matches = salted_join(
        records, directed_links, "profile", "filer_code", "first_code"
    )
    matches = matches.withColumn(
        "matched_code", expr("if(filer_code = first_code, last_code, first_code)")
    )
    output_columns = [
        *_SCORE_COLUMNS,
        "matched_code",
        "filer_name",
        "address",
        "corporate_number",
    ]
    matches = materialize(
        matches.filter("filer_code != matched_code").select(
            "filer_code", "matched_number", *output_columns
        )
    )

    entities = _bodies(matches)
    matched_entities = entities.selectExpr(
        "filer_code AS matched_code", "body AS matched_body"
    )
    resolved_matches = lookup_join(
        matches, entities, "filer_code", spread="matched_code"
    )
    resolved_matches = lookup_join(
        resolved_matches, matched_entities, "matched_code", spread="filer_code"
    )
    same_entity_first = [
        expr("body = matched_body AS is_within"),
        *output_columns,
        "body",
        "had_claim",
    ]
    members = materialize(
        max_row_per_group(resolved_matches, ["filer_code"], same_entity_first)
    )
    entity_stats = members.groupBy("body").agg(
        F.min("filer_code").alias("body_code"),
        count("*").alias("code_count"),
        expr(f"any(had_claim) OR min(score) < {HIGH_CONFIDENCE_SCORE}").alias(
            "needs_review"
        ),
    )
    duplicates = lookup_join(
        members,
        entity_stats.filter("code_count > 1"),
        "body",
        "inner",
        spread="filer_code",
    )
    return duplicates.select(
        "filer_code", "body_code", "code_count", *output_columns, "needs_review"
    )


def match_duplicate_filers(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find filer codes of the same entity by corporate number, falling back to name and address."""
    return link_filers(
        *read_tables(spark, folder, "raw_companies", "raw_documents"), min_score
    )


def match_registrations(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Link the additional registrations in ``extra_companies`` to each other and to existing filers."""
    master, extra_companies, listings = read_tables(
        spark, folder, "raw_companies", "extra_companies", "raw_documents"
    )
    return link_filers(master.union(extra_companies), listings, min_score)

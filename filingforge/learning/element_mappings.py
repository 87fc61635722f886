"""Suggest which published metric an unmapped or company-specific element maps to.

Five features, each from 0 to 1, are combined for every metric reported in the same unit:

* ``value_agreement``: how often the element equals the metric in the same filing, year and basis.
* ``gap_filling``: how much more often than usual the metric is missing when a standard summary element is present.
  This finds the revenue elements of banks and insurers. Company-specific elements get half the weight, too little to
  decide a mapping alone, since all elements of one company co-occur with the same missing metrics.
* ``label_similarity`` and ``name_similarity``: the character bigram similarity of its label and name to
  those of the elements already mapped to the metric.
* ``shared_label``: whether its label contains a word typical of elements whose values equal the metric's.
  This generalises synonyms from companies that report both elements to those that report only their own.

Text features are down-weighted the more often the values disagree (``value_conflict``). All features except value
agreement are down-weighted if the label contains a word, such as 'target', typical of similarly named elements whose
values disagree (``label_doubt``). Both sets of words are learned from the facts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from filingforge.functions import contexts
from filingforge.functions.text import (
    NON_ALPHANUMERIC_PATTERN,
    character_bigrams,
    normalize_for_matching,
)
from filingforge.metrics import METRIC_BY_ELEMENT, METRICS, SUMMARY_SUFFIX
from filingforge.models.facts import with_numeric_value
from filingforge.models.results import BASIS_KEY, figures_per_basis
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import lookup_join
from filingforge.session import materialize, run_concurrently
from filingforge.sources.tables import read_table

MIN_SCORE = 0.5

# Smoothing term added to the observation count, so that a single chance match is weak evidence.
PRIOR_OBSERVATIONS = 2

# Noisy-OR: the probability that at least one signal is correct. Squaring discounts partial text matches.
SCORE_SQL = """1 - (1 - value_agreement) * (label_doubt + (1 - label_doubt) * (1 - 0.8 * gap_filling)
             * (1 - 0.9 * greatest(pow(label_similarity, 2), shared_label) * (1 - value_conflict))
             * (1 - 0.9 * pow(name_similarity, 2) * (1 - value_conflict)))"""

# Minimum feature value for an element to count as confirmed by its values, textually similar, or refuted.
CONFIRMATION_THRESHOLD = 0.5

# Features derived from label bigram statistics (``lessons``). A word has at least two bigrams, so a metric gets the
# second-highest score. A bigram is penalised only if over 75% of confirmed or refuted elements with it are refuted.
LEARNED_FEATURE_EXPRS = {
    "shared_label": """coalesce(get(sort_array(
        transform(lessons, pair -> coalesce(pair.by_metric[metric], 0) / (pair.confirmed + 1)), false), 1), 0D)""",
    "label_doubt": f"""greatest(0D, array_max(transform(lessons,
        pair -> (pair.refuted - 3 * pair.confirmed) / (pair.refuted + pair.confirmed + 2 * {PRIOR_OBSERVATIONS}))))""",
}

# The namespace prefix of a standard element ID ends with this suffix.
STANDARD_NAMESPACE_SUFFIX = "_cor:"


def _cosine_similarity_sql(left: str, right: str) -> str:
    """Build a SQL expression for the cosine similarity of two sets."""
    intersection_size = f"array_size(array_intersect({left}, {right}))"
    return f"coalesce(try_divide({intersection_size}, sqrt(array_size({left}) * array_size({right}))), 0D)"


def _describe_elements(raw_facts: DataFrame) -> DataFrame:
    """Return each element's most frequent label and unit, preferring non-nulls, with its label and name bigrams."""
    usage_counts = (
        raw_facts.filter("element_id IS NOT NULL")
        .groupBy("element_id", "item_name", "unit_id")
        .count()
    )
    not_null_flags = [
        isnotnull(name).alias(f"has_{name}") for name in ("unit_id", "item_name")
    ]
    most_frequent = max_row_per_group(
        usage_counts, ["element_id"], [*not_null_flags, "count", "item_name", "unit_id"]
    )
    local_name = translate(
        substring_index("element_id", ":", -1), ascii_uppercase, ascii_lowercase
    )
    return most_frequent.select(
        "element_id",
        "item_name",
        "unit_id",
        character_bigrams(
            regexp_replace(
                normalize_for_matching("item_name"), NON_ALPHANUMERIC_PATTERN, ""
            )
        ).alias("label_pairs"),
        character_bigrams(
            regexp_replace(local_name, f"{SUMMARY_SUFFIX.lower()}|ifrs", "")
        ).alias("name_pairs"),
    )


def _compare_values(raw_facts: DataFrame, figures: DataFrame) -> DataFrame:
    """Count each unmapped element's ``years`` with summary figures, and how often each metric is ``present``, ``equal``
    and ``unequal``. Two zeros count as neither equal nor unequal, since they match by chance too often.
    """
    # Use the entity-level value, falling back to the largest segment value if only segments report the element.
    # This yields one row per element for each filing year, regardless of the filing's size.
    is_whole_entity = col("context_id").rlike(
        rf"^[^_]*(_{contexts.NON_CONSOLIDATED_MEMBER})?\z"
    )
    yearly_value = coalesce(
        F.max(when(is_whole_entity, col("numeric_value"))), F.max("numeric_value")
    )
    element_values = (
        with_numeric_value(
            raw_facts.filter(~col("element_id").isin(*METRIC_BY_ELEMENT))
        )
        .withColumns(
            {
                "year_offset": contexts.year_offset(),
                "is_consolidated": contexts.is_consolidated(),
            }
        )
        .groupBy(*BASIS_KEY, "element_id")
        .agg(yearly_value.alias("number"))
        .filter("number IS NOT NULL")
    )
    predicates = {
        "present": "{} IS NOT NULL",
        "equal": "number = {} AND number != 0",
        "unequal": "number != {}",
    }
    count_aggs = [
        F.expr(
            f"map({', '.join(f'{name!r}, count_if({predicate.format(name)})' for name in METRICS)}) AS {outcome}"
        )
        for outcome, predicate in predicates.items()
    ]
    return (
        element_values.join(figures, BASIS_KEY)
        .groupBy("element_id")
        .agg(count("*").alias("years"), *count_aggs)
    )


def _get_mapped_elements(elements: DataFrame, figures: DataFrame) -> DataFrame:
    """Return the elements in the metric map (at most 38 rows), each with its metric and that metric's fill rate."""
    fill_rates = figures.selectExpr(
        *[f"avg(int({name} IS NOT NULL)) AS {name}" for name in METRICS]
    )
    when_clauses = " ".join(
        f"WHEN '{element_id}' THEN '{name}'"
        for element_id, name in METRIC_BY_ELEMENT.items()
    )
    return elements.selectExpr(
        f"CASE element_id {when_clauses} END AS metric",
        "unit_id",
        "label_pairs AS known_label",
        "name_pairs AS known_name",
    ).join(fill_rates.unpivot([], None, "metric", "usual_fill"), "metric")


def _compute_label_bigram_stats(
    candidates: DataFrame, elements: DataFrame
) -> DataFrame:
    """For each element and label bigram, count the elements with that bigram that were confirmed or refuted by value.

    The total weight of refuted elements is capped at that of confirmed ones, so a bigram in every label is not penalised.
    """
    is_refuted = f"greatest(label_similarity, name_similarity) >= {CONFIRMATION_THRESHOLD} AND value_conflict >= {CONFIRMATION_THRESHOLD}"
    conclusive_candidates = candidates.filter(
        f"value_agreement >= {CONFIRMATION_THRESHOLD} OR ({is_refuted})"
    )
    best_candidates = max_row_per_group(
        conclusive_candidates, ["element_id"], ["value_agreement", "metric"]
    )
    pseudo_labels = materialize(
        best_candidates.selectExpr(
            "element_id",
            f"if(value_agreement >= {CONFIRMATION_THRESHOLD}, metric, NULL) AS metric",
        )
    )
    confirmed_count, refuted_count = pseudo_labels.selectExpr(
        "count(metric)", "count_if(metric IS NULL)"
    ).first()
    refuted_weight = min(1.0, confirmed_count / max(refuted_count, 1))
    bigrams = elements.select("element_id", explode("label_pairs").alias("pair"))
    stats_expr = f"""struct(
        sum(nvl2(metric, count, 0)) AS confirmed, {refuted_weight}D * sum(nvl2(metric, 0, count)) AS refuted,
        map_from_entries(collect_list(nvl2(metric, struct(metric, count), NULL))) AS by_metric) AS lesson"""
    bigram_stats = (
        bigrams.join(pseudo_labels, "element_id")
        .groupBy("pair", "metric")
        .count()
        .groupBy("pair")
        .agg(F.expr(stats_expr))
    )
    bigrams_with_stats = lookup_join(
        bigrams, materialize(bigram_stats), "pair", "inner", spread="element_id"
    )
    return bigrams_with_stats.groupBy("element_id").agg(
        collect_list("lesson").alias("lessons")
    )


def suggest_metrics(raw_facts: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each unmapped element with its ``best_candidate`` among metrics of the same unit, and the feature values.

    ``metric`` is that candidate if its ``score`` is at least ``min_score``, and null otherwise. Elements with no
    candidate, such as free text, score 0.
    """
    elements, figures = run_concurrently(
        raw_facts.sparkSession,
        [
            lambda: materialize(_describe_elements(raw_facts)),
            lambda: materialize(figures_per_basis(raw_facts)),
        ],
    )
    excess_null_rate = (
        f"(usual_fill * years - present[metric]) / (years + {PRIOR_OBSERVATIONS})"
    )
    smoothed_count = f"(equal[metric] + unequal[metric] + {PRIOR_OBSERVATIONS})"
    gap_weight = f"""CASE WHEN NOT contains(element_id, '{STANDARD_NAMESPACE_SUFFIX}') THEN 0.5D
                          WHEN contains(element_id, '{SUMMARY_SUFFIX}') THEN 1D ELSE 0D END"""
    feature_exprs = {
        "value_agreement": f"coalesce(equal[metric] / {smoothed_count}, 0D)",
        "value_conflict": f"coalesce(unequal[metric] / {smoothed_count}, 0D)",
        "gap_filling": f"{gap_weight} * greatest({excess_null_rate}, 0D)",
        "label_similarity": _cosine_similarity_sql("label_pairs", "known_label"),
        "name_similarity": _cosine_similarity_sql("name_pairs", "known_name"),
    }
    element_columns = ["element_id", "item_name", "unit_id"]
    candidates = materialize(
        elements.filter(~col("element_id").isin(*METRIC_BY_ELEMENT))
        .join(_compare_values(raw_facts, figures), "element_id", "left")
        .join(broadcast(_get_mapped_elements(elements, figures)), "unit_id", "left")
        .selectExpr(
            *element_columns,
            "metric",
            *[f"{expr} AS {name}" for name, expr in feature_exprs.items()],
        )
    )
    scored = (
        candidates.join(
            _compute_label_bigram_stats(candidates, elements), "element_id", "left"
        )
        .withColumns(
            {name: F.expr(expr) for name, expr in LEARNED_FEATURE_EXPRS.items()}
        )
        .withColumn("score", F.expr(SCORE_SQL))
    )
    feature_columns = [*feature_exprs, *LEARNED_FEATURE_EXPRS]
    best_candidates = max_row_per_group(
        scored, element_columns, ["score", "metric", *feature_columns]
    )
    metric = when(col("score") >= min_score, col("metric")).alias("metric")
    return best_candidates.select(
        *element_columns,
        metric,
        "score",
        col("metric").alias("best_candidate"),
        *feature_columns,
    )


def suggest_element_mappings(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Suggest the most likely standard metric, if any, for each unmapped element, with the supporting features."""
    return suggest_metrics(read_table(spark, folder, "raw_financial_facts"), min_score)


def map_early_elements(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Suggest metrics for the company-specific elements in ``extra_facts``, before those years are ingested."""
    return suggest_metrics(read_table(spark, folder, "extra_facts"), min_score)

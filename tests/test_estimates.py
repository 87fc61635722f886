"""Tests that the approximate profiles stay within their error bounds."""

import math

from filingforge.crosscheck import build_sql
from filingforge.quality.profiles import (
    approx_element_quantiles,
    approx_fact_cardinalities,
    estimate_cardinalities,
)
from filingforge.sources.tables import read_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)


def check_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT element_id, unit_id, list(numeric_value ORDER BY numeric_value) FROM ({build_sql("numeric_facts")})
            WHERE starts_with(context_id, 'CurrentYear') AND element_id || unit_id || numeric_value IS NOT NULL
            GROUP BY ALL""",
    )
    values_by_key = {
        (element, unit): list(map(float, values))
        for element, unit, values in arrow_to_tuples(exact)
    }
    estimates = collect_rows(approx_element_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(values_by_key)
    for element, unit, count, *quantiles in estimates:
        values = values_by_key[element, unit]
        assert count == len(values) and quantiles == sorted(quantiles)
        for prob, estimate in zip((0.1, 0.5, 0.9), quantiles):
            low = max(1, math.floor((prob - 0.01) * count))
            high = min(count, math.ceil((prob + 0.01) * count) + 1)
            assert values[low - 1] <= estimate <= values[high - 1]


def check_cardinalities(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT if(grouping(period_year) = 1, 'total', 'year'), period_year, count(*), count(DISTINCT doc_id),
                count(DISTINCT filer_code), count(DISTINCT element_id), count(DISTINCT context_id)
            FROM (SELECT *, year(period_end) AS period_year FROM ({build_sql("stg_financial_facts")}))
            GROUP BY ROLLUP (period_year)""",
    )
    expected = {row[:3]: row[3:] for row in arrow_to_tuples(exact)}
    estimates = collect_rows(approx_fact_cardinalities(spark, data_dir))
    assert len(estimates) == len(expected)
    for row in estimates:
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(row[3:], expected[row[:3]])
        )


def test_quantiles(spark, large_sample, awkward, empty):
    for data_dir in (large_sample, awkward, empty):
        check_quantiles(spark, data_dir)


def test_cardinalities(spark, large_sample, awkward, empty):
    for data_dir in (large_sample, awkward, empty):
        check_cardinalities(spark, data_dir)


def test_cardinality_estimates_ignore_duplicates_and_row_order(
    spark, as_if_large, large_sample
):
    facts, listings = read_tables(
        spark, large_sample, "raw_financial_facts", "raw_documents"
    )
    duplicated = (
        facts.union(facts).repartition(13, "row_seq").sortWithinPartitions("value")
    )
    baseline = estimate_cardinalities(facts, listings)
    assert_same_rows(
        estimate_cardinalities(duplicated, listings),
        baseline.withColumn("fact_count", 2 * baseline.fact_count),
    )

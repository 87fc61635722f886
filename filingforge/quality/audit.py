"""Data quality tests that run before a build is released."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.models.facts import compute_join_fanout
from filingforge.models.layers import FILING_SIZES, Tables
from filingforge.quality.published import (
    compare_fact_counts,
    count_facts_per_key,
    find_invalid_equity_ratios,
    key_as_json,
    repeated_keys,
    count_rows_per_key,
)
from filingforge.session import materialize, run_concurrently


class DataTest(NamedTuple):
    table_name: str
    test_name: str

    def __str__(self) -> str:
        return f"{self.table_name}.{self.test_name}"


class DataTestResult(NamedTuple):
    """A test's failure count, with the output of ``normalize_findings`` as ``evidence``."""

    failure_count: int
    evidence: DataFrame


ALL_TESTS = (
    *(DataTest(name, "grain") for name in PUBLISHED_TABLES),
    DataTest("stg_financial_facts", "fanout"),
    DataTest("mart_business_results", "ratio"),
)

# The fact grain test is opt-in: it shuffles a key for every fact and fails on duplicates sent by the source service.
FACT_GRAIN_TEST = DataTest("stg_financial_facts", "grain")
DEFAULT_TESTS = tuple(test for test in ALL_TESTS if test != FACT_GRAIN_TEST)


def select_tests(selectors: Iterable[str]) -> set[DataTest]:
    """The tests that ``names`` stand for: a test such as 'mart_funds.grain', a kind such as 'grain', or 'all'."""
    selected = set()
    for selector in selectors:
        if not (
            matching := {
                test
                for test in ALL_TESTS
                if selector in ("all", test.test_name, str(test))
            }
        ):
            raise ValueError(
                f"there is no data test {selector}; there are {', '.join(map(str, ALL_TESTS))}"
            )
        selected |= matching
    return selected


def findings(tables: Tables, test: DataTest, read_facts: bool = True) -> DataFrame:
    """Return the keys, filings or rows in ``tables`` that fail ``test``.

    If ``read_facts`` is false, fan-out is tested by applying the view's join to the store's filing index instead.
    """
    df = tables[test.table_name]
    if test == FACT_GRAIN_TEST:
        return repeated_keys(
            {test.table_name: count_facts_per_key(df, tables["raw_financial_facts"])}
        )
    if test.test_name == "grain":
        return repeated_keys(count_rows_per_key({test.table_name: df}))
    if test.test_name == "ratio":
        return find_invalid_equity_ratios(df)
    if not read_facts:
        return compute_join_fanout(
            tables[FILING_SIZES], tables["raw_documents"]
        ).filter("copies != 1")
    per_filing = compare_fact_counts(
        tables["raw_financial_facts"], df, tables["raw_documents"]
    )
    return per_filing.filter("NOT passed AND doc_id IS NOT NULL")


def normalize_findings(
    tables: Tables, test: DataTest, read_facts: bool = True
) -> DataFrame:
    """Return ``findings`` in a common schema: ``table_name``, ``test_name``, ``key`` as JSON and ``found``.

    ``found`` is the observed value, expected to be 1 or at most 1: a key's row count, an equity ratio, or a filing's
    staged rows per raw fact.
    """
    if test.test_name == "grain":
        key, observed = col("key"), "row_count"
    elif test.test_name == "ratio":
        key = key_as_json(PUBLISHED_TABLES[test.table_name].grain)
        observed = "equity_to_asset_ratio"
    else:
        key = key_as_json(["doc_id"])
        observed = "staged_rows / raw_rows" if read_facts else "copies"
    test_cols = [lit(value).alias(name) for name, value in test._asdict().items()]
    return findings(tables, test, read_facts).select(
        *test_cols, key.alias("key"), expr(f"double({observed}) AS found")
    )


def run_tests(
    tables: Tables, tests: Sequence[DataTest], read_facts: bool = True
) -> dict[DataTest, DataTestResult]:
    """Run the tests concurrently and return the result of each.

    Duplicate fact keys are materialized so that reporting them does not shuffle every fact again.
    """

    def run_test(test: DataTest) -> DataTestResult:
        failures = normalize_findings(tables, test, read_facts)
        failures = materialize(failures) if test == FACT_GRAIN_TEST else failures
        return DataTestResult(failures.count(), failures)

    spark = tables["raw_documents"].sparkSession
    return dict(
        zip(tests, run_concurrently(spark, [partial(run_test, test) for test in tests]))
    )

"""Check that every report with a SQL equivalent matches its DuckDB query in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from filingforge.crosscheck import build_sql, list_statement_names
from filingforge.reports import available_reports
from tests.support.compare import assert_matches_sql

REPORTS = available_reports()
STATEMENTS = {name: name for name in list_statement_names() if name in REPORTS} | {
    "mart_documents": "stg_documents",
    "mart_companies": "stg_companies",
    "mart_funds": "stg_funds",
    "mart_business_results": "business_results",
    "bucketed_staged_facts": "stg_financial_facts",
    "export_facts_by_year": "export_manifest",
    "stream_filing_lists": "replace_by_date",
    "stream_business_results": "business_results",
    "stream_filing_status": "filing_status",
    "stream_daily_submissions": "daily_submissions",
    "stream_holding_alerts": "holding_alerts",
    "stream_fetch_queue": "fetch_queue",
}

# Reports that must return rows even for empty input, or that iterate or write intermediate data.
EMPTY_INPUT_REPORTS = [
    "mart_business_results",
    "export_facts_by_year",
    "grain_check",
    "parse_failures",
    "company_census",
    "dates_to_fetch",
    "facts_backfill_runs",
    "amendment_chain_roots",
    "holding_groups",
    "subsidiary_closure",
    "industry_comparison",
    "stream_fetch_queue",
    "company_fact_lookup",
    "refetched_listings",
]
CASES = [
    *product(["sample", "awkward"], STATEMENTS),
    *product(["empty"], EMPTY_INPUT_REPORTS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, large_table_settings, sample, awkward, empty):
    """Run the selected cases concurrently. Each is a series of small jobs that alone would leave most cores idle."""
    large_table_session = spark.newSession()
    for name, value in large_table_settings.items():
        large_table_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample),
        "awkward": (large_table_session, awkward),
        "empty": (spark, empty),
    }

    def check_report(dataset, report_name):
        session, folder = inputs[dataset]
        result_df = REPORTS[report_name](session, folder)
        assert_matches_sql(
            result_df,
            folder,
            build_sql(STATEMENTS[report_name]),
            may_be_empty=dataset == "empty",
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_report, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_report_matches_reference_sql(comparisons, case):
    comparisons[case].result()

"""Test end-to-end refreshes, including interrupted runs, against a pure Python reference implementation."""

from collections import Counter

import pytest

from filingforge.crosscheck import build_sql
from filingforge.jobs.publishing import compute_table_sizes
from filingforge.jobs.recovery import refresh_until, resume_after_stop
from filingforge.jobs.refresh import daily_refresh, first_run_bootstrap, refresh
from filingforge.settings import (
    DEFAULT_RUN_SETTINGS,
    UNCAPPED_RUN_SETTINGS,
    RunSettings,
)
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import SourceError, working_copy
from filingforge.store.layout import SOURCE_TABLES, Store
from tests.support import brute_force
from tests.support.brute_force import records_to_tuples, read_input_tables, run_refresh
from tests.support.builders import make_arrow_table
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)

PUBLISHED_STATEMENTS = {
    "mart_documents": "stg_documents",
    "mart_companies": "stg_companies",
    "mart_funds": "stg_funds",
    "stg_financial_facts": "stg_financial_facts",
    "mart_business_results": "business_results",
}


def expected_store(folder, tables):
    """Return the expected rows of all eleven tables, given the source tables and ledgers."""
    sources = {name: make_arrow_table(name, tables[name]) for name in SOURCE_TABLES}
    published = {
        name: run_sql(folder, build_sql(model), **sources)
        for name, model in PUBLISHED_STATEMENTS.items()
    }
    return {
        name: arrow_to_tuples(table) for name, table in (sources | published).items()
    }


def sizes(rows_by_table):
    return [
        (name, len(rows), len({row[0] for row in rows} - {None}))
        for name, rows in rows_by_table.items()
    ]


def test_daily_refresh(spark, sample):
    expected = expected_store(
        sample, run_refresh(read_input_tables(sample), DEFAULT_RUN_SETTINGS)
    )
    assert_same_rows(daily_refresh(spark, sample), sizes(expected))
    assert_same_rows(
        spark.table("mart_business_results"), expected["mart_business_results"]
    )


def test_bootstrap_ignores_existing_tables(spark, sample):
    bootstrap_inputs = read_input_tables(sample) | {name: [] for name in SOURCE_TABLES}
    expected = expected_store(
        sample, run_refresh(bootstrap_inputs, UNCAPPED_RUN_SETTINGS)
    )
    assert_same_rows(first_run_bootstrap(spark, sample), sizes(expected))


def test_bootstrap_without_files_creates_empty_tables(spark, empty):
    assert_same_rows(
        first_run_bootstrap(spark, empty),
        sizes(expected_store(empty, read_input_tables(empty))),
    )


@pytest.mark.parametrize("incremental", [False, True])
def test_capped_runs_process_backlog_in_batches(spark, awkward, incremental):
    settings = RunSettings(max_days=300, max_filings=25, filing_types=("120", "130"))
    store, tables = working_copy(
        spark, awkward, *SOURCE_TABLES, "doc_types"
    ), read_input_tables(awkward)
    for _ in range(2):
        refresh(store, read_landing(spark, awkward), settings, incremental)
        tables = run_refresh(tables, settings)
    for name, rows in expected_store(awkward, tables).items():
        assert_same_rows(
            store.read(name) if name in SOURCE_TABLES else spark.table(name), rows
        )

    rejected_files = collect_rows(
        store.read("rejected_files").select("table_name", "file_id", "reason")
    )
    malformed_page_ids = {
        page["reply_id"]
        for page in tables["list_replies"]
        if brute_force.page_entries(page) is None
    }
    assert sorted(
        file_id for table, file_id, _ in rejected_files if table == "list_replies"
    ) == sorted(malformed_page_ids)
    assert ("code_lists", 5, "BadZipFile: File is not a zip file") in rejected_files


def test_rerunning_bootstrap_preserves_counts(spark, awkward):
    store = working_copy(spark, awkward, "doc_types")
    landing = read_landing(spark, awkward)
    first_sizes, second_sizes = (
        collect_rows(
            compute_table_sizes(refresh(store, landing, UNCAPPED_RUN_SETTINGS))
        )
        for _ in range(2)
    )
    assert all(row_count for _, row_count, *_ in first_sizes)
    assert_same_rows(second_sizes, first_sizes)


def test_interrupted_run_writes_data_before_recording_progress(spark, awkward):
    store = working_copy(spark, awkward, *SOURCE_TABLES, "doc_types")
    before = read_input_tables(awkward)
    refresh_until(
        store, read_landing(spark, awkward), UNCAPPED_RUN_SETTINGS, "raw_documents"
    )
    after = run_refresh(before, UNCAPPED_RUN_SETTINGS)
    assert_same_rows(
        store.read("raw_documents"),
        records_to_tuples("raw_documents", after["raw_documents"]),
    )
    assert_same_rows(
        store.read("fetch_progress"),
        records_to_tuples("fetch_progress", before["fetch_progress"]),
    )


def test_resuming_after_two_interruptions_matches_uninterrupted_run(spark, awkward):
    rows_by_table = expected_store(
        awkward, run_refresh(read_input_tables(awkward), UNCAPPED_RUN_SETTINGS)
    )
    table_names = ["raw_documents", "raw_financial_facts", "mart_business_results"]
    row_counters = [
        Counter(row[0] for row in rows_by_table[name]) for name in table_names
    ]
    statuses = {row[0]: row[-1] for row in rows_by_table["financial_fetch_progress"]}
    doc_ids = {*statuses, *row_counters[0], *row_counters[1]} - {None}
    expected = [
        (doc_id, *(counter[doc_id] for counter in row_counters), statuses.get(doc_id))
        for doc_id in doc_ids
    ]
    assert_same_rows(resume_after_stop(spark, awkward), expected)


def test_refresh_raises_when_table_required_for_publishing_is_missing(
    spark, tmp_path, empty
):
    with pytest.raises(SourceError, match="doc_types"):
        refresh(
            Store(spark, tmp_path), read_landing(spark, empty), DEFAULT_RUN_SETTINGS
        )

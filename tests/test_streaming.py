"""Test that streaming results match batch results regardless of arrival order, batching or mid-batch crashes."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from filingforge.crosscheck import build_sql
from filingforge.sources.tables import read_table, working_copy
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.streaming import loading, monitors, results
from filingforge.streaming.runner import stream_table
from tests.support.brute_force import (
    records_to_tuples,
    group_records,
    load_all_landed_files,
    page_entries,
    read_input_tables,
)
from tests.support.builders import (
    append_stream_file,
    make_listing,
    make_page_body,
    make_response,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_records,
    collect_rows,
)


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a job right after its second commit to a table, then restarts it."""

    def run(start_query, table_name):
        original_write_text = files.write_text
        commit_paths = []

        def commit_and_crash(spark, path, text):
            original_write_text(spark, path, text)
            commit_paths.extend([path] if Path(path).parent.name == table_name else [])
            if commit_paths[1:] == [path]:
                raise OSError("simulated power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "write_text", commit_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def shuffled_stream(spark, tmp_path, awkward):
    """Return a factory that streams an edge-case table in random row order across three micro-batches."""

    def make_stream(table_name):
        records = read_records(awkward, table_name)
        Random(table_name).shuffle(records)
        for batch_index in range(3):
            append_stream_file(tmp_path, table_name, records[batch_index::3])
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return make_stream


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_filing_lists_load_in_single_batch(spark, sample):
    expected = load_all_landed_files(read_input_tables(sample))["raw_documents"]
    assert_same_rows(
        loading.stream_filing_lists(spark, sample),
        records_to_tuples("raw_documents", expected),
    )


def test_late_pages_invalidate_loaded_fetches_and_never_overwrite_newer_ones(
    spark, tmp_path, awkward, run_with_crash
):
    tables = read_input_tables(awkward)
    pages = tables["list_replies"]
    invalid_pages = [page for page in pages if page_entries(page) is None]
    # Pair each invalid page with a valid page from the same fetch that arrives and is loaded first.
    pages += [
        page
        | make_response(
            100 + n,
            make_page_body([make_listing("void")]),
            page["fetch_date"],
            page["fetched_at"].hour,
        )
        for n, page in enumerate(invalid_pages)
    ]
    valid_pages = sorted(
        (page for page in pages if page not in invalid_pages),
        key=lambda page: page["fetched_at"],
    )
    for batch in (valid_pages[2:], valid_pages[:2], invalid_pages):
        append_stream_file(tmp_path, "list_replies", batch)

    store = working_copy(spark, awkward, "raw_documents", "fetch_progress")
    stream = stream_table(spark, str(tmp_path), "list_replies", files_per_batch=1)
    run_with_crash(lambda: loading.start_list_loading(store, stream), "raw_documents")

    for name in ("raw_documents", "fetch_progress"):
        assert_same_rows(
            store.read(name),
            records_to_tuples(name, load_all_landed_files(tables)[name]),
        )
    assert_same_rows(
        store.read("rejected_files").select("file_id"),
        [(page["reply_id"],) for page in invalid_pages],
    )


def test_fact_archives_load_in_single_batch(spark, sample):
    expected_tables = load_all_landed_files(read_input_tables(sample))
    facts_by_doc = group_records(expected_tables["raw_financial_facts"], "doc_id")
    ledger = records_to_tuples(
        "financial_fetch_progress", expected_tables["financial_fetch_progress"]
    )
    assert_same_rows(
        loading.stream_fact_archives(spark, sample),
        [(*row, len(facts_by_doc[row[:1]])) for row in ledger],
    )


def test_keeps_latest_readable_archive_regardless_of_arrival_order(
    spark, awkward, shuffled_stream, run_with_crash
):
    table_names = ["raw_financial_facts", "financial_fetch_progress"]
    store = working_copy(spark, awkward, *table_names)
    stream = shuffled_stream("fact_archives")
    run_with_crash(
        lambda: loading.start_archive_loading(store, stream), "raw_financial_facts"
    )
    for name in table_names:
        assert_same_rows(
            store.read(name),
            records_to_tuples(
                name, load_all_landed_files(read_input_tables(awkward))[name]
            ),
        )


def test_live_results(spark, awkward, store, shuffled_stream, run_with_crash):
    facts = shuffled_stream("raw_financial_facts")
    listings = read_table(spark, awkward, "raw_documents")
    run_with_crash(
        lambda: results.start_live_results(store, facts, listings),
        "live_business_results",
    )
    result_df = results.get_live_results_table(store).read().drop("is_consolidated")
    assert_matches_sql(result_df, awkward, build_sql("business_results"))


def test_filing_status(awkward, store, shuffled_stream, run_with_crash):
    listings = shuffled_stream("raw_documents")
    run_with_crash(
        lambda: monitors.start_filing_status(store, listings), "filing_status"
    )
    assert_matches_sql(
        monitors.get_status_table(store).read(), awkward, build_sql("filing_status")
    )


def test_stream_reads_file_with_old_modification_time(spark, tmp_path, store):
    for file_index, doc_id in enumerate(["new", "backfilled"]):
        append_stream_file(tmp_path, "raw_documents", [make_listing(doc_id)])
        os.utime(
            tmp_path / f"raw_documents.parquet/{file_index}.parquet",
            (0, 10**9 - file_index * 10**8),
        )
        monitors.start_filing_status(
            store, stream_table(spark, str(tmp_path), "raw_documents")
        ).awaitTermination()
    assert_same_rows(
        monitors.get_status_table(store).read().select("doc_id"),
        [("new",), ("backfilled",)],
    )


def test_submission_counts(awkward, store, shuffled_stream, run_with_crash):
    listings = shuffled_stream("raw_documents")
    run_with_crash(
        lambda: monitors.start_submission_counts(store, listings), "submission_counts"
    )
    assert_matches_sql(
        monitors.submission_counts(store), awkward, build_sql("daily_submissions")
    )


def test_each_alert_is_raised_once(
    spark, awkward, store, shuffled_stream, run_with_crash
):
    listings = shuffled_stream("raw_documents")
    companies = read_table(spark, awkward, "raw_companies")
    run_with_crash(
        lambda: monitors.start_holding_alerts(store, listings, companies),
        "holding_alerts",
    )
    alerts = monitors.get_alerts_table(store).read()
    assert_matches_sql(
        alerts.drop("raised_at", "batch_id"), awkward, build_sql("holding_alerts")
    )
    assert sorted(collect_rows(alerts.select("batch_id").distinct())) == [
        (0,),
        (1,),
        (2,),
    ]


def test_fetch_queue(awkward, store, shuffled_stream, run_with_crash):
    streams = shuffled_stream("raw_documents"), shuffled_stream(
        "financial_fetch_progress"
    )
    run_with_crash(lambda: monitors.start_fetch_queue(store, *streams), "fetch_queue")
    assert_matches_sql(
        monitors.get_queue_table(store).read(), awkward, build_sql("fetch_queue")
    )

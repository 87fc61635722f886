"""Corrupt downloads must not modify stored rows or progress tables. All files and corruptions here are synthetic."""

import logging
from datetime import timedelta
from random import Random

from filingforge.jobs.loading import replace_rows
from filingforge.jobs.refresh import refresh
from filingforge.quality.raw import audit_files
from filingforge.settings import UNCAPPED_RUN_SETTINGS
from filingforge.sources.archives import inspect_archives
from filingforge.sources.filing_lists import inspect_pages, read_filing_lists
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import working_copy
from filingforge.store.layout import Store
from filingforge.streaming.loading import start_landing_job
from tests.support.builders import (
    DAY,
    make_archive,
    make_fact,
    make_facts_zip,
    frame,
    make_listing,
    make_page_body,
    make_response,
    save_files,
    write_tables,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows

TABLES = make_facts_zip([make_fact("A", "e", "c", "2")])


def test_archive_with_corrupt_byte_is_never_treated_as_empty(spark):
    rng, corrupt_zips = Random(1), []
    for offset in range(2, len(TABLES)):
        for value in {0, rng.randrange(256), TABLES[offset] ^ 1} - {TABLES[offset]}:
            corrupt_zips.append(TABLES[:offset] + bytes([value]) + TABLES[offset + 1 :])
    inspected_df = inspect_archives(
        frame(
            spark,
            "fact_archives",
            [make_archive(n, "A", x) for n, x in enumerate(corrupt_zips)],
        )
    )
    assert_same_rows(inspected_df.select("record_count").distinct(), [(1,), (None,)])


def test_invalid_files_are_rejected_without_modifying_tables(spark, tmp_path):
    mismatched_name_zip = (
        TABLES[: TABLES.rindex(b"XBRL")] + b"Y" + TABLES[TABLES.rindex(b"XBRL") + 1 :]
    )
    code_list = make_zip(
        {"readme.txt": bytes(range(200)), "company_codes.csv": b"note\nheader\n"}
    )
    invalid_files = {
        "list_replies/2025-06-27/20250630T090000/1.json": b'{"results":[]}],"closed":true} junk',
        "list_replies/2025-06-27/20250630T100000/1.json": b'{"results":[{"docID":"A"}]}],"x":[1',
        "list_replies/2025-06-27/20250630T110000/page 2.json": b"",
        "list_replies/notes.txt": b"a stray file",
        "list_replies/2025-06-31/20250630T110000/1.json": b"{}",
        "fact_archives/A/20250630T090000/tables.zip": mismatched_name_zip,
        "fact_archives/A/20250630T100000/tables.zip": b"",
        "fact_archives/A/20250630T100000.bak/tables.zip": b"Not found",
        "code_lists/company/20250630T090000/1.zip": code_list[:100]
        + b"\xff"
        + code_list[101:],
    }
    save_files(
        tmp_path / "landing",
        invalid_files | {"list_replies/2025-06-27/20250630T110000/page 1.json": b"{}"},
    )
    initial_tables = {
        "raw_documents": [make_listing("A")],
        "raw_financial_facts": [make_fact("A", "e", "c", "1")],
        "raw_companies": [{"filer_code": "E1"}],
        "fetch_progress": [],
        "financial_fetch_progress": [],
        "doc_types": [],
    }
    store = working_copy(
        spark, write_tables(tmp_path / "stored", **initial_tables), *initial_tables
    )
    landing = read_landing(spark, str(tmp_path / "landing"))
    refresh(store, landing, UNCAPPED_RUN_SETTINGS)

    for name, rows in initial_tables.items():
        assert len(store.table(name).loads()) == 1
        assert_same_rows(store.read(name), frame(spark, name, rows))
    assert_same_rows(
        store.read("rejected_files").select("table_name"),
        [path.split("/")[:1] for path in invalid_files],
    )
    assert_same_rows(
        audit_files(landing).groupBy("verdict").count(),
        [("unreadable", len(invalid_files)), ("empty", 1)],
    )


def test_late_zero_byte_page_invalidates_streamed_fetch(spark, tmp_path):
    store = working_copy(
        spark,
        write_tables(tmp_path, raw_documents=[make_listing("stored")]),
        "raw_documents",
    )
    fetch_dir = "list_replies/2025-06-27/20250630T090000"
    batches = {
        "landed": {
            f"{fetch_dir}/1.json": make_page_body([make_listing("landed")]).encode(),
            "list_replies/notes.txt": b"stray",
        },
        "stored": {f"{fetch_dir}/2.json": b""},
    }
    for expected_doc_id, files in batches.items():
        save_files(tmp_path, files)
        start_landing_job(store, str(tmp_path), "list_replies").awaitTermination()
        assert collect_rows(store.read("raw_documents").select("doc_id")) == [
            (expected_doc_id,)
        ]
    assert store.read("rejected_files").count() == 2


def test_status_is_error_unless_200_or_missing(spark):
    statuses = ["200", 200, 200.0, "", None, "200.0", " 200", 404]
    pages_df = frame(
        spark,
        "list_replies",
        [
            make_response(n, make_page_body([], status))
            for n, status in enumerate(statuses)
        ],
    )
    assert_same_rows(
        inspect_pages(pages_df).select("error_status").dropna(),
        [("200.0",), (" 200",), ("404",)],
    )


def test_all_error_responses_are_logged_and_stored(spark, tmp_path, caplog):
    day_by_status = {400 + n: DAY - timedelta(n) for n in range(25)}
    pages = [
        make_response(status, make_page_body([], status), day)
        for status, day in day_by_status.items()
    ]
    store = Store(spark, tmp_path)
    with caplog.at_level(logging.WARNING):
        replace_rows(
            store,
            "raw_documents",
            read_filing_lists(frame(spark, "list_replies", pages)),
        )
    assert (
        all(f"status {status} " in caplog.text for status in day_by_status)
        and "25 replies in all" in caplog.text
    )
    assert_same_rows(
        store.read("error_replies").selectExpr("int(error_status)", "fetch_date"),
        day_by_status.items(),
    )

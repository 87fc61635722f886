"""Test the loading jobs against a plain Python reference implementation."""

import json

import pytest

from filingforge.crosscheck import build_sql
from filingforge.jobs import changes, incremental, loading
from filingforge.models.results import business_results
from filingforge.quality.raw import archive_tables, landing_audit
from filingforge.schemas import COMPANY_CELLS, LISTING_KEYS
from filingforge.sources.archives import read_archives
from filingforge.sources.filing_lists import read_filing_lists
from filingforge.sources.tables import read_tables
from filingforge.store.layout import Store
from tests.support import brute_force
from tests.support.brute_force import (
    records_to_tuples,
    group_records,
    load_all_landed_files,
    read_input_tables,
)
from tests.support.builders import make_arrow_table, make_code_list, write_tables
from tests.support.compare import assert_same_rows, run_sql, arrow_to_tuples


@pytest.mark.parametrize(
    ("job", "table", "starts_empty"),
    [
        (loading.ingest_filing_list, "raw_documents", True),
        (loading.replace_by_date, "raw_documents", False),
        (loading.date_ledger, "fetch_progress", False),
        (loading.ingest_fact_archives, "raw_financial_facts", True),
        (loading.upsert_by_doc, "raw_financial_facts", False),
        (loading.facts_ledger, "financial_fetch_progress", False),
        (loading.ingest_company_list, "raw_companies", False),
        (loading.ingest_fund_list, "raw_funds", False),
    ],
)
def test_job_produces_expected_table(spark, folder, job, table, starts_empty):
    input_tables = read_input_tables(folder) | ({table: []} if starts_empty else {})
    assert_same_rows(
        job(spark, folder),
        records_to_tuples(table, load_all_landed_files(input_tables)[table]),
    )


def test_company_master_is_unchanged_when_no_snapshot_is_readable(
    spark, tmp_path, awkward
):
    stored = read_input_tables(awkward)["raw_companies"]
    # The truncated archive is synthetic test data.
    corrupt_files = [make_code_list(1, "company", []) | {"content": b"PK"}]
    folder = write_tables(tmp_path, raw_companies=stored, code_lists=corrupt_files)
    assert_same_rows(
        loading.ingest_company_list(spark, folder),
        records_to_tuples("raw_companies", stored),
    )
    assert changes.company_master_changes(spark, folder).count() == 0


def test_landing_audit(spark, folder):
    def get_status_and_count(rows, status_override=None):
        return (
            ("unreadable", None)
            if rows is None
            else (status_override or ("ok" if rows else "empty"), len(rows))
        )

    tables, expected = read_input_tables(folder), []
    for page in tables["list_replies"]:
        rows = brute_force.page_entries(page)
        is_error = rows is not None and json.loads(page["body"])["metadata"][
            "status"
        ] not in (None, "", "200", 200)
        expected.append(
            (
                "list_replies",
                page["reply_id"],
                *get_status_and_count(rows, is_error and "error_status"),
            )
        )
    for file in tables["fact_archives"]:
        status_override = (file["content"] or b"")[:2] != b"PK" and "no_archive"
        expected.append(
            (
                "fact_archives",
                file["archive_id"],
                *get_status_and_count(
                    brute_force.parse_archive_facts(file), status_override
                ),
            )
        )
    for file in tables["code_lists"]:
        expected.append(
            (
                "code_lists",
                file["file_id"],
                *get_status_and_count(brute_force.list_records(file)),
            )
        )
    assert_same_rows(landing_audit(spark, folder), expected)


def test_archive_record_counts_match_fact_counts_per_csv_type(spark, folder):
    expected = [
        (file["archive_id"], *key, len(rows))
        for file in read_input_tables(folder)["fact_archives"]
        for key, rows in group_records(
            brute_force.parse_archive_facts(file) or [], "doc_id", "csv_type"
        ).items()
    ]
    record_counts = (
        archive_tables(spark, folder)
        .groupBy("archive_id", "doc_id", "csv_type")
        .sum("record_count")
    )
    assert_same_rows(record_counts, expected)


def test_company_master_changes(spark, folder):
    tables = read_input_tables(folder)
    old, new = (
        group_records(snapshot["raw_companies"], "filer_code")
        for snapshot in (tables, load_all_landed_files(tables))
    )
    expected = []
    for key in (old.keys() | new.keys()) - {(None,)}:
        changed_columns = [
            name
            for name in COMPANY_CELLS
            if any(a[name] != b[name] for a in old[key] for b in new[key])
        ]
        if changed_columns:
            expected.append((*key, "changed", ",".join(changed_columns)))
        elif not (old[key] and new[key]):
            expected.append((*key, "added" if new[key] else "removed", None))
    assert_same_rows(changes.company_master_changes(spark, folder), expected)


def test_refetch_changes(spark, folder):
    def get_distinct_entries(rows):
        return {
            tuple(row[name] for name in LISTING_KEYS if name != "seq_number")
            for row in rows
        }

    def has_withdrawal(rows):
        return any(row["withdrawal_status"] not in (None, "0") for row in rows)

    tables = read_input_tables(folder)
    old, new = (
        group_records(snapshot["raw_documents"], "fetch_date", "doc_id")
        for snapshot in (tables, load_all_landed_files(tables))
    )
    stored_days = {day for day, _ in old}
    expected = []
    for key in old.keys() | new.keys():
        before, after = old[key], new[key]
        if (
            key[0] in stored_days
            and key[1] is not None
            and get_distinct_entries(before) != get_distinct_entries(after)
        ):
            update_type = (
                "withdrawn"
                if has_withdrawal(after) and not has_withdrawal(before)
                else "edited"
            )
            expected.append(
                (
                    *key,
                    "added" if not before else "removed" if not after else update_type,
                )
            )
    assert {change_type for *_, change_type in expected} >= {
        "removed",
        "withdrawn",
        "edited",
    }
    assert_same_rows(changes.refetch_changes(spark, folder), expected)


def expected_results_after_load(folder):
    loaded = load_all_landed_files(read_input_tables(folder))
    sources = {
        name: make_arrow_table(name, loaded[name])
        for name in ("raw_documents", "raw_financial_facts")
    }
    return run_sql(folder, build_sql("business_results"), **sources)


def test_incremental_results_match_diff_against_full_rebuild(spark, folder):
    old, new = (
        {(row["doc_id"], row["year_offset"]): row for row in results.to_pylist()}
        for results in (
            run_sql(folder, build_sql("business_results")),
            expected_results_after_load(folder),
        )
    )
    expected = [
        (
            *key,
            "insert" if key not in old else "delete" if key not in new else "update",
            *(
                snapshot.get(key, {}).get(name)
                for name in ("net_sales", "fiscal_year")
                for snapshot in (old, new)
            ),
        )
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(incremental.incremental_business_results(spark, folder), expected)


def test_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path, awkward):
    facts, listings, responses, archives = read_tables(
        spark,
        awkward,
        "raw_financial_facts",
        "raw_documents",
        "list_replies",
        "fact_archives",
    )
    results = Store(spark, tmp_path).table("mart_business_results")
    results.overwrite(business_results(facts, listings))
    batches = read_filing_lists(responses), read_archives(archives)
    assert (
        incremental.merge_results(results, listings, *batches)
        .select("change_type")
        .distinct()
        .count()
        == 3
    )
    assert incremental.merge_results(results, listings, *batches).count() == 0
    assert_same_rows(
        results.read(), arrow_to_tuples(expected_results_after_load(awkward))
    )

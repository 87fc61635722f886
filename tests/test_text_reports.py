"""Test text reports against plain Python, since DuckDB lacks the Unicode normalisation they require."""

from collections import Counter
from itertools import groupby
from unicodedata import normalize

from filingforge.analytics.filers import filer_name_history
from filingforge.analytics.filings import filing_search
from filingforge.analytics.prose import text_block_search
from filingforge.crosscheck import build_sql
from tests.support.brute_force import group_records
from tests.support.compare import assert_same_rows, run_sql


def records(folder, query_name):
    return run_sql(folder, build_sql(query_name)).to_pylist()


def normalize_and_lowercase(text):
    return normalize("NFKC", text or "").lower()


def test_name_history(spark, folder):
    filings = [
        row | {"name": normalize("NFKC", row["filer_name"] or "").strip(" ")}
        for row in records(folder, "documents_latest")
        if row["filer_code"] and row["submit_datetime"]
    ]
    expected = []
    for (filer_code,), filer_rows in group_records(
        [row for row in filings if row["name"]], "filer_code"
    ).items():
        filer_rows.sort(key=lambda row: (row["submit_datetime"], row["doc_id"]))
        name_periods = [
            list(period) for _, period in groupby(filer_rows, lambda row: row["name"])
        ]
        start_times = [period[0]["submit_datetime"] for period in name_periods] + [None]
        expected += [
            (
                filer_code,
                version,
                period[0]["name"],
                start_times[version - 1],
                start_times[version],
                len(period),
            )
            for version, period in enumerate(name_periods, 1)
        ]
    assert_same_rows(filer_name_history(spark, folder), expected)


def test_filing_search(spark, folder):
    passthrough_columns = [
        "filer_code",
        "filer_name",
        "doc_type_name",
        "submit_date",
        "doc_description",
    ]
    candidates = [
        (
            row["doc_id"],
            term,
            *map(row.get, passthrough_columns),
            *(
                term in normalize_and_lowercase(row[name])
                for name in passthrough_columns[1::3]
            ),
        )
        for row in records(folder, "active_filings")
        for term in ("hd", "テック", "reit")
    ]
    expected = [row for row in candidates if any(row[-2:])]
    assert len({row[1] for row in expected}) == 3
    assert_same_rows(filing_search(spark, folder), expected)


def test_text_block_search(spark, folder):
    text_blocks = {
        (
            row["doc_id"],
            row["element_id"],
            row["filer_code"],
            row["period_end"],
            row["value"],
        )
        for row in records(folder, "stg_financial_facts")
        if (row["element_id"] or "").endswith("TextBlock")
    }
    match_counts = Counter()
    for doc_id, element_id, *filing_fields, text in text_blocks:
        match_counts.update(
            {
                (doc_id, element_id, term, *filing_fields): normalize_and_lowercase(
                    text
                ).count(term)
                for term in ("為替", "訴訟", "esg")
            }
        )
    assert match_counts.total() > 0
    assert_same_rows(
        text_block_search(spark, folder),
        [(*key, count) for key, count in match_counts.items() if count],
    )

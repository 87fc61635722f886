"""Tests for parsing individual landing files. The malformed responses and corrupt archives are synthetic."""

import logging
from datetime import datetime

import pytest

from filingforge.sources import zipped_tables
from filingforge.sources.archives import inspect_archives, read_archives
from filingforge.sources.code_lists import read_snapshot
from filingforge.sources.filing_lists import inspect_pages, read_filing_lists
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import SourceError
from tests.support.builders import (
    DAY,
    make_archive,
    at_hour,
    make_code_list,
    make_fact,
    make_facts_zip,
    frame,
    make_response,
    save_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows

RECORDS_PER_BODY = {
    '{"results": [{"docID": "A"}, {}]}': 2,
    '\n{\n"results":\n[{"docID": {"odd": [1]}, "docID": "A"}]}\n': 1,
    '{"metadata": 5, "results": []}': 0,
    '{"results": null}': 0,
    "{}": 0,
    '{"results": [{"docID": "A"}]': None,
    '{"results": [{"docID": "A"}': None,
    '{"results": []} and more': None,
    '{"results": []}}': None,
    '{"results": []}]}': None,
    '{"results": []}, {}': None,
    '{"results":[]}],"closed":true} junk': None,
    '{"results":[{"docID":"A"}]}],"x":[1': None,
    '{"results": []}, {"metadata": "d41d8cd98f00b204e9800998ecf8427e"}]}': None,
    '{}], "replies": [{"results": []}': None,
    '[{"results": []}]': None,
    "{'results': []}": None,
    '{"results": [{"docID": NaN}]}': None,
    '{"results": [{}, null]}': None,
    '{"results": [{}, 1]}': None,
    '{"results": [""]}': None,
    '{"results": [[]]}': None,
    '{"results": {}}': None,
    '{"results": ""}': None,
    '{"results": false}': None,
    "null": None,
    '""': None,
    "": None,
}


def test_page_must_be_single_json_object_with_valid_results_array(spark):
    pages = inspect_pages(
        frame(
            spark,
            "list_replies",
            [make_response(*page) for page in enumerate(RECORDS_PER_BODY)],
        )
    )
    counts = dict(collect_rows(pages.select("reply_id", "record_count")))
    assert {
        body: counts[reply_id] for reply_id, body in enumerate(RECORDS_PER_BODY)
    } == RECORDS_PER_BODY
    assert pages.filter("(problem IS NULL) = (record_count IS NULL)").count() == 0


def test_fields_are_parsed_as_strings_with_case_sensitive_keys(spark):
    body = '{"results": [{"docID": "", "seqNumber": 12345678901234567890123, "FILERCODE": "x", "JCN": " 1\\n"}]}'
    df = read_filing_lists(frame(spark, "list_replies", [make_response(1, body)])).rows
    assert collect_rows(
        df.select("doc_id", "seq_number", "filer_code", "jcn", "fetch_date")
    ) == [("", "12345678901234567890123", None, " 1\n", DAY)]


def test_malformed_page_invalidates_fetch_and_error_responses_are_logged(spark, caplog):
    pages = [
        make_response(1, '{"metadata": {"status": 404}}', hour=9),
        make_response(2, '{"results": [{"docID": "A"}]}', hour=10),
        make_response(3, "<p>Busy</p>", hour=10),
    ]
    with caplog.at_level(logging.WARNING):
        result = read_filing_lists(frame(spark, "list_replies", pages))
    assert result.rows.count() == 0
    assert collect_rows(result.chosen) == [(DAY, at_hour(9), 0)]
    assert [row[:3] for row in collect_rows(result.rejected)] == [
        ("list_replies", 3, "2025-06-27")
    ]
    assert "status 404" in caplog.text


def test_columns_are_read_by_position_and_blank_lines_increment_row_seq(spark):
    long_text = "長い。" * 60_000
    text = f'header\r\nshort\r\n\r\n"a\tb"\t"c""\r\nd"\t\t\t\t\t\t\t{long_text}\tsurplus\n \t""\n'
    content = make_zip(
        {
            "XBRL_TO_CSV/main_1.CSV": b"\xfe\xff" + text.encode("utf-16-be"),
            "XBRL_TO_CSV/sub/plain.csv": "header\nonly".encode("utf-16"),
            "XBRL_TO_CSV/notes.txt": b"not a table",
            "OTHER/XBRL_TO_CSV/ignored.csv": b"odd",
        }
    )
    df = read_archives(
        frame(spark, "fact_archives", [make_archive(1, "A", content)])
    ).rows
    assert_same_rows(
        df.select(
            "csv_type", "row_seq", "element_id", "item_name", "context_id", "value"
        ),
        [
            ("main", 0, "short", None, None, None),
            ("main", 2, "a\tb", 'c"\r\nd', None, long_text),
            ("main", 3, " ", None, None, None),
            ("plain.csv", 0, "only", None, None, None),
        ],
    )


def test_large_archive_round_trips_across_multiple_batches(spark):
    facts = [
        make_fact("A", f"e{n}", "c", str(n))
        for n in range(2 * zipped_tables.BATCH_RECORDS + 7)
    ]
    downloads = [
        make_archive(1, "A", make_facts_zip(facts)),
        make_archive(2, "B", make_facts_zip(facts[:3])),
    ]
    df = read_archives(frame(spark, "fact_archives", downloads)).rows
    expected = [
        (doc_id, n, f"e{n}", str(n))
        for doc_id, size in [("A", len(facts)), ("B", 3)]
        for n in range(size)
    ]
    assert_same_rows(df.select("doc_id", "row_seq", "element_id", "value"), expected)


def test_any_corrupt_table_makes_archive_unreadable(spark):
    valid_csv = "header\nrow".encode("utf-16")
    valid_zip = make_facts_zip(
        [make_fact("A", f"e{n}", "c", str(n * n)) for n in range(500)]
    )
    expected_counts = {
        valid_zip: 500,
        None: 0,
        b"": 0,
        b"Not found": 0,
        make_zip({"XBRL_TO_CSV/empty.csv": b""}): 0,
        valid_zip[:-10]: None,
        valid_zip[:200] + bytes(20) + valid_zip[220:]: None,
        make_zip(
            {"XBRL_TO_CSV/a.csv": valid_csv, "XBRL_TO_CSV/b.csv": valid_csv[:-1]}
        ): None,
        make_zip({"XBRL_TO_CSV/a.csv": valid_csv + b"\x00\xd8"}): None,
    }
    downloads = frame(
        spark,
        "fact_archives",
        [make_archive(n, "A", content) for n, content in enumerate(expected_counts)],
    )
    assert_same_rows(
        inspect_archives(downloads).select("archive_id", "record_count"),
        enumerate(expected_counts.values()),
    )


def test_code_lists_preserve_quoted_fields_and_cp932_characters(spark):
    files = [
        make_code_list(1, "fund", [["G1", "", ' 髙①,"\n㈱'], [], ["G2"]]),
        make_code_list(2, "company", [["E1"]]),
    ]
    df = read_snapshot(frame(spark, "code_lists", files), "fund").rows
    assert_same_rows(
        df.select("fund_code", "sec_code", "fund_name"),
        [("G1", None, ' 髙①,"\n㈱'), ("G2", None, None)],
    )


def test_empty_snapshot_is_distinguished_from_unreadable_snapshot(spark):
    unreadable = [
        make_code_list(1, "fund", [], hour=10)
        | {"content": make_zip({"other.csv": b""})},
        make_code_list(2, "fund", [], hour=11)
        | {"content": make_zip({"fund_codes.csv": b"a\nb\n\x81"})},
    ]
    result = read_snapshot(frame(spark, "code_lists", unreadable), "fund")
    assert result.rows is None and result.rejected.count() == 2
    assert read_snapshot(
        frame(spark, "code_lists", [*unreadable, make_code_list(3, "fund", [], 9)]),
        "fund",
    ).rows.isEmpty()


def test_downloads_are_read_from_landing_directories(spark, tmp_path):
    with pytest.raises(SourceError):
        read_landing(spark, str(tmp_path))
    files = {
        "list_replies/2025-06-27/20250630T180300/1.json": "{}日".encode(),
        "fact_archives/A/20250630T190000/a": b"PK",
    }
    save_files(tmp_path, files)
    landing = read_landing(spark, str(tmp_path))
    assert [row[1:] for row in collect_rows(landing.list_replies)] == [
        (DAY, datetime(2025, 6, 30, 18, 3), "{}日")
    ]
    assert [row[1:] for row in collect_rows(landing.fact_archives)] == [
        ("A", at_hour(19), b"PK")
    ]
    assert landing.code_lists.count() == 0

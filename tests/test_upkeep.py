"""Test backfills, repairs, schema drift checks and catalog registration on a few synthetic filings."""

import json
import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filingforge.cli import main
from filingforge.jobs.backfill import batched_facts_backfill
from filingforge.jobs.definitions import DEFAULT_ATTRIBUTION
from filingforge.jobs.naming import publish_named_tables
from filingforge.models.layers import compute_model, read_sources
from filingforge.quality.names import landing_name_drift
from filingforge.sources.tables import working_copy
from filingforge.store.layout import Store
from tests.support.builders import (
    NOON,
    make_archive,
    at_hour,
    make_code_list,
    make_fact,
    make_facts_zip,
    make_listing,
    make_page_body,
    make_response,
    summary,
    write_tables,
    make_zip,
)
from tests.support.compare import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_rows,
    arrow_to_tuples,
)


def make_zip_with_records(record_count):
    return make_facts_zip([make_fact("", "e", "c", "1")] * record_count)


def test_interrupted_backfill_preserves_first_commit(spark, tmp_path):
    archives_by_doc = {
        "F000": make_zip_with_records(2),
        "F003": None,
        "F004": b"PK cut",
        "F120": make_zip_with_records(3),
        "F121": make_zip_with_records(1),
    }
    folder = write_tables(
        tmp_path,
        raw_documents=[make_listing(f"F{n:03}") for n in range(130)],
        raw_financial_facts=[make_fact("F120", "old", "c", "1")],
        financial_fetch_progress=[
            {"doc_id": "F121", "fetched_at": NOON, "row_count": 0, "status": "empty"}
        ],
        fact_archives=[
            make_archive(n, *archive)
            for n, archive in enumerate(archives_by_doc.items())
        ],
    )
    expected = [
        ("F000", 1, 1, False, "done", 2, 2),
        ("F003", 4, 1, False, "empty", 0, 0),
        ("F120", 121, 2, True, "done", 3, 3),
    ]
    assert_same_rows(batched_facts_backfill(spark, folder), expected)


def test_repair_reloads_keys_with_source_rows_and_requeues_others(spark, tmp_path):
    days = [date(2025, 6, day) for day in (1, 2, 3, 4)]
    initial_tables = {
        "raw_documents": [make_listing("old", fetch_date=day) for day in days],
        "fetch_progress": [
            {"fetch_date": day, "fetched_at": at_hour(1), "doc_count": n}
            for day, n in zip(days, [5, 0, 1])
        ],
        "raw_financial_facts": [make_fact(doc_id, "old", "c", "1") for doc_id in "AB"],
        "financial_fetch_progress": [
            {"doc_id": doc_id, "row_count": 7, "status": "done"} for doc_id in "BC"
        ],
    }
    page_body = make_page_body([make_listing("new")] * 2)
    folder = write_tables(
        tmp_path,
        **initial_tables,
        list_replies=[
            make_response(1, page_body, days[0]),
            make_response(2, make_page_body([], 500), days[1]),
            make_response(3, page_body, days[2]),
        ],
        fact_archives=[
            make_archive(1, "A", make_zip_with_records(3)),
            make_archive(2, "B", None),
        ],
    )
    store = working_copy(spark, folder, *initial_tables)
    main(["repair", store.root, folder, "--output", str(tmp_path / "report")])
    expected = [
        ("day", "2025-06-01", "rows_missing", "reloaded", 1, 2, 2),
        ("day", "2025-06-02", "rows_surplus", "requeued", 1, 1, None),
        ("day", "2025-06-04", "unrecorded", "requeued", 1, 1, None),
        ("filing", "A", "unrecorded", "reloaded", 1, 3, 3),
        ("filing", "B", "rows_missing", "requeued", 1, 1, None),
        ("filing", "C", "rows_missing", "requeued", 0, 0, None),
    ]
    assert_same_rows(arrow_to_tuples(pq.read_table(tmp_path / "report")), expected)
    assert_same_rows(
        store.read("fetch_progress"), [(days[0], NOON, 2), (days[2], at_hour(1), 1)]
    )
    loads_before_rerun = [store.table(name).loads() for name in initial_tables]
    main(["repair", store.root, folder])
    assert [store.table(name).loads() for name in initial_tables] == loads_before_rerun


def test_name_drift_compares_observed_and_expected_names(spark, tmp_path, caplog):
    pages = [
        make_response(
            1,
            '{"results": [{"docID": null, "docID": "A", "JCN": 1, "more": {"seqNumber": 1}}]}',
            hour=9,
        ),
        make_response(2, '{"results": [{"docID": "B", "docid": "b"}]}', hour=10),
        make_response(3, '{"results": [{"unread": 1}'),
    ]
    code_lists = [
        make_code_list(1, "company", []),
        make_code_list(2, "company", []) | {"content": b"PK"},
        make_code_list(3, "other", []),
    ]
    code_lists.append(
        make_code_list(4, "fund", []) | {"content": make_zip({"funds.csv": b""})}
    )
    with caplog.at_level(logging.WARNING):
        drift_df = landing_name_drift(
            spark, write_tables(tmp_path, list_replies=pages, code_lists=code_lists)
        )
    expected = [
        ("list", "docID", "ok", 2, 0, at_hour(9), at_hour(10)),
        ("list", "JCN", "partial", 1, 1, at_hour(9), at_hour(9)),
        ("list", "more", "unknown", 1, 1, at_hour(9), at_hour(9)),
        ("list", "docid", "unknown", 1, 1, at_hour(10), at_hour(10)),
        ("list", "seqNumber", "missing", 0, 2, None, None),
        ("company", "company_codes.csv", "ok", 1, 0, NOON, NOON),
        ("fund", "fund_codes.csv", "missing", 0, 1, None, None),
        ("fund", "funds.csv", "unknown", 1, 0, NOON, NOON),
    ]
    assert_same_rows(
        drift_df.filter("found_count > 0 OR name IN ('seqNumber', 'fund_codes.csv')"),
        expected,
    )
    assert (
        drift_df.count() == 29 + 2 + 3
        and caplog.text.count("the expected name") == 27 + 1
    )


def test_new_session_resolves_all_layers_from_catalog(spark, awkward):
    databases_before = {database.name for database in spark.catalog.listDatabases()}
    tables_by_name = {
        row["table_name"]: row
        for row in collect_records(publish_named_tables(spark, awkward))
    }
    assert len(tables_by_name) == 13
    for name, row in tables_by_name.items():
        assert row["kind"] == ("view" if name[:4] in ("raw_", "stg_") else "table")
        assert row["is_published"] == (
            name.startswith("mart_") or name == "stg_financial_facts"
        )
        assert row["credit"] == (DEFAULT_ATTRIBUTION if row["is_published"] else None)
        assert not row["is_published"] or (row["title"] and row["description"])
    for name in ("documents", "companies", "funds", "financial_facts"):
        expected_count = len(read_records(awkward, f"raw_{name}"))
        assert (
            tables_by_name[f"raw_{name}"]["row_count"]
            == tables_by_name[f"stg_{name}"]["row_count"]
            == expected_count
        )
    (database,) = {
        database.name for database in spark.catalog.listDatabases()
    } - databases_before
    for name in ("stg_documents", "stg_companies", "stg_funds", "stg_financial_facts"):
        assert_same_rows(
            spark.table(f"{database}.{name}"),
            compute_model(name, read_sources(spark, awkward)),
        )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Populate a store through the CLI using custom input field and file names, with 50 filings per commit."""
    folder = tmp_path_factory.mktemp("upkeep")
    filing_numbers = range(60)
    body = make_page_body(
        make_listing(f"F{n:02}", filer_code=f"E{n:02}", sec_code=f"S{n:02}")
        for n in filing_numbers
    )
    ratio_zips = [
        make_facts_zip(
            [make_fact("", summary("EquityToAssetRatio"), "CurrentYearInstant", str(n))]
        )
        for n in filing_numbers
    ]
    company_master_zip = make_zip(
        {
            "Filers (all).csv": "note\nheader\nE02,法人,上場\nE03,法人,上場\n".encode(
                "cp932"
            )
        }
    )
    write_tables(
        folder,
        list_replies=[make_response(1, body.replace('"filerCode"', '"submitter.id"'))],
        fact_archives=[
            make_archive(n, f"F{n:02}", ratio_zips[n]) for n in filing_numbers
        ],
        code_lists=[make_code_list(1, "company", []) | {"content": company_master_zip}],
    )
    (folder / "types.csv").write_text("doc_type_code,doc_type_name\n120,Yearly\n")
    root = str(folder / "store")
    main(["init", root, str(folder / "types.csv")])
    input_name_args = [
        "--entry-key",
        "filer_code=submitter.id",
        "--list-member",
        "company=Filers (all).csv",
    ]
    publish_args = ["--database", "upkeep", "--credit", "It's ours; \\ yours"]
    main(
        [
            "refresh",
            root,
            str(folder),
            "--run-date",
            "2025-06-30",
            "--filings-per-commit",
            "50",
            *input_name_args,
            *publish_args,
        ]
    )
    return Store(spark, root)


def test_input_names_are_configurable(store):
    assert (
        store.read("mart_documents")
        .join(store.read("mart_companies"), "filer_code")
        .count()
        == 2
    )


def test_large_load_is_committed_in_batches(store):
    assert [load.kind for load in store.table("raw_financial_facts").loads()] == [
        "full",
        "append",
        "append",
    ]
    assert (
        store.read("raw_financial_facts").count()
        == store.read("financial_fetch_progress").count()
        == 60
    )


def test_generated_ddl_script_registers_tables_in_another_session(spark, store):
    reader_session = spark.newSession()
    script = (
        Path(store.root, "definitions/00000001.sql")
        .read_text()
        .replace("`upkeep`", "elsewhere")
    )
    for statement in script.splitlines():
        reader_session.sql(statement)
    for database in ("upkeep", "elsewhere"):
        properties = dict(
            collect_rows(
                reader_session.sql(f"SHOW TBLPROPERTIES {database}.mart_funds")
            )
        )
        expected = {
            "title": "Fund master",
            "published": "true",
            "credit": "It's ours; \\ yours",
        }
        assert properties.items() >= expected.items()
        query = f"SELECT filer_code FROM {database}.stg_financial_facts WHERE numeric_value = 7"
        assert collect_rows(reader_session.sql(query)) == [("E07",)]


def test_reports_accept_parameters(store, tmp_path):
    def get_report_doc_ids(name, *overrides):
        main(
            [
                "report",
                store.root,
                name,
                "--output",
                str(tmp_path / name),
                *[f"--set={x}" for x in overrides],
            ]
        )
        return sorted(pq.read_table(tmp_path / name)["doc_id"].to_pylist())

    assert get_report_doc_ids("metric_history", "sec_codes=S05,S06") == ["F05", "F06"]
    element = f"element={summary('EquityToAssetRatio')}"
    assert get_report_doc_ids(
        "element_ranking", element, "context=CurrentYearInstant", "count=2"
    ) == ["F58", "F59"]
    bounds = f"bounds={json.dumps({'equity_to_asset_ratio': [3, None]})}"
    assert get_report_doc_ids(
        "company_screen", "first_year=2025", "last_year=2025", bounds, "rank_by=profit"
    ) == ["F03"]
    assert (
        get_report_doc_ids("docs_to_fetch", "filing_types=130", "max_filings=null")
        == []
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        get_report_doc_ids("metric_history", "colour=red")


def test_check_writes_all_violations_to_output(store, tmp_path):
    with pytest.raises(SystemExit, match="equity ratios"):
        main(["check", store.root, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "equity_ratios_above_1").num_rows == 58

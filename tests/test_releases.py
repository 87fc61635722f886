"""Test audited releases, load metrics and data visibility for SQL readers between load and release. All filings are synthetic."""

import json
import logging
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from filingforge.cli import main
from filingforge.crosscheck import build_sql
from filingforge.jobs.audit_trail import (
    read_attempt_findings,
    read_attempt_outcomes,
    record_attempt,
)
from filingforge.jobs.compaction import vacuum_table, compact_fact_store
from filingforge.jobs.definitions import (
    register_parsers,
    register_tables,
    generate_database_name,
)
from filingforge.jobs.documentation import catalog_table
from filingforge.jobs.loading import load_totals, replace_rows
from filingforge.jobs.naming import audited_release, live_staged_views
from filingforge.jobs.publishing import (
    ReleaseBlocked,
    build_candidate,
    publish,
    release,
    release_findings,
    compute_table_sizes,
)
from filingforge.jobs.refresh import refresh
from filingforge.models import facts as fact_models
from filingforge.models.documents import cast_listings
from filingforge.models.layers import MODEL_SOURCES, compute_model, read_sources
from filingforge.quality.audit import ALL_TESTS, select_tests
from filingforge.quality.published import grain_check
from filingforge.schemas import RAW_SCHEMAS
from filingforge.settings import RunSettings
from filingforge.sources.archives import read_archives
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import SourceError, working_copy
from filingforge.store import files
from filingforge.store.layout import MARTS, Store
from tests.support.brute_force import load_all_landed_files, read_input_tables
from tests.support.builders import (
    NEXT_DAY,
    make_archive,
    make_arrow_table,
    make_code_list,
    company,
    make_fact,
    make_facts_zip,
    make_summary_facts,
    frame,
    make_listing,
    make_page_body,
    make_response,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plans import get_query_plan


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Write a dataset where filing A has two listings and two facts. The landing data holds filing B (out-of-range ratio) and two filers."""
    return write_tables(
        tmp_path_factory.mktemp("small"),
        raw_documents=[make_listing("A"), make_listing("A")],
        raw_financial_facts=make_summary_facts("A", "EquityToAssetRatio", 0.4, 0.3),
        raw_companies=[company("E1", "Trade")],
        raw_funds=[{"fund_code": "G1"}],
        doc_types=[{"doc_type_code": "120", "doc_type_name": "Yearly"}],
        list_replies=[
            make_response(
                1,
                make_page_body([make_listing("B", filer_code=None, period_end="soon")]),
                NEXT_DAY,
            )
        ],
        fact_archives=[
            make_archive(
                1,
                "B",
                make_facts_zip(
                    make_summary_facts("B", "EquityToAssetRatio", 40, "－", 0.5)
                ),
            )
        ],
        code_lists=[
            make_code_list(
                1, "company", [["E1", "", "", "", "1,0"], ["E2", "", "", "", "10"]]
            )
        ],
    )


@pytest.fixture
def named(spark, small):
    store = working_copy(spark, small, *MODEL_SOURCES)
    database = generate_database_name()
    publish(store)
    register_tables(store, database)
    return store, database


def inject_join_fanout(monkeypatch):
    """Patch the staged view to join every listing of a filing instead of only the latest."""
    monkeypatch.setattr(
        fact_models,
        "latest_listings",
        lambda df, keys: cast_listings(df).select("doc_id", *keys),
    )


def test_grain_check_and_table_sizes_detect_join_fanout(
    spark, as_if_large, small, monkeypatch
):
    def get_staged_stats():
        layers = read_sources(spark, small)
        staged_filter = "table_name = 'stg_financial_facts'"
        layers["stg_financial_facts"] = compute_model("stg_financial_facts", layers)
        return [
            tuple(df.filter(staged_filter).first()[1:])
            for df in (grain_check(spark, small), compute_table_sizes(layers))
        ]

    assert get_staged_stats() == [(2, 2, 0, 1, True), (2, 1, 21)]
    inject_join_fanout(monkeypatch)
    assert get_staged_stats() == [(4, 2, 2, 2, False), (4, 1, 21)]


def test_blocked_and_interrupted_releases_preserve_previous_marts(
    spark, named, small, monkeypatch, caplog
):
    store, database = named

    def get_published_counts():
        sql_counts = [
            spark.newSession().table(f"{database}.{name}").count() for name in MARTS
        ]
        assert sql_counts == [store.read(name).count() for name in MARTS]
        return (
            *sql_counts,
            catalog_table(store).read().groupBy().max("row_count").first()[0],
        )

    with monkeypatch.context() as patch, caplog.at_level(logging.WARNING):
        inject_join_fanout(patch)
        with pytest.raises(ReleaseBlocked, match="pass stg_financial_facts.fanout$"):
            refresh(store, read_landing(spark, small), RunSettings(), incremental=True)
        with pytest.raises(ReleaseBlocked, match="pass stg_financial_facts.fanout$"):
            publish(store)
    assert "mart_business_results.ratio has 1 findings" in caplog.text

    candidate = build_candidate(store, read_sources(spark, store.root), tests=[])
    write_text = files.write_text
    with pytest.raises(ReleaseBlocked):
        release(store, candidate, select_tests(["ratio"]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "write_text",
            lambda *args: 1 / 0 if "/releases/" in args[1] else write_text(*args),
        )
        release(store, candidate, blocking=[])
    assert get_published_counts() == (2, 1, 1, 2, 2)

    refresh(store, read_landing(spark, small), RunSettings(), incremental=True)
    assert get_published_counts() == (3, 2, 1, 5, 5)
    assert (
        json.loads(max(Path(store.root).glob("releases/0*")).read_text())[
            "mart_business_results.ratio"
        ]
        == 1
    )

    blocking_tests_df = (
        read_attempt_outcomes(store)
        .filter("is_blocking AND test_name != 'grain'")
        .drop("table_name", "is_blocking")
    )
    blocked_attempts = [
        (2, "fanout", 1, False),
        (3, "fanout", 1, False),
        (4, "ratio", None, False),
    ]
    assert_same_rows(
        blocking_tests_df,
        [(1, "fanout", 0, True), *blocked_attempts, (5, "fanout", 0, True)],
    )
    fanout_findings = [("stg_financial_facts", "fanout", '{"doc_id":"A"}', 2.0)]
    assert [
        collect_rows(read_attempt_findings(store, attempt))
        for attempt in (2, 3, 4, None)
    ] == [fanout_findings, fanout_findings, [], []]


def test_blocked_release_records_keys_that_failed_blocking_tests(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_documents=[make_listing("A")] * 3,
        raw_financial_facts=make_summary_facts("A", "EquityToAssetRatio", 1, 40) * 2,
        raw_companies=[],
        raw_funds=[{"fund_code": None}] * 2,
        doc_types=[],
    )
    expected = [
        ("mart_business_results", "ratio", '{"doc_id":"A","year_offset":-1}', 40.0),
        ("mart_funds", "grain", '{"fund_code":null}', 2.0),
    ]
    assert_same_rows(
        release_findings(spark, folder, ["ratio", "fanout", "mart_funds.grain"]),
        expected,
    )


def test_blocked_release_reports_duplicate_facts_without_rescanning_source(
    spark, tmp_path
):
    tables = dict.fromkeys(MODEL_SOURCES, []) | {
        "raw_financial_facts": [make_fact("A", "e", None, "1")] * 3
    }
    folder = write_tables(tmp_path / "sources", **tables)
    store = Store(spark, tmp_path / "store")
    blocking_tests = select_tests(["stg_financial_facts.grain"])
    candidate = build_candidate(
        store, read_sources(spark, folder), list(blocking_tests)
    )
    write_tables(Path(folder), raw_financial_facts=[])
    with pytest.raises(ReleaseBlocked):
        release(store, candidate, blocking_tests)
    key = '{"doc_id":"A","element_id":"e","context_id":null}'
    assert collect_rows(read_attempt_findings(store)) == [
        ("stg_financial_facts", "grain", key, 3.0)
    ]


def test_audit_trail_excludes_incomplete_attempts(spark, tmp_path, capsys):
    store = Store(spark, tmp_path)
    (tmp_path / "audits/00000001").mkdir(parents=True)
    assert read_attempt_outcomes(store).count() == 0
    with pytest.raises(SourceError, match="no release attempt 1"):
        read_attempt_findings(store)
    assert (
        record_attempt(
            store, dict.fromkeys(select_tests(["ratio"]), 7), [], is_released=True
        )
        == 2
    )
    main(["audits", store.root])
    assert (
        "|2|mart_business_results|ratio|false|7|true|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_blocking_tests_are_configurable(spark, small):
    failures = {("mart_documents", "grain"): 1, ("mart_business_results", "ratio"): 1}
    counts_before = {
        "mart_documents": 2,
        "mart_companies": 1,
        "mart_funds": 1,
        "mart_business_results": 2,
    }
    counts_after = {
        "mart_documents": 3,
        "mart_companies": 2,
        "mart_funds": 1,
        "mart_business_results": 5,
    }
    expected = []
    for test in ALL_TESTS:
        table = test.table_name
        blocks_by_default = test.test_name == "fanout" or test == (
            "mart_business_results",
            "grain",
        )
        expected.append(
            (
                1,
                *test,
                True,
                failures.get(test, 0),
                False,
                counts_after.get(table, 5),
                counts_before.get(table),
            )
        )
        expected.append(
            (
                2,
                *test,
                blocks_by_default,
                failures.get(test, 0),
                True,
                counts_after.get(table, 5),
                counts_after.get(table),
            )
        )
    assert_same_rows(audited_release(spark, small), expected)
    with pytest.raises(ValueError, match="no data test colour"):
        select_tests(["grain", "colour"])


def test_views_update_on_load_while_marts_and_catalog_update_on_rebuild(spark, small):
    initial_counts = {
        "documents": (2, 2),
        "companies": (1, 1),
        "funds": (1, 0),
        "facts": (2, 2),
    }
    loaded_counts = {
        "documents": (3, 2),
        "companies": (2, 2),
        "funds": (1, 0),
        "facts": (5, 2),
    }
    expected = []
    for phase, view_counts, mart_counts in [
        ("published", initial_counts, initial_counts),
        ("loaded", loaded_counts, initial_counts),
        ("rebuilt", loaded_counts, loaded_counts),
    ]:
        for name in ("documents", "companies", "funds"):
            expected += [
                (phase, f"{layer}_{name}", *view_counts[name], None)
                for layer in ("raw", "stg")
            ]
            expected.append(
                (phase, f"mart_{name}", *mart_counts[name], mart_counts[name][0])
            )
        expected += [
            (phase, "doc_types", 1, None, None),
            (phase, "raw_financial_facts", view_counts["facts"][0], None, None),
            (
                phase,
                "stg_financial_facts",
                *view_counts["facts"],
                mart_counts["facts"][0],
            ),
            (
                phase,
                "mart_business_results",
                *mart_counts["facts"],
                mart_counts["facts"][0],
            ),
        ]
    assert_same_rows(live_staged_views(spark, small), expected)


def test_registered_view_supports_filter_pushdown_and_aqe_skew_join(
    spark, named, capsys
):
    (store, database), reader_session = named, spark.newSession()
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "'A' AS doc_id", "'e' AS element_id", "string(id) AS value"
    )
    store.table("raw_financial_facts").overwrite(
        skewed_df.to(RAW_SCHEMAS["raw_financial_facts"])
    )
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        reader_session.conf.set(f"spark.sql.adaptive.{name}", "8k")
    staged_df = reader_session.sql(
        f"SELECT filer_code, value FROM {database}.stg_financial_facts WHERE element_id = 'e'"
    )
    assert len(staged_df.collect()) == 20_000
    plan = get_query_plan(staged_df, capsys)
    assert "skew=true" in plan and "EqualTo(element_id,e)" in plan


def test_registered_tables_remain_readable_after_deleting_obsolete_paths(
    spark, named, capsys
):
    (store, database), reader_session = named, spark.newSession()
    assert reader_session.table(f"{database}.stg_financial_facts").count() == 2
    for doc_id, content in [
        ("A", None),
        ("C", make_facts_zip([make_fact("C", "e", "c", "7")])),
    ]:
        archives_df = frame(spark, "fact_archives", [make_archive(1, doc_id, content)])
        replace_rows(store, "raw_financial_facts", read_archives(archives_df))
    for _ in range(2):
        store.table("doc_types").overwrite(frame(spark, "doc_types", []))
    store.table("raw_funds").overwrite(frame(spark, "raw_funds", []))

    for name in ("raw_financial_facts", "doc_types", "raw_funds"):
        main(["compact", store.root, name])
    obsolete_paths = [Path(line) for line in capsys.readouterr().out.split()]
    assert [path.name for path in obsolete_paths if path.is_dir()] == [
        "00000002",
        "00000003",
        "00000002",
        "00000001",
    ]
    for path in obsolete_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert collect_rows(
        reader_session.table(f"{database}.stg_financial_facts").select(
            "doc_id", "numeric_value"
        )
    ) == [("C", 7)]
    assert [
        reader_session.table(f"{database}.{name}").count()
        for name in ("doc_types", "stg_funds")
    ] == [1, 0]


def test_vacuum_deletes_only_versions_written_by_current_run(spark, tmp_path):
    previous_store = Store(spark, tmp_path)
    current_store = Store(spark, tmp_path)
    for store in (previous_store, current_store, current_store):
        store.table("raw_funds").overwrite(frame(spark, "raw_funds", []))
    skipped_paths = vacuum_table(current_store, current_store.table("raw_funds"))
    assert [Path(path).name for path in skipped_paths] == ["00000001", "00000001.full"]
    assert sorted(path.name for path in tmp_path.glob("raw_funds/*/")) == [
        "00000001",
        "00000003",
    ]


def test_compaction_merges_small_files_and_preserves_initial_load(spark, awkward):
    def compute_fact_stats(tables):
        facts = tables["raw_financial_facts"]
        return (
            len(facts),
            len({row["doc_id"] for row in facts}),
            sum(len(row["value"] or "") for row in facts),
        )

    stats_by_phase = {
        row[0]: row[1:]
        for row in collect_rows(compact_fact_store(spark, awkward, loads=3))
    }
    before = compute_fact_stats(read_input_tables(awkward))
    after = compute_fact_stats(load_all_landed_files(read_input_tables(awkward)))
    assert stats_by_phase["stored"] == (*before, 1, 0, 0) and stats_by_phase[
        "compacted"
    ] == (*after, 1, 1, 1)
    assert (
        stats_by_phase["loaded"][:4] == (*after, 1)
        and stats_by_phase["loaded"][4] == stats_by_phase["loaded"][5] >= 3
    )


def test_load_totals_for_small_load(spark, small):
    expected = [
        ("raw_documents", 2, 1, 0, 3, 2, 1),
        ("raw_financial_facts", 2, 3, 0, 5, 3, 1),
        ("raw_companies", 1, 2, 1, 2, 2, 1),
        ("raw_funds", 1, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(load_totals(spark, small), expected)


def test_load_totals_for_delete_only_loads(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_documents=[make_listing("A")],
        raw_financial_facts=[make_fact("A", "e", "c", "1")],
        raw_companies=[company("E1", None)],
        raw_funds=[{"fund_code": "G1"}],
        list_replies=[make_response(1, make_page_body([]))],
        fact_archives=[make_archive(1, "A", None)],
        code_lists=[make_code_list(1, "company", []), make_code_list(2, "fund", [])],
    )
    assert_same_rows(
        load_totals(spark, folder), [(name, 1, 0, 1, 0, 0, 0) for name in RAW_SCHEMAS]
    )


def test_load_totals_collected_during_write_match_recount(spark, as_if_large, awkward):
    before = read_input_tables(awkward)
    after = load_all_landed_files(before)
    incoming = load_all_landed_files(before | dict.fromkeys(RAW_SCHEMAS, []))
    parse_stats = run_sql(
        awkward,
        build_sql("parse_failures"),
        **{name: make_arrow_table(name, incoming[name]) for name in RAW_SCHEMAS},
    )
    expected = []
    for name in RAW_SCHEMAS:
        initial_count, inserted_count, final_count = (
            len(tables[name]) for tables in (before, incoming, after)
        )
        table_stats = [
            row for row in parse_stats.to_pylist() if row["table_name"] == name
        ]
        parse_counts = [
            sum(row[column] for row in table_stats)
            for column in ("filled_count", "failed_count")
        ]
        expected.append(
            (
                name,
                initial_count,
                inserted_count,
                initial_count + inserted_count - final_count,
                final_count,
                *parse_counts,
            )
        )
    assert_same_rows(load_totals(spark, awkward), expected)


def test_exported_sql_parsers_match_library_behavior_in_new_session(spark, tmp_path):
    store = Store(spark, tmp_path)
    reader_session = spark.newSession()
    first_ddl, second_ddl = (
        Path(register_parsers(store, "parsers")).read_text() for _ in range(2)
    )
    assert first_ddl == second_ddl
    for statement in first_ddl.replace("`parsers`", "other_parsers").splitlines():
        reader_session.sql(statement)
    reader_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    cases_by_parser = {
        "decimal": {
            " .5\t": Decimal("0.5"),
            "1e-2000000000": 0,
            "1,0": None,
            "１２": None,
            "9" * 35: None,
            "": None,
        },
        "bigint": {"-12.5": -13, "1e3": 1000, "9223372036854775807.5": None},
        "integer": {"2147483647": 2**31 - 1, "2147483648": None},
        "date": {
            "2024/1/5T23:59": date(2024, 1, 5),
            "2024-01": None,
            "2024-02-30": None,
            None: None,
        },
        "timestamp": {
            "2024-3-10  2:30": datetime(2024, 3, 10, 2, 30),
            "2024-03-10 02:30:15": None,
        },
    }
    for parser, expected in cases_by_parser.items():
        input_df = frame(
            reader_session, "doc_types", [{"doc_type_name": text} for text in expected]
        )
        parsed_df = input_df.selectExpr(
            "doc_type_name", f"other_parsers.parse_{parser}(doc_type_name) AS value"
        )
        assert dict(collect_rows(parsed_df)) == expected

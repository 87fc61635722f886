from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.crosscheck import build_sql
from filingforge.jobs.documentation import catalog_columns
from filingforge.jobs.export import export_facts, export_table
from filingforge.jobs.publishing import build_tables
from filingforge.models.documents import active_listings, latest_listings
from filingforge.models.facts import STAGED_FACT_SOURCES, stg_financial_facts
from filingforge.models.results import business_results
from filingforge.sources.tables import read_tables
from filingforge.store.layout import Store
from tests.support.builders import make_fact, frame, make_listing, summary
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
)
from tests.test_refresh import PUBLISHED_STATEMENTS

NON_CONSOLIDATED_SUFFIX = "_NonConsolidatedMember"


def results(spark, facts, *columns):
    tables = frame(spark, "raw_financial_facts", facts), frame(
        spark, "raw_documents", [make_listing("A")]
    )
    return business_results(*tables).select("doc_id", "fiscal_year", *columns)


def test_any_consolidated_row_excludes_all_non_consolidated_years(spark):
    facts = [
        make_fact(
            "A",
            summary("NetSales"),
            f"CurrentYearDuration{NON_CONSOLIDATED_SUFFIX}",
            "1",
        ),
        make_fact("A", summary("Unmapped"), "Prior2YearDuration_RetailMember", "－"),
        make_fact(
            "unlisted",
            summary("NetSales"),
            f"CurrentYearDuration{NON_CONSOLIDATED_SUFFIX}",
            "2",
        ),
        make_fact("unlisted", summary("NetSales"), "Prior5YearDuration", "3"),
    ]
    assert_same_rows(
        results(spark, facts, "net_sales"), [("A", 2023, None), ("unlisted", None, 2)]
    )


def test_ifrs_element_takes_precedence_only_when_numeric(spark):
    facts = [
        make_fact("A", summary(element), f"{year}Duration", value)
        for year, element, value in [
            ("CurrentYear", "NetSales", "9"),
            ("CurrentYear", "RevenueIFRS", "4"),
            ("CurrentYear", "RevenueIFRS", "5"),
            ("Prior1Year", "NetSales", "8"),
            ("Prior1Year", "RevenueIFRS", "－"),
        ]
    ]
    assert_same_rows(
        results(spark, facts, "net_sales"), [("A", 2025, 5), ("A", 2024, 8)]
    )


def test_misnamed_ifrs_ratio_maps_to_net_assets_per_share_in_yen(spark):
    facts = [
        make_fact(
            "A",
            summary("EquityToAssetRatioIFRS"),
            "CurrentYearInstant",
            "1316.5",
            unit_id="JPYPerShares",
        ),
        make_fact(
            "A",
            summary("EquityToAssetRatioIFRS"),
            "Prior1YearInstant",
            "9",
            unit_id="USDPerShares",
        ),
    ]
    assert_same_rows(
        results(spark, facts, "net_assets_per_share", "equity_to_asset_ratio"),
        [("A", 2025, Decimal("1316.5"), None), ("A", 2024, None, None)],
    )


def test_listing_deduplication_and_status_filtering(spark):
    listings = frame(
        spark,
        "raw_documents",
        [
            make_listing("time", filer_name="wins", submit_datetime="2025-06-27 10:00"),
            make_listing(
                "time",
                filer_name="zzz",
                submit_datetime="2025-6-27 9:00",
                fetch_date=date(2025, 7, 1),
            ),
            make_listing("day", filer_name="wins", fetch_date=date(2025, 7, 1)),
            make_listing("day", filer_name="zzz", disclosure_status="1"),
            make_listing("withdrawn", filer_name="wins"),
            make_listing("withdrawn", submit_datetime=None, withdrawal_status="2"),
            make_listing("closed", filer_name="wins", disclosure_status="1"),
            make_listing("closed", filer_name=None),
        ],
    )
    assert {
        name for _, name in collect_rows(latest_listings(listings, ["filer_name"]))
    } == {"wins"}
    assert_same_rows(active_listings(listings, []), [("time",), ("day",)])
    assert_same_rows(
        active_listings(listings, [], disclosure_statuses=["1"]), [("closed",)]
    )


def test_build_tables_is_idempotent_and_sets_column_comments(spark, tmp_path, awkward):
    (tmp_path / "types.csv").write_text(
        "doc_type_code,doc_type_name\n012,Memo\n120,Yearly\n"
    )
    store = Store(spark, tmp_path / "store")
    first_run, second_run = (
        collect_rows(build_tables(store, awkward, str(tmp_path / "types.csv")))
        for _ in range(2)
    )

    expected = [("doc_types", 2, 2, 2)]
    for name, statement in PUBLISHED_STATEMENTS.items():
        table = run_sql(awkward, build_sql(statement))
        expected.append(
            (name, table.num_rows, len(table[0].unique()), table.num_columns)
        )
        assert all(column.description for column in spark.catalog.listColumns(name))
    assert_same_rows(first_run, expected)
    assert_same_rows(second_run, expected)
    assert (
        spark.sql("SELECT * FROM stg_documents WHERE doc_type_name = 'Yearly'").count()
        > 0
    )


def test_catalog_counts_match_published_tables(spark, folder):
    catalog = collect_records(catalog_columns(spark, folder))
    assert len(catalog) == 106 and all(column["title"] for column in catalog)
    expected = []
    for name in PUBLISHED_TABLES:
        table = run_sql(folder, build_sql(PUBLISHED_STATEMENTS[name]))
        for ordinal, column in enumerate(table.schema.names, 1):
            expected.append(
                (
                    name,
                    column,
                    ordinal,
                    table.num_rows,
                    table.num_rows - table[column].null_count,
                )
            )
    compared_fields = [
        "table_name",
        "column_name",
        "ordinal",
        "row_count",
        "filled_count",
    ]
    assert_same_rows(
        [[column[name] for name in compared_fields] for column in catalog], expected
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path, awkward):
    store = Store(spark, tmp_path)
    staged = stg_financial_facts(spark, awkward)
    facts, *other_sources = read_tables(spark, awkward, *STAGED_FACT_SOURCES)
    export_facts(store, facts.replace("JPY", "stale"), *other_sources)
    years = [row[0] for row in collect_rows(export_facts(store, facts, *other_sources))]

    exported = export_table(store).read()
    assert_same_rows(exported.drop("period_year"), staged)
    partition_dirs = [Path(file).parent.name for file in exported.inputFiles()]
    assert None in years and len(partition_dirs) == len(set(partition_dirs)) == len(
        years
    )
    for file in exported.inputFiles():
        elements = (
            pq.read_table(file, columns=["element_id"], partitioning=None)[0]
            .drop_null()
            .to_pylist()
        )
        assert elements == sorted(elements)

"""Test tie-breaking, null handling and boundary cases of the data quality checks, using synthetic filings and hand-written expected rows."""

from datetime import date
from decimal import Decimal

from tests.support.builders import (
    NEXT_DAY,
    NOON,
    company,
    make_fact,
    make_summary_facts,
    make_listing,
    summary,
)
from tests.support.compare import assert_same_rows

NON_CONSOLIDATED_CONTEXT = "CurrentYearDuration_NonConsolidatedMember"


def loaded(doc_id, row_count, status="done"):
    return {
        "doc_id": doc_id,
        "fetched_at": NOON,
        "row_count": row_count,
        "status": status,
    }


def test_grain_check_flags_duplicate_null_keys_and_passes_empty_tables(run):
    facts = [make_fact("A", None, None, value) for value in "123"] + make_summary_facts(
        "A", "NetSales", 1
    )
    columns = "table_name row_count key_count repeated_keys max_rows_per_key passed"
    result_df = run(
        "grain_check",
        columns,
        [make_listing("A"), make_listing("A")],
        facts,
        [company("E1", None)],
        raw_funds=[],
    )
    expected = [
        ("mart_documents", 2, 1, 1, 2, False),
        ("stg_financial_facts", 4, 2, 1, 3, False),
    ]
    expected += [
        ("mart_companies", 1, 1, 0, 1, True),
        ("mart_business_results", 1, 1, 0, 1, True),
    ]
    assert_same_rows(result_df, [*expected, ("mart_funds", 0, 0, 0, 0, True)])


def test_duplicate_and_missing_listings_preserve_fact_counts(run):
    facts = [make_fact(doc_id, "e", "c", "1") for doc_id in "AAB"]
    columns = "doc_id raw_rows staged_rows listing_rows avoided_rows passed"
    result_df = run(
        "fanout_check", columns, [make_listing(doc_id) for doc_id in "AAAC"], facts
    )
    assert_same_rows(result_df, [("A", 2, 2, 3, 4, True), ("B", 1, 1, 0, 0, True)])


def test_parse_failures_include_empty_strings_and_exclude_text_facts(run):
    facts = [
        make_fact("A", "e", "c", value)
        for value in ("1", None, "", "b", "b", "a ", "a ")
    ]
    facts.append(make_fact("A", "e", "c", "prose", unit_id=None))
    result_df = run(
        "parse_failures",
        "column_name filled_count failed_count distinct_failures top_failure",
        [],
        facts,
    )
    empty_columns = "seq_number period_start period_end submit_datetime ope_datetime capital".split()
    assert_same_rows(
        result_df,
        [("value", 6, 5, 3, "a "), *((name, 0, 0, 0, None) for name in empty_columns)],
    )


def test_reconciliation_accepts_zero_count_ledger_entry_without_rows(run):
    fetched_days = [{"fetch_date": NEXT_DAY, "fetched_at": NOON, "doc_count": 2}]
    ledgers = {
        "fetch_progress": fetched_days,
        "financial_fetch_progress": [loaded("A", 1), loaded("B", 1), loaded("C", 0)],
    }
    facts = [make_fact(doc_id, "e", "c", "1") for doc_id in "AAB"]
    result_df = run(
        "ledger_reconciliation",
        "item recorded_rows stored_rows problem",
        [make_listing("A")],
        facts,
        **ledgers,
    )
    expected = [
        ("2025-06-27", None, 1, "unrecorded"),
        ("2025-06-28", 2, 0, "rows_missing"),
    ]
    assert_same_rows(result_df, [*expected, ("A", 1, 2, "rows_surplus")])


def test_foreign_key_check_matches_exactly_and_ignores_nulls(run):
    listings = [
        make_listing("A", issuer_code="e1", parent_doc_id="B"),
        make_listing("B", filer_code=None, fund_code="G2"),
    ]
    listings += [make_listing("C", parent_doc_id="A ", withdrawal_status="2")] * 2
    lookup_tables = {
        "raw_funds": [{"fund_code": "G1", "filer_code": "E9"}],
        "doc_types": [{"doc_type_code": "120"}],
    }
    tables = listings, [make_fact("Z", "e", "c", "1")], [company("E1", None)]
    expected = [
        ("raw_documents.issuer_code", "e1", 1),
        ("raw_documents.fund_code", "G2", 1),
    ]
    expected += [
        ("raw_documents.parent_doc_id", "A ", 2),
        ("raw_funds.filer_code", "E9", 1),
    ]
    result_df = run(
        "broken_references",
        "reference missing_code row_count",
        *tables,
        **lookup_tables,
    )
    assert_same_rows(result_df, [*expected, ("raw_financial_facts.doc_id", "Z", 1)])


def test_usual_unit_is_chosen_by_filing_count_not_row_count(run):
    filing_units = [("A", "USD")] * 3 + [("B", "JPY"), ("C", None), ("D", None)]
    facts = [
        make_fact(doc_id, "e", "c", "1", unit_id=unit) for doc_id, unit in filing_units
    ]
    result_df = run(
        "unit_mismatches",
        "unit_id usual_unit_id fact_count filing_count usual_filing_count",
        [],
        facts,
    )
    assert_same_rows(result_df, [("USD", "JPY", 3, 1, 1)])


def test_summaries_are_compared_only_to_statements_with_same_basis_and_standard(run):
    statement_values = {"A": "5.0001", "equal": "5.0", "ifrs": "6", "blank": "－"}
    facts = [
        make_fact(doc_id, "jppfs_cor:NetSales", "CurrentYearDuration", value)
        for doc_id, value in statement_values.items()
    ]
    facts += [
        row
        for doc_id in ("A", "equal", "blank", "basis")
        for row in make_summary_facts(doc_id, "NetSales", 5, 9)
    ]
    facts += [
        *make_summary_facts("ifrs", "RevenueIFRS", 5),
        make_fact("basis", "jppfs_cor:NetSales", NON_CONSOLIDATED_CONTEXT, "6"),
    ]
    result_df = run(
        "summary_statement_mismatches",
        "doc_id metric summary_value statement_value",
        [],
        facts,
    )
    assert_same_rows(result_df, [("A", "net_sales", 5, Decimal("5.0001"))])


def test_filing_is_eligible_for_backfill_if_any_listing_qualifies(run):
    listings = [make_listing(doc_id) for doc_id in "AABCD"] + [
        make_listing("D", withdrawal_status="2", fetch_date=NEXT_DAY)
    ]
    listings += [
        make_listing("untimed", submit_datetime=None),
        make_listing("no-tables", csv_flag="0"),
    ]
    ledger = [loaded("A", 1), loaded("B", 0, "empty"), loaded("C", 1, "Done")]
    columns = (
        "submit_year eligible_count done_count empty_count pending_count done_share"
    )
    result_df = run(
        "backfill_coverage", columns, listings, financial_fetch_progress=ledger
    )
    assert_same_rows(result_df, [(2025, 4, 1, 1, 1, 0.25), (None, 1, 0, 0, 1, 0.0)])


def test_metric_coverage_includes_unpopulated_metrics_and_null_year(run):
    facts = (
        make_summary_facts("A", "NetSales", 1)
        + make_summary_facts("B", "NetSales", "－")
        + make_summary_facts("unlisted", "NetSales", 1)
    )
    columns = "fiscal_year metric row_count filled_count filer_count filled_share"
    result_df = run(
        "metric_coverage",
        columns,
        [make_listing("A"), make_listing("B", withdrawal_status="2")],
        facts,
    )
    expected = [(2025, "net_sales", 2, 1, 1, 0.5), (2025, "roe", 2, 0, 0, 0.0)]
    expected += [(None, "net_sales", 1, 1, 0, 1.0), (None, "roe", 1, 0, 0, 0.0)]
    assert_same_rows(result_df.filter("metric IN ('net_sales', 'roe')"), expected)


def test_unmapped_elements_are_counted_only_for_selected_basis(run):
    facts = make_summary_facts("A", "Fees", 1, 2, "－") * 2 + make_summary_facts(
        "A", "NetSales", 5
    )
    facts += [
        make_fact("A", summary("Hidden"), NON_CONSOLIDATED_CONTEXT, "1"),
        make_fact("B", summary("Fees"), NON_CONSOLIDATED_CONTEXT, "1"),
    ]
    columns = "element_id fact_count numeric_count filing_count years_without_sales"
    assert_same_rows(
        run("unmapped_summary_elements", columns, [], facts),
        [(summary("Fees"), 7, 5, 2, 3)],
    )


def test_element_dictionary_breaks_label_frequency_ties_lexicographically(run):
    facts = [
        make_fact("A", "p:q:r", "c", "1", item_name=label)
        for label in (None, None, "b")
    ]
    facts += [
        make_fact("B", "p:q:r", "c", "x", item_name="a"),
        make_fact("B", "bare", "c", None),
        make_fact("B", None, "c", "1"),
    ]
    columns = "element_id prefix item_name fact_count numeric_count filing_count filer_count last_period_end"
    expected = [
        ("p:q:r", "p", "a", 4, 3, 2, 1, date(2025, 3, 31)),
        ("bare", None, None, 1, 0, 1, 0, None),
    ]
    assert_same_rows(
        run("element_dictionary", columns, [make_listing("A")], facts), expected
    )


def test_context_ids_are_parsed_into_dimensions(run):
    expected = [
        (
            "Prior4YearInstant_AMember_NonConsolidatedMember_BMember",
            -4,
            False,
            "Instant",
            "AMember_BMember",
        ),
        (
            "Prior5YearDuration_XNonConsolidatedMember",
            None,
            False,
            "Duration",
            "XNonConsolidatedMember",
        ),
        ("currentYear_Duration", None, True, None, "Duration"),
        ("CurrentYearDuration_", 0, True, "Duration", None),
        ("", None, True, None, None),
    ]
    facts = [make_fact("A", "e", context, "1") for context, *_ in [*expected, (None,)]]
    result_df = run(
        "context_dims",
        "context_id year_offset is_consolidated period_kind segment",
        [],
        facts,
    )
    assert_same_rows(result_df, expected)


def test_null_flag_is_not_counted_as_false(run):
    listings = [make_listing("A", csv_flag=flag) for flag in ("1", "1", "0", None)] + [
        make_listing("B", doc_type_code=None)
    ]
    result_df = run(
        "flag_profile", "flag doc_type_code true_count false_count null_count", listings
    )
    assert_same_rows(
        result_df.filter("flag = 'has_csv'").drop("flag"),
        [("120", 2, 1, 1), (None, 1, 0, 0)],
    )


def test_scale_check_flags_factor_of_exactly_100_from_lower_median(run):
    facts = make_summary_facts(
        "A", "NetSales", 1, 100, "9999.9999", 10_000, 0
    ) + make_summary_facts("short", "NetSales", 1, 1000, -1)
    result_df = run(
        "scale_error_suspects", "doc_id year_offset typical_value ratio", [], facts
    )
    assert_same_rows(result_df, [("A", 0, 100, 0.01), ("A", -3, 100, 100.0)])


def test_non_numeric_consolidated_row_takes_precedence_over_non_consolidated_rows(run):
    facts = [
        make_fact(doc_id, summary("NetSales"), NON_CONSOLIDATED_CONTEXT, "1")
        for doc_id in "AB"
    ]
    facts += [
        make_fact("A", summary(""), "Prior4YearDuration_XMember", "－"),
        make_fact("B", summary("X"), "Prior5Year", "1"),
    ]
    result_df = run(
        "summary_facts", "doc_id year_offset is_consolidated is_picked", [], facts
    )
    assert_same_rows(
        result_df,
        [("A", 0, False, False), ("A", -4, True, True), ("B", 0, False, True)],
    )


def test_metric_source_is_first_element_with_numeric_value(run):
    facts = make_summary_facts("A", "RevenueIFRS", 1, "－") + make_summary_facts(
        "A", "NetSales", 2, 3
    )
    facts += make_summary_facts("A", "EquityToAssetRatioIFRS", None, 8)
    facts.append(
        make_fact(
            "A",
            summary("EquityToAssetRatioIFRS"),
            "CurrentYearInstant",
            "7",
            unit_id="JPYPerShares",
        )
    )
    result_df = run(
        "metric_sources",
        "year_offset metric metric_value is_ifrs overridden_value",
        [],
        facts,
    )
    expected = [(0, "net_sales", 1, True, 2), (-1, "net_sales", 3, False, None)]
    assert_same_rows(result_df, [*expected, (0, "net_assets_per_share", 7, True, None)])


def test_export_counts_code_points_and_includes_null_year(run):
    facts = [
        make_fact("A", "e", "c", value) for value in ("12", "12", "\U00020bb7", None)
    ] + [make_fact("B", "e", "c", None)]
    columns = "period_year row_count filing_count numeric_count value_chars"
    result_df = run("export_facts_by_year", columns, [make_listing("A")], facts)
    assert_same_rows(result_df, [(2025, 4, 1, 2, 5), (None, 1, 1, 0, 0)])


def test_hidden_years_counts_only_years_without_consolidated_rows(run):
    facts = [
        make_fact(doc_id, summary("NetSales"), NON_CONSOLIDATED_CONTEXT, "1")
        for doc_id in "AB"
    ] + make_summary_facts("A", "NetSales", "－")
    facts.append(
        make_fact(
            "A", summary("NetSales"), "Prior1YearDuration_NonConsolidatedMember", "1"
        )
    )
    result_df = run(
        "doc_preference",
        "doc_id has_consolidated picked_rows hidden_rows hidden_years",
        [],
        facts,
    )
    assert_same_rows(result_df, [("A", True, 1, 2, 1), ("B", False, 1, 0, 0)])


def test_gaap_precedence_counts_only_unequal_numeric_values_as_differing(run):
    facts = make_summary_facts("A", "RevenueIFRS", 1, 2, 3, "－") + make_summary_facts(
        "A", "NetSales", "1.0", 9, None, 4
    )
    result_df = run(
        "gaap_precedence",
        "metric figure_count ifrs_count both_count differing_count",
        [],
        facts,
    )
    assert_same_rows(result_df, [("net_sales", 4, 3, 2, 1)])


def test_unit_guard_rejects_null_and_invalid_units(run):
    unit_values = [
        ("JPYPerShares", "1"),
        ("pure", "2"),
        ("pure", "3"),
        (None, "4"),
        ("USDPerShares", "－"),
    ]
    element = summary("EquityToAssetRatioIFRS")
    facts = [
        make_fact("A", element, "CurrentYearInstant", value, unit_id=unit)
        for unit, value in unit_values
    ]
    assert_same_rows(
        run("unit_guard", "unit_id refused_value", [], facts), [("pure", 3), (None, 4)]
    )


def test_table_counts_grain_violations_and_unparsed_values_include_duplicates(run):
    facts = [make_fact("A", None, "c", value) for value in ("?", "?", None, "1")]
    tables = {
        "facts": facts,
        "raw_funds": [],
        "fetch_progress": [],
        "financial_fetch_progress": [],
    }
    assert_same_rows(
        run("table_counts", "row_count key_count", **tables), [(4, 1)] + [(0, 0)] * 5
    )
    key = '{"doc_id":"A","element_id":null,"context_id":"c"}'
    assert_same_rows(run("grain_violations", "key row_count", **tables), [(key, 4)])
    assert_same_rows(
        run("unparsed_values", "column_name raw_text row_count", **tables),
        [("value", "?", 2)],
    )

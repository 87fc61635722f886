"""Test report tie-breaking, null handling and boundary conditions on synthetic filings with hand-written expected rows."""

from decimal import Decimal

from tests.support.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    company,
    make_fact,
    make_summary_facts,
    make_filing,
    make_listing,
)
from tests.support.compare import assert_same_rows


def test_only_ratios_above_one_are_violations(run):
    facts = make_summary_facts(
        "A", "EquityToAssetRatio", "1", "1.0001", "-3", "－", "1.00004"
    )
    facts += make_summary_facts("unlisted", "EquityToAssetRatio", 45)
    listings = [make_listing("A", withdrawal_status="2")]
    result_df = run(
        "ratio_violations", "doc_id year_offset equity_to_asset_ratio", listings, facts
    )
    assert_same_rows(result_df, [("A", -1, Decimal("1.0001")), ("unlisted", 0, 45)])


def test_panel_takes_all_metrics_for_each_year_from_latest_report(run):
    listings = [
        make_listing(
            "old", period_end="2024-03-31", submit_datetime="2025-12-01 09:00"
        ),
        make_listing("A"),
        make_listing("B"),
        make_listing("untimed", submit_datetime=None),
        make_listing("x-fund", fund_code="G1"),
        make_listing("x-correction", doc_type_code="130"),
        make_listing("x-withdrawn", withdrawal_status="2"),
    ]
    facts = [
        row
        for listing in listings
        if listing["doc_id"] != "B"
        for row in make_summary_facts(listing["doc_id"], "NetSales", 1, 2)
    ]
    facts += make_summary_facts("B", "NetSales", 5) + make_summary_facts(
        "B", "NetIncomeLoss", 7, 8
    )
    facts += make_summary_facts("B", "ProfitLossAttributableToOwnersOfParent", 6)
    result_df = run(
        "company_year_panel",
        "fiscal_year doc_id industry net_sales profit",
        listings,
        facts,
    )
    assert_same_rows(
        result_df,
        [
            (2025, "B", None, 5, 6),
            (2024, "B", None, None, 8),
            (2023, "old", None, 2, None),
        ],
    )


def test_industry_statistics_exclude_invalid_ratios_and_interpolate_median(run):
    metrics_by_filer = {
        "A": (1, "1"),
        "B": (2, "-0.5"),
        "C": (4, "1.01"),
        "D": (13, "0.4"),
        "unknown": ("－", "40"),
    }
    facts = []
    for code, (sales, ratio) in metrics_by_filer.items():
        facts += make_summary_facts(code, "NetSales", sales) + make_summary_facts(
            code, "EquityToAssetRatio", ratio
        )
    columns = "industry company_count mean_net_sales median_net_sales mean_equity_ratio median_equity_ratio"
    listings = [make_listing(code, filer_code=code) for code in metrics_by_filer]
    result_df = run(
        "industry_comparison",
        columns,
        listings,
        facts,
        [company(code, "food") for code in "ABCD"],
    )
    assert_same_rows(
        result_df, [("food", 4, 5.0, 3.0, 0.3, 0.4), (None, 1, None, None, None, None)]
    )


def test_industry_leaders_break_ties_by_filer_code_and_use_industry_total_for_shares(
    run,
):
    sales = {"A": 1, "B": 1, "C": 1, "D": 1, "E": 1, "F": 5, "G": 0, "H": -4}
    facts = [
        row
        for code, amount in sales.items()
        for row in make_summary_facts(code, "NetSales", amount)
    ]
    listings = [make_listing(code, filer_code=code) for code in sales]
    companies = [company(code, "food") for code in sales]
    result_df = run(
        "industry_leaders",
        "rank_no filer_code cumulative_share",
        listings,
        facts,
        companies,
    )
    assert_same_rows(
        result_df,
        [(1, "F", 0.5), (2, "A", 0.6), (3, "B", 0.7), (4, "C", 0.8), (5, "D", 0.9)],
    )


def test_corrected_results_use_latest_non_null_correction(run):
    listings = [
        make_filing("R", "120", "01 09:00"),
        make_filing("C1", "130", "02 09:00", parent_doc_id="R"),
        make_filing("C2", "130", "02 09:00", parent_doc_id="C1"),
        make_filing("untimed", "130", None, parent_doc_id="R"),
        make_filing(
            "withdrawn", "130", "09 09:00", parent_doc_id="R", withdrawal_status="2"
        ),
    ]
    facts = make_summary_facts("R", "NetSales", 1, 1, 1, None, 1) + make_summary_facts(
        "C1", "NetSales", 2, 2, 1
    )
    facts += make_summary_facts("C2", "NetSales", 3, "－") + make_summary_facts(
        "untimed", "NetSales", 4, 4, 4, 4
    )
    facts += make_summary_facts("withdrawn", "NetSales", 9, 9, 9, 9, 9)
    columns = "year_offset original_value current_value source_doc_id is_changed"
    expected = [(0, 1, 3, "C2", True), (-1, 1, 2, "C1", True), (-2, 1, 1, "C1", False)]
    expected += [(-3, None, 4, "untimed", True), (-4, 1, 1, "R", False)]
    assert_same_rows(
        run("corrected_annual_results", columns, listings, facts), expected
    )


def test_restated_figures_compare_first_and_last_reports(run):
    listings = [
        make_listing(f"Y{year}", period_end=f"{year}-03-31")
        for year in (2023, 2024, 2025)
    ]
    listings.append(
        make_listing("Z-untimed", period_end="2023-03-31", submit_datetime=None)
    )
    facts = make_summary_facts("Z-untimed", "NetSales", None, 7) + make_summary_facts(
        "Y2023", "NetSales", 5, "7.0001"
    )
    facts += make_summary_facts("Y2024", "NetSales", 8, 6) + make_summary_facts(
        "Y2025", "NetSales", 1, "－", "5.0"
    )
    result_df = run(
        "restated_figures",
        "fiscal_year first_doc_id last_doc_id last_reported report_count",
        listings,
        facts,
    )
    assert_same_rows(result_df, [(2022, "Z-untimed", "Y2023", Decimal("7.0001"), 2)])


def test_holdings_join_reports_as_of_submission_time(run):
    report_times = {
        "A": "10 09:00",
        "B": "10 09:00",
        "untimed": None,
        "later": "20 09:01",
    }
    listings = [
        make_filing(doc_id, "120", time) for doc_id, time in report_times.items()
    ] + [make_filing("no-year-0", "120", "15 09:00")]
    facts = [
        row
        for n, doc_id in enumerate(report_times)
        for row in make_summary_facts(doc_id, "NetSales", n)
    ]
    facts += make_summary_facts("no-year-0", "NetSales", None, 9)
    holding_times = {
        "before": "10 08:59",
        "same-minute": "10 09:00",
        "after": "20 09:00",
        "no-time": None,
    }
    listings += [
        make_filing(doc_id, "350", time, filer_code="H", issuer_code="E1")
        for doc_id, time in holding_times.items()
    ]
    result_df = run(
        "holdings_with_known_results", "doc_id report_doc_id net_sales", listings, facts
    )
    assert_same_rows(
        result_df, [("before", None, None), ("same-minute", "B", 1), ("after", "B", 1)]
    )


def test_earliest_closing_filing_determines_tender_offer_outcome(run):
    child_filings = [
        ("A1", "270", "05 09:00", "A"),
        ("A2", "260", "05 09:00", "A"),
        ("A0", "260", None, "A"),
        ("A3", "250", "02 09:00", "A"),
        ("A4", "250", "03 09:00", "A3"),
        ("A5", "290", "02 09:00", "A"),
        ("B1", "260", None, "B"),
    ]
    listings = [make_filing(doc_id, "240", "01 09:00") for doc_id in "ABC"]
    listings += [
        make_filing(*filing_args, parent_doc_id=parent)
        for *filing_args, parent in child_filings
    ]
    listings += [
        make_filing("C1", "270", "04 09:00", parent_doc_id="C"),
        make_filing("C1", None, None, withdrawal_status="2"),
    ]
    result_df = run(
        "tender_offer_outcomes",
        "doc_id correction_count opinion_count outcome days_open",
        listings,
    )
    assert_same_rows(
        result_df,
        [
            ("A", 1, 1, "reported", 4),
            ("B", 0, 0, "withdrawn", None),
            ("C", 0, 0, "open", None),
        ],
    )


def test_sales_growth_requires_exact_base_year(run):
    facts = make_summary_facts("A", "NetSales", 16, 8, 4, 4, 1) + make_summary_facts(
        "B", "NetSales", 9, 0, 3
    )
    columns = "filer_code fiscal_year growth compound_growth rising_years"
    expected = [
        ("E1", 2021, None, None, 0),
        ("E1", 2022, 3.0, None, 1),
        ("E1", 2023, 0.0, None, 0),
    ]
    expected += [("E1", 2024, 1.0, None, 1), ("E1", 2025, 1.0, 1.0, 2)]
    expected += [("E2", 2023, None, None, 0), ("E2", 2025, None, None, 0)]
    assert_same_rows(
        run(
            "sales_growth",
            columns,
            [make_listing("A"), make_listing("B", filer_code="E2")],
            facts,
        ),
        expected,
    )


def test_segment_shares_require_positive_total(run):
    segment_values = [
        ("_BMember", 3),
        ("_BMember", 1),
        ("_AMember", 3),
        ("_CMember", -2),
        ("_DMember", "－"),
        ("", 99),
    ]
    segment_values += [
        ("_NonConsolidatedMember_AMember", 2),
        ("_NonConsolidatedMember_BMember", -2),
    ]
    facts = [
        make_fact("A", "jppfs_cor:NetSales", f"CurrentYearDuration{suffix}", str(value))
        for suffix, value in segment_values
    ]
    facts.append(
        make_fact("A", "jppfs_cor:NetSales", "Prior1YearDuration_AMember", "50")
    )
    result_df = run(
        "segment_sales", "is_consolidated segment sales_share rank_no", [], facts
    )
    expected = [(True, "A", 0.75, 1), (True, "B", 0.75, 2), (True, "C", -0.5, 3)]
    expected += [(False, "A", None, 1), (False, "B", None, 2)]
    assert_same_rows(
        result_df.selectExpr(
            "is_consolidated", "left(segment, 1)", "sales_share", "rank_no"
        ),
        expected,
    )


def test_ifrs_switch_requires_different_standard_in_previous_year(run):
    reports = [
        ("E1", 2023, "NetSales"),
        ("E1", 2024, "RevenueIFRS"),
        ("E1", 2025, "RevenueIFRS"),
    ]
    reports += [("E2", 2023, "NetSales"), ("E2", 2025, "RevenueIFRS")]
    listings = [
        make_listing(f"{code}-{year}", filer_code=code, period_end=f"{year}-03-31")
        for code, year, _ in reports
    ]
    facts = [
        row
        for code, year, element in reports
        for row in make_summary_facts(f"{code}-{year}", element, 1)
    ]
    listings.append(make_listing("superseded", period_end="2023-01-31"))
    facts += make_summary_facts("superseded", "RevenueIFRS", 1) + make_summary_facts(
        "E2-2023", "RevenueIFRS", None, 1
    )
    result_df = run(
        "ifrs_adoption",
        "industry fiscal_year company_count ifrs_count switch_count",
        listings,
        facts,
    )
    assert_same_rows(
        result_df, [(None, 2023, 2, 0, 0), (None, 2024, 1, 1, 1), (None, 2025, 2, 2, 0)]
    )


def test_company_screen_requires_every_year_within_inclusive_bounds(run):
    roe_by_filer = {
        "A": ["0.05"] * 3,
        "B": ["0.05"] * 3,
        "C": ["0.2", "0.05", "0.05", "-1"],
        "unlisted": ["0.9"] * 3,
    }
    roe_by_filer |= {
        "low": ["0.9", "0.0499", "0.9"],
        "null": ["0.9", "－", "0.9"],
        "short": ["0.9"] * 2,
    }
    facts = []
    for code, values in roe_by_filer.items():
        facts += make_summary_facts(code, "RateOfReturnOnEquity", *values)
        facts += make_summary_facts(
            code, "EquityToAssetRatio", *["0.3", "1", "0.5"][: len(values)]
        )
        facts += make_summary_facts(
            code, "NetCashProvidedByUsedInOperatingActivities", *[0] * len(values)
        )
    listings = [
        make_listing(code, filer_code=code, period_end="2024-03-31")
        for code in roe_by_filer
    ]
    companies = [
        company(code, None, listing_status="非上場" if code == "unlisted" else "上場")
        for code in roe_by_filer
    ]
    result_df = run("company_screen", "filer_code rank_no", listings, facts, companies)
    assert_same_rows(result_df, [("C", 1), ("A", 2), ("B", 3)])


def test_conflicting_facts_compare_only_numeric_values_with_same_unit(run):
    fact_values = [
        ("same", "5", "JPY"),
        ("same", "5.0", "JPY"),
        ("same", "6", "USD"),
        ("same", "prose", "JPY"),
    ]
    fact_values += [
        ("other", "1", None),
        ("other", "1", None),
        ("other", "-2", None),
        (None, "1", "JPY"),
        (None, "2", "JPY"),
    ]
    facts = [
        make_fact("A", element, "c", value, unit_id=unit)
        for element, value, unit in fact_values
    ]
    result_df = run(
        "conflicting_facts",
        "element_id unit_id fact_count value_count min_value max_value",
        [],
        facts,
    )
    assert_same_rows(result_df, [("other", None, 3, 2, -2, 1)])


def test_element_ranking_keeps_duplicates_and_sorts_nulls_last(run):
    values = [("B", "7"), ("A", "7"), ("A", "7"), ("0", "－"), ("C", "-1")]
    facts = [
        make_fact(doc_id, "jppfs_cor:NetSales", "CurrentYearDuration", value)
        for doc_id, value in values
    ]
    facts.append(
        make_fact("D", "jppfs_cor:NetSales", "CurrentYearDuration_AMember", "99")
    )
    result_df = run(
        "element_ranking", "rank_no doc_id filer_code", [make_listing("A")], facts
    )
    assert_same_rows(
        result_df,
        [
            (1, "A", "E1"),
            (2, "A", "E1"),
            (3, "B", None),
            (4, "C", None),
            (5, "0", None),
        ],
    )


def test_annual_reports_are_ordered_with_nulls_last(run):
    listings = [
        make_listing("B"),
        make_listing("A", submit_datetime=None),
        make_listing("0", period_end=None),
    ]
    listings += [
        make_listing("Z", period_end="2024-03-31"),
        make_listing("fix", doc_type_code="130", parent_doc_id="B"),
    ]
    columns = "doc_id report_no previous_doc_id days_since_previous correction_count"
    expected = [
        ("Z", 1, None, None, 0),
        ("B", 2, "Z", 365, 1),
        ("A", 3, "B", 0, 0),
        ("0", 4, "A", None, 0),
    ]
    assert_same_rows(run("annual_report_history", columns, listings), expected)


def test_any_withdrawal_sets_streamed_status_to_withdrawn(run):
    listings = [
        make_listing("A"),
        make_listing("A"),
        make_listing("A", filer_code="E2", fetch_date=NEXT_DAY),
    ]
    listings += [
        make_listing("B"),
        make_listing("B", filer_code=None, submit_datetime=None, withdrawal_status="1"),
    ]
    listings += [
        make_listing("C", withdrawal_status=None),
        make_listing("D", disclosure_status="1"),
    ]
    result_df = run(
        "stream_filing_status",
        "doc_id filer_code listing_count last_listed status",
        listings,
    )
    expected = [("A", "E2", 3, NEXT_DAY, "active"), ("B", "E1", 2, DAY, "withdrawn")]
    assert_same_rows(
        result_df,
        [*expected, ("C", "E1", 1, DAY, "other"), ("D", "E1", 1, DAY, "other")],
    )


def test_submission_is_late_only_if_all_eligible_listings_are_late(run):
    listings = [
        make_listing("A"),
        make_listing("A", fetch_date=NEXT_DAY),
        make_listing("B", fetch_date=NEXT_DAY),
    ]
    listings += [
        make_listing("B", withdrawal_status="1"),
        make_listing("C", doc_type_code=None),
    ]
    listings.append(make_listing("D", submit_datetime="?"))
    result_df = run(
        "stream_daily_submissions",
        "submit_date doc_type_code filing_count late_count",
        listings,
    )
    assert_same_rows(result_df, [(DAY, "120", 2, 1), (DAY, None, 1, 0)])


def test_holding_alerts_are_deduplicated_and_never_retracted(run):
    def make_holding(doc_id, **overrides):
        return make_listing(
            doc_id, **{"doc_type_code": "350", "issuer_code": "L", **overrides}
        )

    listings = [
        make_holding("A"),
        make_holding("A", fetch_date=NEXT_DAY),
        make_holding("A", withdrawal_status="2"),
    ]
    listings += [
        make_holding("A", filer_code="E2"),
        make_holding("B", issuer_code="U"),
        make_holding("C", filer_code=None),
    ]
    companies = [company("L", "food"), company("U", "food", listing_status="非上場")]
    result_df = run(
        "stream_holding_alerts", "doc_id holder_code industry", listings, [], companies
    )
    assert_same_rows(result_df, [("A", "E1", "food"), ("A", "E2", "food")])


def test_fetch_queue_excludes_filings_in_ledger_regardless_of_status(run):
    listings = [
        make_listing("A", submit_datetime="2025-6-1 9:00", fetch_date=NEXT_DAY),
        make_listing("A"),
        make_listing("done"),
    ]
    listings += [
        make_listing("B", submit_datetime=None),
        make_listing("B", csv_flag="0"),
        make_listing("C", withdrawal_status=None),
    ]
    ledger = [{"doc_id": "done", "fetched_at": NOON, "row_count": 0, "status": "empty"}]
    result_df = run(
        "stream_fetch_queue",
        "doc_id last_submitted waiting_since",
        listings,
        financial_fetch_progress=ledger,
    )
    assert_same_rows(result_df, [("A", "2025-6-1 9:00", DAY), ("B", None, DAY)])

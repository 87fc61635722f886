"""Tests for tie-breaking and null handling in filer, fund and link reports, using hand-written synthetic filings."""

from datetime import date

from tests.support.builders import (
    NEXT_DAY,
    NOON,
    company,
    make_fact,
    make_summary_facts,
    make_filing,
    make_listing,
    summary,
)
from tests.support.compare import assert_same_rows

NON_CONSOLIDATED_CONTEXT = "CurrentYearInstant_NonConsolidatedMember"


def funds(**managers):
    return [
        {"fund_code": code, "filer_code": manager} for code, manager in managers.items()
    ]


def make_holding_report(doc_id, holder, issuer, **columns):
    return make_filing(
        doc_id, "350", "01 09:00", filer_code=holder, issuer_code=issuer, **columns
    )


def test_census_distinguishes_null_groups_from_subtotals_and_avoids_long_overflow(run):
    capital = 9 * 10**17
    companies = [
        company(f"E{n}", "food", capital=str(capital), consolidated="有")
        for n in range(11)
    ]
    companies.append(company("X", None, listing_status=None, capital="?"))
    columns = (
        "level industry listing_status filer_count consolidated_count total_capital"
    )
    expected = [
        ("detail", "food", "上場", 11, 11, 11 * capital),
        ("industry", "food", None, 11, 11, 11 * capital),
    ]
    expected += [
        ("detail", None, None, 1, 0, None),
        ("industry", None, None, 1, 0, None),
    ]
    expected.append(("total", None, None, 12, 11, 11 * capital))
    assert_same_rows(run("company_census", columns, companies=companies), expected)


def test_crosswalk_requires_13_ascii_digits_and_flags_ambiguity_in_both_directions(run):
    jcn1, jcn2, jcn3, jcn4 = (f"{number:013}" for number in range(1, 5))
    filings = [
        ("a", "A", jcn1),
        ("a", "A", jcn1),
        ("c", "C", jcn2),
        ("d", "D", jcn3),
        ("e", "D", jcn4),
        ("f", None, jcn1),
    ]
    filings += [("g", "A", f"{jcn2}\n"), ("h", "A", "１" * 13)]
    listings = [
        make_listing(doc_id, filer_code=code, jcn=number)
        for doc_id, code, number in filings
    ]
    companies = [
        company("A", None, corporate_number=jcn1),
        company("B", None, corporate_number=jcn2),
    ]
    result = run(
        "corporate_number_crosswalk",
        "filer_code in_master filing_count is_ambiguous",
        listings,
        [],
        companies,
    )
    expected = [
        ("A", True, 1, False),
        ("B", True, 0, True),
        *((code, False, 1, True) for code in "CDD"),
    ]
    assert_same_rows(result, expected)


def test_master_table_joins_keep_duplicates_and_drop_unmatched_keys(run):
    listings = [make_listing("A", fund_code="G1", withdrawal_status="2")] * 2
    listings += [
        make_listing("B", filer_code="E9", fund_code="G9"),
        make_listing("C", filer_code=None),
    ]
    tables = {
        "companies": [company("E1", None)],
        "raw_funds": funds(G1="E1", G2="E1", G3="E9", G4=None),
    }
    assert_same_rows(
        run("filings_with_company", "doc_id industry", listings, **tables),
        [("A", None)] * 2,
    )
    assert_same_rows(
        run("filings_with_fund", "doc_id fund_code", listings, **tables),
        [("A", "G1")] * 2,
    )
    assert_same_rows(
        run("fund_issuers", "fund_code manager_fund_count", **tables),
        [("G1", 2), ("G2", 2)],
    )


def test_amendment_links_allow_negative_lag_and_self_references(run):
    listings = [
        make_filing("P", "120", "05 00:00", withdrawal_status="2"),
        make_filing("A", "130", "04 23:59", parent_doc_id="P"),
    ]
    listings += [
        make_filing("B", "130", None, parent_doc_id="B"),
        make_filing("C", "130", "06 09:00", parent_doc_id="p"),
    ]
    result = run(
        "amendment_links",
        "doc_id parent_found parent_doc_type_code days_after",
        listings,
    )
    assert_same_rows(
        result,
        [("A", True, "120", -1), ("B", True, "130", None), ("C", False, None, None)],
    )


def test_amendment_chains_are_classified_as_complete_broken_or_loop(run):
    parents = {
        "R": None,
        "R1": "R",
        "R2": "R1",
        "B": "gone",
        "B1": "B",
        "L": "L",
        "L1": "L",
    }
    listings = [
        make_listing(doc_id, parent_doc_id=parent) for doc_id, parent in parents.items()
    ]
    expected = [
        ("R", "R", 0, "complete"),
        ("R1", "R", 1, "complete"),
        ("R2", "R", 2, "complete"),
    ]
    expected += [("B", "B", 0, "broken"), ("B1", "B", 1, "broken")]
    expected += [("L", None, None, "loop"), ("L1", None, None, "loop")]
    assert_same_rows(
        run("amendment_chain_roots", "doc_id root_doc_id depth chain_status", listings),
        expected,
    )


def test_corrections_follow_latest_parent_links_across_document_types(run):
    listings = [
        make_listing("R"),
        make_listing("S"),
        make_filing(
            "note", "180", "01 09:00", parent_doc_id="R", withdrawal_status="2"
        ),
    ]
    listings += [
        make_filing("C", "130", "02 09:00", parent_doc_id="note"),
        make_filing("D", "130", "02 09:00", parent_doc_id="S"),
    ]
    listings.append(make_filing("D", "130", "02 09:00", fetch_date=NEXT_DAY))
    facts = [
        row
        for value, doc_id in enumerate("RSCD")
        for row in make_summary_facts(doc_id, "NetSales", value)
    ]
    assert_same_rows(
        run("corrected_annual_results", "doc_id source_doc_id", listings, facts),
        [("R", "C"), ("S", "S")],
    )


def test_top_20_holders_break_ties_by_filer_code(run):
    listings = [make_holding_report(f"D{n}", f"H{n:02}", None) for n in range(21)] + [
        make_holding_report("again", "H20", "I")
    ] * 2
    listings += [
        make_holding_report("withdrawn", "H19", "I", withdrawal_status="2"),
        make_holding_report("nameless", None, "I"),
    ]
    result = run(
        "large_holding_filers", "rank_no filer_code report_count issuer_count", listings
    )
    assert_same_rows(
        result, [(1, "H20", 2, 1), *((n + 2, f"H{n:02}", 1, 0) for n in range(19))]
    )


def test_holding_groups_use_deduplicated_undirected_edges(run):
    edges = [("b", "C"), ("C", "b"), ("a", "b"), ("S", "S"), ("N", None)]
    listings = [make_holding_report(f"D{n}", *edge) for n, edge in enumerate(edges)]
    listings.append(make_holding_report("withdrawn", "a", "A", withdrawal_status="2"))
    result = run(
        "holding_groups", "filer_code group_code group_size link_count", listings
    )
    assert_same_rows(result, [("a", "C", 3, 1), ("b", "C", 3, 2), ("C", "C", 3, 1)])


def test_subsidiary_closure_excludes_self_pairs_and_uses_shortest_path(run):
    subsidiaries = {"A": " B ,,C", "B": "C,B", "C": "A"}
    listings = [
        make_listing(code, filer_code=code, subsidiary_code=codes)
        for code, codes in subsidiaries.items()
    ]
    expected = [
        ("A", "B", 1),
        ("A", "C", 1),
        ("B", "C", 1),
        ("B", "A", 2),
        ("C", "A", 1),
        ("C", "B", 2),
    ]
    assert_same_rows(
        run("subsidiary_closure", "parent_code subsidiary_code depth", listings),
        expected,
    )


def test_peak_hour_is_computed_per_month_and_ties_resolve_to_earliest(run):
    times = ["03 08:00", "03 15:00", "02 09:00", "02 10:00", "01 15:59", None]
    listings = [make_filing(f"D{n}", "120", time) for n, time in enumerate(times)]
    listings += [
        make_filing("X", None, "09 23:00", filer_code=None),
        make_filing("Y", None, "10 00:00", filer_code=None),
    ]
    result = run(
        "submission_timing",
        "doc_type_code filing_count filer_count peak_date peak_hour",
        listings,
    )
    assert_same_rows(
        result, [("120", 5, 1, date(2025, 6, 2), 15), (None, 2, 0, date(2025, 6, 9), 0)]
    )


def test_filing_lag_keeps_negative_lags_and_groups_unknown_filers_under_null_industry(
    run,
):
    reports = {"01": "E1", "11": "E9", "12": None, "30": "E1"}
    listings = [
        make_filing(day, "120", f"{day} 09:00", filer_code=code)
        for day, code in reports.items()
    ]
    listings = [
        entry | {"period_end": "2025-06-10"}
        for entry in [*listings, make_listing("fund", fund_code="G1")]
    ]
    columns = "industry report_count mean_days median_days max_days"
    assert_same_rows(
        run("filing_lag", columns, listings, [], [company("E1", None)]),
        [(None, 4, 3.5, 1.5, 20)],
    )


def test_reasons_are_split_on_ascii_commas_and_deduplicated_per_filing(run):
    listings = [
        make_filing("A", "180", "01 09:00", current_report_reason=" a,a ,,b，c,　a")
    ]
    listings += [
        make_filing("B", "180", None, current_report_reason="a", filer_code=None),
        make_filing("C", "180", "01 09:00"),
    ]
    result = run(
        "extraordinary_report_reasons",
        "submit_year reason filing_count filer_count",
        listings,
    )
    assert_same_rows(
        result,
        [
            (2025, "a", 1, 1),
            (2025, "b，c", 1, 1),
            (2025, "　a", 1, 1),
            (None, "a", 1, 0),
        ],
    )


def test_withdrawal_with_null_timestamp_excludes_filing_facts(run):
    listings = [
        make_listing("A"),
        make_listing("A", filer_code="E2", fetch_date=NEXT_DAY),
        make_listing("C", disclosure_status="1"),
    ]
    listings += [make_listing("B"), make_filing("B", None, None, withdrawal_status="1")]
    facts = [make_fact(doc_id, "e", "c", "1") for doc_id in "AABCD"]
    assert_same_rows(
        run("facts_with_filing", "doc_id filer_code", listings, facts),
        [("A", "E2")] * 2,
    )


def test_is_balanced_requires_exact_match_and_is_null_for_missing_values(run):
    balance_sheets = {
        "A": ["3", "1", "2"],
        "B": ["3", "1", "2.0001"],
        "C": ["3", "－", "3"],
    }
    facts = [make_fact("A", "jppfs_cor:Assets", "CurrentYearInstant_XMember", "9")]
    facts += [
        make_fact("A", "jppfs_cor:Assets", "CurrentYearDuration", "2"),
        make_fact("A", "jppfs_cor:X", NON_CONSOLIDATED_CONTEXT, None),
    ]
    for doc_id, values in balance_sheets.items():
        line_items = zip(["Assets", "Liabilities", "NetAssets"], values)
        facts += [
            make_fact(doc_id, f"jppfs_cor:{name}", "CurrentYearInstant", value)
            for name, value in line_items
        ]
    expected = [
        ("A", True, 3, True),
        ("A", False, None, None),
        ("B", True, 3, False),
        ("C", True, 3, None),
    ]
    assert_same_rows(
        run(
            "statement_items",
            "doc_id is_consolidated total_assets is_balanced",
            [],
            facts,
        ),
        expected,
    )


def test_element_is_selected_independently_per_consolidation_basis(run):
    facts = make_summary_facts("A", "RevenueIFRS", 1) + make_summary_facts(
        "A", "NetSales", 2, "－"
    )
    facts += [
        make_fact("A", summary(name), NON_CONSOLIDATED_CONTEXT, "3")
        for name in ("NetSales", "DividendPaidPerShare")
    ]
    result = run(
        "results_by_basis",
        "year_offset metric consolidated_value individual_value",
        [],
        facts,
    )
    assert_same_rows(
        result, [(0, "net_sales", 1, 3), (0, "dividend_per_share", None, 3)]
    )


def test_fund_net_assets_use_latest_non_null_amount_per_year(run):
    reports = [
        ("A", "G1", "03", "9"),
        ("B", "G1", "06", "7"),
        ("C", "G1", "06", "2"),
        ("D", "G1", "09", "－"),
    ]
    reports += [("E", "G2", "03", "2"), ("F", "G3", "03", "5"), ("G", "G9", "03", "5")]
    listings = [
        make_listing(doc_id, fund_code=fund, period_end=f"2025-{month}-15")
        for doc_id, fund, month, _ in reports
    ]
    facts = [
        make_fact(doc_id, "jppfs_cor:NetAssets", NON_CONSOLIDATED_CONTEXT, amount)
        for doc_id, *_, amount in reports
    ]
    columns = "manager_code fund_count total_net_assets largest_fund_code"
    result = run(
        "fund_net_assets",
        columns,
        listings,
        facts,
        raw_funds=funds(G1="E1", G2="E1", G3=None),
    )
    assert_same_rows(result, [("E1", 2, 4.0, "G1"), (None, 1, 5.0, "G3")])


def test_risk_text_changes_deduplicate_sentences_and_skip_empty_reports(run):
    texts = [
        (2023, "甲。乙。乙。丙"),
        (2024, " 。　。"),
        (2025, "丁。\n甲 "),
        (2025, "甲。"),
    ]
    listings = [
        make_listing(f"Y{year}", period_end=f"{year}-03-31") for year, _ in texts
    ]
    facts = [
        make_fact(
            f"Y{year}", "jpcrp_cor:BusinessRisksTextBlock", "c", text, unit_id=None
        )
        for year, text in texts
    ]
    result = run(
        "risk_text_changes",
        "doc_id previous_doc_id kept_count added_count removed_count",
        listings,
        facts,
    )
    assert_same_rows(result, [("Y2025", "Y2023", 1, 1, 2)])


def test_date_backfill_assigns_993_days_per_run(run):
    progress = [{"fetch_date": date(2025, 6, 22), "fetched_at": NOON, "doc_count": 0}]
    result = run(
        "date_backfill_runs",
        "queue_position fetch_date run_no",
        fetch_progress=progress,
    )
    expected = [(1, date(2025, 6, 23), 1), (2, date(2025, 6, 21), 1)]
    expected += [(993, date(2022, 10, 4), 1), (994, date(2022, 10, 3), 2)]
    assert_same_rows(result.filter("queue_position IN (1, 2, 993, 994)"), expected)


def test_facts_backfill_resets_batch_number_for_each_run(run):
    listings = [make_listing(f"D{n:04}") for n in range(1, 1001)] + [
        make_filing("A", "160", None),
        make_filing("B", "180", None),
    ]
    result = run(
        "facts_backfill_runs",
        "queue_position doc_id run_no batch_no",
        listings,
        financial_fetch_progress=[],
    )
    expected = [
        (50, "D0050", 1, 1),
        (51, "D0051", 1, 2),
        (1000, "D1000", 1, 20),
        (1001, "A", 2, 1),
    ]
    assert_same_rows(
        result.filter("queue_position IN (50, 51) OR queue_position >= 1000"), expected
    )

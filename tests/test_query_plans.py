"""Test the physical plan properties that determine query cost on large tables."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from filingforge.analytics.prose import risk_text_changes
from filingforge.jobs import documentation
from filingforge.jobs.definitions import register_tables, generate_database_name
from filingforge.jobs.publishing import publish, compute_table_sizes
from filingforge.models.facts import facts_with_filing, stage_facts, stg_financial_facts
from filingforge.models.layers import compute_model, read_sources
from filingforge.models.results import business_results
from filingforge.operators import groups
from filingforge.quality.audit import DataTest, findings
from filingforge.quality.figures import conflicting_facts
from filingforge.quality.published import grain_check
from filingforge.sources.filing_lists import inspect_pages
from filingforge.sources.tables import read_table, read_tables, working_copy
from tests.support.builders import make_fact, make_listing, write_tables
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    get_query_plan,
    find_table_scans,
    get_shuffled_columns,
    count_shuffled_rows,
)


def test_business_results_push_down_filters_and_shuffle_only_aggregates(
    spark, as_if_large, sample, capsys
):
    plan = get_query_plan(
        business_results(
            *read_tables(spark, sample, "raw_financial_facts", "raw_documents")
        ),
        capsys,
    )
    assert "StringStartsWith(element_id,jpcrp_cor:)" in plan
    assert "StringEndsWith(element_id,SummaryOfBusinessResults)" in plan
    assert "item_name" not in plan and "doc_description" not in plan
    shuffles = get_shuffled_columns(plan)
    assert len(shuffles) == 3 and not any(
        {"value", "element_id"} & columns for columns in shuffles
    )


def test_staged_view_pushes_down_filters_through_salted_join(
    spark, as_if_large, sample, capsys
):
    plan = get_query_plan(
        stg_financial_facts(spark, sample).where("element_id = 'jppfs_cor:NetSales'"),
        capsys,
    )
    scans = find_table_scans(plan, "raw_financial_facts")
    assert (
        scans
        and all("EqualTo(element_id,jppfs_cor:NetSales)" in scan for scan in scans)
        and "_salt" in plan
    )


def test_staged_view_splits_largest_filing_across_partitions(
    spark, as_if_large, sample
):
    staged_df = stg_financial_facts(spark, sample).selectExpr(
        "doc_id", "filer_code", "spark_partition_id() AS task"
    )
    filing_counts_df = staged_df.groupBy("doc_id", "filer_code").agg(
        count("*"), count_distinct("task")
    )
    assert max(row[2:] for row in filing_counts_df.collect())[1] == 8


@pytest.mark.parametrize("in_a_store", [False, True])
def test_skewed_filing_is_salted_without_ledger_entry(
    spark, as_if_large, tmp_path, in_a_store
):
    facts = [make_fact("A", "e", "c", "1", row_seq=n) for n in range(400)]
    tables = {"raw_financial_facts": facts, "raw_documents": [make_listing("A")]}
    folder = write_tables(tmp_path, **tables)
    staged_df = stg_financial_facts(
        spark, working_copy(spark, folder, *tables).root if in_a_store else folder
    )
    assert (
        staged_df.selectExpr("filer_code", "spark_partition_id()").distinct().count()
        == 8
    )


def test_staged_view_counts_shuffle_only_aggregates(spark, as_if_large, sample, capsys):
    layers = read_sources(spark, sample)
    sizes_df = compute_table_sizes(
        layers | {"stg_financial_facts": compute_model("stg_financial_facts", layers)}
    )
    for df in (sizes_df, grain_check(spark, sample)):
        assert not any(
            "_salt" in columns
            for columns in get_shuffled_columns(get_query_plan(df, capsys))
        )


def test_numeric_reports_do_not_shuffle_text_columns(
    spark, as_if_large, sample, capsys
):
    for report in (facts_with_filing, conflicting_facts, risk_text_changes):
        shuffles = get_shuffled_columns(get_query_plan(report(spark, sample), capsys))
        assert shuffles and not any(
            {"value", "sentence"} & columns for columns in shuffles
        )


def test_page_is_parsed_once_without_python_udfs(spark, sample, capsys):
    plan = get_query_plan(
        inspect_pages(read_table(spark, sample, "list_replies")), capsys
    )
    assert plan.count('{"replies": [') == 1 and "Python" not in plan


def test_fact_grain_check_scales_partitions_with_key_count(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 50, raising=False)
    facts = [make_fact("A", f"e{n // 2}", None, "1", row_seq=n) for n in range(1_000)]
    tables = {"raw_financial_facts": facts, "raw_documents": [make_listing("A")]}
    layers = read_sources(spark, write_tables(tmp_path, **tables), tables)
    layers["stg_financial_facts"] = compute_model("stg_financial_facts", layers)
    duplicate_keys_df = findings(layers, DataTest("stg_financial_facts", "grain"))
    keys_per_partition = (
        duplicate_keys_df.select(spark_partition_id()).toPandas().value_counts()
    )
    assert keys_per_partition.sum() == 500 and keys_per_partition.max() <= 50


def test_skewed_group_is_partially_aggregated_before_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 500)
    df = spark.range(0, 4_000, 1, 4).selectExpr("if(id % 4 = 0, id, NULL) AS key")
    agg_exprs = [count("*").alias("rows")]
    result_df = groups.aggregate_small_groups(df, ["key"], agg_exprs)
    assert_same_rows(result_df.collect(), df.groupBy("key").agg(*agg_exprs))
    assert count_shuffled_rows(result_df) == 1_000 + 4


@pytest.fixture(scope="module")
def few_with_facts(spark, tmp_path_factory):
    """Create synthetic tables where few filings have facts, and a session whose broadcast threshold is too low for all filings."""
    listings = [make_listing(f"F{n}", filer_code=f"E{n}") for n in range(5_000)]
    listings += [
        make_listing("F1", filer_code="E1"),
        make_listing("F2", filer_code="E2", withdrawal_status="1"),
    ]
    facts = [
        make_fact(doc_id, "e", "c", "1")
        for doc_id in ("F0", "F1", "F1", "F2", "unlisted", None)
    ]
    tables = {
        "raw_documents": listings,
        "raw_financial_facts": facts,
        "raw_companies": [],
        "raw_funds": [],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session, write_tables(tmp_path_factory.mktemp("few"), doc_types=[], **tables)


def test_staged_facts_are_not_shuffled_when_matching_filings_can_be_broadcast(
    few_with_facts, capsys
):
    session, folder = few_with_facts
    stale_sizes_df = session.sql("SELECT 'F0' AS doc_id, 1L AS row_count")
    indexed_df = stage_facts(
        *read_tables(session, folder, "raw_financial_facts", "raw_documents"),
        stale_sizes_df,
    )
    expected = [
        ("F0", "E0"),
        ("F1", "E1"),
        ("F1", "E1"),
        ("F2", "E2"),
        ("unlisted", None),
        (None, None),
    ]
    for staged_df in (stg_financial_facts(session, folder), indexed_df):
        assert not any(
            "element_id" in columns
            for columns in get_shuffled_columns(get_query_plan(staged_df, capsys))
        )
        assert_same_rows(staged_df.select("doc_id", "filer_code"), expected)


def test_staged_facts_use_shuffled_hash_join_instead_of_sort_merge(
    spark, as_if_large, few_with_facts, capsys
):
    plan = get_query_plan(stg_financial_facts(spark, few_with_facts[1]), capsys)
    assert (
        "ShuffledHashJoin LeftOuter BuildRight" in plan and "SortMergeJoin" not in plan
    )


def test_active_filing_facts_use_broadcast_or_shuffled_hash_join(
    spark, as_if_large, few_with_facts, capsys
):
    session, folder = few_with_facts
    broadcast_join_df = facts_with_filing(session, folder)
    shuffle_join_df = facts_with_filing(spark, folder)
    assert not any(
        "element_id" in columns
        for columns in get_shuffled_columns(get_query_plan(broadcast_join_df, capsys))
    )
    assert "ShuffledHashJoin Inner BuildRight" in get_query_plan(
        shuffle_join_df, capsys
    )
    for joined_df in (broadcast_join_df, shuffle_join_df):
        assert_same_rows(
            joined_df.select("doc_id", "filer_code"),
            [("F0", "E0"), ("F1", "E1"), ("F1", "E1")],
        )


def test_count_staged_facts_parses_only_matching_listings(few_with_facts, monkeypatch):
    attach_filings = documentation.attach_filings
    listing_counts = []

    def attach_filings_spy(df, listings_df):
        listing_counts.append(listings_df.count())
        return attach_filings(df, listings_df)

    monkeypatch.setattr(documentation, "attach_filings", attach_filings_spy)
    totals = documentation.count_staged_facts(read_sources(*few_with_facts))
    assert listing_counts == [5] and [
        totals[name] for name in ("row_count", "doc_id", "filer_code")
    ] == [6, 5, 4]


def test_registered_view_uses_shuffled_hash_join_instead_of_sort_merge(
    few_with_facts, capsys
):
    (session, folder), database = few_with_facts, generate_database_name()
    store = working_copy(session, folder, "doc_types")
    publish(store, read_sources(session, folder))
    register_tables(store, database, source_folder=folder)
    view_df = session.table(f"{database}.stg_financial_facts")
    plan = get_query_plan(view_df, capsys)
    assert (
        "ShuffledHashJoin LeftOuter BuildRight" in plan and "SortMergeJoin" not in plan
    )
    assert_same_rows(view_df, stg_financial_facts(session, folder))


def test_conflict_detection_shuffles_numeric_facts_once(spark, as_if_large, tmp_path):
    facts = [make_fact("A", f"e{n}", "c", "1") for n in range(100)]
    facts += [
        make_fact("A", "e", "c", value, unit_id=None)
        for value in ("5", "5.0", "7", "prose")
    ]
    conflicts_df = conflicting_facts(
        spark, write_tables(tmp_path, raw_financial_facts=facts)
    )
    assert_same_rows(conflicts_df.collect(), [("A", "e", "c", None, 3, 2, 5, 7)])
    assert count_shuffled_rows(conflicts_df) == 103

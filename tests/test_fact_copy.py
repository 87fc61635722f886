"""Tests for the copy of the fact table bucketed by filing. All filings and figures are synthetic."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from filingforge.cli import main
from filingforge.crosscheck import build_sql
from filingforge.jobs.fact_copy import (
    BucketLayout,
    refresh_fact_buckets,
    copy_table,
    lookup_company_facts,
    read_bucketed_facts,
    publish_bucketed_facts,
    refreshed_bucketed_facts,
    stage_bucketed_facts,
)
from filingforge.jobs.loading import upsert_by_doc
from filingforge.models.facts import stage_facts
from filingforge.operators.lookup import ROWS_PER_SLICE_SETTING
from filingforge.sources.tables import SourceError, read_tables, working_copy
from filingforge.store.layout import Store
from tests.support.builders import make_fact, frame, make_listing, write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)
from tests.support.plans import get_query_plan, sum_scan_metrics, get_shuffled_columns

FILINGS, FACTS_EACH, HUGE_FACTS = 400, 100, 20_000
LAYOUT = BucketLayout(bucket_rows=8_000, min_buckets=1, row_group_bytes=4_096)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish a skewed bucketed table (one filing has a third of the facts) with auto-broadcast disabled."""
    session = spark.newSession()
    data_dir = tmp_path_factory.mktemp("copy")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SLICE_SETTING, "500")
    sizes = {f"F{n:03}": FACTS_EACH for n in range(FILINGS)} | {
        "huge": HUGE_FACTS,
        "huge#1": 1,
        None: 1,
    }
    facts = [
        make_fact(doc_id, f"e{n}", "c", str(n), row_seq=n)
        for doc_id, size in sizes.items()
        for n in range(size)
    ]
    listings = [
        make_listing(f"F{n:03}", sec_code=f"S{n % 200}") for n in range(FILINGS - 1)
    ]
    listings += [
        make_listing("huge", sec_code="H"),
        make_listing("F001", sec_code="moved", submit_datetime="2025-06-28 09:00"),
    ]
    write_tables(
        data_dir,
        raw_financial_facts=[*facts, facts[0]],
        raw_documents=[*listings, listings[0]],
    )
    raw_facts, raw_documents = read_tables(
        session, str(data_dir), "raw_financial_facts", "raw_documents"
    )
    return (
        publish_bucketed_facts(
            Store(session, data_dir / "store"), raw_facts, layout=LAYOUT
        ),
        raw_facts,
        raw_documents,
    )


def test_bucketed_join_does_not_shuffle_facts(published, capsys):
    bucketed, raw_facts, raw_documents = published
    staged = stage_bucketed_facts(bucketed, raw_documents)
    plan = get_query_plan(staged, capsys)
    assert "Bucketed: true" in plan and "BroadcastExchange" not in plan
    assert not any("element_id" in columns for columns in get_shuffled_columns(plan))
    assert_same_rows(staged, stage_facts(raw_facts, raw_documents))


def test_skewed_filing_is_spread_across_evenly_sized_files(published):
    per_file = [
        Counter(pq.read_table(file)["doc_id"].to_pylist())
        for file in published[0].facts.inputFiles()
    ]
    assert len(per_file) == 8 and all(counts["huge"] for counts in per_file)
    assert max(counts.total() for counts in per_file) < 1.5 * LAYOUT.bucket_rows


def test_lookup_prunes_buckets_and_row_groups(published, capsys):
    bucketed, _, raw_documents = published
    result = lookup_company_facts(
        bucketed, raw_documents, ["S0", "S1", "S0", "unknown"]
    )
    assert Counter(row.doc_id for row in result.collect()) == {
        "F000": 101,
        "F200": 100,
        "F201": 100,
    }
    assert re.search(
        "SelectedBucketsCount: [1-3] out of 8", get_query_plan(result, capsys)
    )
    assert (
        sum_scan_metrics(result, "element_id")["numOutputRows"]
        < 0.02 * FILINGS * FACTS_EACH
    )


def test_bloom_filters_let_external_readers_prune_by_doc_id(published):
    table_dir = Path(published[0].facts.inputFiles()[0].removeprefix("file:")).parent
    probe = f"parquet_bloom_probe('{table_dir}/*.parquet', 'doc_id', 'F007')"
    ((row_groups, excluded),) = duckdb.sql(
        f"SELECT count(*), count_if(bloom_filter_excludes) FROM {probe}"
    ).fetchall()
    assert row_groups > 100 and row_groups - 3 <= excluded < row_groups


@pytest.mark.parametrize("max_named", [1, 1_000])
def test_lookup_returns_all_matches_regardless_of_request_size(published, max_named):
    bucketed, _, raw_documents = published
    assert (
        lookup_company_facts(bucketed, raw_documents, ["H", "moved"], max_named).count()
        == HUGE_FACTS + FACTS_EACH
    )
    assert lookup_company_facts(bucketed, raw_documents, [], max_named).count() == 0


def test_republishing_replaces_bucketed_table_across_applications(spark, tmp_path):
    tables = {
        "raw_financial_facts": [make_fact("A", "e", "c", "1")],
        "raw_documents": [make_listing("A", sec_code="S")],
    }
    store = working_copy(spark, write_tables(tmp_path, **tables), *tables)
    with pytest.raises(SourceError, match="no copy"):
        read_bucketed_facts(store)
    tables_before = {
        table.tableName
        for table in spark.sql("SHOW TABLES LIKE 'facts_by_filing_*'").collect()
    }
    previous_version = publish_bucketed_facts(
        store, store.read("raw_financial_facts").replace("1", "0")
    )
    main(["arrange", store.root])
    (name,) = {
        table.tableName
        for table in spark.sql("SHOW TABLES LIKE 'facts_by_filing_*'").collect()
    } - tables_before
    spark.sql(f"DROP TABLE {name}")

    main(["lookup", store.root, "S,T", "--output", str(tmp_path / "found")])
    assert pq.read_table(tmp_path / "found")["value"].to_pylist() == ["1"]
    assert collect_rows(previous_version.facts.select("value")) == [("0",)]


def make_filing_facts(value, **row_counts):
    return [
        make_fact(doc_id, "e", "c", value, row_seq=n)
        for doc_id, count in row_counts.items()
        for n in range(count)
    ]


def load(store, value, **row_counts):
    """Replace the facts of each filing in ``row_counts`` with that many rows, all set to ``value``."""
    keys = frame(
        store.spark,
        "raw_financial_facts",
        [{"doc_id": doc_id} for doc_id in row_counts],
    ).select("doc_id")
    facts = frame(
        store.spark, "raw_financial_facts", make_filing_facts(value, **row_counts)
    )
    store.table("raw_financial_facts").replace(keys, facts)


@pytest.fixture
def stored(spark, as_if_large, tmp_path):
    """Create a store where filing 'split' spans several slices and 'unlisted' has no listing."""
    tables = {
        "raw_financial_facts": make_filing_facts(
            "first", split=20, same=2, emptied=3, unlisted=1, twice=1
        ),
        "raw_documents": [
            make_listing(doc_id, sec_code="S")
            for doc_id in ("split", "same", "emptied", "twice", "new")
        ],
    }
    return working_copy(spark, write_tables(tmp_path, **tables), *tables)


def count_doc_values(staged):
    return Counter(collect_rows(staged.select("doc_id", "value")))


def test_bucketed_reads_reflect_later_loads_and_compaction(stored, capsys):
    table = stored.table("raw_financial_facts")
    raw_documents = stored.read("raw_documents")
    load(stored, "second", twice=1)
    load(stored, "third", twice=2)
    refresh_fact_buckets(stored, layout=BucketLayout(min_buckets=8))
    load(stored, "later", split=6, emptied=0, unlisted=2)
    load(stored, "latest", new=1)
    expected = {
        ("split", "later"): 6,
        ("same", "first"): 2,
        ("twice", "third"): 2,
        ("new", "latest"): 1,
    }

    staged = stage_bucketed_facts(read_bucketed_facts(stored), raw_documents)
    assert_same_rows(staged, stage_facts(table.read(), raw_documents))
    shuffled = get_shuffled_columns(get_query_plan(staged, capsys))
    assert not any({"element_id", "slice_key"} <= columns for columns in shuffled)
    assert (
        count_doc_values(
            lookup_company_facts(read_bucketed_facts(stored), raw_documents, ["S"])
        )
        == expected
    )

    # The compacted load marks 'twice' as replaced, but its current rows are in the bucketed table, not in that load.
    _, second_load, _, *loads_after_refresh = table.loads()
    table.merge([second_load, *loads_after_refresh])
    assert (
        count_doc_values(
            lookup_company_facts(
                read_bucketed_facts(stored), raw_documents, ["S"], max_named=1
            )
        )
        == expected
    )


def test_staging_does_not_sort_bucketed_facts_before_or_after_load(stored, capsys):
    refreshed = refresh_fact_buckets(stored, layout=BucketLayout(min_buckets=8))
    load(stored, "later", split=6, new=1)
    for bucketed in (refreshed, read_bucketed_facts(stored)):
        plan = get_query_plan(
            stage_bucketed_facts(bucketed, stored.read("raw_documents")), capsys
        )
        sorts = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", plan)
        assert sorts and not any(
            "element_id" in columns and "_load" not in columns for columns in sorts
        )


def test_refresh_rebuilds_buckets_when_changes_exceed_threshold(stored):
    layout = BucketLayout(min_buckets=2)
    table = stored.table("raw_financial_facts")

    def refresh_and_get_version(threshold):
        refresh_fact_buckets(stored, threshold, layout)
        return copy_table(stored).loads()[0].number

    assert refresh_and_get_version(0.5) == 1
    load(stored, "later", new=3)
    assert [refresh_and_get_version(threshold) for threshold in (0.11, 0.09, 0)] == [
        1,
        2,
        2,
    ]

    table.overwrite(table.read().filter("doc_id = 'same'").replace("first", "whole"))
    assert count_doc_values(
        stage_bucketed_facts(read_bucketed_facts(stored), stored.read("raw_documents"))
    ) == {("same", "whole"): 2}
    assert refresh_and_get_version(1) == 3


def test_refreshed_sample_matches_reference_sql_after_upsert(spark, sample):
    upserted = upsert_by_doc(spark, sample).toArrow()
    expected = run_sql(
        sample, build_sql("stg_financial_facts"), raw_financial_facts=upserted
    )
    assert_same_rows(refreshed_bucketed_facts(spark, sample), arrow_to_tuples(expected))

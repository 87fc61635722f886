from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from filingforge.plans.days import plan_days
from filingforge.schemas import BIGINT, build_schema
from filingforge.session import create_scratch_path, get_checkpoint_dir
from filingforge.settings import RunSettings
from filingforge.sources.filing_lists import filter_by_fetch_date
from filingforge.sources.tables import (
    SourceError,
    read_doc_types,
    read_table,
    working_copy,
)
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.store.table import Table
from tests.support import builders
from tests.support.builders import make_arrow_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_query_plan, sum_scan_metrics, get_shuffled_columns

SCHEMA = build_schema(["key"], value=BIGINT)
VALUES_PER_KEY = st.dictionaries(
    st.sampled_from("abc"), st.lists(st.integers(0, 2), max_size=3)
)


def frame(spark, rows):
    columns = {
        "key": pa.array([key for key, _ in rows], pa.string()),
        "value": pa.array([v for _, v in rows], "int64"),
    }
    return spark.createDataFrame(pa.table(columns))


def create_table(spark, path, rows, **table_options):
    table = Table(
        spark, str(path), SCHEMA, key=["key"], spread=["value"], **table_options
    )
    table.overwrite(frame(spark, rows))
    return table


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "absent"), SCHEMA).read()
    assert df.schema == SCHEMA and df.count() == 0


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(VALUES_PER_KEY, min_size=2, max_size=3))
def test_replace_matches_dict_update_and_is_idempotent(spark, loads):
    expected = {"a": [7, 7], "z": [8]}
    table = create_table(
        spark, create_scratch_path(spark, "table"), [("a", 7), ("a", 7), ("z", 8)]
    )
    for load in [*loads, loads[-1]]:
        df = frame(
            spark, [(key, value) for key, values in load.items() for value in values]
        )
        table.replace(frame(spark, [(key, 0) for key in load]), df)
        expected |= load
    assert_same_rows(
        table.read(),
        [(key, value) for key, values in expected.items() for value in values],
    )


def test_indexed_table_records_only_existing_keys_as_replaced(
    spark, as_if_large, tmp_path
):
    table = create_table(
        spark, tmp_path, [("kept", 1), ("changed", 2), ("emptied", 3)], indexed=True
    )
    rows = [("changed", 4), ("new", 5)]
    table.replace(frame(spark, [*rows, ("emptied", 0)]), frame(spark, rows))
    assert_same_rows(table.read(), [("kept", 1), *rows])
    replaced_keys_df = spark.read.parquet(str(tmp_path / "00000002/keys")).select("key")
    assert_same_rows(replaced_keys_df, [("changed",), ("emptied",)])


def test_indexed_table_loads_without_scanning_existing_rows(spark, tmp_path):
    table = create_table(spark, tmp_path, [("a", 1)], indexed=True)
    for file in tmp_path.glob("00000001/rows/*.parquet"):
        file.write_bytes(b"unreadable, made up for the test")
    for key in "ba":
        table.replace(frame(spark, [(key, 0)]), frame(spark, [(key, 2)]))
    assert [load.kind for load in table.loads()] == ["full", "append", "replace"]


def test_reads_do_not_shuffle_rows_across_many_small_loads(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    table = create_table(session, tmp_path, [("0", 0)], indexed=True, max_loads=None)
    expected = {"0": 0}
    for number in range(1, 101):
        rows = [(str(number - 5 if number % 10 == 0 else number), number)]
        table.replace(frame(session, rows), frame(session, rows))
        expected.update(rows)
        if number % 10 == 0:
            assert not any(
                "value" in columns
                for columns in get_shuffled_columns(
                    get_query_plan(table.read(), capsys)
                )
            )
    assert 1 < table.loads()[0].number
    assert_same_rows(table.read(), expected.items())


def test_sql_query_reflects_later_committed_loads(spark, tmp_path):
    table = create_table(spark, tmp_path, [("a", 1), ("b", 2), ("c", 3)], followed=True)
    query = table.as_query()
    assert_same_rows(spark.sql(query), [("a", 1), ("b", 2), ("c", 3)])
    table.replace(frame(spark, [("a", 0), ("b", 0)]), frame(spark, [("a", 4)]))
    table._write(
        "replace", rows=frame(spark, [("c", 9)]), keys=frame(spark, [("c", 0)])
    )
    table.upsert(frame(spark, [("a", 5), ("d", 6)]))
    table.draft(frame(spark, [("never committed", 0)]))
    assert_same_rows(spark.sql(query), [("a", 5), ("c", 3), ("d", 6)])

    table.overwrite(frame(spark, [("e", 7)]))
    current_df = spark.sql(query)
    assert (
        current_df.collect() == [("e", 7)]
        and sum_scan_metrics(current_df, "value")["numOutputRows"] == 1
    )


def test_merging_subset_of_loads_preserves_rows(spark, tmp_path):
    table = create_table(
        spark,
        tmp_path,
        [("emptied", 1), ("twice", 1), ("kept", 1)],
        indexed=True,
        followed=True,
    )
    for load in [
        {"emptied": [], "twice": [2], "gone": [2]},
        {"twice": [3, 3], "late": [3]},
        {"late": [4], "gone": []},
    ]:
        rows = [(key, value) for key, values in load.items() for value in values]
        table.replace(frame(spark, [(key, 0) for key in load]), frame(spark, rows))
    first_load, small_load, large_load, last_load = table.loads()
    table.merge([small_load, last_load])

    assert table.loads() == [first_load, large_load, (5, "merge")]
    assert collect_rows(table.read_load(table.loads()[-1])) == [("late", 4)]
    for rows in (table.read(), spark.sql(table.as_query())):
        assert_same_rows(rows, [("kept", 1), ("twice", 3), ("twice", 3), ("late", 4)])
    assert_same_rows(table.key_sizes(), [("kept", 1), ("twice", 2), ("late", 1)])


def test_indexed_table_limits_load_count_without_rewriting_initial_load(
    spark, tmp_path
):
    table = create_table(
        spark, tmp_path, [("0", 0), ("first", 0)], indexed=True, max_loads=3
    )
    expected = {"first": 0}
    initial_files = set(table.read().inputFiles())
    for number in range(10):
        rows = [(str(number % 7), number)]
        table.replace(frame(spark, rows), frame(spark, rows))
        expected.update(rows)
        assert len(table.loads()) <= 1 + 3
    assert initial_files <= set(table.read().inputFiles())
    assert_same_rows(table.read(), expected.items())


def test_join_on_date_partitioned_listings_prunes_partitions(spark, tmp_path):
    def make_listings_df(doc_id, days):
        return builders.frame(
            spark,
            "raw_documents",
            [builders.make_listing(doc_id, fetch_date=day) for day in days],
        )

    store = Store(spark, tmp_path)
    days = [builders.DAY - timedelta(offset) for offset in range(30)]
    store.keep_listings_by_day()
    store.create_missing()
    table = Store(spark, tmp_path).table("raw_documents")
    query = table.as_query()
    assert spark.sql(query).schema == table.schema
    table.overwrite(make_listings_df("old", days * 2).repartition(3))
    table.replace(make_listings_df("", days[:2]), make_listings_df("new", days[:1]))
    table.replace(make_listings_df("", days[2:3]), make_listings_df("", []))

    recent_days_df = plan_days(
        store.read("fetch_progress"), RunSettings(run_date=days[0], max_days=7)
    )
    for df in (table.read(), spark.sql(query)):
        result_df = filter_by_fetch_date(df, recent_days_df).select(
            "doc_id", "fetch_date"
        )
        assert_same_rows(
            result_df.collect(),
            [("new", days[0]), *[("old", day) for day in days[3:7] * 2]],
        )
        assert sum_scan_metrics(result_df, "doc_id")["numFiles"] == 7 + 1
    with pytest.raises(ValueError, match="already holds"):
        store.keep_listings_by_day()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = create_table(spark, tmp_path, [("a", 1), ("b", 2)])
    failing_df = frame(spark, [("a", 5)]).withColumn(
        "value", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(frame(spark, [("a", 0)]), failing_df)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    table.upsert(frame(spark, [("b", 3)]))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_upsert_and_compaction_preserve_reader_snapshots_and_files(spark, tmp_path):
    table = create_table(spark, tmp_path, [("a", 1), ("b", 2)])
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.upsert(frame(spark, [("a", 3), ("a", 4)]))
    assert table.unused_paths() == []
    table.compact()

    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])
    assert_same_rows(table.read(), [("a", 3), ("a", 4), ("b", 2)])
    assert len(table.loads()) == 1 and files_before <= set(tmp_path.rglob("*"))
    assert [Path(path).name for path in table.unused_paths()] == [
        "00000001",
        "00000001.full",
        "00000002",
        "00000002.upsert",
    ]


def test_table_auto_compacts_when_max_loads_is_exceeded(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"], max_loads=2)
    for value, key in enumerate("abac"):
        table.upsert(frame(spark, [(key, value)]))
    assert [load.kind for load in table.loads()] == ["full", "upsert"]
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 3)])


def test_second_writer_fails_on_load_number_conflict(spark, tmp_path, monkeypatch):
    table = create_table(spark, tmp_path, [("a", 1)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="already exists"
    ):
        patch.setattr(files, "list_names", lambda *_: [])
        table.overwrite(frame(spark, [("b", 2)]))
    assert_same_rows(table.read(), [("a", 1)])


def test_write_with_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="value"):
        Table(spark, str(tmp_path), SCHEMA).overwrite(frame(spark, []).drop("value"))


def test_source_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        make_arrow_table("raw_funds", []).drop_columns("issuer_name"),
        tmp_path / "raw_funds.parquet",
    )
    with pytest.raises(SourceError, match="issuer_name"):
        working_copy(spark, str(tmp_path), "raw_funds")


def test_only_ledger_tables_are_optional(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "fetch_progress").count() == 0
    with pytest.raises(SourceError, match="raw_documents"):
        read_table(spark, str(tmp_path), "raw_documents")


def test_doc_type_codes_preserve_leading_zeros(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        'doc_type_code,doc_type_name\n010,"Memo, ""small"""\n'
    )
    assert collect_rows(read_doc_types(spark, str(tmp_path / "good.csv"))) == [
        ("010", 'Memo, "small"')
    ]
    (tmp_path / "swapped.csv").write_text("doc_type_name,doc_type_code\nMemo,010\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_doc_types(spark, str(tmp_path / "swapped.csv")).collect()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert create_scratch_path(spark, "x").startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

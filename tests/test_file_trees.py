"""Tests for listing and reading landing directory trees. All files, including the corrupt ones, are synthetic."""

import io
import zipfile

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import EqualTo, In, IsNotNull

from filingforge.cli import main
from filingforge.jobs.inventory import write_manifest
from filingforge.sources import landing, unzipped, zipped_tables
from filingforge.sources.archive_files import ArchiveReader, read_archive_files
from filingforge.sources.archives import read_archives
from filingforge.sources.tables import SourceError
from filingforge.sources.walk import iter_folder_entries, list_files_recursive
from filingforge.store.layout import Store
from tests.support.builders import (
    make_archive,
    at_hour,
    to_delimited_text,
    make_fact,
    make_facts_zip,
    frame,
    save_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows, arrow_to_tuples
from tests.support.plans import get_query_plan


def table(records):
    return to_delimited_text([["header"], *records], "\t").encode("utf-16")


def make_multi_table_zip(**overrides):
    members = {
        f"form{n}": table([[f"e{n}-{line}", "label"] for line in range(50)])
        for n in range(12)
    } | overrides
    return make_zip(
        {f"XBRL_TO_CSV/{name}_1.csv": content for name, content in members.items()}
        | {"notes.txt": b"x"}
    )


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that spies on a module's ``materialize`` calls, recording each query plan and result."""

    def spy_on(module):
        calls, materialize = [], module.materialize

        def materialize_spy(df: DataFrame) -> DataFrame:
            calls.append((get_query_plan(df, capsys), materialize(df)))
            return calls[-1][1]

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return calls

    return spy_on


def test_manifest_lists_files_recursively_and_overwrites_previous_version(
    spark, tmp_path
):
    contents = {
        "a/empty.zip": b"",
        "a/b/c/d/deep 1%2F+.json": "日".encode(),
        "a/.hidden": b"12",
        "top": b"1",
    }
    contents |= {f"many/{n}/same.zip": b"PK" for n in range(40)}
    store = Store(spark, tmp_path / "store")
    root = tmp_path / "landing"
    save_files(root, contents)
    (root / "a/no files").mkdir()
    write_manifest(store, str(root))
    save_files(root, new_files := {"later/1": b"123"})
    main(["inventory", store.root, str(root), "--output", str(tmp_path / "manifest")])

    expected = [
        (path, path.split("/")[0], len(content))
        for path, content in (contents | new_files).items()
    ]
    assert_same_rows(arrow_to_tuples(pq.read_table(tmp_path / "manifest")), expected)
    with pytest.raises(ValueError, match="would list itself"):
        write_manifest(store, str(tmp_path))
    with pytest.raises(SourceError, match="no folder"):
        list_files_recursive(spark, str(tmp_path / "absent"))


def test_directory_listing_supports_other_filesystems(tmp_path):
    save_files(tmp_path, {"a/empty": b"", "a/b/c": b"1"})
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    assert dict(iter_folder_entries(subtree_fs, "a/")) == {"empty": 0, "b": None}


def test_distributed_listing_matches_hadoop_and_reads_content_lazily(spark, tmp_path):
    save_files(
        tmp_path,
        {
            "a/1 +.json": b"1",
            "a/empty": b"",
            "b/2.gz": b"2",
            "b/.hidden": b"3",
            "_work/4": b"4",
        },
    )
    files_df = landing.read_file_tree(spark, str(tmp_path))
    assert not any(str(tmp_path) in file for file in files_df.inputFiles())
    assert_same_rows(
        files_df, landing._read_file_tree_with_hadoop(spark, str(tmp_path))
    )
    (tmp_path / "b/2.gz").unlink()
    assert files_df.count() == 3
    assert_same_rows(
        files_df.filter("path LIKE '%/a/%'").select("content"), [(b"1",), (b"",)]
    )


def test_archive_is_decoded_once_in_parallel_and_rejected_if_any_table_is_corrupt(
    spark, as_if_large, written_plans
):
    calls = written_plans(zipped_tables)
    downloads = [
        make_archive(1, "A", make_multi_table_zip(), hour=9),
        make_archive(2, "A", make_multi_table_zip(form7=table([["e"]])[:-1])),
    ]
    result = read_archives(frame(spark, "fact_archives", downloads))
    table_counts = result.rows.groupBy("fetched_at", "csv_type").count()
    assert_same_rows(table_counts, [(at_hour(9), f"form{n}", 50) for n in range(12)])
    assert collect_rows(result.chosen) == [("A", 1, at_hour(9), 600, "done")]
    assert collect_rows(result.rejected.selectExpr("file_id", "left(reason, 18)")) == [
        (2, "UnicodeDecodeError")
    ]

    ((_, decoded),) = calls
    assert (
        decoded.filter("archive_id = 1")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 4
    )


@pytest.fixture
def archive_tree(tmp_path):
    contents = {
        "large/20250630T090000/1.zip": make_multi_table_zip(),
        "large/20250630T100000/1.zip": make_multi_table_zip(form7=table([["e"]])[:-1]),
        "large/20250630T110000/1.zip": make_multi_table_zip()[:-30],
        "small/20250630T090000/1.zip": make_facts_zip([make_fact("", "e", "c", "1")]),
        "small/20250630T100000/1.zip": b"",
        "small/yesterday/1.zip": b"PK",
        "none/20250630T090000/answer.txt": b"404 Not Found",
    }
    save_files(tmp_path / "fact_archives", contents)
    return tmp_path / "fact_archives"


def test_archive_file_reader_matches_dataframe_reader(spark, archive_tree):
    actual = read_archive_files(spark, str(archive_tree), task_bytes=1_500)
    landed = landing.read_landing(spark, str(archive_tree.parent))
    expected = read_archives(landed.fact_archives)
    assert actual.rows.count() == 601
    assert_same_rows(actual.rows, expected.rows)
    assert_same_rows(actual.chosen, expected.chosen)
    assert_same_rows(
        actual.rejected.drop("reason"),
        expected.rejected.union(landed.strays).drop("reason"),
    )


def test_data_source_splits_large_archives_by_member_and_pushes_down_doc_id_filters(
    archive_tree,
):
    def plan_partitions(*filters):
        reader = ArchiveReader(f"file:{archive_tree}", task_bytes=500)
        residual_filters = list(reader.pushFilters(list(filters)))
        return residual_filters, [
            {split.path for split in partition.value}
            for partition in reader.partitions()
        ]

    assert (
        sum("large/20250630T090000/1.zip" in paths for paths in plan_partitions()[1])
        >= 4
    )
    unsupported = [IsNotNull(("doc_id",)), EqualTo(("member",), "none")]
    pushed = [
        In(("doc_id",), ("none", "small", "..")),
        In(("doc_id",), ("none", "..", "absent")),
    ]
    assert plan_partitions(*pushed, *unsupported) == (
        unsupported,
        [{"none/20250630T090000/answer.txt"}],
    )


def test_load_archives_reads_only_requested_doc_ids(
    spark, archive_tree, tmp_path, written_plans
):
    calls = written_plans(zipped_tables)
    store = Store(spark, tmp_path / "store")
    main(
        [
            "load-archives",
            store.root,
            str(archive_tree),
            "--doc-ids",
            "small,none,absent",
        ]
    )
    assert_same_rows(
        store.read("financial_fetch_progress").select("doc_id", "row_count"),
        [("small", 1), ("none", 0)],
    )
    assert "PushedFilters: [In(doc_id" in calls[0][0] and ") Filter" not in calls[0][0]


def test_unzipped_load_matches_archive_rows_without_python_udfs(
    spark, tmp_path, written_plans
):
    long_text = "長い。" * 60_000
    text = f'header\r\nshort\r\n\r\n"a\tb"\t"c""\nd"\t\t\t\t\t\t\t{long_text}\tsurplus\r\n# \t""\t x\\ \r\n'
    members = {
        "XBRL_TO_CSV/main_1 +%.CSV": b"\xfe\xff" + text.encode("utf-16-be"),
        "XBRL_TO_CSV/sub/plain.csv": "header\nonly".encode("utf-16"),
        "XBRL_TO_CSV/notes.txt": b"not a table",
        "OTHER/XBRL_TO_CSV/ignored.csv": table([["no"]]),
    }
    downloads = [
        make_archive(1, "A 1+", make_zip(members)),
        make_archive(2, "A 1+", make_multi_table_zip(), hour=9),
        make_archive(3, "B", make_multi_table_zip(), hour=9),
        make_archive(4, "B", make_zip({"XBRL_TO_CSV/form_1.csv": table([])})),
    ]
    root = tmp_path / "un zipped"
    store = Store(spark, tmp_path / "store")
    for download in downloads:
        extract_dir = (
            root / download["doc_id"] / f"{download['fetched_at']:%Y%m%dT%H%M%S}"
        )
        zipfile.ZipFile(io.BytesIO(download["content"])).extractall(extract_dir)
    calls = written_plans(unzipped)
    main(["load-unzipped", store.root, str(root)])

    expected = read_archives(frame(spark, "fact_archives", downloads))
    assert_same_rows(
        store.read("raw_financial_facts").drop("row_seq"), expected.rows.drop("row_seq")
    )
    assert_same_rows(
        store.read("financial_fetch_progress"), expected.chosen.drop("archive_id")
    )
    assert not any("Python" in plan or "Arrow" in plan for plan, _ in calls)

"""Compact the small files left by incremental loads and vacuum unreferenced files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filingforge.jobs.definitions import (
    register_source_views,
    get_registered_locations,
    generate_database_name,
    create_reader_session,
)
from filingforge.jobs.loading import note_faults
from filingforge.operators.ordered import with_window_measures, position
from filingforge.session import materialize, run_concurrently, create_local_dataframe
from filingforge.sources.archives import filter_filings, read_archives
from filingforge.sources.tables import read_table, working_copy
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.store.table import MERGED_FILE_ROWS, Table

SMALL_FILE_ROWS = 100_000


def list_data_files(table: Table, folders: list[str]) -> DataFrame:
    """List the Parquet files in ``folders`` as ``file``, ``load``, ``length``, ``modified`` and ``row_count``.

    No column data is read, because Spark takes the row counts from the Parquet footers.
    """
    spark = table.spark
    file_expr = "_metadata.file_path AS file"
    files_df = spark.read.load(folders, "binaryFile").selectExpr(
        file_expr, "length", "modificationTime AS modified"
    )
    row_counts_df = (
        spark.read.schema(table.schema)
        .parquet(*folders)
        .selectExpr(file_expr)
        .groupBy("file")
        .count()
    )
    return files_df.join(row_counts_df, "file", "left").selectExpr(
        "file",
        "int(split_part(file, '/', -3)) AS load",
        "length",
        "modified",
        "coalesce(count, 0) AS row_count",
    )


def compact_small_files(table: Table, small_file_rows: int = SMALL_FILE_ROWS) -> None:
    """Compact incremental loads that have files under ``small_file_rows`` rows, leaving at most one such file.

    The first load and any load with only large files are left unchanged. Superseded rows are dropped from the
    compacted loads.
    """
    if not (incremental_loads := {load.number: load for load in table.loads()[1:]}):
        return
    small_files_df = list_data_files(
        table, list(map(table.folder, incremental_loads.values()))
    ).filter(col("row_count") < small_file_rows)
    small_file_counts = dict(
        small_files_df.groupBy("load").count().take(len(incremental_loads))
    )
    if sum(small_file_counts.values()) > 1:
        table.merge(
            [incremental_loads[number] for number in sorted(small_file_counts)],
            max(MERGED_FILE_ROWS, 2 * small_file_rows),
        )


def vacuum_table(store: Store, table: Table) -> list[str]:
    """Delete the unreferenced paths that this run wrote to ``table`` and return those written by other runs.

    Paths still referenced by a catalog table are neither deleted nor returned. Paths from other runs are never
    deleted, since only the operator knows when the last query on them has finished.
    """
    registered_paths = {
        location.rpartition("/")[0] for location in get_registered_locations(store)
    }
    root = files.qualify_path(store.spark, table.path)

    def is_registered(path: str) -> bool:
        return f"{root}/{path.rpartition('/')[2].partition('.')[0]}" in registered_paths

    unreferenced_paths = [
        path for path in table.unused_paths() if not is_registered(path)
    ]
    return [
        path
        for path in unreferenced_paths
        if not store.own_paths.remove_if_own(store.spark, path)
    ]


def compact_fact_store(
    spark: SparkSession,
    folder: str,
    loads: int = 8,
    small_file_rows: int = SMALL_FILE_ROWS,
) -> DataFrame:
    """Copy the fact table, load the landed archives in several commits, then compact and vacuum the copy.

    Returns one row for each of the three phases, with table statistics as seen by a new session and file counts.
    """
    if loads < 1:
        raise ValueError("loads must be positive")
    table_name = "raw_financial_facts"
    database = generate_database_name()
    downloads = read_table(spark, folder, "fact_archives")
    store, archives = run_concurrently(
        spark,
        [
            lambda: working_copy(spark, folder, table_name),
            lambda: read_archives(downloads),
        ],
    )
    register_source_views(store, database, [table_name])
    table = store.table(table_name)
    data_globs = [f"{table.path}/*/rows"]
    file_key_columns = ["file", "length", "modified"]
    initial_files_df = materialize(
        list_data_files(table, data_globs).select(
            *file_key_columns, lit(True).alias("is_first")
        )
    )

    def collect_stats(phase: str) -> tuple:
        facts_df = create_reader_session(spark).table(f"{database}.{table_name}")
        table_stats_df = facts_df.selectExpr(
            "count(*)", "count(DISTINCT doc_id)", "coalesce(sum(length(value)), 0)"
        )
        file_stats_df = (
            list_data_files(table, data_globs)
            .join(initial_files_df, file_key_columns, "left")
            .selectExpr(
                "count(is_first)",
                "count_if(is_first IS NULL)",
                f"count_if(is_first IS NULL AND row_count < {small_file_rows})",
            )
        )
        return phase, *table_stats_df.first(), *file_stats_df.first()

    phase_stats = [collect_stats("stored")]
    note_faults(store, archives)
    numbered_df = materialize(
        with_window_measures(archives.chosen, [], ["doc_id"], number=position())
    )
    for batch_index in range(min(loads, numbered_df.count())):
        batch = filter_filings(
            archives, numbered_df.filter((col("number") - 1) % loads == batch_index)
        )
        table.replace(batch.chosen, batch.rows)
    phase_stats.append(collect_stats("loaded"))
    compact_small_files(table, small_file_rows)
    vacuum_table(store, table)
    phase_stats.append(collect_stats("compacted"))
    stat_columns = [
        "row_count",
        "filing_count",
        "value_chars",
        "first_files",
        "other_files",
        "small_files",
    ]
    return create_local_dataframe(
        spark,
        phase_stats,
        ", ".join(["phase STRING", *(f"{column} BIGINT" for column in stat_columns)]),
    )

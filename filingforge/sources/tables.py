"""Read input tables with their fixed schemas, from a folder of Parquet tables or from a store."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingforge.schemas import (
    DOC_TYPES_SCHEMA,
    INPUT_SCHEMAS,
    LEDGER_SCHEMAS,
    EXTERNAL_SCHEMAS,
)
from filingforge.session import run_concurrently
from filingforge.store import files
from filingforge.store.layout import STORED_SCHEMAS, Store


class SourceError(Exception):
    """An input table is missing or does not have the expected columns."""


def read_table(
    spark: SparkSession, folder: str, name: str, verify: bool = False
) -> DataFrame:
    """Read ``folder/name.parquet``, falling back to table ``name`` in the store at ``folder``.

    A missing ledger is treated as empty, since nothing has been loaded yet. The Parquet reader fills missing
    columns with nulls, so jobs that write pass ``verify`` to reject tables with missing columns.
    """
    schema = (INPUT_SCHEMAS | EXTERNAL_SCHEMAS)[name]
    path = f"{folder}/{name}.parquet"
    if files.exists(spark, path):
        if verify:
            _require_columns(spark.read.parquet(path), name)
        return spark.read.schema(schema).parquet(path)
    store = Store(spark, folder)
    if name in LEDGER_SCHEMAS or (
        name in STORED_SCHEMAS and store.table(name).exists()
    ):
        return store.read(name)
    raise SourceError(f"{folder} holds no table {name}")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_filing_sizes(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the fact ``row_count`` per ``doc_id`` from the store's index, or ``None`` if ``folder`` is not a store."""
    if files.exists(spark, f"{folder}/raw_financial_facts.parquet"):
        return None
    return Store(spark, folder).table("raw_financial_facts").key_sizes()


def read_doc_types(spark: SparkSession, path: str) -> DataFrame:
    """Read filing types from a CSV file with a header. Codes are read as strings to preserve leading zeros."""
    return spark.read.csv(
        path,
        DOC_TYPES_SCHEMA,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )


def import_tables(store: Store, folder: str, names: Iterable[str]) -> None:
    """Copy the named tables from ``folder`` into ``store``, overwriting existing tables of the same name."""

    def copy_table(name: str) -> None:
        store.table(name).overwrite(read_table(store.spark, folder, name, verify=True))

    run_concurrently(store.spark, [partial(copy_table, name) for name in names])


def working_copy(spark: SparkSession, folder: str, *names: str) -> Store:
    """Copy the named tables into a scratch store, so that a job can run without modifying ``folder``."""
    store = Store.scratch(spark)
    import_tables(store, folder, names)
    return store


def _require_columns(df: DataFrame, name: str) -> None:
    missing = [
        column for column in INPUT_SCHEMAS[name].names if column not in df.columns
    ]
    if missing:
        raise SourceError(f"{name} lacks the columns {', '.join(missing)}")

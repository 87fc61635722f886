"""Shared types and helpers for the landing file readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ParsedFiles(NamedTuple):
    """The result of parsing landing files of one type.

    Attributes:
        rows: records from the files selected for loading.
        chosen: one row per date or filing to overwrite, with the columns of its ledger.
        rejected: unreadable files, in the ``rejected_files`` schema.
        error_replies: readable pages with an error status, in the ``error_replies`` schema; ``None`` if there are none.
    """

    rows: DataFrame
    chosen: DataFrame
    rejected: DataFrame
    error_replies: DataFrame | None = None


def get_rejected_files(
    inspected: DataFrame, table_name: str, file_id_col: str, item_col: str
) -> DataFrame:
    """Return the files that failed validation, in the ``rejected_files`` schema."""
    return inspected.filter("problem IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name",
        f"{file_id_col} AS file_id",
        f"CAST({item_col} AS STRING) AS item",
        "fetched_at",
        "problem AS reason",
    )

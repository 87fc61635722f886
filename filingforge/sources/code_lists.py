"""Read the filer and fund lists: full snapshots made of zipped CP932 tables."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from filingforge.schemas import COMPANY_CELLS, FUND_CELLS
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.delivery import get_rejected_files
from filingforge.sources.zipped_tables import ZipLayout, inspect_zip, unpack_zips

COLUMNS_BY_LIST_KIND = {"company": COMPANY_CELLS, "fund": FUND_CELLS}


class Snapshot(NamedTuple):
    """A parsed code list. ``rows`` is ``None`` if no snapshot is readable, which is distinct from an empty snapshot."""

    rows: DataFrame | None
    rejected: DataFrame


def _build_zip_layout(kind: str, names: InputNames) -> ZipLayout:
    """Build the ZIP layout for ``kind``, skipping the note and header rows at the top of each table."""
    member_pattern = re.escape(names.list_members[kind])
    return ZipLayout(
        member_pattern,
        "cp932",
        ",",
        lead_records=2,
        columns=COLUMNS_BY_LIST_KIND[kind],
        needs_table=True,
    )


def inspect_code_lists(
    code_lists: DataFrame, kind: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Validate each file of the given ``kind``, replacing its content with ``problem`` and ``record_count``."""
    return (
        code_lists.filter(col("list_kind") == kind)
        .withColumn(
            "verdict", inspect_zip(col("content"), _build_zip_layout(kind, names))
        )
        .select("file_id", "list_kind", "fetched_at", "verdict.*")
    )


def read_snapshot(
    code_lists: DataFrame, kind: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> Snapshot:
    """Read the latest snapshot of ``kind`` ('company' or 'fund') in which every file is readable."""
    layout = _build_zip_layout(kind, names)
    inspected, records = unpack_zips(
        code_lists.filter(col("list_kind") == kind), layout
    )
    rejected = get_rejected_files(inspected, "code_lists", "file_id", "list_kind")
    readable = (
        inspected.groupBy("fetched_at")
        .agg(count("problem").alias("problems"))
        .filter("problems = 0")
    )
    latest = readable.orderBy(desc("fetched_at")).first()
    if latest is None:
        return Snapshot(None, rejected)
    snapshot_time = lit(latest.fetched_at.isoformat()).cast("timestamp_ntz")
    return Snapshot(
        records.filter(col("fetched_at") == snapshot_time).select(
            *layout.columns, "fetched_at"
        ),
        rejected,
    )

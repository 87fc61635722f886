"""Builders for small test tables and landing files. All names, codes and figures are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from filingforge.schemas import FACT_CELLS, INPUT_SCHEMAS, LISTING_KEYS

DAY = date(2025, 6, 27)
NEXT_DAY = date(2025, 6, 28)
NOON = datetime(2025, 6, 30, 12)
YEARS = ["CurrentYear", "Prior1Year", "Prior2Year", "Prior3Year", "Prior4Year"]


def at_hour(hour: int) -> datetime:
    return NOON.replace(hour=hour)


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def frame(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_stream_file(
    folder: Path, table_name: str, records: Iterable[Mapping]
) -> None:
    """Add a Parquet file to a streaming source directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def save_files(folder: Path, contents: Mapping[str, bytes]) -> None:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def make_listing(doc_id: str | None, **columns) -> dict:
    defaults = {
        "filer_code": "E1",
        "doc_type_code": "120",
        "period_end": "2025-03-31",
        "submit_datetime": "2025-06-27 09:00",
        "withdrawal_status": "0",
        "disclosure_status": "0",
        "csv_flag": "1",
        "fetch_date": DAY,
    }
    return {"doc_id": doc_id, **defaults, **columns}


def make_fact(
    doc_id: str,
    element_id: str | None,
    context_id: str | None,
    value: str | None,
    **columns,
) -> dict:
    defaults = {"unit_id": "JPY", "csv_type": "form", "row_seq": 0, "fetched_at": NOON}
    return {
        "doc_id": doc_id,
        "element_id": element_id,
        "context_id": context_id,
        "value": value,
        **defaults,
        **columns,
    }


def summary(name: str) -> str:
    return f"jpcrp_cor:{name}SummaryOfBusinessResults"


def make_summary_facts(doc_id: str, element: str, *values: object) -> list[dict]:
    """Build one summary fact per year, going back from the current year. A None value skips that year."""
    year_values = [
        (year, value) for year, value in zip(YEARS, values) if value is not None
    ]
    return [
        make_fact(doc_id, summary(element), f"{year}Duration", str(value))
        for year, value in year_values
    ]


def make_filing(
    doc_id: str, doc_type: str | None, day_time: str | None, **columns
) -> dict:
    return make_listing(
        doc_id,
        doc_type_code=doc_type,
        submit_datetime=day_time and f"2025-06-{day_time}",
        **columns,
    )


def company(filer_code: str, industry: str | None, **columns) -> dict:
    return {
        "filer_code": filer_code,
        "industry": industry,
        "listing_status": "上場",
        **columns,
    }


def make_page_body(listings: Iterable[Mapping], status: object = "200") -> str:
    entries = [
        {key: row[name] for name, key in LISTING_KEYS.items() if name in row}
        for row in listings
    ]
    return json.dumps(
        {"metadata": {"status": status}, "results": entries}, ensure_ascii=False
    )


def make_response(
    reply_id: int, body: str, fetch_date: date = DAY, hour: int = 12
) -> dict:
    return {
        "reply_id": reply_id,
        "fetch_date": fetch_date,
        "fetched_at": at_hour(hour),
        "body": body,
    }


def make_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, data in members.items():
            archive.writestr(path, data)
    return buffer.getvalue()


def to_delimited_text(records: Iterable[Iterable], delimiter: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    return buffer.getvalue()


def make_facts_zip(facts: Iterable[Mapping], encoding: str = "utf-16-le") -> bytes:
    text = to_delimited_text(
        [FACT_CELLS, *([row.get(name) for name in FACT_CELLS] for row in facts)], "\t"
    )
    return make_zip({"XBRL_TO_CSV/form_E1.csv": f"\ufeff{text}".encode(encoding)})


def make_archive(
    archive_id: int, doc_id: str, content: bytes | None, hour: int = 12
) -> dict:
    return {
        "archive_id": archive_id,
        "doc_id": doc_id,
        "fetched_at": at_hour(hour),
        "content": content,
    }


def make_code_list(
    file_id: int, kind: str, records: Iterable[Iterable], hour: int = 12
) -> dict:
    content = make_zip(
        {
            f"{kind}_codes.csv": to_delimited_text(
                [["作成日"], ["列1", "列2"], *records], ","
            ).encode("cp932")
        }
    )
    return {
        "file_id": file_id,
        "list_kind": kind,
        "fetched_at": at_hour(hour),
        "content": content,
    }

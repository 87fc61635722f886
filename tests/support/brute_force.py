"""Pure-Python reference implementation of the load logic, used to verify the Spark jobs."""

import csv
import io
import json
import zipfile
from collections import defaultdict
from datetime import timedelta

from filingforge.schemas import (
    COMPANY_CELLS,
    FACT_CELLS,
    FUND_CELLS,
    INPUT_SCHEMAS,
    LISTING_KEYS,
)
from filingforge.settings import RunSettings
from tests.support.compare import read_records

MASTER_TABLES = {
    "company": ("raw_companies", COMPANY_CELLS),
    "fund": ("raw_funds", FUND_CELLS),
}


def read_input_tables(folder: str) -> dict[str, list[dict]]:
    return {name: read_records(folder, name) for name in INPUT_SCHEMAS}


def records_to_tuples(table_name: str, records: list[dict]) -> list[tuple]:
    return [
        tuple(record.get(column) for column in INPUT_SCHEMAS[table_name].names)
        for record in records
    ]


def group_records(records, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[name] for name in key_columns)].append(record)
    return groups


def page_entries(page: dict) -> list[dict] | None:
    """Parse a response page into listing rows, or return None if it is malformed."""
    try:
        response = json.loads(page["body"])
    except ValueError:
        return None
    entries = response.get("results") if isinstance(response, dict) else False
    if entries is None:
        return []
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        return None
    return [
        {
            name: None if entry.get(key) is None else str(entry[key])
            for name, key in LISTING_KEYS.items()
        }
        | {"fetch_date": page["fetch_date"]}
        for entry in entries
    ]


def _parse_delimited(text: str, delimiter: str, columns) -> list[dict | None]:
    csv.field_size_limit(len(text) + 1000)
    return [
        (
            {
                name: dict(enumerate(record)).get(index) or None
                for index, name in enumerate(columns)
            }
            if record
            else None
        )
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    ]


def _read_zip_members(content: bytes) -> dict[str, bytes]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    return {path: archive.read(path) for path in archive.namelist()}


def parse_archive_facts(archive: dict) -> list[dict] | None:
    """Parse an archive into fact rows, or return None if it is unreadable."""
    if not (archive["content"] or b"").startswith(b"PK"):
        return []
    try:
        tables = {
            path: _parse_delimited(data.decode("utf-16"), "\t", FACT_CELLS)[1:]
            for path, data in _read_zip_members(archive["content"]).items()
            if path[:12] == "XBRL_TO_CSV/" and path[-4:].upper() == ".CSV"
        }
    except (zipfile.BadZipFile, UnicodeError):
        return None
    metadata = {"doc_id": archive["doc_id"], "fetched_at": archive["fetched_at"]}
    return [
        {
            **metadata,
            **record,
            "csv_type": path.split("/")[-1].partition("_")[0],
            "row_seq": row_seq,
        }
        for path, table in tables.items()
        for row_seq, record in enumerate(table)
        if record
    ]


def list_records(file: dict) -> list[dict] | None:
    """Parse a code list into master data rows, or return None if it is unreadable."""
    try:
        text = _read_zip_members(file["content"])[
            f"{file['list_kind']}_codes.csv"
        ].decode("cp932")
        table = _parse_delimited(text, ",", MASTER_TABLES[file["list_kind"]][1])[2:]
    except (zipfile.BadZipFile, UnicodeError, KeyError):
        return None
    return [record | {"fetched_at": file["fetched_at"]} for record in table if record]


def _replaced(existing: list[dict], key: str, updates: dict) -> list[dict]:
    return [row for row in existing if row[key] not in updates] + [
        row for rows in updates.values() for row in rows
    ]


def load_lists(tables: dict, responses: list[dict]) -> dict:
    rows_by_day, progress = {}, {}
    for (day, fetched_at), pages in sorted(
        group_records(responses, "fetch_date", "fetched_at").items()
    ):
        parsed_pages = list(map(page_entries, pages))
        if None not in parsed_pages:
            rows_by_day[day] = sum(parsed_pages, [])
            progress[day] = [
                {
                    "fetch_date": day,
                    "fetched_at": fetched_at,
                    "doc_count": len(rows_by_day[day]),
                }
            ]
    return tables | {
        "raw_documents": _replaced(tables["raw_documents"], "fetch_date", rows_by_day),
        "fetch_progress": _replaced(tables["fetch_progress"], "fetch_date", progress),
    }


def load_archives(tables: dict, archives: list[dict]) -> dict:
    facts_by_doc, progress = {}, {}
    for archive in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        facts = parse_archive_facts(archive)
        if facts is not None:
            facts_by_doc[archive["doc_id"]] = facts
            progress[archive["doc_id"]] = [
                archive
                | {"row_count": len(facts), "status": "done" if facts else "empty"}
            ]
    return tables | {
        "raw_financial_facts": _replaced(
            tables["raw_financial_facts"], "doc_id", facts_by_doc
        ),
        "financial_fetch_progress": _replaced(
            tables["financial_fetch_progress"], "doc_id", progress
        ),
    }


def load_master_data(tables: dict) -> dict:
    for (kind, _), files in sorted(
        group_records(tables["code_lists"], "list_kind", "fetched_at").items()
    ):
        parsed_files = list(map(list_records, files))
        if None not in parsed_files:
            tables = tables | {MASTER_TABLES[kind][0]: sum(parsed_files, [])}
    return tables


def load_all_landed_files(tables: dict) -> dict:
    """Return the tables after loading every landed file, without applying a fetch plan."""
    return load_master_data(
        load_archives(
            load_lists(tables, tables["list_replies"]), tables["fact_archives"]
        )
    )


def get_planned_days(fetched_days: set, settings: RunSettings) -> dict:
    num_days = (settings.run_date - settings.start_date).days + 1
    plan = {}
    for days_ago in range(num_days):
        day = settings.run_date - timedelta(days=days_ago)
        if days_ago < settings.recent_days:
            plan[day] = "recent"
        elif day not in fetched_days and (
            settings.max_days is None or len(plan) < settings.max_days
        ):
            plan[day] = "backlog"
    return plan


def get_planned_filings(tables: dict, settings: RunSettings) -> list[str]:
    excluded_ids = {
        None,
        *(row["doc_id"] for row in tables["financial_fetch_progress"]),
    }
    submit_times = defaultdict(list)
    for row in tables["raw_documents"]:
        csv_available = (row["csv_flag"], row["withdrawal_status"]) == ("1", "0")
        if (
            csv_available
            and row["doc_type_code"] in settings.filing_types
            and row["doc_id"] not in excluded_ids
        ):
            submit_times[row["doc_id"]].append(
                [] if row["submit_datetime"] is None else [row["submit_datetime"]]
            )
    return sorted(
        sorted(submit_times), key=lambda doc_id: max(submit_times[doc_id]), reverse=True
    )[: settings.max_filings]


def run_refresh(tables: dict, settings: RunSettings) -> dict:
    """Return the source and progress tables after one planned refresh."""
    days = get_planned_days(
        {row["fetch_date"] for row in tables["fetch_progress"]}, settings
    )
    tables = load_master_data(
        load_lists(
            tables,
            [page for page in tables["list_replies"] if page["fetch_date"] in days],
        )
    )
    doc_ids = set(get_planned_filings(tables, settings))
    return load_archives(
        tables, [row for row in tables["fact_archives"] if row["doc_id"] in doc_ids]
    )

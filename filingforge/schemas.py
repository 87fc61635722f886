"""Explicit schemas for landed files, raw tables and ledgers.

Raw tables store source values as strings, so parsing rules can change without downloading the data again.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
FLAG = BooleanType()

# Maps each string column of raw_documents to its JSON key in a daily list entry.
LISTING_KEYS = {
    "doc_id": "docID",
    "seq_number": "seqNumber",
    "filer_code": "filerCode",
    "sec_code": "secCode",
    "jcn": "JCN",
    "filer_name": "filerName",
    "fund_code": "fundCode",
    "ordinance_code": "ordinanceCode",
    "form_code": "formCode",
    "doc_type_code": "docTypeCode",
    "period_start": "periodStart",
    "period_end": "periodEnd",
    "submit_datetime": "submitDateTime",
    "doc_description": "docDescription",
    "issuer_code": "issuerCode",
    "subject_code": "subjectCode",
    "subsidiary_code": "subsidiaryCode",
    "current_report_reason": "currentReportReason",
    "parent_doc_id": "parentDocID",
    "ope_datetime": "opeDateTime",
    "withdrawal_status": "withdrawalStatus",
    "doc_info_edit_status": "docInfoEditStatus",
    "disclosure_status": "disclosureStatus",
    "xbrl_flag": "xbrlFlag",
    "pdf_flag": "pdfFlag",
    "attach_doc_flag": "attachDocFlag",
    "english_doc_flag": "englishDocFlag",
    "csv_flag": "csvFlag",
    "legal_status": "legalStatus",
}

# Name of the CSV member in the ZIP archive for each kind of code list.
LIST_MEMBERS = {"company": "company_codes.csv", "fund": "fund_codes.csv"}

# CSV columns of the financial tables, the filer list and the fund list, in file order.
FACT_CELLS = (
    "element_id",
    "item_name",
    "context_id",
    "relative_year",
    "consolidated_individual",
    "period_instant",
    "unit_id",
    "unit",
    "value",
)
COMPANY_CELLS = (
    "filer_code",
    "submitter_type",
    "listing_status",
    "consolidated",
    "capital",
    "fiscal_year_end",
    "filer_name",
    "filer_name_en",
    "filer_name_kana",
    "address",
    "industry",
    "sec_code",
    "corporate_number",
)
FUND_CELLS = (
    "fund_code",
    "sec_code",
    "fund_name",
    "fund_name_kana",
    "security_type",
    "specified_period_1",
    "specified_period_2",
    "filer_code",
    "issuer_name",
)


def build_schema(
    string_columns: Iterable[str] = (), **typed_columns: DataType
) -> StructType:
    """Build a schema with ``string_columns`` followed by ``typed_columns``."""
    types = {**dict.fromkeys(string_columns, TEXT), **typed_columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_SCHEMAS = {
    "raw_documents": build_schema(LISTING_KEYS, fetch_date=DATE),
    "raw_companies": build_schema(COMPANY_CELLS, fetched_at=TIMESTAMP),
    "raw_funds": build_schema(FUND_CELLS, fetched_at=TIMESTAMP),
    "raw_financial_facts": build_schema(
        ["doc_id", *FACT_CELLS, "csv_type"], row_seq=INT, fetched_at=TIMESTAMP
    ),
}

LEDGER_SCHEMAS = {
    "fetch_progress": build_schema(
        fetch_date=DATE, fetched_at=TIMESTAMP, doc_count=INT
    ),
    "financial_fetch_progress": build_schema(
        doc_id=TEXT, fetched_at=TIMESTAMP, row_count=INT, status=TEXT
    ),
}

LANDED_SCHEMAS = {
    "list_replies": build_schema(
        reply_id=BIGINT, fetch_date=DATE, fetched_at=TIMESTAMP, body=TEXT
    ),
    "fact_archives": build_schema(
        archive_id=BIGINT, doc_id=TEXT, fetched_at=TIMESTAMP, content=BYTES
    ),
    "code_lists": build_schema(
        file_id=BIGINT, list_kind=TEXT, fetched_at=TIMESTAMP, content=BYTES
    ),
}

DOC_TYPES_SCHEMA = build_schema(["doc_type_code", "doc_type_name"])

# Unreadable landed files; item identifies the day, filing or list kind the file belongs to.
REJECTED_FILES_SCHEMA = build_schema(
    table_name=TEXT, file_id=BIGINT, item=TEXT, fetched_at=TIMESTAMP, reason=TEXT
)

# Error responses from the service. They are treated as responses with no entries.
ERROR_REPLIES_SCHEMA = build_schema(
    reply_id=BIGINT, fetch_date=DATE, fetched_at=TIMESTAMP, error_status=TEXT
)

INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    **LEDGER_SCHEMAS,
    **LANDED_SCHEMAS,
    "doc_types": DOC_TYPES_SCHEMA,
}

# Optional external inputs: additional filer registrations and historical facts.
EXTERNAL_SCHEMAS = {
    "extra_companies": RAW_SCHEMAS["raw_companies"],
    "extra_facts": RAW_SCHEMAS["raw_financial_facts"],
}

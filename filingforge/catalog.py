"""Schemas and documentation of the published tables.

Titles and descriptions are field metadata, so they are stored in the Parquet files and appear in ``DESCRIBE``.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from filingforge.metrics import METRICS, Metric
from filingforge.schemas import (
    BIGINT,
    DATE,
    FACT_CELLS,
    FLAG,
    FUND_CELLS,
    INT,
    TEXT,
    TIMESTAMP,
)

AMOUNT = DecimalType(38, 4)


class ColumnDoc(NamedTuple):
    data_type: DataType
    title: str
    description: str | None = None

    def field(self, name: str) -> StructField:
        metadata = {"title": self.title, "comment": self.title}
        if self.description:
            metadata |= {
                "description": self.description,
                "comment": f"{self.title}. {self.description}",
            }
        return StructField(name, self.data_type, metadata=metadata)


class PublishedTable(NamedTuple):
    """Schema and documentation of a published table. ``grain`` lists its documented key columns."""

    title: str
    description: str
    grain: tuple[str, ...]
    schema: StructType


def _build_metric_doc(metric: Metric) -> ColumnDoc:
    elements = ", else ".join(filter(None, [metric.preferred, metric.fallback]))
    unit_suffix = f" in {metric.fallback_unit}" if metric.fallback_unit else ""
    return ColumnDoc(
        AMOUNT, metric.title, f"From the summary element {elements}{unit_suffix}."
    )


_LISTING_COLUMNS = {
    "doc_id": ColumnDoc(
        TEXT, "Filing id", "Given by the service; joins listings, facts and results."
    ),
    "seq_number": ColumnDoc(INT, "Number in the day's list"),
    "filer_code": ColumnDoc(TEXT, "Filer code", "The key of mart_companies."),
    "sec_code": ColumnDoc(
        TEXT, "Securities code", "Null unless traded on an exchange."
    ),
    "corporate_number": ColumnDoc(
        TEXT, "Corporate number", "Thirteen digits; links to outside registries."
    ),
    "filer_name": ColumnDoc(
        TEXT, "Filer name", "As it was when the filing was listed."
    ),
    "fund_code": ColumnDoc(TEXT, "Fund code", "The key of mart_funds."),
    "ordinance_code": ColumnDoc(TEXT, "Rule filed under"),
    "form_code": ColumnDoc(TEXT, "Form used"),
    "doc_type_code": ColumnDoc(
        TEXT, "Filing type code", "Three digits; leading zeros matter."
    ),
    "doc_type_name": ColumnDoc(
        TEXT, "Filing type", "Null if the type list lacks the code."
    ),
    "period_start": ColumnDoc(DATE, "First day reported on"),
    "period_end": ColumnDoc(DATE, "Last day reported on"),
    "submit_datetime": ColumnDoc(
        TIMESTAMP, "Time of submission", "The service's local time, to the minute."
    ),
    "submit_date": ColumnDoc(DATE, "Day of submission"),
    "doc_description": ColumnDoc(TEXT, "Filing title"),
    "issuer_code": ColumnDoc(
        TEXT, "Issuer", "The filer whose shares a large-holding report is about."
    ),
    "subject_code": ColumnDoc(
        TEXT, "Counterparty", "The other side of a tender offer."
    ),
    "subsidiary_code": ColumnDoc(
        TEXT, "Subsidiaries", "Filer codes, separated by commas."
    ),
    "current_report_reason": ColumnDoc(
        TEXT, "Reasons for an extraordinary report", "Separated by commas."
    ),
    "parent_doc_id": ColumnDoc(
        TEXT, "Parent filing", "The filing that this one corrects or follows."
    ),
    "ope_datetime": ColumnDoc(TIMESTAMP, "Time of the entry's last edit"),
    "withdrawal_status": ColumnDoc(
        TEXT, "Withdrawal status", "0 none, 1 notice of withdrawal, 2 withdrawn."
    ),
    "is_withdrawn": ColumnDoc(
        FLAG, "Withdrawn", "Leave these filings out of counts, or use active_filings."
    ),
    "doc_info_edit_status": ColumnDoc(
        TEXT, "Edit status", "0 if the entry was never edited."
    ),
    "disclosure_status": ColumnDoc(
        TEXT, "Disclosure status", "0 if the filing is open to the public."
    ),
    "has_xbrl": ColumnDoc(FLAG, "Comes with XBRL"),
    "has_pdf": ColumnDoc(FLAG, "Comes with a PDF"),
    "has_attach_doc": ColumnDoc(FLAG, "Comes with attachments"),
    "has_english_doc": ColumnDoc(FLAG, "Comes with an English version"),
    "has_csv": ColumnDoc(
        FLAG, "Comes with financial tables", "Only these filings can have facts."
    ),
    "legal_status": ColumnDoc(
        TEXT, "Viewing status", "1 on view, 2 extended, 0 expired."
    ),
}

_COMPANY_COLUMNS = {
    "filer_code": _LISTING_COLUMNS["filer_code"],
    "submitter_type": ColumnDoc(
        TEXT, "Kind of filer", "Domestic body, foreign body or person."
    ),
    "listing_status": ColumnDoc(TEXT, "Listing status"),
    "is_consolidated": ColumnDoc(FLAG, "Has group accounts"),
    "capital": ColumnDoc(
        BIGINT, "Capital", "In the unit of the filer list, rounded to a whole number."
    ),
    "fiscal_year_end": ColumnDoc(TEXT, "Closing day", "Month and day in words."),
    "filer_name": ColumnDoc(
        TEXT, "Filer name", "The present name; filer_name_history has earlier ones."
    ),
    "filer_name_en": ColumnDoc(TEXT, "Filer name in English"),
    "filer_name_kana": ColumnDoc(TEXT, "Filer name in kana"),
    "address": ColumnDoc(TEXT, "Address"),
    "industry": ColumnDoc(TEXT, "Industry"),
    "sec_code": _LISTING_COLUMNS["sec_code"],
    "corporate_number": _LISTING_COLUMNS["corporate_number"],
}

_FUND_COLUMNS = {
    "fund_name": ColumnDoc(TEXT, "Fund name"),
    "fund_name_kana": ColumnDoc(TEXT, "Fund name in kana"),
    "security_type": ColumnDoc(TEXT, "Kind of security"),
    "specified_period_1": ColumnDoc(
        TEXT, "First closing day", "Month and day in words."
    ),
    "specified_period_2": ColumnDoc(
        TEXT, "Second closing day", "For funds that close twice a year."
    ),
    "filer_code": ColumnDoc(TEXT, "Manager's filer code", "The key of mart_companies."),
    "issuer_name": ColumnDoc(TEXT, "Manager's name"),
}

_FACT_COLUMNS = {
    "element_id": ColumnDoc(
        TEXT, "Element", "prefix:Name; standard elements mean the same in every filing."
    ),
    "item_name": ColumnDoc(TEXT, "Element label"),
    "context_id": ColumnDoc(
        TEXT, "Context", "Encodes year, basis and segment; context_dims decodes it."
    ),
    "relative_year": ColumnDoc(TEXT, "Year in words"),
    "consolidated_individual": ColumnDoc(
        TEXT, "Basis in words", "Says nothing for summary rows; use the context."
    ),
    "period_instant": ColumnDoc(TEXT, "Period or instant in words"),
    "unit_id": ColumnDoc(TEXT, "Unit", "Null for prose."),
    "unit": ColumnDoc(TEXT, "Unit label"),
    "value": ColumnDoc(TEXT, "Value as filed", "A number or prose of any length."),
    "numeric_value": ColumnDoc(
        AMOUNT, "Value as a number", "Null unless the value is a plain decimal number."
    ),
    "csv_type": ColumnDoc(TEXT, "Form of the source table"),
    "row_seq": ColumnDoc(INT, "Record number in the source table", "Counts from 0."),
}

_RESULT_COLUMNS = {
    "year_offset": ColumnDoc(
        INT, "Years from the reported one", "0 for the year reported on, down to -4."
    ),
    "fiscal_year": ColumnDoc(
        BIGINT, "Fiscal year", "The year of period_end plus year_offset."
    ),
    **{name: _build_metric_doc(metric) for name, metric in METRICS.items()},
}

# Filing columns that are denormalized into the facts and results tables.
FACT_FILING_COLUMNS = (
    "filer_code",
    "sec_code",
    "corporate_number",
    "filer_name",
    "doc_type_code",
    "period_end",
    "submit_date",
    "doc_description",
)
RESULT_FILING_COLUMNS = (
    "filer_code",
    "sec_code",
    "corporate_number",
    "filer_name",
    "period_end",
)


def _build_schema(
    column_names: Iterable[str], column_docs: dict[str, ColumnDoc]
) -> StructType:
    merged_docs = _LISTING_COLUMNS | column_docs
    return StructType([merged_docs[name].field(name) for name in column_names])


PUBLISHED_TABLES = {
    "mart_documents": PublishedTable(
        "Filing list",
        "One row per entry in a daily list. A filing that was edited or withdrawn is listed more than once.",
        ("doc_id",),
        _build_schema(_LISTING_COLUMNS, _LISTING_COLUMNS),
    ),
    "mart_companies": PublishedTable(
        "Filer master",
        "Companies, fund managers, other holders and persons, as of the latest snapshot.",
        ("filer_code",),
        _build_schema(_COMPANY_COLUMNS, _COMPANY_COLUMNS),
    ),
    "mart_funds": PublishedTable(
        "Fund master",
        "Funds and their managers, as of the latest snapshot. Funds are not in the filer master.",
        ("fund_code",),
        _build_schema(FUND_CELLS, _FUND_COLUMNS),
    ),
    "stg_financial_facts": PublishedTable(
        "Financial facts in long form",
        "Every reported number and text with the keys of its filing. Filter by element_id and context_id.",
        ("doc_id", "element_id", "context_id"),
        _build_schema(
            [
                "doc_id",
                *FACT_FILING_COLUMNS,
                *FACT_CELLS,
                "numeric_value",
                "csv_type",
                "row_seq",
            ],
            _FACT_COLUMNS,
        ),
    ),
    "mart_business_results": PublishedTable(
        "Key figures per filing and fiscal year",
        "The five-year summary of each filing: consolidated where available, and comparable across standards.",
        ("doc_id", "year_offset"),
        _build_schema(
            ["doc_id", *RESULT_FILING_COLUMNS, *_RESULT_COLUMNS], _RESULT_COLUMNS
        ),
    ),
}

"""Parse raw strings into numbers, dates and timestamps, returning null for malformed input.

Spark's casts accept input outside the service's formats, such as full-width digits or a bare year, so each
value is validated with a regex before it is cast. The patterns match only ASCII digits and whitespace.
Each parser is defined once, in Spark SQL, so that the DataFrame code and the published SQL functions share it.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^\s*+{_MANTISSA_PATTERN}\s*+\z"
_EXPONENT_NUMBER_PATTERN = rf"^\s*+{_MANTISSA_PATTERN}[eE][+-]?\d++\s*+\z"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?"
_DATE_PATTERN = (
    rf"^\s*+({_YEAR_PATTERN}([-/])\d\d?\2\d\d?)(?:[ T]{_TIME_OF_DAY_PATTERN})?\s*+\z"
)
_TIMESTAMP_PATTERN = rf"^\s*+{_YEAR_PATTERN}-\d\d?-\d\d? +\d\d?:\d\d?\s*+\z"


def _decimal_sql(name: str, scale: int = 4) -> str:
    decimal_type = f"DECIMAL(38, {scale})"
    decimal_cast = f"try_cast({name} AS {decimal_type})"
    # The decimal cast expands exponents digit by digit and fails on '1e-2000000000'; the double cast does not.
    magnitude = f"abs(try_cast({name} AS DOUBLE))"
    guarded_cast = f"CASE WHEN {magnitude} < 1e-39 THEN CAST(0 AS {decimal_type}) WHEN {magnitude} < 1e39 THEN {decimal_cast} END"
    is_plain, has_exponent = (
        f"{name} RLIKE r'{pattern}'"
        for pattern in (_PLAIN_NUMBER_PATTERN, _EXPONENT_NUMBER_PATTERN)
    )
    return f"CASE WHEN {is_plain} THEN {decimal_cast} WHEN {has_exponent} THEN {guarded_cast} END"


def _integer_sql(name: str, integer_type: str) -> str:
    return f"try_cast({_decimal_sql(name, scale=0)} AS {integer_type})"


def _date_sql(name: str) -> str:
    return f"try_cast(replace(nullif(regexp_extract({name}, r'{_DATE_PATTERN}', 1), ''), '/', '-') AS DATE)"


def _timestamp_sql(name: str) -> str:
    return f"CASE WHEN {name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast(regexp_replace({name}, '  +', ' ') AS TIMESTAMP_NTZ) END"


def parse_decimal(name: str, scale: int = 4) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounding half away from zero to ``scale`` places."""
    return expr(_decimal_sql(name, scale))


def parse_integer(name: str, integer_type: str = "bigint") -> Column:
    """Parse a decimal number and round it to an integer. Return null if it overflows ``integer_type``."""
    return expr(_integer_sql(name, integer_type))


def parse_date(name: str) -> Column:
    """Parse a year-month-day date separated by '-' or '/', ignoring a valid trailing time of day."""
    return expr(_date_sql(name))


def parse_timestamp(name: str) -> Column:
    """Parse 'year-month-day hour:minute' as a timestamp without a time zone."""
    return expr(_timestamp_sql(name))


class Parser(NamedTuple):
    """A parsing rule. ``sql`` builds the expression from a column name, and ``accepts`` describes valid input."""

    sql: Callable[[str], str]
    result_type: str
    accepts: str


PARSERS = {
    "decimal": Parser(
        _decimal_sql,
        "DECIMAL(38, 4)",
        "A number in ASCII digits, rounded to four places",
    ),
    "bigint": Parser(
        partial(_integer_sql, integer_type="BIGINT"),
        "BIGINT",
        "A number in ASCII digits, rounded",
    ),
    "integer": Parser(
        partial(_integer_sql, integer_type="INT"),
        "INT",
        "A number in ASCII digits, rounded",
    ),
    "date": Parser(
        _date_sql,
        "DATE",
        "Year, month and day joined by - or by /, with or without a time",
    ),
    "timestamp": Parser(_timestamp_sql, "TIMESTAMP_NTZ", "Year-month-day hour:minute"),
}

# The parser for each raw column that is cast to a typed column in the published tables.
PARSED_COLUMNS = {
    "raw_documents": {
        "seq_number": "integer",
        "period_start": "date",
        "period_end": "date",
        "submit_datetime": "timestamp",
        "ope_datetime": "timestamp",
    },
    "raw_companies": {"capital": "bigint"},
    "raw_financial_facts": {"value": "decimal"},
}


def get_parsed_columns(table_name: str) -> dict[str, Column]:
    """Return the parsing expression for each of a raw table's parsed columns, keyed by column name."""
    return {
        name: expr(PARSERS[parser_name].sql(name))
        for name, parser_name in PARSED_COLUMNS.get(table_name, {}).items()
    }


def get_parseable_rows_filter(table_name: str) -> str:
    """Return a SQL predicate for rows expected to parse. Facts without a unit are free text, not parse failures."""
    return "unit_id IS NOT NULL" if table_name == "raw_financial_facts" else "true"

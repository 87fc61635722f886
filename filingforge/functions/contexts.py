"""Decode the ``context_id`` column, such as ``Prior1YearDuration_NonConsolidatedMember_RetailMember``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    split,
)

# Context ID prefixes for the reporting year and the four prior years.
YEAR_PREFIXES = ("CurrentYear", "Prior1Year", "Prior2Year", "Prior3Year", "Prior4Year")
NON_CONSOLIDATED_MEMBER = "NonConsolidatedMember"


def year_offset() -> Column:
    """Return the offset from the reporting year (0 to -4), or null for any other context."""
    cases = (
        f"WHEN startswith(context_id, '{prefix}') THEN {-years_back}"
        for years_back, prefix in enumerate(YEAR_PREFIXES)
    )
    return expr(f"CASE {' '.join(cases)} END")


def is_current_year() -> Column:
    """Return a filter equivalent to ``year_offset() == 0`` that supports Parquet predicate pushdown."""
    return col("context_id").startswith(YEAR_PREFIXES[0])


def is_consolidated() -> Column:
    """Return whether the fact is consolidated. Segment contexts count as consolidated unless marked otherwise."""
    return ~col("context_id").contains(NON_CONSOLIDATED_MEMBER)


def period_kind() -> Column:
    """Return 'Duration' for flows, 'Instant' for balances, and null otherwise."""
    return nullif(
        regexp_extract("context_id", r"^[^_]*(Duration|Instant)(?:_|\z)", 1), lit("")
    )


def segment() -> Column:
    """Return the members after the period, excluding the non-consolidated member, or null if there are none."""
    members = F.filter(
        split("context_id", "_"),
        lambda token, index: (index > 0) & (token != NON_CONSOLIDATED_MEMBER),
    )
    return nullif(array_join(members, "_"), lit(""))

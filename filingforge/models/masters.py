"""Staging models for filer and fund master data."""

from pyspark.sql import DataFrame, SparkSession

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.codes import HAS_CONSOLIDATED_STATEMENTS
from filingforge.functions.parsing import get_parsed_columns
from filingforge.sources.tables import read_table

IS_CONSOLIDATED_EXPR = (
    f"consolidated = '{HAS_CONSOLIDATED_STATEMENTS}' AS is_consolidated"
)


def stage_companies(raw_companies: DataFrame) -> DataFrame:
    """Stage the filer master, casting capital to a number and deriving the ``is_consolidated`` flag."""
    typed_df = raw_companies.withColumns(
        get_parsed_columns("raw_companies")
    ).selectExpr("*", IS_CONSOLIDATED_EXPR)
    return typed_df.selectExpr(*PUBLISHED_TABLES["mart_companies"].schema.names)


def stage_funds(raw_funds: DataFrame) -> DataFrame:
    """Stage the fund master, dropping the download timestamp."""
    return raw_funds.selectExpr(*PUBLISHED_TABLES["mart_funds"].schema.names)


def stg_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed filer master, computed on demand."""
    return stage_companies(read_table(spark, folder, "raw_companies"))


def stg_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fund master, computed on demand."""
    return stage_funds(read_table(spark, folder, "raw_funds"))

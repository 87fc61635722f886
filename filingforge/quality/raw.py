"""Parsing, referential integrity and reconciliation checks for raw tables and landed files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from filingforge.functions.parsing import get_parsed_columns, get_parseable_rows_filter
from filingforge.operators.groups import most_frequent
from filingforge.schemas import RAW_SCHEMAS
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.archives import form_code, inspect_archives, unpack_archives
from filingforge.sources.code_lists import COLUMNS_BY_LIST_KIND, inspect_code_lists
from filingforge.sources.filing_lists import inspect_pages
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.tables import read_table, read_tables

# Maps table -> foreign key column -> referenced table. The referenced key is that table's first column.
FOREIGN_KEYS = {
    "raw_documents": {
        "filer_code": "raw_companies",
        "issuer_code": "raw_companies",
        "subject_code": "raw_companies",
        "fund_code": "raw_funds",
        "doc_type_code": "doc_types",
        "parent_doc_id": "raw_documents",
    },
    "raw_funds": {"filer_code": "raw_companies"},
    "raw_financial_facts": {"doc_id": "raw_documents"},
}


def _parse_outcomes(table: str, df: DataFrame) -> DataFrame:
    """Unpivot a raw table's typed columns to one row per value, setting ``raw_text`` where parsing fails."""
    outcome_structs = [
        struct(
            lit(name).alias("column_name"),
            when(parsed.isNull(), col(name)).alias("raw_text"),
            col(name).isNotNull().alias("is_filled"),
        )
        for name, parsed in get_parsed_columns(table).items()
    ]
    # Add an all-null row so that the columns of an empty table still appear in the report.
    null_row = df.sparkSession.range(1, numPartitions=1)
    padded = df.filter(get_parseable_rows_filter(table)).unionByName(
        null_row, allowMissingColumns=True
    )
    return padded.select(
        lit(table).alias("table_name"), inline(array(*outcome_structs))
    )


def _count_parse_failures(
    raw_documents: DataFrame, raw_companies: DataFrame, raw_facts: DataFrame
) -> DataFrame:
    """Count rows per typed column and unparseable value. Successful parses are counted under a null ``raw_text``."""
    return (
        _parse_outcomes("raw_documents", raw_documents)
        .union(_parse_outcomes("raw_companies", raw_companies))
        .union(_parse_outcomes("raw_financial_facts", raw_facts))
        .groupBy("table_name", "column_name", "raw_text")
        .agg(count_if("is_filled").alias("row_count"))
    )


def summarise_parse_failures(
    raw_documents: DataFrame, raw_companies: DataFrame, raw_facts: DataFrame
) -> DataFrame:
    """Summarise parse failures per typed column. Facts without a unit are free text and are excluded."""
    return (
        _count_parse_failures(raw_documents, raw_companies, raw_facts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("filled_count"),
            expr("sum(if(raw_text IS NULL, 0, row_count)) AS failed_count"),
            count("raw_text").alias("distinct_failures"),
            most_frequent("raw_text", "row_count").alias("top_failure"),
        )
    )


def list_parse_failures(
    raw_documents: DataFrame, raw_companies: DataFrame, raw_facts: DataFrame
) -> DataFrame:
    """Return each distinct unparseable value with its row count."""
    return _count_parse_failures(raw_documents, raw_companies, raw_facts).filter(
        "raw_text IS NOT NULL"
    )


def audit_files(
    landing: LandingData, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Validate each landed file independently and return its status and record count."""

    def classify_files(
        table: str, inspected: DataFrame, id_column: str, extra_when_clause: str = ""
    ) -> DataFrame:
        status_expr = f"""CASE WHEN problem IS NOT NULL THEN 'unreadable' {extra_when_clause}
                           WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS verdict"""
        return inspected.selectExpr(
            f"'{table}' AS table_name",
            f"{id_column} AS file_id",
            status_expr,
            "record_count",
        )

    pages = inspect_pages(landing.list_replies)
    archives = inspect_archives(landing.fact_archives)
    known_lists = [
        inspect_code_lists(landing.code_lists, kind, names)
        for kind in COLUMNS_BY_LIST_KIND
    ]
    unknown_lists = landing.code_lists.filter(
        ~col("list_kind").isin(*COLUMNS_BY_LIST_KIND)
    ).selectExpr(
        "file_id",
        "'unknown kind of list' AS problem",
        "CAST(NULL AS BIGINT) AS record_count",
    )
    audit_results = [
        classify_files(
            "list_replies",
            pages,
            "reply_id",
            "WHEN error_status IS NOT NULL THEN 'error_status'",
        ),
        classify_files(
            "fact_archives", archives, "archive_id", "WHEN NOT is_zip THEN 'no_archive'"
        ),
        *(
            classify_files("code_lists", lists, "file_id")
            for lists in [*known_lists, unknown_lists]
        ),
        landing.strays.selectExpr(
            "table_name",
            "file_id",
            "'unreadable' AS verdict",
            "bigint(NULL) AS record_count",
        ),
    ]
    return reduce(DataFrame.unionByName, audit_results)


def list_archive_tables(archives: DataFrame) -> DataFrame:
    """List the non-empty tables in readable archives, with the form code their facts would be assigned."""
    statuses, records = unpack_archives(archives, columns=())
    tables = records.groupBy(
        "archive_id", "doc_id", "member", form_code("member").alias("csv_type")
    )
    record_counts = tables.agg(count("*").alias("record_count"))
    return record_counts.join(
        statuses.filter("problem IS NULL"), "archive_id", "left_semi"
    )


def reconcile_row_counts(
    ledger: DataFrame, df: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Return the ``key`` values whose ``count_column`` in the ledger differs from their row count in ``df``."""
    mismatch_expr = """CASE WHEN recorded_rows IS NULL THEN 'unrecorded'
                      WHEN stored_rows < recorded_rows THEN 'rows_missing'
                      WHEN stored_rows > recorded_rows THEN 'rows_surplus' END"""
    return (
        ledger.join(df.groupBy(key).count(), key, "full")
        .selectExpr(
            f"CAST({key} AS STRING) AS item",
            f"CAST({count_column} AS BIGINT) AS recorded_rows",
            "coalesce(count, 0) AS stored_rows",
        )
        .withColumn("problem", expr(mismatch_expr))
        .filter("problem IS NOT NULL")
    )


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ``FOREIGN_KEYS`` values missing from the referenced table. Aggregates first so each is looked up once."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        exprs = [
            f"'{table}.{name}', '{target}', {name}"
            for name, target in FOREIGN_KEYS[table].items()
        ]
        return tables[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (reference, target, missing_code)"
        )

    reference_counts = (
        reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter("missing_code IS NOT NULL")
        .groupBy("reference", "target", "missing_code")
        .agg(count("*").alias("row_count"))
    )
    targets = sorted(
        {target for keys in FOREIGN_KEYS.values() for target in keys.values()}
    )
    target_keys = reduce(
        DataFrame.union,
        [tables[name].select(lit(name), tables[name].columns[0]) for name in targets],
    )
    orphans = reference_counts.join(
        target_keys.toDF("target", "missing_code").distinct(),
        ["target", "missing_code"],
        "left_anti",
    )
    return orphans.select("reference", "missing_code", "row_count")


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many raw values become null when parsed to their column types."""
    return summarise_parse_failures(
        *read_tables(
            spark, folder, "raw_documents", "raw_companies", "raw_financial_facts"
        )
    )


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw values counted in ``parse_failures``, to identify formats that need a parsing rule."""
    return list_parse_failures(
        *read_tables(
            spark, folder, "raw_documents", "raw_companies", "raw_financial_facts"
        )
    )


def landing_audit(
    spark: SparkSession, folder: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Validate every landed file before loading, and count its records."""
    return audit_files(read_landing(spark, folder), names)


def archive_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables in landed archives. Within an archive, tables of the same form get overlapping record numbers."""
    return list_archive_tables(read_table(spark, folder, "fact_archives"))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days and filings whose ledger count does not match the stored row count."""
    days = reconcile_row_counts(
        *read_tables(spark, folder, "fetch_progress", "raw_documents"),
        "fetch_date",
        "doc_count",
    )
    filings = reconcile_row_counts(
        *read_tables(spark, folder, "financial_fetch_progress", "raw_financial_facts"),
        "doc_id",
        "row_count",
    )
    return days.selectExpr("'day' AS ledger", "*").unionByName(
        filings.selectExpr("'filing' AS ledger", "*")
    )


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values with no matching filing, filer, fund or filing type."""
    return find_orphaned_foreign_keys(
        {name: read_table(spark, folder, name) for name in [*RAW_SCHEMAS, "doc_types"]}
    )

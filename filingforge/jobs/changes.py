"""Preview what loading the landed files would change in the listings and the company master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit

from filingforge.codes import NOT_WITHDRAWN
from filingforge.schemas import COMPANY_CELLS, LISTING_KEYS
from filingforge.sources.code_lists import read_snapshot
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.filing_lists import filter_by_fetch_date, read_filing_lists
from filingforge.sources.tables import read_tables


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both sides with an ``is_new`` flag to compare them by aggregation. A join would fan out duplicate keys."""
    return old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def diff_company_master(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the filers added, removed or changed in ``new_df``, with the names of the changed columns."""
    # Wrap each value in a struct so that min and max do not ignore nulls.
    diff_exprs = (
        f"if(min(struct({name})) <=> max(struct({name})), NULL, '{name}')"
        for name in COMPANY_CELLS[1:]
    )
    change_type = "CASE WHEN min(is_new) THEN 'added' WHEN NOT max(is_new) THEN 'removed' ELSE 'changed' END"
    return (
        _union_old_and_new(old_df, new_df)
        .filter("filer_code IS NOT NULL")
        .groupBy("filer_code")
        .agg(
            expr(f"{change_type} AS change_type"),
            concat_ws(",", *map(expr, diff_exprs)).alias("differing"),
        )
        .filter("change_type != 'changed' OR differing != ''")
        .selectExpr(
            "filer_code",
            "change_type",
            "if(change_type = 'changed', differing, NULL) AS changed_columns",
        )
    )


def diff_listings(raw_documents: DataFrame, filing_lists: ParsedFiles) -> DataFrame:
    """Return the filings added, removed, withdrawn or edited on each stored date that was refetched.

    Entries are compared as sets, ignoring the sequence number, which shifts whenever an entry is added.
    """
    stored_df = filter_by_fetch_date(raw_documents, filing_lists.chosen)
    refetched_df = filter_by_fetch_date(
        filing_lists.rows, stored_df.select("fetch_date").distinct()
    )
    entries_df = (
        _union_old_and_new(stored_df, refetched_df)
        .filter("doc_id IS NOT NULL")
        .groupBy("fetch_date", *(name for name in LISTING_KEYS if name != "seq_number"))
        .agg(expr("NOT min(is_new) AS was_listed"), expr("max(is_new) AS is_listed"))
        .withColumn(
            "withdraws", expr(f"(withdrawal_status != '{NOT_WITHDRAWN}') IS TRUE")
        )
    )
    change_type = expr("""CASE WHEN NOT any(was_listed) THEN 'added'
                WHEN NOT any(is_listed) THEN 'removed'
                WHEN any(is_listed AND withdraws) AND NOT any(was_listed AND withdraws) THEN 'withdrawn'
                WHEN any(was_listed != is_listed) THEN 'edited' END AS change_type""")
    return (
        entries_df.groupBy("fetch_date", "doc_id")
        .agg(change_type)
        .filter("change_type IS NOT NULL")
    )


def company_master_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filers that the latest landed snapshot adds, removes or changes."""
    stored_df, code_lists = read_tables(spark, folder, "raw_companies", "code_lists")
    snapshot_df = read_snapshot(code_lists, "company").rows
    return diff_company_master(
        stored_df, stored_df if snapshot_df is None else snapshot_df
    )


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrections, withdrawals, additions and removals in the landed lists for dates already stored."""
    raw_documents, list_responses = read_tables(
        spark, folder, "raw_documents", "list_replies"
    )
    return diff_listings(raw_documents, read_filing_lists(list_responses))

"""Read the daily filing lists, which arrive as paginated JSON responses.

A fetch consists of all pages with the same ``fetch_date`` and ``fetched_at``. One unreadable page invalidates the
whole fetch, since loading the remaining pages would silently drop filings for that date.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    md5,
    when,
)

from filingforge.operators.groups import max_row_per_group
from filingforge.schemas import ERROR_REPLIES_SCHEMA
from filingforge.session import materialize, run_concurrently
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.delivery import ParsedFiles, get_rejected_files

logger = logging.getLogger(__name__)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_ENVELOPE_SCHEMA = "replies ARRAY<STRUCT<metadata STRING, results ARRAY<STRUCT<unread STRING>>>>, malformed STRING"


def validate_pages(replies: DataFrame) -> DataFrame:
    """Validate each page independently, adding ``problem``, ``error_status`` and ``record_count``.

    from_json ignores trailing content after the first value, so the body is parsed as an array element between two
    sentinels containing its digest. A body cannot contain its own digest, so it cannot forge a sentinel to close or
    reopen the array and still pass validation.
    """
    sentinel = concat(lit('{"metadata": "'), "digest", lit('"}'))
    envelope = concat(
        lit('{"replies": ['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    # Exploding a one-element array keeps the optimiser from repeating the parse for each field used.
    parsed = replies.withColumn("digest", md5("body")).select(
        "*", inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )
    start_sentinel, response, end_sentinel = (
        get("replies", index) for index in range(3)
    )
    sentinels_match = (start_sentinel["metadata"] == col("digest")) & (
        end_sentinel["metadata"] == col("digest")
    )
    is_well_formed = col("malformed").isNull() & sentinels_match & response.isNotNull()
    validation_error = when(
        ~coalesce(is_well_formed, lit(False)),
        "not one complete JSON object with a list of entries",
    ).when(exists(response["results"], isnull), "an entry is null")
    status, numeric_status = (
        from_json(response["metadata"], f"status {data_type}")["status"]
        for data_type in ("STRING", "DOUBLE")
    )
    return parsed.select(
        *replies.columns,
        validation_error.alias("problem"),
        when(
            validation_error.isNull()
            & ~status.isin("", "200")
            & ~numeric_status.eqNullSafe(200),
            status,
        ).alias("error_status"),
        when(
            validation_error.isNull(), coalesce(array_size(response["results"]), lit(0))
        )
        .cast("bigint")
        .alias("record_count"),
    )


def inspect_pages(replies: DataFrame) -> DataFrame:
    """Return the results of ``validate_pages`` without the response bodies."""
    return validate_pages(replies).drop("body")


def parse_page_entries(entry_type: str) -> Column:
    """Parse the entries in a readable page's ``body`` as an array of ``entry_type``."""
    return from_json("body", f"results ARRAY<{entry_type}>", _STRICT_JSON_OPTIONS)[
        "results"
    ]


def get_latest_readable_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest readable fetch for each date in the inspected pages, with the day ledger columns."""
    fetches = pages.groupBy("fetch_date", "fetched_at").agg(
        count("problem").alias("problems"),
        F.sum("record_count").cast("int").alias("doc_count"),
    )
    return max_row_per_group(
        fetches.filter("problems = 0"), ["fetch_date"], ["fetched_at", "doc_count"]
    )


def filter_by_fetch_date(
    df: DataFrame, dates: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``fetch_date`` is in ``dates``, or exclude them if ``how`` is 'left_anti'.

    ``dates`` has at most one row per calendar day, a few thousand in total, so it is always broadcast. If ``df`` is
    partitioned by date and ``dates`` comes from a query plan or a table, only the matching partitions are read.
    """
    # Dynamic partition pruning only applies if the other side of the join has a filter.
    return df.join(
        broadcast(dates.filter("fetch_date >= DATE '0001-01-01'")), "fetch_date", how
    )


def listing_rows(
    replies: DataFrame, fetches: DataFrame, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Parse the entries of ``fetches`` into raw_documents rows.

    ``fetches`` has at most one row per calendar day, so it is broadcast to avoid shuffling the response bodies.
    """
    pages = replies.join(broadcast(fetches), ["fetch_date", "fetched_at"], "left_semi")
    fields = ", ".join(
        f"`{key.replace('`', '``')}` STRING" for key in names.entry_keys.values()
    )
    return pages.select(
        inline(parse_page_entries(f"STRUCT<{fields}>")), "fetch_date"
    ).toDF(*names.entry_keys, "fetch_date")


def log_error_responses(pages: DataFrame) -> DataFrame | None:
    """Log each error status in the inspected pages and return the affected pages, or ``None`` if there are none.

    An error response causes its date to be loaded as empty.
    """
    errors = pages.filter("error_status IS NOT NULL").select(
        *ERROR_REPLIES_SCHEMA.names
    )
    error_count = 0
    status_summary = errors.groupBy("error_status").agg(
        count("*").alias("pages"), F.min("fetch_date"), F.max("fetch_date")
    )
    for row in status_summary.toLocalIterator():
        logger.warning(
            "the service answered with status %s in %d replies for days from %s to %s",
            *row,
        )
        error_count += row.pages
    if not error_count:
        return None
    logger.warning("%d replies in all report an error", error_count)
    return errors


def read_filing_lists(
    replies: DataFrame, names: InputNames = DEFAULT_INPUT_NAMES
) -> ParsedFiles:
    """Read the latest readable fetch for each date in ``replies``."""
    pages = materialize(inspect_pages(replies))
    jobs = [
        lambda: materialize(get_latest_readable_fetches(pages)),
        lambda: log_error_responses(pages),
    ]
    fetches, errors = run_concurrently(replies.sparkSession, jobs)
    rejected = get_rejected_files(pages, "list_replies", "reply_id", "fetch_date")
    return ParsedFiles(listing_rows(replies, fetches, names), fetches, rejected, errors)

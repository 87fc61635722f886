"""Detect schema drift between landed files and the configured names, so a renamed input is not read as nulls."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit

from filingforge.session import materialize
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.filing_lists import validate_pages, parse_page_entries
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.zipped_tables import list_member_paths

logger = logging.getLogger(__name__)


def compare_names(
    landing: LandingData, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Compare expected and observed list entry keys and code list ZIP members, with occurrence counts.

    Includes every readable page and valid ZIP, even if superseded. Logs a warning for expected names never observed.
    """
    pages = validate_pages(landing.list_replies).filter("problem IS NULL")
    entries = pages.select(
        "fetched_at", explode(parse_page_entries("MAP<STRING, STRING>")).alias("entry")
    )
    zips = landing.code_lists.filter(col("list_kind").isin(*names.list_members))
    name_arrays = entries.selectExpr(
        "'list' AS source", "fetched_at", "map_keys(entry) AS names"
    ).union(zips.select("list_kind", "fetched_at", list_member_paths(col("content"))))
    # Add a null sentinel name to every entry and valid ZIP, so its count gives the total per source.
    occurrences = name_arrays.selectExpr(
        "source",
        "fetched_at",
        "explode(array_union(names, array(string(NULL)))) AS name",
    )
    observed = materialize(
        occurrences.groupBy("source", "name").agg(
            count("*").alias("found_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    sources, expected_names = zip(
        *[("list", key) for key in names.entry_keys.values()],
        *names.list_members.items()
    )
    expected = observed.sparkSession.createDataFrame(
        pa.table({"source": sources, "name": expected_names})
    )
    status = """CASE WHEN is_expected IS NULL THEN 'unknown' WHEN found_count = 0 THEN 'missing'
                     WHEN found_count < total THEN 'partial' ELSE 'ok' END AS status"""
    report = materialize(
        observed.filter("name IS NOT NULL")
        .join(expected.withColumn("is_expected", lit(True)), ["source", "name"], "full")
        .join(
            broadcast(
                observed.filter("name IS NULL").selectExpr(
                    "source", "found_count AS total"
                )
            ),
            "source",
            "left",
        )
        .fillna(0, ["found_count", "total"])
        .selectExpr(
            "source",
            "name",
            status,
            "found_count",
            "total - found_count AS absent_count",
            "first_seen",
            "last_seen",
        )
    )
    for source, name in (
        report.filter("status = 'missing'")
        .select("source", "name")
        .take(len(expected_names))
    ):
        logger.warning("no landed %s file has the expected name %s", source, name)
    return report


def landing_name_drift(
    spark: SparkSession, folder: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Compare the JSON keys and ZIP members in the landed files with those the loaders expect."""
    return compare_names(read_landing(spark, folder), names)

"""Build, audit and release the published tables (write-audit-publish).

New marts are written and tested as uncommitted drafts. A single release file then commits all of them and their
catalog atomically. If a blocking test fails, that file is not written and readers still see the previous marts.
"""

import json
import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.jobs.audit_trail import read_attempt_findings, record_attempt
from filingforge.jobs.definitions import refresh_table_locations
from filingforge.jobs.documentation import (
    catalog_rows,
    catalog_table,
    count_staged_facts,
    build_mart_stats_exprs,
)
from filingforge.models.facts import attach_filings
from filingforge.models.layers import MODELS, Tables, compute_model, read_sources
from filingforge.models.results import ALL_METRICS, RESULT_KEY, with_filing_keys
from filingforge.operators.lookup import key_sizes
from filingforge.quality.audit import DEFAULT_TESTS, DataTest, select_tests, run_tests
from filingforge.schemas import RAW_SCHEMAS
from filingforge.session import run_concurrently
from filingforge.settings import DEFAULT_BLOCKING_TESTS
from filingforge.sources.tables import SourceError, read_doc_types
from filingforge.store.layout import MARTS, Store
from filingforge.store.table import Load, Table

logger = logging.getLogger(__name__)


class ReleaseBlocked(Exception):
    """Raised when a build fails a blocking data test. Readers still see the previous marts."""


class ReleaseCandidate(NamedTuple):
    """A build that has been written and tested but is not yet visible to readers.

    Attributes:
        drafts: the marts and the catalog, each with its uncommitted load.
        layers: every table and view as it would be after the release.
        failures: the failure count of each test that was run.
        evidence: the failing records of each test, with their keys.
    """

    drafts: list[tuple[Table, Load]]
    layers: dict[str, DataFrame]
    failures: dict[DataTest, int]
    evidence: dict[DataTest, DataFrame]


def build_candidate(
    store: Store,
    sources: Tables,
    tests: Sequence[DataTest] = DEFAULT_TESTS,
    figures: DataFrame | None = None,
) -> ReleaseCandidate:
    """Write the marts and their catalog as drafts, and run ``tests`` on the written marts and the staged facts.

    Args:
        figures: up-to-date key figures that only need their filing keys refreshed. If given, the stored facts are
            not scanned unless ``tests`` includes their grain test, and the catalog omits their cell counts.
    """
    spark, read_facts = store.spark, figures is None
    layers = dict(sources)
    drafts = []
    table_stats = {}
    failures = {}
    failing_records = {}

    def audit_table(name: str) -> None:
        table_tests = [test for test in tests if test.table_name == name]
        for test, result in run_tests(layers, table_tests, read_facts).items():
            failures[test], failing_records[test] = result

    def build_mart(name: str) -> None:
        if name == "mart_business_results" and not read_facts:
            df = with_filing_keys(
                figures.select(*RESULT_KEY, *ALL_METRICS), sources["raw_documents"]
            )
        else:
            df = compute_model(name, sources)
        table = store.table(name)
        observation = Observation()
        load = table.draft(df.observe(observation, *build_mart_stats_exprs(name)))
        drafts.append((table, load))
        layers[name], table_stats[name] = table.read_load(load), observation.get
        audit_table(name)

    def build_views() -> None:
        layers.update(_build_staged_views(sources))
        audit_table("stg_financial_facts")

    def count_facts() -> None:
        table_stats["stg_financial_facts"] = count_staged_facts(sources, read_facts)

    run_concurrently(
        spark,
        [
            *(partial(build_mart, name) for name in reversed(MARTS)),
            count_facts,
            build_views,
        ],
    )
    catalog = catalog_table(store)
    return ReleaseCandidate(
        [*drafts, (catalog, catalog.draft(catalog_rows(spark, table_stats)))],
        layers,
        failures,
        failing_records,
    )


def release(
    store: Store, candidate: ReleaseCandidate, blocking: Collection[DataTest]
) -> None:
    """Atomically replace all marts and the catalog, then update the locations of the store's registered tables.

    Every failed test is logged. All test results are saved in the release file and in the store's audit trail.
    A blocked build leaves the published tables unchanged, and the audit trail also records every key that failed a
    blocking test.

    Raises:
        ReleaseBlocked: if one of the ``blocking`` tests failed or was not run.
    """
    for test, count in candidate.failures.items():
        if count:
            logger.log(
                logging.ERROR if test in blocking else logging.WARNING,
                "%s has %d findings",
                test,
                count,
            )
    if failed_tests := sorted(
        test for test in blocking if candidate.failures.get(test) != 0
    ):
        failing_records = [
            candidate.evidence[test]
            for test in failed_tests
            if test in candidate.evidence
        ]
        attempt_no = record_attempt(
            store,
            candidate.failures,
            blocking,
            is_released=False,
            evidence=failing_records,
        )
        logger.error(
            "the audit trail keeps what has stopped this build as attempt %d",
            attempt_no,
        )
        raise ReleaseBlocked(
            f"the build is not released, since it does not pass {', '.join(map(str, failed_tests))}"
        )
    store.release(
        candidate.drafts,
        json.dumps({str(test): count for test, count in candidate.failures.items()}),
    )
    record_attempt(store, candidate.failures, blocking, is_released=True)
    refresh_table_locations(store)
    logger.info("published %s", ", ".join(MARTS))


def publish(
    store: Store,
    sources: Tables | None = None,
    blocking_tests: Iterable[str] = DEFAULT_BLOCKING_TESTS,
    figures: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build, audit and release the marts, and register all layers as temporary views.

    ``sources`` defaults to the store's raw tables. The default tests always run; other tests run only if they are in
    ``blocking_tests`` (see ``select_tests``).
    """
    blocking = select_tests(blocking_tests)
    sources = sources or read_sources(store.spark, store.root)
    candidate = build_candidate(
        store, sources, sorted({*DEFAULT_TESTS, *blocking}), figures
    )
    release(store, candidate, blocking)
    return _create_temp_views(candidate.layers)


def register_views(store: Store, sources: Tables) -> dict[str, DataFrame]:
    """Register the raw tables, staged views and released marts as temporary views in this session."""
    if missing_marts := [name for name in MARTS if not store.table(name).exists()]:
        raise SourceError(
            f"{store.root} has not published {', '.join(missing_marts)} yet"
        )
    return _create_temp_views(
        {
            **sources,
            **_build_staged_views(sources),
            **{name: store.read(name) for name in MARTS},
        }
    )


def _build_staged_views(sources: Tables) -> dict[str, DataFrame]:
    """Build the staging models as views. Materializing the facts, the largest table, would double the store's size."""
    return {name: compute_model(name, sources) for name in MODELS if name not in MARTS}


def _create_temp_views(layers: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return layers


def compute_table_sizes(
    tables: Tables, table_names: Iterable[str] | None = None
) -> DataFrame:
    """Return the row count, first-column distinct count and column count of all tables, or only of ``table_names``.

    For the staged facts view, the facts are pre-aggregated per filing so the join runs on counts instead of fact rows.
    """

    def compute_size(name: str) -> DataFrame:
        key = tables[name].columns[0]
        if name == "stg_financial_facts":
            joined_df = attach_filings(
                key_sizes(tables["raw_financial_facts"], [key]), tables["raw_documents"]
            )
            key_counts_df = joined_df.groupBy(key).agg(
                F.sum("row_count").alias("row_count")
            )
        else:
            key_counts_df = key_sizes(tables[name], [key])
        return key_counts_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            f"count({key}) AS key_count",
            f"{len(tables[name].columns)} AS column_count",
        )

    return reduce(DataFrame.unionByName, map(compute_size, table_names or tables))


def build_tables(store: Store, source_folder: str, doc_types_csv: str) -> DataFrame:
    """Load the document types, publish from the raw tables in ``source_folder`` and return the published table sizes."""
    raw_tables = read_sources(store.spark, source_folder, RAW_SCHEMAS)
    store.table("doc_types").overwrite(read_doc_types(store.spark, doc_types_csv))
    layers = publish(store, {**raw_tables, "doc_types": store.read("doc_types")})
    return compute_table_sizes(layers, [*PUBLISHED_TABLES, "doc_types"])


def release_findings(
    spark: SparkSession, folder: str, blocking_tests: Sequence[str] = ("all",)
) -> DataFrame:
    """Try to publish the tables in ``folder``, and return the keys that blocked the release from the audit trail."""
    store = Store.scratch(spark)
    with suppress(ReleaseBlocked):
        publish(store, read_sources(spark, folder), blocking_tests)
    return read_attempt_findings(store)


def _materialize_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = Store.scratch(spark).table(name)
    table.overwrite(compute_model(name, read_sources(spark, folder, MODELS[name][1])))
    return table.read()


def mart_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the filing list with typed dates, flags and type names, and return the written table."""
    return _materialize_mart(spark, folder, "mart_documents")


def mart_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed filer master and return the written table."""
    return _materialize_mart(spark, folder, "mart_companies")


def mart_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fund master and return the written table."""
    return _materialize_mart(spark, folder, "mart_funds")


def mart_business_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the key figures per filing and fiscal year, and return the written table."""
    return _materialize_mart(spark, folder, "mart_business_results")

"""Report what SQL clients see in the persistent catalog after a build, between builds and after a blocked release.

Each report runs on a working copy and reads back through a new session, which shares no temporary views with the writer.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.functions.parsing import (
    PARSED_COLUMNS,
    PARSERS,
    get_parseable_rows_filter,
)
from filingforge.jobs.definitions import (
    DEFAULT_ATTRIBUTION,
    TABLE_PROPERTY_KEYS,
    to_sql_literal,
    register_parsers,
    register_source_views,
    register_tables,
    generate_database_name,
    create_reader_session,
)
from filingforge.jobs.documentation import catalog_table
from filingforge.jobs.loading import load_landed
from filingforge.jobs.publishing import (
    ReleaseBlocked,
    build_candidate,
    publish,
    release,
)
from filingforge.models.layers import MODEL_SOURCES, read_sources
from filingforge.quality.audit import ALL_TESTS, select_tests
from filingforge.session import (
    run_concurrently,
    create_scratch_path,
    create_local_dataframe,
)
from filingforge.settings import DEFAULT_BLOCKING_TESTS
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import working_copy
from filingforge.store.layout import MARTS, Store

# Output column of ``sql_parsers`` for each result type; integers share the decimal column.
_VALUE_COLUMNS = {
    "DECIMAL(38, 4)": "number_value",
    "DATE": "date_value",
    "TIMESTAMP_NTZ": "time_value",
}


def _list_persistent_objects(
    spark: SparkSession, database: str, object_type: str = "TABLES"
) -> list[str]:
    return [
        name
        for _, name, is_temporary in spark.sql(
            f"SHOW {object_type} IN {database}"
        ).collect()
        if not is_temporary
    ]


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the kind, properties and row count of each table and view in ``database``, resolved through the catalog."""
    views = _list_persistent_objects(spark, database, "VIEWS")

    def describe(name: str) -> DataFrame:
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect())
        return spark.table(f"{database}.{name}").selectExpr(
            f"'{name}' AS table_name",
            f"'{'view' if name in views else 'table'}' AS kind",
            f"{properties.get('published') == 'true'} AS is_published",
            *[
                f"string({to_sql_literal(properties.get(key))}) AS {key}"
                for key in TABLE_PROPERTY_KEYS
            ],
            "count(*) AS row_count",
        )

    return reduce(
        DataFrame.union, map(describe, _list_persistent_objects(spark, database))
    )


def count_table_rows(
    spark: SparkSession, database: str
) -> dict[str, tuple[int, int | None]]:
    """Count the rows of each table and view in ``database``, and its non-null ``filer_code`` values if it has that column."""

    def count_rows(name: str) -> tuple[int, int | None]:
        df = spark.table(f"{database}.{name}")
        filer_rows = count("filer_code") if "filer_code" in df.columns else lit(None)
        return tuple(df.select(count("*"), filer_rows).first())

    table_names = _list_persistent_objects(spark, database)
    return dict(
        zip(
            table_names,
            run_concurrently(
                spark, [partial(count_rows, name) for name in table_names]
            ),
        )
    )


def apply_registered_parsers(spark: SparkSession, database: str) -> DataFrame:
    """Return each distinct raw string in the parsed columns with its cell count and the registered parser's result."""
    queries = []
    for table_name, columns in PARSED_COLUMNS.items():
        for parser in dict.fromkeys(columns.values()):
            explode_expr = f"explode(array({', '.join(name for name in columns if columns[name] == parser)})) AS raw_text"
            texts_sql = f"SELECT {explode_expr} FROM {database}.{table_name} WHERE {get_parseable_rows_filter(table_name)}"
            counts_sql = f"SELECT raw_text, count(*) AS cell_count FROM ({texts_sql}) WHERE raw_text IS NOT NULL GROUP BY ALL"
            result_col, function_name = (
                _VALUE_COLUMNS.get(PARSERS[parser].result_type, "number_value"),
                f"{database}.parse_{parser}",
            )
            value_exprs = [
                f"CAST({f'{function_name}(raw_text)' if name == result_col else 'NULL'} AS {value_type}) AS {name}"
                for value_type, name in _VALUE_COLUMNS.items()
            ]
            queries.append(
                f"SELECT '{parser}' AS parser, *, {', '.join(value_exprs)} FROM ({counts_sql})"
            )
    return spark.sql(" UNION ALL ".join(queries))


def publish_named_tables(
    spark: SparkSession, folder: str, credit: str = DEFAULT_ATTRIBUTION
) -> DataFrame:
    """Publish the tables in ``folder`` to a new database, and describe them from a new session."""
    store = working_copy(spark, folder, "doc_types")
    database = generate_database_name()
    publish(store, read_sources(spark, folder))
    register_tables(store, database, credit, folder)
    return spark.createDataFrame(
        describe_tables(create_reader_session(spark), database).toArrow()
    )


def sql_parsers(spark: SparkSession, folder: str) -> DataFrame:
    """Register the number, date and time parsers as SQL functions, and apply them to all raw strings in a new session."""
    store = Store.scratch(spark)
    database = generate_database_name()
    path = create_scratch_path(spark, "parsed")
    register_parsers(store, database)
    register_source_views(store, database, PARSED_COLUMNS, folder)
    apply_registered_parsers(create_reader_session(spark), database).write.parquet(path)
    return spark.read.parquet(path)


def _publish_scratch_store(spark: SparkSession, folder: str) -> tuple[Store, str]:
    store = working_copy(spark, folder, *MODEL_SOURCES)
    database = generate_database_name()
    publish(store)
    register_tables(store, database)
    return store, database


def live_staged_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of every table and view after publishing, after loading the landed files and after rebuilding.

    The views reflect the load immediately, while the marts and ``catalog_rows`` change only with the next build.
    """
    store, database = _publish_scratch_store(spark, folder)

    def collect_counts(phase: str) -> list[tuple]:
        catalog_counts = dict(
            catalog_table(store)
            .read()
            .groupBy("table_name")
            .max("row_count")
            .take(len(PUBLISHED_TABLES))
        )
        table_counts = count_table_rows(create_reader_session(spark), database)
        return [
            (phase, name, *counts, catalog_counts.get(name))
            for name, counts in table_counts.items()
        ]

    rows = collect_counts("published")
    load_landed(store, read_landing(spark, folder))
    rows += collect_counts("loaded")
    publish(store)
    rows += collect_counts("rebuilt")
    counts_ddl = "row_count BIGINT, filer_rows BIGINT, catalog_rows BIGINT"
    return create_local_dataframe(
        spark, rows, f"phase STRING, table_name STRING, {counts_ddl}"
    )


def audited_release(
    spark: SparkSession,
    folder: str,
    first_blocking: Sequence[str] = ("all",),
    second_blocking: Sequence[str] = DEFAULT_BLOCKING_TESTS,
) -> DataFrame:
    """Publish, load the landed files, build and test a release candidate, and attempt to release it twice.

    Returns one row per attempt and test, with the candidate table's row count and the count visible after the attempt.
    """
    attempts = [
        select_tests(test_names) for test_names in (first_blocking, second_blocking)
    ]
    store, database = _publish_scratch_store(spark, folder)
    load_landed(store, read_landing(spark, folder))
    candidate = build_candidate(store, read_sources(spark, store.root), ALL_TESTS)
    candidate_counts = dict(
        zip(
            PUBLISHED_TABLES,
            run_concurrently(
                spark, [candidate.layers[name].count for name in PUBLISHED_TABLES]
            ),
        )
    )

    rows = []
    for attempt_no, blocking in enumerate(attempts, 1):
        try:
            release(store, candidate, blocking)
        except ReleaseBlocked:
            is_released = False
        else:
            is_released = True
        reader_session = create_reader_session(spark)
        visible_counts = {
            name: reader_session.table(f"{database}.{name}").count() for name in MARTS
        }
        for test, failure_count in candidate.failures.items():
            row_counts = candidate_counts[test.table_name], visible_counts.get(
                test.table_name
            )
            rows.append(
                (
                    attempt_no,
                    *test,
                    test in blocking,
                    failure_count,
                    is_released,
                    *row_counts,
                )
            )
    schema = (
        "attempt_no INT, table_name STRING, test_name STRING, is_blocking BOOLEAN, failure_count BIGINT, "
        "is_released BOOLEAN, candidate_rows BIGINT, visible_rows BIGINT"
    )
    return create_local_dataframe(spark, rows, schema)

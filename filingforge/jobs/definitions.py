"""Register all layers and the parser functions in the Spark catalog for SQL-only consumers.

The raw layer is a set of views that resolve a table's current loads at query time, and the staged layer is a set of
views on top of those. Both therefore reflect every load immediately, in any application that has registered them.
The marts are external Parquet tables whose locations are updated by each release.

Registered objects persist as long as the catalog does. Every registration is also saved to ``definitions`` as a DDL
script, which an application with a different catalog can run, for example with ``spark-sql -f``.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from filingforge.catalog import FACT_FILING_COLUMNS, PUBLISHED_TABLES
from filingforge.functions.parsing import PARSED_COLUMNS, PARSERS
from filingforge.models.documents import (
    DERIVED_LISTING_COLUMNS,
    required_order_columns,
    latest_listings,
)
from filingforge.models.masters import IS_CONSOLIDATED_EXPR
from filingforge.operators.lookup import suits_hash_join
from filingforge.schemas import RAW_SCHEMAS
from filingforge.session import shuffle_partitions, with_setting
from filingforge.sources.tables import read_table
from filingforge.store import files
from filingforge.store.layout import MARTS, STORED_SCHEMAS, Store

DEFAULT_ATTRIBUTION = "Source: disclosure service; no warranty"

REGISTERED_TABLES = ("doc_types", *MARTS)
TABLE_PROPERTY_KEYS = ("title", "description", "credit")

# Without this setting, Spark checks each raw view's glob path for streaming sink metadata and logs a long warning.
_IGNORE_STREAM_METADATA_CONF = "spark.sql.streaming.fileStreamSink.ignoreMetadata"


def generate_database_name() -> str:
    return f"filings_{uuid.uuid4().hex}"


def create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares the persistent catalog of ``spark`` but none of its temporary objects."""
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark))
    reader_session.conf.set(_IGNORE_STREAM_METADATA_CONF, "true")
    return reader_session


def to_sql_literal(text: str | None) -> str:
    """Return ``text`` as an escaped, single-line Spark SQL literal."""
    if text is None:
        return "NULL"
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
    )


def register_parsers(store: Store, database: str) -> str:
    """Register ``parse_decimal``, ``parse_bigint``, ``parse_integer``, ``parse_date`` and ``parse_timestamp``.

    Spark inlines these SQL functions into the query, so they cost no more than the library's column expressions.
    Returns the path of the DDL script.
    """
    return _execute_and_save_ddl(
        store, database, _generate_parser_ddl(_quote_identifier(database))
    )


def register_source_views(
    store: Store,
    database: str,
    table_names: Iterable[str],
    source_folder: str | None = None,
) -> str:
    """Register views for only the given raw tables, which requires no build. Returns the path of the DDL script."""
    return _execute_and_save_ddl(
        store,
        database,
        _generate_raw_view_ddl(
            store, _quote_identifier(database), table_names, source_folder
        ),
    )


def register_tables(
    store: Store,
    database: str,
    credit: str = DEFAULT_ATTRIBUTION,
    source_folder: str | None = None,
) -> str:
    """Register the parsers and all layers of a published store in ``database``, and return the DDL script's path.

    Every table and view gets the ``published`` property. Published ones also get ``title``, ``description`` and
    ``credit``. ``source_folder`` is the location of the raw tables if they are outside the store. The registration
    is recorded in the store for ``refresh_table_locations``.
    """
    quoted_database = _quote_identifier(database)
    locations = {name: store.table(name).location() for name in REGISTERED_TABLES}
    raw_documents = read_table(
        store.spark, source_folder or store.root, "raw_documents"
    )
    statements = [
        *_generate_parser_ddl(quoted_database),
        *_generate_table_ddl(quoted_database, locations, credit),
        *_generate_raw_view_ddl(store, quoted_database, RAW_SCHEMAS, source_folder),
        *_generate_staged_view_ddl(
            quoted_database,
            credit,
            suits_hash_join(latest_listings(raw_documents, FACT_FILING_COLUMNS)),
        ),
    ]
    script_path = _execute_and_save_ddl(store, database, statements)
    registration = {
        "credit": credit,
        "source_folder": source_folder,
        "locations": list(locations.values()),
    }
    files.write_text(
        store.spark,
        f"{script_path.removesuffix('sql')}json",
        json.dumps(_read_registrations(store) | {database: registration}),
    )
    return script_path


def refresh_table_locations(store: Store) -> None:
    """Point the tables in every database registered for this store to the current mart locations.

    The catalog is updated one table at a time. A session that has already read a mart sees the old version until
    it runs ``REFRESH TABLE``.
    """
    for database, registration in _read_registrations(store).items():
        register_tables(
            store, database, registration["credit"], registration["source_folder"]
        )


def get_registered_locations(store: Store) -> set[str]:
    """Return the locations of the store's registered catalog tables, including any that are no longer current."""
    return {
        location
        for registration in _read_registrations(store).values()
        for location in registration["locations"]
    }


def _read_registrations(store: Store) -> dict[str, dict]:
    json_files = [
        name
        for name in files.list_names(store.spark, f"{store.root}/definitions")
        if name.endswith(".json")
    ]
    return (
        json.loads(
            files.read_text(store.spark, f"{store.root}/definitions/{max(json_files)}")
        )
        if json_files
        else {}
    )


def _execute_and_save_ddl(
    store: Store, database: str, statements: Iterable[str]
) -> str:
    database_location = files.qualify_path(store.spark, f"{store.root}/database")
    script_folder = f"{store.root}/definitions"
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {to_sql_literal(database_location)}",
        *statements,
    ]
    with with_setting(store.spark, _IGNORE_STREAM_METADATA_CONF, "true"):
        for statement in statements:
            store.spark.sql(statement)
    script_path = f"{script_folder}/{sum(name.endswith('.sql') for name in files.list_names(store.spark, script_folder)) + 1:08d}.sql"
    files.write_text(
        store.spark, script_path, "".join(f"{statement};\n" for statement in statements)
    )
    return script_path


def _quote_identifier(database: str) -> str:
    return "`{}`".format(database.replace("`", "``"))


def _build_comment_clause(field: StructField) -> str:
    return (
        f" COMMENT {to_sql_literal(field.metadata['comment'])}"
        if "comment" in field.metadata
        else ""
    )


def _build_properties_clause(name: str, credit: str | None) -> str:
    properties = {"published": str(name in PUBLISHED_TABLES).lower()}
    if name in PUBLISHED_TABLES:
        properties |= dict(
            zip(
                TABLE_PROPERTY_KEYS,
                [
                    PUBLISHED_TABLES[name].title,
                    PUBLISHED_TABLES[name].description,
                    credit,
                ],
            )
        )
    return f"TBLPROPERTIES ({', '.join(f'{key!r} = {to_sql_literal(value)}' for key, value in properties.items())})"


def _build_view_ddl(
    database: str, name: str, schema: StructType, source: str, credit: str | None = None
) -> str:
    columns = ", ".join(field.name + _build_comment_clause(field) for field in schema)
    query = f"SELECT {', '.join(schema.names)} FROM {source}"
    return f"CREATE OR REPLACE VIEW {database}.{name} ({columns}) {_build_properties_clause(name, credit)} AS {query}"


def _generate_parser_ddl(database: str) -> Iterator[str]:
    for name, parser in PARSERS.items():
        signature = f"{database}.parse_{name}(raw_text STRING) RETURNS {parser.result_type} DETERMINISTIC"
        comment = to_sql_literal(f"{parser.accepts}. Any other text gives null.")
        yield f"CREATE OR REPLACE FUNCTION {signature} COMMENT {comment} RETURN {parser.sql('raw_text')}"


def _generate_table_ddl(
    database: str, locations: dict[str, str], credit: str
) -> Iterator[str]:
    for name, location in locations.items():
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}{_build_comment_clause(field)}"
            for field in STORED_SCHEMAS[name]
        )
        yield f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet LOCATION {to_sql_literal(location)}"
        yield f"ALTER TABLE {database}.{name} SET {_build_properties_clause(name, credit)}"
    for name, location in locations.items():
        yield f"ALTER TABLE {database}.{name} SET LOCATION {to_sql_literal(location)}"


def _generate_raw_view_ddl(
    store: Store, database: str, table_names: Iterable[str], source_folder: str | None
) -> Iterator[str]:
    spark = store.spark
    folder = source_folder or store.root
    for name in table_names:
        if files.exists(spark, path := f"{folder}/{name}.parquet"):
            yield _build_view_ddl(
                database,
                name,
                RAW_SCHEMAS[name],
                f"parquet.`{files.qualify_path(spark, path)}`",
            )
        else:
            yield _build_view_ddl(
                database,
                name,
                RAW_SCHEMAS[name],
                f"({Store(spark, folder).table(name).as_query()})",
            )


def _generate_staged_view_ddl(
    database: str, credit: str, use_hash_join: bool
) -> Iterator[str]:
    def build_typed_subquery(table_name: str, *derived_exprs: str) -> str:
        column_parsers = PARSED_COLUMNS[table_name]
        parse_exprs = ", ".join(
            f"{database}.parse_{parser}({name}) AS {name}"
            for name, parser in column_parsers.items()
        )
        parsed_sql = f"SELECT * EXCEPT ({', '.join(column_parsers)}), {parse_exprs} FROM {database}.{table_name}"
        return f"(SELECT *, {', '.join(derived_exprs)} FROM ({parsed_sql}))"

    build_view = partial(_build_view_ddl, database, credit=credit)
    listings_sql = build_typed_subquery("raw_documents", *DERIVED_LISTING_COLUMNS)
    documents_sql = (
        f"{listings_sql} LEFT JOIN {database}.doc_types USING (doc_type_code)"
    )
    yield build_view("stg_documents", STORED_SCHEMAS["mart_documents"], documents_sql)
    yield build_view(
        "stg_companies",
        STORED_SCHEMAS["mart_companies"],
        build_typed_subquery("raw_companies", IS_CONSOLIDATED_EXPR),
    )
    yield build_view("stg_funds", STORED_SCHEMAS["mart_funds"], f"{database}.raw_funds")

    order_columns = ", ".join(required_order_columns(FACT_FILING_COLUMNS))
    latest_sql = f"SELECT doc_id, max(struct({order_columns})) AS latest FROM {listings_sql} GROUP BY doc_id"
    # Spark splits a skewed filing across tasks only if the other join side does not come directly from an aggregation.
    filings_sql = f"(SELECT /*+ REBALANCE */ doc_id, latest.* FROM ({latest_sql}))"
    if use_hash_join:
        # A hash join avoids sorting the facts on every read. Each release rechecks that the filings are small enough.
        filings_sql = f"(SELECT /*+ SHUFFLE_HASH */ * FROM {filings_sql})"
    facts_sql = f"(SELECT *, {database}.parse_decimal(value) AS numeric_value FROM {database}.raw_financial_facts)"
    staged_sql = f"{facts_sql} LEFT JOIN {filings_sql} USING (doc_id)"
    yield build_view(
        "stg_financial_facts",
        PUBLISHED_TABLES["stg_financial_facts"].schema,
        staged_sql,
    )

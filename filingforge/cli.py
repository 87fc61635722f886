"""The command line. Each command is a thin call into the library."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from filingforge.jobs.audit_trail import read_attempt_findings, read_attempt_outcomes
from filingforge.jobs.compaction import (
    SMALL_FILE_ROWS,
    vacuum_table,
    compact_small_files,
)
from filingforge.jobs.definitions import DEFAULT_ATTRIBUTION, register_tables
from filingforge.jobs.documentation import catalog_table
from filingforge.jobs.export import export_facts, export_table
from filingforge.jobs.fact_copy import (
    refresh_fact_buckets,
    copy_table,
    lookup_company_facts,
    read_bucketed_facts,
)
from filingforge.jobs.inventory import write_manifest
from filingforge.jobs.loading import load_and_reconcile, load_delivery
from filingforge.jobs.publishing import ReleaseBlocked, publish, register_views
from filingforge.jobs.refresh import refresh
from filingforge.jobs.repair import repair
from filingforge.models.facts import STAGED_FACT_SOURCES
from filingforge.models.layers import read_sources
from filingforge.plans.days import dates_to_fetch
from filingforge.plans.filings import docs_to_fetch
from filingforge.quality.audit import select_tests
from filingforge.quality.published import release_tests
from filingforge.reports import available_reports
from filingforge.session import build_session
from filingforge.settings import (
    DEFAULT_RUN_SETTINGS,
    InputNames,
    RunSettings,
    parse_type_list,
)
from filingforge.sources.archive_files import read_archive_files
from filingforge.sources.landing import read_landing
from filingforge.sources.tables import (
    SourceError,
    import_tables,
    read_doc_types,
    read_filing_sizes,
    read_table,
    read_tables,
)
from filingforge.sources.unzipped import read_unzipped
from filingforge.store.layout import SOURCE_TABLES, STORED_SCHEMAS, Store
from filingforge.streaming.loading import start_landing_job

MAX_DISPLAY_ROWS = 50

_PLANNERS = {"days": dates_to_fetch, "filings": docs_to_fetch}

# The tables that jobs keep beside the standard ones and replace whole, so that their earlier loads pile up too.
_TABLE_FACTORIES = {
    "catalog_columns": catalog_table,
    "facts_by_filing": copy_table,
    "facts_by_year": export_table,
}


def _build_input_names(options: argparse.Namespace) -> InputNames:
    return InputNames(dict(options.entry_key), dict(options.list_member))


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    given = [
        "run_date",
        "start_date",
        "max_days",
        "max_filings",
        "filing_types",
        "filings_per_commit",
    ]
    return RunSettings(
        names=_build_input_names(options),
        **{name: getattr(options, name) for name in given},
    )


def _parse_option_value(default: object, text: str) -> object:
    """Text, a date or a comma-separated list if ``default`` is one, and else JSON."""
    parsers = {str: str, date: date.fromisoformat, tuple: parse_type_list}
    return parsers.get(type(default), json.loads)(text)


def _build_report_arguments(
    report: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """The report's optional parameters after ``--set``, which also reaches the fields of its run settings."""
    arguments = {
        x.name: x.default
        for x in inspect.signature(report).parameters.values()
        if x.default is not x.empty
    }
    settings = arguments.pop("settings", None)
    values = {**vars(settings), **arguments} if settings else dict(arguments)
    settable = values.keys() - {"names"}
    for name, text in options.set:
        if name not in settable:
            raise SystemExit(
                f"error: {options.name} has no parameter {name}; it has: {', '.join(sorted(settable))}"
            )
        values[name] = _parse_option_value(values[name], text)
    values["names"] = _build_input_names(options)
    run = (
        {
            "settings": replace(
                settings, **{name: values[name] for name in vars(settings)}
            )
        }
        if settings
        else {}
    )
    return {name: values[name] for name in arguments} | run


def _register_tables_if_requested(store: Store, options: argparse.Namespace) -> None:
    if options.database:
        print(
            f"definitions: {register_tables(store, options.database, options.credit)}"
        )


def _init(store: Store, options: argparse.Namespace) -> None:
    """Create a store, or replace its list of filing types."""
    store.table("doc_types").overwrite(read_doc_types(store.spark, options.doc_types))
    if options.listings_by_day:
        store.keep_listings_by_day()
    if options.import_from:
        import_tables(store, options.import_from, SOURCE_TABLES)
    store.create_missing()


def _plan(store: Store, options: argparse.Namespace) -> DataFrame:
    """List the days or filings to download for the next refresh."""
    return _PLANNERS[options.what](
        store.spark, store.root, _build_run_settings(options)
    )


def _refresh(store: Store, options: argparse.Namespace) -> None:
    """Load the planned landed files and rebuild the published tables."""
    settings = replace(_build_run_settings(options), blocking_tests=options.block)
    refresh(
        store, read_landing(store.spark, options.landing), settings, options.incremental
    )
    _register_tables_if_requested(store, options)


def _load(store: Store, options: argparse.Namespace) -> DataFrame:
    """Load everything that has landed, with neither plan nor build, and show what each raw table gained and lost."""
    return load_and_reconcile(
        store, read_landing(store.spark, options.landing), _build_input_names(options)
    )


def _load_archives(store: Store, options: argparse.Namespace) -> None:
    """Load the archives of some filings, or of all, straight from their ZIP files, however large those are."""
    load_delivery(
        store,
        "raw_financial_facts",
        read_archive_files(store.spark, options.archives, options.doc_ids),
    )


def _load_unzipped(store: Store, options: argparse.Namespace) -> None:
    """Load archives that were unzipped as they landed."""
    load_delivery(
        store, "raw_financial_facts", read_unzipped(store.spark, options.archives)
    )


def _inventory(store: Store, options: argparse.Namespace) -> DataFrame:
    """Write a manifest of every file in a landing folder."""
    return write_manifest(store, options.landing)


def _repair(store: Store, options: argparse.Namespace) -> DataFrame:
    """Reload or queue again the days and filings whose stored rows disagree with their ledger."""
    return repair(
        store, read_landing(store.spark, options.landing), _build_input_names(options)
    )


def _stream(store: Store, options: argparse.Namespace) -> None:
    """Load lists or archives as they land, without a plan."""
    pace = options.interval, options.files_per_batch
    start_landing_job(
        store, options.landing, options.what, *pace, _build_input_names(options)
    ).awaitTermination()


def _publish(store: Store, options: argparse.Namespace) -> None:
    """Rebuild the marts and their column catalogue, and release them unless a blocking data test fails."""
    publish(store, blocking_tests=options.block)
    _register_tables_if_requested(store, options)


def _check(store: Store, options: argparse.Namespace) -> None:
    """Test the published tables, and fail if a test finds rows."""
    failed = []
    for name, findings in release_tests(
        register_views(store, read_sources(store.spark, store.root))
    ).items():
        if count := findings.count():
            failed.append(name)
            print(f"{name}: {count} findings")
            if options.output:
                findings.write.parquet(f"{options.output}/{name.replace(' ', '_')}")
            else:
                findings.show(MAX_DISPLAY_ROWS)
    if failed:
        raise SystemExit(f"failed: {', '.join(failed)}")


def _audits(store: Store, options: argparse.Namespace) -> DataFrame:
    """List the attempts to release a build with their tests, newest first, or the keys that stopped one of them."""
    if options.findings is not None:
        return read_attempt_findings(store, options.findings)
    return read_attempt_outcomes(store).orderBy(
        "attempt_no", "table_name", "test_name", ascending=[False, True, True]
    )


def _export(store: Store, _: argparse.Namespace) -> DataFrame:
    """Write the staged facts in one folder per reporting year."""
    sources = read_tables(store.spark, store.root, *STAGED_FACT_SOURCES)
    return export_facts(store, *sources, read_filing_sizes(store.spark, store.root))


def _arrange(store: Store, options: argparse.Namespace) -> None:
    """Publish a copy of the facts in buckets by filing."""
    refresh_fact_buckets(store, options.tolerate)


def _lookup(store: Store, options: argparse.Namespace) -> DataFrame:
    """Fetch all facts of some companies from the copy that 'arrange' has published, and from the loads since."""
    raw_documents = read_table(store.spark, store.root, "raw_documents")
    return lookup_company_facts(
        read_bucketed_facts(store), raw_documents, options.sec_codes
    )


def _compact(store: Store, options: argparse.Namespace) -> None:
    """Merge a table's small files, and print the paths that neither it nor any published name needs any more."""
    table = (
        _TABLE_FACTORIES[options.table](store)
        if options.table in _TABLE_FACTORIES
        else store.table(options.table)
    )
    if options.whole and options.table in STORED_SCHEMAS:
        table.overwrite(table.read())
    else:
        compact_small_files(table, options.small_file_rows)
    print(*vacuum_table(store, table), sep="\n")


def _report(store: Store, options: argparse.Namespace) -> DataFrame:
    """Run a report on a store or on a folder of Parquet tables."""
    report = available_reports()[options.name]
    return report(store.spark, store.root, **_build_report_arguments(report, options))


def _sql(store: Store, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the raw, staged and published tables."""
    register_views(store, read_sources(store.spark, store.root))
    return store.spark.sql(options.query)


def _cap(text: str) -> int | None:
    if text != "none" and not text.isdigit():
        raise argparse.ArgumentTypeError("give a number from 0 up, or 'none'")
    return None if text == "none" else int(text)


def _test_names(text: str) -> tuple[str, ...]:
    try:
        select_tests(names := parse_type_list(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return names


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("write it as name=value")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filingforge", description="Corporate disclosure filings on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help=f"a new Parquet folder for the result; without one, {MAX_DISPLAY_ROWS} rows show",
    )
    assignments = {"type": _assignment, "action": "append", "default": []}
    names = argparse.ArgumentParser(add_help=False)
    names.add_argument(
        "--entry-key",
        metavar="COLUMN=KEY",
        help="a listing column's JSON key",
        **assignments,
    )
    names.add_argument(
        "--list-member",
        metavar="KIND=PATH",
        help="the table in a company or fund ZIP",
        **assignments,
    )
    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--database",
        help="also give all layers lasting names in this database of Spark's catalog",
    )
    naming.add_argument(
        "--credit",
        default=DEFAULT_ATTRIBUTION,
        help="the credit line stored with the published names",
    )
    naming.add_argument(
        "--block",
        type=_test_names,
        default=DEFAULT_RUN_SETTINGS.blocking_tests,
        help="the data tests that stop a release, such as fanout,ratio,mart_funds.grain or all",
    )
    run = argparse.ArgumentParser(add_help=False, parents=[names])
    run.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run.add_argument(
        "--start-date", type=date.fromisoformat, default=DEFAULT_RUN_SETTINGS.start_date
    )
    run.add_argument(
        "--max-days",
        type=_cap,
        default=DEFAULT_RUN_SETTINGS.max_days,
        help="a number or 'none'",
    )
    run.add_argument(
        "--max-filings",
        type=_cap,
        default=DEFAULT_RUN_SETTINGS.max_filings,
        help="a number or 'none'",
    )
    run.add_argument(
        "--filing-types",
        type=parse_type_list,
        default=DEFAULT_RUN_SETTINGS.filing_types,
        help="such as 120,130",
    )
    run.add_argument(
        "--filings-per-commit",
        type=int,
        default=DEFAULT_RUN_SETTINGS.filings_per_commit,
    )

    def command(action: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = action.__name__[1:].replace("_", "-")
        sub = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=shared
        )
        sub.add_argument("store", help="the folder of the store")
        sub.set_defaults(action=action)
        return sub.add_argument

    argument = command(_init)
    argument("doc_types", help="a CSV file with the header doc_type_code,doc_type_name")
    argument(
        "--import-from", help="a folder with raw tables and ledgers as NAME.parquet"
    )
    argument(
        "--listings-by-day",
        action="store_true",
        help="partition the listings; only for a new store",
    )
    command(_plan, run, result)("what", choices=_PLANNERS)
    argument = command(_refresh, run, naming)
    argument("landing", help="the folder of downloads")
    argument(
        "--incremental",
        action="store_true",
        help="compute key figures from the new archives only",
    )
    command(_load, names, result)("landing", help="the folder of downloads")
    argument = command(_load_archives)
    argument("archives", help="a folder of FILING/DOWNLOAD_TIME/NAME.zip")
    argument("--doc-ids", type=parse_type_list, help="such as S0000001,S0000002")
    command(_load_unzipped)(
        "archives", help="a folder of FILING/DOWNLOAD_TIME/XBRL_TO_CSV/NAME.csv"
    )
    command(_inventory, result)("landing", help="the folder of downloads")
    command(_repair, names, result)("landing", help="the folder of downloads")
    argument = command(_stream, names)
    argument("landing", help="the folder of downloads")
    argument("what", choices=["list_replies", "fact_archives"])
    argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    argument("--files-per-batch", type=int)
    command(_publish, naming)
    command(_check, result)
    command(_audits, result)(
        "--findings",
        type=int,
        metavar="ATTEMPT",
        help="show the keys that stopped this attempt",
    )
    command(_export, result)
    command(_arrange)(
        "--tolerate",
        type=float,
        help="keep the copy until this share of all facts is newer, as 0.1",
    )
    command(_lookup, result)(
        "sec_codes", type=parse_type_list, help="securities codes, such as A0010,A0020"
    )
    argument = command(_compact)
    argument("table", choices=[*STORED_SCHEMAS, *_TABLE_FACTORIES])
    argument("--small-file-rows", type=int, default=SMALL_FILE_ROWS)
    argument(
        "--whole",
        action="store_true",
        help="rewrite all loads, the large ones too, into one",
    )
    argument = command(_report, names, result)
    argument(
        "name", choices=available_reports(), metavar="name", help="one of: %(choices)s"
    )
    argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the report: text, a list a,b or JSON",
        **assignments,
    )
    command(_sql, result)("query")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A failed step raises, so that the process ends with an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filingforge").setLevel(logging.INFO)
    try:
        result = options.action(Store(build_session(), options.store), options)
    except (SourceError, ReleaseBlocked) as error:
        raise SystemExit(f"error: {error}") from error
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0

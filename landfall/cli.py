"""The command line, for schedulers and for people: `python -m landfall --help`."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landfall.audits import queries as audit_queries
from landfall.models import queries as model_queries
from landfall.plans import dashboard, loads, rewrites
from landfall.plans import queries as plan_queries
from landfall.plans.corrections import merge_deliveries
from landfall.plans.database import load_database
from landfall.plans.dimensions import build_dimensions, build_report
from landfall.plans.monthly import run_month, run_night
from landfall.plans.quality import DataQualityError, check_warehouse
from landfall.plans.reconciliation import require_reconciled
from landfall.reports import queries as report_queries
from landfall.session import build_session
from landfall.sources import queries as source_queries
from landfall.sources.months import filter_by_file_month
from landfall.sources.raw import RawTables
from landfall.star import (
    DIMENSIONS,
    ALLOW_EMPTY_TABLES,
    DerivedStar,
    StaleTableError,
    Warehouse,
)
from landfall.streaming import jobs
from landfall.streaming import queries as live_queries
from landfall.streaming.runner import read_landing_stream

QUERY_MODULES = (
    report_queries,
    audit_queries,
    model_queries,
    source_queries,
    plan_queries,
    live_queries,
)

STREAMS = {
    "fact": jobs.start_fact_ingest,
    "port-daily-counts": jobs.start_port_daily_counts,
    "airport-load": jobs.start_airport_load,
    "open-stays": jobs.start_open_stays,
    "late-records": jobs.start_late_records,
}

# What a query's folder must hold, by the name of that parameter.
FOLDER_KINDS = {"source": "source", "warehouse_folder": "warehouse", "folder": "either"}

# How a query's parameter is read from the command line, by its type. Others stay text.
SETTING_PARSERS = {date: date.fromisoformat, int: int, float: float}
SETTING_PARSERS |= {kind | None: parse for kind, parse in SETTING_PARSERS.items()}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query that takes a session and a folder, by its function's name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_raw_tables(spark: SparkSession, args: Namespace) -> RawTables:
    return RawTables(spark, args.source, args.month_format, dict(args.path))


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """build missing dimensions, load one month and check the warehouse"""
    return run_month(
        spark, _get_raw_tables(spark, args), args.warehouse, args.date, args.replace
    )


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """load new and changed files, update the daily totals and check the warehouse"""
    return run_night(spark, _get_raw_tables(spark, args), args.warehouse)


def _dimensions(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the dimensions that are not built yet"""
    star = DerivedStar(
        _get_raw_tables(spark, args), dict(args.state_alias), args.population_once
    )
    warehouse = Warehouse(spark, args.warehouse)
    build_dimensions(star, warehouse, args.only or DIMENSIONS, args.rebuild)
    return build_report(warehouse)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """load one month's file into the fact"""
    raw = _get_raw_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if not args.validate:
        loads.load_month(raw, warehouse, args.date, args.replace, args.drop_copies)
    elif (records := raw.month(args.date)) is not None:
        records = records.distinct() if args.drop_copies else records
        loads.load_validated(warehouse, records, raw.fingerprint(args.date))
    stored = filter_by_file_month(warehouse.fact_so_far(), args.date)
    return loads.periods_per_file(stored).orderBy("arrival_year", "arrival_month")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """load every month of a range that is not loaded yet"""
    warehouse = Warehouse(spark, args.warehouse)
    loads.backfill(_get_raw_tables(spark, args), warehouse, args.first, args.last)
    return loads.load_report(warehouse, args.first, args.last)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """merge new and changed files into the table of current admissions"""
    merge_deliveries(
        _get_raw_tables(spark, args), Warehouse(spark, args.warehouse), args.through
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """replace the dashboard's eight summaries with those of the stored fact"""
    warehouse = Warehouse(spark, args.warehouse)
    dashboard.publish_summaries(warehouse, warehouse["fact"])


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """update the dashboard's daily totals from new and changed files, without loading them"""
    dashboard.refresh_from_files(
        _get_raw_tables(spark, args), Warehouse(spark, args.warehouse)
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """fail if a table or partition of the warehouse is empty"""
    return check_warehouse(
        spark, args.warehouse, may_be_empty=[*ALLOW_EMPTY_TABLES, *args.may_be_empty]
    )


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """fail unless the fact holds exactly the rows of the delivered files"""
    records = _get_raw_tables(spark, args)["arrival_records"]
    return require_reconciled(Warehouse(spark, args.warehouse), records)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """answer SQL over the warehouse's tables, such as fact, city or country"""
    return Warehouse(spark, args.warehouse).sql(args.text)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run one of the named queries that `list` shows"""
    function = get_named_queries()[args.name]
    parameters = dict(list(inspect.signature(function).parameters.items())[2:])
    settings = {}
    for name, text in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.name} takes only these settings: {list(parameters)}"
            )
        settings[name] = SETTING_PARSERS.get(parameters[name].annotation, str)(text)
    return function(spark, args.folder, **settings)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """take in the files of a landing folder, resuming from saved progress"""
    records = read_landing_stream(spark, args.landing, args.format, args.max_bytes)
    STREAMS[args.name](
        records, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """convert a folder of monthly sas7bdat files into one new Parquet table"""
    records = rewrites.convert_binary_months(spark, args.months, args.target)
    return records.groupBy("file_month").count().orderBy("file_month")


def _database(spark: SparkSession, args: Namespace) -> DataFrame:
    """copy the star schema into a database over JDBC"""
    lines = args.options_file.read_text().splitlines() if args.options_file else []
    options = dict(_pair(line) for line in lines if line.strip())
    warehouse = Warehouse(spark, args.warehouse)
    return load_database(warehouse, args.url, args.prefix, args.connections, options)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """gather the fact's small files, by default in all months but the latest"""
    months = args.month and [day.replace(day=1) for day in args.month]
    return rewrites.compact_months(spark, args.warehouse, months).orderBy("file_month")


def _unused(spark: SparkSession, args: Namespace) -> None:
    """list the folders of retired files and abandoned loads, for a retention job"""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="landfall", description="A warehouse of arrivals.")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser(
        "list", help="show the named queries and the kind of folder each takes"
    )
    pairs = {"type": _pair, "action": "append", "default": []}
    day = {"type": date.fromisoformat, "help": "YYYY-MM-DD"}

    def command(handler: Callable, *positionals: str) -> Callable:
        own = commands.add_parser(handler.__name__.lstrip("_"), help=handler.__doc__)
        own.set_defaults(handler=handler)
        for name in positionals:
            own.add_argument(name, **(day if name in ("date", "first", "last") else {}))
        own.add_argument("--conf", metavar="KEY=VALUE", help="a Spark setting", **pairs)
        own.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        own.add_argument(
            "--output", help="write the result to this new Parquet folder instead"
        )
        if "source" in positionals:
            own.add_argument("--month-format", help="format of the monthly files")
            own.add_argument(
                "--path", metavar="TABLE=PATH", help="where a raw table is", **pairs
            )
        return own.add_argument

    add = command(_run, "source", "warehouse", "date")
    add(
        "--replace",
        action="store_true",
        help="replace the month's rows instead of appending",
    )

    add = command(_dimensions, "source", "warehouse")
    add("--only", action="append", choices=DIMENSIONS)
    add("--rebuild", action="store_true", help="replace dimensions that are built")
    add(
        "--state-alias",
        metavar="NAME=GDP_NAME",
        help="a state's name in the GDP table",
        **pairs,
    )
    add(
        "--population-once",
        action="store_true",
        help="count a city's total once, not per group",
    )

    add = command(_load, "source", "warehouse", "date")
    add(
        "--replace",
        action="store_true",
        help="replace the month's rows instead of appending",
    )
    add(
        "--validate",
        action="store_true",
        help="replace them, and quarantine invalid records",
    )
    add(
        "--drop-copies",
        action="store_true",
        help="load a record that the file repeats only once",
    )

    command(_backfill, "source", "warehouse", "first", "last")
    command(_nightly, "source", "warehouse")
    command(_refresh, "source", "warehouse")
    command(_publish, "warehouse")

    add = command(_merge, "source", "warehouse")
    add("--through", default=date.max, **day)

    add = command(_check, "warehouse")
    add(
        "--may-be-empty",
        metavar="TABLE",
        action="append",
        default=[],
        help="let it have no rows",
    )

    command(_reconcile, "source", "warehouse")
    command(_sql, "warehouse", "text")

    add = command(_query)
    add("name", choices=list(get_named_queries()), metavar="name")
    add("folder")
    add(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the query, such as target",
        **pairs,
    )

    add = command(_stream)
    add("name", choices=list(STREAMS))
    add("landing")
    add("warehouse")
    add("--format", default="parquet")
    add("--every", help="keep running, with a batch this often, such as '10 minutes'")
    add("--max-bytes", type=int, help="how much input a batch may take")

    command(_convert, "months", "target")

    add = command(_database, "warehouse", "url")
    add("--prefix", default="star_", help="what the new tables' names start with")
    add("--connections", type=int, default=16)
    add("--options-file", type=Path, help="JDBC options, one NAME=VALUE per line")

    add = command(_compact, "warehouse")
    add("--month", action="append", **day)

    command(_unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a data quality check fails or a table is stale."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_named_queries().items():
            takes = FOLDER_KINDS[list(inspect.signature(function).parameters)[1]]
            print(f"{name:30}{takes:11}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(dict(args.conf)), args)
    except (DataQualityError, StaleTableError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0

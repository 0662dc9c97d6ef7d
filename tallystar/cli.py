"""The command line: `python -m tallystar <job> ...`."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar import schemas
from tallystar.operators import constraints, health
from tallystar.operators.forecasting import QUARTERLY, ForecastSettings
from tallystar.operators.rollups import monthly_partner_revenue
from tallystar.plans import (
    compaction,
    load,
    maintenance,
    relational,
    reporting,
    scripts,
    transfer,
)
from tallystar.queries.catalog import QUERIES
from tallystar.session import build_session
from tallystar.sources import extracts, filesystem
from tallystar.sources.database import Database
from tallystar.sources.releases import Store
from tallystar.sources.tables import read_table
from tallystar.sources.warehouse import (
    DIM_PARTNER,
    FACT,
    QUARANTINE,
    STAR_TABLES,
    Warehouse,
    read_facts_between,
)
from tallystar.streaming import corrections, dominance, ingest, monitors
from tallystar.streaming.inbox import watch_folder

PASSWORD_ENV_VAR = "TALLYSTAR_DB_PASSWORD"

# Each streaming job with the schema of the files that it reads.
STREAMS = {
    "ingest-updates": (ingest.ingest_updates, schemas.FEED_UPDATES),
    "ingest-files": (ingest.ingest_files, schemas.FEED_FILES),
    "latest-rows": (corrections.keep_latest_rows, schemas.FEED_UPDATES),
    "reject-repairs": (corrections.track_repairs, schemas.FEED_UPDATES),
    "reject-rate": (monitors.watch_reject_rate, schemas.FEED_UPDATES),
    "monthly-trend": (monitors.track_monthly_trend, schemas.FEED),
    "partner-health": (monitors.track_partner_health, schemas.FACT),
    "activity-spells": (monitors.track_activity_spells, schemas.FACT),
    "dominant-partners": (dominance.track_dominant_partners, schemas.FACT),
}

PARTITIONED_TABLES = (
    FACT,
    corrections.LATEST_ROWS,
    corrections.ROW_VERSIONS,
    monitors.PARTNER_HEALTH,
    monitors.PARTNER_MONTHS,
    monitors.ACTIVITY_SPELLS,
)

_PATH_ARG_HELP = {
    "feed": "the raw feed, as a Parquet table or with --csv as headed CSV",
    "history": "the monthly revenue extract, as a Parquet table or with --csv as headed CSV",
    "updates": "a Parquet table of raw updates",
    "files": "a Parquet table of delivered CSV files",
    "fact_csv": "the fact's CSV extract",
    "partners_csv": "the partner dimension's CSV extract",
    "data": "a folder of <table>.parquet tables",
    "inbox": "the folder in which Parquet files arrive",
    "warehouse": "the warehouse's root folder",
    "target": "the root folder of the second warehouse",
    "extracts": "the folder for the CSV extracts",
    "output": "the folder for the results",
    "url": "the database's JDBC address",
}


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a raw feed into the warehouse, replacing the star."""
    load_id = args.run_id or filesystem.fingerprint(spark, args.feed)
    result = load.FullLoad(
        Warehouse(spark, args.warehouse), _read_feed(spark, args), load_id
    ).run()
    _show(result.summary)
    if not result.summary.first().published:
        _show(result.checks.filter("violating_rows > 0"))
        raise SystemExit("The load was refused; the star is unchanged.")


def run_import(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from an existing star and quarantine."""
    tables = {
        table: read_table(spark, args.data, table.name)
        for table in (*STAR_TABLES, QUARANTINE)
    }
    warehouse = Warehouse(spark, args.warehouse)
    load.import_tables(warehouse, tables, _new_run_id())
    warehouse.register()


def run_land_files(spark: SparkSession, args: Namespace) -> None:
    """Land the records of delivered CSV files, and list the files that were refused."""
    warehouse = Warehouse(spark, args.warehouse)
    load.land_files(
        warehouse, _read_parquet(spark, args.files, schemas.FEED_FILES), _new_run_id()
    )
    _show(warehouse.read(load.REFUSED_FILES))


def run_update(spark: SparkSession, args: Namespace) -> None:
    """Merge new, late and corrected rows into the warehouse."""
    warehouse = _require_loaded_warehouse(spark, args)
    updates = _read_parquet(spark, args.updates, schemas.FEED_UPDATES)
    run_id = args.run_id or filesystem.fingerprint(spark, args.updates)
    maintenance.apply_updates(warehouse, updates, run_id)


def run_check(spark: SparkSession, args: Namespace) -> None:
    """Check the star's constraints, keys and foreign keys; fail if any is broken."""
    release = _require_loaded_warehouse(spark, args).current()
    star = {table.name: release.read(table) for table in STAR_TABLES}
    reports = (
        constraints.constraint_report(star).filter("NOT passed"),
        constraints.key_report(star),
        constraints.orphan_report(
            star[FACT.name], star["dim_partner"], star["dim_campaign"]
        ),
    )
    if findings := [report for report in reports if not report.isEmpty()]:
        for report in findings:
            _show(report)
        raise SystemExit("The star breaks its constraints.")


def run_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the fact in which repeated figures count once."""
    maintenance.deduplicate_fact(_require_loaded_warehouse(spark, args), _new_run_id())


def run_unused(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that the current release no longer needs. Nothing is deleted."""
    for path in Store(spark, args.warehouse).unused_folders():
        print(path)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge small files, then list the folders that are past their keeping time."""
    store = Store(spark, args.warehouse)
    if not (tables := compaction.stored_tables(store.current(), PARTITIONED_TABLES)):
        raise SystemExit(f"No table has been published at {args.warehouse}.")
    _show(compaction.compact(store, tables, args.target_rows))
    for path in store.free_own_folders(timedelta(hours=args.keep_hours)):
        print(path)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL queries on the warehouse's tables, and save each result under its number."""
    script = args.statement or filesystem.read_text(spark, args.script)
    try:
        for result in scripts.run_script(
            _require_loaded_warehouse(spark, args), script, args.output
        ):
            _show(result)
    except scripts.StatementError as error:
        raise SystemExit(str(error)) from error


def run_restore(spark: SparkSession, args: Namespace) -> None:
    """Export the quarantined rows as a CSV feed."""
    maintenance.restore_quarantine(
        _require_loaded_warehouse(spark, args).read(QUARANTINE), args.output
    )


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Save the six business reports."""
    release = _require_loaded_warehouse(spark, args).current()
    _show(reporting.run_business_reports(release, args.output, args.midpoint))


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the health dashboard's table or, given --output, save its page under filters."""
    warehouse = _require_loaded_warehouse(spark, args)
    filters = (args.partner_type, args.partner_name)
    if args.output:
        release = warehouse.current()
        _show(
            reporting.save_dashboard_page(release, args.output, args.midpoint, *filters)
        )
    elif any(filters):
        raise SystemExit("Filters apply to a saved page; give --output.")
    else:
        _show(reporting.refresh_dashboard(warehouse, _new_run_id(), args.midpoint))


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Save the monthly revenue per partner that the forecast reads."""
    release = _require_loaded_warehouse(spark, args).current()
    fact = read_facts_between(release, args.first_day, args.last_day)
    history = monthly_partner_revenue(fact, release.read(DIM_PARTNER))
    extracts.export_csv(history, args.output, "monthly_partner_revenue")


def run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Save the revenue forecast per partner type, its backtest and its chart data."""
    source = spark, args.history, schemas.REVENUE_HISTORY
    history = (
        extracts.read_typed_csv(*source, args.line_breaks)
        if args.csv
        else _read_parquet(*source)
    )
    _show(
        reporting.run_forecast(
            history, args.output, ForecastSettings(horizon=args.horizon)
        )
    )


def run_health_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Save partner health from CSV extracts of the fact and the partners."""
    sources = args.fact_csv, args.partners_csv
    _show(
        reporting.run_health_from_extracts(
            spark, *sources, args.output, args.line_breaks
        )
    )


def run_health_from_feed(spark: SparkSession, args: Namespace) -> None:
    """Save partner health straight from a raw feed."""
    run_id = filesystem.fingerprint(spark, args.feed)
    _show(reporting.health_from_feed(_read_feed(spark, args), args.output, run_id))


def run_forecast_from_feed(spark: SparkSession, args: Namespace) -> None:
    """Save the revenue forecast straight from a raw feed."""
    run_id = filesystem.fingerprint(spark, args.feed)
    settings = ForecastSettings(args.horizon)
    _show(
        reporting.forecast_from_feed(
            _read_feed(spark, args), args.output, run_id, settings
        )
    )


def run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Move the star through CSV extracts into a second warehouse."""
    target = Warehouse(spark, args.target, namespace_prefix=args.namespace_prefix)
    _show(
        transfer.migrate(
            _require_loaded_warehouse(spark, args).current(),
            args.extracts,
            target,
            _new_run_id(),
        )
    )


def run_to_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the star's tables in a relational database."""
    transfer.star_to_database(
        _require_loaded_warehouse(spark, args).current(), _database_from_args(args)
    )


def run_load_database(spark: SparkSession, args: Namespace) -> None:
    """Load a raw feed into a relational database: landing table, constrained star, quarantine."""
    load_id = args.run_id or filesystem.fingerprint(spark, args.feed)
    published = relational.load_database(
        _read_feed(spark, args), _database_from_args(args), load_id
    )
    _show(relational.database_totals(spark, _database_from_args(args)))
    if not published:
        raise SystemExit("The load was refused; the star is unchanged.")


def run_from_database(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from a relational database, and save its reports and dashboard page."""
    relational.import_database(
        _database_from_args(args), Warehouse(spark, args.warehouse), _new_run_id()
    )
    run_report(spark, args)
    run_dashboard(spark, args)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a folder."""
    define, schema = STREAMS[args.job]
    inputs = [watch_folder(spark, args.inbox, schema, args.files_per_batch)]
    if define is monitors.track_partner_health:
        if not args.partners:
            raise SystemExit("partner-health needs --partners.")
        inputs.append(_read_parquet(spark, args.partners, schemas.DIM_PARTNER))
    define(*inputs).start(Store(spark, args.output), args.every).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder; show its first rows or save all of them."""
    rows = QUERIES[args.name](spark, args.data)
    if args.output:
        extracts.export_csv(rows, args.output, args.name)
    else:
        _show(rows)


def build_parser() -> argparse.ArgumentParser:
    """A subcommand for each `run_` function, described by its docstring."""
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Partner-marketing analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Callable[[SparkSession, Namespace], None], *locations: str):
        name = run.__name__.removeprefix("run_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for location in locations:
            flag = f"--{location.replace('_', '-')}"
            options.add_argument(flag, required=True, help=_PATH_ARG_HELP[location])
        if {"feed", "history"} & set(locations):
            options.add_argument("--csv", action="store_true", help="the input is CSV")
        if {"feed", "history", "fact_csv"} & set(locations):
            options.add_argument(
                "--one-line-records",
                dest="line_breaks",
                action="store_false",
                help="no CSV cell holds a line break, so large files are split over tasks",
            )
        if "url" in locations:
            options.add_argument(
                "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
            )
            options.add_argument(
                "--connections", type=int, default=Database.connections
            )
        return options

    for options in (
        command(run_load, "feed", "warehouse"),
        command(run_update, "updates", "warehouse"),
        command(run_load_database, "feed", "url"),
    ):
        options.add_argument(
            "--run-id", help="names the load; by default its input files do"
        )
    command(run_import, "data", "warehouse")
    command(run_land_files, "files", "warehouse")
    for run in (run_check, run_deduplicate, run_unused):
        command(run, "warehouse")
    command(run_restore, "warehouse", "output")

    report = command(run_report, "warehouse", "output")
    page = command(run_dashboard, "warehouse")
    page.add_argument("--output", help=_PATH_ARG_HELP["output"])
    imported = command(run_from_database, "url", "warehouse", "output")
    for options in (report, page, imported):
        options.add_argument(
            "--midpoint", choices=health.MIDPOINT_STRATEGIES, default="elapsed"
        )
    for options in (page, imported):
        for flag in ("--partner-type", "--partner-name"):
            options.add_argument(
                flag, action="append", default=[], help="a filter; may be repeated"
            )

    options = command(run_extract, "warehouse", "output")
    for flag, default in (("--first-day", date.min), ("--last-day", date.max)):
        options.add_argument(
            flag, type=date.fromisoformat, default=default, help="as 2025-01-31"
        )

    sources = command(run_sql, "warehouse", "output").add_mutually_exclusive_group(
        required=True
    )
    sources.add_argument(
        "--statement", help="one or more queries, separated by semicolons"
    )
    sources.add_argument("--script", help="a file of such queries")

    options = command(run_compact, "warehouse")
    options.add_argument("--target-rows", type=int, default=compaction.TARGET_ROWS)
    options.add_argument(
        "--keep-hours", type=float, default=24, help="for readers of old releases"
    )

    command(run_health_from_csv, "fact_csv", "partners_csv", "output")
    command(run_health_from_feed, "feed", "output")
    for run, source in ((run_forecast, "history"), (run_forecast_from_feed, "feed")):
        command(run, source, "output").add_argument(
            "--horizon", type=int, default=QUARTERLY.horizon, help="months to forecast"
        )
    command(run_migrate, "warehouse", "extracts", "target").add_argument(
        "--namespace-prefix",
        default="migrated_",
        help="begins the second warehouse's SQL names",
    )

    command(run_to_database, "warehouse", "url")

    options = command(run_stream, "inbox", "output")
    options.add_argument("job", choices=STREAMS)
    options.add_argument(
        "--every", help="an interval such as '1 minute'; else stop when caught up"
    )
    options.add_argument("--files-per-batch", type=int, default=1000)
    options.add_argument("--partners", help="the partner dimension, for partner-health")

    options = command(run_query, "data")
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.add_argument("--output", help=_PATH_ARG_HELP["output"])
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    args.run(build_session("tallystar"), args)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return extracts.read_raw_csv(spark, args.feed, args.line_breaks)
    return _read_parquet(spark, args.feed, schemas.FEED)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Spark reads an absent column as nulls, and a wrong table would load as an empty star.
    if absent := set(schema.names) - set(spark.read.parquet(path).columns):
        raise SystemExit(f"{path} lacks the columns {', '.join(sorted(absent))}.")
    return spark.read.schema(schema).parquet(path)


def _require_loaded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if FACT.name not in warehouse.current().folders:
        raise SystemExit(f"No star has been published at {args.warehouse}.")
    return warehouse


def _database_from_args(args: Namespace) -> Database:
    return Database(
        args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.connections
    )


def _new_run_id() -> str:
    return uuid4().hex[:16]


def _show(rows: DataFrame) -> None:
    rows.show(truncate=False)

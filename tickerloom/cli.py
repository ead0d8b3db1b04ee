"""Command-line interface. Run with ``python -m tickerloom <command>`` or ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import archives, maintenance, publishing, staging, update
from tickerloom.plans.refresh import STEPS, Refresh, RefreshSettings
from tickerloom.queries.catalog import get_all_queries
from tickerloom.session import build_session
from tickerloom.sources.csv_reports import PRICE_REPORT, ReportFolder
from tickerloom.sources.database import Database
from tickerloom.sources.files import Location
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.store import BY_YEAR, Table, TableStore
from tickerloom.streaming import figures, monitoring, prices
from tickerloom.streaming.job import StreamJob, read_landing_stream

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]

STREAM_JOBS: dict[str, Callable[[TableStore, MarketData], StreamJob]] = {
    "clean-prices": lambda store, data: prices.CleanPrices(store, data.watchlist),
    "pe-ratios": lambda store, data: prices.PeRatios(store, data.yearly),
    "weekly-bars": lambda store, _: prices.WeeklyBars(store),
    "price-corrections": lambda store, _: prices.PriceCorrections(store),
    "statements": lambda store, _: figures.Statements(store),
    "latest-quotes": lambda store, _: figures.LatestQuotes(store),
    "fetch-health": lambda store, _: monitoring.FetchHealth(store),
    "error-bursts": lambda store, _: monitoring.ErrorBursts(store),
    "quote-recovery": lambda store, _: monitoring.QuoteRecovery(store),
}

# Options shared by several commands.
_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of input tables named <table>.parquet",
    },
    "--store": {"required": True, "help": "folder of the tables that the jobs keep"},
    "--watchlist": {"help": "CSV file of symbols, used instead of the watchlist table"},
    "--output": {"required": True, "help": "folder of the CSV reports"},
    "--run-time": {"type": dt.datetime.fromisoformat, "help": "default: now, in UTC"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so a scheduler sees a non-zero exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(spark or build_session(options.master), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily refresh and publish its five reports."""
    settings = RefreshSettings(
        options.data,
        options.output,
        _get_run_time(options),
        options.watchlist,
        options.single_file,
    )
    _show_run(
        Refresh.begin(_get_store(spark, options), settings).run(options.stop_after)
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume the latest run after it stopped or failed."""
    _show_run(Refresh.latest(_get_store(spark, options)).run())


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescale, upsert and purge the history tables, then publish the five reports from them."""
    store = _get_store(spark, options)
    reports = _get_report_folder(spark, options)
    update.incremental_refresh(
        _get_market_data(spark, options), store, reports, _get_run_time(options)
    )
    if options.free:
        _print_lines(store.free_superseded())


def _publish_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the database's staging tables, write them to the store and publish the five reports."""
    database = Database.from_session(spark)
    store = _get_store(spark, options)
    publishing.publish_from_database(
        database, store, _get_report_folder(spark, options), _get_run_time(options)
    )


def _compact_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact price reports into the price_versions table and list those safe to delete."""
    reports = _get_report_folder(spark, options)
    versions = _get_price_versions_table(spark, options)
    archives.archive_price_exports(reports, versions)
    _print_lines(archives.prune_price_exports(reports, versions.read()))


def _rebuild_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild an archived price report from the price_versions table."""
    df = archives.rebuild_price_export(
        _get_price_versions_table(spark, options).read(), options.run_time
    )
    _get_report_folder(spark, options).export(PRICE_REPORT, df, options.run_time)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the store's staging tables into the database at spark.tickerloom.jdbc.url."""
    staged = MarketData(spark, options.store).staged
    staging.load_database(
        Database.from_session(spark), _get_store(spark, options), staged
    )


def _merge_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert landed bars into the price_history table."""
    histories = _get_histories(spark, options)
    bars = _get_market_data(spark, options).bars
    _show_action_counts(
        maintenance.upsert_prices(
            histories.prices(), histories.quarantined_prices(), bars
        )
    )


def _merge_statements(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert landed statement facts into the statement_history table."""
    history = _get_histories(spark, options).statements()
    facts = _get_market_data(spark, options).facts
    _show_action_counts(maintenance.upsert_statements(history, facts))


def _append_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append quotes for new dates from the landed pages to the quote_history table."""
    maintenance.append_quotes(
        _get_histories(spark, options).quotes(), _get_market_data(spark, options).pages
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a date range of the price_history table from landed bars."""
    history = _get_histories(spark, options).prices()
    data = _get_market_data(spark, options)
    maintenance.backfill_prices(
        history, data.bars, data.watchlist, options.start, options.end
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete stocks that are no longer on the watchlist from the store's tables."""
    store = _get_store(spark, options)
    watchlist = _get_market_data(spark, options).watchlist
    tables = options.tables or maintenance.list_market_tables(store)
    maintenance.purge_unlisted(store, tables, watchlist).show(truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files land. Each job needs its own store."""
    data = MarketData(spark, options.data or options.landing, options.watchlist)
    job = STREAM_JOBS[options.job](_get_store(spark, options), data)
    streams = [
        read_landing_stream(spark, options.landing, table, options.files_per_batch)
        for table in job.inputs
    ]
    job.start(*streams, every=options.every).awaitTermination()
    if options.output:
        job.result().write.parquet(options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a data folder or the daily refresh's store."""
    query = get_all_queries()[options.name]
    accepts_run_ts = "run_ts" in inspect.signature(query).parameters
    result = query(
        spark,
        options.data,
        **({"run_ts": _get_run_time(options)} if accepts_run_ts else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a store's tables, each with its current version and superseded folders."""
    store = _get_store(spark, options)
    for name in store.names():
        table = store.table(name)
        print(
            f"{name}: version {table.version().number}",
            *table.superseded_folders(),
            sep="\n  ",
        )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a stored table as plain Parquet, even while a streaming job is writing to it."""
    _get_store(spark, options).read(options.table).write.parquet(options.target)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders that no current table references and that can be deleted, one per line."""
    _print_lines(_get_store(spark, options).superseded_folders())


def _get_run_time(options: argparse.Namespace) -> dt.datetime:
    return options.run_time or dt.datetime.now(dt.UTC).replace(
        tzinfo=None, microsecond=0
    )


def _get_report_folder(
    spark: SparkSession, options: argparse.Namespace
) -> ReportFolder:
    return ReportFolder(Location(spark, options.output))


def _get_price_versions_table(
    spark: SparkSession, options: argparse.Namespace
) -> Table:
    return _get_store(spark, options).table("price_versions", BY_YEAR)


def _print_lines(lines: Sequence[str]) -> None:
    for line in lines:
        print(line)


def _get_store(spark: SparkSession, options: argparse.Namespace) -> TableStore:
    return TableStore(Location(spark, options.store))


def _get_market_data(spark: SparkSession, options: argparse.Namespace) -> MarketData:
    return MarketData(spark, options.data, options.watchlist)


def _get_histories(
    spark: SparkSession, options: argparse.Namespace
) -> maintenance.HistoryTables:
    return maintenance.HistoryTables(
        _get_store(spark, options), seed=MarketData(spark, options.store)
    )


def _show_run(run: Refresh) -> None:
    finished_steps = run.finished_steps()
    print(f"Run of {run.settings.run_ts} has finished: {', '.join(finished_steps)}")
    print("Quarantined rows")
    run.quarantined().show(truncate=False)
    if "clean" in finished_steps:
        print("Row counts")
        run.audit().show(truncate=False)


def _show_action_counts(merged: DataFrame) -> None:
    merged.groupBy("action").count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Stock data jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.set_defaults(watchlist=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    publish_options = "--store", "--output", "--run-time"
    refresh = add_command(
        "refresh", _refresh, "--data", "--watchlist", *publish_options
    )
    refresh.add_argument(
        "--single-file", action="store_true", help="one file for each report"
    )
    refresh.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])
    add_command("resume", _resume, "--store")
    incremental = add_command(
        "update", _update, "--data", "--watchlist", *publish_options
    )
    incremental.add_argument(
        "--free",
        action="store_true",
        help="delete what this run wrote and no longer needs",
    )
    add_command("load-database", _load_database, "--store")
    add_command("publish-database", _publish_database, *publish_options)
    add_command("fold-exports", _compact_exports, "--store", "--output")
    rebuild = add_command("rebuild-export", _rebuild_export, "--store", "--output")
    rebuild.add_argument(
        "run_time", type=dt.datetime.fromisoformat, help="time of its run"
    )

    add_command("merge-prices", _merge_prices, "--data", "--store")
    add_command("merge-statements", _merge_statements, "--data", "--store")
    add_command("append-quotes", _append_quotes, "--data", "--store")
    backfill = add_command("backfill", _backfill, "--data", "--store", "--watchlist")
    backfill.add_argument(
        "start", type=dt.date.fromisoformat, help="first day to reload"
    )
    backfill.add_argument(
        "end", type=dt.date.fromisoformat, help="first day after the range"
    )
    purge = add_command("purge", _purge, "--data", "--store", "--watchlist")
    purge.add_argument(
        "tables", nargs="*", metavar="table", help="default: all that reports read"
    )

    stream = add_command("stream", _stream, "--store", "--watchlist")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder for each table"
    )
    stream.add_argument(
        "--data", help="folder of the tables that do not stream; default: landing"
    )
    stream.add_argument("--files-per-batch", type=int)
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    mode_group.add_argument(
        "--output", help="new Parquet folder for the table once caught up"
    )

    query = add_command("query", _query, "--data", "--run-time")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--output", help="new Parquet folder; default: print the first rows"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    add_command("tables", _tables, "--store")
    add_command("superseded", _superseded, "--store")
    export = add_command("export", _export, "--store")
    export.add_argument("table")
    export.add_argument("target", help="new Parquet folder")
    return parser

"""Settlement-fail analytics on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators.notices import open_notice_actions
from failwatch.operators.profiling import profile_tables
from failwatch.operators.turnover import period_turnover
from failwatch.plans import analysis, loading, rosters, updates
from failwatch.plans import feed as feed_jobs
from failwatch.prediction.settings import Settings
from failwatch.queries.catalog import QUERIES
from failwatch.queries.inputs import read_current_notices, read_enriched_notices
from failwatch.schemas import NOTICES
from failwatch.session import build_session
from failwatch.sources import catalog, csv_files, scratch
from failwatch.sources.feed_archives import read_archives, read_archive_stream
from failwatch.sources.tables import read_table_stream, read_calendar, read_table
from failwatch.sources.text_files import read_lines
from failwatch.sources.warehouse import DATE_LAYOUTS, Warehouse
from failwatch.streaming import fails, feed, notices
from failwatch.streaming.sinks import WarehouseSinks, await_all

_DELIVERY_JOBS = {
    "load": loading.load_deliveries,
    "merge": updates.merge_deliveries,
    "restate": updates.restate,
    "append": updates.append_deliveries,
}
_ARCHIVE_JOBS = {"ingest": feed_jobs.ingest_archives, "merge": feed_jobs.merge_history}
_FAIL_STREAMS = {
    "clean": fails.clean_arrivals,
    "daily-health": fails.track_daily_health,
    "breach-scores": fails.score_arrivals,
}
_STREAMS_WITH_REFERENCE_DATA = ("threshold-alerts", "exposure")

_DATA_HELP = "folder of the input tables, each named <table>.parquet"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate results."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<30}{query.__doc__}")
        return
    if options.command == "run" and options.reload and not options.data:
        parser.error("--reload needs --data")
    if options.command == "run" and (
        options.master_file if options.source == "feed" else options.files
    ):
        parser.error(
            "--master-file goes with --source master, and --files with --source feed"
        )
    if (
        options.command == "stream"
        and options.name in _STREAMS_WITH_REFERENCE_DATA
        and not options.data
    ):
        parser.error(f"the stream {options.name} needs --data")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("failwatch").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark = build_session()
    with scratch.released_afterwards():
        options.action(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="failwatch", description=__doc__)
    parser.add_argument(
        "--quiet", action="store_true", help="do not log findings and summaries"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, action: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="folder of the stored tables and exports",
            )
            subparser.add_argument(
                "--partition-by",
                choices=DATE_LAYOUTS,
                default="month",
                help="for new dated tables",
            )
        return subparser

    run_parser = add_command("run", _run_analysis)
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help=_DATA_HELP)
    input_group.add_argument(
        "--master-file", help="an existing master CSV file, or a folder of them"
    )
    input_group.add_argument("--files", help="a folder of downloaded feed archives")
    run_parser.add_argument(
        "--source",
        choices=analysis.SOURCES,
        default="master",
        help="own fails or the public feed",
    )
    run_parser.add_argument(
        "--phases", nargs="+", choices=analysis.PHASES, default=analysis.PHASES
    )
    run_parser.add_argument(
        "--reload", action="store_true", help="write the master file again"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="keep what the previous start finished"
    )
    run_parser.add_argument(
        "--max-fit-rows",
        type=int,
        default=Settings.max_fit_rows,
        help="bound on the model's sample",
    )
    run_parser.add_argument(
        "--stop-on",
        choices=("auc", "loss"),
        default=Settings.stop_on,
        help="what ends boosting",
    )

    reload_parser = add_command("reload", _reload_master)
    reload_parser.add_argument(
        "--master-file", required=True, help="a master CSV file, or a folder of them"
    )
    for limit in fields(loading.LoadLimits):
        flag = f"--{limit.name.replace('_', '-')}"
        reload_parser.add_argument(
            flag,
            type=limit.type,
            default=limit.default,
            help="refuse a master beyond this",
        )

    query_parser = add_command("query", _run_query, needs_warehouse=False)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' shows",
    )
    query_parser.add_argument("--data", required=True, help=_DATA_HELP)
    show_parser = add_command("show", _show_table)
    show_parser.add_argument("table")
    actions_parser = add_command("actions", _list_actions, needs_warehouse=False)
    actions_parser.add_argument("--data", required=True, help=_DATA_HELP)
    actions_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="yyyy-mm-dd; by default the latest settlement date",
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    profile_parser = add_command("profile", _profile_tables)
    profile_parser.add_argument(
        "tables", nargs="*", help="by default all stored tables"
    )
    add_command("tables", _tables).add_argument(
        "--unused", action="store_true", help="list the folders of replaced versions"
    )
    add_command("exports", _list_exports)
    for subparser in (
        query_parser,
        show_parser,
        actions_parser,
        sql_parser,
        profile_parser,
        add_command("turnover", _report_turnover),
    ):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--output",
            help="write all rows as CSV into this new folder, in place of printing",
        )

    deliveries_parser = add_command("deliveries", _run_delivery_job)
    deliveries_parser.add_argument("job", choices=_DELIVERY_JOBS)
    archives_parser = add_command("archives", _run_archive_job)
    archives_parser.add_argument("job", choices=_ARCHIVE_JOBS)
    archives_parser.add_argument(
        "--data",
        help="folder whose feed_fails.parquet starts the history, if there is none yet",
    )
    notices_parser = add_command("notices", _apply_notices)
    notices_parser.add_argument(
        "--compact",
        action="store_true",
        help="afterwards drop the replaced revisions from storage",
    )
    for subparser in (
        deliveries_parser,
        archives_parser,
        add_command("feed-files", _load_feed_files),
        notices_parser,
    ):
        subparser.add_argument(
            "--files", required=True, help="folder of the delivered files"
        )
    add_command("enrich", _enrich_notices).add_argument(
        "--data", required=True, help=_DATA_HELP
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "name", choices=(*_FAIL_STREAMS, "archives", *_STREAMS_WITH_REFERENCE_DATA)
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files or ZIP archives arrive",
    )
    stream_parser.add_argument("--data", help=_DATA_HELP)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    return parser


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full analysis or selected phases."""
    warehouse = _open_warehouse(spark, options)
    settings = Settings(max_fit_rows=options.max_fit_rows, stop_on=options.stop_on)
    analysis_kwargs = {
        "phases": options.phases,
        "resume": options.resume,
        "settings": settings,
    }
    if options.files:
        feed_jobs.analyze_downloads(warehouse, options.files)
    elif options.master_file:
        analysis.analyze_master(warehouse, options.master_file, **analysis_kwargs)
    else:
        analysis.run_analysis(
            warehouse,
            options.data,
            options.source,
            reload=options.reload,
            **analysis_kwargs,
        )


def _reload_master(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the raw and clean tables from a new master file. If it is invalid, keep them and exit with the reason."""
    limits = loading.LoadLimits(
        *(getattr(options, limit.name) for limit in fields(loading.LoadLimits))
    )
    if cause := loading.reload_master(
        _open_warehouse(spark, options), options.master_file, limits
    ).cause:
        raise SystemExit(cause)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query on the input tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a stored table, or current_notices."""
    warehouse = _open_warehouse(spark, options)
    table = options.table
    _write_or_show(
        (
            updates.current_notices(warehouse)
            if table == "current_notices"
            else warehouse.read(table)
        ),
        options,
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement with the stored tables registered by name."""
    catalog.register_tables(spark, options.warehouse)
    _write_or_show(spark.sql(options.statement), options)


def _profile_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile each column of the stored tables: data type, nulls, distinct values and range."""
    table_names = catalog.register_tables(spark, options.warehouse)
    profile_df = profile_tables(
        {name: spark.table(name) for name in options.tables or table_names}
    )
    _write_or_show(profile_df.orderBy("table_name", "column_name"), options)


def _report_turnover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count retained, new and cleared entities per period. The first call after a load builds the daily bitmaps."""
    warehouse = _open_warehouse(spark, options)
    if not warehouse.has(loading.DAILY_BITMAPS_TABLE):
        rosters.build_bitmaps(warehouse, warehouse.read(loading.CLEAN_TABLE))
    turnover_df = period_turnover(warehouse.read(loading.DAILY_BITMAPS_TABLE))
    _write_or_show(
        turnover_df.orderBy(turnover_df.period_start.desc(), "period", "subject"),
        options,
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the stored tables with their folders."""
    warehouse = _open_warehouse(spark, options)
    table_lines = (
        f"{name:<30}{warehouse.describe(name).folder}" for name in warehouse.tables()
    )
    for line in warehouse.unused_folders() if options.unused else table_lines:
        print(line)


def _list_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the CSV exports with their current folders."""
    for name, folder in _open_warehouse(spark, options).exports().items():
        print(f"{name:<30}{folder}")


def _list_actions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List undelivered trades and the action required for each as of a given date."""
    notices_df = read_current_notices(spark, options.data)
    calendar = read_calendar(spark, options.data)
    _write_or_show(open_notice_actions(notices_df, calendar, options.as_of), options)


def _run_delivery_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load delivered master CSV files, or merge or append them to the clean table; restate also reports the impact."""
    _DELIVERY_JOBS[options.job](
        _open_warehouse(spark, options), read_lines(spark, options.files)
    )


def _run_archive_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest downloaded feed archives, or merge them into the feed history."""
    warehouse = _open_warehouse(spark, options)
    if (
        options.job == "merge"
        and options.data
        and not warehouse.has(feed_jobs.HISTORY_TABLE)
    ):
        feed_jobs.initialize_history(
            warehouse, read_table(spark, options.data, "feed_fails")
        )
    _ARCHIVE_JOBS[options.job](warehouse, read_archives(spark, options.files))


def _load_feed_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the public feed from unzipped, pipe-delimited files."""
    feed_jobs.load_plain_files(_open_warehouse(spark, options), options.files)


def _apply_notices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert notices from Parquet files into the table of current revisions."""
    warehouse = _open_warehouse(spark, options)
    updates.upsert_notices(warehouse, spark.read.schema(NOTICES).parquet(options.files))
    if options.compact:
        updates.compact_notices(warehouse)


def _enrich_notices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a master file from the notices and the reference data."""
    loading.publish_master(
        _open_warehouse(spark, options), read_enriched_notices(spark, options.data)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process incoming files as a stream, resuming from the last checkpoint."""
    sinks = WarehouseSinks(_open_warehouse(spark, options), options.every)

    def read_landing_stream(table: str) -> DataFrame:
        return read_table_stream(spark, options.landing, table, options.files_per_batch)

    if options.name in _FAIL_STREAMS:
        streams = _FAIL_STREAMS[options.name](read_landing_stream("fail_events"), sinks)
    elif options.name == "archives":
        streams = feed.total_archives(
            read_archive_stream(spark, options.landing, options.files_per_batch), sinks
        )
    elif options.name == "threshold-alerts":
        streams = feed.track_threshold_alerts(
            read_landing_stream("feed_fails"), sinks, read_calendar(spark, options.data)
        )
    else:
        counterparties_df = read_table(spark, options.data, "counterparties")
        streams = notices.track_exposure(
            read_landing_stream("fail_notices"), sinks, counterparties_df
        )
    await_all(streams)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, partition_by=options.partition_by)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        csv_files.write_csv(df, options.output)
    else:
        df.show(options.rows, truncate=False)

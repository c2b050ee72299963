"""Queries on the public, market-wide fails feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.operators import feed, quality
from failwatch.plans.analysis import run_analysis
from failwatch.plans.feed import (
    DAILY_REPORT_TABLE,
    HISTORY_TABLE,
    ingest_archives,
    merge_history,
    initialize_history,
)
from failwatch.queries.inputs import read_clean
from failwatch.schemas import FEED
from failwatch.sources.feed_archives import parse_archive_lines
from failwatch.sources.tables import read_calendar, read_table
from failwatch.sources.warehouse import Warehouse


def ingest_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded archives into a single typed table and export it as CSV."""
    return ingest_archives(
        Warehouse.temporary(spark), read_table(spark, data_dir, "feed_archives")
    )


def feed_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis on the public feed and return the daily report of fail value and severity."""
    warehouse = Warehouse.temporary(spark)
    run_analysis(warehouse, data_dir, source="feed")
    return warehouse.read(DAILY_REPORT_TABLE)


def merge_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the feed history table, merge the downloaded archives into it, and return the full history."""
    warehouse = Warehouse.temporary(spark)
    initialize_history(warehouse, read_table(spark, data_dir, "feed_fails"))
    merge_history(warehouse, read_table(spark, data_dir, "feed_archives"))
    return warehouse.read(HISTORY_TABLE).select(
        *FEED.names, F.col("archive_name").alias("source_archive")
    )


def feed_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is readable and that its record count matches its trailers."""
    return quality.archive_audit(
        parse_archive_lines(read_table(spark, data_dir, "feed_archives"))
    )


def feed_ticker_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's streaks of consecutive trading days with fails."""
    return feed.ticker_streaks(
        read_table(spark, data_dir, "feed_fails"), read_calendar(spark, data_dir)
    )


def feed_fail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's daily fail value, severity and fail rate relative to traded volume."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feed_fails", "daily_volumes", "securities")
    )
    return feed.fail_rates(*tables)


def threshold_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily threshold list: securities with large, material fails persisting for five trading days."""
    records, securities = (
        read_table(spark, data_dir, name) for name in ("feed_fails", "securities")
    )
    return feed.threshold_securities(
        records, securities, read_calendar(spark, data_dir)
    )


def feed_book_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the firm's fails against the market-wide totals."""
    return feed.reconcile_book(
        read_clean(spark, data_dir), read_table(spark, data_dir, "feed_fails")
    )


def threshold_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counterparty fails in threshold-listed securities, and how often the firm's own flag missed them."""
    return feed.threshold_exposure(
        read_clean(spark, data_dir), threshold_securities(spark, data_dir)
    )


def threshold_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List securities nearing the threshold list, with the historical listing rate for streaks of the same length."""
    records, securities = (
        read_table(spark, data_dir, name) for name in ("feed_fails", "securities")
    )
    return feed.threshold_warnings(records, securities, read_calendar(spark, data_dir))

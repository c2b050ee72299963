"""Data cleaning, data quality checks and source file audits."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import quality, streaks
from failwatch.operators.cleaning import CLEAN_COLUMNS, REJECTION_REASON_COLUMNS
from failwatch.plans import loading
from failwatch.queries.inputs import read_clean
from failwatch.schemas import MASTER_KEY
from failwatch.sources.tables import read_calendar, read_table
from failwatch.sources.warehouse import Warehouse


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw fails before any cleaning."""
    return quality.data_quality_audit(read_table(spark, data_dir, "fail_events"))


def ftd_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table: valid fails with their status, severity and calendar periods."""
    clean_fails = loading.store_clean(
        Warehouse.temporary(spark), read_table(spark, data_dir, "fail_events")
    )
    return clean_fails.select(*CLEAN_COLUMNS)


def rejected_fail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected rows with their rejection reasons, so that raw and clean counts reconcile."""
    rejected = loading.store_rejected(
        Warehouse.temporary(spark), read_table(spark, data_dir, "fail_events")
    )
    return rejected.select(
        *MASTER_KEY,
        "quantity_failed",
        "price_usd",
        "settlement_lag_days",
        *REJECTION_REASON_COLUMNS
    )


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean fails that lack a ticker, a counterparty or a positive fail value."""
    return quality.integrity_checks(read_clean(spark, data_dir))


def slo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record counts and fail value by SLO status (Green, Yellow, Red)."""
    return quality.slo_summary(read_clean(spark, data_dir))


def repeated_fail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from restatements."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "fail_events"))


def derived_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count derivation rule violations for each derived column supplied by the source."""
    return quality.derived_field_audit(read_clean(spark, data_dir))


def reported_streak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaks reported in the master table, and find threshold events missed due to incorrect values."""
    return streaks.reported_streak_audit(
        read_table(spark, data_dir, "fail_events"), read_calendar(spark, data_dir)
    )


def reference_data_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List securities and counterparties that are missing from the reference data or have mismatched attributes."""
    securities, counterparties = (
        read_table(spark, data_dir, name) for name in ("securities", "counterparties")
    )
    return quality.find_reference_mismatches(
        read_clean(spark, data_dir), securities, counterparties
    )


def settlement_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days with no rows, and rows dated on non-trading days, in the master table and the feed."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("fail_events", "feed_fails")
    }
    return quality.settlement_date_gaps(sources, read_calendar(spark, data_dir))


def master_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid and clean lines in each delivered master file."""
    return quality.master_file_audit(read_table(spark, data_dir, "master_csv_lines"))

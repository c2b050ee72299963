"""Queries on trade-level notices and the trading calendar used by their rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import notices, regimes, streaks
from failwatch.plans import loading
from failwatch.queries.inputs import read_current_notices, read_enriched_notices
from failwatch.sources.tables import read_calendar, read_table
from failwatch.sources.warehouse import Warehouse

# Start and end dates of the reporting period, inclusive.
REPORTING_PERIOD = (date(2024, 1, 2), date(2025, 6, 30))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting period's trading days with their sequence number, settlement cycle and market regime."""
    holidays, intervals = (
        read_table(spark, data_dir, name)
        for name in ("market_holidays", "market_regimes")
    )
    return regimes.trading_calendar(holidays, intervals, *REPORTING_PERIOD)


def build_fail_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the notices with reference data, streaks and rule flags, and write them as a master file."""
    return loading.publish_master(
        Warehouse.temporary(spark), read_enriched_notices(spark, data_dir)
    )


def fail_master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notices as a master file, and return its control totals."""
    warehouse = Warehouse.temporary(spark)
    loading.publish_master(warehouse, read_enriched_notices(spark, data_dir))
    return warehouse.read(loading.MASTER_SUMMARY_TABLE)


def fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive trading days with fails per counterparty and security."""
    return streaks.fail_streaks(
        read_current_notices(spark, data_dir), read_calendar(spark, data_dir)
    )


def market_regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize notices by market regime."""
    return regimes.regime_summary(
        read_current_notices(spark, data_dir),
        read_table(spark, data_dir, "market_regimes"),
    )


def closeout_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failed trade's close-out deadline and whether it was delivered on time."""
    return notices.closeout_deadlines(
        read_current_notices(spark, data_dir), read_calendar(spark, data_dir)
    )


def open_fail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of undelivered trades per counterparty and trading day."""
    return notices.open_backlog(
        read_current_notices(spark, data_dir), read_calendar(spark, data_dir)
    )


def open_notice_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undelivered trades with the action to take: monitor, escalate or close out."""
    return notices.open_notice_actions(
        read_current_notices(spark, data_dir), read_calendar(spark, data_dir)
    )

"""Streaming queries over the public feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from failwatch.functions import measures, rules
from failwatch.functions.calendar import TradingCalendar
from failwatch.operators import feed
from failwatch.sources import feed_archives
from failwatch.streaming.sinks import WarehouseSinks

MONTHLY_TOTALS_TABLE = "live_feed_totals"
UNREADABLE_ARCHIVES_TABLE = "live_unreadable_archives"
LARGE_FAIL_DAYS_TABLE = "live_large_fail_days"
THRESHOLD_ALERTS_TABLE = "live_threshold_alerts"


def total_archives(archives: DataFrame, sinks: WarehouseSinks) -> list[StreamingQuery]:
    """Upsert monthly totals per security as archives are downloaded, and record the unreadable archives.

    Each unreadable archive forms its own group in the aggregation, so that archives are opened only once.
    Non-record lines go into one null-key group, because filtering on ``kind`` would parse every line a second time.
    """
    is_record = F.col("kind") == "record"
    aggregated_df = (
        feed_archives.parse_archive_lines(archives)
        .groupBy(
            F.when(F.col("status") == "unreadable", F.col("archive_name")).alias(
                "archive_name"
            ),
            F.when(is_record, F.trunc("settlement_date", "month")).alias("month_start"),
            F.when(is_record, F.col("ticker")).alias("ticker"),
        )
        .agg(
            measures.records().alias("records"),
            F.sum("quantity_failed").alias("total_shares_failed"),
            F.max("quantity_failed").alias("peak_quantity"),
            measures.market_value_total().cast("double").alias("total_fail_value"),
            F.max("settlement_date").alias("last_date"),
        )
    )

    def write_batch(batch_df: DataFrame) -> None:
        totals_df = batch_df.dropna(subset="ticker").drop("archive_name")
        sinks.warehouse.upsert(
            MONTHLY_TOTALS_TABLE,
            totals_df,
            ["month_start", "ticker"],
            layout=("month_start", "ticker"),
        )
        sinks.warehouse.append_missing(
            UNREADABLE_ARCHIVES_TABLE,
            batch_df.select("archive_name").dropna(),
            ["archive_name"],
        )

    return [sinks.update(MONTHLY_TOTALS_TABLE, aggregated_df, write_batch)]


def track_threshold_alerts(
    records: DataFrame, sinks: WarehouseSinks, calendar: TradingCalendar
) -> list[StreamingQuery]:
    """Maintain alerts for streaks of large fails. Late-arriving rows may start, extend or merge streaks.

    The state is each security's daily total, and days that reach the threshold are stored in a table. A new such day
    can only adjoin an existing alert or a streak too short to raise one. Each batch therefore reads only the monthly
    partitions around its dates, combines them with the existing alerts for its securities, and upserts the result.
    Totals only increase, so an alert can be superseded but never needs to be deleted outright.
    """
    warehouse = sinks.warehouse
    month = F.trunc("settlement_date", "month").alias("month_start")
    large_days_df = feed.trading_day_shares(records, calendar).filter(
        F.col("shares_failed") >= rules.THRESHOLD_SHARES
    )

    def write_batch(batch_df: DataFrame) -> None:
        def filter_to_batch_tickers(df: DataFrame) -> DataFrame:
            return df.join(batch_df, "ticker", "left_semi")

        warehouse.upsert(
            LARGE_FAIL_DAYS_TABLE,
            batch_df.select("*", month),
            feed.TICKER_DAY_KEY,
            layout=("month_start", "ticker"),
        )
        nearby_days_df = warehouse.read_partitions(
            LARGE_FAIL_DAYS_TABLE,
            _get_lookaround_dates(batch_df, calendar).select(month),
        )
        warehouse.finish_merge(THRESHOLD_ALERTS_TABLE)
        existing_df = (
            filter_to_batch_tickers(warehouse.read(THRESHOLD_ALERTS_TABLE))
            if warehouse.has(THRESHOLD_ALERTS_TABLE)
            else None
        )
        warehouse.upsert(
            THRESHOLD_ALERTS_TABLE,
            feed.threshold_alerts(
                filter_to_batch_tickers(nearby_days_df), calendar, existing_df
            ),
            ["ticker"],
        )

    return [sinks.update(THRESHOLD_ALERTS_TABLE, large_days_df, write_batch)]


def _get_lookaround_dates(days_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the dates that a streak too short for an alert could span if it is adjacent to one of the given days."""
    day = F.col("settlement_date")
    max_offset = rules.THRESHOLD_DAYS - 1
    date_range = F.sequence(
        calendar.days_after(day, F.lit(-max_offset)),
        calendar.days_after(day, F.lit(max_offset)),
    )
    return (
        days_df.select(day)
        .distinct()
        .select(F.explode(date_range).alias("settlement_date"))
    )

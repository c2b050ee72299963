"""Streaks of consecutive trading days (gaps and islands). Non-trading days never break a streak.

Rows are aggregated to one per key and day before windowing, so the calendar bounds the size of every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import measures, rules, windows
from failwatch.functions.calendar import TradingCalendar
from failwatch.sources import scratch

PAIR_DAY_KEY = ("ticker", "counterparty_id", "settlement_date")


def run_start_index(keys: Sequence[str]) -> Column:
    """Return the ``day_index`` on which each row's streak started. Requires ``day_index`` to be unique per key."""
    key_window = Window.partitionBy(*keys).orderBy("day_index")
    day_index = F.col("day_index")
    is_consecutive = F.lag(day_index).over(key_window).eqNullSafe(day_index - 1)
    return F.max(F.when(~is_consecutive, day_index)).over(
        windows.cumulative_frame(key_window)
    )


def fail_streaks(fails_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute two fail streak lengths for each security, counterparty and trading day.

    ``ticker_reset_streak`` counts the pair's fail days and resets only after a trading day on which no counterparty
    failed the security. ``pair_streak`` resets after any trading day on which this pair did not fail.
    """
    settlement_date = F.col("settlement_date")
    pair_days_df = scratch.materialize(
        fails_df.dropna(subset=PAIR_DAY_KEY)
        .filter(calendar.is_open(settlement_date))
        .groupBy(*PAIR_DAY_KEY)
        .agg(measures.records().alias("notices"))
        .withColumn("day_index", calendar.index_of(settlement_date))
    )
    ticker_days_df = (
        pair_days_df.select("ticker", settlement_date, "day_index")
        .distinct()
        .withColumn("start_index", run_start_index(["ticker"]))
        .select(
            "ticker",
            settlement_date,
            calendar.date_of(F.col("start_index")).alias("run_start"),
        )
    )
    pair_keys = ["ticker", "counterparty_id"]
    ticker_run_window = Window.partitionBy(*pair_keys, "run_start").orderBy("day_index")
    return (
        pair_days_df.join(ticker_days_df, ["ticker", "settlement_date"])
        .withColumn(
            "pair_streak",
            (F.col("day_index") - run_start_index(pair_keys) + 1).cast("int"),
        )
        .withColumn("ticker_reset_streak", F.row_number().over(ticker_run_window))
        .select(
            *PAIR_DAY_KEY, "notices", "run_start", "ticker_reset_streak", "pair_streak"
        )
    )


def reported_streak_audit(events_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Reconcile the streaks reported in the master with those recomputed from its rows, per counterparty.

    The watch list relies on the reported streaks, so an understated streak can hide a threshold event.
    """
    reported = F.col("days_failed_consecutive")
    actual = F.col("ticker_reset_streak")
    is_large = (F.col("quantity_failed") >= rules.THRESHOLD_SHARES).alias("is_large")
    reported_df = (
        events_df.filter(reported.isNotNull())
        .groupBy(*PAIR_DAY_KEY, reported, is_large)
        .count()
    )
    conditions = {
        "checked": F.lit(True),
        "overstated": reported > actual,
        "understated": reported < actual,
        "hidden_threshold_events": (
            F.col("is_large")
            & (reported < rules.THRESHOLD_DAYS)
            & (actual >= rules.THRESHOLD_DAYS)
        ),
    }
    return (
        reported_df.join(fail_streaks(events_df, calendar), list(PAIR_DAY_KEY))
        .groupBy("counterparty_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

"""Trading calendar table and market regime lookups by date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import measures, rules, windows
from failwatch.functions.calendar import is_weekday


def with_regime(
    df: DataFrame, regimes_df: DataFrame, date_column: str = "settlement_date"
) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``base_mult`` from the regime in effect on each row's date, if any.

    Regimes are exploded to one row per year they span, which turns the range join into a hash join. They are
    non-overlapping date ranges, so the calendar bounds their number and they are safe to broadcast.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    row_date = F.col(date_column)
    years = F.explode(F.sequence(F.year(valid_from), F.year(valid_to)))
    regime_years_df = regimes_df.filter(valid_from < valid_to).select(
        valid_from, valid_to, "base_mult", years.alias("_year")
    )
    join_condition = (
        (F.year(row_date) == F.col("_year"))
        & (row_date >= valid_from)
        & (row_date < valid_to)
    )
    return df.join(F.broadcast(regime_years_df), join_condition, "left").drop("_year")


def trading_calendar(
    holidays_df: DataFrame, regimes_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the trading days in the inclusive date range, indexed from 0, with their settlement cycle and regime."""
    trading_date = F.col("trading_date")
    offsets_df = holidays_df.sparkSession.range((end_date - start_date).days + 1)
    trading_days_df = (
        offsets_df.select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("trading_date")
        )
        .filter(is_weekday(trading_date))
        .join(holidays_df, trading_date == F.col("holiday_date"), "left_anti")
    )
    return with_regime(trading_days_df, regimes_df, "trading_date").select(
        trading_date,
        (windows.position(trading_date) - 1).alias("day_index"),
        rules.is_post_t1(trading_date).alias("is_post_t1"),
        F.col("base_mult").alias("regime_base_mult"),
    )


def regime_summary(notices_df: DataFrame, regimes_df: DataFrame) -> DataFrame:
    """Aggregate valid notices by the market regime of their settlement date, including regimes with no notices."""
    lag_days = F.col("settlement_lag_days")
    metrics_df = (
        with_regime(notices_df.filter(rules.is_valid()), regimes_df)
        .groupBy("valid_from")
        .agg(
            measures.records().alias("notices"),
            F.count_distinct("ticker").alias("tickers"),
            measures.market_value_total().cast("double").alias("fail_value"),
            F.avg(lag_days).alias("avg_lag"),
            measures.percent(
                F.sum(rules.slo_breach(lag_days)), measures.records()
            ).alias("breach_pct"),
        )
    )
    return regimes_df.join(metrics_df, "valid_from", "left").fillna(
        0, ["notices", "tickers", "fail_value"]
    )

"""Build daily time series of settlement fails and detect level shifts in them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import measures, rules, windows
from failwatch.functions.calendar import TradingCalendar
from failwatch.functions.reshape import stack
from failwatch.sources import scratch

SERIES_KEY = ("level", "series_key")

# Series key column for each aggregation level. The portfolio level has a single series, so it needs none.
LEVELS = {
    "portfolio": None,
    "ticker": "ticker",
    "sector": "sector",
    "counterparty": "counterparty_id",
}
PORTFOLIO_KEY = "ALL"

_TIE_TOLERANCE = 1e-12


def build_rate_series(
    clean_df: DataFrame, levels: Sequence[str] = tuple(LEVELS)
) -> DataFrame:
    """Compute the daily mean fail rate as ``value`` for each series in ``levels``, omitting dates without rates."""
    keys_by_level = {
        level: {
            "series_key": (
                F.col(LEVELS[level]) if LEVELS[level] else F.lit(PORTFOLIO_KEY)
            )
        }
        for level in levels
    }
    return (
        clean_df.filter(
            F.col("settlement_date").isNotNull() & F.col("fail_rate_pct").isNotNull()
        )
        .select(stack("level", keys_by_level), "settlement_date", "fail_rate_pct")
        .filter(F.col("series_key").isNotNull())
        .groupBy(*SERIES_KEY, "settlement_date")
        .agg(measures.records().alias("records"), measures.mean_rate().alias("value"))
    )


def build_volume_series(
    clean_df: DataFrame, calendar: TradingCalendar, key: str = "counterparty_type"
) -> DataFrame:
    """Count fails as ``value`` per key and trading day over the dataset's date range, filling gaps with zero."""
    day = F.col("settlement_date")
    counts_df = scratch.materialize(
        clean_df.filter(F.col(key).isNotNull() & calendar.is_open(day))
        .groupBy(key, day)
        .count()
    )
    date_range = counts_df.select(F.sequence(F.min(day), F.max(day))).scalar()
    date_spine_df = counts_df.select(key).distinct().withColumn("days", date_range)
    return (
        date_spine_df.select(key, F.explode("days").alias("settlement_date"))
        .filter(calendar.is_open(day))
        .join(counts_df, [key, "settlement_date"], "left")
        .select(key, day, F.zeroifnull("count").cast("double").alias("value"))
    )


def compute_period_end_effects(
    series_df: DataFrame,
    keys: Sequence[str],
    calendar: TradingCalendar,
    num_days: int = 3,
) -> DataFrame:
    """Compare each series' mean over the last ``num_days`` trading days of quarters and other months to ordinary days.

    A weekly seasonal model cannot capture these peaks, so the uplift should be applied to its forecast on those days.
    """
    day = F.col("settlement_date")
    lookahead_date = calendar.days_after(day, F.lit(num_days))
    day_kind = (
        F.when(F.trunc(lookahead_date, "quarter") > day, "quarter end")
        .when(F.trunc(lookahead_date, "month") > day, "month end")
        .otherwise("ordinary")
    )
    stats_df = series_df.groupBy(*keys, day_kind.alias("day_kind")).agg(
        measures.records().alias("days"),
        F.avg("value").alias("daily_mean"),
        F.max("value").alias("daily_peak"),
    )
    daily_mean = F.col("daily_mean")
    baseline_mean = F.max(F.when(F.col("day_kind") == "ordinary", daily_mean)).over(
        Window.partitionBy(*keys)
    )
    return stats_df.withColumn(
        "uplift_pct", measures.percent(daily_mean - baseline_mean, baseline_mean)
    )


def detect_level_shifts(
    series_df: DataFrame, keys: Sequence[str] = SERIES_KEY, min_segment_size: int = 20
) -> DataFrame:
    """Find each series' strongest level shift and compute Welch's t-statistic for the transition to T+1 settlement.

    The best split minimizes the within-segment sum of squares, which is equivalent to maximizing the between-segment
    sum of squares. Cumulative sums give this for all candidate splits in one pass. Ties resolve to the earliest date.
    """
    series_window = Window.partitionBy(*keys).orderBy("settlement_date")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = windows.unbounded_frame(series_window)
    value = F.col("value")
    first_value = F.col("origin")
    n_before = F.col("points_before")
    n_after = F.col("points") - F.col("points_before")

    # Subtract the first value before summing, so that all splits of a constant series tie exactly.
    sums_df = series_df.withColumn(
        "origin", F.first(value).over(full_window)
    ).withColumns(
        {
            "points": F.count(value).over(full_window),
            "points_before": F.count(value).over(preceding_window),
            "sum": F.sum(value - first_value).over(full_window),
            "sum_before": F.sum(value - first_value).over(preceding_window),
        }
    )
    mean_before = F.col("sum_before") / n_before
    mean_after = (F.col("sum") - F.col("sum_before")) / n_after
    split_score = F.when(
        (n_before >= min_segment_size) & (n_after >= min_segment_size),
        (mean_after - mean_before) ** 2 * n_before * n_after,
    )
    splits_df = sums_df.filter(F.col("points") >= 2 * min_segment_size).withColumn(
        "explained", split_score
    )

    is_best = F.col("explained") >= F.max("explained").over(full_window) * (
        1 - _TIE_TOLERANCE
    )
    day = F.col("settlement_date")
    with_break_df = splits_df.withColumn(
        "break_date", F.min(F.when(is_best, day)).over(full_window)
    )

    pre_t1, post_t1 = (F.when(rules.is_post_t1(day) == flag, value) for flag in (0, 1))
    standard_error = F.sqrt(
        F.try_divide(F.var_samp(pre_t1), F.count(pre_t1))
        + F.try_divide(F.var_samp(post_t1), F.count(post_t1))
    )
    return with_break_df.groupBy(*keys, "break_date").agg(
        F.avg(F.when(day < F.col("break_date"), value)).alias("mean_before"),
        F.avg(F.when(day >= F.col("break_date"), value)).alias("mean_after"),
        F.avg(pre_t1).alias("pre_t1_mean"),
        F.avg(post_t1).alias("post_t1_mean"),
        F.try_divide(F.avg(post_t1) - F.avg(pre_t1), standard_error).alias(
            "t1_welch_t"
        ),
    )

"""Daily portfolio health metrics, and the trend and anomaly views derived from them.

Every window here runs over daily aggregates, so its size depends on the number of days, not on the size of the book.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, rules, windows
from failwatch.functions.reshape import stack
from failwatch.operators.keyed import null_safe_join
from failwatch.operators.ordered import exact_median

# A date loaded with conflicting flags or multipliers produces multiple daily rows.
DAY_KEY = ("settlement_date", "is_post_t1", "regime_base_mult")
DAILY_METRIC_COLUMNS = (
    "total_fail_records",
    "tickers_with_fails",
    "counterparties_with_fails",
    "total_shares_failed",
    "total_fail_value",
    "avg_fail_rate_pct",
    "median_fail_rate_pct",
    "slo_breaches",
    "threshold_securities",
    "slo_compliance_pct",
    "critical_fails",
    "high_fails",
)
ROLLING_DAYS = 7

# (target, alert) limits: a daily value above the first is off target, and above the second raises an alert.
FAIL_RATE_LIMITS = (rules.BENCHMARK_PCT, 5)
CRITICAL_FAIL_LIMITS = (2, 5)
THRESHOLD_EVENT_LIMITS = (0, 0)


def oldest_first() -> list[Column]:
    """Return the sort order for daily rows: ascending by ``DAY_KEY``, nulls last."""
    return windows.asc_nulls_last(*DAY_KEY)


def aggregate_daily_metrics(clean: DataFrame) -> DataFrame:
    """Aggregate the daily metrics that depend only on that day's rows."""
    return clean.groupBy(*DAY_KEY).agg(
        measures.records().alias("total_fail_records"),
        F.count_distinct("ticker").alias("tickers_with_fails"),
        F.count_distinct("counterparty_id").alias("counterparties_with_fails"),
        F.sum("quantity_failed").alias("total_shares_failed"),
        measures.value_total().cast("double").alias("total_fail_value"),
        measures.mean_rate().alias("avg_fail_rate_pct"),
        F.sum("slo_breach").alias("slo_breaches"),
        F.sum("threshold_flag").alias("threshold_securities"),
        measures.rounded_percent(measures.compliant_count(), measures.records()).alias(
            "slo_compliance_pct"
        ),
        measures.severity_count("Critical").alias("critical_fails"),
        measures.severity_count("High").alias("high_fails"),
    )


def with_median_rate(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Add each day's exact median fail rate, which requires a separate pass over the fails."""
    medians = exact_median(clean, DAY_KEY, "fail_rate_pct", exact.RATE_PLACES)
    joined = null_safe_join(daily, medians, DAY_KEY).withColumn(
        "median_fail_rate_pct", F.col("median").cast("double")
    )
    return joined.select(*DAY_KEY, *DAILY_METRIC_COLUMNS)


def with_trends(daily: DataFrame, rolling_days: int = ROLLING_DAYS) -> DataFrame:
    """Add window metrics: rolling averages, day-over-day change, cumulative fail value and z-score.

    Missing days are not filled. The cumulative value never resets; use ``year_to_date_value`` for a yearly reset.
    """
    date_window = Window.orderBy(*oldest_first())
    rolling_window = windows.trailing_frame(date_window, rolling_days)
    rate = exact.to_decimal(F.col("avg_fail_rate_pct"))
    compliance = exact.to_decimal(F.col("slo_compliance_pct"))
    value = F.col("total_fail_value").cast(f"decimal(26,{exact.MONEY_PLACES})")
    return daily.withColumns(
        {
            "rolling_7d_avg_fail_rate": exact.round_decimal(
                F.avg(rate).over(rolling_window), 4
            ),
            "rolling_7d_slo_pct": exact.round_decimal(
                F.avg(compliance).over(rolling_window), 2
            ),
            "fail_rate_dod_change": exact.round_decimal(
                rate - F.lag(rate).over(date_window), 4
            ),
            "ytd_fail_value": F.sum(value)
            .over(windows.cumulative_frame(date_window))
            .cast("double"),
            "fail_rate_zscore": F.round(
                windows.zscore(F.col("avg_fail_rate_pct"), date_window), 3
            ),
        }
    )


def daily_portfolio_health(
    clean: DataFrame, rolling_days: int = ROLLING_DAYS
) -> DataFrame:
    """Build the full daily portfolio health report, sorted by date."""
    daily = with_median_rate(aggregate_daily_metrics(clean), clean)
    return with_trends(daily, rolling_days).orderBy(*oldest_first())


def fail_rate_anomalies(
    daily: DataFrame, zscore_threshold: float = windows.ANOMALY_ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the days whose mean fail rate is unusually high or low relative to the full history."""
    zscore = F.col("fail_rate_zscore")
    direction = F.when(zscore > 0, "high").otherwise("low")
    return daily.filter(windows.is_anomaly(F.abs(zscore), zscore_threshold)).select(
        *DAY_KEY,
        "total_fail_records",
        "avg_fail_rate_pct",
        zscore,
        direction.alias("direction"),
    )


def slo_compliance_trend(
    daily: DataFrame,
    target_pct: float = rules.COMPLIANCE_TARGET_PCT,
    alert_pct: float = rules.COMPLIANCE_ALERT_PCT,
) -> DataFrame:
    """Compare rolling SLO compliance with its target and alert thresholds."""
    rolling_pct = F.col("rolling_7d_slo_pct")
    flags = (
        (rolling_pct < target_pct).alias("below_target"),
        (rolling_pct < alert_pct).alias("below_alert"),
    )
    return daily.select(*DAY_KEY, "slo_compliance_pct", rolling_pct, *flags)


def severity_trend(daily: DataFrame) -> DataFrame:
    """Return the daily counts of Critical and High fails, and their sum."""
    severe_fails = F.col("critical_fails") + F.col("high_fails")
    return daily.select(
        *DAY_KEY, "critical_fails", "high_fails", severe_fails.alias("severe_fails")
    )


def recent_fail_trend(
    daily: DataFrame, days: int = 60, benchmark: float = rules.BENCHMARK_PCT
) -> DataFrame:
    """Return the latest non-null dates, numbered oldest first, with anomaly flags and the industry benchmark."""
    latest = (
        daily.dropna(subset="settlement_date")
        .orderBy(*map(F.desc_nulls_first, DAY_KEY))
        .limit(days)
    )
    return latest.select(
        windows.position(*oldest_first()).alias("position"),
        *DAY_KEY,
        "avg_fail_rate_pct",
        "rolling_7d_avg_fail_rate",
        "fail_rate_zscore",
        windows.is_anomaly(F.abs("fail_rate_zscore")).alias("is_anomaly"),
        F.lit(float(benchmark)).alias("benchmark_pct"),
    )


def rolling_rate_anomalies(
    clean: DataFrame,
    rolling_days: int = ROLLING_DAYS,
    zscore_threshold: float = windows.ANOMALY_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Flag anomalies in the rolling mean fail rate, which is more sensitive to sustained rises than one-day spikes."""
    date_window = Window.orderBy("settlement_date")
    rolling_avg = F.avg(exact.to_decimal(F.col("avg_fail_rate_pct"))).over(
        windows.trailing_frame(date_window, rolling_days)
    )
    return (
        _filter_with_fail_rate(clean)
        .groupBy("settlement_date")
        .agg(measures.mean_rate().alias("avg_fail_rate_pct"))
        .withColumn("rolling_7d_avg_fail_rate", rolling_avg.cast("double"))
        .withColumn(
            "rolling_zscore",
            windows.zscore(F.col("rolling_7d_avg_fail_rate"), date_window),
        )
        .withColumn(
            "is_anomaly", windows.is_anomaly(F.col("rolling_zscore"), zscore_threshold)
        )
    )


def ticker_daily_health(
    clean: DataFrame,
    rolling_days: int = ROLLING_DAYS,
    zscore_threshold: float = windows.ANOMALY_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Compute daily health metrics per security, flagging anomalies against that security's own history."""
    daily = (
        _filter_with_fail_rate(clean, ["ticker"])
        .groupBy("ticker", "settlement_date")
        .agg(
            measures.records().alias("records"),
            measures.mean_rate().alias("avg_fail_rate_pct"),
            F.zeroifnull(measures.value_total()).alias("value"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("settlement_date")
    rate = F.col("avg_fail_rate_pct")
    trends = daily.withColumns(
        {
            "previous_avg_fail_rate": F.lag(rate).over(ticker_window),
            "rolling_7d_avg_fail_rate": F.avg(rate).over(
                windows.trailing_frame(ticker_window, rolling_days)
            ),
            "running_fail_value": F.sum("value")
            .over(windows.cumulative_frame(ticker_window))
            .cast("double"),
            "fail_rate_zscore": windows.zscore(rate, ticker_window),
        }
    )
    return trends.drop("value").withColumn(
        "is_anomaly", windows.is_anomaly(F.abs("fail_rate_zscore"), zscore_threshold)
    )


def year_to_date_value(clean: DataFrame) -> DataFrame:
    """Compute cumulative fail value within each calendar year, for the portfolio and for each counterparty."""
    levels = {
        "portfolio": {"series_key": F.lit("ALL")},
        "counterparty": {"series_key": F.col("counterparty_id")},
    }
    daily = (
        clean.filter(F.col("settlement_date").isNotNull())
        .groupBy("counterparty_id", "settlement_date")
        .agg(F.zeroifnull(measures.value_total()).alias("value"))
        .select(stack("level", levels), "settlement_date", "value")
        .filter(F.col("series_key").isNotNull())
        .groupBy(
            "level",
            "series_key",
            "settlement_date",
            F.year("settlement_date").cast("long").alias("year"),
        )
        .agg(F.sum("value").alias("value"))
    )
    ytd_window = windows.cumulative_frame(
        Window.partitionBy("level", "series_key", "year").orderBy("settlement_date")
    )
    values = {
        "fail_value": F.col("value"),
        "ytd_fail_value": F.sum("value").over(ytd_window),
    }
    return daily.withColumns(
        {name: value.cast("double") for name, value in values.items()}
    ).drop("value")


def volume_weighted_rate(clean: DataFrame) -> DataFrame:
    """Compute daily failed shares as a percentage of the failing securities' volume, for funds and for equities.

    An unweighted mean of row-level rates gives a thinly traded security the same weight as a liquid one, and drops
    when one fail is split across counterparties. Here each security's volume is counted once per day, using the
    maximum reported value.
    """
    day = F.col("settlement_date")
    ticker_days = (
        clean.dropna(subset=["settlement_date", "ticker"])
        .groupBy(day, "ticker")
        .agg(
            F.bool_or(F.col("sector").isin(*rules.FUND_SECTORS)).alias("is_fund"),
            F.sum("quantity_failed").alias("failed"),
            F.max("daily_volume_shares").alias("traded"),
        )
        .filter(F.col("traded") > 0)
        .withColumn("segment", F.when(F.col("is_fund"), "fund").otherwise("equity"))
    )
    rate = measures.percent(F.sum("failed"), F.sum("traded"))
    baseline_rate = F.when(
        F.col("segment") == "fund", rules.USUAL_FUND_RATE_PCT
    ).otherwise(rules.USUAL_EQUITY_RATE_PCT)
    return ticker_days.groupBy(day, "segment").agg(
        measures.records().alias("tickers"),
        F.sum("failed").alias("shares_failed"),
        F.sum("traded").alias("shares_traded"),
        rate.alias("fail_rate_pct"),
        (rate > baseline_rate).alias("above_usual"),
    )


def kpi_alerts(clean: DataFrame) -> DataFrame:
    """Evaluate four daily KPIs against their target and alert thresholds."""
    critical = measures.severity_count("Critical")
    flagged = F.count_if(F.col("threshold_flag") == 1)
    compliant = measures.compliant_count()
    records = measures.records()
    kpis = {
        "fail_rate_pct": (
            measures.mean_rate(),
            _kpi_status(measures.rate_total(), FAIL_RATE_LIMITS, measures.rate_count()),
        ),
        "slo_compliance_pct": (
            measures.percent(compliant, records),
            rules.compliance_status(compliant, records),
        ),
        "critical_fails": (critical, _kpi_status(critical, CRITICAL_FAIL_LIMITS)),
        "threshold_securities": (flagged, _kpi_status(flagged, THRESHOLD_EVENT_LIMITS)),
    }
    kpi_columns = {
        name: {"value": value.cast("double"), "status": status}
        for name, (value, status) in kpis.items()
    }
    return (
        clean.filter(F.col("settlement_date").isNotNull())
        .groupBy("settlement_date")
        .agg(stack("kpi", kpi_columns))
    )


def _kpi_status(
    total: Column, limits: tuple[float, float], count: Column | int = 1
) -> Column:
    """Classify ``total / count`` against its limits, multiplying the limits by ``count`` to avoid division."""
    target, alert = (exact.decimal_literal(limit) * count for limit in limits)
    status = (
        F.when(total > alert, "alert")
        .when(total > target, "off_target")
        .when(total <= target, "ok")
    )
    return status.otherwise("no_data")


def _filter_with_fail_rate(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return clean.dropna(subset=[*keys, "settlement_date", "fail_rate_pct"])

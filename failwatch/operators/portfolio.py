"""Portfolio-level analyses: headline KPIs, sectors, settlement cycles and persistent fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, rules, windows
from failwatch.functions.reshape import stack
from failwatch.operators.keyed import null_safe_join
from failwatch.operators.ordered import exact_median

# Report labels for the settlement cycles and for the actions required on persistent fails.
T1_LABEL = "T+1 Regime (post May 28 2024)"
T2_LABEL = "T+2 Regime (pre May 28 2024)"
ESCALATE_LABEL = "Watch -- Escalate"
MONITOR_LABEL = "Monitor -- Reg SHO"

SECTOR_KEY = ("sector", "asset_class", "is_post_t1")


def portfolio_kpis(clean: DataFrame) -> DataFrame:
    """Compute the headline KPIs as a single row, with three of them also formatted for display."""
    pre_t1 = _rate_sum_and_count(0)
    post_t1 = _rate_sum_and_count(1)
    breach_sum_and_count = (F.sum("slo_breach"), F.count("slo_breach"))
    return clean.agg(
        measures.records().alias("records"),
        F.min("settlement_date").alias("earliest_date"),
        F.max("settlement_date").alias("latest_date"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("counterparty_id").alias("counterparties"),
        exact.mean(
            measures.value_total(), F.lit(measures.BILLION), exact.MONEY_PLACES
        ).alias("total_fail_value_b"),
        F.sum("threshold_flag").alias("threshold_flags"),
        F.sum("slo_breach").alias("slo_breaches"),
        measures.percent(*breach_sum_and_count).alias("slo_breach_pct"),
        measures.percent(F.sum("is_post_t1"), F.count("is_post_t1")).alias(
            "post_t1_records_pct"
        ),
        measures.mean_rate().alias("avg_fail_rate"),
        exact.mean(*pre_t1, exact.RATE_PLACES).alias("pre_t1_avg_fail_rate"),
        exact.mean(*post_t1, exact.RATE_PLACES).alias("post_t1_avg_fail_rate"),
        _format_kpi(
            exact.round_ratio(measures.value_total(), measures.BILLION, 1),
            1,
            "B",
            prefix="$",
        ).alias("value_tile"),
        _format_kpi(measures.rounded_percent(*breach_sum_and_count, 1), 1, "%").alias(
            "breach_tile"
        ),
        _format_kpi(exact.round_ratio(*post_t1, 2), 2, "%").alias("rate_tile"),
    )


def _rate_sum_and_count(is_post_t1: int) -> tuple[Column, Column]:
    rate = F.when(F.col("is_post_t1") == is_post_t1, F.col("fail_rate_pct"))
    return exact.total(rate, exact.RATE_PLACES), F.count(rate)


def _format_kpi(
    rounded_value: Column, places: int, suffix: str, prefix: str = ""
) -> Column:
    return F.concat(
        F.lit(prefix),
        rounded_value.cast(f"decimal(26,{places})").cast("string"),
        F.lit(suffix),
    )


def security_subtotals(clean: DataFrame) -> DataFrame:
    """Pre-aggregate the ``subtotals`` input of ``sector_analysis``, with one row per sector key and ticker."""
    return measures.compute_subtotals(
        clean,
        [*SECTOR_KEY, "ticker"],
        ["records", "value", "rates", "rated", "breaches"],
    )


def sector_analysis(clean: DataFrame, subtotals: DataFrame | None = None) -> DataFrame:
    """Compute fail concentration by sector and asset class, before and after the move to T+1 settlement."""
    source, get_measure = measures.source(clean, subtotals)
    ticker_count = (
        F.count_distinct("ticker") if subtotals is None else F.count("ticker")
    )
    sectors = source.groupBy(*SECTOR_KEY).agg(
        ticker_count.alias("tickers"),
        get_measure("records").alias("fail_records"),
        measures.scaled_value(measures.MILLION, get_measure).alias("fail_value_m"),
        measures.rounded_mean_rate(get_measure).alias("avg_fail_rate"),
        measures.breach_pct_of_all(get_measure).alias("slo_breach_pct"),
        get_measure("value").alias("value"),
    )
    cycle_key = ["is_post_t1"]
    ranked = sectors.withColumns(
        {
            "pct_of_total_fails": windows.percent_of_total("value", cycle_key),
            "sector_rank": windows.rank_descending("value", cycle_key),
        }
    )
    return ranked.drop("value").orderBy(*largest_sectors_first())


def largest_sectors_first() -> list[Column]:
    """Return the sort order for ``sector_analysis``: by settlement cycle, then by descending fail value."""
    return [
        *windows.asc_nulls_last("is_post_t1"),
        F.desc("fail_value_m"),
        *windows.asc_nulls_last("sector", "asset_class"),
    ]


def sector_period_trends(clean: DataFrame) -> DataFrame:
    """Aggregate daily and weekly metrics by sector and asset class, with the previous period's fail rate."""
    periods = {
        "day": {"period_start": F.col("settlement_date")},
        "week": {"period_start": F.col("week_start")},
    }
    metrics = (
        clean.filter(F.col("settlement_date").isNotNull())
        .select("*", stack("period", periods))
        .groupBy("period", "period_start", "sector", "asset_class")
        .agg(
            measures.records().alias("records"),
            F.count_distinct("ticker").alias("tickers"),
            measures.value_total().cast("double").alias("fail_value"),
            measures.mean_rate().alias("avg_fail_rate"),
        )
    )
    period_window = Window.partitionBy("period", "sector", "asset_class").orderBy(
        "period_start"
    )
    return metrics.withColumn(
        "previous_avg_fail_rate", F.lag("avg_fail_rate").over(period_window)
    )


def threshold_watch_list(
    clean: DataFrame,
    days: int = rules.THRESHOLD_DAYS,
    shares: int = rules.THRESHOLD_SHARES,
    escalation_days: int = rules.ESCALATION_DAYS,
) -> DataFrame:
    """List securities whose reported streak reached ``days``, longest first. The metrics cover all of their fails."""
    streak = F.col("days_failed_consecutive")
    securities = clean.groupBy("ticker", "sector").agg(
        F.count_distinct("counterparty_id").alias("counterparties_failing"),
        F.max(streak).alias("max_consecutive_days"),
        F.sum(
            rules.threshold_flag(streak, F.col("quantity_failed"), days, shares)
        ).alias("threshold_events"),
        measures.rounded_mean_rate().alias("avg_fail_rate"),
        measures.scaled_value(measures.MILLION).alias("total_fail_value_m"),
        F.min("settlement_date").alias("first_fail_date"),
        F.max("settlement_date").alias("last_fail_date"),
    )
    max_streak = F.col("max_consecutive_days")
    return (
        securities.filter(max_streak >= days)
        .withColumn(
            "action_required",
            F.when(max_streak >= escalation_days, ESCALATE_LABEL).otherwise(
                MONITOR_LABEL
            ),
        )
        .orderBy(
            max_streak.desc(),
            F.desc("total_fail_value_m"),
            *windows.asc_nulls_last("ticker", "sector"),
        )
    )


def regime_comparison(clean: DataFrame) -> DataFrame:
    """Compare fails before and after the move to T+1 settlement, using the ``is_post_t1`` flag as loaded."""
    cycle_metrics = clean.groupBy("is_post_t1").agg(
        F.count_distinct("settlement_date").alias("trading_days"),
        measures.records().alias("total_fail_records"),
        measures.rounded_mean_rate().alias("avg_fail_rate_pct"),
        measures.mean_lag(3).alias("avg_settlement_lag"),
        measures.breach_pct_of_all().alias("slo_breach_rate_pct"),
        measures.scaled_value(measures.BILLION).alias("total_fail_value_b"),
    )
    medians = exact_median(clean, ["is_post_t1"], "fail_rate_pct", exact.RATE_PLACES)
    comparison = null_safe_join(cycle_metrics, medians, ["is_post_t1"]).select(
        "is_post_t1",
        F.when(F.col("is_post_t1") == 1, T1_LABEL).otherwise(T2_LABEL).alias("regime"),
        "trading_days",
        "total_fail_records",
        "avg_fail_rate_pct",
        F.round("median", exact.RATE_PLACES)
        .cast("double")
        .alias("median_fail_rate_pct"),
        "avg_settlement_lag",
        "slo_breach_rate_pct",
        "total_fail_value_b",
    )
    return comparison.orderBy(*windows.asc_nulls_last("is_post_t1"))


def benchmark_gap(
    clean: DataFrame, benchmarks: Mapping[str, float] = rules.BENCHMARKS
) -> DataFrame:
    """Compare each settlement cycle's fail rate with the industry benchmarks, and count the days above each one."""
    daily = (
        clean.filter(
            F.col("is_post_t1").isin(0, 1) & F.col("fail_rate_pct").isNotNull()
        )
        .groupBy("is_post_t1", "settlement_date")
        .agg(measures.rate_total().alias("total"), measures.rate_count().alias("rates"))
    )
    benchmark_levels = stack(
        "benchmark",
        {
            name: {"level": exact.decimal_literal(pct)}
            for name, pct in benchmarks.items()
        },
    )
    level = F.col("level")
    mean_rate = exact.round_ratio(F.sum("total"), F.sum("rates"), exact.RATE_PLACES)
    date_if_above = F.when(
        F.col("total") > level * F.col("rates"), F.col("settlement_date")
    )
    return (
        daily.select("*", benchmark_levels)
        .groupBy("is_post_t1", "benchmark", level)
        .agg(
            level.cast("double").alias("benchmark_pct"),
            mean_rate.alias("avg_fail_rate_pct"),
            (exact.to_decimal(mean_rate) - level).cast("double").alias("gap_pct"),
            F.count("settlement_date").alias("days"),
            F.count(date_if_above).alias("days_above"),
        )
        .drop("level")
    )

"""Root cause analysis of fails by operational reason. Reasons are free text, so their cardinality is unbounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, windows
from failwatch.operators import bitmaps, ranking
from failwatch.operators.ordered import with_running_totals
from failwatch.sources import scratch

# Rollup dimensions, outermost first, mapped to the label used on their subtotal rows.
SUBTOTAL_LABELS = {
    "fail_reason": "ALL REASONS",
    "sector": "ALL SECTORS",
    "counterparty_type": "ALL COUNTERPARTIES",
}


def segment_subtotals(clean: DataFrame) -> DataFrame:
    """Pre-aggregate the subtotals shared by ``reason_analysis``, ``reason_rollup`` and ``breach_attribution``."""
    measure_names = (
        "records",
        "value",
        "breached_value",
        "rates",
        "rated",
        "lag_days",
        "breaches",
        "labelled",
    )
    return measures.compute_subtotals(clean, list(SUBTOTAL_LABELS), measure_names)


def reason_analysis(
    clean: DataFrame, subtotals: DataFrame | None = None, codes: DataFrame | None = None
) -> DataFrame:
    """Aggregate fails by reason and counterparty type, with each reason's rank and share of value within the type.

    Precomputed ``subtotals`` and dictionary ``codes`` for tickers and counterparties each save a scan of the fails.
    """
    group_keys = ("fail_reason", "counterparty_type")
    source_df, aggregate = measures.source(clean, subtotals)
    reasons_df = source_df.groupBy(*group_keys).agg(
        aggregate("records").alias("occurrences"),
        measures.scaled_value(measures.MILLION, aggregate).alias("fail_value_m"),
        measures.rounded_mean_rate(aggregate).alias("avg_fail_rate"),
        measures.mean_lag(2, aggregate).alias("avg_lag_days"),
        measures.breach_pct_of_all(aggregate).alias("slo_breach_pct"),
        aggregate("value").alias("value"),
    )
    distinct_count_columns = {
        "tickers_affected": "ticker",
        "counterparties_involved": "counterparty_id",
    }
    reasons_df = bitmaps.with_distinct_counts(
        reasons_df,
        clean,
        group_keys,
        distinct_count_columns,
        after="slo_breach_pct",
        codes=codes,
    )
    rank_columns = {
        "rank_within_cp_type": ranking.rank("value"),
        "pct_of_cp_type_fails": measures.rounded_percent(
            F.col("value"), ranking.total("value")
        ),
    }
    ranked_df = ranking.with_ranks(
        reasons_df,
        rank_columns,
        ["value"],
        ["fail_reason"],
        within=["counterparty_type"],
    )
    return ranked_df.drop("value").orderBy(*largest_reasons_first())


def largest_reasons_first() -> list[Column]:
    """Return the sort order for ``reason_analysis``."""
    return [
        *windows.asc_nulls_last("counterparty_type"),
        F.desc("fail_value_m"),
        *windows.asc_nulls_last("fail_reason"),
    ]


def reason_rollup(clean: DataFrame, subtotals: DataFrame | None = None) -> DataFrame:
    """Roll up fails by reason, sector and counterparty type.

    Only ``grouping_level`` distinguishes a null key from a subtotal row. The fails are aggregated once at the finest
    grain, and the rollup runs on that much smaller result.
    """
    segments_df = segment_subtotals(clean) if subtotals is None else subtotals
    rollup_df = segments_df.rollup(*SUBTOTAL_LABELS).agg(
        F.sum("records").alias("records"),
        exact.round_ratio(F.sum("value"), measures.MILLION, 2).alias("fail_value_m"),
        measures.rounded_percent(F.sum("breaches"), F.sum("labelled")).alias(
            "slo_breach_pct"
        ),
        F.grouping_id().alias("grouping_level"),
    )
    labelled_df = rollup_df.withColumns(
        {key: F.coalesce(key, F.lit(label)) for key, label in SUBTOTAL_LABELS.items()}
    )
    return labelled_df.orderBy(
        "grouping_level", F.desc("fail_value_m"), *SUBTOTAL_LABELS
    )


def reason_monthly_trend(clean: DataFrame) -> DataFrame:
    """Compute each reason's monthly fail value with its month-over-month change, running total and rank.

    All three are derived from the rounded value in millions.
    """
    monthly_df = clean.groupBy("month_start", "fail_reason").agg(
        measures.records().alias("occurrences"),
        measures.scaled_value(measures.MILLION).alias("fail_value_m"),
        measures.mean_lag(2).alias("avg_lag"),
    )
    reason_window = Window.partitionBy("fail_reason").orderBy(
        *windows.asc_nulls_last("month_start")
    )
    value_millions = F.col("fail_value_m").cast("decimal(26,2)")
    trend_df = monthly_df.withColumns(
        {
            "mom_change_m": (
                value_millions - F.lag(value_millions).over(reason_window)
            ).cast("double"),
            "cumulative_fail_value_m": F.sum(value_millions)
            .over(windows.cumulative_frame(reason_window))
            .cast("double"),
        }
    )
    rank_columns = {"monthly_rank": ranking.rank("fail_value_m")}
    ranked_df = ranking.with_ranks(
        trend_df,
        rank_columns,
        ["fail_value_m"],
        ["fail_reason"],
        within=["month_start"],
    )
    return ranked_df.orderBy(
        *windows.asc_nulls_last("month_start", "monthly_rank", "fail_reason")
    )


def breach_attribution(
    clean: DataFrame,
    top: int = 25,
    min_records: int = 10,
    high_risk_pct: float = 20,
    medium_risk_pct: float = 10,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top`` (counterparty type, reason, sector) segments by breach rate, highest first."""
    group_keys = ("counterparty_type", "fail_reason", "sector")
    source_df, aggregate = measures.source(clean, subtotals)
    segments_df = source_df.groupBy(*group_keys).agg(
        aggregate("records").alias("total_records"),
        aggregate("breaches").alias("slo_breaches"),
        measures.breach_pct_of_all(aggregate).alias("breach_rate_pct"),
        exact.round_ratio(aggregate("breached_value"), measures.MILLION, 2).alias(
            "breach_value_m"
        ),
    )
    # Filtering on rank lets each task emit only its top-N candidates, so the final ranking stays small.
    candidates_df = (
        segments_df.filter(F.col("total_records") >= min_records)
        .withColumn(
            "standing", F.rank().over(Window.orderBy(F.desc("breach_rate_pct")))
        )
        .filter(F.col("standing") <= top)
        .withColumn(
            "rate", measures.percent(F.col("slo_breaches"), F.col("total_records"))
        )
    )
    rate = F.col("rate")
    risk_tier = (
        F.when(rate >= high_risk_pct, "High Risk")
        .when(rate >= medium_risk_pct, "Medium Risk")
        .otherwise("Low Risk")
    )
    ranked_df = candidates_df.withColumns(
        {"risk_tier": risk_tier, "breach_rate_rank": windows.rank_descending("rate")}
    )
    return (
        ranked_df.orderBy(*windows.asc_nulls_last("standing", *group_keys))
        .limit(top)
        .drop("standing", "rate")
    )


def breach_rate_by_reason(
    clean: DataFrame, high_pct: float = 8, elevated_pct: float = 5
) -> DataFrame:
    """Compute each reason's breach rate and band alongside the overall rate, numbering rows by ascending rate."""
    reasons_df = clean.groupBy("fail_reason").agg(
        F.count("slo_breach").alias("labelled_records"),
        F.zeroifnull(F.sum("slo_breach")).alias("breaches"),
    )
    rates_df = reasons_df.withColumn(
        "breach_pct", measures.percent(F.col("breaches"), F.col("labelled_records"))
    )
    # Fails with a null reason count toward the overall rate, so sort them last and drop them only after numbering.
    sort_order = [
        F.isnull("fail_reason"),
        *windows.asc_nulls_last("breach_pct", "fail_reason"),
    ]
    numbered_df = with_running_totals(
        rates_df, [], sort_order, ["breaches", "labelled_records"]
    ).dropna(subset="fail_reason")
    rate = F.col("breach_pct")
    return numbered_df.select(
        *rates_df.columns,
        F.when(rate > high_pct, "high")
        .when(rate > elevated_pct, "elevated")
        .otherwise("low")
        .alias("band"),
        measures.percent(
            F.col("total_breaches"), F.col("total_labelled_records")
        ).alias("overall_breach_pct"),
        "position",
    )


def top_fail_reasons(clean: DataFrame, top: int = 3) -> DataFrame:
    """Return each counterparty's most frequent reasons by dense rank, so ties may yield more than ``top`` rows.

    The window ranks distinct occurrence counts rather than reasons. For n fails there are fewer than sqrt(2n) distinct
    counts, regardless of the number of reasons.
    """
    group_keys = ("counterparty_id", "fail_reason")
    frequency_keys = ["counterparty_id", "occurrences"]
    counts_df = scratch.materialize(
        clean.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(measures.records().alias("occurrences"))
    )
    frequencies_df = counts_df.groupBy(*frequency_keys).agg(
        F.sum("occurrences").alias("records"), F.min("fail_reason").alias("first")
    )
    counterparty_window = Window.partitionBy("counterparty_id").orderBy(
        F.desc("occurrences")
    )
    rank_columns = {
        "reason_rank": F.dense_rank().over(counterparty_window).cast("long"),
        "share_pct": measures.percent(
            F.col("occurrences"),
            F.sum("records").over(windows.unbounded_frame(counterparty_window)),
        ),
        "leading_reason": F.first_value("first").over(counterparty_window),
    }
    top_frequencies_df = scratch.materialize(
        frequencies_df.withColumns(rank_columns).filter(F.col("reason_rank") <= top)
    )
    return counts_df.join(top_frequencies_df, frequency_keys).select(
        *counts_df.columns, *rank_columns
    )

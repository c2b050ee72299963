"""Approximate metrics for datasets too large for exact distinct counts. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.functions import measures
from failwatch.functions.reshape import stack

PERIODS = ("week", "month", "quarter", "year")

# 2**14 HyperLogLog registers give a standard error of 0.8%. Percentiles have a rank error of at most 0.2%.
_REGISTER_BITS = 14
_PERCENTILE_ACCURACY = 500

_DISTINCT_COUNT_COLUMNS = {
    "tickers": ("ticker",),
    "counterparties": ("counterparty_id",),
    "pairs": ("ticker", "counterparty_id"),
}


def approx_daily_health(clean_df: DataFrame) -> DataFrame:
    """Compute each date's exact record count and mean fail rate, with approximate distinct counts and rate percentiles."""
    percentiles = F.percentile_approx(
        "fail_rate_pct", [0.5, 0.95], _PERCENTILE_ACCURACY
    )
    dated_df = clean_df.filter(F.col("settlement_date").isNotNull())
    return dated_df.groupBy("settlement_date").agg(
        measures.records().alias("total_fail_records"),
        measures.mean_rate().alias("avg_fail_rate_pct"),
        F.hll_sketch_estimate(_distinct_count_sketch("ticker")).alias(
            "tickers_with_fails"
        ),
        F.hll_sketch_estimate(_distinct_count_sketch("counterparty_id")).alias(
            "counterparties_with_fails"
        ),
        percentiles[0].alias("median_fail_rate_pct"),
        percentiles[1].alias("p95_fail_rate_pct"),
    )


def daily_sketches(clean_df: DataFrame) -> DataFrame:
    """Build one row of mergeable, bounded-size HyperLogLog sketches per settlement date."""
    sketches = (
        _distinct_count_sketch(*columns).alias(name)
        for name, columns in _DISTINCT_COUNT_COLUMNS.items()
    )
    dated_df = clean_df.filter(F.col("settlement_date").isNotNull())
    return dated_df.groupBy("settlement_date").agg(
        measures.records().alias("records"), *sketches
    )


def period_rollup(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct securities, counterparties and pairs per week, month, quarter and year."""
    periods = stack(
        "period",
        {
            period: {"period_start": F.trunc("settlement_date", period)}
            for period in PERIODS
        },
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        sketches_df.select("*", periods)
        .groupBy("period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            measures.records().alias("days"),
            *estimates
        )
    )


def _distinct_count_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the string columns' distinct combinations, skipping rows where any is null."""
    return F.hll_sketch_agg(
        F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns)), _REGISTER_BITS
    )

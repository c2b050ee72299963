"""Tests comparing approximate monitoring metrics with exact results."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from failwatch.operators import sketches
from failwatch.queries import health
from failwatch.queries.inputs import read_clean
from tests.builders import MONDAY, make_clean_fails, make_fail, values


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_daily_estimates_are_within_error_bounds(spark, medium_dir):
    estimates = {
        row.settlement_date: row
        for row in health.approx_daily_health(spark, medium_dir).collect()
    }
    daily_groups = (
        read_clean(spark, medium_dir).toArrow().to_pandas().groupby("settlement_date")
    )
    assert set(estimates) == set(daily_groups.groups)
    for day, group in daily_groups:
        actual = estimates[day]
        rates = group.fail_rate_pct.dropna()
        assert actual.total_fail_records == len(group) and np.isclose(
            actual.avg_fail_rate_pct, rates.mean()
        )
        assert is_within_tolerance(actual.tickers_with_fails, group.ticker.nunique())
        assert is_within_tolerance(
            actual.counterparties_with_fails, group.counterparty_id.nunique()
        )
        for percentile, estimate in (
            (50, actual.median_fail_rate_pct),
            (95, actual.p95_fail_rate_pct),
        ):
            assert (rates < estimate).sum() <= (percentile + 1) / 100 * len(rates) + 1
            assert (rates > estimate).sum() <= (101 - percentile) / 100 * len(rates) + 1


def test_period_rollup_counts_distinct_ids(spark, medium_dir):
    rollup_df = health.approx_period_rollup(spark, medium_dir)
    estimates = {(row.period, row.period_start): row for row in rollup_df.collect()}
    fails_pdf = (
        read_clean(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="settlement_date")
    )
    for period, freq in zip(sketches.PERIODS, "WMQY"):
        for period_key, group in fails_pdf.groupby(
            pd.to_datetime(fails_pdf.settlement_date).dt.to_period(freq)
        ):
            actual = estimates.pop((period, period_key.start_time.date()))
            assert (actual.records, actual.days) == (
                len(group),
                group.settlement_date.nunique(),
            )
            assert is_within_tolerance(actual.tickers, group.ticker.nunique())
            assert is_within_tolerance(
                actual.counterparties, group.counterparty_id.nunique()
            )
            assert is_within_tolerance(
                actual.pairs,
                len(group[["ticker", "counterparty_id"]].dropna().drop_duplicates()),
            )
    assert not estimates


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    fails_df = spark.range(300_000).select(
        F.lit(MONDAY).alias("settlement_date"),
        F.col("id").cast("string").alias("ticker"),
        F.lit("P1").alias("counterparty_id"),
    )
    sketches_df = sketches.daily_sketches(fails_df)
    assert len(sketches_df.first().tickers) < 20_000
    assert all(
        is_within_tolerance(estimate, 300_000)
        for estimate in values(sketches.period_rollup(sketches_df), "tickers")
    )


def test_null_ids_and_rates_are_ignored(spark):
    fails_df = make_clean_fails(
        spark, [make_fail(ticker=None, counterparty_id="", fail_rate_pct=None)]
    )
    assert tuple(sketches.approx_daily_health(fails_df).first()) == (
        MONDAY,
        1,
        None,
        0,
        1,
        None,
        None,
    )
    assert set(
        values(sketches.period_rollup(sketches.daily_sketches(fails_df)), "pairs")
    ) == {0}

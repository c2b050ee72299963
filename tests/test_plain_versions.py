"""Tests comparing drift, exposure and control totals with pure-Python reference implementations."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pyarrow as pa

from failwatch.prediction.features import FEATURES
from failwatch.queries.catalog import QUERIES
from tests.comparing import assert_same_rows

DECILE_FEATURES = (
    "fail_rate_pct",
    "log_fail_value",
    "log_quantity",
    "days_failed_consecutive",
    "price_usd",
)


def collect_query_rows(name, spark, data_dir):
    return QUERIES[name](spark, data_dir).toArrow().to_pylist()


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def reference_drift(rows, feature):
    sorted_values = sorted(non_null_values(rows, feature))
    counts_by_quarter = defaultdict(Counter)
    bin_edges = [
        sorted_values[math.ceil(decile * len(sorted_values) / 10) - 1]
        for decile in range(1, 10)
    ]
    for row in rows:
        day, value = row["settlement_date"], row[feature]
        if feature in DECILE_FEATURES and value is not None:
            value = bisect_left(bin_edges, value)
        counts_by_quarter[date(day.year, (day.month - 1) // 3 * 3 + 1, 1)][value] += 1
    bins, baseline = set().union(*counts_by_quarter.values()), Counter()

    def smoothed_proportions(counts):
        return [
            (counts[bin_id] + 0.5) / (counts.total() + len(bins) / 2) for bin_id in bins
        ]

    for quarter_start, current in sorted(counts_by_quarter.items()):
        if baseline:
            yield {
                "feature": feature,
                "quarter_start": quarter_start,
                "bins": len(bins),
                "current_rows": current.total(),
                "baseline_rows": baseline.total(),
                "psi": sum(
                    (p - q) * math.log(p / q)
                    for p, q in zip(
                        smoothed_proportions(current), smoothed_proportions(baseline)
                    )
                ),
            }
        baseline += current


def reference_exposure(listed_days, fails):
    dates = {day["settlement_date"] for day in listed_days}
    fails_by_counterparty = defaultdict(list)
    for row in fails:
        if row["settlement_date"] in dates:
            fails_by_counterparty[row["counterparty_id"]].append(row)
    shares = {
        counterparty: sum(non_null_values(rows, "quantity_failed"))
        for counterparty, rows in fails_by_counterparty.items()
    }
    for counterparty, rows in fails_by_counterparty.items():
        yield {
            "counterparty_id": counterparty,
            "listed_until": max(dates),
            "records": len(rows),
            "fail_days": len(set(non_null_values(rows, "settlement_date"))),
            "book_shares": shares[counterparty],
            "fail_value": (
                math.fsum(amounts)
                if (amounts := non_null_values(rows, "fail_value_usd"))
                else None
            ),
            "unflagged_records": sum(row["threshold_flag"] != 1 for row in rows),
            "market_share_pct": 100
            * shares[counterparty]
            / sum(non_null_values(listed_days, "shares_failed")),
            "contributor_rank": 1
            + sum(other > shares[counterparty] for other in shares.values()),
        }


def test_feature_drift(spark, small_dir):
    rows = [
        row
        for row in collect_query_rows("breach_features", spark, small_dir)
        if row["settlement_date"]
    ]
    expected = [
        quarter for feature in FEATURES for quarter in reference_drift(rows, feature)
    ]
    assert_same_rows(
        QUERIES["breach_feature_drift"](spark, small_dir),
        pa.Table.from_pylist(expected),
    )


def test_threshold_exposure(spark, medium_dir):
    listings = defaultdict(list)
    fails_by_ticker = defaultdict(list)
    for day in collect_query_rows("threshold_securities", spark, medium_dir):
        listings[day["ticker"], day["listed_since"]].append(day)
    for row in collect_query_rows("ftd_clean", spark, medium_dir):
        fails_by_ticker[row["ticker"]].append(row)
    expected = [
        {"ticker": ticker, "listed_since": listed_since} | exposure
        for (ticker, listed_since), days in listings.items()
        for exposure in reference_exposure(days, fails_by_ticker[ticker])
    ]
    assert_same_rows(
        QUERIES["threshold_exposure"](spark, medium_dir), pa.Table.from_pylist(expected)
    )


def test_master_summary(spark, small_dir):
    master = collect_query_rows("build_fail_master", spark, small_dir)
    expected = {
        "records": len(master),
        "earliest_date": min(non_null_values(master, "settlement_date")),
        "latest_date": max(non_null_values(master, "settlement_date")),
        "tickers": len(set(non_null_values(master, "ticker"))),
        "counterparties": len(set(non_null_values(master, "counterparty_id"))),
        "total_fail_value_b": math.fsum(non_null_values(master, "fail_value_usd"))
        / 1e9,
        "threshold_flags": non_null_values(master, "threshold_flag").count(1),
        "slo_breaches": non_null_values(master, "slo_breach").count(1),
        "slo_breach_pct": 100 * fmean(non_null_values(master, "slo_breach")),
        "avg_fail_rate": fmean(non_null_values(master, "fail_rate_pct")),
    }
    assert_same_rows(
        QUERIES["fail_master_summary"](spark, small_dir),
        pa.Table.from_pylist([expected]),
    )

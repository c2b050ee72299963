"""Tests for the health, counterparty, portfolio and root-cause reports against hand-computed results."""

from datetime import date

import pytest

from failwatch.operators import counterparties, health, portfolio, root_causes
from failwatch.queries.inputs import read_clean
from tests.builders import make_clean_fails, make_fail, values, weekday


def make_fails_with_rates(rates):
    return [
        make_fail(settlement_date=weekday(i), fail_rate_pct=rate)
        for i, rate in enumerate(rates)
    ]


def make_segment_fails(num_rows, num_breaches, **keys):
    return [
        make_fail(slo_breach=int(i < num_breaches), **keys) for i in range(num_rows)
    ]


def test_daily_trends_round_half_away_from_zero(spark):
    rows = [
        *make_fails_with_rates([1.0002, 1.0001]),
        make_fail(settlement_date=weekday(1), fail_rate_pct=1.0002),
    ]
    rows += [make_fail(settlement_date=weekday(20), fail_rate_pct=1.0001)]
    daily = health.daily_portfolio_health(make_clean_fails(spark, rows)).collect()
    assert [day.fail_rate_dod_change for day in daily] == [None, -0.0001, -0.0001]
    assert [day.rolling_7d_avg_fail_rate for day in daily] == [1.0002, 1.0002, 1.0002]
    assert [day.median_fail_rate_pct for day in daily] == [1.0002, 1.00015, 1.0001]


def test_rolling_mean_uses_seven_row_window(spark):
    daily = health.daily_portfolio_health(
        make_clean_fails(spark, make_fails_with_rates([8.0] + [1.0] * 7))
    ).collect()
    assert [day.rolling_7d_avg_fail_rate for day in daily[-2:]] == [2.0, 1.0]


def test_only_year_to_date_report_resets_in_january(spark):
    amounts = {date(2024, 12, 31): 10.0, date(2025, 1, 2): 5.0}
    fails = make_clean_fails(
        spark,
        [
            make_fail(settlement_date=day, fail_value_usd=value)
            for day, value in amounts.items()
        ],
    )
    assert values(health.daily_portfolio_health(fails), "ytd_fail_value") == [10, 15]
    by_year = health.year_to_date_value(fails).filter("level = 'portfolio'")
    assert values(by_year, "year", "ytd_fail_value") == [(2024, 10), (2025, 5)]


@pytest.mark.parametrize("rates", [[0.1], [0.1] * 9])
def test_constant_series_has_null_zscore_and_no_anomalies(spark, rates):
    fails = make_clean_fails(
        spark, make_fails_with_rates(rates) + make_fails_with_rates(rates[:1]) * 2
    )
    recent = health.recent_fail_trend(health.daily_portfolio_health(fails))
    assert set(values(recent, "fail_rate_zscore", "is_anomaly")) == {(None, False)}
    assert set(
        values(health.rolling_rate_anomalies(fails), "rolling_zscore", "is_anomaly")
    ) == {(None, False)}
    assert set(
        values(health.ticker_daily_health(fails), "fail_rate_zscore", "is_anomaly")
    ) == {(None, False)}


def test_zscore_of_exactly_two_is_not_an_anomaly(spark):
    at_threshold = make_clean_fails(
        spark, make_fails_with_rates([0.1, 0.5] + [0.3] * 7)
    )
    assert not any(values(health.ticker_daily_health(at_threshold), "is_anomaly"))
    above_threshold = health.daily_portfolio_health(
        make_clean_fails(spark, make_fails_with_rates([0.1, 0.5] + [0.3] * 8))
    )
    assert values(
        health.fail_rate_anomalies(above_threshold), "avg_fail_rate_pct", "direction"
    ) == [(0.1, "low"), (0.5, "high")]


def test_kpi_status_uses_exact_values(spark):
    rates = {0: [2.11, 2.12, 2.13], 1: [2.12, 2.1201], 2: [5.0], 3: [5.0001], 4: [None]}
    rows = [
        make_fail(settlement_date=weekday(day), fail_rate_pct=rate)
        for day in rates
        for rate in rates[day]
    ]
    alerts = health.kpi_alerts(make_clean_fails(spark, rows)).filter(
        "kpi = 'fail_rate_pct'"
    )
    statuses = [status for _, status in values(alerts, "settlement_date", "status")]
    assert statuses == ["ok", "off_target", "off_target", "alert", "no_data"]


def test_volume_is_counted_once_per_security_per_day(spark):
    rows = [
        make_fail(),
        make_fail(counterparty_id="P2"),
        make_fail(ticker="THIN", daily_volume_shares=2_000),
    ]
    rows += [
        make_fail(ticker="FUND", sector="ETF", quantity_failed=600),
        make_fail(ticker="UNKNOWN", daily_volume_shares=None),
    ]
    rates = health.volume_weighted_rate(make_clean_fails(spark, rows))
    assert values(rates, "segment", "fail_rate_pct", "above_usual") == [
        ("equity", 2.5, True),
        ("fund", 6, False),
    ]


def test_slo_compliance_uses_settlement_lag_not_breach_flag(spark):
    rows = [
        make_fail(
            settlement_date=weekday(num_late),
            settlement_lag_days=4 if i < num_late else 3,
            slo_breach=1,
        )
        for num_late in (1, 2, 3)
        for i in range(20)
    ]
    alerts = health.kpi_alerts(make_clean_fails(spark, rows)).filter(
        "kpi = 'slo_compliance_pct'"
    )
    assert values(alerts, "value", "status") == [
        (85, "alert"),
        (90, "off_target"),
        (95, "ok"),
    ]


def test_counterparties_tie_on_rounded_rates_but_segments_do_not(spark):
    rows = make_segment_fails(
        941, 58, counterparty_id="A", sector="a"
    ) + make_segment_fails(926, 57, counterparty_id="B", sector="b")
    fails = make_clean_fails(spark, rows)
    assert (
        values(
            counterparties.risk_ranking(fails),
            "slo_breach_rate_pct",
            "rank_by_slo_breach",
        )
        == [(6.16, 1)] * 2
    )
    assert values(
        root_causes.breach_attribution(fails), "sector", "breach_rate_rank"
    ) == [("a", 1), ("b", 2)]


def test_riskiest_counterparty_can_be_outside_top_quartile(spark):
    rows = [
        make_fail(
            counterparty_id=f"P{size}", fail_value_usd=size * 1e6, fail_rate_pct=1.0
        )
        for size in (1, 2, 4, 5)
    ]
    rows += [
        make_fail(
            counterparty_id="P3", fail_value_usd=3e6, fail_rate_pct=9.0, slo_breach=1
        )
    ]
    ranking = counterparties.risk_ranking(make_clean_fails(spark, rows))
    top = counterparties.risk_matrix(ranking).filter("position = 1").first()
    assert (top.counterparty_id, top.composite_risk_score, top.risk_band) == (
        "P3",
        0.8,
        "Elevated risk",
    )
    assert values(ranking, "risk_quartile") == [1, 1, 2, 3, 4]


def test_single_counterparty_has_zero_risk_and_max_efficiency(spark):
    fails = make_clean_fails(spark, [make_fail()])
    assert counterparties.risk_ranking(fails).first().composite_risk_score == 0
    assert counterparties.efficiency_scores(fails).first().efficiency_score == 1


def test_previous_rank_uses_previous_calendar_month(spark):
    rows = [make_fail(settlement_date=date(2024, month, 15)) for month in (1, 2, 4)]
    review = counterparties.monthly_review(make_clean_fails(spark, rows))
    assert [rank for _, rank in values(review, "month_start", "previous_rank")] == [
        None,
        1,
        None,
    ]


def test_watch_list_uses_longest_streak(spark):
    cases = {"A": (4, 10_000), "B": (5, 9_999), "C": (5, 10_000), "D": (10, 1)}
    rows = [
        make_fail(ticker=ticker, days_failed_consecutive=days, quantity_failed=quantity)
        for ticker, (days, quantity) in cases.items()
    ]
    watch_list = portfolio.threshold_watch_list(make_clean_fails(spark, rows))
    expected = [
        ("B", 0, portfolio.MONITOR_LABEL),
        ("C", 1, portfolio.MONITOR_LABEL),
        ("D", 0, portfolio.ESCALATE_LABEL),
    ]
    assert (
        values(watch_list, "ticker", "threshold_events", "action_required") == expected
    )


def test_kpi_tiles_round_half_up_and_propagate_nulls(spark):
    midpoint_row = make_fail(
        fail_value_usd=1234.05e9, fail_rate_pct=1.005, slo_breach=None
    )
    kpis = portfolio.portfolio_kpis(make_clean_fails(spark, [midpoint_row]))
    assert values(kpis, "value_tile", "breach_tile", "rate_tile") == [
        ("$1234.1B", None, "1.01%")
    ]


def test_percent_of_total_is_null_when_total_is_zero(spark):
    fails = make_clean_fails(
        spark,
        [
            make_fail(sector="a", fail_value_usd=0.3),
            make_fail(sector="b", fail_value_usd=-0.3),
        ],
    )
    assert values(
        portfolio.sector_analysis(fails), "sector_rank", "pct_of_total_fails"
    ) == [(1, None), (2, None)]


def test_attribution_drops_small_segments_and_assigns_risk_tiers(spark):
    segment_counts = {"a": (9, 9), "b": (10, 2), "c": (10, 1), "d": (11, 1)}
    fails = make_clean_fails(
        spark,
        [
            row
            for sector, counts in segment_counts.items()
            for row in make_segment_fails(*counts, sector=sector)
        ],
    )
    tiers = values(root_causes.breach_attribution(fails), "sector", "risk_tier")
    assert tiers == [("b", "High Risk"), ("c", "Medium Risk"), ("d", "Low Risk")]


def test_segment_dropped_by_top_n_tiebreak_still_affects_ranks(spark):
    fails = make_clean_fails(
        spark,
        make_segment_fails(926, 57, sector="a")
        + make_segment_fails(941, 58, sector="b"),
    )
    assert values(
        root_causes.breach_attribution(fails, top=1), "sector", "breach_rate_rank"
    ) == [("a", 2)]


def test_rollup_distinguishes_null_key_from_subtotal_only_by_grouping_level(spark):
    rollup = root_causes.reason_rollup(
        make_clean_fails(spark, [make_fail(), make_fail(sector=None)])
    ).filter("sector = 'ALL SECTORS'")
    assert values(rollup, "grouping_level", "records") == [
        (0, 1),
        (1, 1),
        (3, 2),
        (7, 2),
    ]


def test_top_fail_reasons_use_dense_rank(spark):
    counts = {"b": 4, "a": 4, "c": 3, "d": 2, "e": 1}
    top_reasons = root_causes.top_fail_reasons(
        make_clean_fails(
            spark, [make_fail(fail_reason=r) for r in counts for _ in range(counts[r])]
        )
    )
    expected = [("a", 1, "a"), ("b", 1, "a"), ("c", 2, "a"), ("d", 3, "a")]
    assert (
        values(top_reasons, "fail_reason", "reason_rank", "leading_reason") == expected
    )


@pytest.mark.parametrize(
    "build", [health.daily_portfolio_health, counterparties.risk_ranking]
)
def test_reports_are_identical_after_repartitioning(
    spark, small_dir, many_tasks, build
):
    fails = read_clean(spark, small_dir)
    assert build(fails).collect() == build(fails.repartition(7)).collect()

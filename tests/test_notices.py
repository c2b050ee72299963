"""Tests for streaks, enrichment, deadlines and backlog of trade-level notices."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.operators import notices
from failwatch.operators.streaks import fail_streaks, reported_streak_audit
from failwatch.plans import loading
from failwatch.queries.inputs import read_enriched_notices
from failwatch.sources.master_files import read_master
from tests.builders import MONDAY, make_fail, notice, table, values, weekday
from tests.comparing import assert_same_rows

DAYS = [MONDAY + timedelta(offset) for offset in range(24)]
FAILS = st.tuples(
    st.sampled_from(["X", "x", None]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from([*DAYS, None]),
)


def make_notices_df(spark, fails):
    rows = [
        notice(
            notice_id, ticker=ticker, counterparty_id=counterparty, settlement_date=day
        )
        for notice_id, (ticker, counterparty, day) in enumerate(fails)
    ]
    return table(spark, "fail_notices", rows)


def reference_streaks(fails, holidays):
    trading_days = [day for day in DAYS if day.weekday() < 5 and day not in holidays]
    counts = Counter(key for key in fails if None not in key and key[2] in trading_days)
    ticker_days = {(ticker, day) for ticker, _, day in counts}
    for (ticker, counterparty, day), count in counts.items():
        streak_days = []
        for prior_day in reversed(trading_days[: trading_days.index(day) + 1]):
            if (ticker, prior_day) not in ticker_days:
                break
            streak_days.append(prior_day)
        failed = [
            (ticker, counterparty, prior_day) in counts for prior_day in streak_days
        ]
        yield ticker, counterparty, day, count, streak_days[-1], sum(failed), [
            *failed,
            False,
        ].index(False)


@given(st.lists(FAILS, min_size=100), st.sets(st.sampled_from(DAYS), max_size=4))
def test_streaks_match_reference_implementation(spark, fails, holidays):
    streaks = fail_streaks(make_notices_df(spark, fails), TradingCalendar(holidays))
    assert values(streaks, *streaks.columns) == sorted(
        reference_streaks(fails, holidays)
    )


def test_ticker_streak_continues_when_another_counterparty_fails(spark):
    fails = [
        ("X", "A", weekday(0)),
        ("X", "B", weekday(1)),
        ("X", "A", weekday(2)),
        ("X", "A", weekday(4)),
    ]
    streaks = fail_streaks(make_notices_df(spark, fails), WEEKDAYS).filter(
        "counterparty_id = 'A'"
    )
    actual = values(streaks, "settlement_date", "ticker_reset_streak", "pair_streak")
    assert [row[1:] for row in actual] == [(1, 1), (2, 1), (1, 1)]


def test_audit_detects_threshold_event_missed_by_understated_streak(spark):
    rows = [
        make_fail(
            settlement_date=weekday(day),
            days_failed_consecutive=reported,
            quantity_failed=10_000,
        )
        for day, reported in enumerate([1, 9, None, 1, 2, 6])
    ]
    assert tuple(
        reported_streak_audit(table(spark, "fail_events", rows), WEEKDAYS).first()
    ) == ("P1", 5, 1, 2, 1)


def test_deduplicates_notices_to_latest_revision(spark):
    rows = [notice(1), *[notice(1, revision=2, quantity_failed=None)] * 2, notice(2)]
    latest = notices.get_latest_revisions(table(spark, "fail_notices", rows))
    assert values(latest, "notice_id", "quantity_failed") == [(1, None), (2, 100)]


def test_enrichment_handles_holiday_and_settlement_cycle_change(spark):
    friday = date(2024, 5, 24)
    tuesday = date(2024, 5, 28)
    rows = [
        notice(
            1, settlement_date=friday, quantity_failed=1, daily_volume_shares=2_000_000
        ),
        notice(
            2,
            settlement_date=tuesday,
            quantity_failed=-3,
            price_usd=0.1,
            daily_volume_shares=0,
        ),
        notice(
            3,
            settlement_date=None,
            ticker="aaa",
            daily_volume_shares=None,
            settlement_lag_days=None,
        ),
    ]
    regimes = [
        {"valid_from": date(1, 1, 1), "valid_to": tuesday, "base_mult": 1.0},
        {"valid_from": tuesday, "valid_to": date(9999, 12, 31), "base_mult": 0.95},
    ]
    enriched = notices.enrich_notices(
        table(spark, "fail_notices", rows),
        table(spark, "securities", [{"ticker": "AAA", "sector": "Bond ETF"}]),
        table(spark, "counterparties", []),
        table(spark, "market_regimes", regimes),
        TradingCalendar([date(2024, 5, 27)]),
    )
    derived_columns = (
        "asset_class",
        "fail_value_usd",
        "fail_rate_pct",
        "days_failed_consecutive",
        "slo_breach",
    )
    assert values(
        enriched,
        "notice_id",
        *derived_columns,
        "threshold_flag",
        "regime_base_mult",
        "is_post_t1",
    ) == [
        (1, "Bond ETF", 10.0, 0.0001, 1, 0, 0, 1.0, 0),
        (2, "Bond ETF", -0.3, -300.0, 2, 0, 0, 0.95, 1),
        (3, None, 1000.0, None, None, None, 0, None, None),
    ]


def test_published_master_round_trips(spark, small_dir, warehouse):
    stored = loading.publish_master(warehouse, read_enriched_notices(spark, small_dir))
    assert_same_rows(
        read_master(spark, warehouse.export_path("notice_master")),
        stored.drop("notice_id"),
    )
    assert warehouse.read("notice_master_summary").first().records == stored.count()


def test_delivery_on_deadline_counts_as_missed(spark):
    rows = [
        notice(1, side=" SHORT ", settlement_lag_days=4),
        notice(2, side="long", settlement_lag_days=5, trade_date=date(2024, 6, 2)),
        notice(3, side="exempt"),
        notice(4, settlement_lag_days=11),
        notice(5, trade_date=None),
    ]
    deadlines = notices.closeout_deadlines(
        table(spark, "fail_notices", rows), TradingCalendar([weekday(1)])
    )
    assert values(
        deadlines, "notice_id", "deadline_date", "delivery_date", "status"
    ) == [
        (1, weekday(5), weekday(5), "missed"),
        (2, weekday(6), weekday(5), "met"),
        (3, None, weekday(3), "unknown"),
        (4, weekday(7), None, "unknown"),
        (5, None, None, "unknown"),
    ]


def test_notice_is_open_from_settlement_until_day_before_delivery(spark):
    rows = [
        notice(1, settlement_date=weekday(2), settlement_lag_days=5),
        notice(2, settlement_lag_days=1),
    ]
    backlog = notices.open_backlog(
        table(spark, "fail_notices", rows), TradingCalendar([weekday(3)])
    )
    expected = [(weekday(2), 1, 0, 2), (weekday(4), 1, 0, 3), (weekday(5), 1, 1, 4)]
    assert (
        values(backlog, "open_date", "open_fails", "aged_fails", "max_age") == expected
    )


def test_open_notice_action_depends_on_age_and_side(spark):
    cases = [
        (1, "short"),
        (2, "short"),
        (3, "short"),
        (4, "short"),
        (5, "long"),
        (6, "long"),
        (1, "exempt"),
    ]
    rows = [
        notice(
            notice_id, trade_date=weekday(10 - age), side=side, settlement_lag_days=None
        )
        for notice_id, (age, side) in enumerate(cases)
    ]
    actions = notices.open_notice_actions(
        table(spark, "fail_notices", [*rows, notice(99)]), WEEKDAYS, weekday(10)
    )
    expected = [
        "wait",
        "monitor",
        "escalate",
        "close out",
        "escalate",
        "close out",
        "complete the notice",
    ]
    assert values(actions, "notice_id", "action") == list(enumerate(expected))


def test_misdated_notice_does_not_affect_other_actions(spark):
    def collect_actions(*extra_rows):
        rows = [notice(1, settlement_lag_days=None), *extra_rows]
        return notices.open_notice_actions(
            table(spark, "fail_notices", rows), WEEKDAYS
        ).collect()

    future_date = date(2052, 1, 2)
    invalid = notice(
        3,
        settlement_date=future_date,
        reported_at=datetime(2052, 1, 3, tzinfo=UTC),
        quantity_failed=-1,
    )
    assert (
        collect_actions()
        == collect_actions(notice(2, settlement_date=future_date), invalid)
        and collect_actions()[0].action == "wait"
    )

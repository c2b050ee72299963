"""Boundary tests for cleaning and data quality checks."""

from datetime import date

from failwatch.functions.calendar import TradingCalendar
from failwatch.operators import quality
from failwatch.operators.cleaning import (
    REJECTION_REASON_COLUMNS,
    clean_fails,
    rejected_fails,
)
from failwatch.schemas import MASTER
from failwatch.sources.tables import read_table
from tests.builders import make_clean_fails, make_fail, table, values, weekday
from tests.comparing import assert_same_rows


def test_settlement_lag_determines_validity_and_slo_status(spark):
    fails = make_clean_fails(
        spark,
        [make_fail(settlement_lag_days=lag) for lag in (None, 0, 1, 2, 3, 4, 10, 11)],
    )
    expected = [(1, "Green"), (2, "Yellow"), (3, "Yellow"), (4, "Red"), (10, "Red")]
    assert values(fails, "settlement_lag_days", "slo_status") == expected


def test_severity_bands_include_their_lower_bound(spark):
    expected = {
        None: "Low",
        -5.0: "Low",
        99_999.99: "Low",
        1e5: "Medium",
        1e6: "High",
        1e7: "Critical",
    }
    fails = make_clean_fails(
        spark, [make_fail(fail_value_usd=value) for value in expected]
    )
    assert dict(values(fails, "fail_value_usd", "fail_severity")) == expected


def test_week_start_can_fall_in_previous_year(spark):
    fails = make_clean_fails(
        spark,
        [make_fail(settlement_date=date(2025, 1, 5)), make_fail(settlement_date=None)],
    )
    expected = [(date(2024, 12, 30), date(2025, 1, 1), 2025, 1), (None,) * 4]
    assert values(fails, "week_start", "month_start", "year", "quarter") == expected


def test_rejected_row_lists_all_rejection_reasons(spark):
    rows = [
        make_fail(ticker=None),
        make_fail(quantity_failed=0, price_usd=None),
        make_fail(price_usd=-1.0, settlement_lag_days=11),
    ]
    reasons = values(
        rejected_fails(table(spark, "fail_events", rows)), *REJECTION_REASON_COLUMNS
    )
    assert reasons == [
        ("not_positive", "missing", None),
        (None, "not_positive", "out_of_range"),
    ]


def test_union_of_clean_and_rejected_rows_equals_input(spark, small_dir):
    events = read_table(spark, small_dir, "fail_events")
    union_df = clean_fails(events).unionByName(
        rejected_fails(events), allowMissingColumns=True
    )
    assert_same_rows(union_df.select(*MASTER.names), events)


def test_audit_does_not_flag_every_row_dropped_by_cleaning(spark):
    rows = [
        make_fail(price_usd=None),
        make_fail(settlement_lag_days=None),
        make_fail(quantity_failed=0),
    ]
    audit = quality.data_quality_audit(table(spark, "fail_events", rows)).first()
    assert (
        audit.total_records,
        audit.null_quantity,
        audit.zero_or_neg_price,
        audit.invalid_lag,
    ) == (3, 0, 0, 0)
    assert make_clean_fails(spark, rows).isEmpty()


def test_blank_strings_and_null_fail_value_pass_integrity_checks(spark):
    blank_row = make_fail(ticker=" ", counterparty_id="", fail_value_usd=None)
    fails = make_clean_fails(
        spark, [blank_row, make_fail(ticker=None, fail_value_usd=0)]
    )
    assert [
        failures
        for _, failures in values(
            quality.integrity_checks(fails), "check_name", "failures"
        )
    ] == [0, 1, 1]


def test_distinguishes_exact_duplicates_from_restatements(spark):
    exact_duplicates = [make_fail(ticker="COPY", sector=None)] * 3
    restated = [
        make_fail(ticker="NEW", quantity_failed=quantity)
        for quantity in (5, 5, None, 9)
    ]
    duplicate_keys = quality.find_duplicate_keys(
        table(
            spark,
            "fail_events",
            [*exact_duplicates, *restated, make_fail(), *[make_fail(ticker=None)] * 2],
        )
    )
    expected = [("COPY", 3, 1, 100, 100), ("NEW", 4, 3, 5, 9)]
    assert (
        values(
            duplicate_keys,
            "ticker",
            "records",
            "versions",
            "min_quantity",
            "max_quantity",
        )
        == expected
    )


def test_derived_value_and_rate_tolerances_are_inclusive(spark):
    large_quantities = {"quantity_failed": 10**17, "daily_volume_shares": 10**18}
    rows = [
        make_fail(fail_value_usd=1001.00, fail_rate_pct=1.0001),
        make_fail(fail_value_usd=999.00, fail_rate_pct=0.9999),
        make_fail(fail_value_usd=1001.01, fail_rate_pct=1.0002),
        make_fail(fail_value_usd=None, daily_volume_shares=None),
        make_fail(daily_volume_shares=0, fail_rate_pct=10_000.0),
        make_fail(**large_quantities, fail_rate_pct=10.0001),
    ]
    audit = {
        row[0]: tuple(row[1:])
        for row in quality.derived_field_audit(make_clean_fails(spark, rows)).collect()
    }
    assert audit["fail_value_usd"] == (5, 2, 1)
    assert audit["fail_rate_pct"] == (5, 1, 1)


def test_reference_attribute_comparison_is_null_safe(spark):
    securities = [{"ticker": "AAA", "market_cap_tier": "large"}, {"ticker": "BBB"}]
    counterparties = [
        {
            "counterparty_id": "P1",
            "counterparty_type": "Broker",
            "counterparty_size": "mid",
        }
    ]
    rows = [
        make_fail(sector=None),
        make_fail(),
        make_fail(ticker="aaa"),
        make_fail(ticker="BBB", sector=None, market_cap_tier=None),
    ]
    reference_data = table(spark, "securities", securities), table(
        spark, "counterparties", counterparties
    )
    mismatches = quality.find_reference_mismatches(
        make_clean_fails(spark, [*rows, make_fail(ticker=None)]), *reference_data
    )
    assert values(mismatches, "reference_id", "problem", "records") == [
        ("AAA", "differs", 1),
        ("aaa", "unknown", 1),
    ]


def test_date_gaps_report_missing_and_non_trading_days(spark):
    saturday = date(2024, 6, 8)
    days = (weekday(0), weekday(1), saturday, saturday, weekday(5), None)
    events = table(
        spark, "fail_events", [make_fail(settlement_date=day) for day in days]
    )
    gaps = quality.settlement_date_gaps(
        {"book": events}, TradingCalendar([weekday(1), weekday(3), saturday])
    )
    assert values(gaps, "settlement_date", "problem", "records") == [
        (weekday(1), "holiday", 1),
        (weekday(2), "missing", 0),
        (weekday(4), "missing", 0),
        (saturday, "weekend", 2),
    ]

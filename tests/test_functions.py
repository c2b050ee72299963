"""Test exact arithmetic, text parsing and trading-day arithmetic against Python reference results."""

import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from failwatch.functions import exact, text
from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.schemas import DATE, DOUBLE, INT, LONG
from tests.builders import make_df, values

RATIOS = st.tuples(
    st.integers(-(10**11), 10**11), st.integers(-(10**6), 10**6).filter(bool)
)


def round_half_away_from_zero(ratio: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(ratio) * 10**places + Fraction(1, 2)), ratio)
        / 10**places
    )


@given(st.lists(RATIOS, min_size=50), st.integers(1, 4))
@example(
    [
        (1005, 1000),
        (-1005, 1000),
        (1005, -1000),
        (-1005, -1000),
        (1, 200),
        (1, 201),
        (0, 7),
    ],
    2,
)
def test_ratios_round_half_away_from_zero(spark, ratios, places):
    numerators, denominators = zip(*ratios)
    rounded_df = make_df(spark, top=numerators, bottom=denominators).select(
        exact.round_ratio(F.col("top"), F.col("bottom"), places)
    )
    assert [row[0] for row in rounded_df.collect()] == [
        round_half_away_from_zero(Fraction(*ratio), places) for ratio in ratios
    ]


def test_zero_denominator_or_null_operand_returns_null(spark):
    ratios_df = make_df(spark, top=[1, 1, None], bottom=[0, None, 1])
    assert (
        values(
            ratios_df.select(
                exact.round_ratio(F.col("top"), F.col("bottom"), 2).alias("r")
            ),
            "r",
        )
        == [None] * 3
    )


@given(st.lists(st.integers(-(10**14), 10**14), min_size=100), st.integers(1, 7))
def test_totals_are_exact_under_any_partitioning(spark, cents, num_partitions):
    amounts_df = make_df(spark, amount=[amount / 100 for amount in cents]).repartition(
        num_partitions
    )
    assert (
        amounts_df.agg(exact.total(F.col("amount"), 2)).first()[0]
        == Decimal(sum(cents)) / 100
    )


def test_total_can_exceed_long_range(spark):
    total = (
        spark.range(1_000_000)
        .agg(exact.total(F.lit(9_999_999_999_999.99), 2))
        .first()[0]
    )
    assert total == Decimal("9999999999999990000.00")


def test_equal_means_produce_identical_doubles(spark):
    rates_df = make_df(spark, group=[1, 3, 3, 3], rate=[0.1] * 4)
    means_df = rates_df.groupBy("group").agg(
        exact.mean(exact.total(F.col("rate"), 4), F.count("rate"), 4).alias("mean")
    )
    assert values(means_df, "mean") == [0.1, 0.1]


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            LONG,
            {"12": 12, "12.0": 12, "-007": -7},
            ["2.5", "12,500", " 1", "1\x85", "n/a", "1e3", "9" * 20, "١٢"],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            DOUBLE,
            {"1.50": 1.5, ".5": 0.5, "-3": -3.0, "1.2E7": 1.2e7},
            [".", "NaN", "Infinity", "1e999", "1d", "1 "],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "03/06/2024", "2024-6-3", "2024", "0000-01-01"],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, good, bad):
    parsed_df = make_df(spark, raw=[*good, *bad]).withColumn(
        "value", text.parse_field(F.col("raw"), data_type)
    )
    assert dict(parsed_df.collect()) == good | dict.fromkeys(bad)


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    expected = {
        "20240229": date(2024, 2, 29),
        "20240230": None,
        "2024063": None,
        "202406031": None,
        "": None,
    }
    parsed_df = make_df(spark, raw=list(expected)).withColumn(
        "day", text.parse_compact_date(F.col("raw"))
    )
    assert dict(parsed_df.collect()) == expected


@given(
    st.lists(
        st.floats(-1e18, 1e18).filter(lambda number: abs(number) > 1e-12), min_size=50
    )
)
@example([0.0, 0.0001, 12_000_000.5, 1e7, -1383721936.85])
def test_format_plain_number_round_trips_without_scientific_notation(spark, numbers):
    formatted = [
        row[0]
        for row in make_df(spark, x=numbers)
        .select(text.format_plain_number(F.col("x")))
        .collect()
    ]
    assert not any("E" in number for number in formatted)
    assert list(map(float, formatted)) == numbers


@given(st.lists(st.dates(date(2024, 1, 1), date(2024, 3, 1)), max_size=40))
@example([])
@example([date(2024, 1, 1) + timedelta(days) for days in range(30)])
def test_trading_days_match_numpy(spark, holidays):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(120)] + [
        date(1901, 5, 4),
        date(2999, 12, 31),
    ]
    counts = [1 + index % 11 for index in range(len(days))]
    calendar = TradingCalendar(holidays)
    day_col = F.col("day")
    result_df = make_df(spark, day=days, count=counts).select(
        calendar.is_open(day_col), calendar.days_after(day_col, F.col("count"))
    )
    expected_is_open = np.is_busday(days, holidays=holidays).tolist()
    expected_dates = np.busday_offset(
        days, counts, roll="backward", holidays=holidays
    ).tolist()
    assert [tuple(row) for row in result_df.collect()] == list(
        zip(expected_is_open, expected_dates)
    )


@pytest.mark.parametrize("calendar", [WEEKDAYS, TradingCalendar([date(2024, 6, 4)])])
def test_days_after_returns_null_for_null_date_or_count(spark, calendar):
    df = make_df(spark, day=[None, date(2024, 6, 3)], count=[1, None])
    assert (
        values(
            df.select(calendar.days_after(F.col("day"), F.col("count")).alias("later")),
            "later",
        )
        == [None] * 2
    )

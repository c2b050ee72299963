"""Test bitmap distinct counts and stored daily bitmaps against Python sets."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from failwatch.cli import main
from failwatch.operators import bitmaps, turnover
from failwatch.plans import loading, rosters, updates
from failwatch.queries.catalog import QUERIES
from failwatch.sources.master_files import HEADER
from failwatch.sources.warehouse import Warehouse
from tests.builders import (
    make_clean_fails,
    csv_line,
    make_delivery,
    make_fail,
    make_df,
    table,
    values,
    weekday,
)
from tests.comparing import plan_of

COUNT_COLUMNS = ("failing", "persisting", "entering", "cleared")


def get_weekly_ticker_counts(warehouse):
    turnover_df = turnover.period_turnover(warehouse.read(loading.DAILY_BITMAPS_TABLE))
    return values(
        turnover_df.filter("period = 'week' and subject = 'ticker'"),
        "period_start",
        *COUNT_COLUMNS,
    )


def make_ticker_fails(**days_by_ticker):
    return [
        make_fail(ticker=name, settlement_date=weekday(day))
        for name, days in days_by_ticker.items()
        for day in days
    ]


@pytest.mark.parametrize("broadcast_limit", ["32m", "-1"])
def test_distinct_counts_match_set_sizes(spark, many_tasks, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    choices = {
        "key": [None, "", "hot", "hot", "hot"],
        "text": [None, "", "a", "A", "a ", "\U0001f600", *map(str, range(700))],
        "day": [
            None,
            *(date(1970, 1, 1) + timedelta(offset) for offset in range(-70, 70)),
        ],
        "number": [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1],
    }
    rng = random.Random(1)
    sets_by_key = defaultdict(lambda: [set() for _ in choices])
    rows = [tuple(map(rng.choice, choices.values())) for _ in range(2000)] + [
        ("blank", None, None, None)
    ]
    for row in rows:
        for seen, value in zip(sets_by_key[row[0]], row):
            seen.add(value)

    input_df = make_df(spark, **dict(zip(choices, zip(*rows)))).repartition(5)
    count_columns = {f"{name}s": name for name in choices}
    result_df = bitmaps.with_distinct_counts(
        input_df.groupBy("key").count(), input_df, ["key"], count_columns, after="key"
    )
    assert result_df.columns == ["key", *count_columns, "count"]
    expected = {
        (key, *(len(seen - {None}) for seen in column_sets))
        for key, column_sets in sets_by_key.items()
    }
    assert set(values(result_df, "key", *count_columns)) == expected


def test_skewed_group_is_packed_into_bitmap_words_across_partitions(spark, many_tasks):
    df = spark.range(192_000, numPartitions=6).select(
        (F.col("id") % 64_000).cast("string").alias("ticker")
    )
    bitmap_df = bitmaps.build(df, [], ["ticker"], bitmaps.dictionary(df, ["ticker"]))
    partition_ids, bit_counts = zip(
        *bitmap_df.select(F.spark_partition_id(), F.bit_count("bits")).collect()
    )
    assert (
        sum(bit_counts) == 64_000
        and len(bit_counts) <= 1_008
        and len(set(partition_ids)) == 8
    )


def test_raises_on_missing_dictionary_value_or_unsupported_type(spark):
    df = make_df(spark, ticker=["A", "B"], price=[1.0, 2.0])
    dictionary_df = bitmaps.dictionary(df.filter("ticker = 'A'"), ["ticker"])
    with pytest.raises(Exception, match="lacks a value of ticker"):
        bitmaps.build(df, [], ["ticker"], dictionary_df).collect()
    with pytest.raises(TypeError, match="price is double"):
        bitmaps.distinct_counts(df, [], {"prices": "price"})


@pytest.mark.parametrize("name", ["counterparty_risk_ranking", "fail_reason_analysis"])
def test_report_plans_use_bitmap_aggregation_without_expand(
    spark, small_dir, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(plan_of(df)) or get_writer(df)),
    )
    plans.append(plan_of(QUERIES[name](spark, small_dir)))
    assert "partial_bit_or" in "".join(plans) and "Expand" not in "".join(plans)


def test_bitmap_update_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "book"), partition_by="day")
    rosters.build_bitmaps(
        warehouse,
        make_clean_fails(spark, make_ticker_fails(B=[0, 1, 5], C=[4], D=[15])),
    )
    late_df = make_clean_fails(
        spark,
        [
            *make_ticker_fails(A=[5], C=[6]),
            make_fail(ticker=None),
            make_fail(ticker="E", settlement_date=None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "merge", lambda *_: 1 / 0)
        rosters.update_bitmaps(warehouse, late_df)
    assert get_weekly_ticker_counts(warehouse) == [
        (weekday(0), 2, 0, 2, 0),
        (weekday(5), 1, 1, 0, 1),
        (weekday(15), 1, 0, 1, 0),
    ]

    for _ in range(2):
        rosters.update_bitmaps(warehouse, late_df)
    assert get_weekly_ticker_counts(warehouse) == [
        (weekday(0), 2, 0, 2, 0),
        (weekday(5), 3, 2, 1, 0),
        (weekday(15), 1, 0, 1, 0),
    ]
    codes = values(warehouse.read(rosters.BITMAP_CODES_TABLE), "code")
    assert len(codes) == len(set(codes)) == 6


def test_bitmaps_are_updated_on_append_and_dropped_on_master_reload(
    spark, warehouse, capsys
):
    master_df = table(spark, "fail_events", make_ticker_fails(A=[0]))
    loading.store_clean(warehouse, master_df)
    main(["turnover", "--warehouse", warehouse.root])
    assert "persisting" in capsys.readouterr().out

    lines = make_delivery(
        "late.csv", [HEADER, *map(csv_line, make_ticker_fails(B=[5]))]
    )
    updates.append_deliveries(warehouse, table(spark, "master_csv_lines", lines))
    assert get_weekly_ticker_counts(warehouse) == [
        (weekday(0), 1, 0, 1, 0),
        (weekday(5), 1, 0, 1, 1),
    ]
    loading.store_clean(warehouse, master_df)
    assert not warehouse.has(loading.DAILY_BITMAPS_TABLE)

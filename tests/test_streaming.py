"""Tests for streaming queries with restarts, batch replays and late-arriving data."""

import random
import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.operators.feed import ticker_streaks
from failwatch.sources.tables import read_table_stream
from failwatch.sources.warehouse import Warehouse
from failwatch.streaming import fails, feed, notices
from failwatch.streaming.sinks import WarehouseSinks, await_all
from tests.builders import (
    FEED_HEADER,
    make_archive,
    make_arrow_table,
    make_clean_fails,
    make_fail,
    make_feed_record,
    notice,
    table,
    values,
    weekday,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a landing file and runs a stream from its checkpoint until caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(start_queries, table_name, rows=None):
        if rows is not None:
            pq.write_table(
                make_arrow_table(table_name, rows),
                landing_dir / f"{uuid.uuid4()}.parquet",
            )
        await_all(
            start_queries(
                read_table_stream(spark, str(landing_dir), table_name),
                WarehouseSinks(warehouse),
            )
        )

    return run_stream


def delete_last_commit(warehouse):
    """Simulate a crash just before the checkpoint commit, so the last batch is replayed on restart."""
    for commits_dir in Path(warehouse.path("_checkpoints")).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_every_row_is_cleaned_or_quarantined_exactly_once(spark, warehouse, deliver):
    ingest = partial(deliver, fails.clean_arrivals, "fail_events")
    first_batch = [make_fail(), make_fail(price_usd=None)]
    second_batch = [
        make_fail(),
        make_fail(settlement_date=None),
        make_fail(quantity_failed=0),
    ]
    ingest(first_batch)
    delete_last_commit(warehouse)
    ingest(second_batch)
    assert_same_rows(
        warehouse.read(fails.CLEAN_TABLE),
        make_clean_fails(spark, first_batch + second_batch),
    )
    assert values(warehouse.read(fails.REJECTED_TABLE), "price_fault") == [
        "missing",
        None,
    ]


def test_very_late_row_updates_daily_health(warehouse, deliver):
    ingest = partial(deliver, fails.track_daily_health, "fail_events")
    ingest(
        [make_fail()] * 19
        + [
            make_fail(settlement_lag_days=4),
            make_fail(settlement_date=weekday(300), fail_value_usd=None),
        ]
    )
    assert values(warehouse.read(fails.DAILY_HEALTH_TABLE), "compliance_status") == [
        "ok",
        "ok",
    ]
    delete_last_commit(warehouse)
    ingest([make_fail(settlement_lag_days=4), make_fail(settlement_date=None)])
    daily_metrics = values(
        warehouse.read(fails.DAILY_HEALTH_TABLE),
        "total_fail_records",
        "total_fail_value",
        "compliance_status",
    )
    assert daily_metrics == [(1, None, "ok"), (21, 21_000.0, "off_target")]


def test_stream_sets_state_partitions_without_changing_session_config(
    spark, warehouse, deliver, configure
):
    configure("spark.sql.shuffle.partitions", "500")
    deliver(fails.track_daily_health, "fail_events", [make_fail()])
    state_dir = Path(
        warehouse.path("_checkpoints", fails.DAILY_HEALTH_TABLE, "state", "0")
    )
    assert (
        len(list(state_dir.glob("[0-9]*"))) == 4
        and spark.conf.get("spark.sql.shuffle.partitions") == "500"
    )


def test_unreadable_archive_is_reported_without_stopping_aggregation(
    warehouse, deliver
):
    ingest = partial(deliver, feed.total_archives, "feed_archives")
    feed_lines = [
        FEED_HEADER,
        "20240603|1|AAA|10|A|0.10",
        "20240628|1|AAA|n/a|A|1",
        "20240701|2|BBB||B|1",
        "20240701|3",
    ]
    # This archive is intentionally corrupt.
    ingest([{"archive_name": "cnsfails0.zip", "content": b"cut short"}])
    delete_last_commit(warehouse)
    ingest([make_archive("cnsfails1.zip", feed_lines)])
    ingest(
        [
            make_archive("cnsfails1_resent.zip", feed_lines),
            make_archive("cnsfails2.zip.tmp", feed_lines),
        ]
    )
    totals_df = warehouse.read(feed.MONTHLY_TOTALS_TABLE)
    assert values(totals_df, *totals_df.columns) == [
        (date(2024, 6, 1), "AAA", 4, 20, 10, 2.0, date(2024, 6, 28)),
        (date(2024, 7, 1), "BBB", 2, None, None, None, date(2024, 7, 1)),
    ]
    assert values(warehouse.read(feed.UNREADABLE_ARCHIVES_TABLE), "archive_name") == [
        "cnsfails0.zip"
    ]


def test_late_record_merges_streaks_and_retracts_later_alert(warehouse, deliver):
    ingest = partial(
        deliver, partial(feed.track_threshold_alerts, calendar=WEEKDAYS), "feed_fails"
    )
    half_threshold_row = make_feed_record(
        settlement_date=weekday(5), quantity_failed=5_000
    )
    other_ticker_rows = [
        make_feed_record(ticker="BBB", settlement_date=weekday(day)) for day in range(5)
    ]
    ingest(
        [
            *other_ticker_rows,
            half_threshold_row,
            *(
                make_feed_record(settlement_date=weekday(day))
                for day in range(11)
                if day != 5
            ),
        ]
    )
    assert values(warehouse.read(feed.THRESHOLD_ALERTS_TABLE), "ticker", "days") == [
        ("AAA", 5),
        ("AAA", 5),
        ("BBB", 5),
    ]
    ingest([half_threshold_row])
    alerts_df = warehouse.read(feed.THRESHOLD_ALERTS_TABLE)
    assert values(alerts_df, *alerts_df.columns) == [
        ("AAA", weekday(0), weekday(10), 11, weekday(4), weekday(9), 10_000),
        ("BBB", weekday(0), weekday(4), 5, weekday(4), None, 10_000),
    ]


def test_alerts_match_batch_result_when_months_arrive_out_of_order(
    spark, warehouse, deliver
):
    rng = random.Random(1)
    calendar = TradingCalendar([weekday(19), weekday(43)])
    rows = [
        make_feed_record(
            ticker=f"T{ticker}",
            settlement_date=weekday(day),
            quantity_failed=rng.randint(8_000, 20_000),
        )
        for ticker in range(30)
        for day in range(85)
    ]
    for month in (8, 6, 9, 7):
        batch = [row for row in rows if row["settlement_date"].month == month]
        deliver(
            partial(feed.track_threshold_alerts, calendar=calendar), "feed_fails", batch
        )
    streaks_df = ticker_streaks(
        table(spark, "feed_fails", rows).filter("quantity_failed >= 10000"), calendar
    )
    expected_df = streaks_df.filter("days >= 5").drop("peak_date", "is_open")
    assert_same_rows(
        warehouse.read(feed.THRESHOLD_ALERTS_TABLE).select(*expected_df.columns),
        expected_df,
    )


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "arrivals")
    table(spark, "fail_events", [make_fail()]).write.parquet(landing_dir)
    [query] = fails.track_daily_health(
        read_table_stream(spark, landing_dir, "fail_events"),
        WarehouseSinks(warehouse, "1 second"),
    )
    try:
        query.processAllAvailable()
        assert query.isActive and warehouse.read(fails.DAILY_HEALTH_TABLE).count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize("step", ["merge", "append", "replace"])
def test_revision_reassigns_exposure_after_interrupted_batch(
    spark, warehouse, deliver, monkeypatch, step
):
    monkeypatch.setattr(notices, "_BATCHES_PER_COMPACTION", 2)
    counterparties_df = table(
        spark,
        "counterparties",
        [{"counterparty_id": "P2", "counterparty_type": "Fund"}],
    )
    ingest = partial(
        deliver,
        partial(notices.track_exposure, counterparties=counterparties_df),
        "fail_notices",
    )
    ingest([notice(1), notice(1), notice(10**9, counterparty_id="P3")])
    assert values(
        warehouse.read(notices.EXPOSURE_TABLE), "counterparty_id", "notices"
    ) == [("P1", 1), ("P3", 1)]

    def raise_interrupted(*_args):
        raise InterruptedError

    reassigned_notice = notice(
        1, revision=3, counterparty_id="P2", settlement_lag_days=None
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, step, raise_interrupted)
        ingest(
            [
                reassigned_notice,
                notice(10**9, revision=2, counterparty_id="P3", quantity_failed=0),
            ]
        )
    ingest([notice(1, revision=2)])
    exposure_df = warehouse.read(notices.EXPOSURE_TABLE)
    assert values(exposure_df, *exposure_df.columns) == [
        ("P2", "Fund", 1, 1, 0, 100, 1000.0)
    ]

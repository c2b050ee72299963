"""Tests that incremental job results are independent of batching, ordering, replays and interruptions."""

from datetime import date
from pathlib import Path

import pytest

from failwatch.operators import counterparties, health
from failwatch.plans import loading, reporting, updates
from failwatch.sources.master_files import HEADER
from failwatch.sources.warehouse import DATE_LAYOUTS, Warehouse
from tests.builders import (
    make_clean_fails,
    csv_line,
    make_delivery,
    make_fail,
    notice,
    table,
    values,
    weekday,
)
from tests.comparing import assert_same_rows

JANUARY = date(2024, 1, 10)


@pytest.fixture(params=DATE_LAYOUTS)
def book(request, spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "book"), partition_by=request.param)


def make_delivery_df(spark, **files):
    lines = [
        row
        for file_name, fails in files.items()
        for row in make_delivery(file_name, [HEADER, *map(csv_line, fails)])
    ]
    return table(spark, "master_csv_lines", lines)


def test_latest_valid_delivery_replaces_all_rows_for_key(spark, book):
    existing_rows = [
        make_fail(),
        make_fail(),
        *[make_fail(ticker="KEPT")] * 2,
        make_fail(ticker=None),
    ]
    loading.store_clean(book, table(spark, "fail_events", existing_rows))
    earlier_rows = [
        make_fail(quantity_failed=1),
        make_fail(ticker="NEW", settlement_date=JANUARY),
        make_fail(ticker=None),
    ]
    later_rows = [
        make_fail(quantity_failed=2),
        make_fail(quantity_failed=3, sector=None),
        make_fail(quantity_failed=-4),
    ]
    for files in (
        {"b": later_rows},
        {"a": earlier_rows},
        {"a": earlier_rows, "b": later_rows},
    ):
        updates.merge_deliveries(book, make_delivery_df(spark, **files))
    assert values(
        book.read(loading.CLEAN_TABLE),
        "ticker",
        "quantity_failed",
        "sector",
        "file_name",
    ) == [
        ("AAA", 3, None, "b"),
        *[("KEPT", 100, "Software", None)] * 2,
        ("NEW", 100, "Software", "a"),
        (None, 100, "Software", None),
    ]
    assert values(
        book.read(loading.QUARANTINED_LINES_TABLE), *loading.LINEAGE_COLUMNS, "fault"
    ) == [("a", 4, "incomplete key")]


def test_refresh_recovers_from_interruption_and_reads_only_affected_months(
    spark, book, monkeypatch
):
    existing_rows = [
        make_fail(settlement_date=day, fail_rate_pct=rate)
        for day, rate in ((JANUARY, 4.0), (weekday(0), 1.0))
    ]
    first_batch = [make_fail(ticker="BBB", fail_rate_pct=2.0)] * 2 + [
        make_fail(settlement_date=None)
    ]
    second_batch = [make_fail(settlement_date=weekday(30), fail_rate_pct=9.0)]
    loading.store_clean(book, table(spark, "fail_events", existing_rows))
    reporting.build_tables(book, [reporting.DAILY_TABLE])
    # Corrupt the January partition so the job fails if it reads those files.
    [january_partition] = Path(book.describe(loading.CLEAN_TABLE).folder).glob(
        f"{book.date_layout[0]}=2024-01-*"
    )
    for path in january_partition.glob("*.parquet"):
        path.write_bytes(b"spoilt")

    def interrupt_daily_table_merge(self, table_name, *args):
        if table_name == reporting.DAILY_TABLE:
            raise InterruptedError
        original_merge(self, table_name, *args)

    original_merge = Warehouse.merge
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "merge", interrupt_daily_table_merge)
        updates.append_deliveries(book, make_delivery_df(spark, a=first_batch))
    updates.append_deliveries(book, make_delivery_df(spark, a=first_batch))
    updates.append_deliveries(
        book, make_delivery_df(spark, a=first_batch + second_batch, b=second_batch)
    )
    expected_df = health.daily_portfolio_health(
        make_clean_fails(spark, existing_rows + first_batch + second_batch)
    )
    assert_same_rows(book.read(reporting.DAILY_TABLE), expected_df)


def test_daily_table_reflects_restatements_and_rebuild_resets_processed_files(
    spark, book
):
    existing_rows = [make_fail(is_post_t1=None), make_fail(settlement_date=JANUARY)]
    late_rows = [make_fail(settlement_date=weekday(9))]
    for _ in range(2):
        loading.store_clean(book, table(spark, "fail_events", existing_rows))
        updates.append_deliveries(book, make_delivery_df(spark, a=late_rows))
    updates.merge_deliveries(book, make_delivery_df(spark, b=[make_fail()]))
    assert book.read(loading.CLEAN_TABLE).count() == 3
    expected_df = health.daily_portfolio_health(
        make_clean_fails(spark, [make_fail(), existing_rows[1], *late_rows])
    )
    assert_same_rows(book.read(reporting.DAILY_TABLE), expected_df)


def test_retried_restatement_compares_against_original_baseline(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    existing_rows = [
        make_fail(counterparty_id=counterparty_id, fail_value_usd=1e6)
        for counterparty_id in ("P1", "P1", "P2")
    ]
    loading.store_clean(warehouse, table(spark, "fail_events", existing_rows))
    delivery_df = make_delivery_df(
        spark,
        a=[make_fail(fail_value_usd=5.0), make_fail(ticker="NEW", fail_value_usd=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(counterparties, "restatement_impact", raise_interrupted)
        updates.restate(warehouse, delivery_df)
    impact_df = updates.restate(warehouse, delivery_df)
    assert values(impact_df, *impact_df.columns[1:]) == [
        ("P1", 1, 1, 2, 2, 0, 0, 2e6, 5.0, 1, 2),
        ("P2", 0, 0, 1, 1, 0, 0, 1e6, 1e6, 2, 1),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 2)])
def test_notice_upsert_keeps_highest_revision_regardless_of_order(
    spark, warehouse, order
):
    large_negative_id = -(2**62)
    batches = [
        [notice(1, remark="first"), notice(large_negative_id, remark="far")],
        [
            notice(1, revision=3),
            notice(1, revision=3),
            notice(2, remark=" two\nlines ✓"),
        ],
        [notice(1, revision=2, remark="late")],
    ]
    for batch_index in order:
        updates.upsert_notices(
            warehouse, table(spark, "fail_notices", batches[batch_index])
        )
    latest_notices = values(
        updates.current_notices(warehouse), "notice_id", "revision", "remark"
    )
    assert latest_notices == [
        (large_negative_id, 1, "far"),
        (1, 3, None),
        (2, 1, " two\nlines ✓"),
    ]


def test_small_notice_upsert_appends_only_new_revisions_without_rewriting_files(
    spark, warehouse
):
    def list_data_files():
        return set(
            Path(warehouse.path(updates.NOTICE_REVISIONS_TABLE)).rglob("*.parquet")
        )

    updates.upsert_notices(
        warehouse, table(spark, "fail_notices", map(notice, range(5000)))
    )
    initial_files = list_data_files()
    for batch in (
        [notice(7, revision=2), notice(8), notice(5000)],
        [notice(7, revision=2)],
        [],
    ):
        updates.upsert_notices(warehouse, table(spark, "fail_notices", batch))
    assert (
        initial_files < list_data_files()
        and warehouse.read(updates.NOTICE_REVISIONS_TABLE).count() == 5002
    )

    latest_notices = updates.current_notices(warehouse).toArrow()
    for _ in range(2):
        updates.compact_notices(warehouse)
    assert (
        warehouse.read(updates.NOTICE_REVISIONS_TABLE).count()
        == len(latest_notices)
        == 5001
    )
    assert_same_rows(updates.current_notices(warehouse), latest_notices)

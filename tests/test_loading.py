"""Test that loads are validated on write and leave existing tables unchanged on failure. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from failwatch.operators import quality
from failwatch.plans import loading
from failwatch.plans.loading import (
    CLEAN_TABLE,
    LOAD_ATTEMPTS_TABLE,
    LOAD_CHECKS_TABLE,
    RAW_TABLE,
    LoadLimits,
    reload_master,
)
from failwatch.sources.master_files import HEADER
from tests.awkward import generate_edge_case_tables
from tests.builders import csv_line, make_fail, make_df, table, values, weekday
from tests.comparing import assert_same_rows, plan_of

CHECKS = {
    "data_quality_audit": RAW_TABLE,
    "integrity_checks": CLEAN_TABLE,
    "slo_summary": CLEAN_TABLE,
}


@pytest.fixture
def master(tmp_path):
    def write_master_file(*lines):
        path = tmp_path / f"master{len(list(tmp_path.glob('*.csv')))}.csv"
        path.write_text(
            "\n".join(
                [
                    HEADER,
                    *(
                        line if isinstance(line, str) else csv_line(line)
                        for line in lines
                    ),
                ]
            )
        )
        return str(path)

    return write_master_file


@pytest.mark.parametrize(
    "rows",
    [generate_edge_case_tables(seed=2)["fail_events"], []],
    ids=["awkward", "empty"],
)
def test_observed_metrics_match_full_scan_and_read_only_two_id_columns(
    spark, warehouse, monkeypatch, rows
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(plan_of(df)) or original_write(df)),
    )
    loading.load_records(warehouse, table(spark, "fail_events", rows))
    scan_plans = [plan for plan in plans if "FileScan" in plan]
    if rows:
        assert (
            len(scan_plans) == 2
            and "ReadSchema: struct<ticker:string,counterparty_id:string>"
            in scan_plans[1]
        )
    for check_name, source_table in CHECKS.items():
        assert_same_rows(
            warehouse.read(check_name),
            getattr(quality, check_name)(warehouse.read(source_table)),
        )


def test_invalid_master_file_leaves_tables_unchanged(spark, warehouse, master):
    rows = [make_fail(), make_fail(settlement_date=weekday(6), price_usd=0.0)]
    assert reload_master(warehouse, master(*rows)).status == "loaded"
    warehouse.replace(
        loading.APPLIED_FILES_TABLE, make_df(spark, file_name=["late.csv"])
    )
    assert tuple(warehouse.read(LOAD_CHECKS_TABLE).first()) == (
        2,
        0.0,
        10.0,
        weekday(0),
        weekday(6),
        5,
        1,
    )
    metadata_before = {name: warehouse.describe(name) for name in warehouse.tables()}

    strict_limits = LoadLimits(min_records=3, max_price=5, max_skipped_weekdays=4)
    attempts_by_error = {
        "Bad value for price_usd": reload_master(
            warehouse, master(make_fail(), make_fail(price_usd="n/a"))
        ),
        "Bad record": reload_master(warehouse, master(make_fail(), "too,short")),
        "total_records is 2, max_price is 10.0, skipped_weekdays is 5": reload_master(
            warehouse, master(*rows), strict_limits
        ),
    }
    assert all(
        expected in attempt.cause for expected, attempt in attempts_by_error.items()
    )
    assert {
        name: warehouse.describe(name) for name in metadata_before
    } == metadata_before and spark.table(RAW_TABLE).count() == 2
    assert len(list(Path(warehouse.path(RAW_TABLE)).iterdir())) == 1

    reload_master(warehouse, master(*[make_fail()] * 3))
    assert spark.table(RAW_TABLE).count() == spark.table(
        CLEAN_TABLE
    ).count() == 3 and not warehouse.has(loading.APPLIED_FILES_TABLE)
    expected_attempts = [
        (1, "loaded", 1),
        (2, "failed", 1),
        (3, "failed", 1),
        (4, "failed", 1),
        (5, "loaded", 5),
    ]
    assert (
        values(warehouse.read(LOAD_ATTEMPTS_TABLE), "attempt", "status", "loaded_by")
        == expected_attempts
    )


def test_load_interrupted_during_checks_publishes_no_tables(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    monkeypatch.setattr(loading, "report", raise_interrupted)
    with pytest.raises(InterruptedError):
        loading.load_records(warehouse, table(spark, "fail_events", [make_fail()]))
    assert warehouse.tables() == [] and not list(
        Path(warehouse.root).rglob("*.parquet")
    )

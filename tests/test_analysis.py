"""Test the outputs, phases and restarts of the full analysis."""

import csv
import shutil
from pathlib import Path

import pytest
from failwatch.plans import reporting
from failwatch.sources.tables import read_table
from tests.builders import make_clean_fails, make_fail, table, values


def list_part_files(warehouse, folder):
    return set(Path(warehouse.path(folder)).rglob("part-*"))


def test_exports_preserve_special_characters(spark, warehouse):
    ids = [" padded ", "#1", 'a,"b"', "two\nlines", "Ünï\\", None]
    reporting.build_tables(
        warehouse,
        reporting.EXPORT_SORT_ORDERS,
        make_clean_fails(spark, [make_fail(counterparty_id=name) for name in ids]),
    )
    for _ in range(2):
        reporting.export_reports(warehouse)
    exported_df = reporting.list_exported_records(warehouse).filter(
        f"report = '{reporting.RANKING_TABLE}'"
    )
    assert values(exported_df, "position", "first_field") == list(enumerate(ids, 1))

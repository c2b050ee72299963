"""Test registering stored tables in a new session's catalog, and profiling their columns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from failwatch.operators.profiling import profile_tables
from failwatch.plans import loading, reporting
from failwatch.queries import jobs
from failwatch.queries.definitions import get_query_sql
from failwatch.sources.catalog import register_tables
from failwatch.sources.warehouse import Warehouse
from tests.builders import make_fail, make_df, table, values
from tests.comparing import plan_of, run_sql

ARROW_TO_SQL_TYPES = {
    "string": "string",
    "date32[day]": "date",
    "int32": "int",
    "int64": "bigint",
    "double": "double",
}


def test_registered_tables_support_partition_pruning_in_new_session(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "desk's tables"))
    days = [date(2024, 5, 31), date(2024, 6, 3), date(2024, 6, 4), None]
    loading.store_clean(
        warehouse,
        table(spark, "fail_events", [make_fail(settlement_date=day) for day in days]),
    )
    new_session = spark.newSession()
    assert not new_session.catalog.tableExists(loading.CLEAN_TABLE)
    assert register_tables(new_session, warehouse.root) == [loading.CLEAN_TABLE]
    assert values(new_session.table(loading.CLEAN_TABLE), "settlement_date") == days

    # Corrupt the May partition's files to verify that the June query never opens them.
    for file in Path(warehouse.describe(loading.CLEAN_TABLE).folder).glob(
        "month_start=2024-05-01/*.parquet"
    ):
        file.write_bytes(b"spoilt")
    assert (
        new_session.sql(
            "select count(*) from ftd_clean where month_start = '2024-06-01'"
        ).first()[0]
        == 2
    )


def test_reregistering_syncs_with_warehouse_and_preserves_unrelated_tables(
    spark, warehouse
):
    for name in ("kept", "outdated"):
        warehouse.replace(name, spark.range(1))
    new_session = spark.newSession()
    register_tables(new_session, warehouse.root, "desk")
    new_session.range(7).write.saveAsTable("notes")
    warehouse.replace("kept", spark.range(2))
    warehouse.withdraw("outdated")
    assert new_session.table("kept").count() == 1
    register_tables(new_session, warehouse.root, "desk")
    assert {
        entry.name: new_session.table(entry.name).count()
        for entry in new_session.catalog.listTables()
    } == {
        "kept": 2,
        "notes": 7,
    }

    warehouse.replace("notes", spark.range(1))
    with pytest.raises(FileExistsError):
        register_tables(new_session, warehouse.root, "desk")
    new_session.sql("drop database desk cascade")
    assert warehouse.read("kept").count() == 2
    with pytest.raises(FileNotFoundError):
        register_tables(new_session, warehouse.path("nowhere"))


def test_profile_distinguishes_similar_strings_and_includes_empty_tables(spark):
    df = make_df(
        spark,
        text=["a", "A", "a ", "é", "é", "", "a", None],
        rate=[1.5, -2.0, *[None] * 6],
    )
    profile_df = profile_tables(
        {"odd": df, "empty": df.limit(0), "doubles": df.select("rate")}
    )
    assert values(profile_df, *profile_df.columns) == [
        ("doubles", "rate", "double", 8, 6, None, -2.0, 1.5),
        ("empty", "rate", "double", 0, 0, None, None, None),
        ("empty", "text", "string", 0, 0, 0, None, None),
        ("odd", "rate", "double", 8, 6, None, -2.0, 1.5),
        ("odd", "text", "string", 8, 1, 6, None, None),
    ]


def test_profile_scans_table_once_regardless_of_column_types(spark, warehouse):
    large_id = 2**53
    duplicate_row = (large_id, date(1970, 1, 1), False, Decimal("0.00"), [], None)
    rows = [
        duplicate_row,
        duplicate_row,
        (large_id + 1, date(1969, 12, 31), True, Decimal("-1.50"), [None], None),
        (None,) * 6,
    ]
    schema = "id long, day date, flag boolean, fee decimal(5,2), tags array<int>, note string"
    profile_df = profile_tables(
        {"mixed": warehouse.replace("mixed", spark.createDataFrame(rows, schema))}
    )
    assert plan_of(profile_df).count("FileScan") == 1
    assert values(profile_df, *profile_df.columns[1:]) == [
        ("day", "date", 4, 1, 2, None, None),
        ("fee", "decimal(5,2)", 4, 1, None, -1.5, 0.0),
        ("flag", "boolean", 4, 1, 2, None, None),
        ("id", "bigint", 4, 1, 2, float(large_id), float(large_id)),
        ("note", "string", 4, 4, 0, None, None),
        ("tags", "array<int>", 4, 1, None, None, None),
    ]


def test_stored_table_catalog_matches_reference_sql(spark, small_dir):
    def profile_column(column: pa.ChunkedArray):
        sql_type = ARROW_TO_SQL_TYPES[str(column.type)]
        non_null = pd.Series(column.drop_null().to_pylist())
        min_max = (
            (None, None)
            if sql_type in ("string", "date") or non_null.empty
            else (non_null.min(), non_null.max())
        )
        return (
            sql_type,
            len(column),
            column.null_count,
            None if sql_type == "double" else non_null.nunique(),
            *min_max,
        )

    statements = {
        name: get_query_sql(name)
        for name in (loading.CLEAN_TABLE, *reporting.REPORT_TABLES)
    }
    tables = {
        name: run_sql(sql, small_dir)
        for name, sql in (statements | {loading.RAW_TABLE: "from fail_events"}).items()
    }
    expected = {
        (name, col_name): profile_column(arrow_table[col_name])
        for name, arrow_table in tables.items()
        for col_name in arrow_table.column_names
    }
    actual = {
        row[:2]: pytest.approx(row[2:])
        for row in jobs.stored_table_catalog(spark, small_dir).collect()
    }
    assert expected == actual

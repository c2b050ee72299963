"""Builders for synthetic test rows and files. Each builder returns a valid row by default."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from failwatch.operators.cleaning import clean_fails
from failwatch.schemas import INPUT_TABLES

MONDAY = date(2024, 6, 3)
FEED_HEADER = "DATE|CUSIP|SYMBOL|QUANTITY|DESCRIPTION|PRICE"


def weekday(offset: int) -> date:
    """Return the date ``offset`` weekdays after ``MONDAY``."""
    return MONDAY + timedelta(weeks=offset // 5, days=offset % 5)


def make_fail(**changes) -> dict:
    return {
        "settlement_date": MONDAY,
        "ticker": "AAA",
        "sector": "Software",
        "market_cap_tier": "large",
        "asset_class": "Software Equity",
        "counterparty_id": "P1",
        "counterparty_type": "Broker",
        "counterparty_size": "mid",
        "quantity_failed": 100,
        "price_usd": 10.0,
        "fail_value_usd": 1000.0,
        "daily_volume_shares": 10_000,
        "fail_rate_pct": 1.0,
        "days_failed_consecutive": 1,
        "settlement_lag_days": 2,
        "slo_breach": 0,
        "threshold_flag": 0,
        "fail_reason": "Booking Error",
        "regime_base_mult": 1.0,
        "is_post_t1": 1,
    } | changes


def notice(notice_id: int, **changes) -> dict:
    return {
        "notice_id": notice_id,
        "revision": 1,
        "reported_at": datetime(2024, 6, 4, 9, tzinfo=UTC),
        "trade_date": MONDAY,
        "side": "long",
        "settlement_date": weekday(1),
        "ticker": "AAA",
        "counterparty_id": "P1",
        "quantity_failed": 100,
        "price_usd": 10.0,
        "daily_volume_shares": 10_000,
        "settlement_lag_days": 2,
        "fail_reason": "Booking Error",
        "remark": None,
    } | changes


def make_feed_record(**changes) -> dict:
    return {
        "settlement_date": MONDAY,
        "cusip": "000000001",
        "ticker": "AAA",
        "quantity_failed": 10_000,
        "description": "AAA INC",
        "price_usd": 10.0,
    } | changes


def csv_line(row: Mapping) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def make_delivery(file_name: str, lines: Iterable[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_archive(name: str, *members: Sequence[str], line_end: str = "\n") -> dict:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, lines in enumerate(members):
            archive.writestr(
                f"part{index}.txt",
                "".join(line + line_end for line in lines).encode("latin-1"),
            )
    return {"archive_name": name, "content": content.getvalue()}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_clean_fails(spark: SparkSession, fails: Iterable[Mapping]) -> DataFrame:
    return clean_fails(table(spark, "fail_events", fails))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for several columns, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows

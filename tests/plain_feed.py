"""A simple, unoptimized feed archive reader, used as the reference implementation for the Spark jobs."""

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase

import pyarrow.parquet as pq


def reference_feed_records(data_dir: str) -> Iterator[dict]:
    """Yield the parsed records of every readable feed archive in the input data directory."""
    for row in pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist():
        content = io.BytesIO(row["content"])
        if not (
            fnmatchcase(row["archive_name"], "cnsfails*.zip")
            and zipfile.is_zipfile(content)
        ):
            continue
        archive = zipfile.ZipFile(content)
        for member in archive.namelist():
            lines = re.split("\r?\n", archive.read(member).decode("latin-1"))
            for line_no, line in enumerate(lines[1:], 2):
                if record := _parse_record(line):
                    yield {
                        "archive_name": row["archive_name"],
                        "member_name": member,
                        "line_no": line_no,
                        **record,
                    }


def _parse_record(line: str) -> dict | None:
    fields = [field or None for field in line.split("|")]
    raw_date, cusip, ticker, quantity, description, price = (fields + [None] * 6)[:6]
    settlement_date = _try_convert(
        lambda text: datetime.strptime(text, "%Y%m%d").date(), raw_date
    )
    if len(fields) > 6 or not settlement_date or len(raw_date) != 8:
        return None
    return {
        "settlement_date": settlement_date,
        "cusip": cusip,
        "ticker": ticker,
        "quantity_failed": _try_convert(int, quantity),
        "description": description,
        "price_usd": _try_convert(float, price),
    }


def _try_convert(convert, text):
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None

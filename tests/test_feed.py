"""Tests for public feed archives, analyses and jobs. All corrupt archives here are synthetic."""

import zipfile
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.operators import feed, quality
from failwatch.plans import feed as jobs
from failwatch.queries import feed as queries
from failwatch.schemas import FEED
from failwatch.sources import csv_files, zip_members
from failwatch.sources.feed_archives import (
    LINEAGE_COLUMNS,
    parse_archive_lines,
    read_archives,
    records,
)
from tests.builders import (
    FEED_HEADER,
    MONDAY,
    make_archive,
    make_clean_fails,
    make_fail,
    make_feed_record,
    table,
    values,
    weekday,
)
from tests.comparing import assert_same_rows
from tests.plain_feed import reference_feed_records

RECORD_LINE = "20240603|000000001|AAA|100|AAA INC|2.50"


def parse_archives(spark, *archives):
    return parse_archive_lines(table(spark, "feed_archives", archives))


def make_daily_feed_df(spark, quantities):
    rows = [
        make_feed_record(settlement_date=weekday(day), quantity_failed=quantity)
        for day, quantity in quantities
    ]
    return table(spark, "feed_fails", rows)


def test_members_are_decoded_as_latin_1_and_parsed_by_position(spark):
    first_member = [
        RECORD_LINE,
        '20240603|007|A |12.0|SOCIÉTÉ "B"\x85|.',
        "",
        "20240604|008",
        "END records 2",
    ]
    second_member = [
        FEED_HEADER,
        RECORD_LINE + "|extra",
        "20240231|1|A|1|B|1",
        "20240605|||n/a||1",
        "END records 2",
        "END",
    ]
    lines_df = parse_archives(
        spark,
        make_archive("cnsfails1.zip", first_member, second_member, [], line_end="\r\n"),
    )
    assert values(records(lines_df), "member_name", "line_no", *FEED.names) == [
        ("part0.txt", 2, date(2024, 6, 3), "007", "A ", 12, 'SOCIÉTÉ "B"\x85', None),
        ("part0.txt", 4, date(2024, 6, 4), "008", None, None, None, None),
        ("part1.txt", 4, date(2024, 6, 5), None, None, None, None, 1.0),
    ]
    audit_row = quality.archive_audit(lines_df).first()
    assert tuple(audit_row) == (
        "cnsfails1.zip",
        "ok",
        3,
        3,
        4,
        3,
        False,
        date(2024, 6, 3),
        date(2024, 6, 5),
    )


def test_corrupt_member_invalidates_only_its_own_archive(spark):
    valid_archive = make_archive(
        "cnsfails_good.zip", [FEED_HEADER, RECORD_LINE], [FEED_HEADER, RECORD_LINE]
    )
    corrupt_content = bytearray(valid_archive["content"])
    corrupt_content[corrupt_content.index(b"part0.txt") + 20] ^= 0xFF
    archives = [
        valid_archive,
        make_archive("cnsfails_hollow.zip"),
        {"archive_name": "cnsfails_flipped.zip", "content": bytes(corrupt_content)},
        {
            "archive_name": "cnsfails_twins.zip",
            "content": bytes(corrupt_content).replace(b"part0", b"part1"),
        },
        {"archive_name": "cnsfails_cut.zip", "content": valid_archive["content"][:-30]},
        {"archive_name": "cnsfails_nothing.zip", "content": b""},
        valid_archive | {"archive_name": "cnsfails.zip.tmp"},
        valid_archive | {"archive_name": "CNSFAILS.zip"},
    ]
    assert values(
        quality.archive_audit(parse_archives(spark, *archives)),
        "status",
        "members",
        "records",
    ) == [
        *[("ignored", None, None)] * 2,
        ("ok", 0, 0),
        ("ok", 2, 2),
        *[("unreadable", None, None)] * 4,
    ]


def test_large_member_preserves_line_numbers_across_partitions(spark, many_tasks):
    member = [
        FEED_HEADER,
        *(f"20240603|C|T|{line_no}|{'x' * 60}|1" for line_no in range(2, 40_000)),
    ]
    parsed_df = records(
        parse_archives(spark, make_archive("cnsfails1.zip", member, line_end="\r\n"))
    )
    assert (
        parsed_df.count()
        == parsed_df.filter("line_no = quantity_failed").count()
        == len(member) - 1
    )
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_reads_archives_from_download_directory(spark, tmp_path):
    for name in ("cnsfails202406a.zip", "cnsfails202406b.zip.tmp"):
        (tmp_path / name).write_bytes(
            make_archive(name, [FEED_HEADER, RECORD_LINE])["content"]
        )
    records_df = records(parse_archive_lines(read_archives(spark, str(tmp_path))))
    assert values(records_df, "archive_name") == ["cnsfails202406a.zip"]


def test_per_member_read_matches_whole_file_read_and_rejects_corrupt_archives(
    spark, tmp_path
):
    valid_zip = make_archive(
        "",
        *(
            [FEED_HEADER, *[RECORD_LINE] * count, f"END records {count}"]
            for count in range(5)
        ),
        [],
    )["content"]
    last_nonempty_member = zipfile.ZipFile(pa.BufferReader(valid_zip)).infolist()[-2]
    corrupt_offset = (
        last_nonempty_member.header_offset + len(last_nonempty_member.FileHeader()) + 20
    )
    contents = {
        "good 100%+": valid_zip,
        "cut": valid_zip[:-30],
        "flawed": valid_zip[:corrupt_offset] + b"!!" + valid_zip[corrupt_offset + 2 :],
        "tiny": b"P",
    }
    for name, content in (contents | {"empty": make_archive("")["content"]}).items():
        (tmp_path / f"cnsfails_{name}.zip").write_bytes(content)
    whole_file_rows, per_member_rows = (
        parse_archive_lines(read_archives(spark, str(tmp_path), size)).toArrow()
        for size in (10**6, 0)
    )
    assert_same_rows(per_member_rows, whole_file_rows)
    status_counts = Counter(
        (row["archive_name"][9:-4], row["status"])
        for row in per_member_rows.to_pylist()
    )
    assert (
        status_counts.pop(("good 100%+", "ok")) == 22
        and status_counts.pop(("empty", "ok")) == 1
    )
    assert status_counts == {
        (name, "unreadable"): 1 for name in ("cut", "flawed", "tiny")
    }


def test_archive_over_2gb_is_decompressed_by_multiple_tasks(spark, tmp_path):
    # Seek before writing to create a large sparse file without using the disk space.
    with (tmp_path / "cnsfails_all.zip").open("wb") as file:
        file.seek(3 * 2**30)
        file.write(make_archive("", *[[FEED_HEADER, RECORD_LINE]] * 6)["content"])
    archives_df = read_archives(spark, str(tmp_path))
    blocks_df = (
        zip_members.decompress_files(archives_df)
        .selectExpr("text", "spark_partition_id() as task")
        .dropna()
    )
    assert len(set(values(blocks_df, "task"))) >= min(
        3, spark.sparkContext.defaultParallelism
    )
    assert records(parse_archive_lines(archives_df)).count() == 6


def test_uncompressed_files_are_parsed_like_members_and_record_load_checks(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    accented_line = '20240610|012345678||n/a|"SOCIÉTÉ"\rGÉNÉRALE |.'
    file_contents = {
        "no header+.txt": "\n".join([RECORD_LINE] * 12),
        "blank first.txt": f"\r\n{accented_line}\r\n20240231|X\r\n{RECORD_LINE}|extra\r\n20240608|Y\r\nEND records 4\r\n",
    }
    (tmp_path / "feed").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "feed" / name).write_bytes(text.encode("latin-1"))
    loaded_df = jobs.load_plain_files(warehouse, str(tmp_path / "feed"))
    assert values(loaded_df, *loaded_df.columns) == [
        ("blank first.txt", date(2024, 6, 8), "Y", None, None, None, None),
        (
            "blank first.txt",
            weekday(5),
            "012345678",
            None,
            None,
            '"SOCIÉTÉ"\rGÉNÉRALE ',
            None,
        ),
        *[("no header+.txt", MONDAY, "000000001", "AAA", 100, "AAA INC", 2.5)] * 11,
    ]
    assert tuple(warehouse.read(jobs.PLAIN_LOAD_CHECKS_TABLE).first()) == (
        13,
        2.5,
        2.5,
        MONDAY,
        weekday(5),
        4,
    )

    (tmp_path / "nothing").mkdir()
    assert jobs.load_plain_files(warehouse, str(tmp_path / "nothing")).count() == 0


def test_threshold_warnings_use_only_streaks_ended_by_warning_date(spark):
    securities_df = table(
        spark, "securities", [{"ticker": "AAA", "shares_outstanding": 1_000_000}]
    )
    feed_df = make_daily_feed_df(
        spark, [(day, 10_000) for day in (0, 1, 2, 3, 4, 6, 7, 9, 11, 12)]
    )
    warnings_df = feed.threshold_warnings(
        feed_df, securities_df, TradingCalendar([weekday(14)])
    ).filter("qualifying_days = 1")
    assert values(
        warnings_df,
        "settlement_date",
        "listing_date",
        "was_listed",
        "precedents",
        "listing_chance",
    ) == [
        (weekday(0), weekday(4), True, 0, None),
        (weekday(6), weekday(10), False, 1, 1.0),
        (weekday(9), weekday(13), None, 1, 1.0),
        (weekday(11), weekday(16), None, 2, 0.5),
    ]


def test_ingest_matches_reference_reader(spark, medium_dir):
    expected = list(reference_feed_records(medium_dir))
    assert_same_rows(
        queries.ingest_feed_archives(spark, medium_dir), pa.Table.from_pylist(expected)
    )
    audit_df = queries.feed_archive_audit(spark, medium_dir).filter("records > 0")
    assert dict(values(audit_df, "archive_name", "records")) == Counter(
        record["archive_name"] for record in expected
    )


def test_ingest_reports_unreadable_archives_and_exports_records(spark, warehouse):
    archives = [
        make_archive("cnsfails1.zip", [FEED_HEADER, RECORD_LINE]),
        {"archive_name": "cnsfails2.zip", "content": b"junk"},
    ]
    jobs.ingest_archives(warehouse, table(spark, "feed_archives", archives))
    assert values(warehouse.read(jobs.UNREADABLE_ARCHIVES_TABLE), "archive_name") == [
        "cnsfails2.zip"
    ]
    exported_df = csv_files.read_csv_text(
        spark, warehouse.export_path(jobs.RECORDS_TABLE), FEED.names
    )
    assert values(exported_df, *FEED.names) == [
        ("2024-06-03", "000000001", "AAA", "100", "AAA INC", "2.5")
    ]


def test_feed_analysis_matches_reference_aggregation(spark, small_dir):
    rows = [
        *pq.read_table(f"{small_dir}/feed_fails.parquet").to_pylist(),
        *reference_feed_records(small_dir),
    ]
    report = (
        queries.feed_analysis_run(spark, small_dir).orderBy("settlement_date").collect()
    )
    assert [report_row.settlement_date for report_row in report] == sorted(
        {row["settlement_date"] for row in rows} - {None}
    )
    running_total = 0
    for report_row in report:
        day_rows = [
            row for row in rows if row["settlement_date"] == report_row.settlement_date
        ]
        valid_rows = [
            row
            for row in day_rows
            if (row["quantity_failed"] or 0) > 0 and (row["price_usd"] or 0) > 0
        ]
        amounts = [
            row["quantity_failed"] * Decimal(str(row["price_usd"]))
            for row in valid_rows
        ]
        band_counts = Counter(
            sum(amount >= bound for bound in (10**5, 10**6, 10**7))
            for amount in amounts
        )
        running_total += sum(amounts)
        assert tuple(report_row)[1:] == (
            len(day_rows),
            len(valid_rows),
            len({row["ticker"] for row in valid_rows} - {None}),
            sum(row["quantity_failed"] for row in valid_rows),
            float(sum(amounts)),
            *(band_counts[band] for band in (3, 2, 1, 0)),
            report_row.settlement_date >= date(2024, 5, 28),
            float(running_total),
        )


def test_merged_history_matches_reference_upsert(spark, medium_dir):
    incoming_records = sorted(
        reference_feed_records(medium_dir),
        key=lambda record: [record[column] for column in LINEAGE_COLUMNS],
    )
    latest_by_key = {
        (record["settlement_date"], record["cusip"]): record
        for record in incoming_records
        if record["cusip"]
    }
    existing_rows = pq.read_table(f"{medium_dir}/feed_fails.parquet").to_pylist()
    unmatched_rows = [
        row
        for row in existing_rows
        if (row["settlement_date"], row["cusip"]) not in latest_by_key
    ]
    expected = [
        {
            **{name: row[name] for name in FEED.names},
            "source_archive": row.get("archive_name"),
        }
        for row in (*latest_by_key.values(), *unmatched_rows)
    ]
    assert_same_rows(
        queries.merge_feed_history(spark, medium_dir), pa.Table.from_pylist(expected)
    )


def test_merge_history_is_idempotent_for_redelivered_archives(spark, warehouse):
    jobs.initialize_history(
        warehouse,
        table(
            spark,
            "feed_fails",
            [make_feed_record()] * 2 + [make_feed_record(cusip=None)] * 2,
        ),
    )
    old_archive = make_archive(
        "cnsfails1.zip", [FEED_HEADER, RECORD_LINE, "20240603||AAA|5|NO CODE|1"]
    )
    new_archive = make_archive(
        "cnsfails2.zip", [FEED_HEADER, "20240603|000000001|AAA|7||."]
    )
    for archive in (old_archive, new_archive, old_archive, new_archive):
        jobs.merge_history(warehouse, table(spark, "feed_archives", [archive]))
    history = values(
        warehouse.read(jobs.HISTORY_TABLE),
        "cusip",
        "quantity_failed",
        "price_usd",
        "archive_name",
    )
    assert history == [
        ("000000001", 7, None, "cnsfails2.zip"),
        *[(None, 10_000, 10.0, None)] * 2,
    ]
    assert values(warehouse.read(jobs.QUARANTINED_RECORDS_TABLE), "description") == [
        "NO CODE"
    ]


def test_streaks_span_non_trading_days_and_report_earliest_peak(spark):
    quantities = [(0, 5), (1, 999), (2, 3), (2, 2), (3, 0), (4, 1), (5, 1)]
    streaks_df = feed.ticker_streaks(
        make_daily_feed_df(spark, quantities), TradingCalendar([weekday(1)])
    )
    assert values(streaks_df, *streaks_df.columns[1:]) == [
        (weekday(0), weekday(2), 2, 5, weekday(0), False),
        (weekday(4), weekday(5), 2, 1, weekday(4), True),
    ]


def test_threshold_rule_is_inclusive_and_requires_shares_outstanding(spark):
    shares_by_ticker = {
        "EXACT": 2_000_000,
        "LARGER": 2_000_001,
        "ZERO": 0,
        "UNKNOWN": None,
    }
    securities = [
        {"ticker": ticker, "shares_outstanding": shares}
        for ticker, shares in shares_by_ticker.items()
    ]
    rows = [
        make_feed_record(ticker=ticker, settlement_date=weekday(day))
        for ticker in shares_by_ticker
        for day in range(6)
    ]
    input_dfs = table(spark, "feed_fails", rows), table(spark, "securities", securities)
    listed_df = feed.threshold_securities(*input_dfs, WEEKDAYS)
    expected = [("EXACT", 5, weekday(4)), ("EXACT", 6, weekday(4))]
    assert values(listed_df, "ticker", "qualifying_days", "listed_since") == expected


def test_reconciliation_is_limited_to_feed_date_range(spark):
    book_rows = [make_fail(settlement_date=weekday(day)) for day in range(5)] + [
        make_fail(settlement_date=MONDAY)
    ]
    reconciled_df = feed.reconcile_book(
        make_clean_fails(spark, book_rows),
        make_daily_feed_df(spark, [(0, 199), (2, 100), (4, 0)]),
    )
    statuses = [
        status for _, status in values(reconciled_df, "settlement_date", "status")
    ]
    assert statuses == ["book_exceeds", "book_only", "covered"]

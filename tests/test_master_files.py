"""Tests for writing, reading and validating master files. All malformed lines here are synthetic."""

from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from failwatch.operators import quality
from failwatch.plans import loading
from failwatch.schemas import MASTER
from failwatch.sources import master_files, text_files
from failwatch.sources.master_files import HEADER
from tests.builders import csv_line, make_delivery, make_fail, table, values
from tests.comparing import assert_same_rows

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded\t",
    'say "hi", then',
    '"',
    '""',
    "back\\slash\\",
    "#hash",
    "null",
    "Dépôt 未決済 ✓",
    "\x00",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "return\r", "\n", " \x85"]
TEXTS = st.text(st.sampled_from('a ,"\\\té#'), max_size=6)


def get_parse_errors(spark, lines):
    parsed_df = master_files.parse_lines(
        table(spark, "master_csv_lines", make_delivery("f", lines))
    )
    return [error for _, error in values(parsed_df, "line_no", "fault")]


@given(st.lists(st.none() | TEXTS | st.text(max_size=5), min_size=30))
@example([None, *EDGE_CASE_STRINGS, *LINE_BREAKS, "long " * 10_000])
def test_master_file_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [
        make_fail(
            ticker=text,
            fail_reason=text,
            fail_value_usd=1383721936.85,
            fail_rate_pct=0.0001,
        )
        for text in texts
    ]
    events_df = table(spark, "fail_events", [*rows, dict.fromkeys(MASTER.names)])
    path = str(tmp_path_factory.mktemp("master") / "csv")
    master_files.write_master(events_df, path)
    assert_same_rows(master_files.read_master(spark, path), events_df)


def test_compressed_master_file_round_trips(spark, tmp_path):
    events_df = table(
        spark,
        "fail_events",
        [
            make_fail(fail_reason=text)
            for text in (None, *EDGE_CASE_STRINGS, *LINE_BREAKS)
        ],
    )
    master_files.write_master(events_df, str(tmp_path / "master"), compression="gzip")
    assert {path.suffix for path in (tmp_path / "master").glob("part-*")} == {".gz"}
    assert_same_rows(
        master_files.read_master(spark, str(tmp_path / "master")), events_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_master_file_may_format_integers_as_decimals(
    spark, tmp_path, line_end
):
    path = tmp_path / "master.csv"
    path.write_bytes(
        line_end.join(
            [HEADER, csv_line(make_fail(quantity_failed="100.0")), ""]
        ).encode()
    )
    assert_same_rows(
        master_files.read_master(spark, str(path)),
        table(spark, "fail_events", [make_fail()]),
    )


@pytest.mark.parametrize("records", [1, 200])
def test_multiline_fields_round_trip_regardless_of_file_size(
    spark, tmp_path, configure, records
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    events_df = table(
        spark, "fail_events", [make_fail(fail_reason="two\nlines")] * records
    ).coalesce(1)
    master_files.write_master(events_df, str(tmp_path / "master"))
    assert_same_rows(
        master_files.read_master(spark, str(tmp_path / "master")), events_df
    )


def test_file_without_multiline_records_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    rows = [
        make_fail(quantity_failed=quantity, fail_reason='say "hi", then', sector=None)
        for quantity in range(200)
    ]
    path = tmp_path / "master.csv"
    path.write_text("\n".join([HEADER, *map(csv_line, rows)]))
    events_df = master_files.read_master(spark, str(path))
    assert events_df.rdd.getNumPartitions() > 3
    assert_same_rows(events_df, table(spark, "fail_events", rows))


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER, csv_line(make_fail(price_usd="n/a"))],
        [HEADER, csv_line(make_fail(settlement_date="2024-02-30"))],
        [HEADER, csv_line(make_fail()) + ",extra"],
        [HEADER, csv_line(make_fail()), HEADER],
        [HEADER, csv_line(make_fail()).replace("Software", '"Soft"ware')],
        [HEADER.replace("ticker,sector", "sector,ticker"), csv_line(make_fail())],
    ],
)
def test_malformed_master_file_raises(spark, tmp_path, lines):
    path = tmp_path / "master.csv"
    path.write_text("\n".join(lines))
    with pytest.raises((PySparkException, Py4JJavaError)):
        master_files.read_master(spark, str(path)).collect()


@given(st.lists(TEXTS, min_size=30))
@example([*EDGE_CASE_STRINGS, '""' * 20_000])
def test_parse_lines_unquotes_fields_without_trimming(spark, texts):
    lines = make_delivery(
        "f", [csv_line(make_fail(fail_reason=text)) for text in texts]
    )
    parsed_df = master_files.parse_lines(table(spark, "master_csv_lines", lines))
    expected = [(line_no, text or None, None) for line_no, text in enumerate(texts, 1)]
    assert values(parsed_df, "line_no", "fail_reason", "fault") == expected


def test_parse_lines_classifies_each_error_type(spark):
    valid_line = csv_line(make_fail())
    expected = {
        valid_line: None,
        valid_line.replace(",100,", ',"100.0",'): None,
        valid_line.replace(",100,", ',"",'): None,
        "," * 19: None,
        valid_line + ",": "wrong field count",
        valid_line.rsplit(",", 1)[0]: "wrong field count",
        valid_line.replace("Booking", '"Booking'): "bad quoting",
        valid_line.replace("Booking", '"Booking"'): "bad quoting",
        HEADER: "bad settlement_date",
        csv_line(make_fail(settlement_date="03/06/2024")): "bad settlement_date",
        csv_line(make_fail(quantity_failed="12,500")): "bad quantity_failed",
        csv_line(make_fail(settlement_lag_days=2.5)): "bad settlement_lag_days",
        csv_line(make_fail(regime_base_mult="NaN")): "bad regime_base_mult",
    }
    assert get_parse_errors(spark, expected) == list(expected.values())


def test_every_delivered_line_is_accounted_for(spark, warehouse):
    valid_line = csv_line(make_fail())
    invalid_line = csv_line(make_fail(price_usd=0))
    rows = [
        *make_delivery(
            "accepted", [HEADER, valid_line, "", invalid_line, "junk", valid_line]
        ),
        *make_delivery("refused", [HEADER.upper(), valid_line]),
        *make_delivery("headless", [HEADER, valid_line])[1:],
        *make_delivery("header only", [HEADER]),
    ]
    lines_df = table(spark, "master_csv_lines", rows)
    assert values(
        loading.load_deliveries(warehouse, lines_df), *loading.LINEAGE_COLUMNS
    ) == [("accepted", 2), ("accepted", 6)]
    assert warehouse.read("data_quality_audit").first().total_records == 3
    assert values(
        warehouse.read(loading.QUARANTINED_LINES_TABLE),
        *loading.LINEAGE_COLUMNS,
        "fault",
    ) == [
        ("accepted", 5, "wrong field count"),
        ("headless", 2, "refused file"),
        ("refused", 2, "refused file"),
    ]
    audit_df = quality.master_file_audit(lines_df)
    assert values(audit_df, *audit_df.columns[:6]) == [
        ("accepted", True, 4, 1, 1, 2),
        ("header only", True, 0, 0, 0, 0),
        ("headless", False, 1, 1, 0, 0),
        ("refused", False, 1, 1, 0, 0),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines_by_file = {
        "a.csv": [f"a{index}" * (index % 4) for index in range(500)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        Path(tmp_path, name).write_bytes("\r\n".join(lines).encode())
    expected_df = table(
        spark,
        "master_csv_lines",
        [
            row
            for name, lines in lines_by_file.items()
            for row in make_delivery(name, lines)
        ],
    )
    assert_same_rows(text_files.read_lines(spark, str(tmp_path)), expected_df)

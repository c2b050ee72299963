"""CLI tests using input files in their delivery formats."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from failwatch.cli import main
from failwatch.plans import feed as feed_jobs
from failwatch.plans import loading, updates
from failwatch.sources.master_files import HEADER
from failwatch.streaming import feed as feed_streams
from tests.builders import FEED_HEADER, make_archive, csv_line, make_fail, values


def make_dir_with_file(path, name, content):
    path.mkdir()
    (path / name).write_bytes(content)
    return str(path)


def master_file(*fails):
    return "\n".join([HEADER, *map(csv_line, fails)]).encode()


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "counterparty_risk_ranking     Rank counterparties" in capsys.readouterr().out
    )


def test_query_prints_or_writes_results_without_overwriting(
    spark, small_dir, tmp_path, capsys
):
    command = ["query", "slo_summary", "--data", small_dir]
    main(command)
    assert "Yellow" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "new")])
    assert spark.read.csv(str(tmp_path / "new"), header=True).count() == 3
    with pytest.raises(AnalysisException):
        main([*command, "--output", str(tmp_path)])


def test_loads_master_file_and_merges_corrections(warehouse, tmp_path, caplog):
    master_dir = make_dir_with_file(
        tmp_path / "master",
        "master.csv",
        master_file(make_fail(), make_fail(ticker="BBB")),
    )
    main(
        [
            "run",
            "--master-file",
            master_dir,
            "--warehouse",
            warehouse.root,
            "--phases",
            "load",
        ]
    )
    assert "total_records" in caplog.text
    corrections_dir = make_dir_with_file(
        tmp_path / "late", "late.csv", master_file(make_fail(quantity_failed=7))
    )
    main(
        [
            "--quiet",
            "deliveries",
            "merge",
            "--files",
            corrections_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert values(
        warehouse.read(loading.CLEAN_TABLE), "quantity_failed", "file_name"
    ) == [(7, "late.csv"), (100, None)]


def test_reload_enforces_limits_and_tables_are_queryable(
    spark, warehouse, tmp_path, capsys, monkeypatch
):
    master_dir = make_dir_with_file(
        tmp_path / "master",
        "master.csv",
        master_file(make_fail(), make_fail(ticker="BBB")),
    )
    warehouse_args = ["--warehouse", warehouse.root]
    main(["--quiet", "reload", "--master-file", master_dir, *warehouse_args])
    with pytest.raises(SystemExit, match="total_records is 2"):
        main(
            [
                "--quiet",
                "reload",
                "--master-file",
                master_dir,
                "--min-records",
                "3",
                *warehouse_args,
            ]
        )

    monkeypatch.setattr("failwatch.cli.build_session", spark.newSession)
    for *command, expected in (
        ("sql", "select max(ticker) from ftd_clean", "BBB"),
        ("profile", loading.LOAD_ATTEMPTS_TABLE, "loaded_by"),
        ("tables", warehouse.describe(loading.RAW_TABLE).folder),
    ):
        main([*command, *warehouse_args])
        assert expected in capsys.readouterr().out


def test_downloaded_archives_are_merged_and_streamed(warehouse, tmp_path):
    archive = make_archive(
        "cnsfails202406a.zip", [FEED_HEADER, "20240603|000000001|AAA|100|AAA INC|2.50"]
    )
    download_dir = make_dir_with_file(tmp_path / "downloads", *archive.values())
    main(
        [
            "--quiet",
            "archives",
            "merge",
            "--files",
            download_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    main(
        [
            "--quiet",
            "stream",
            "archives",
            "--landing",
            download_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert values(warehouse.read(feed_jobs.HISTORY_TABLE), "cusip") == ["000000001"]
    assert values(
        warehouse.read(feed_streams.MONTHLY_TOTALS_TABLE), "total_fail_value"
    ) == [250.0]


def test_notices_are_upserted_and_enriched(warehouse, small_dir):
    main(
        [
            "--quiet",
            "notices",
            "--files",
            f"{small_dir}/fail_notices.parquet",
            "--warehouse",
            warehouse.root,
        ]
    )
    main(["--quiet", "enrich", "--data", small_dir, "--warehouse", warehouse.root])
    latest_df = updates.current_notices(warehouse)
    enriched_df = warehouse.read(loading.ENRICHED_NOTICES_TABLE)
    assert values(latest_df, "notice_id", "quantity_failed") == values(
        enriched_df, "notice_id", "quantity_failed"
    )


def test_stream_reports_missing_reference_data(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "exposure", "--landing", "in", "--warehouse", "out"])
    assert "needs --data" in capsys.readouterr().err


def test_feed_report_reflects_only_current_downloads(warehouse, tmp_path):
    def run_report(input_dir):
        main(
            [
                "--quiet",
                "run",
                "--source",
                "feed",
                "--files",
                input_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        [export_file] = Path(warehouse.export_path(feed_jobs.DAILY_REPORT_TABLE)).glob(
            "*.csv"
        )
        return export_file.read_text().splitlines()

    lines = [
        "20240603|1|AAA|100|A|2.50",
        "20240603|1|AAA|0|A|9",
        "20240608||BBB|5|B|.",
        "20240611|2|BBB|1|B|1",
    ]
    download_dir = make_dir_with_file(
        tmp_path / "downloads",
        *make_archive("cnsfails1.zip", [FEED_HEADER, *lines]).values(),
    )
    header, *daily_rows = run_report(download_dir)
    assert header.endswith(
        "running_fail_value,archives,repeated_records,min_price,max_price,skipped_weekdays"
    )
    check_columns = (
        "records",
        "running_fail_value",
        "repeated_records",
        "min_price",
        "max_price",
        "skipped_weekdays",
    )
    assert [
        row[1:]
        for row in values(
            warehouse.read(feed_jobs.DAILY_REPORT_TABLE),
            "settlement_date",
            *check_columns,
        )
    ] == [
        (2, 250.0, 1, 2.5, 9.0, 0),
        (1, 250.0, 0, None, None, 4),
        (1, 251.0, 0, 1.0, 1.0, 1),
    ]
    assert (
        len(daily_rows) == 3
        and warehouse.read(feed_jobs.LOAD_CHECKS_TABLE).first().skipped_weekdays == 5
    )

    # This archive is intentionally corrupt.
    assert run_report(
        make_dir_with_file(tmp_path / "later", "cnsfails2.zip", b"cut short")
    ) == [header]
    assert values(
        warehouse.read(feed_jobs.UNREADABLE_ARCHIVES_TABLE), "archive_name"
    ) == ["cnsfails2.zip"]
    assert warehouse.read(feed_jobs.COMBINED_TABLE).isEmpty()


def test_exports_lists_current_path_of_each_export(spark, warehouse, capsys):
    for _ in range(2):
        warehouse.export("numbers", spark.range(1))
    main(["exports", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.split() == [
        "numbers",
        warehouse.export_path("numbers"),
    ]


def test_actions_accepts_as_of_date(spark, small_dir, tmp_path):
    main(
        [
            "actions",
            "--data",
            small_dir,
            "--as-of",
            "2024-07-01",
            "--output",
            str(tmp_path / "list"),
        ]
    )
    assert set(
        values(spark.read.csv(str(tmp_path / "list"), header=True), "as_of")
    ) == {"2024-07-01"}

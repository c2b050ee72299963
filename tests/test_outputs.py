"""Tests that versioned outputs (exports, master files and models) survive a failed overwrite."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from failwatch.sources import csv_files, outputs
from failwatch.sources.outputs import VersionedOutput
from failwatch.sources.warehouse import IncompleteTableError
from tests.builders import make_fail, make_df, table, values

JOB_ERRORS = PySparkException, Py4JJavaError


def with_failing_column(df, column):
    return df.withColumn(column, F.raise_error("power cut").cast("string"))


def publish_version(output):
    with output.replacing() as path:
        Path(path).mkdir(parents=True)
        assert output.current() != path
    return path


def test_cleanup_retains_previous_version_and_versions_from_other_runs(
    spark, tmp_path, monkeypatch
):
    output = VersionedOutput(spark, str(tmp_path))
    prior_run_path = publish_version(output)
    monkeypatch.setattr(outputs, "_published", {})
    _, previous_path, current_path = (publish_version(output) for _ in range(3))
    assert output.current() == current_path and set(output.unused_folders()) == {
        prior_run_path,
        previous_path,
    }


def test_no_current_version_after_withdrawal_or_layout_mismatch(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path), ["a", "b"])
    path = publish_version(output)
    assert (
        VersionedOutput(spark, str(tmp_path), ["a"]).current() is None
        and not VersionedOutput(spark, str(tmp_path)).unused_folders()
    )
    output.withdraw()
    assert output.current() is None and output.unused_folders() == [path]


def test_failed_export_preserves_previous_version(spark, warehouse):
    df = make_df(spark, state=["old"])
    warehouse.export("report", df)
    previous_path = warehouse.export_path("report")
    for name in ("report", "other"):
        with pytest.raises(JOB_ERRORS):
            warehouse.export(name, with_failing_column(df, "state"))
    assert (
        warehouse.exports() == {"report": previous_path}
        and warehouse.unused_folders() == []
    )
    with pytest.raises(IncompleteTableError):
        warehouse.export_path("other")

    warehouse.export("report", make_df(spark, state=["new"]))
    folders = *warehouse.unused_folders(), warehouse.export_path("report")
    assert [
        csv_files.read_csv_text(spark, folder, ["state"]).first().state
        for folder in folders
    ] == ["old", "new"]

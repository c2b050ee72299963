"""Schema and invariant tests for queries that have no SQL equivalent."""

import numpy as np
import pytest
from pyspark.sql.types import StructType

from failwatch.plans import reporting
from failwatch.queries.catalog import QUERIES
from failwatch.queries.definitions import get_query_sql
from tests.comparing import roc_auc, run_sql

FAIL_SCHEMA = "settlement_date date, ticker string, counterparty_id string, quantity_failed bigint, slo_breach int"
SCORE_SCHEMA = "probability double, predicted int"


@pytest.fixture
def run(spark, medium_dir):
    def run_and_check_schema(name, schema_ddl):
        result = QUERIES[name](spark, medium_dir)
        assert (
            result.schema.simpleString()
            == StructType.fromDDL(schema_ddl).simpleString()
        )
        return result.toArrow().to_pandas()

    return run_and_check_schema


@pytest.fixture
def stated(medium_dir):
    return lambda name: run_sql(get_query_sql(name), medium_dir).to_pandas()


def test_backtest_meets_auc_and_recall_thresholds_on_latest_quarter(run, stated):
    predictions = run("breach_model_backtest", f"{FAIL_SCHEMA}, {SCORE_SCHEMA}")
    labelled = stated("ftd_clean").query("slo_breach in (0, 1)")
    assert len(predictions) == labelled.groupby(["year", "quarter"]).size().iloc[-1]
    assert (
        roc_auc(predictions.slo_breach, predictions.probability) >= 0.72
        and predictions.predicted[predictions.slo_breach == 1].mean() >= 0.45
    )


@pytest.mark.parametrize(
    "name, tables",
    [
        ("build_health_tables", reporting.HEALTH_TABLES),
        ("build_root_cause_tables", reporting.ROOT_CAUSE_TABLES),
    ],
)
def test_control_totals_match_reference_sql(run, stated, name, tables):
    schema_ddl = (
        "table_name string, row_count bigint, count_total bigint, value_total double"
    )
    totals = run(name, schema_ddl).set_index("table_name")
    assert sorted(totals.index) == sorted(tables)
    for table, (_, count_column, value_column) in tables.items():
        expected = stated(table)
        assert list(totals.loc[table]) == pytest.approx(
            [len(expected), *expected[[count_column, value_column]].sum()]
        )


def test_exports_contain_all_records_in_order(run, stated):
    exported = run(
        "export_reports",
        "report string, position bigint, first_field string, records bigint",
    )
    reports = dict(list(exported.sort_values("position").groupby("report")))
    for name in reporting.EXPORT_SORT_ORDERS:
        expected = stated(name)[reporting.REPORT_TABLES[name].count_column]
        assert sorted(reports[name].records) == sorted(expected)
        assert list(reports[name].position) == list(range(1, len(expected) + 1))
    assert reports[reporting.DAILY_TABLE].first_field.dropna().is_monotonic_increasing


def test_approx_roc_curve_has_exact_rates_at_each_threshold(run, stated):
    curve = run(
        "approx_roc_curve", "alert_pct int, threshold double, tpr double, fpr double"
    )
    scores = stated("benchmark_scores")
    assert sorted(curve.alert_pct) == list(range(1, 101))
    for point in curve.itertuples():
        alerts = scores.score >= point.threshold
        assert [point.fpr, point.tpr] == pytest.approx(
            list(alerts.groupby(scores.actual).mean())
        )
        assert (
            (scores.score > point.threshold).mean() - 0.005
            <= point.alert_pct / 100
            <= alerts.mean() + 0.005
        )

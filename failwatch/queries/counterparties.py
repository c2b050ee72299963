"""Counterparty risk and efficiency queries."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import counterparties
from failwatch.plans import reporting
from failwatch.queries.inputs import read_clean
from failwatch.sources.warehouse import Warehouse


def counterparty_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparties by fail value, breach rate and fail rate, to decide whom to call first."""
    return counterparties.risk_ranking(read_clean(spark, data_dir))


def counterparty_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each counterparty's settlement efficiency."""
    return counterparties.efficiency_scores(read_clean(spark, data_dir))


def counterparty_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's fail value, breach rate, triage band and outreach priority."""
    return counterparties.risk_matrix(counterparty_risk_ranking(spark, data_dir))


def monthly_counterparty_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the monthly risk rankings, including rank changes."""
    return reporting.publish_monthly_review(
        Warehouse.temporary(spark), read_clean(spark, data_dir)
    )


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk score by comparing each month's score quartiles with the following month's outcomes."""
    return counterparties.backtest_risk_score(read_clean(spark, data_dir))

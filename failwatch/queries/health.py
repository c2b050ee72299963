"""Daily monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import attribution, health, sketches
from failwatch.queries.inputs import read_clean
from failwatch.sources.warehouse import Warehouse


def daily_portfolio_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio metrics with rolling means, change, cumulative value and z-score."""
    return health.daily_portfolio_health(read_clean(spark, data_dir))


def fail_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose mean fail rate is more than two standard deviations from the baseline."""
    return health.fail_rate_anomalies(_daily_metrics(spark, data_dir))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each fail rate anomaly to the securities, counterparties and reasons that drove it."""
    return attribution.attribute_anomalies(
        read_clean(spark, data_dir), fail_rate_anomalies(spark, data_dir)
    )


def rolling_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the seven-day rolling mean fail rate to flag sustained increases."""
    return health.rolling_rate_anomalies(read_clean(spark, data_dir))


def slo_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling SLO compliance with the 95% target and 90% alert threshold."""
    return health.slo_compliance_trend(_daily_metrics(spark, data_dir))


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Critical and High severity fails per day."""
    return health.severity_trend(_daily_metrics(spark, data_dir))


def recent_fail_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fail rates for the latest 60 days with the industry benchmark."""
    return health.recent_fail_trend(_daily_metrics(spark, data_dir))


def year_to_date_fail_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date fail value for the portfolio and for each counterparty."""
    return health.year_to_date_value(read_clean(spark, data_dir))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily alert status for fail rate, compliance, critical fails and threshold events."""
    return health.kpi_alerts(read_clean(spark, data_dir))


def volume_weighted_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio of failed shares to traded volume, for funds and for equities."""
    return health.volume_weighted_rate(read_clean(spark, data_dir))


def ticker_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics per security."""
    return health.ticker_daily_health(read_clean(spark, data_dir))


def approx_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics in a single pass, using approximate distinct counts and percentiles."""
    return sketches.approx_daily_health(read_clean(spark, data_dir))


def approx_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily sketches and roll them up into approximate distinct counts, from weekly to yearly grain."""
    stored = Warehouse.temporary(spark).replace(
        "daily_sketches", sketches.daily_sketches(read_clean(spark, data_dir))
    )
    return sketches.period_rollup(stored)


def _daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics without the median. Spark prunes any metrics that the downstream query does not use."""
    return health.with_trends(
        health.aggregate_daily_metrics(read_clean(spark, data_dir))
    )

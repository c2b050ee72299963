"""Root-cause analysis queries for settlement fails."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import root_causes
from failwatch.queries.inputs import read_clean


def fail_reason_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fail reason's share within each counterparty type."""
    return root_causes.reason_analysis(read_clean(spark, data_dir))


def fail_reason_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fails by reason, sector and counterparty type, with four levels of subtotals."""
    return root_causes.reason_rollup(read_clean(spark, data_dir))


def fail_reason_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month trends per fail reason to show which are worsening."""
    return root_causes.reason_monthly_trend(read_clean(spark, data_dir))


def slo_breach_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 (counterparty type, reason, sector) segments by breach frequency."""
    return root_causes.breach_attribution(read_clean(spark, data_dir))


def breach_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fail reason's breach rate with the overall rate."""
    return root_causes.breach_rate_by_reason(read_clean(spark, data_dir))


def leading_fail_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent fail reasons per counterparty, for outreach."""
    return root_causes.top_fail_reasons(read_clean(spark, data_dir))

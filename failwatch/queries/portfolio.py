"""Portfolio breakdowns by sector, security and settlement cycle."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import attribution, portfolio
from failwatch.queries.inputs import read_clean


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level portfolio KPIs."""
    return portfolio.portfolio_kpis(read_clean(spark, data_dir))


def sector_fail_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of fail value and its rank, under T+2 and under T+1 settlement."""
    return portfolio.sector_analysis(read_clean(spark, data_dir))


def sector_period_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fails by sector and asset class at daily and weekly grain."""
    return portfolio.sector_period_trends(read_clean(spark, data_dir))


def threshold_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List securities with persistent fails and the recommended action for each."""
    return portfolio.threshold_watch_list(read_clean(spark, data_dir))


def regime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fails under T+2 and T+1 settlement."""
    return portfolio.regime_comparison(read_clean(spark, data_dir))


def regime_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each settlement cycle's fail rate and the industry benchmarks."""
    return portfolio.benchmark_gap(read_clean(spark, data_dir))


def fail_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of fail value across (security, counterparty) pairs."""
    return attribution.fail_value_concentration(read_clean(spark, data_dir))

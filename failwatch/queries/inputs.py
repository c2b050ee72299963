"""Shared views over the input tables, used as query sources."""

from pyspark.sql import DataFrame, SparkSession

from failwatch.operators import notices
from failwatch.operators.cleaning import clean_fails
from failwatch.sources.tables import read_calendar, read_table


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the master table. The filter is pushed down to the scan and unused columns are pruned."""
    return clean_fails(read_table(spark, data_dir, "fail_events"))


def read_current_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each notice."""
    return notices.get_latest_revisions(read_table(spark, data_dir, "fail_notices"))


def read_enriched_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current notices and enrich them to match the master file schema."""
    reference_data = (
        read_table(spark, data_dir, name)
        for name in ("securities", "counterparties", "market_regimes")
    )
    return notices.enrich_notices(
        read_current_notices(spark, data_dir),
        *reference_data,
        read_calendar(spark, data_dir)
    )

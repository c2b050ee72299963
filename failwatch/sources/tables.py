"""Readers for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from failwatch.functions.calendar import TradingCalendar
from failwatch.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory, using the declared schema of the input table ``name``."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(INPUT_TABLES[name])
        .parquet(landing_dir)
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads at most ``files_per_batch`` files per micro-batch, or all new files if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_calendar(spark: SparkSession, data_dir: str) -> TradingCalendar:
    """Build the trading calendar from the market holidays table."""
    return TradingCalendar.from_table(read_table(spark, data_dir, "market_holidays"))

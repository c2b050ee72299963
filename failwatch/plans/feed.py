"""Jobs for the public feed: archive ingestion, daily reporting and history upserts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.operators import feed, quality
from failwatch.operators.keyed import supersede
from failwatch.plans.steps import report, run_concurrently
from failwatch.schemas import FEED, FEED_KEY
from failwatch.sources import feed_archives, scratch
from failwatch.sources.feed_archives import LINEAGE_COLUMNS
from failwatch.sources.warehouse import Warehouse

RECORDS_TABLE = "feed_records"
UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"
COMBINED_TABLE = "feed_combined"
DAILY_REPORT_TABLE = "feed_daily_report"
LOAD_CHECKS_TABLE = "feed_load_checks"
PLAIN_RECORDS_TABLE = "feed_file_records"
PLAIN_LOAD_CHECKS_TABLE = "feed_file_checks"
HISTORY_TABLE = "feed_history"
QUARANTINED_RECORDS_TABLE = "quarantined_feed_records"


def unpack_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Decompress and parse the archives once, report any that are unreadable, and return the typed records."""
    parsed_df = scratch.materialize(feed_archives.parse_archive_lines(archives))
    report(
        warehouse,
        UNREADABLE_ARCHIVES_TABLE,
        feed_archives.find_unreadable_archives(parsed_df),
    )
    return feed_archives.records(parsed_df)


def store_records(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Overwrite the records table with the archives' records, and report any unreadable archives.

    An unreadable archive yields no records, so only the few archives without records are read a second time.
    """
    records_df = warehouse.replace(
        RECORDS_TABLE,
        feed_archives.records(feed_archives.parse_archive_lines(archives)),
    )
    unmatched_names_df = archives.select("archive_name").subtract(
        records_df.select("archive_name").distinct()
    )
    recheck_df = archives.join(
        scratch.materialize(unmatched_names_df), "archive_name", "left_semi"
    )
    report(
        warehouse,
        UNREADABLE_ARCHIVES_TABLE,
        feed_archives.find_unreadable_archives(
            feed_archives.parse_archive_lines(recheck_df)
        ),
    )
    return records_df


def ingest_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Write the records from all archives to one table and export them as CSV."""
    records_df = store_records(warehouse, archives)
    warehouse.export(RECORDS_TABLE, records_df.select(*FEED.names))
    return records_df


def load_plain_files(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Overwrite the plain records table from the unzipped feed files in a directory, and report the load checks."""
    source_df = feed_archives.read_unzipped_records(warehouse.spark, input_dir)
    with warehouse.drafting() as staging:
        records_df, checks_df = staging.replace_observing(
            PLAIN_RECORDS_TABLE, source_df, quality.coverage_metrics()
        )
        report(staging, PLAIN_LOAD_CHECKS_TABLE, checks_df)
    return records_df


def analyze_feed(
    warehouse: Warehouse, existing_df: DataFrame, archives: DataFrame
) -> DataFrame:
    """Re-read the archives, union them with the previously loaded feed, and write and export the daily report."""
    combined_df = warehouse.replace(
        COMBINED_TABLE,
        existing_df.unionByName(
            unpack_archives(warehouse, archives).select(*FEED.names)
        ),
    )
    return _publish_daily_report(warehouse, feed.daily_report(combined_df))


def analyze_downloads(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Like ``analyze_feed``, but use only the ZIP files in a directory and include load checks in the report."""
    records_df = unpack_archives(
        warehouse, feed_archives.read_archives(warehouse.spark, input_dir)
    )
    steps = [
        lambda: _publish_daily_report(
            warehouse, feed.daily_report_with_checks(records_df)
        ),
        lambda: warehouse.replace(COMBINED_TABLE, records_df.select(*FEED.names)),
    ]
    daily_df = run_concurrently(warehouse.spark, steps)[0]
    report(warehouse, LOAD_CHECKS_TABLE, feed.load_checks(daily_df))
    return daily_df


def initialize_history(warehouse: Warehouse, existing_df: DataFrame) -> None:
    """Initialize the history table from the previously loaded feed, with null lineage columns."""
    null_lineage = dict(
        zip(
            LINEAGE_COLUMNS,
            (F.lit(None).cast(dtype) for dtype in ("string", "string", "long")),
        )
    )
    warehouse.replace(
        HISTORY_TABLE,
        _with_month(existing_df).withColumns(null_lineage),
        warehouse.date_layout,
    )


def merge_history(warehouse: Warehouse, archives: DataFrame) -> None:
    """Upsert downloaded records into the history by date and CUSIP, so corrections and resends create no duplicates."""
    records_df = unpack_archives(warehouse, archives)
    has_key = F.col("cusip").isNotNull()
    upsert_latest = partial(supersede, keys=FEED_KEY, order=LINEAGE_COLUMNS)
    steps = [
        lambda: warehouse.append_missing(
            QUARANTINED_RECORDS_TABLE, records_df.filter(~has_key), LINEAGE_COLUMNS
        ),
        lambda: warehouse.merge(
            HISTORY_TABLE,
            _with_month(records_df.filter(has_key)),
            upsert_latest,
            warehouse.date_layout,
        ),
    ]
    run_concurrently(warehouse.spark, steps)


def _publish_daily_report(warehouse: Warehouse, daily_df: DataFrame) -> DataFrame:
    stored_df = warehouse.replace(DAILY_REPORT_TABLE, daily_df)
    warehouse.export(DAILY_REPORT_TABLE, stored_df, [F.asc("settlement_date")])
    return stored_df


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", F.trunc("settlement_date", "month"))

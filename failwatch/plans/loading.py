"""Load master files into the raw and clean tables, running data quality checks on every load."""

import logging
import re
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from failwatch.functions import rules
from failwatch.operators import quality
from failwatch.operators.cleaning import CLEAN_COLUMNS, clean_fails, rejected_fails
from failwatch.plans.steps import report, run_concurrently
from failwatch.schemas import MASTER
from failwatch.sources import master_files, scratch
from failwatch.sources.warehouse import PartitionStats, Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "ftd_raw"
CLEAN_TABLE = "ftd_clean"
REJECTED_TABLE = "ftd_rejected"
LOAD_CHECKS_TABLE = "load_checks"
LOAD_ATTEMPTS_TABLE = "load_attempts"
QUARANTINED_LINES_TABLE = "quarantined_lines"
APPLIED_FILES_TABLE = "applied_files"
PRE_RESTATEMENT_RANKS_TABLE = "standing_before_restatement"
DAILY_BITMAPS_TABLE = "daily_rosters"
ENRICHED_NOTICES_TABLE = "enriched_notices"
MASTER_SUMMARY_TABLE = "notice_master_summary"

# All tables written by ``load_records``.
LOAD_TABLES = (
    RAW_TABLE,
    CLEAN_TABLE,
    "data_quality_audit",
    LOAD_CHECKS_TABLE,
    "integrity_checks",
    "slo_summary",
)

# Source file and line of a delivered row. The clean table has both columns; they are null for master file rows.
LINEAGE_COLUMNS = ("file_name", "line_no")

_MAX_CAUSE_LENGTH = 1000


class LoadValidationError(ValueError):
    """Raised when a master file parses successfully but violates the load limits."""


@dataclass(frozen=True)
class LoadLimits:
    """Thresholds a master file must meet before it replaces the stored data. A truncated file often still parses."""

    min_records: int = 0
    max_price: float = float("inf")
    max_skipped_weekdays: float = float("inf")

    def enforce(self, checks: Row) -> None:
        """Raise ``LoadValidationError`` if the load's ``LOAD_CHECKS_TABLE`` row violates any limit."""
        is_violated = {
            "total_records": checks.total_records < self.min_records,
            "max_price": (checks.max_price or 0) > self.max_price,
            "skipped_weekdays": checks.skipped_weekdays > self.max_skipped_weekdays,
        }
        if violations := [
            f"{name} is {checks[name]}" for name in is_violated if is_violated[name]
        ]:
            raise LoadValidationError(f"Outside the limits: {', '.join(violations)}")


def store_clean(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Create or replace the clean table, partitioned by date."""
    with warehouse.drafting() as staging:
        return staging.replace(
            CLEAN_TABLE,
            _prepare_clean_overwrite(staging, raw),
            staging.date_layout,
            from_files=True,
        )


def _prepare_clean_overwrite(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return the rows for a new clean table and reset incremental state, so previously appended files count as new."""
    if not warehouse.is_done(CLEAN_TABLE):
        warehouse.withdraw(APPLIED_FILES_TABLE)
        warehouse.withdraw(PRE_RESTATEMENT_RANKS_TABLE)
        warehouse.withdraw(DAILY_BITMAPS_TABLE)
    if "file_name" not in raw.columns:
        raw = raw.withColumns(
            {
                "file_name": F.lit(None).cast("string"),
                "line_no": F.lit(None).cast("long"),
            }
        )
    return clean_fails(raw).select(*LINEAGE_COLUMNS, *CLEAN_COLUMNS)


def store_rejected(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Create or replace the table of rows rejected during cleaning."""
    return warehouse.replace(REJECTED_TABLE, rejected_fails(raw))


def load_records(
    warehouse: Warehouse, records: DataFrame, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Write typed records to the raw and clean tables, report quality checks for both, and return the clean table.

    Nothing is committed until all tables are written and the limits are met. Check metrics are observed during the
    two writes; only the exact distinct ID counts need a separate scan. The raw write also collects the distribution
    of valid rows across date partitions, which determines whether the clean write needs a shuffle.
    """
    date_col = F.col("settlement_date")
    partition_col = {
        "month_start": F.trunc(date_col, "month"),
        "settlement_date": date_col,
    }[warehouse.date_layout[0]]
    raw_metrics = quality.raw_metrics() | PartitionStats.figures(
        partition_col, rules.is_valid()
    )
    with warehouse.drafting() as staging:
        raw_df, raw_metrics_df = staging.replace_observing(
            RAW_TABLE, records, raw_metrics
        )
        coverage_df = raw_metrics_df.select(*quality.coverage_metrics())
        metrics_row = raw_metrics_df.first()
        limits.enforce(metrics_row)
        partition_stats = PartitionStats(
            *(metrics_row[name] for name in PartitionStats._fields)
        )
        prepared_df = _prepare_clean_overwrite(staging, raw_df)
        clean_metrics = quality.clean_metrics()
        clean_df, clean_metrics_df = staging.replace_observing(
            CLEAN_TABLE,
            prepared_df,
            clean_metrics,
            staging.date_layout,
            from_files=True,
            spread=partition_stats,
        )
        checks = {
            "data_quality_audit": quality.data_quality_audit(raw_df, raw_metrics_df),
            LOAD_CHECKS_TABLE: coverage_df.withColumn(
                "clean_records", clean_metrics_df.select("clean_records").scalar()
            ),
            "integrity_checks": quality.integrity_checks(clean_df, clean_metrics_df),
            "slo_summary": quality.slo_summary(clean_df, clean_metrics_df),
        }
        run_concurrently(
            staging.spark,
            [partial(report, staging, *check) for check in checks.items()],
        )
    return warehouse.read(CLEAN_TABLE)


def reload_master(
    warehouse: Warehouse, path: str, limits: LoadLimits = LoadLimits()
) -> Row:
    """Try to load a master file, and return the audit row appended to ``LOAD_ATTEMPTS_TABLE``.

    ``status`` is either ``loaded`` or ``failed``. On failure, ``cause`` is set and the last good tables stay in use.
    ``loaded_by`` is the number of the latest successful attempt.
    """
    spark, cause = warehouse.spark, None
    try:
        load_records(
            warehouse.for_run(None), master_files.read_master(spark, path), limits
        )
    except (LoadValidationError, PySparkException, Py4JJavaError) as error:
        cause = _extract_error_cause(error)
        log.error(
            "%s was not loaded, and the stored tables stay as they were. %s",
            path,
            cause,
        )

    last_attempt = (
        warehouse.read(LOAD_ATTEMPTS_TABLE).orderBy(F.desc("attempt")).first()
        if warehouse.has(LOAD_ATTEMPTS_TABLE)
        else None
    )
    attempt_number, last_success = (
        (last_attempt.attempt + 1, last_attempt.loaded_by)
        if last_attempt
        else (1, None)
    )
    attempt_df = spark.range(1, numPartitions=1).select(
        F.lit(attempt_number).alias("attempt"),
        F.lit(path).alias("master"),
        F.lit("failed" if cause else "loaded").alias("status"),
        F.lit(last_success if cause else attempt_number).cast("int").alias("loaded_by"),
        F.lit(cause).cast("string").alias("cause"),
    )
    warehouse.append(LOAD_ATTEMPTS_TABLE, attempt_df)
    return attempt_df.first()


def _extract_error_cause(error: Exception) -> str:
    """Extract the reader's error message from Spark's nested exceptions, falling back to the truncated error text."""
    match = re.search(
        r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", str(error), re.DOTALL
    )
    return (match[1] if match else f"{type(error).__name__}: {error}")[
        :_MAX_CAUSE_LENGTH
    ]


def load_deliveries(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load delivered files like ``load_records``, quarantining malformed lines and rejected files instead of failing."""
    with scratch.cached(master_files.parse_deliveries(lines)) as parsed_df:
        warehouse.replace(QUARANTINED_LINES_TABLE, filter_malformed_lines(parsed_df))
        return load_records(warehouse, extract_well_formed_records(parsed_df))


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have an error and must be quarantined."""
    return parsed_df.filter(F.col("fault").isNotNull()).select(
        *LINEAGE_COLUMNS, "line", "fault"
    )


def extract_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from lines that parsed without error."""
    return parsed_df.filter(F.col("fault").isNull()).select(
        *LINEAGE_COLUMNS, *MASTER.names
    )


def publish_master(warehouse: Warehouse, enriched_df: DataFrame) -> DataFrame:
    """Write the enriched notices, export them as a master file and report its summary."""
    stored_df = warehouse.replace(ENRICHED_NOTICES_TABLE, enriched_df)
    steps = [
        lambda: warehouse.export("notice_master", stored_df.select(*MASTER.names)),
        lambda: report(
            warehouse, MASTER_SUMMARY_TABLE, quality.master_summary(stored_df)
        ),
    ]
    run_concurrently(warehouse.spark, steps)
    return stored_df

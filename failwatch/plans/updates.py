"""Incremental jobs that update stored tables. Each is idempotent and safe to rerun after a crash."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import rules
from failwatch.operators import counterparties, health
from failwatch.operators.cleaning import clean_fails
from failwatch.operators.keyed import build_pushdown_filter, supersede, anti_join
from failwatch.operators.notices import get_latest_revisions
from failwatch.plans.loading import (
    APPLIED_FILES_TABLE,
    CLEAN_TABLE,
    LINEAGE_COLUMNS,
    QUARANTINED_LINES_TABLE,
    DAILY_BITMAPS_TABLE,
    PRE_RESTATEMENT_RANKS_TABLE,
    filter_malformed_lines,
    extract_well_formed_records,
)
from failwatch.plans.reporting import DAILY_TABLE, build_tables
from failwatch.plans.rosters import update_bitmaps
from failwatch.schemas import MASTER_KEY
from failwatch.sources import master_files, scratch
from failwatch.sources.warehouse import Warehouse

RESTATEMENT_IMPACT_TABLE = "restatement_impact"
RESTATED_KEYS_TABLE = "restated_keys"
NOTICE_REVISIONS_TABLE = "notice_revisions"
NOTICE_BUCKET_COLUMN = "notice_bucket"

# Bucket by ID range, so that a batch of recent notices reads only a few partitions.
_IDS_PER_BUCKET = 10_000_000
_NUM_NOTICE_BUCKETS = 256


def merge_deliveries(
    warehouse: Warehouse,
    lines: DataFrame,
    beforehand: Callable[[DataFrame], None] | None = None,
) -> None:
    """Upsert late-arriving and restated master records into the clean table by date, ticker and counterparty.

    The latest delivery for each key is kept. Malformed lines and valid records with an incomplete key are quarantined.
    The daily health and bitmap tables are refreshed if they exist. ``beforehand`` is a pre-merge hook that receives
    the rows to be merged.
    """
    has_null_key = F.greatest(*map(F.isnull, MASTER_KEY))
    error_reason = F.coalesce(
        "fault", F.when(rules.is_valid() & has_null_key, "incomplete key")
    )
    with scratch.cached(
        master_files.parse_deliveries(lines).withColumn("fault", error_reason)
    ) as parsed_df:
        warehouse.append_missing(
            QUARANTINED_LINES_TABLE, filter_malformed_lines(parsed_df), LINEAGE_COLUMNS
        )
        updates_df = clean_fails(extract_well_formed_records(parsed_df))
        if beforehand:
            beforehand(updates_df)
        warehouse.merge(
            CLEAN_TABLE,
            updates_df,
            partial(supersede, keys=MASTER_KEY, order=LINEAGE_COLUMNS),
            warehouse.date_layout,
        )
        if warehouse.has(DAILY_TABLE):
            _refresh_daily_metrics(warehouse, updates_df)
        if warehouse.has(DAILY_BITMAPS_TABLE):
            update_bitmaps(warehouse, updates_df)


def restate(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge deliveries and write their impact on each counterparty's monthly metrics and risk rank.

    The pre-merge snapshot is kept until the comparison is written, so an interrupted job reruns against the same baseline.
    """

    def snapshot_metrics(updates_df: DataFrame) -> None:
        warehouse.finish_merge(CLEAN_TABLE)
        affected_df = warehouse.read_partitions(CLEAN_TABLE, updates_df)
        warehouse.replace(
            RESTATED_KEYS_TABLE,
            counterparties.count_upsert_keys(affected_df, updates_df),
        )
        warehouse.replace(
            PRE_RESTATEMENT_RANKS_TABLE,
            counterparties.monthly_rank_metrics(warehouse.read(CLEAN_TABLE)),
        )

    merge_deliveries(
        warehouse,
        lines,
        None if warehouse.has(PRE_RESTATEMENT_RANKS_TABLE) else snapshot_metrics,
    )
    before_df = warehouse.read(PRE_RESTATEMENT_RANKS_TABLE)
    after_df = counterparties.monthly_rank_metrics(warehouse.read(CLEAN_TABLE))
    changes_df = counterparties.restatement_impact(
        before_df, after_df, warehouse.read(RESTATED_KEYS_TABLE)
    )
    impact_df = warehouse.replace(RESTATEMENT_IMPACT_TABLE, changes_df)
    warehouse.withdraw(PRE_RESTATEMENT_RANKS_TABLE)
    return impact_df


def append_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append clean rows from new files to the clean table, and refresh the daily health table and any bitmaps.

    Files are marked as applied only in the last step. If the job is interrupted, the next run reprocesses them,
    appends only the lines not yet stored and refreshes the same dates.
    """
    if warehouse.has(APPLIED_FILES_TABLE):
        lines = anti_join(lines, warehouse.read(APPLIED_FILES_TABLE), ["file_name"])
    with scratch.cached(master_files.parse_deliveries(lines)) as parsed_df:
        warehouse.append_missing(
            QUARANTINED_LINES_TABLE, filter_malformed_lines(parsed_df), LINEAGE_COLUMNS
        )
        updates_df = clean_fails(extract_well_formed_records(parsed_df))
        warehouse.append_missing(
            CLEAN_TABLE, updates_df, LINEAGE_COLUMNS, warehouse.date_layout
        )
        if warehouse.has(DAILY_TABLE):
            _refresh_daily_metrics(warehouse, updates_df)
        else:
            build_tables(warehouse, [DAILY_TABLE])
        if warehouse.has(DAILY_BITMAPS_TABLE):
            update_bitmaps(warehouse, updates_df)
    warehouse.append_missing(
        APPLIED_FILES_TABLE, lines.select("file_name").distinct(), ["file_name"]
    )


def _refresh_daily_metrics(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Re-aggregate only the dates that received rows, then recompute trends from the daily aggregates alone."""
    affected_df = warehouse.read_partitions(CLEAN_TABLE, updates_df).filter(
        build_pushdown_filter(updates_df, "settlement_date")
    )

    def upsert_daily_metrics(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        unchanged_df = anti_join(
            existing_df.select(*new_df.columns), new_df, ["settlement_date"]
        )
        return health.with_trends(unchanged_df.unionByName(new_df))

    warehouse.merge(
        DAILY_TABLE,
        health.with_median_rate(
            health.aggregate_daily_metrics(affected_df), affected_df
        ),
        upsert_daily_metrics,
    )


def upsert_notices(warehouse: Warehouse, notices: DataFrame) -> None:
    """Upsert a batch of notices into the revisions table, ignoring duplicates and stale revisions.

    No files are rewritten: newer revisions are appended, and ``current_notices`` filters out the superseded ones.
    """
    with notice_changes(warehouse, notices) as (new_revisions_df, _):
        append_revisions(warehouse, new_revisions_df)


def current_notices(
    warehouse: Warehouse, table: str = NOTICE_REVISIONS_TABLE
) -> DataFrame:
    """Return the latest stored revision of each notice."""
    return get_latest_revisions(warehouse.read(table).drop(NOTICE_BUCKET_COLUMN))


@contextmanager
def notice_changes(
    warehouse: Warehouse, notices: DataFrame, table: str = NOTICE_REVISIONS_TABLE
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the batch's revisions that are newer than any stored revision, and the stored revisions they supersede.

    The lookup reads only two columns, and prunes buckets and sorted files that cannot contain the batch's IDs.
    """
    with scratch.written(
        _with_bucket(get_latest_revisions(notices)), warehouse.spark
    ) as batch_df:
        existing_df = batch_df.limit(0)
        if warehouse.has(table):
            warehouse.finish_merge(table)
            in_id_range = F.col("notice_id").between(
                *batch_df.agg(F.min("notice_id"), F.max("notice_id")).first()
            )
            existing_df = warehouse.read_partitions(table, batch_df).filter(in_id_range)

        matched_df = existing_df.select(
            "notice_id", F.col("revision").alias("known")
        ).join(batch_df, "notice_id")
        with scratch.written(
            matched_df.filter("revision <= known").select("notice_id"), warehouse.spark
        ) as stale_ids_df:
            new_revisions_df = batch_df.join(stale_ids_df, "notice_id", "left_anti")
            yield new_revisions_df, get_latest_revisions(
                existing_df.join(new_revisions_df, "notice_id", "left_semi")
            )


def append_revisions(
    warehouse: Warehouse,
    new_revisions_df: DataFrame,
    table: str = NOTICE_REVISIONS_TABLE,
) -> None:
    """Append the new revisions yielded by ``notice_changes``."""
    warehouse.append(
        table, new_revisions_df, layout=(NOTICE_BUCKET_COLUMN, "notice_id")
    )


def compact_notices(warehouse: Warehouse, table: str = NOTICE_REVISIONS_TABLE) -> None:
    """Drop superseded revisions by rewriting the buckets that contain them. This saves space without changing results."""
    warehouse.finish_merge(table)
    revised_ids_df = (
        warehouse.read(table)
        .groupBy(NOTICE_BUCKET_COLUMN, "notice_id")
        .count()
        .filter("count > 1")
    )
    warehouse.merge(
        table,
        revised_ids_df.select(NOTICE_BUCKET_COLUMN).distinct(),
        lambda existing_df, _: get_latest_revisions(existing_df),
    )


def _with_bucket(notices: DataFrame) -> DataFrame:
    bucket = F.pmod(
        F.floor(F.col("notice_id") / _IDS_PER_BUCKET), F.lit(_NUM_NOTICE_BUCKETS)
    )
    return notices.withColumn(NOTICE_BUCKET_COLUMN, bucket.cast("int"))

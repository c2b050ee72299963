"""Streaming query over fail notices, which may be revised, reassigned or redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from failwatch.functions import measures, rules
from failwatch.plans.updates import append_revisions, compact_notices, notice_changes
from failwatch.streaming.sinks import WarehouseSinks

NOTICES_TABLE = "live_notices"
TOTALS_TABLE = "live_exposure_totals"
EXPOSURE_TABLE = "live_counterparty_exposure"

_NOTICE_COLUMNS = (
    "notice_id",
    "revision",
    "counterparty_id",
    "quantity_failed",
    "price_usd",
    "settlement_lag_days",
)
_METRIC_COLUMNS = ("notices", "open_notices", "breaches", "shares_failed", "fail_value")
_BATCHES_PER_COMPACTION = 500


def track_exposure(
    notices: DataFrame, sinks: WarehouseSinks, counterparties: DataFrame
) -> list[StreamingQuery]:
    """Incrementally update each counterparty's exposure, counting only the highest revision of every notice.

    Each batch applies a delta to the totals: its latest revisions minus the revisions they supersede. The totals
    record the last applied batch ID and are written before the revisions. This makes a replay after a crash
    idempotent: the batch either recomputes the same delta or detects that it was already applied.
    """
    warehouse = sinks.warehouse

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_delta(totals_df: DataFrame, delta_df: DataFrame) -> DataFrame:
            return _sum_partial_totals(totals_df.unionByName(delta_df)).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )

        warehouse.finish_merge(TOTALS_TABLE)
        is_new_batch = (
            not warehouse.has(TOTALS_TABLE)
            or warehouse.read(TOTALS_TABLE)
            .filter(F.col("batch_id") == batch_id)
            .isEmpty()
        )
        with notice_changes(warehouse, batch_df, NOTICES_TABLE) as (
            latest_df,
            superseded_df,
        ):
            if is_new_batch:
                retractions_df = _aggregate_by_counterparty(superseded_df).withColumns(
                    {metric: -F.col(metric) for metric in _METRIC_COLUMNS}
                )
                delta_df = _aggregate_by_counterparty(latest_df).unionByName(
                    retractions_df
                )
                warehouse.merge(
                    TOTALS_TABLE,
                    delta_df.withColumn("batch_id", F.lit(batch_id)),
                    apply_delta,
                )
            append_revisions(warehouse, latest_df, NOTICES_TABLE)
        warehouse.replace(
            EXPOSURE_TABLE,
            _build_exposure_report(warehouse.read(TOTALS_TABLE), counterparties),
        )
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            compact_notices(warehouse, NOTICES_TABLE)

    return [
        sinks.update_numbered(
            EXPOSURE_TABLE, notices.select(*_NOTICE_COLUMNS), write_batch
        )
    ]


def _aggregate_by_counterparty(notices: DataFrame) -> DataFrame:
    lag = F.col("settlement_lag_days")
    valid_df = notices.filter(rules.has_valid_amounts()).dropna(
        subset="counterparty_id"
    )
    return valid_df.groupBy("counterparty_id").agg(
        measures.records().alias("notices"),
        F.count_if(lag.isNull()).alias("open_notices"),
        F.count_if(lag.between(rules.BREACH_LAG, rules.MAX_LAG)).alias("breaches"),
        F.sum("quantity_failed").alias("shares_failed"),
        measures.market_value_total().alias("fail_value"),
    )


def _sum_partial_totals(partial_totals_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(metric).cast(partial_totals_df.schema[metric].dataType).alias(metric)
        for metric in _METRIC_COLUMNS
    )
    return partial_totals_df.groupBy("counterparty_id").agg(*sums)


def _build_exposure_report(
    totals_df: DataFrame, counterparties: DataFrame
) -> DataFrame:
    return (
        totals_df.filter(F.col("notices") > 0)
        .join(counterparties, "counterparty_id", "left")
        .select("counterparty_id", "counterparty_type", *_METRIC_COLUMNS)
        .withColumn("fail_value", F.col("fail_value").cast("double"))
    )

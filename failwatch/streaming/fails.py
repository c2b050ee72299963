"""Streaming queries over incoming master records."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from failwatch.functions import measures, rules
from failwatch.operators.cleaning import clean_fails, rejected_fails
from failwatch.plans.modelling import saved_model
from failwatch.prediction.features import METADATA_COLUMNS
from failwatch.streaming.sinks import WarehouseSinks

CLEAN_TABLE = "live_clean_fails"
REJECTED_TABLE = "live_rejected_fails"
DAILY_HEALTH_TABLE = "live_daily_health"
BREACH_SCORES_TABLE = "live_breach_scores"

# Rows are partially aggregated before the shuffle, so a few state partitions suffice for any data volume.
_DAILY_STATE_PARTITIONS = 4


def clean_arrivals(events: DataFrame, sinks: WarehouseSinks) -> list[StreamingQuery]:
    """Append valid fails to the live clean table and quarantine invalid ones with their rejection reasons."""
    return [
        sinks.append(CLEAN_TABLE, clean_fails(events), ("month_start",)),
        sinks.append(REJECTED_TABLE, rejected_fails(events)),
    ]


def track_daily_health(
    events: DataFrame, sinks: WarehouseSinks
) -> list[StreamingQuery]:
    """Upsert the totals and compliance status of each settlement date. The state is one aggregate row per date."""
    compliant_count = measures.compliant_count()
    record_count = measures.records()
    valid_df = clean_fails(events).filter(F.col("settlement_date").isNotNull())
    daily_df = valid_df.groupBy("settlement_date").agg(
        record_count.alias("total_fail_records"),
        F.sum("quantity_failed").alias("total_shares_failed"),
        measures.value_total().cast("double").alias("total_fail_value"),
        F.sum("slo_breach").alias("slo_breaches"),
        measures.mean_rate().alias("avg_fail_rate_pct"),
        measures.severity_count("Critical").alias("critical_fails"),
        measures.percent(compliant_count, record_count).alias("slo_compliance_pct"),
        rules.compliance_status(compliant_count, record_count).alias(
            "compliance_status"
        ),
    )
    upsert_batch = partial(
        sinks.warehouse.upsert, DAILY_HEALTH_TABLE, keys=["settlement_date"]
    )
    return [
        replace(sinks, state_partitions=_DAILY_STATE_PARTITIONS).update(
            DAILY_HEALTH_TABLE, daily_df, upsert_batch
        )
    ]


def score_arrivals(events: DataFrame, sinks: WarehouseSinks) -> list[StreamingQuery]:
    """Score the breach risk of every valid fail with the model saved in the warehouse, and append the results."""
    scored_df = saved_model(sinks.warehouse).score(clean_fails(events))
    return [
        sinks.append(
            BREACH_SCORES_TABLE,
            scored_df.select(*METADATA_COLUMNS, "probability", "predicted"),
        )
    ]

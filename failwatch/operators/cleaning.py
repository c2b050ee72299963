"""Split raw fails into the clean fact table and the rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.functions import rules
from failwatch.schemas import MASTER

DERIVED_COLUMNS = (
    "slo_status",
    "fail_severity",
    "week_start",
    "month_start",
    "year",
    "quarter",
)
CLEAN_COLUMNS = (*MASTER.names, *DERIVED_COLUMNS)
REJECTION_REASON_COLUMNS = ("quantity_fault", "price_fault", "lag_fault")


def clean_fails(events: DataFrame) -> DataFrame:
    """Return the valid fails with SLO status, severity and calendar period columns added.

    Source values are trusted: nothing is trimmed, recomputed or deduplicated.
    """
    settlement_date = F.col("settlement_date")
    return events.filter(rules.is_valid()).withColumns(
        {
            "slo_status": rules.slo_status(F.col("settlement_lag_days")),
            "fail_severity": rules.fail_severity(F.col("fail_value_usd")),
            "week_start": F.trunc(settlement_date, "week"),
            "month_start": F.trunc(settlement_date, "month"),
            "year": F.year(settlement_date).cast("long"),
            "quarter": F.quarter(settlement_date).cast("long"),
        }
    )


def rejected_fails(events: DataFrame) -> DataFrame:
    """Return exactly the rows that ``clean_fails`` drops, with all source columns and their rejection reasons."""
    reasons = (
        _rejection_reason(F.col("quantity_failed") > 0, "not_positive"),
        _rejection_reason(F.col("price_usd") > 0, "not_positive"),
        _rejection_reason(rules.has_valid_lag(), "out_of_range"),
    )
    return events.filter(~rules.is_valid().eqNullSafe(True)).withColumns(
        dict(zip(REJECTION_REASON_COLUMNS, reasons))
    )


def _rejection_reason(is_valid: Column, reason: str) -> Column:
    return F.when(is_valid.isNull(), "missing").when(~is_valid, reason)

"""Period-over-period turnover of failing securities and counterparties.

A stable count of failing securities can mean either that the same securities fail week after week or that they keep
changing. Distinguishing the two requires the actual ID sets, which are stored as exact daily bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions.reshape import stack
from failwatch.operators import bitmaps

ENTITY_COLUMNS = ("ticker", "counterparty_id")
BITMAP_KEY = ("month_start", "settlement_date")

_PERIOD_LENGTHS = {
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}
_PERIOD_KEY = ("period", "period_start")


def daily_rosters(clean_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Build bitmaps of the securities and counterparties that failed on each date. Fails with a null date are excluded."""
    dated_df = clean_df.filter(F.col("settlement_date").isNotNull())
    return bitmaps.build(dated_df, BITMAP_KEY, ENTITY_COLUMNS, codes_df)


def period_turnover(daily_bitmaps_df: DataFrame) -> DataFrame:
    """Count the ``failing`` IDs per ``subject`` for each week, month, quarter and year, using only the daily bitmaps.

    Of those, ``persisting`` IDs also failed in the previous calendar period and ``entering`` IDs did not. ``cleared``
    IDs failed in the previous period but not the current one. Null IDs are not counted, and periods with no failing IDs
    are omitted.
    """
    period_bounds = {}
    for period, interval in _PERIOD_LENGTHS.items():
        period_start = F.trunc("settlement_date", period)
        period_bounds[period] = {
            "period_start": period_start,
            "next_start": period_start + F.expr(f"interval {interval}"),
        }
    period_bitmaps_df = bitmaps.union_bitmaps(
        daily_bitmaps_df.select("*", stack("period", period_bounds)),
        [*_PERIOD_KEY, "next_start"],
    )

    bits = F.col("bits")
    empty_bits = F.lit(0).cast("long")
    columns_by_role = {
        "own": {
            "period_start": F.col("period_start"),
            "now": bits,
            "before": empty_bits,
        },
        "next": {
            "period_start": F.col("next_start"),
            "now": empty_bits,
            "before": bits,
        },
    }
    words_df = period_bitmaps_df.select(
        "period",
        F.col("field").alias("subject"),
        "word",
        stack("role", columns_by_role),
    )
    aligned_df = words_df.groupBy(*_PERIOD_KEY, "subject", "word").agg(
        *(F.bit_or(name).alias(name) for name in ("now", "before"))
    )
    current_bits = F.col("now")
    previous_bits = F.col("before")
    counts_df = aligned_df.groupBy(*_PERIOD_KEY, "subject").agg(
        bitmaps.bitmap_cardinality(current_bits).alias("failing"),
        bitmaps.bitmap_cardinality(current_bits.bitwiseAND(previous_bits)).alias(
            "persisting"
        ),
        bitmaps.bitmap_cardinality(
            current_bits.bitwiseAND(F.bitwise_not(previous_bits))
        ).alias("entering"),
        bitmaps.bitmap_cardinality(
            previous_bits.bitwiseAND(F.bitwise_not(current_bits))
        ).alias("cleared"),
    )
    return counts_df.filter("failing > 0")

"""Maintain the daily ID bitmaps used to report turnover without scanning the fails.

An ID's dictionary code never changes, and codes are written before any bitmap that references them. The stored
bitmaps therefore stay consistent if a job is interrupted at any point, and a rerun completes them.
"""

from pyspark.sql import DataFrame

from failwatch.operators import bitmaps, turnover
from failwatch.plans.loading import DAILY_BITMAPS_TABLE
from failwatch.sources.warehouse import Warehouse

BITMAP_CODES_TABLE = "roster_codes"


def build_bitmaps(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Create or replace the daily bitmaps for the full dataset, partitioned by date."""
    return warehouse.replace(
        DAILY_BITMAPS_TABLE,
        _compute_bitmaps(warehouse, clean_df),
        warehouse.date_layout,
    )


def update_bitmaps(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Merge late-arriving fails into their partitions' bitmaps. Restated fails keep their IDs, so no bits need clearing."""

    def merge_bitmaps(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return bitmaps.union_bitmaps(
            existing_df.unionByName(new_df), turnover.BITMAP_KEY
        )

    warehouse.merge(
        DAILY_BITMAPS_TABLE,
        _compute_bitmaps(warehouse, updates_df),
        merge_bitmaps,
        warehouse.date_layout,
    )


def _compute_bitmaps(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    existing_codes_df = (
        warehouse.read(BITMAP_CODES_TABLE)
        if warehouse.has(BITMAP_CODES_TABLE)
        else None
    )
    warehouse.append(
        BITMAP_CODES_TABLE,
        bitmaps.dictionary(clean_df, turnover.ENTITY_COLUMNS, existing_codes_df),
    )
    return turnover.daily_rosters(clean_df, warehouse.read(BITMAP_CODES_TABLE))

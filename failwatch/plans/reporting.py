"""Rebuild the report tables from the clean table and export them as CSV."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, text, windows
from failwatch.operators import bitmaps, counterparties, health, portfolio, root_causes
from failwatch.plans.loading import CLEAN_TABLE
from failwatch.plans.steps import report, run_concurrently
from failwatch.sources import csv_files, scratch
from failwatch.sources.warehouse import Warehouse

DAILY_TABLE = "daily_portfolio_health"
RANKING_TABLE = "counterparty_risk_ranking"
EFFICIENCY_TABLE = "counterparty_efficiency"
SECTORS_TABLE = "sector_fail_analysis"
REASONS_TABLE = "fail_reason_analysis"
ROLLUP_TABLE = "fail_reason_rollup"
ATTRIBUTION_TABLE = "slo_breach_attribution"

# Maps each report name to the intermediate results passed to its operator as keyword arguments.
SharedAggregates = Mapping[str, Mapping[str, DataFrame | None]]


class ReportTable(NamedTuple):
    """A report table's build function and the two columns summed for its control totals."""

    build: Callable[..., DataFrame]
    count_column: str
    value_column: str


HEALTH_TABLES = {
    DAILY_TABLE: ReportTable(
        health.daily_portfolio_health, "total_fail_records", "total_fail_value"
    ),
    RANKING_TABLE: ReportTable(
        counterparties.risk_ranking, "total_fail_events", "fail_value_millions"
    ),
    SECTORS_TABLE: ReportTable(
        portfolio.sector_analysis, "fail_records", "fail_value_m"
    ),
    "threshold_watch_list": ReportTable(
        portfolio.threshold_watch_list, "threshold_events", "total_fail_value_m"
    ),
}
ROOT_CAUSE_TABLES = {
    REASONS_TABLE: ReportTable(
        root_causes.reason_analysis, "occurrences", "fail_value_m"
    ),
    ROLLUP_TABLE: ReportTable(root_causes.reason_rollup, "records", "fail_value_m"),
    "fail_reason_monthly_trend": ReportTable(
        root_causes.reason_monthly_trend, "occurrences", "fail_value_m"
    ),
    ATTRIBUTION_TABLE: ReportTable(
        root_causes.breach_attribution, "total_records", "breach_value_m"
    ),
}
REPORT_TABLES = HEALTH_TABLES | ROOT_CAUSE_TABLES

# The exported tables and their sort orders.
EXPORT_SORT_ORDERS: dict[str, Callable[[], list[Column]]] = {
    DAILY_TABLE: health.oldest_first,
    RANKING_TABLE: counterparties.riskiest_first,
    SECTORS_TABLE: portfolio.largest_sectors_first,
    REASONS_TABLE: root_causes.largest_reasons_first,
}


def compute_shared_aggregates(
    fails_df: DataFrame, table_names: Collection[str]
) -> SharedAggregates:
    """Precompute the aggregates shared by several of the given reports to avoid repeated scans of the fails.

    Subtotals use grouping keys that one of their reports already needs. The security and counterparty subtotals
    contain every ID, so the dictionaries for the distinct counts are built from them.
    """

    def materialize_if_shared(
        aggregate_fn: Callable[[DataFrame], DataFrame], *consumers: str
    ) -> DataFrame | None:
        return (
            scratch.materialize(aggregate_fn(fails_df))
            if sum(name in table_names for name in consumers) > 1
            else None
        )

    steps = [
        partial(
            materialize_if_shared,
            root_causes.segment_subtotals,
            REASONS_TABLE,
            ROLLUP_TABLE,
            ATTRIBUTION_TABLE,
        ),
        partial(
            materialize_if_shared,
            counterparties.counterparty_subtotals,
            RANKING_TABLE,
            EFFICIENCY_TABLE,
            REASONS_TABLE,
        ),
        partial(
            materialize_if_shared,
            portfolio.security_subtotals,
            SECTORS_TABLE,
            RANKING_TABLE,
            REASONS_TABLE,
        ),
    ]
    by_segment_df, by_counterparty_df, by_security_df = run_concurrently(
        fails_df.sparkSession, steps
    )
    ticker_codes_df = combined_codes_df = None
    if by_security_df is not None:
        ticker_codes_df = bitmaps.dictionary(by_security_df, ["ticker"])
        if by_counterparty_df is not None and REASONS_TABLE in table_names:
            combined_codes_df = ticker_codes_df.union(
                bitmaps.dictionary(by_counterparty_df, ["counterparty_id"])
            )
    return {
        RANKING_TABLE: {"subtotals": by_counterparty_df, "codes": ticker_codes_df},
        EFFICIENCY_TABLE: {"subtotals": by_counterparty_df},
        SECTORS_TABLE: {"subtotals": by_security_df},
        REASONS_TABLE: {"subtotals": by_segment_df, "codes": combined_codes_df},
        ROLLUP_TABLE: {"subtotals": by_segment_df},
        ATTRIBUTION_TABLE: {"subtotals": by_segment_df},
    }


def build_tables(
    warehouse: Warehouse,
    table_names: Iterable[str],
    clean_df: DataFrame | None = None,
    shared: SharedAggregates | None = None,
) -> None:
    """Create or replace the given report tables from ``clean_df``, which defaults to the stored clean table."""
    fails_df = warehouse.read(CLEAN_TABLE) if clean_df is None else clean_df
    pending = [name for name in table_names if not warehouse.is_done(name)]
    shared = shared or compute_shared_aggregates(fails_df, pending)

    def build_table(name: str) -> None:
        warehouse.replace(
            name, REPORT_TABLES[name].build(fails_df, **shared.get(name, {}))
        )

    run_concurrently(warehouse.spark, [partial(build_table, name) for name in pending])


def build_health_tables(
    warehouse: Warehouse, shared: SharedAggregates | None = None
) -> None:
    """Rebuild the daily, counterparty, sector and watch-list tables, and report the settlement cycle comparison."""
    steps = [
        lambda: build_tables(warehouse, HEALTH_TABLES, shared=shared),
        lambda: report(
            warehouse,
            "regime_comparison",
            portfolio.regime_comparison(warehouse.read(CLEAN_TABLE)),
        ),
    ]
    run_concurrently(warehouse.spark, steps)


def build_root_cause_tables(
    warehouse: Warehouse, shared: SharedAggregates | None = None
) -> None:
    """Rebuild the reason, rollup, monthly-trend and attribution tables, and report the efficiency scores."""
    efficiency_kwargs = shared[EFFICIENCY_TABLE] if shared else {}
    steps = [
        lambda: build_tables(warehouse, ROOT_CAUSE_TABLES, shared=shared),
        lambda: report(
            warehouse,
            EFFICIENCY_TABLE,
            counterparties.efficiency_scores(
                warehouse.read(CLEAN_TABLE), **efficiency_kwargs
            ),
        ),
    ]
    run_concurrently(warehouse.spark, steps)


def build_all_tables(warehouse: Warehouse) -> None:
    """Rebuild the health and root-cause tables together, which takes fewer scans than building them separately."""
    pending = [
        name
        for name in (*REPORT_TABLES, EFFICIENCY_TABLE)
        if not warehouse.is_done(name)
    ]
    shared = compute_shared_aggregates(warehouse.read(CLEAN_TABLE), pending)
    steps = [
        partial(build_fn, warehouse, shared)
        for build_fn in (build_health_tables, build_root_cause_tables)
    ]
    run_concurrently(warehouse.spark, steps)


def row_counts(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return the row count of each given table."""
    count_dfs = [
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), measures.records().alias("row_count")
        )
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def control_totals(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return the row count and the two control totals of each stored report table."""

    def compute_totals(name: str) -> DataFrame:
        table_spec = REPORT_TABLES[name]
        return warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            measures.records().alias("row_count"),
            F.zeroifnull(F.sum(table_spec.count_column)).alias("count_total"),
            F.zeroifnull(exact.total(F.col(table_spec.value_column), 2))
            .cast("double")
            .alias("value_total"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, table_names))


def export_reports(warehouse: Warehouse) -> None:
    """Export the stored daily, counterparty, sector and reason tables, each as one sorted CSV file."""
    exports = [
        partial(warehouse.export, name, warehouse.read(name), sort_order())
        for name, sort_order in EXPORT_SORT_ORDERS.items()
    ]
    run_concurrently(warehouse.spark, exports)


def list_exported_records(warehouse: Warehouse) -> DataFrame:
    """Read the exported CSV files and return each row's position in its file, first field and record count."""

    def read_export(name: str) -> DataFrame:
        columns = warehouse.read(name).columns
        return csv_files.read_csv_text(
            warehouse.spark, warehouse.export_path(name), columns
        ).select(
            F.lit(name).alias("report"),
            (F.monotonically_increasing_id() + 1).alias("position"),
            text.empty_as_null(F.col(columns[0])).alias("first_field"),
            F.col(REPORT_TABLES[name].count_column).cast("long").alias("records"),
        )

    return reduce(DataFrame.unionByName, map(read_export, EXPORT_SORT_ORDERS))


def publish_monthly_review(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Write the monthly counterparty rankings and export them sorted by month and rank."""
    table_name = "monthly_counterparty_review"
    review_df = warehouse.replace(table_name, counterparties.monthly_review(clean_df))
    warehouse.export(
        table_name,
        review_df.orderBy(
            *windows.asc_nulls_last("month_start", "risk_rank", "counterparty_id")
        ),
    )
    return review_df

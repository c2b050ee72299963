"""End-to-end jobs, each run in a new temporary warehouse. The CLI runs them against a persistent warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.operators import profiling, turnover
from failwatch.operators.cleaning import CLEAN_COLUMNS
from failwatch.plans import (
    analysis,
    dashboard,
    loading,
    modelling,
    reporting,
    rosters,
    updates,
)
from failwatch.plans.steps import run_concurrently
from failwatch.queries.inputs import read_clean
from failwatch.sources import catalog
from failwatch.sources.tables import read_table
from failwatch.sources.warehouse import Warehouse


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every phase from the master file to the dashboard, and return the final summary."""
    warehouse = Warehouse.temporary(spark)
    analysis.run_analysis(warehouse, data_dir)
    return warehouse.read(analysis.SUMMARY)


def resume_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the daily table, resume it to build the remaining tables, and return their row counts."""
    warehouse = Warehouse.temporary(spark)
    master_path = analysis.ensure_master(
        warehouse, read_table(spark, data_dir, "fail_events")
    )
    first_run = analysis.analyze_master(warehouse, master_path, ["load"])
    reporting.build_tables(first_run, [reporting.DAILY_TABLE])

    analysis.run_analysis(
        warehouse, data_dir, phases=analysis.TABLE_PHASES, resume=True
    )
    return reporting.row_counts(
        warehouse, [loading.RAW_TABLE, loading.CLEAN_TABLE, *reporting.REPORT_TABLES]
    )


def load_and_validate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered master files into the raw and clean tables, and return the clean table."""
    return loading.load_deliveries(
        Warehouse.temporary(spark), read_table(spark, data_dir, "master_csv_lines")
    )


def build_health_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four health tables from the stored clean table, and return their control totals."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    reporting.build_health_tables(warehouse)
    return reporting.control_totals(warehouse, reporting.HEALTH_TABLES)


def build_root_cause_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four root-cause tables from the stored clean table, and return their control totals."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    reporting.build_root_cause_tables(warehouse)
    return reporting.control_totals(warehouse, reporting.ROOT_CAUSE_TABLES)


def stored_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, clean and report tables, then register them in a new session and profile their columns."""
    warehouse = Warehouse.temporary(spark)
    loading.load_records(warehouse, read_table(spark, data_dir, "fail_events"))
    reporting.build_tables(warehouse, reporting.REPORT_TABLES)

    new_session = spark.newSession()
    catalog.register_tables(new_session, warehouse.root)
    table_names = loading.RAW_TABLE, loading.CLEAN_TABLE, *reporting.REPORT_TABLES
    tables = {
        name: new_session.table(name).drop(*loading.LINEAGE_COLUMNS)
        for name in table_names
    }
    return warehouse.replace("table_catalog", profiling.profile_tables(tables))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four reports as sorted CSV files, and return the exported records."""
    warehouse = Warehouse.temporary(spark)
    reporting.build_tables(
        warehouse, reporting.EXPORT_SORT_ORDERS, read_clean(spark, data_dir)
    )
    reporting.export_reports(warehouse)
    return reporting.list_exported_records(warehouse)


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the items of the one-page executive dashboard."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    clean_fails = warehouse.read(loading.CLEAN_TABLE)
    steps = [
        lambda: modelling.build_breach_model(warehouse, clean_fails),
        lambda: reporting.build_tables(
            warehouse, [reporting.DAILY_TABLE, reporting.RANKING_TABLE]
        ),
    ]
    run_concurrently(spark, steps)
    return dashboard.build_dashboard(warehouse, clean_fails)


def merge_master_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, upsert the delivered files into it, and return the full table."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    updates.merge_deliveries(warehouse, read_table(spark, data_dir, "master_csv_lines"))
    return warehouse.read(loading.CLEAN_TABLE).select(
        *CLEAN_COLUMNS, F.col("file_name").alias("source_file")
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the clean table, and report changes to monthly metrics and risk ranks."""
    return updates.restate(
        _init_warehouse_with_clean_table(spark, data_dir),
        read_table(spark, data_dir, "master_csv_lines"),
    )


def refresh_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and daily tables, append the delivered files, and return the refreshed daily table."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    reporting.build_tables(warehouse, [reporting.DAILY_TABLE])
    updates.append_deliveries(
        warehouse, read_table(spark, data_dir, "master_csv_lines")
    )
    return warehouse.read(reporting.DAILY_TABLE)


def fail_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily fail bitmaps and compute exact retained, new and cleared counts, from weekly to yearly grain."""
    return turnover.period_turnover(
        rosters.build_bitmaps(Warehouse.temporary(spark), read_clean(spark, data_dir))
    )


def refresh_fail_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and its bitmaps, merge the delivered files into both, and return the updated turnover."""
    warehouse = _init_warehouse_with_clean_table(spark, data_dir)
    rosters.build_bitmaps(warehouse, warehouse.read(loading.CLEAN_TABLE))
    updates.merge_deliveries(warehouse, read_table(spark, data_dir, "master_csv_lines"))
    return turnover.period_turnover(warehouse.read(loading.DAILY_BITMAPS_TABLE))


def _init_warehouse_with_clean_table(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    loading.store_clean(warehouse, read_table(spark, data_dir, "fail_events"))
    return warehouse

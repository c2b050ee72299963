"""Build the dataset for the one-page executive dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.functions.reshape import stack
from failwatch.operators import counterparties, health, portfolio, root_causes
from failwatch.plans.modelling import EVALUATION, IMPORTANCE
from failwatch.plans.reporting import DAILY_TABLE, RANKING_TABLE
from failwatch.plans.steps import report
from failwatch.sources.warehouse import Warehouse

KPI_TABLE = "portfolio_kpis"
DASHBOARD_TABLE = "executive_dashboard"

HEADLINE_METRICS = ("total_fail_value_b", "slo_breach_pct", "post_t1_avg_fail_rate")
TOP_PREDICTORS = 5

_PANEL_COLUMN_TYPES = {
    "position": "long",
    "label": "string",
    "value": "double",
    "feature": "string",
    "model_value": "double",
}


def build_dashboard(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Write one row per dashboard item, using the clean fails and the downstream daily, ranking and model tables.

    The two breach model panels are omitted if the warehouse has no model results.
    """
    kpis_df = report(warehouse, KPI_TABLE, portfolio.portfolio_kpis(clean_df))
    kpi_tiles = {
        position: {"label": F.lit(name), "value": F.col(name)}
        for position, name in enumerate(HEADLINE_METRICS, 1)
    }
    trend_df = health.recent_fail_trend(warehouse.read(DAILY_TABLE))
    top_risk_df = counterparties.risk_matrix(warehouse.read(RANKING_TABLE)).filter(
        "is_top_six"
    )
    panels = [
        _build_panel(
            "kpi",
            kpis_df.select(stack("position", kpi_tiles)),
            label="label",
            value="value",
        ),
        _build_panel(
            "trend", trend_df, label="settlement_date", value="rolling_7d_avg_fail_rate"
        ),
        _build_panel(
            "counterparty",
            top_risk_df,
            label="counterparty_id",
            value="composite_risk_score",
        ),
        _build_panel(
            "reason",
            root_causes.breach_rate_by_reason(clean_df),
            label="fail_reason",
            value="breach_pct",
        ),
    ]
    if warehouse.has(EVALUATION) and warehouse.has(IMPORTANCE):
        predictors_df = warehouse.read(IMPORTANCE).filter(
            F.col("position") <= TOP_PREDICTORS
        )
        panels += [
            _build_panel(
                "auc",
                warehouse.read(EVALUATION).withColumn("position", F.lit(1)),
                model_value="auc",
            ),
            _build_panel(
                "predictor",
                predictors_df,
                feature="feature",
                model_value="mean_abs_shap",
            ),
        ]
    return warehouse.replace(DASHBOARD_TABLE, reduce(DataFrame.unionByName, panels))


def _build_panel(name: str, df: DataFrame, **column_mapping: str) -> DataFrame:
    """Project a DataFrame onto the dashboard schema. Unmapped columns are null."""
    column_mapping["position"] = "position"

    def map_column(column: str) -> Column:
        return (
            (F.col(column_mapping[column]) if column in column_mapping else F.lit(None))
            .cast(_PANEL_COLUMN_TYPES[column])
            .alias(column)
        )

    return df.select(F.lit(name).alias("panel"), *map(map_column, _PANEL_COLUMN_TYPES))

"""The twelve breach model features. Settlement lag defines the label, so it is excluded to avoid target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import measures
from failwatch.functions.reshape import stack
from failwatch.operators.keyed import null_safe_join
from failwatch.operators.ordered import with_running_totals

LABEL = "slo_breach"

# Feature columns in model input order, mapped to their display names in reports.
FEATURES = {
    "fail_rate_pct": "Fail Rate (%)",
    "log_fail_value": "Log(Fail Value)",
    "log_quantity": "Log(Shares Failed)",
    "days_failed_consecutive": "Consecutive Fail Days",
    "price_usd": "Security Price ($)",
    "fail_reason_enc": "Fail Reason",
    "counterparty_enc": "Counterparty ID",
    "cp_type_enc": "Counterparty Type",
    "sector_enc": "Sector",
    "is_large_cap": "Large Cap Flag",
    "is_post_t1": "Post-T+1 Regime",
    "regime_base_mult": "Market Regime",
}

# Categorical columns, mapped to their label-encoded feature columns.
ENCODED_COLUMNS = {
    "fail_reason": "fail_reason_enc",
    "counterparty_id": "counterparty_enc",
    "counterparty_type": "cp_type_enc",
    "sector": "sector_enc",
}

# Columns passed through to scored outputs, and the full set of input columns the model requires.
METADATA_COLUMNS = (
    "settlement_date",
    "ticker",
    "counterparty_id",
    "quantity_failed",
    LABEL,
)
INPUT_COLUMNS = (
    *METADATA_COLUMNS,
    "fail_rate_pct",
    "fail_value_usd",
    "days_failed_consecutive",
    "price_usd",
    "fail_reason",
    "counterparty_type",
    "sector",
    "market_cap_tier",
    "is_post_t1",
    "regime_base_mult",
)

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_CODE = 64


def labelled(fails: DataFrame) -> DataFrame:
    """Filter to fails with a valid breach label (0 or 1)."""
    return fails.filter(F.col(LABEL).isin(0, 1))


def build_label_encoding(fails: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical column's values in code point order, with nulls last.

    Fail reasons are free text and can have high cardinality, so values are neither collected to the driver nor sorted
    in a single task.
    """
    labels = stack(
        "column_name", {column: {"label": F.col(column)} for column in ENCODED_COLUMNS}
    )
    counts = (
        fails.groupBy(*ENCODED_COLUMNS)
        .agg(measures.records().alias("records"))
        .select(labels, "records")
        .groupBy("column_name", "label")
        .agg(F.sum("records").alias("records"))
    )
    indexed = with_running_totals(counts, ["column_name"], [F.asc_nulls_last("label")])
    return indexed.select(
        "column_name",
        (F.col("position") - 1).cast("int").alias("code"),
        "label",
        "records",
    )


def with_features(fails: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the encoded and derived feature columns. Categories missing from ``codes`` are encoded as null.

    Each column's lookup table is broadcast if its estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise the join
    shuffles and splits skewed keys.
    """
    entry_bytes = F.zeroifnull(F.octet_length("label")) + _BYTES_PER_CODE
    lookup_bytes = dict(codes.groupBy("column_name").agg(F.sum(entry_bytes)).collect())
    for column, feature in ENCODED_COLUMNS.items():
        lookup = (
            codes.filter(F.col("column_name") == column)
            .select("label", "code")
            .toDF(column, feature)
        )
        can_broadcast = lookup_bytes.get(column, 0) <= MAX_BROADCAST_BYTES
        fails = null_safe_join(
            fails, F.broadcast(lookup) if can_broadcast else lookup, [column]
        )
    return fails.withColumns(
        {
            "log_fail_value": F.log1p("fail_value_usd"),
            "log_quantity": F.log1p("quantity_failed"),
            "is_large_cap": F.col("market_cap_tier").eqNullSafe("large").cast("int"),
        }
    )

"""Attribution analysis: fail value concentration by security and counterparty, and the drivers of anomalous days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import exact, measures
from failwatch.functions.reshape import stack
from failwatch.operators import ranking
from failwatch.operators.health import DAY_KEY
from failwatch.operators.keyed import null_safe_join
from failwatch.sources import scratch

PAIR_KEY = ("ticker", "counterparty_id")
DIMENSIONS = ("ticker", "counterparty_id", "fail_reason")


def fail_value_concentration(clean: DataFrame) -> DataFrame:
    """Rank each (security, counterparty) pair on the cumulative distribution of positive fail value.

    There may be billions of pairs, and one skewed key may appear in a third of them, so no window is global or
    partitioned by ticker or counterparty. Per-key totals are aggregated separately and joined back.
    """
    positive_fails = clean.filter(F.col("fail_value_usd") > 0).dropna(subset=PAIR_KEY)
    agg_exprs = measures.records().alias("records"), measures.value_total().alias(
        "fail_value"
    )
    pairs = scratch.materialize(positive_fails.groupBy(*PAIR_KEY).agg(*agg_exprs))
    rank_exprs = {
        "value_rank": ranking.rank("fail_value"),
        "value_percentile": ranking.percent_rank("fail_value") * 100,
        "value_quartile": ranking.ntile("fail_value", 4),
        "cumulative_value_pct": ranking.cumulative_percent("fail_value"),
    }
    ranked = ranking.with_ranks(pairs, rank_exprs, ["fail_value"], PAIR_KEY)
    share_cols = {
        "ticker_share_pct": "ticker",
        "counterparty_share_pct": "counterparty_id",
    }
    for share_col, key in share_cols.items():
        key_totals = scratch.materialize(
            pairs.groupBy(key).agg(F.sum("fail_value").alias(share_col))
        )
        ranked = ranked.join(key_totals, key).withColumn(
            share_col, measures.percent(F.col("fail_value"), F.col(share_col))
        )
    return ranked.withColumn("fail_value", F.col("fail_value").cast("double")).select(
        *pairs.columns, *rank_exprs, *share_cols
    )


def attribute_anomalies(
    clean: DataFrame, anomalies: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Decompose each anomalous day's deviation from the baseline mean fail rate by the members of each dimension.

    ``rate_effect`` comes from a member deviating from its own usual rate, and ``mix_effect`` from its usual rate
    differing from the overall baseline. Summed over one dimension's members, the two equal the deviation.
    Null is treated as a member, and a member with no rows on normal days falls back to the overall baseline.

    The fails are scanned once. All normal days form a single group, so little more than a row per member is shuffled.
    """
    anomaly_days = scratch.materialize(
        anomalies.select(*DAY_KEY, F.struct(*DAY_KEY).alias("day"))
    )
    unpivot_expr = stack(
        "dimension", {name: {"member": F.col(name)} for name in dimensions}
    )
    member_totals = scratch.materialize(
        null_safe_join(clean.dropna(subset="fail_rate_pct"), anomaly_days, DAY_KEY)
        .select("day", "fail_rate_pct", unpivot_expr)
        .groupBy("day", "dimension", "member")
        .agg(measures.records().alias("records"), measures.rate_total().alias("rates"))
    )
    normal = member_totals.filter("day is null")
    anomalous = member_totals.filter("day is not null")
    is_first_dim = F.col("dimension") == dimensions[0]
    mean_rate = exact.mean(F.col("rates"), F.col("records"), exact.RATE_PLACES)
    normal_totals = normal.filter(is_first_dim).agg(
        F.sum("rates").alias("rates"), F.sum("records").alias("records")
    )
    day_counts = scratch.materialize(
        anomalous.filter(is_first_dim)
        .groupBy("day")
        .agg(F.sum("records").alias("day_records"))
    )

    member_baselines = normal.select(
        "dimension", "member", mean_rate.alias("usual_rate")
    )
    joined = null_safe_join(
        anomalous.join(day_counts, "day"), member_baselines, ["dimension", "member"]
    )
    baseline_rate = F.col("baseline_rate")
    share = F.col("records") / F.col("day_records")
    usual_rate = F.coalesce("usual_rate", baseline_rate)
    return joined.withColumn(
        "baseline_rate", normal_totals.select(mean_rate).scalar()
    ).select(
        "day.*",
        "dimension",
        "member",
        "records",
        mean_rate.alias("avg_rate"),
        usual_rate.alias("usual_rate"),
        baseline_rate,
        (share * (mean_rate - usual_rate)).alias("rate_effect"),
        (share * (usual_rate - baseline_rate)).alias("mix_effect"),
    )

"""Counterparty risk and settlement efficiency scores.

Ranks are computed on the rounded metrics shown in reports, and scale to any number of counterparties.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import measures, windows
from failwatch.operators import bitmaps, ranking
from failwatch.operators.sifting import bloom_split_by_keys
from failwatch.schemas import MASTER_KEY
from failwatch.sources import scratch

COUNTERPARTY_KEY = ("counterparty_id", "counterparty_type", "counterparty_size")
MONTH_KEY = ("month_start", "counterparty_id")

# Weight of each metric's percent rank in the score.
RISK_WEIGHTS = {
    "fail_value_millions": 0.4,
    "slo_breach_rate_pct": 0.4,
    "avg_fail_rate_pct": 0.2,
}
EFFICIENCY_WEIGHTS = {"avg_lag": 0.35, "avg_fail_rate": 0.35, "slo_breach_pct": 0.3}

_SCORE_COLUMN = "composite_risk_score"
_RANKING_COLUMNS = ("records", "breaches", "fail_value", "rank")


def counterparty_subtotals(clean: DataFrame) -> DataFrame:
    """Pre-aggregate the ``subtotals`` that ``risk_ranking`` and ``efficiency_scores`` can share."""
    rate_measures = "records", "rates", "rated", "lag_days", "breaches", "labelled"
    return measures.compute_subtotals(
        clean,
        COUNTERPARTY_KEY,
        [*rate_measures, "shares", "value", "critical", "longest_streak"],
    )


def risk_ranking(
    clean: DataFrame,
    weights: Mapping[str, float] = RISK_WEIGHTS,
    subtotals: DataFrame | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Rank counterparties by a composite of fail value, breach rate and fail rate, riskiest first.

    The fails' ``subtotals`` and the dictionary ``codes`` of their tickers each spare a scan.
    """
    source_df, get_measure = measures.source(clean, subtotals)
    metrics = source_df.groupBy(*COUNTERPARTY_KEY).agg(
        get_measure("records").alias("total_fail_events"),
        get_measure("shares").alias("total_shares_failed"),
        measures.scaled_value(measures.MILLION, get_measure).alias(
            "fail_value_millions"
        ),
        measures.rounded_mean_rate(get_measure).alias("avg_fail_rate_pct"),
        measures.mean_lag(2, get_measure).alias("avg_settlement_lag"),
        get_measure("breaches").alias("slo_breaches"),
        measures.breach_pct_of_all(get_measure).alias("slo_breach_rate_pct"),
        get_measure("longest_streak").alias("max_consecutive_fails"),
        get_measure("critical").alias("critical_fail_events"),
    )
    distinct_fields = {
        "tickers_affected": "ticker",
        "active_fail_days": "settlement_date",
    }
    metrics = bitmaps.with_distinct_counts(
        metrics,
        clean,
        COUNTERPARTY_KEY,
        distinct_fields,
        after="total_fail_events",
        codes=codes,
    )
    rank_exprs = {
        "rank_by_value": ranking.rank("fail_value_millions"),
        "rank_by_slo_breach": ranking.rank("slo_breach_rate_pct"),
        "rank_by_fail_rate": ranking.rank("avg_fail_rate_pct"),
        "risk_quartile": ranking.ntile("fail_value_millions", 4),
        "risk_percentile": ranking.weighted_percent_rank(
            {"fail_value_millions": 100}, 1
        ),
        _SCORE_COLUMN: ranking.weighted_percent_rank(weights, 4),
    }
    ranked = ranking.with_ranks(
        metrics, rank_exprs, list({**RISK_WEIGHTS, **weights}), COUNTERPARTY_KEY
    )
    return ranked.orderBy(*riskiest_first())


def riskiest_first() -> list[Column]:
    """Return the sort order of the risk ranking: score descending, with ties broken by counterparty key."""
    return [
        F.desc_nulls_last(_SCORE_COLUMN),
        *windows.asc_nulls_last(*COUNTERPARTY_KEY),
    ]


def risk_matrix(ranked: DataFrame) -> DataFrame:
    """Assign each counterparty a risk band, based on fail value alone, and a follow-up priority by risk score."""
    quartile = F.col("risk_quartile")
    band = (
        F.when(quartile == 1, "Highest risk")
        .when(quartile == 2, "Elevated risk")
        .otherwise("Managed risk")
    )
    metric_cols = (
        "fail_value_millions",
        "slo_breach_rate_pct",
        "avg_settlement_lag",
        _SCORE_COLUMN,
    )
    banded = ranked.select(*COUNTERPARTY_KEY, *metric_cols, band.alias("risk_band"))
    rank_exprs = {
        "position": ranking.position(_SCORE_COLUMN),
        "is_top_six": ranking.position(_SCORE_COLUMN) <= 6,
    }
    return ranking.with_ranks(banded, rank_exprs, [_SCORE_COLUMN], COUNTERPARTY_KEY)


def efficiency_scores(
    clean: DataFrame,
    weights: Mapping[str, float] = EFFICIENCY_WEIGHTS,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Score each counterparty's settlement efficiency from 0 to 1 by lag, fail rate and breach rate, best first."""
    keys = ("counterparty_id", "counterparty_type")
    source_df, get_measure = measures.source(clean, subtotals)
    metrics = source_df.groupBy(*keys).agg(
        measures.mean_lag(3, get_measure).alias("avg_lag"),
        measures.rounded_mean_rate(get_measure).alias("avg_fail_rate"),
        measures.breach_pct_of_labelled(get_measure).alias("slo_breach_pct"),
    )
    penalties = {metric: -weight for metric, weight in weights.items()}
    score_exprs = {
        "efficiency_score": ranking.weighted_percent_rank(penalties, 4, base=1)
    }
    scored = ranking.with_ranks(metrics, score_exprs, list(weights), keys)
    ranked = ranking.with_ranks(
        scored,
        {"efficiency_rank": ranking.rank("efficiency_score")},
        list(score_exprs),
        keys,
    )
    return ranked.orderBy(*windows.asc_nulls_last("efficiency_rank", *keys))


def monthly_review(
    clean: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Return the risk ranking for each month, with each counterparty's rank in the previous calendar month."""
    window = Window.partitionBy("counterparty_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_rank = F.when(is_consecutive, F.lag("risk_rank").over(window))
    return _rank_by_month(
        clean, weights, risk_rank=ranking.rank(_SCORE_COLUMN)
    ).withColumn("previous_rank", previous_rank)


def monthly_rank_metrics(
    clean: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Return each counterparty's ``rank`` in the monthly review, along with the underlying unrounded metrics."""
    ranked = _monthly_outcomes(clean, weights, rank=ranking.rank(_SCORE_COLUMN))
    return ranked.withColumn("fail_value", F.col("fail_value").cast("double")).select(
        *MONTH_KEY, *_RANKING_COLUMNS
    )


def backtest_risk_score(
    clean: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Evaluate each month's risk score quartiles (1 is riskiest) against their outcomes in the next calendar month.

    ``breach_capture_pct`` is a quartile's share of all next-month breaches, including those of new counterparties. A
    predictive score captures far more than 25% in its first quartile. Months with no data for the next are omitted.
    """
    monthly = scratch.materialize(
        _monthly_outcomes(
            clean, weights, score_quartile=ranking.ntile(_SCORE_COLUMN, 4)
        )
    )
    outcome = F.struct("score_quartile", "records", "breaches", "fail_value").alias(
        "next"
    )
    next_month = monthly.select(
        F.add_months("month_start", -1).alias("month_start"), "counterparty_id", outcome
    )
    breach_totals = next_month.groupBy("month_start").agg(
        F.sum("next.breaches").alias("all_breaches")
    )
    by_quartile = monthly.join(next_month, list(MONTH_KEY), "left").groupBy(
        "month_start", "score_quartile"
    )
    quartile_outcomes = by_quartile.agg(
        measures.records().alias("counterparties"),
        F.count("next").alias("still_failing"),
        F.count_if(F.col("next.score_quartile") == F.col("score_quartile")).alias(
            "same_quartile"
        ),
        F.zeroifnull(F.sum("next.records")).alias("next_records"),
        F.zeroifnull(F.sum("next.breaches")).alias("next_breaches"),
        F.zeroifnull(F.sum("next.fail_value")).cast("double").alias("next_fail_value"),
    )
    return quartile_outcomes.join(breach_totals, "month_start").select(
        *quartile_outcomes.columns,
        measures.percent(F.col("next_breaches"), F.col("next_records")).alias(
            "next_breach_rate_pct"
        ),
        measures.percent(F.col("next_breaches"), F.col("all_breaches")).alias(
            "breach_capture_pct"
        ),
    )


def count_upsert_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count, per month and counterparty, the incoming keys that are new and those that replace existing rows."""
    keys = incoming.select("month_start", *MASTER_KEY).distinct()
    candidates, _ = bloom_split_by_keys(existing, incoming, MASTER_KEY)
    matched = (
        candidates.join(keys, list(MASTER_KEY), "left_semi")
        .select(*MASTER_KEY, F.lit(1).alias("known"))
        .distinct()
    )
    return (
        keys.join(matched, list(MASTER_KEY), "left")
        .groupBy(*MONTH_KEY)
        .agg(
            F.count_if(F.isnull("known")).alias("new_keys"),
            F.count("known").alias("replaced_keys"),
        )
    )


def restatement_impact(
    before: DataFrame, after: DataFrame, keys: DataFrame
) -> DataFrame:
    """Compare ``monthly_rank_metrics`` before and after a restatement, alongside its ``count_upsert_keys`` counts."""
    versions = {"before": before, "after": after}
    for version, metrics in versions.items():
        keys = keys.join(
            metrics.select(*MONTH_KEY, F.struct(*_RANKING_COLUMNS).alias(version)),
            list(MONTH_KEY),
            "full",
        )
    output_cols = {name: F.col(name) for name in ("new_keys", "replaced_keys")}
    output_cols |= {
        f"{name}_{version}": F.col(version)[name]
        for name in _RANKING_COLUMNS
        for version in versions
    }
    output_cols |= {
        name: F.zeroifnull(expr)
        for name, expr in output_cols.items()
        if not name.startswith("rank")
    }
    return keys.withColumns(output_cols).select(*MONTH_KEY, *output_cols)


def _monthly_outcomes(
    clean: DataFrame, weights: Mapping[str, float], **rank_exprs: Column
) -> DataFrame:
    breaches = F.count_if(F.col("slo_breach") == 1).alias("breaches")
    fail_value = F.zeroifnull(measures.value_total()).alias("fail_value")
    return _rank_by_month(
        clean, weights, breaches, fail_value, **rank_exprs
    ).withColumnRenamed("total_fail_events", "records")


def _rank_by_month(
    clean: DataFrame,
    weights: Mapping[str, float],
    *extra_aggs: Column,
    **rank_exprs: Column,
) -> DataFrame:
    """Aggregate the monthly metrics and ``extra_aggs``, then add the risk score and ``rank_exprs`` over that score."""
    metrics = (
        clean.dropna(subset=MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            measures.records().alias("total_fail_events"),
            measures.scaled_value(measures.MILLION).alias("fail_value_millions"),
            measures.breach_pct_of_all().alias("slo_breach_rate_pct"),
            measures.rounded_mean_rate().alias("avg_fail_rate_pct"),
            *extra_aggs,
        )
    )
    rank_kwargs = {"keys": ["counterparty_id"], "within": ["month_start"]}
    scored = ranking.with_ranks(
        metrics,
        {_SCORE_COLUMN: ranking.weighted_percent_rank(weights, 4)},
        list(weights),
        **rank_kwargs,
    )
    return ranking.with_ranks(scored, rank_exprs, [_SCORE_COLUMN], **rank_kwargs)

"""Binary classification metrics for breach scores. Scored input must have a 0/1 ``label`` and a non-null ``score``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import rules, windows
from failwatch.functions.reshape import stack
from failwatch.operators.ordered import with_running_totals
from failwatch.prediction.features import LABEL, labelled

CUTOFF = 0.5

# Columns used as single-feature baselines for the model.
BASELINE_COLUMNS = (
    "fail_rate_pct",
    "fail_value_usd",
    "quantity_failed",
    "days_failed_consecutive",
    "price_usd",
    "is_post_t1",
    "regime_base_mult",
)
RECALL_TARGETS_PCT = (70, 80, 90, 95)

# Confusion matrix cell names, keyed by (actual, predicted) class.
_CONFUSION_CELLS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (0, 0): "true_negatives",
    (1, 0): "false_negatives",
}
_METRICS = ("precision", "recall", "f1")
_RANK_ERROR = 0.001


def model_scores(scored_df: DataFrame) -> DataFrame:
    """Filter model output to labelled fails and add the ``label`` and ``score`` columns."""
    return labelled(scored_df).withColumns(
        {"label": F.col(LABEL), "score": F.col("probability")}
    )


def benchmark_scores(
    clean_df: DataFrame, benchmark_pct: float = rules.BENCHMARK_PCT
) -> DataFrame:
    """Compute the heuristic baseline a model must beat: the score exceeds 0.5 when the fail rate exceeds the benchmark."""
    fail_rate = F.col("fail_rate_pct")
    return (
        labelled(clean_df)
        .filter(fail_rate >= 0)
        .withColumns(
            {"label": F.col(LABEL), "score": fail_rate / (fail_rate + benchmark_pct)}
        )
    )


def confusion_counts(scored_df: DataFrame, threshold: float = CUTOFF) -> DataFrame:
    """Return the confusion matrix counts as one row. A score above the threshold predicts a breach."""
    prediction = (F.col("score") > threshold).cast("int")
    return scored_df.agg(
        *(
            F.count_if((F.col("label") == actual) & (prediction == predicted)).alias(
                name
            )
            for (actual, predicted), name in _CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` into one row per confusion matrix cell."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("records"),
        )
        for (actual, predicted), name in sorted(_CONFUSION_CELLS.items())
    ]
    return counts_df.select(F.inline(F.array(*cells)))


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy from ``confusion_counts``."""
    negative = _class_metrics(0)
    positive = _class_metrics(1)
    support = negative["support"] + positive["support"]
    macro_avg = {
        metric: (negative[metric] + positive[metric]) / 2 for metric in _METRICS
    }
    weighted_avg = {
        metric: _safe_divide(
            negative[metric] * negative["support"]
            + positive[metric] * positive["support"],
            support,
        )
        for metric in _METRICS
    }
    report_rows = {
        "0": negative,
        "1": positive,
        "macro avg": {**macro_avg, "support": support},
        "weighted avg": {**weighted_avg, "support": support},
    }
    return counts_df.select(
        stack("class_label", report_rows), _accuracy().alias("accuracy")
    )


def with_breach_metrics(counts_df: DataFrame) -> DataFrame:
    """Add breach-class precision, recall and F1, and overall accuracy, to ``confusion_counts``."""
    breach_metrics = _class_metrics(1)
    return counts_df.withColumns(
        {
            **{metric: breach_metrics[metric] for metric in _METRICS},
            "accuracy": _accuracy(),
        }
    )


def counts_by_threshold(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count positives and negatives per group and distinct score, with group totals and running totals by descending score."""
    counts_df = scored_df.groupBy(*keys, "score").agg(*_class_counts())
    return with_running_totals(
        counts_df, keys, [F.desc("score")], ["positives", "negatives"]
    )


def roc_curve(threshold_counts_df: DataFrame) -> DataFrame:
    """Compute the exact ROC curve from ``counts_by_threshold``, starting at position 0 with no alerts."""
    total_columns = ("total_positives", "total_negatives")
    origin_df = threshold_counts_df.agg(
        *(F.max(column).alias(column) for column in total_columns)
    )
    true_positives = F.zeroifnull("running_positives")
    false_positives = F.zeroifnull("running_negatives")
    return threshold_counts_df.unionByName(origin_df, allowMissingColumns=True).select(
        F.zeroifnull("position").alias("position"),
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "total_positives").alias("tpr"),
        F.try_divide(false_positives, "total_negatives").alias("fpr"),
    )


def roc_auc(threshold_counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC from ``counts_by_threshold``.

    This is the probability that a positive scores above a negative, with ties counting as half.
    """
    doubled_concordant_pairs = F.col("negatives").cast("decimal(18,0)") * (
        F.col("running_positives") * 2 - F.col("positives")
    )
    positives = F.zeroifnull(F.sum("positives"))
    negatives = F.zeroifnull(F.sum("negatives"))
    return threshold_counts_df.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum(doubled_concordant_pairs).cast("double"), positives * 2.0 * negatives
        ).alias("auc"),
    )


def baseline_aucs(
    clean_df: DataFrame, columns: Sequence[str] = BASELINE_COLUMNS
) -> DataFrame:
    """Compute the ROC AUC of each numeric column used as a score. An all-null column still gets a row."""
    keys = ["score_column"]
    stacked_scores = stack(
        "score_column",
        {column: {"score": F.col(column).cast("double")} for column in columns},
    )
    scored_df = (
        labelled(clean_df)
        .select(F.col(LABEL).alias("label"), stacked_scores)
        .filter(F.col("score").isNotNull())
    )
    column_names_df = clean_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("score_column")
    )
    return roc_auc(
        counts_by_threshold(scored_df, keys).unionByName(
            column_names_df, allowMissingColumns=True
        ),
        keys,
    )


def recall_cutoffs(
    scored_df: DataFrame,
    keys: Sequence[str],
    recall_targets_pct: Sequence[int] = RECALL_TARGETS_PCT,
) -> DataFrame:
    """Find the highest threshold that meets each recall target per group, with its alert count and precision."""
    true_positives = F.col("running_positives")
    total_positives = F.col("total_positives")
    alerts = true_positives + F.col("running_negatives")
    scaled_target = F.col("target_recall_pct") * total_positives
    return (
        counts_by_threshold(scored_df, keys)
        .withColumn("target_recall_pct", F.explode(F.lit(list(recall_targets_pct))))
        .filter(
            (true_positives * 100 >= scaled_target)
            & ((true_positives - F.col("positives")) * 100 < scaled_target)
        )
        .select(
            *keys,
            "target_recall_pct",
            F.col("score").alias("threshold"),
            alerts.alias("alerts"),
            true_positives.alias("caught"),
            (true_positives / alerts).alias("precision"),
            (true_positives / total_positives).alias("recall"),
        )
    )


def approx_roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC curve at approximate alert rates of 1% to 100%, without a global sort of the rows.

    The first pass estimates the thresholds, and the second counts exactly how many rows of each class meet them.
    """
    thresholds = scored_df.approxQuantile(
        "score", [1 - pct / 100 for pct in range(1, 101)], _RANK_ERROR
    )
    range_df = scored_df.sparkSession.range(1, len(thresholds) + 1, numPartitions=1)
    all_bins_df = range_df.select(F.col("id").cast("int").alias("alert_pct"))
    binned_df = scored_df.select(
        "label",
        (_count_thresholds_above(F.col("score"), thresholds) + 1).alias("alert_pct"),
    )
    counts_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("alert_pct")
        .agg(*_class_counts())
    )

    def cumulative_rate(count_column: str) -> Column:
        window = Window.orderBy("alert_pct")
        return F.try_divide(
            F.sum(count_column).over(windows.cumulative_frame(window)),
            F.sum(count_column).over(windows.unbounded_frame(window)),
        )

    threshold = F.element_at(
        F.lit(thresholds).cast("array<double>"), F.col("alert_pct")
    )
    return counts_df.select(
        "alert_pct",
        threshold.alias("threshold"),
        cumulative_rate("positives").alias("tpr"),
        cumulative_rate("negatives").alias("fpr"),
    )


def _count_thresholds_above(
    score: Column, thresholds: Sequence[float], offset: int = 0
) -> Column:
    """Count the thresholds above a score using binary search. The thresholds must be in descending order."""
    if not thresholds:
        return F.lit(offset)
    mid = len(thresholds) // 2
    count_if_below = _count_thresholds_above(
        score, thresholds[mid + 1 :], offset + mid + 1
    )
    return F.when(
        score >= thresholds[mid],
        _count_thresholds_above(score, thresholds[:mid], offset),
    ).otherwise(count_if_below)


def _class_counts() -> tuple[Column, Column]:
    return F.count_if(F.col("label") == 1).alias("positives"), F.count_if(
        F.col("label") == 0
    ).alias("negatives")


def _class_metrics(label: int) -> dict[str, Column]:
    tp, fn, fp = (
        F.col(_CONFUSION_CELLS[cell])
        for cell in ((label, label), (label, 1 - label), (1 - label, label))
    )
    return {
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1": _safe_divide(tp * 2, tp * 2 + fp + fn),
        "support": tp + fn,
    }


def _accuracy() -> Column:
    return _safe_divide(
        F.col("true_positives") + F.col("true_negatives"),
        sum(map(F.col, _CONFUSION_CELLS.values())),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))

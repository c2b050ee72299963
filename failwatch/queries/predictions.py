"""Queries for the breach model and the baselines it is evaluated against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.functions import rules
from failwatch.plans import modelling
from failwatch.prediction import (
    evaluation,
    explanation,
    features,
    model,
    monitoring,
    splitting,
)
from failwatch.prediction.features import METADATA_COLUMNS
from failwatch.prediction.settings import Settings
from failwatch.queries.inputs import read_clean, read_enriched_notices
from failwatch.sources import scratch
from failwatch.sources.warehouse import Warehouse


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label encoding table for the model's four categorical columns."""
    return features.build_label_encoding(read_clean(spark, data_dir))


def breach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the twelve model features for each clean fail."""
    clean_fails = read_clean(spark, data_dir)
    codes = scratch.materialize(features.build_label_encoding(clean_fails))
    return features.with_features(clean_fails, codes).select(
        *METADATA_COLUMNS, *features.FEATURES
    )


def breach_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's quarterly drift against all prior quarters, to indicate when to retrain."""
    return monitoring.feature_drift(breach_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible, stratified 80/20 train/test split, with training weights for class imbalance."""
    split = splitting.stratified_split(
        read_clean(spark, data_dir).select(*features.INPUT_COLUMNS)
    )
    return split.rows.select(*METADATA_COLUMNS, "split", "weight")


def train_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and score both the training and holdout sets."""
    trained_model, dataset = model.train(read_clean(spark, data_dir))
    return trained_model.score(dataset).select(
        *METADATA_COLUMNS, "split", "probability", "predicted"
    )


def breach_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and evaluate it on the holdout set."""
    return modelling.evaluate(
        Warehouse.temporary(spark), *model.train(read_clean(spark, data_dir))
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and decompose each fail's score into per-feature SHAP values."""
    explanations = explanation.explain(*model.train(read_clean(spark, data_dir)))
    return explanations.select(
        *METADATA_COLUMNS, "split", "probability", "base_value", "shap_values"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and rank its features by mean SHAP contribution on the holdout set."""
    return modelling.rank_features(
        Warehouse.temporary(spark), *model.train(read_clean(spark, data_dir))
    )


def score_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the breach model, then load it to score notices, including open ones, for early warning."""
    warehouse = Warehouse.temporary(spark)
    modelling.train_and_save(warehouse, read_clean(spark, data_dir))
    notices = read_enriched_notices(spark, data_dir).filter(rules.has_valid_amounts())
    scored = modelling.saved_model(warehouse).score(notices)
    return scored.select(
        "notice_id",
        "ticker",
        "counterparty_id",
        "settlement_lag_days",
        "probability",
        "predicted",
    )


def breach_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest quarter with a model trained only on earlier data."""
    return model.backtest(read_clean(spark, data_dir)).select(
        *METADATA_COLUMNS, "probability", "predicted"
    )


def breach_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model with early stopping on ROC AUC, and return the per-round learning curve."""
    settings = Settings(stop_on="auc")
    return monitoring.learning_curve(
        *model.train(read_clean(spark, data_dir), settings), settings.max_rounds
    )


def breach_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and list every split and leaf with its node statistics, for model review."""
    trained_model, _ = model.train(read_clean(spark, data_dir))
    return monitoring.tree_listing(trained_model)


def breach_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the breach model and compare predicted probabilities with observed breach rates on the holdout set."""
    return monitoring.calibration(*model.train(read_clean(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each numeric column as a univariate breach predictor."""
    return evaluation.baseline_aucs(read_clean(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the benchmark rule."""
    return evaluation.roc_curve(
        evaluation.counts_by_threshold(_benchmark_scores(spark, data_dir))
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 100-point ROC curve of the benchmark rule, without a sort."""
    return evaluation.approx_roc_curve(_benchmark_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the benchmark rule's breach predictions."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(_benchmark_scores(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision, recall and F1 score of the benchmark rule."""
    return evaluation.classification_report(
        evaluation.confusion_counts(_benchmark_scores(spark, data_dir))
    )


def recall_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score cutoffs at which the benchmark rule reaches 70% to 95% recall, per counterparty type."""
    scores = _benchmark_scores(spark, data_dir).filter(
        F.col("counterparty_type").isNotNull()
    )
    return evaluation.recall_cutoffs(scores, ["counterparty_type"])


def _benchmark_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.benchmark_scores(read_clean(spark, data_dir))

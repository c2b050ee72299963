"""Per-record SHAP values and global feature importance for the breach model."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import windows
from failwatch.functions.reshape import stack
from failwatch.prediction.ensembles import feature_matrix, feature_values, linked
from failwatch.prediction.features import FEATURES
from failwatch.prediction.model import BreachModel
from failwatch.prediction.shapley import (
    expected_value,
    shapley_values,
    precompute_shapley_tables,
)


def explain(model: BreachModel, fails_df: DataFrame) -> DataFrame:
    """Score fails and add ``base_value`` and twelve ``shap_values``, which together sum to the score's log-odds.

    The trees are serialized to tasks with their precomputed lookup tables, whose size depends only on the
    hyperparameters: 6 MB for 300 trees of depth 5.
    """
    trees = list(map(linked, model.trees))
    for tree in trees:
        precompute_shapley_tables(tree)
    num_features = len(FEATURES)

    @F.arrow_udf("array<double>")
    def compute_shap_values(batch: pa.Array) -> pa.Array:
        shap_matrix = shapley_values(trees, feature_matrix(batch))
        return pa.FixedSizeListArray.from_arrays(
            shap_matrix.ravel(), num_features
        ).cast(pa.list_(pa.float64()))

    base_value = F.lit(float(sum(map(expected_value, trees))))
    return model.score(fails_df).withColumns(
        {"base_value": base_value, "shap_values": compute_shap_values(feature_values())}
    )


def feature_importance(explained_df: DataFrame) -> DataFrame:
    """Rank the features by mean absolute SHAP value."""
    columns_by_feature = {
        name: {
            "display_label": F.lit(label),
            "mean_abs_shap": F.zeroifnull(F.avg(F.abs(F.col("shap_values")[index]))),
        }
        for index, (name, label) in enumerate(FEATURES.items())
    }
    position = windows.position(F.desc("mean_abs_shap"), F.asc("feature"))
    return explained_df.select(stack("feature", columns_by_feature)).withColumn(
        "position", position
    )

"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Fitting takes one shuffle to deduplicate the vectors, then three passes over the distinct ones: for the mean, for the
covariance, and for the covariance of the whitened vectors, which validates the result. In each pass a task aggregates
its own partition and emits a single matrix. The leading eigenvectors of the covariance are computed by ``feast``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize
from failwatch.llm.feast import leading_eigenpairs
from failwatch.llm.words import lengths_to_offsets
from failwatch.sources.outputs import VersionedOutput

# The covariance matrix is collected and broadcast, and takes 128 MB at this dimension.
MAX_DIMENSION = 4096

_VALUES_PER_BATCH = 2**21

_SCALAR_FIELDS = {
    "count": pa.int64(),
    "total_variance": pa.float64(),
    "identity_error": pa.float64(),
}
_ARRAY_FIELDS = dict.fromkeys(("sums", "variances", "axes"), pa.list_(pa.float64()))
_MODEL_COLUMNS = [*_SCALAR_FIELDS, *_ARRAY_FIELDS]


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors, whose element-wise sum is ``sums``."""

    count: int
    sums: np.ndarray
    # The covariance's trace, its leading eigenvalues in descending order, and their unit eigenvectors as columns.
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray
    # Maximum absolute difference between the measured covariance of the whitened vectors and the identity matrix.
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` column. It is null where ``embedding`` is invalid or has the wrong length."""
        mean = self.sums / max(self.count, 1)
        n_components = len(self.variances)
        broadcast_projection = embeddings.sparkSession.sparkContext.broadcast(
            self.axes / np.sqrt(self.variances)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            components = (
                _to_numpy_matrix(vectors.drop_null(), len(mean)) - mean
            ) @ broadcast_projection.value
            return pa.ListArray.from_arrays(
                lengths_to_offsets(not_null * n_components),
                components.ravel(),
                mask=pc.is_null(vectors),
            )

        is_valid = _is_valid_embedding() & (F.size("embedding") == len(mean))
        return embeddings.withColumn(
            "whitened", whiten(F.when(is_valid, F.col("embedding")))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for use on future vectors, since refitting would project them into a different space."""
        row = {
            name: [value.ravel() if name in _ARRAY_FIELDS else value]
            for name, value in vars(self).items()
        }
        with VersionedOutput(spark, path, _MODEL_COLUMNS).replacing() as version:
            spark.createDataFrame(
                pa.table(row, pa.schema(_SCALAR_FIELDS | _ARRAY_FIELDS))
            ).write.parquet(version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model that ``save`` committed to ``path``. The round trip is bit-exact."""
        if (version := VersionedOutput(spark, path, _MODEL_COLUMNS).current()) is None:
            raise FileNotFoundError(f"{path} holds no finished whitening.")
        row = spark.read.parquet(version).toArrow()
        sums, variances, axes = (
            row[name][0].values.to_numpy() for name in _ARRAY_FIELDS
        )
        scalars = {name: row[name][0].as_py() for name in _SCALAR_FIELDS}
        return cls(
            sums=sums,
            variances=variances,
            axes=axes.reshape(len(sums), len(variances)),
            **scalars,
        )


def fit(embeddings: DataFrame, n_components: int) -> WhiteningModel:
    """Fit up to ``n_components`` components on the distinct values of ``embedding``, an array of any numeric type.

    Vectors are deduplicated so that copies of a page cannot dominate a component. Covariances are population
    covariances and are centred before multiplying, so a large common offset causes no loss of precision.

    Vectors that are null, empty or contain a null or non-finite element are skipped. If lengths differ, the length
    with the most distinct vectors is used, with ties going to the longest. Zero-variance directions cannot be whitened,
    so the model may have fewer components, and has none for a single vector or empty input. No other column is read.
    """
    if n_components < 1:
        raise ValueError("At least one component must be asked for.")
    vectors = materialize(
        embeddings.filter(_is_valid_embedding()).select("embedding").distinct()
    )
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimension")
    ).first() or (0, 0)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors may have at most {MAX_DIMENSION} entries, and these have {dimension}."
        )
    vectors = vectors.filter(F.size("embedding") == dimension)

    sums = _sum_block_statistic(vectors, dimension, lambda block: block.sum(axis=0))
    mean = sums / count
    covariance = (
        _sum_block_statistic(
            vectors, dimension, lambda block: _gram_matrix(block - mean)
        )
        / count
    )
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "The squares of these vectors' entries exceed double precision."
        )
    variances, axes = leading_eigenpairs(
        embeddings.sparkSession, covariance, n_components
    )

    projection = axes / np.sqrt(variances)
    whitened_cov = (
        _sum_block_statistic(
            vectors, dimension, lambda block: _gram_matrix((block - mean) @ projection)
        )
        / count
    )
    identity_error = np.abs(whitened_cov - np.eye(len(variances))).max(initial=0)
    return WhiteningModel(
        count, sums, float(covariance.trace()), variances, axes, float(identity_error)
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return is_finite & (F.size("embedding") > 0)


def _to_numpy_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), dimension)
    )


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix


def _sum_block_statistic(
    vectors: DataFrame, dimension: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum an additive statistic over blocks of rows. Per-partition sums are merged element-wise in a shuffle."""
    shape = statistic(np.zeros((0, dimension))).shape
    block_size = _VALUES_PER_BATCH // max(dimension, 1)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), block_size):
                total += statistic(
                    _to_numpy_matrix(
                        batch["embedding"][start : start + block_size], dimension
                    )
                )
        yield pa.record_batch(
            {"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()}
        )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)

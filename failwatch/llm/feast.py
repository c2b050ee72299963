"""Compute the leading eigenpairs of a covariance matrix by FEAST contour integration (Polizzi, 2009).

Inertia counts slice the top of the spectrum into intervals, each solved by one task. The task integrates the resolvent
around its interval to project a block of vectors onto the enclosed eigenspace, then extracts the eigenpairs by
Rayleigh-Ritz. It converges only when the number of eigenpairs matches the inertia counts at the interval's endpoints.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Relative to the matrix norm. Smaller eigenvalues are indistinguishable from rounding error and are treated as zero.
NOISE_FLOOR = 1e-12

_PAIRS_PER_INTERVAL = 8
_CUTS_PER_OCTAVE = 256
# Nodes on the upper half of the circle. At twice the radius they damp an eigenvector by 2 ** -16 per iteration.
_QUADRATURE_NODES = 8
_MAX_PASSES = 30
_MACHINE_EPSILON = np.finfo(np.float64).eps


class SpectralInterval(NamedTuple):
    """An interval that contains ``count`` eigenvalues, or ``nearby`` eigenvalues when expanded to twice its width."""

    low: float
    high: float
    count: int
    nearby: int


class InertiaCounter:
    """Counts the eigenvalues above any shift without computing them.

    By Sylvester's law of inertia, the count equals the number of positive pivots in the LDL factorization of the
    shifted matrix. Householder reflections first reduce the matrix to tridiagonal form, where the pivots are
    numerically stable and take one step per row.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self._rows = []
        off_diagonal = 0.0
        while len(submatrix):
            self._rows.append((submatrix[0, 0], off_diagonal**2))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal = np.linalg.norm(reflector)
            if off_diagonal > _MACHINE_EPSILON**2:
                reflector[0] += np.copysign(off_diagonal, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update = 2 * (update - (reflector @ update) * reflector)
                submatrix -= np.column_stack([reflector, update]) @ np.stack(
                    [update, reflector]
                )

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues above each shift."""
        pivots = np.ones_like(shifts)
        counts = np.zeros(shifts.shape, np.int64)
        for diagonal, squared_off_diagonal in self._rows:
            pivots = diagonal - shifts - squared_off_diagonal / pivots
            pivots[np.abs(pivots) < _MACHINE_EPSILON**4] = -(_MACHINE_EPSILON**4)
            counts += pivots > 0
        return counts


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues above the noise floor, largest first, and their unit eigenvectors as columns.

    The largest-magnitude entry of each vector is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace.
    """
    max_abs = np.abs(covariance).max(initial=0)
    if not max_abs:
        return np.zeros(0), np.zeros((len(covariance), 0))
    norm = max_abs * np.linalg.norm(covariance / max_abs)
    intervals = slice_spectrum(covariance / norm, k)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / norm)

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = find_eigenpairs_in_interval(
                broadcast_matrix.value, intervals[interval_id]
            )
            yield pa.record_batch({"value": values, "vector": list(vectors.T)})

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    pairs = sorted(
        tasks.mapInArrow(
            solve_partition, "value double, vector array<double>"
        ).collect(),
        reverse=True,
    )[:k]
    broadcast_matrix.destroy()
    values, vectors = map(np.array, zip(*pairs))
    return values * norm, vectors.T * np.sign(
        vectors[np.arange(len(pairs)), np.abs(vectors).argmax(axis=1)]
    )


def slice_spectrum(matrix: np.ndarray, k: int) -> list[SpectralInterval]:
    """Return intervals covering the ``k`` largest eigenvalues of a unit-norm matrix, plus any clustered with the last.

    Cut points are placed only where no eigenvalue is close, so rounding cannot move one across a boundary. Each
    interval spans about an octave at most, which keeps the many small eigenvalues far outside its contour.
    """
    inertia = InertiaCounter(matrix)
    grid = np.geomspace(2, NOISE_FLOOR, round(-np.log2(NOISE_FLOOR) * _CUTS_PER_OCTAVE))
    margin = np.maximum(grid * 1e-5, NOISE_FLOOR / 100)
    counts = inertia.above(grid + margin)
    is_in_gap = counts == inertia.above(grid - margin)
    cuts, counts = grid[is_in_gap], counts[is_in_gap]

    intervals, num_covered = [], 0
    while num_covered < min(k, counts[-1]):
        high_index = np.searchsorted(counts, num_covered, "right") - 1
        count_limit_index = np.searchsorted(
            counts, min(num_covered + _PAIRS_PER_INTERVAL, k, counts[-1])
        )
        octave_limit_index = max(
            np.searchsorted(-cuts, -cuts[high_index] / 2), high_index + 1
        )
        low_index = np.searchsorted(
            counts, counts[min(count_limit_index, octave_limit_index)]
        )
        low, high = cuts[low_index], cuts[high_index]
        outer_counts = inertia.above(
            np.array([low - (high - low) / 2, high + (high - low) / 2])
        )
        intervals.append(
            SpectralInterval(
                low,
                high,
                int(counts[low_index] - num_covered),
                int(outer_counts[0] - outer_counts[1]),
            )
        )
        num_covered = counts[low_index]
    return intervals


def apply_spectral_projector(
    matrix: np.ndarray, interval: SpectralInterval, block: np.ndarray
) -> np.ndarray:
    """Project a block of vectors onto an interval's eigenspace, using the trapezoid rule on a circular contour.

    The solves on the lower half of the circle are skipped because they are conjugates of those on the upper half.
    """
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    return (
        sum(
            (
                offset * np.linalg.solve((centre + offset) * identity - matrix, block)
            ).real
            for offset in node_offsets
        )
        / _QUADRATURE_NODES
    )


def find_eigenpairs_in_interval(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenpairs of a unit-norm matrix in an interval. Raise unless exactly ``interval.count`` converge."""
    block = np.random.default_rng(0).normal(
        size=(len(matrix), min(interval.nearby + 2, len(matrix)))
    )
    tolerance = max(len(matrix), 32) * _MACHINE_EPSILON
    previously_converged = False
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(apply_spectral_projector(matrix, interval, block)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
        is_found = (
            (interval.low < values)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        # The tolerance is relative to the largest eigenvalue, so run one extra iteration to refine the small ones.
        if previously_converged and is_found.sum() == interval.count:
            return values[is_found], block[:, is_found]
        previously_converged = is_found.sum() == interval.count
    raise ArithmeticError(
        f"Contour integration found {is_found.sum()} of the eigenvalues of {interval}."
    )

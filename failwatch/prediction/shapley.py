"""Path-dependent Tree SHAP (Lundberg, Erion and Lee, 2018), vectorized over a batch of rows within a single task.

A leaf's contribution to a row's Shapley values depends only on the row's decision pattern: the branch it would take at
each split on the path to that leaf. There are few such patterns, so their contributions are precomputed once and
explaining a row needs only comparisons and table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np


@dataclass
class Node:
    """A leaf or split node. Values above the threshold go to the right child, as does NaN unless ``nulls_left``."""

    value: float
    rows: int
    feature: int = -1
    threshold: float = 0.0
    children: tuple[Node, ...] = ()
    nulls_left: bool = True
    lookups: dict[int, np.ndarray] = field(default_factory=dict)


class _PathStep(NamedTuple):
    feature: int
    side: int
    share_of_rows: float


def expected_value(node: Node) -> float:
    """Return the tree's output when all features are absent: the mean leaf value, weighted by row count."""
    if not node.children:
        return node.value
    return (
        sum(expected_value(child) * child.rows for child in node.children) / node.rows
    )


def precompute_shapley_tables(node: Node, path: tuple[_PathStep, ...] = ()) -> None:
    """Populate each split's ``lookups`` with its leaf children's contributions, by feature and decision pattern."""
    node.lookups = {}
    for side, child in enumerate(node.children):
        child_path = (*path, _PathStep(node.feature, side, child.rows / node.rows))
        if child.children:
            precompute_shapley_tables(child, child_path)
        else:
            for feature, contributions in _leaf_contributions(child_path).items():
                node.lookups[feature] = (
                    node.lookups.get(feature, 0) + contributions * child.value
                )


def shapley_values(trees: list[Node], rows: np.ndarray) -> np.ndarray:
    """Compute Shapley values per row and feature, summed over trees. The lookup tables must be precomputed."""
    columns = np.ascontiguousarray(rows.T)
    values = np.zeros_like(columns)
    stack = [(tree, 0) for tree in trees if tree.children]
    while stack:
        node, parent_pattern = stack.pop()
        column = columns[node.feature]
        pattern = parent_pattern * 2 + (
            column > node.threshold if node.nulls_left else ~(column <= node.threshold)
        )
        for feature, lookup in node.lookups.items():
            values[feature] += lookup.take(pattern)
        stack.extend((child, pattern) for child in node.children if child.children)
    return values.T


def _leaf_contributions(path: tuple[_PathStep, ...]) -> dict[int, np.ndarray]:
    """Compute each feature's Shapley value for the probability of reaching a leaf, for every decision pattern.

    That probability is a product with one factor per feature. For such a game the Shapley value is the integral of the
    partial derivative along the diagonal (Owen, 1972), and the integrand is a polynomial.
    """
    patterns = np.arange(2 ** len(path))
    present, absent = {}, {}
    for bit, step in enumerate(reversed(path)):
        present[step.feature] = present.get(step.feature, 1.0) * (
            (patterns >> bit) % 2 == step.side
        )
        absent[step.feature] = absent.get(step.feature, 1.0) * step.share_of_rows

    points, weights = _gauss_legendre_quadrature(len(present) // 2 + 1)
    slopes = np.array([present[feature] - absent[feature] for feature in present])
    factors = (
        np.array(list(absent.values()))[:, None, None] + slopes[..., None] * points
    )
    return dict(zip(present, slopes * ((factors.prod(axis=0) / factors) @ weights)))


@cache
def _gauss_legendre_quadrature(order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of degree below ``2 * order``."""
    points, weights = np.polynomial.legendre.leggauss(order)
    return (points + 1) / 2, weights / 2

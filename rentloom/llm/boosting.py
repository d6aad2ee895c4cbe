"""Gradient-boosted trees that are fitted on a bounded sample and applied as one built-in expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

_THRESHOLDS_PER_FEATURE = 63
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1.0


@dataclass(frozen=True)
class SplitNode:
    """An inner node of a tree. A leaf is the number that it adds to the log-odds."""

    feature: str
    threshold: float
    up_to: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A classifier whose log-odds are the sum of its trees."""

    trees: tuple[SplitNode | float, ...]

    def probability(self) -> Column:
        """The probability of label 1, from columns named as the features."""
        return 1 / (1 + exp(-expr(" + ".join(map(_tree_to_sql, self.trees)))))


def fit_trees(
    features: np.ndarray,
    names: Sequence[str],
    labels: np.ndarray,
    rounds: int,
    depth: int,
    rate: float = 0.3,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps over histograms. Without rows the probability is one half."""
    trees: list[SplitNode | float] = [
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ]
    if not len(labels):
        return BoostedTrees(tuple(trees))
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ]
    )
    margins = np.full(len(labels), trees[0])

    def grow(rows: np.ndarray, levels: int) -> SplitNode | float:
        chance = 1 / (1 + np.exp(-margins[rows]))
        residual = labels[rows] - chance
        curvature = chance * (1 - chance)
        gains = np.array(
            [_compute_split_gains(column[rows], residual, curvature) for column in bins]
        )
        feature, edge = np.unravel_index(gains.argmax(), gains.shape)
        if not levels or gains[feature, edge] < _MIN_SPLIT_GAIN:
            step = float(rate * residual.sum() / (curvature.sum() + _L2_REGULARIZATION))
            margins[rows] += step
            return step
        low = bins[feature, rows] <= edge
        threshold = float(thresholds[feature][edge])
        return SplitNode(
            names[feature],
            threshold,
            grow(rows[low], levels - 1),
            grow(rows[~low], levels - 1),
        )

    trees.extend(grow(np.arange(len(labels)), depth) for _ in range(rounds))
    return BoostedTrees(tuple(trees))


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Points between neighbouring values of a feature, thinned evenly."""
    values = np.unique(column)
    between = (values[:-1] + values[1:]) / 2
    return between[:: len(between) // _THRESHOLDS_PER_FEATURE + 1]


def _compute_split_gains(
    bins: np.ndarray, residual: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """How much the loss would fall with a split after each bin."""
    pull, weight = (
        np.bincount(bins, values, _THRESHOLDS_PER_FEATURE + 1).cumsum()
        for values in (residual, curvature)
    )
    low = pull**2 / (weight + _L2_REGULARIZATION)
    return (
        low
        + (pull[-1] - pull) ** 2 / (weight[-1] - weight + _L2_REGULARIZATION)
        - low[-1]
    )


def _tree_to_sql(tree: SplitNode | float) -> str:
    if isinstance(tree, SplitNode):
        return f"if(`{tree.feature}` <= {tree.threshold!r}D, {_tree_to_sql(tree.up_to)}, {_tree_to_sql(tree.above)})"
    return f"{tree!r}D"

"""Gradient-boosted trees and Platt scaling, fitted on a bounded sample and compiled to SQL."""

from dataclasses import dataclass

import numpy as np

_BINS = 256
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A decision node. Rows with ``feature`` at most ``limit`` go to ``low``; a float child is a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees using Newton boosting with logistic loss. Features must be integers from 0 to 255."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += predict(trees[-1], features)
    return trees


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        predict(tree.low, features),
        predict(tree.high, features),
    )


def to_sql(tree: Tree, vector: str) -> str:
    """Compile the tree to a SQL expression over the integer array ``vector``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({vector}[{tree.feature}] <= {tree.limit}, {to_sql(tree.low, vector)}, {to_sql(tree.high, vector)})"


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps both finite."""
    positive_count = labels.sum()
    targets = np.where(
        labels,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(
        learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
    )
    if not depth:
        return leaf_value

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(column, values, _BINS) for column in features.T]
        ).cumsum(axis=1)

    low_residual = build_cumulative_histograms(residuals)
    low_hessian = build_cumulative_histograms(hessians)
    gains = (
        low_residual**2 / (low_hessian + _L2_REGULARIZATION)
        + (residual_sum - low_residual) ** 2
        / (hessian_sum - low_hessian + _L2_REGULARIZATION)
        - residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
    )
    feature, threshold = divmod(int(gains.argmax()), _BINS)
    if gains[feature, threshold] < _MIN_GAIN:
        return leaf_value
    is_low = features[:, feature] <= threshold
    low, high = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    midpoint = (threshold + int(features[~is_low, feature].min())) // 2
    return Split(feature, midpoint, low, high)

"""Fit small models on bounded samples: boosted trees, lasso logistic regression and isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

LEARNING_RATE = 0.3
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5
_NEWTON_STEPS = 40
_COORDINATE_STEPS = 400


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Feature values at or below the threshold go to ``low``. Leaves are log-odds floats."""

    feature: int
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values and ``bias`` sum to the log-odds of the positive class."""

    bias: float
    trees: tuple[SplitNode | float, ...]

    def log_odds(self, features: Sequence[Column]) -> Column:
        """Return the predicted log-odds as a sum of nested CASE expressions."""
        return sum(
            (predict_tree(tree, features) for tree in self.trees), lit(self.bias)
        )


def predict_tree(node: SplitNode | float, features: Sequence[Column]) -> Column:
    """Return the leaf value that a single tree predicts for each row."""
    if not isinstance(node, SplitNode):
        return lit(node)
    left = predict_tree(node.low, features)
    right = predict_tree(node.high, features)
    return when(features[node.feature] <= node.threshold, left).otherwise(right)


def sample_features(
    rng: np.random.Generator, num_features: int, fraction: float
) -> np.ndarray:
    """Return the sorted indices of a random ``fraction`` of the features, selecting at least one."""
    return np.sort(
        rng.permutation(num_features)[: max(1, int(fraction * num_features))]
    )


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class with add-one smoothing, which gives 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, each on a seeded random ``feature_share`` of the features."""
    bias, fitted_trees = prior_log_odds(labels), []
    log_odds = np.full(len(labels), bias)
    sorted_indices = np.argsort(features, axis=0, kind="stable").T
    rng = np.random.default_rng(0)

    def grow_tree(
        feature_indices: np.ndarray, row_indices: np.ndarray, remaining_depth: int
    ) -> SplitNode | float:
        """Grow a subtree. ``row_indices`` lists the node's rows once per sampled feature, sorted by that feature."""
        left_residual = residuals[row_indices].cumsum(axis=1)
        left_hessian = curvatures[row_indices].cumsum(axis=1)
        total_residual = left_residual[0, -1]
        total_hessian = left_hessian[0, -1] + LEAF_L2_PENALTY
        scores = left_residual**2 / (left_hessian + LEAF_L2_PENALTY) + (
            total_residual - left_residual
        ) ** 2 / (total_hessian - left_hessian)
        values = features[row_indices, feature_indices[:, None]]
        gains = np.where(
            values[:, :-1] < values[:, 1:],
            scores[:, :-1] - total_residual**2 / total_hessian,
            0,
        )
        if remaining_depth == 0 or gains.max(initial=0) < MIN_SPLIT_GAIN:
            leaf_value = float(LEARNING_RATE * total_residual / total_hessian)
            log_odds[row_indices[0]] += leaf_value
            return leaf_value
        best_feature, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        left_mask = (
            features[row_indices, feature_indices[best_feature]]
            <= values[best_feature, split_idx]
        )
        left, right = (
            grow_tree(
                feature_indices,
                row_indices[mask].reshape(len(feature_indices), -1),
                remaining_depth - 1,
            )
            for mask in (left_mask, ~left_mask)
        )
        return SplitNode(
            int(feature_indices[best_feature]),
            float(values[best_feature, split_idx : split_idx + 2].mean()),
            left,
            right,
        )

    for _ in range(trees if len(labels) else 0):
        predicted = expit(log_odds)
        residuals, curvatures = labels - predicted, predicted * (1 - predicted)
        sampled_features = sample_features(rng, features.shape[1], feature_share)
        fitted_trees.append(
            grow_tree(sampled_features, sorted_indices[sampled_features], depth)
        )
    return BoostedTrees(bias, tuple(fitted_trees))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean logistic loss plus ``l1_penalty`` times the weights' L1 norm.

    Each Newton step solves a penalised quadratic by coordinate descent, then a backtracking line search halves it
    until the loss decreases. All weights are 0 unless both classes are present.
    """
    intercept, weights = prior_log_odds(labels), np.zeros(features.shape[1])
    if not features.size or labels.min() == labels.max():
        return intercept, weights

    def loss(intercept: float, weights: np.ndarray) -> float:
        log_odds = intercept + features @ weights
        return (
            np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
            + l1_penalty * np.abs(weights).sum()
        )

    for _ in range(_NEWTON_STEPS):
        predicted = expit(intercept + features @ weights)
        residuals = (labels - predicted) / len(labels)
        curvatures = np.maximum(predicted * (1 - predicted), 1e-6) / len(labels)
        weighted_mean = curvatures @ features / curvatures.sum()
        hessian = (features.T * curvatures) @ features - curvatures.sum() * np.outer(
            weighted_mean, weighted_mean
        )
        weight_delta = _solve_lasso_step(
            hessian,
            residuals @ features - residuals.sum() * weighted_mean,
            weights,
            l1_penalty,
        )
        intercept_delta = (
            residuals.sum() / curvatures.sum() - weighted_mean @ weight_delta
        )
        loss_threshold = loss(intercept, weights) - 1e-7
        candidates = (
            (
                intercept + step_size * intercept_delta,
                weights + step_size * weight_delta,
            )
            for step_size in 0.5 ** np.arange(8)
        )
        accepted = next(
            (
                candidate
                for candidate in candidates
                if loss(*candidate) < loss_threshold
            ),
            None,
        )
        if accepted is None:
            break
        intercept, weights = accepted
    return float(intercept), weights


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve from value to positive rate with the pool adjacent violators algorithm.

    Return the mean value and mean label of each pool. For empty input the curve is 0 everywhere.
    """
    _, group_ids = np.unique(values, return_inverse=True)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [np.bincount(group_ids, weights) for weights in (None, values, labels)]
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, value_sums, label_sums = np.array(pools or [[1, 0, 0]]).T
    return value_sums / sizes, label_sums / sizes


def _solve_lasso_step(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalty: float,
) -> np.ndarray:
    """Compute the weight update by greedy coordinate descent, so only one of several redundant features is used."""
    weights = initial_weights.copy()
    diagonal = np.maximum(hessian.diagonal(), 1e-12)
    for _ in range(_COORDINATE_STEPS):
        unpenalised = weights + neg_gradient / diagonal
        steps = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - l1_penalty / diagonal, 0)
            - weights
        )
        best_idx = np.argmax(steps**2 * diagonal)
        weights[best_idx] += steps[best_idx]
        neg_gradient = neg_gradient - steps[best_idx] * hessian[best_idx]
    return weights - initial_weights

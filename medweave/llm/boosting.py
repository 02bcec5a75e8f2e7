"""Gradient-boosted trees (Friedman, 2001), trained on a bounded sample and applied as a column expression."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature values are integers from 0 to this value, inclusive.
MAX_FEATURE = 63

_TREE_TYPE = (
    "array<struct<features array<int>, limits array<int>, leaves array<double>>>"
)
_L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """A full binary tree in level order. A row goes right if its feature exceeds the node's threshold in ``limits``."""

    features: list[int]
    limits: list[int]
    leaves: list[float]


class BoostedTrees(NamedTuple):
    """An ensemble of equal-depth trees whose leaf values sum to a margin, with a linear calibration to log odds."""

    trees: list[Tree]
    depth: int
    slope: float
    intercept: float

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability for a feature array, which should be cheap to evaluate repeatedly."""
        trees = F.from_json(
            F.lit(json.dumps([tree._asdict() for tree in self.trees])), _TREE_TYPE
        )

        def predict_tree(tree: Column) -> Column:
            def next_node(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["limits"][node]).cast(
                        "int"
                    )
                )

            return tree["leaves"][
                F.aggregate(F.lit([0] * self.depth), F.lit(0), next_node)
                - (2**self.depth - 1)
            ]

        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _grow_tree(
    samples: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    lr: float,
) -> tuple[Tree, np.ndarray]:
    """Grow a tree level by level for the best Newton step, and return it with its prediction for each sample."""
    num_samples, num_features = samples.shape
    nodes = np.zeros(num_samples, np.intp)
    features = []
    thresholds = []
    for level in range(depth):
        shape = (2**level, num_features, MAX_FEATURE + 1)
        bin_indices = np.ravel_multi_index(
            (nodes[:, None], np.arange(num_features), samples), shape
        ).ravel()
        left_resid, left_hess = (
            np.bincount(bin_indices, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_resid = left_resid[..., -1:] - left_resid
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_resid**2 / (
            left_hess + _L2_REGULARIZATION
        ) + right_resid**2 / (right_hess + _L2_REGULARIZATION)
        best_feature, best_threshold = np.unravel_index(
            gains.reshape(2**level, -1).argmax(axis=1), shape[1:]
        )
        features = features + best_feature.tolist()
        thresholds = thresholds + best_threshold.tolist()
        nodes = 2 * nodes + (
            samples[np.arange(num_samples), best_feature[nodes]] > best_threshold[nodes]
        )
    leaves = (
        lr
        * np.bincount(nodes, residuals, 2**depth)
        / (np.bincount(nodes, hessians, 2**depth) + _L2_REGULARIZATION)
    )
    return Tree(features, thresholds, leaves.tolist()), leaves[nodes]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept for Platt scaling (Platt, 1999), regularized towards the identity."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefs)
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + _L2_REGULARIZATION * np.eye(2)
        coefs += np.linalg.solve(
            hessian,
            inputs.T @ (labels - predicted) + _L2_REGULARIZATION * (prior - coefs),
        )
    return coefs


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    is_holdout: np.ndarray,
    count: int = 60,
    depth: int = 5,
    lr: float = 0.3,
) -> tuple[BoostedTrees, np.ndarray]:
    """Fit trees with log loss, calibrate on the holdout set, and return the model and each sample's probability."""
    margins, trees = np.zeros(len(samples)), []
    for _ in range(count):
        predicted = _sigmoid(margins)
        residuals = (labels - predicted) * ~is_holdout
        hessians = predicted * (1 - predicted) * ~is_holdout
        tree, leaf_values = _grow_tree(samples, residuals, hessians, depth, lr)
        margins += leaf_values
        trees.append(tree)
    slope, intercept = _fit_platt_scaling(
        margins[is_holdout], labels[is_holdout]
    ).tolist()
    return BoostedTrees(trees, depth, slope, intercept), _sigmoid(
        slope * margins + intercept
    )


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, beta: float
) -> float:
    """Return the threshold that maximizes the F-beta score, which weights recall ``beta`` times as much as precision.

    The threshold lies midway between two observed probabilities. It defaults to 0.5 unless both classes are present.
    """
    if labels.all() or not labels.any():
        return 0.5
    negated_probs, ranks = np.unique(-probabilities, return_inverse=True)
    predicted_positives = np.bincount(ranks).cumsum()
    true_positives = np.bincount(ranks, labels).cumsum()
    best_index = np.argmax(
        true_positives / (beta**2 * true_positives[-1] + predicted_positives)
    )
    return float(
        -(negated_probs[best_index] + np.append(negated_probs, 0)[best_index + 1]) / 2
    )

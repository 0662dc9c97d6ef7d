"""Gradient-boosted trees that are fitted on a bounded sample and scored by a Spark expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit, size

_TREES_SCHEMA = (
    "array<struct<features:array<int>,limits:array<int>,leaves:array<double>>>"
)
_MAX_FEATURE_VALUE = 127
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees over small non-negative integer features, with nodes in heap order.

    A row goes to the right child if its feature value exceeds the node's threshold in `limits`.
    """

    trees: list[dict]
    depth: int

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit `n_trees` trees, each taking one Newton step to minimize the logistic loss."""
        samples, margins, trees = (
            np.minimum(samples, _MAX_FEATURE_VALUE),
            np.zeros(len(samples)),
            [],
        )
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes, features, thresholds = np.zeros(len(samples), np.int64), [], []
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    samples, nodes, 1 << level, residuals, hessians
                )
                nodes = 2 * nodes + (
                    samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
                )
                features = features + feature.tolist()
                thresholds = thresholds + threshold.tolist()
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaves = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[nodes]
            trees.append(
                {"features": features, "limits": thresholds, "leaves": leaves.tolist()}
            )
        return cls(trees, depth)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        margins = np.zeros(len(samples))
        for tree in self.trees:
            features, thresholds, leaves = map(np.array, tree.values())
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        samples[np.arange(len(samples)), features[nodes]]
                        > thresholds[nodes]
                    )
                )
            margins += leaves[nodes - len(thresholds)]
        return margins

    def margin(self, features: Column) -> Column:
        """Predict the log odds for a feature array column, which should be cheap to re-evaluate."""

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.limits[node]).cast("int")
                )

            leaf_node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return tree.leaves[leaf_node - size(tree.limits)]

        trees = from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return aggregate(trees, lit(0.0), lambda acc, tree: acc + score_tree(tree))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = (n_nodes, samples.shape[1], max(samples.max(initial=0), 1) + 1)
    bin_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + samples
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = (
        left_residual**2 / (left_hessian + _L2_PENALTY)
        + right_residual**2 / (right_hessian + _L2_PENALTY)
    )[..., :-1]
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), shape[2] - 1)

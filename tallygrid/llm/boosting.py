"""Small gradient-boosted tree models, trained with NumPy on a bounded dataset and scored as a JVM expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit, sequence

from tallygrid.llm.arrays import sigmoid
from tallygrid.llm.expressions import nested_literal

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, stored one per row with nodes in level order.

    For each internal node, ``features`` holds the feature index and ``cuts`` the integer threshold. An example goes
    to the right child if its feature value exceeds the threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ):
        """Fit by Newton boosting on the logistic loss. ``examples`` has one row of integer features per label."""
        splits = np.array(
            [
                (f, threshold)
                for f, column in enumerate(examples.T)
                for threshold in np.union1d(column, [0])
            ]
        )
        goes_right = (examples[:, splits[:, 0]] > splits[:, 1]).astype(float)
        margins = np.zeros(len(labels))
        split_indices = []
        leaves = []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            grad_hess, nodes = np.array(
                [labels - probs, probs * (1 - probs)]
            ), np.zeros(len(labels), int)
            for level in range(depth):
                best_splits = np.array(
                    [
                        _find_best_split(
                            grad_hess[:, nodes == k], goes_right[nodes == k]
                        )
                        for k in range(2**level)
                    ]
                )
                nodes = 2 * nodes + goes_right[
                    np.arange(len(nodes)), best_splits[nodes]
                ].astype(int)
                split_indices.extend(best_splits)
            gradient, hessian = (
                np.bincount(nodes, derivative, 2**depth) for derivative in grad_hess
            )
            leaves.append(learning_rate * gradient / (hessian + _LEAF_L2_PENALTY))
            margins += leaves[-1][nodes]
        return cls(*splits[split_indices].T.reshape(2, n_trees, -1), np.array(leaves))

    @property
    def depth(self) -> int:
        """The number of splits on the path from the root to a leaf."""
        return self.features.shape[1].bit_length()

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(examples), len(self.leaves)), int)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                examples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.cuts[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - self.features.shape[1]].sum(axis=1)

    def margin(self, example: Column) -> Column:
        """Predict the log-odds for a feature array column. Trees are literals, so the expression size is constant."""
        features, thresholds = (
            nested_literal(table.tolist(), "array<array<int>>")
            for table in (self.features, self.cuts)
        )
        leaves = nested_literal(self.leaves.tolist(), "array<array<double>>")

        def add_tree_score(acc: Column, tree: Column) -> Column:
            def select_child(node: Column, level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (example[features[tree][node]] > thresholds[tree][node]).cast(
                        "int"
                    )
                )

            leaf = (
                aggregate(array_repeat(lit(0), self.depth), lit(0), select_child)
                - self.features.shape[1]
            )
            return acc + leaves[tree][leaf]

        return aggregate(
            sequence(lit(0), lit(len(self.leaves) - 1)), lit(0.0), add_tree_score
        )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds, using Platt's smoothed targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _find_best_split(grad_hess: np.ndarray, goes_right: np.ndarray) -> int:
    right_sums = grad_hess @ goes_right
    left_sums = grad_hess.sum(axis=1, keepdims=True) - right_sums
    gains = sum(
        gradient**2 / (hessian + _LEAF_L2_PENALTY)
        for gradient, hessian in (left_sums, right_sums)
    )
    return int(gains.round(9).argmax())

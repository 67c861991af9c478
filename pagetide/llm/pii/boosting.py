"""Gradient-boosted decision trees that are fitted on a bounded sample and evaluated as a Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.llm.columns import evaluate_once, complex_literal
from pagetide.llm.linear import sigmoid

_TREES = "array<struct<feature array<int>, threshold array<int>, leaves array<double>>>"
_THRESHOLDS_PER_FEATURE = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees whose leaf values sum to log odds.

    Internal nodes are numbered in level order from 0. A row goes from node ``n`` to ``2n + 2`` if its ``feature[n]``
    exceeds ``threshold[n]``, and to ``2n + 1`` otherwise.
    """

    trees: list[dict[str, list]]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit one tree per Newton step on the logistic loss (Chen and Guestrin, 2016). Features must be integers."""
        quantiles = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE, endpoint=False)
        thresholds = [
            np.unique(np.quantile(np.unique(column), quantiles, method="lower"))
            for column in features.T
        ]
        splits = np.array(
            [
                (feature, value)
                for feature, values in enumerate(thresholds)
                for value in values
            ]
        )
        goes_right = (features[:, splits[:, 0]] > splits[:, 1]).astype(np.float32)
        rows = np.arange(len(labels))
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(rounds):
            probs = sigmoid(margins)
            derivatives = np.stack([labels - probs, probs * (1 - probs)])
            node, split_indices = np.zeros(len(labels), int), []
            for level in range(depth):
                node_derivatives = np.zeros((2, 2**level, len(labels)), np.float32)
                node_derivatives[:, node, rows] = derivatives
                right = node_derivatives @ goes_right
                left = node_derivatives.sum(axis=2, keepdims=True) - right
                best_splits = sum(
                    child[0] ** 2 / (child[1] + _LEAF_PENALTY)
                    for child in (left, right)
                ).argmax(axis=1)
                node = 2 * node + goes_right[rows, best_splits[node]].astype(int)
                split_indices.extend(best_splits)
            residual_sums, hessian_sums = (
                np.bincount(node, values, 2**depth) for values in derivatives
            )
            leaf_values = learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            margins += leaf_values[node]
            feature, threshold = splits[split_indices].T.tolist()
            trees.append(
                {
                    "feature": feature,
                    "threshold": threshold,
                    "leaves": leaf_values.tolist(),
                }
            )
        return cls(trees, depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                goes_right = features[rows, np.take(tree["feature"], node)] > np.take(
                    tree["threshold"], node
                )
                node = 2 * node + 1 + goes_right
            total += np.take(tree["leaves"], node - len(tree["feature"]))
        return total

    def margin(self, features: Column) -> Column:
        """Return the log odds for a feature array column.

        The ensemble is passed as a single literal, so adding trees does not grow the query plan.
        """

        def score_tree(values: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["feature"][node]] > tree["threshold"][node]).cast(
                        "int"
                    )
                )

            return tree["leaves"][
                F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
                - num_splits
            ]

        trees = complex_literal(self.trees, _TREES)
        num_splits = 2**self.depth - 1
        return evaluate_once(
            features,
            lambda values: F.aggregate(
                trees, F.lit(0.0), lambda acc, t: acc + score_tree(values, t)
            ),
        )

"""Gradient-boosted decision trees for small feature tables, with a calibrated threshold.

Every tree asks the same question of all rows at a level, so a tree of depth d
is d comparisons and a table of 2**d values.  Models are small enough to be
sent to executors and score an Arrow batch at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 25
DEPTH = 3
CUTS = 12
RATE = 0.3


class Model(NamedTuple):
    """Per tree: the features and cuts of its levels, and the value of each leaf."""

    start: float
    trees: list[tuple[list[int], list[float], np.ndarray]]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        for features, cuts, leaves in self.trees:
            score += leaves[_leaf(rows, features, cuts)]
        return 1 / (1 + np.exp(-score))


def _leaf(rows: np.ndarray, features: list[int], cuts: list[float]) -> np.ndarray:
    leaf = np.zeros(len(rows), np.int64)
    for feature, cut in zip(features, cuts):
        leaf = 2 * leaf + (rows[:, feature] > cut)
    return leaf


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Fit ``TREES`` trees to binary labels by Newton steps on the logistic loss."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    score, trees = np.full(len(rows), start), []
    questions = [(f, c) for f in range(rows.shape[1])
                 for c in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, CUTS + 1)[:-1]))]
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        leaf, asked = np.zeros(len(rows), np.int64), []
        for level in range(DEPTH):
            def gain(question):
                split = 2 * leaf + (rows[:, question[0]] > question[1])
                g = np.bincount(split, slope, 2 << level)
                return (g * g / (np.bincount(split, weight, 2 << level) + 1)).sum()
            asked.append(max(questions, key=gain))
            leaf = 2 * leaf + (rows[:, asked[-1][0]] > asked[-1][1])
        leaves = RATE * np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, weight, 1 << DEPTH) + 1)
        features, cuts = map(list, zip(*asked))
        trees.append((features, cuts, leaves))
        score += leaves[leaf]
    return Model(start, trees)


def threshold_for_precision(probability: np.ndarray, labels: np.ndarray, precision: float,
                            least_positives: int) -> float:
    """The lowest threshold that reaches ``precision`` on held-out rows, or 2 if there is none."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(labels[order])
    last_of_value = np.append(np.diff(probability[order]) != 0, True)
    good = (right >= precision * np.arange(1, len(order) + 1)) & (right >= least_positives) & last_of_value
    return float(probability[order][np.flatnonzero(good)[-1]]) if good.any() else 2.0

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and uses a heap layout: the children of node ``n`` are ``2n + 1`` and ``2n + 2``. Prediction is
therefore vectorised over all rows and trees, with one step per level. A node without a split sends every row left.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a :class:`Forest`.

    Each tree samples a random ``feature_share`` of the features, so that no single feature dominates.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble: ``feature`` and ``threshold`` per internal node, ``value`` per leaf, and ``base`` log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        num_trees, num_internal = self.feature.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(features), num_trees), int)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.threshold[trees, nodes])
        return _sigmoid(self.base + self.value[trees, nodes - num_internal].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising log loss with Newton steps. With no training rows, every prediction is 0.5."""
    num_internal = 2**params.depth - 1
    num_features = features.shape[1]
    forest = Forest(
        feature=np.zeros((params.trees, num_internal), int),
        threshold=np.full((params.trees, num_internal), np.inf),
        value=np.zeros((params.trees, num_internal + 1)),
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(labels):
        return forest

    edges = np.array([_compute_bin_edges(column, params.bins) for column in features.T])
    binned = np.array(
        [np.searchsorted(bounds, column) for bounds, column in zip(edges, features.T)]
    )
    rng = np.random.default_rng(params.seed)
    rows = np.arange(len(labels))
    log_odds = np.full(len(labels), forest.base)
    for tree in range(params.trees):
        probs = _sigmoid(log_odds)
        grad_hess = (probs - labels, probs * (1 - probs))
        sampled_features = rng.permutation(num_features)[
            : max(1, round(params.feature_share * num_features))
        ]
        node_ids = np.zeros(len(labels), int)
        for num_nodes in 2 ** np.arange(params.depth):
            best_feature, split_bin = _find_best_splits(
                binned[sampled_features], node_ids, num_nodes, grad_hess, params
            )
            feature = sampled_features[best_feature]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.feature[tree, level], forest.threshold[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], rows] > split_bin[node_ids]
            )
        gradient, hessian = (
            np.bincount(node_ids, deriv, num_internal + 1) for deriv in grad_hess
        )
        forest.value[tree] = -params.learning_rate * gradient / (hessian + params.l2)
        log_odds += forest.value[tree, node_ids]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of a quantile and the next larger value, padded with infinity."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    midpoints = (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    flat_bins = node_ids * params.bins + binned
    histograms = np.array(
        [
            [
                np.bincount(bin_ids, deriv, num_nodes * params.bins)
                for bin_ids in flat_bins
            ]
            for deriv in grad_hess
        ]
    )
    left = (
        histograms.reshape(2, len(binned), num_nodes, params.bins)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=-1)
    )
    right = left[..., -1:] - left
    gain = left[0] ** 2 / (left[1] + params.l2) + right[0] ** 2 / (right[1] + params.l2)
    # Empty bins give consecutive splits the same gain. Pick the middle one to maximise the margin on both sides.
    best_feature = gain.max(axis=2).argmax(axis=1)
    best_bins = [
        np.flatnonzero(gains == gains.max())
        for gains in gain[np.arange(num_nodes), best_feature]
    ]
    return best_feature, np.array(
        [
            ties[len(ties) // 2] if ties[-1] < params.bins - 1 else ties[-1]
            for ties in best_bins
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

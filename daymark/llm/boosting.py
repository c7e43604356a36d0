"""Gradient-boosted oblivious trees with logistic loss. All nodes in a level share one split, so inference is fast."""

from dataclasses import dataclass

import numpy as np

_BINS = 16
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, storing each tree's split feature and threshold per level and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        scores = np.zeros(table.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(table.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (table[feature] > threshold)
            scores += leaf_values.take(leaf_ids)
        return scores


def fit_boosted_trees(
    table: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 120,
    depth: int = 5,
    rate: float = 0.3,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees with histogram-based Newton boosting, sampling a random 20% of the features at each level."""
    rng = np.random.default_rng(seed)
    bin_edges = [
        np.unique(np.quantile(row, np.arange(_BINS - 1) / (_BINS - 1), method="lower"))
        for row in table
    ]
    bin_ids = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, table)], np.uint8
    )
    splits_shape = (num_trees, depth)
    model = BoostedTrees(
        np.zeros(splits_shape, int),
        np.zeros(splits_shape, table.dtype),
        np.zeros((num_trees, 1 << depth)),
    )
    log_odds = np.zeros(len(labels))
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        derivatives = (labels - probs, probs * (1 - probs))
        leaf_ids = np.zeros(len(labels), np.intp)
        for level in range(depth):
            candidate_splits = []
            for feature in rng.choice(len(table), -(-len(table) // 5), replace=False):
                histogram_indices = leaf_ids * _BINS + bin_ids[feature]
                histograms = np.array(
                    [
                        np.bincount(histogram_indices, values, _BINS << level)
                        for values in derivatives
                    ]
                )
                left_sums = histograms.reshape(2, -1, _BINS).cumsum(axis=2)
                child_sums = (left_sums, left_sums[..., -1:] - left_sums)
                gains = sum(
                    (grad_sum**2 / (hess_sum + _L2_REGULARIZATION)).sum(0)
                    for grad_sum, hess_sum in child_sums
                )[: len(bin_edges[feature])]
                candidate_splits.append((gains.max(), feature, gains.argmax()))
            _, feature, split_bin = max(candidate_splits)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature][split_bin],
            )
            leaf_ids += leaf_ids + (bin_ids[feature] > split_bin)
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, values, 1 << depth) for values in derivatives
        )
        model.leaves[tree] = rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        log_odds += model.leaves[tree][leaf_ids]
    return model

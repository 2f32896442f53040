"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of dense features.

Calibration needs scores for held-out rows. Cross-validation gives an out-of-fold score for every row, which matters
when positives are scarce, and the extra fits take only seconds on an in-memory sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array, with nodes in 1-based heap order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        margins = np.full(len(samples), self.base)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    samples[row_indices, features[node]] > thresholds[node]
                )
            margins += leaves[node - len(leaves)]
        return margins


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    binned = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    shape = (num_trees, 2**depth)
    model = BoostedTrees(
        base_margin, np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape)
    )

    margins = np.full(len(samples), base_margin)
    for tree in range(num_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node = np.zeros(len(samples), int)
        for num_nodes in (2**level for level in range(depth)):
            histogram_indices = node * _NUM_BINS + binned
            left_grad, left_hess = (
                np.stack(
                    [
                        np.bincount(indices, values, num_nodes * _NUM_BINS)
                        for indices in histogram_indices
                    ]
                )
                .reshape(-1, num_nodes, _NUM_BINS)
                .cumsum(axis=2)
                for values in (gradients, hessians)
            )
            right_grad = left_grad[..., -1:] - left_grad
            right_hess = left_hess[..., -1:] - left_hess
            gains = left_grad**2 / (left_hess + l2_reg) + right_grad**2 / (
                right_hess + l2_reg
            )
            split_feature, split_bin = np.divmod(
                gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1),
                _NUM_BINS,
            )
            model.features[tree, num_nodes : 2 * num_nodes] = split_feature
            model.thresholds[tree, num_nodes : 2 * num_nodes] = [
                bin_edges[f][b] for f, b in zip(split_feature, split_bin)
            ]
            node = 2 * node + (
                binned[split_feature[node], np.arange(len(samples))] > split_bin[node]
            )
        newton_step = np.bincount(node, gradients, 2**depth) / (
            np.bincount(node, hessians, 2**depth) + l2_reg
        )
        model.leaves[tree] = -learning_rate * newton_step
        margins += model.leaves[tree][node]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, subsampled evenly by rank and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.append(midpoints, np.full(_NUM_BINS - len(midpoints), np.inf))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on scores by pooling adjacent violators, and return its breakpoints."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    breakpoints = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    }
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


@dataclass(frozen=True)
class CalibratedTrees:
    """One boosted model per held-out fold, and the calibration curve that maps their margins to probabilities."""

    members: tuple[BoostedTrees, ...]
    margins: np.ndarray
    chances: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        margin_sum = sum(
            (member.margins(samples) for member in self.members), np.zeros(len(samples))
        )
        return np.interp(
            margin_sum / max(len(self.members), 1), self.margins, self.chances
        )


def fit_calibrated_trees(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedTrees:
    """Fit one model per fold and calibrate on the out-of-fold margins.

    With only one class or one fold, return a constant model that predicts the fraction of positive labels.
    """
    if len(set(labels)) < 2 or len(set(folds)) < 2:
        return CalibratedTrees(
            (), np.zeros(1), np.array([labels.sum() / max(len(labels), 1)])
        )
    members = []
    out_of_fold_margins = np.zeros(len(samples))
    for holdout_mask in (folds == fold for fold in np.unique(folds)):
        members.append(fit_trees(samples[~holdout_mask], labels[~holdout_mask]))
        out_of_fold_margins[holdout_mask] = members[-1].margins(samples[holdout_mask])
    return CalibratedTrees(tuple(members), *fit_isotonic(out_of_fold_margins, labels))

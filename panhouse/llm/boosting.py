"""Gradient-boosted trees trained on a bounded dataset, for scoring inside Spark tasks.

Spark ML's boosted trees score DataFrame rows. These score candidates inside the task that
generated them, which avoids regrouping the candidates and joining them back to their texts.
"""

from dataclasses import dataclass

import numpy as np

_NUM_SPLIT_CANDIDATES = 31
_L2_PENALTY = 1.0


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees, one per array row. The root is 1 and node n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of the feature matrix."""
        num_leaves = self.leaves.shape[1]
        row_indices = np.arange(len(samples))
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - num_leaves]
        return margins


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, with feature quantiles as split candidates."""
    quantiles = np.quantile(
        samples,
        np.linspace(0, 1, _NUM_SPLIT_CANDIDATES, endpoint=False),
        0,
        method="lower",
    ).T
    bins = (samples[:, :, None] > quantiles).sum(axis=2)
    num_features = samples.shape[1]
    num_leaves = 2**depth
    row_indices = np.arange(len(samples))
    flat_bins = np.arange(num_features) * (_NUM_SPLIT_CANDIDATES + 1) + bins
    model = BoostedTrees(
        *(np.zeros((trees, num_leaves), dtype) for dtype in (int, float, float))
    )
    margins = np.zeros(len(samples))
    for tree in range(trees):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(samples), int)
        for level_start in 2 ** np.arange(depth):
            hist_indices = (
                (nodes - level_start)[:, None]
                * num_features
                * (_NUM_SPLIT_CANDIDATES + 1)
                + flat_bins
            ).ravel()
            residual_sum, hessian_sum = (
                np.bincount(
                    hist_indices,
                    np.repeat(values, num_features),
                    level_start * num_features * (_NUM_SPLIT_CANDIDATES + 1),
                )
                .reshape(level_start, num_features, -1)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = residual_sum**2 / (hessian_sum + _L2_PENALTY)
            gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
                hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
            )
            split_feature, split_bin = np.divmod(
                gains[..., :-1].reshape(level_start, -1).argmax(axis=1),
                _NUM_SPLIT_CANDIDATES,
            )
            model.features[tree, level_start : 2 * level_start] = split_feature
            model.cuts[tree, level_start : 2 * level_start] = quantiles[
                split_feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[row_indices, split_feature[nodes - level_start]]
                > split_bin[nodes - level_start]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes - num_leaves, x, num_leaves)
            for x in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += model.leaves[tree, nodes - num_leaves]
    return model


def fit_platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = logistic(inputs @ coefs)
        hessian = inputs.T @ (
            inputs * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])

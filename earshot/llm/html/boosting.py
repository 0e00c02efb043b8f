"""Gradient-boosted trees for binary classification on features binned to small integers."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32

_SHRINKAGE = 1.0
_EXAMPLES_PER_TREE = 8_000


@dataclass(frozen=True)
class _Tree:
    """A perfect binary tree that stores each node's split feature and threshold, by depth.

    Examples whose bin is less than or equal to the threshold go left.
    """

    splits: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.leaves[_leaf_indices(features, self.splits)]


def _leaf_indices(features: np.ndarray, splits: list[tuple]) -> np.ndarray:
    nodes = np.zeros(features.shape[1], np.intp)
    for split in splits:
        nodes = _descend(features, nodes, *split)
    return nodes


def _descend(
    features: np.ndarray,
    nodes: np.ndarray,
    feature_ids: np.ndarray,
    thresholds: np.ndarray,
):
    bins = features.ravel()[(feature_ids * len(nodes))[nodes] + np.arange(len(nodes))]
    return 2 * nodes + (bins > thresholds[nodes])


def _best_splits(
    features, feature_ids, nodes, num_nodes, gradients, hessians
) -> tuple[np.ndarray, ...]:
    """Find the split with the highest second-order gain for each node at one depth."""
    bin_indices = [nodes * NUM_BINS + features[feature] for feature in feature_ids]

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(idx, values, num_nodes * NUM_BINS) for idx in bin_indices]
        )
        return (
            histograms.reshape(-1, num_nodes, NUM_BINS)
            .cumsum(axis=2)
            .transpose(1, 0, 2)
        )

    grad = cumulative_histograms(gradients)
    hess = cumulative_histograms(hessians)
    left_gain = grad**2 / (hess + _SHRINKAGE)
    right_gain = (grad[..., -1:] - grad) ** 2 / (hess[..., -1:] - hess + _SHRINKAGE)
    best = (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1)
    return feature_ids[best // NUM_BINS], (best % NUM_BINS).astype(np.uint8)


def _grow_tree(
    features, gradients, hessians, depth: int, rng: np.random.Generator
) -> list[tuple]:
    """Find the splits of one tree using half the features and a sample of the examples.

    Examples are sampled in proportion to their absolute gradient and reweighted by inverse
    probability, so the split search focuses on those that are still poorly predicted.
    """
    feature_ids = rng.permutation(len(features))[::2]
    errors = np.abs(gradients) + 1e-9
    sample_probs = np.minimum(1, errors * (_EXAMPLES_PER_TREE / errors.sum()))
    sampled = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
    features = features.take(sampled, axis=1)
    weighted = [
        values[sampled] / sample_probs[sampled] for values in (gradients, hessians)
    ]
    nodes = np.zeros(len(sampled), np.intp)
    splits = []
    for level in range(depth):
        splits.append(_best_splits(features, feature_ids, nodes, 1 << level, *weighted))
        nodes = _descend(features, nodes, *splits[-1])
    return splits


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[_Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit ``count`` trees by Newton boosting on the log loss.

        ``features`` has one column per example. Each tree uses a random half of the features, so
        the model does not rely on any single one.
        """
        rng = np.random.default_rng(0)
        logits, trees = np.zeros(len(labels)), []
        for _ in range(count):
            probs = 1 / (1 + np.exp(-logits))
            gradients, hessians = probs - labels, probs * (1 - probs)
            splits = _grow_tree(features, gradients, hessians, depth, rng)
            nodes = _leaf_indices(features, splits)
            grad, hess = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            trees.append(_Tree(splits, -learning_rate * grad / (hess + _SHRINKAGE)))
            logits += trees[-1].leaves[nodes]
        return cls(tuple(trees))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

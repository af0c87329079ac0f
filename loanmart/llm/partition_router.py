"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut, and
a softmax classifier is trained to predict which partitions contain a vector's neighbours. See
Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search"
(ICLR 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NUM_NEIGHBOURS = 15
_MAX_IMBALANCE = 1.05
_SEEDING_PASSES = 10
_REFINING_PASSES = 10
_TRAINING_STEPS = 400
_TRAINING_BATCH_SIZE = 512
_GRAPH_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.bias

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_parts: int, seed: int = 0) -> Router:
    """Fit a router with at most ``num_parts`` partitions, deduplicating vectors by direction."""
    vectors = np.unique(l2_normalize(sample).astype(np.float32), axis=0)
    num_parts = min(num_parts, len(vectors) // (_NUM_NEIGHBOURS + 1))
    if num_parts < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(vectors)
    labels = balanced_partition(vectors, graph, num_parts, rng)
    # Soft labels teach the classifier which additional partitions are worth probing.
    soft_labels = _count_labels(np.column_stack([labels, labels[graph]]), num_parts) / (
        _NUM_NEIGHBOURS + 1
    )
    return _train_classifier(vectors, soft_labels, rng)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    graph = np.empty((len(vectors), _NUM_NEIGHBOURS), np.int64)
    for start in range(0, len(vectors), _GRAPH_ROWS_PER_BATCH):
        batch = slice(start, start + _GRAPH_ROWS_PER_BATCH)
        similarity = vectors[batch] @ vectors.T
        np.fill_diagonal(similarity[:, start:], -np.inf)
        graph[batch] = np.argpartition(similarity, -_NUM_NEIGHBOURS, axis=1)[
            :, -_NUM_NEIGHBOURS:
        ]
    return graph


def balanced_partition(
    vectors: np.ndarray, graph: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to capacity-limited partitions using k-means seeding, then label propagation."""
    capacity = math.ceil(_MAX_IMBALANCE * len(vectors) / num_parts)
    centred = vectors - vectors.mean(axis=0)
    centroids = centred[rng.choice(len(vectors), num_parts, replace=False)]
    for _ in range(_SEEDING_PASSES):
        labels = _assign_with_capacity(centred @ l2_normalize(centroids).T, capacity)
        centroids = _count_labels(labels[:, None], num_parts).T @ centred

    node_ids = np.arange(len(vectors))
    for _ in range(_REFINING_PASSES):
        edge_counts = _count_labels(labels[graph], num_parts)
        np.add.at(edge_counts, (graph, labels[:, None]), 1)
        # Pin a random half of the nodes so that neighbours do not oscillate between partitions.
        edge_counts[node_ids, labels] += np.where(
            rng.random(len(vectors)) < 0.5, np.inf, 0.5
        )
        labels = _assign_with_capacity(edge_counts, capacity)
    return labels


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each node to its best non-full partition, highest affinity first."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(free_slots > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < free_slots[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels


def _count_labels(labels: np.ndarray, num_parts: int) -> np.ndarray:
    """Count the occurrences of each partition label in every row."""
    counts = np.zeros((len(labels), num_parts), np.float32)
    np.add.at(counts, (np.arange(len(labels))[:, None], labels), 1)
    return counts


def _train_classifier(
    vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Fit a softmax regression using mini-batch SGD with linear learning rate decay."""
    mean = vectors.mean(axis=0)
    scale = np.linalg.norm(vectors - mean, ord=2) / math.sqrt(len(vectors))
    inputs = np.column_stack(
        [(vectors - mean) / scale, np.ones(len(vectors), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for learning_rate in np.linspace(
        targets.shape[1] / 8, 0, _TRAINING_STEPS, dtype=np.float32
    ):
        batch = rng.integers(len(inputs), size=_TRAINING_BATCH_SIZE)
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        weights -= learning_rate * inputs[batch].T @ errors / _TRAINING_BATCH_SIZE
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)

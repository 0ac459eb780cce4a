"""Learned vector space partitioning: split a sample's k-NN graph into balanced partitions, then fit a classifier.

The method follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

import math
from dataclasses import dataclass

import numpy as np

from deskmill.llm.arrays import spread

_GRAPH_BLOCK_SIZE = 256
_REFINEMENT_STEPS = 20
_TRAINING_STEPS = 80


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts from a vector's direction which partitions contain its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    def likeliest(self, vectors: np.ndarray) -> np.ndarray:
        return self._logits(vectors).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector, from most to least probable."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _normalize_vectors(vectors) @ self.weights + self.biases


def fit_router(
    sample: np.ndarray, num_partitions: int, num_neighbours: int = 20
) -> Router:
    """Partition a sample and fit a router that predicts the partitions of each vector's neighbours.

    The sample must consist of non-zero vectors in random order.
    """
    unit_vectors = _normalize_vectors(sample).astype(np.float32)
    graph = neighbour_graph(unit_vectors, min(num_neighbours, len(sample)))
    labels = balanced_partition(graph, unit_vectors @ unit_vectors[:num_partitions].T)
    nodes = np.arange(len(graph)).repeat(graph.shape[1])
    return _fit_softmax(
        unit_vectors,
        _count_by_node_and_partition(
            nodes, labels[graph.ravel()], len(graph), num_partitions
        )
        / graph.shape[1],
    )


def neighbour_graph(vectors: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product."""
    score_blocks = (
        vectors[start : start + _GRAPH_BLOCK_SIZE] @ vectors.T
        for start in range(0, len(vectors), _GRAPH_BLOCK_SIZE)
    )
    return np.concatenate(
        [
            np.argpartition(scores, -num_neighbours)[:, -num_neighbours:].copy()
            for scores in score_blocks
        ]
    )


def balanced_partition(graph: np.ndarray, affinity: np.ndarray) -> np.ndarray:
    """Find balanced partitions with a small edge cut, using label propagation from the initial ``affinity``."""
    endpoints = np.arange(len(graph)).repeat(graph.shape[1]), graph.ravel()
    nodes = np.concatenate(endpoints)
    neighbours = np.concatenate(endpoints[::-1])
    for _ in range(_REFINEMENT_STEPS):
        affinity = affinity / 2 + _count_by_node_and_partition(
            nodes, _assign_with_capacity(affinity)[neighbours], *affinity.shape
        )
    return _assign_with_capacity(affinity)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _count_by_node_and_partition(
    nodes: np.ndarray, partitions: np.ndarray, num_nodes: int, num_partitions: int
) -> np.ndarray:
    counts = np.bincount(
        nodes * num_partitions + partitions, minlength=num_nodes * num_partitions
    )
    return counts.reshape(num_nodes, num_partitions).astype(np.float32)


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign each node to its best partition with spare capacity, giving priority to higher affinities."""
    num_nodes, num_partitions = affinity.shape
    capacity = np.full(num_partitions, math.ceil(num_nodes / num_partitions))
    labels = np.empty(num_nodes, np.int64)
    unassigned = np.arange(num_nodes)
    while len(unassigned):
        best_partitions = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        unassigned = unassigned[
            np.lexsort((-affinity[unassigned, best_partitions], best_partitions))
        ]
        partitions, ranks = spread(
            np.bincount(best_partitions, minlength=num_partitions)
        )
        accepted = ranks < capacity[partitions]
        labels[unassigned[accepted]] = partitions[accepted]
        capacity -= np.bincount(partitions[accepted], minlength=num_partitions)
        unassigned = unassigned[~accepted]
    return labels


def _fit_softmax(inputs: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy with Nesterov momentum, preconditioned by a fixed Hessian bound to avoid overshooting."""
    design_matrix = np.pad(inputs, [(0, 0), (0, 1)], constant_values=1)
    hessian_bound = design_matrix.T.astype(
        np.float64
    ) @ design_matrix / 2 + 1e-3 * np.eye(design_matrix.shape[1])
    preconditioner = np.linalg.inv(hessian_bound).astype(np.float32)
    weights = lookahead = np.zeros(
        (design_matrix.shape[1], targets.shape[1]), np.float32
    )
    for step in range(_TRAINING_STEPS):
        logits = design_matrix @ lookahead
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        weights, prev_weights = (
            lookahead - preconditioner @ (design_matrix.T @ errors),
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return Router(weights[:-1].astype(np.float64), weights[-1].astype(np.float64))

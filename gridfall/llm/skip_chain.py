"""A skip-chain conditional random field (CRF), based on Sutton and McCallum (2004).

Nodes have hashed features, and all edges of a type share one table of pairwise label potentials.
Marginals are computed with loopy belief propagation in both training and inference. Arrays have one
row per label so that each step operates on long contiguous vectors.

Evidence decays over long paths, so each node group has an anchor: the member with the lowest
probability of label 0 given its context. The anchor sends its beliefs directly to all other members.
This link is one-way, so repeated mentions without context cannot override the anchor through it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from gridfall.llm.descent import Adam

TOLERANCE = 1e-3
EPOCHS = 50

_MIN_FEATURE_COUNT = 6
_LEARNING_RATE = 0.4
_POTENTIAL_PENALTY = 10.0
# A smoothed L1 penalty on the weights keeps incidental neighbouring words out of the model.
_SPARSITY = 2.0
# Messages can oscillate indefinitely in a cycle, so damp an edge increasingly after this many updates.
_FULL_STEPS = 20
_DAMPING = 0.9


@dataclass(frozen=True)
class Graph:
    """CRF input with one row of hashes per feature template and two endpoint rows per edge type.

    Nodes with the same value in `groups` share an anchor.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]
    groups: np.ndarray | None = None

    @cached_property
    def inner_kinds(self) -> list[int]:
        """The edge types that only connect nodes within the same group."""
        edges = enumerate(self.edges if self.groups is not None else ())
        return [
            edge_type
            for edge_type, endpoints in edges
            if np.array_equal(*self.groups[endpoints])
        ]


@dataclass(frozen=True)
class RandomField:
    """A skip-chain CRF model.

    `weights[label, i]` is the weight of `features[i]`; unknown features map to a final zero column.
    `pull[label, other]` weights the anchor's belief in `other` when scoring `label` for a node.
    """

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray
    pull: np.ndarray | None = None

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, num_labels: int) -> "RandomField":
        """Fit the weights with Adam to match expected and observed feature and label-pair counts."""
        features, counts = np.unique(graph.features, return_counts=True)
        features = features[counts >= _MIN_FEATURE_COUNT]
        weights = np.zeros((num_labels, len(features) + 1), np.float32)
        potentials = np.zeros((len(graph.edges), num_labels, num_labels), np.float32)
        anchor_weights = np.zeros((num_labels, num_labels), np.float32)
        model = cls(features, weights, potentials, anchor_weights)

        columns = model._columns(graph) % weights.shape[1]
        one_hot_labels = np.eye(num_labels, dtype=np.float32)[:, labels]
        observed_pairs = np.array(
            [
                one_hot_labels[:, src] @ one_hot_labels[:, dst].T
                for src, dst in graph.edges
            ]
        )
        weight_optimizer = Adam(weights)
        potential_optimizer = Adam(potentials)
        anchor_optimizer = Adam(anchor_weights)
        for epoch in range(EPOCHS):
            unary_scores, anchor_beliefs = model._evidence(columns, graph)
            beliefs, messages = model._propagate(unary_scores, graph.edges)
            residuals = _softmax(beliefs) - one_hot_labels
            weight_grad = np.array(
                [
                    np.bincount(
                        columns.ravel(),
                        np.tile(residual, len(columns)),
                        weights.shape[1],
                    )
                    for residual in residuals
                ]
            )
            weight_grad[:, -1] = 0
            potential_grad = (
                model._expected_pairs(graph, beliefs, messages) - observed_pairs
            )
            # Tie the within-group agreement weight across labels so repetition alone favours none.
            for edge_type in graph.inner_kinds:
                np.fill_diagonal(
                    potential_grad[edge_type], potential_grad[edge_type].trace()
                )
            learning_rate = _LEARNING_RATE * (1 - epoch / EPOCHS)
            weight_optimizer.step(
                weight_grad + _SPARSITY * np.tanh(weights / 0.1), learning_rate
            )
            potential_optimizer.step(
                potential_grad + _POTENTIAL_PENALTY * potentials, learning_rate
            )
            anchor_optimizer.step(
                residuals @ anchor_beliefs.T + anchor_weights, learning_rate
            )
        return cls(features, weights, potentials, anchor_weights)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal probabilities with one row per label and one column per node."""
        unary_scores, _ = self._evidence(self._columns(graph), graph)
        return _softmax(self._propagate(unary_scores, graph.edges)[0])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _columns(self, graph: Graph) -> np.ndarray:
        return self._index.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )

    def _evidence(
        self, columns: np.ndarray, graph: Graph
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's unary log scores (from features and anchor) and its anchor's beliefs."""
        unary_scores = sum(self.weights.take(row, axis=1) for row in columns)
        if graph.groups is None or self.pull is None:
            return unary_scores, np.zeros_like(unary_scores)
        groups = pd.factorize(graph.groups)[0]
        context_edges = [
            endpoints[:, groups[endpoints[0]] != groups[endpoints[1]]]
            for endpoints in graph.edges
        ]
        local_beliefs = _softmax(self._propagate(unary_scores, context_edges)[0])
        order = np.lexsort((local_beliefs[0], groups))
        anchors = order[np.flatnonzero(np.diff(groups[order], prepend=-1))]
        anchor_beliefs = local_beliefs.take(anchors[groups], axis=1)
        anchor_beliefs[0], anchor_beliefs[:, anchors] = 0, 0
        return unary_scores + self.pull @ anchor_beliefs, anchor_beliefs

    def _propagate(
        self, unary_scores: np.ndarray, edges: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list]:
        """Return log beliefs and, per edge type, the log messages to the first and second endpoints.

        An edge is updated while a message to either endpoint changes by more than `TOLERANCE`, so
        evidence can propagate any distance and a document's result does not depend on its batch.
        """
        beliefs = unary_scores.copy()
        factors = np.exp(self.potentials)
        messages = [
            np.zeros((2, len(unary_scores), endpoints.shape[1]), unary_scores.dtype)
            for endpoints in edges
        ]
        update_counts = [
            np.zeros(endpoints.shape[1], unary_scores.dtype) for endpoints in edges
        ]
        is_active = np.ones(unary_scores.shape[1], bool)
        while is_active.any():
            updates = []
            for factor, endpoints, edge_messages, counts in zip(
                factors, edges, messages, update_counts
            ):
                active_edges = np.flatnonzero(
                    is_active[endpoints[0]] | is_active[endpoints[1]]
                )
                receivers = endpoints.take(active_edges, axis=1)
                prev_messages = edge_messages.take(active_edges, axis=2)
                src_cavity, dst_cavity = _cavity_beliefs(
                    beliefs, receivers, prev_messages
                )
                step_size = _DAMPING ** np.maximum(
                    counts[active_edges] - _FULL_STEPS, 0
                )
                delta = (
                    np.log([factor @ dst_cavity, factor.T @ src_cavity]) - prev_messages
                ) * step_size
                edge_messages[:, :, active_edges] = prev_messages + delta
                counts[active_edges] += 1
                updates += zip(receivers, delta)
            is_active[:] = False
            for receivers, delta in updates:
                for label_beliefs, label_delta in zip(beliefs, delta):
                    np.add.at(label_beliefs, receivers, label_delta)
                is_active[receivers[np.abs(delta).max(axis=0) > TOLERANCE]] = True
        return beliefs, messages

    def _expected_pairs(
        self, graph: Graph, beliefs: np.ndarray, messages: list
    ) -> np.ndarray:
        expected_counts = np.exp(self.potentials)
        for edge_type, factor in enumerate(expected_counts):
            src_cavity, dst_cavity = _cavity_beliefs(
                beliefs, graph.edges[edge_type], messages[edge_type]
            )
            factor *= (
                src_cavity
                / (src_cavity * (factor @ dst_cavity)).sum(axis=0)
                @ dst_cavity.T
            )
        return expected_counts


def _cavity_beliefs(
    beliefs: np.ndarray, endpoints: np.ndarray, messages: np.ndarray
) -> list[np.ndarray]:
    """Return the beliefs at both endpoints of each edge, excluding the messages along that edge."""
    return [
        _softmax(beliefs.take(nodes, axis=1) - incoming)
        for nodes, incoming in zip(endpoints, messages)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -60))
    return exp_logits / exp_logits.sum(axis=0)

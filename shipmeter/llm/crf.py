"""Linear-chain conditional random field (CRF) in which each item is a set of named features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shipmeter.llm.arrays import lengths_to_offsets, owners
from shipmeter.llm.fitting import Objective, SparseRows, minimize

Item = Sequence[str]
LabelledSequence = tuple[Sequence[Item], Sequence[int]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per feature and label, and transition weights per label pair."""

    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[LabelledSequence],
        n_labels: int = 2,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Fit by maximising the log-likelihood minus the L2 term `penalty * ||w||^2 / 2`."""
        feature_names = set().union(*(item for items, _ in sequences for item in items))
        features = {name: index for index, name in enumerate(sorted(feature_names))}
        objective = training_objective(sequences, features, n_labels, penalty)
        weights = minimize(objective, (len(features) + n_labels) * n_labels)
        return cls(features, *np.split(weights.reshape(-1, n_labels), [len(features)]))

    def decode(self, items: Sequence[Item]) -> list[int]:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored."""
        if not items:
            return []
        matrix = _indicators(items, self.features)
        best_scores, *remaining_scores = zip(
            *(matrix.times(weights).tolist() for weights in self.emissions.T)
        )
        incoming_weights = self.transitions.T.tolist()
        backpointers = []
        for scores in remaining_scores:
            candidates_by_label = [
                [
                    prev_score + weight
                    for prev_score, weight in zip(best_scores, weights)
                ]
                for weights in incoming_weights
            ]
            backpointers.append(
                [
                    candidates.index(max(candidates))
                    for candidates in candidates_by_label
                ]
            )
            best_scores = [
                max(candidates) + score
                for candidates, score in zip(candidates_by_label, scores)
            ]
        path = [best_scores.index(max(best_scores))]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]


def training_objective(
    sequences: Sequence[LabelledSequence],
    features: dict[str, int],
    n_labels: int,
    penalty: float,
) -> Objective:
    """Build the L2-regularised negative log-likelihood over flattened [emissions, transitions]."""
    items = [item for seq_items, _ in sequences for item in seq_items]
    labels = np.array(
        [label for _, seq_labels in sequences for label in seq_labels], np.int64
    )
    matrix = _indicators(items, features)

    # Vectorize across sequences: step t indexes the t-th item of every sequence that has one.
    lengths = np.array(
        [len(seq_labels) for _, seq_labels in sequences if len(seq_labels)]
    )
    offsets = lengths_to_offsets(lengths)
    steps = [offsets[:-1][lengths > step] + step for step in range(1, lengths.max())]
    non_initial = np.setdiff1d(np.arange(len(items)), offsets)
    observed = np.eye(n_labels)[labels]
    observed_pairs = observed[non_initial - 1].T @ observed[non_initial]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions, transitions = np.split(params.reshape(-1, n_labels), [len(features)])
        scores = np.column_stack([matrix.times(weights) for weights in emissions.T])
        forward, backward = _forward_backward(scores, transitions, steps)
        log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
        backward -= np.repeat(log_partition, lengths)[:, None]
        suffix_scores = (scores + backward)[non_initial, None, :]
        expected_pairs = np.exp(
            forward[non_initial - 1, :, None] + transitions + suffix_scores
        ).sum(axis=0)
        residuals = np.exp(forward + backward) - observed
        emission_gradient = np.column_stack(
            [matrix.transposed_times(residual) for residual in residuals.T]
        )
        loss = (
            log_partition.sum()
            - (scores * observed).sum()
            - (transitions * observed_pairs).sum()
        )
        gradient = np.append(emission_gradient, expected_pairs - observed_pairs)
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return objective


def _indicators(items: Sequence[Item], features: dict[str, int]) -> SparseRows:
    columns = np.array(
        [features.get(name, -1) for item in items for name in item], np.int64
    )
    rows = owners([len(item) for item in items])
    is_known = columns >= 0
    return SparseRows(
        rows[is_known],
        columns[is_known],
        np.ones(is_known.sum()),
        (len(items), len(features)),
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-space forward and backward scores for each item and label."""
    forward = scores.astype(float)
    backward = np.zeros(scores.shape)
    for indices in steps:
        forward[indices] += np.logaddexp.reduce(
            forward[indices - 1, :, None] + transitions, axis=1
        )
    for indices in reversed(steps):
        suffix_scores = (scores[indices] + backward[indices])[:, None, :]
        backward[indices - 1] = np.logaddexp.reduce(transitions + suffix_scores, axis=2)
    return forward, backward

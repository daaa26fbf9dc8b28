"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetscope.llm.fitting import minimise_with_adam

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LineModel:
    """CRF that scores labels as ``bias + weights . features`` per content line, plus ``transitions[previous][next]``."""

    weights: tuple[float, ...]
    bias: float = 0.0
    transitions: tuple[tuple[float, float], tuple[float, float]] = (
        (0.0, 0.0),
        (0.0, 0.0),
    )

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each line's emission score for the content label."""
        return (features * np.array(self.weights)).sum(axis=1) + self.bias

    def viterbi(self, emissions: Sequence[float]) -> list[bool]:
        """Return the highest-scoring label sequence for one text's lines, breaking ties in favour of content."""
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        boilerplate = 0.0
        content = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            scores = (boilerplate + trans_00, content + trans_10), (
                boilerplate + trans_01,
                content + trans_11,
            )
            backpointers.append(
                (scores[0][1] >= scores[0][0], scores[1][1] >= scores[1][0])
            )
            boilerplate = max(scores[0])
            content = max(scores[1]) + emission
        labels = [content >= boilerplate]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(cls, sequences: Sequence[tuple[np.ndarray, np.ndarray]]) -> LineModel:
        """Fit by L2-regularised maximum likelihood on non-empty ``(per-line features, labels)`` sequences."""
        lengths = np.array([len(labels) for _, labels in sequences])
        features, labels = (np.concatenate(column) for column in zip(*sequences))
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 0.01
        design = np.column_stack([(features - mean) / std, np.ones(len(features))])
        mask = np.arange(lengths.max()) < lengths[:, None]
        observed_counts = sum(
            np.bincount(2 * tags[:-1] + tags[1:], minlength=4) for _, tags in sequences
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            emissions = np.zeros(mask.shape)
            emissions[mask] = design @ params[4:]
            marginals, expected_counts = _forward_backward(
                emissions.T, mask.T, params[:4].reshape(2, 2)
            )
            return (
                np.append(
                    expected_counts.ravel() - observed_counts,
                    (marginals.T[mask] - labels) @ design,
                )
                + _L2_PENALTY * params
            )

        params = minimise_with_adam(
            compute_gradient, np.zeros(4 + design.shape[1]), rate=0.2, steps=200
        )
        weights = params[4:-1] / std
        transitions = tuple(map(tuple, params[:4].reshape(2, 2).tolist()))
        return cls(
            tuple(weights.tolist()), float(params[-1] - weights @ mean), transitions
        )


def _forward_backward(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded ``(line, sequence)`` arrays; return P(content) and expected transition counts."""
    exp_emissions = np.stack(
        [np.ones_like(emissions), np.exp(np.clip(emissions, -50, 50))], axis=2
    )
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    for line in range(len(exp_emissions)):
        raw_forward = exp_emissions[line] * (
            forward[line - 1] @ exp_transitions if line else 1
        )
        forward[line] = raw_forward / raw_forward.sum(axis=1, keepdims=True)

    marginals = np.empty_like(emissions)
    expected_counts = np.zeros((2, 2))
    backward = np.ones_like(exp_emissions[0])
    for line in reversed(range(len(exp_emissions))):
        joint = forward[line] * backward
        marginals[line] = joint[:, 1] / joint.sum(axis=1)
        if line:
            weighted_backward = exp_emissions[line] * backward
            prev_backward = weighted_backward @ exp_transitions.T
            norm = (forward[line - 1] * prev_backward).sum(axis=1, keepdims=True)
            expected_counts += exp_transitions * (
                forward[line - 1].T @ (weighted_backward / norm * mask[line, :, None])
            )
            backward = np.where(mask[line, :, None], prev_backward / norm, 1.0)
    return marginals, expected_counts

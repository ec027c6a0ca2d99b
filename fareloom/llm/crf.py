"""Linear-chain conditional random field (CRF) for BIO span tagging.

Sequences are concatenated: ``features`` has one row per feature template and one column per token, and sequence ``i``
covers tokens ``bounds[i]:bounds[i + 1]``. Each sequence is implicitly padded with an ``OUTSIDE`` tag at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3
_ALLOWED_TRANSITIONS = np.ones((NUM_TAGS, NUM_TAGS), bool)
_ALLOWED_TRANSITIONS[OUTSIDE, INSIDE] = False


@dataclass(frozen=True)
class Crf:
    """CRF model with ``weights`` indexed by (tag, feature) and ``transitions`` indexed by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        tags: np.ndarray,
        feature_count: int,
        penalty: float = 0.3,
        num_iterations: int = 60,
    ) -> Crf:
        """Maximise the conditional log-likelihood of ``tags`` with an L2 ``penalty``, using Rprop."""
        num_weights = NUM_TAGS * feature_count

        def build_model(params: np.ndarray) -> Crf:
            return cls(
                params[:num_weights].reshape(NUM_TAGS, -1),
                np.where(
                    _ALLOWED_TRANSITIONS,
                    params[num_weights:].reshape(NUM_TAGS, -1),
                    -np.inf,
                ),
            )

        params, prev_signs = np.zeros((2, num_weights + NUM_TAGS * NUM_TAGS))
        step_sizes = np.full(len(params), 0.1)
        for _ in range(num_iterations):
            signs = np.sign(
                build_model(params).gradient(features, bounds, tags) - penalty * params
            )
            agreement = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            prev_signs = np.where(agreement < 0, 0.0, signs)
            params = params + step_sizes * prev_signs
        return build_model(params)

    def gradient(
        self, features: np.ndarray, bounds: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Return observed minus expected counts for the weights, then the transitions, using forward-backward."""
        scores = self._scores(features)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transition_potentials = np.exp(self.transitions)
        timesteps = _timestep_indices(bounds[:-1], bounds[1:])
        last_indices = bounds[1:][np.diff(bounds) > 0] - 1
        alpha = np.tile(np.eye(NUM_TAGS)[OUTSIDE], (len(tags), 1))
        beta = np.tile(transition_potentials[:, OUTSIDE], (len(tags), 1))
        for idx in timesteps[1:]:
            alpha[idx] = _normalise_rows(
                alpha[idx - 1] @ transition_potentials * emissions[idx - 1]
            )
        for idx in reversed(timesteps[1:]):
            beta[idx - 1] = _normalise_rows(
                beta[idx] * emissions[idx] @ transition_potentials.T
            )
        weighted_beta = emissions * beta
        weighted_beta /= (alpha @ transition_potentials * weighted_beta).sum(
            axis=1, keepdims=True
        )
        residuals = (
            np.eye(NUM_TAGS)[tags] - alpha @ transition_potentials * weighted_beta
        )

        prev_tags = np.roll(tags, 1)
        prev_tags[bounds[:-1][np.diff(bounds) > 0]] = OUTSIDE
        observed = np.bincount(
            prev_tags * NUM_TAGS + tags, minlength=NUM_TAGS * NUM_TAGS
        ).reshape(NUM_TAGS, NUM_TAGS)
        transition_grad = observed - transition_potentials * (alpha.T @ weighted_beta)
        transition_grad[:, OUTSIDE] += residuals[last_indices].sum(axis=0)
        feature_count = self.weights.shape[1]
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(tag_residuals, len(features)), feature_count
            )
            for tag_residuals in residuals.T
        ]
        return np.concatenate([*weight_grads, transition_grad.ravel()])

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding.

        Nearly all tokens are provably ``OUTSIDE`` on every optimal path. Pruning them splits the sequences into short
        segments, which are decoded as one vectorised batch.
        """
        scores = self._scores(features)
        is_candidate = self._may_be_in_span(scores)
        is_boundary = np.ones(len(is_candidate) + 1, bool)
        is_boundary[1:-1] = ~(is_candidate[1:] & is_candidate[:-1])
        is_boundary[bounds] = True
        candidates = np.flatnonzero(is_candidate)
        starts = np.flatnonzero(is_boundary[candidates])
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = self._viterbi(
            scores[candidates],
            _timestep_indices(
                starts, np.append(starts[1:], len(candidates))[: len(starts)]
            ),
        )
        return tags

    def _may_be_in_span(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens for which an upper bound on a covering span's score reaches the all-``OUTSIDE`` score."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_from_span = relative_transitions[BEGIN:].max(axis=0)
        begin_margin, inside_margin = (
            scores[:, tag] - scores[:, OUTSIDE] for tag in (BEGIN, INSIDE)
        )
        cumulative_gain = np.cumsum(
            np.maximum(
                begin_margin + max_from_span[BEGIN],
                inside_margin + max_from_span[INSIDE],
            )
        )
        best_start = np.maximum.accumulate(
            begin_margin + relative_transitions[OUTSIDE, BEGIN] - cumulative_gain
        )
        best_end = (
            np.maximum.accumulate(cumulative_gain[::-1])[::-1] + max_from_span[OUTSIDE]
        )
        return best_start + best_end >= -1e-6

    def _viterbi(self, scores: np.ndarray, timesteps: list[np.ndarray]) -> np.ndarray:
        best_scores = scores + self.transitions[OUTSIDE]
        backpointers = np.zeros(scores.shape, np.int8)
        for idx in timesteps[1:]:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            best_scores[idx], backpointers[idx] = scores[idx] + path_scores.max(
                axis=1
            ), path_scores.argmax(axis=1)
        tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for idx in reversed(timesteps[1:]):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((NUM_TAGS, features.shape[1]))
        for template in features:
            for score, weights in zip(scores, self.weights):
                score += weights.take(template)
        return scores.T


def _timestep_indices(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every sequence, then the second, and so on."""
    timesteps = []
    while (is_active := starts < ends).any():
        timesteps.append(starts[is_active])
        starts = starts[is_active] + 1
        ends = ends[is_active]
    return timesteps


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

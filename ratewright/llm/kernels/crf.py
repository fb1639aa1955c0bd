"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratewright.llm.kernels.ragged import bounds_to_row_indices, concat_ranges


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of ``features @ weights`` over the positions labelled 1,
    plus the ``transitions`` scores between adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> list[list[bool]]:
        """Return the highest-scoring label sequence for each ragged row of feature vectors."""
        emissions = (features * self.weights).sum(axis=1).tolist()
        return [
            self._viterbi(emissions[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]

    def _viterbi(self, emissions: list[float]) -> list[bool]:
        if not emissions:
            return []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        score0 = 0.0
        score1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            score0, score1 = max(score0 + t00, score1 + t10), max(
                score0 + t01, score1 + t11
            )
            score1 += emission
        labels = [score1 > score0]
        for previous in reversed(backpointers):
            labels.append(previous[labels[-1]])
        return labels[::-1]

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward to get label 1's marginals and the expected transition counts."""
        sizes = np.diff(bounds)
        indices = concat_ranges(0, sizes), 1, bounds_to_row_indices(bounds)
        potentials = np.ones((sizes.max(), 2, len(sizes)))
        potentials[indices] = np.exp(
            (features @ self.weights.astype(features.dtype)).clip(-50, 50)
        )
        exp_transitions = np.exp(self.transitions)

        forward = potentials.copy()
        for pos in range(1, len(potentials)):
            forward[pos] *= exp_transitions.T @ (
                forward[pos - 1] / forward[pos - 1].sum(axis=0)
            )
        backward = np.ones_like(potentials)
        counts = np.zeros((2, 2))
        for pos in range(len(potentials) - 1, 0, -1):
            weighted_backward = potentials[pos] * backward[pos]
            is_active = pos < sizes
            message = exp_transitions @ weighted_backward
            scale = is_active / (forward[pos - 1] * message).sum(axis=0)
            counts += exp_transitions * (forward[pos - 1] * scale @ weighted_backward.T)
            backward[pos - 1] = np.where(is_active, message / message.sum(axis=0), 1.0)
        joint = forward * backward
        return (joint / joint.sum(axis=1, keepdims=True))[indices], counts

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        n_steps: int = 60,
    ) -> ChainCrf:
        """Fit a CRF by MAP estimation with a unit-variance Gaussian prior centred on this model.

        Uses Rprop: each parameter's step size grows while its gradient keeps the same sign.
        """
        features = features.astype(np.float32)
        rows = bounds_to_row_indices(bounds)
        observed = np.bincount(
            (2 * labels[:-1] + labels[1:])[rows[:-1] == rows[1:]], minlength=4
        )
        prior = np.append(self.weights, self.transitions)
        model, params = self, prior
        step_sizes = np.full(len(prior), 0.1)
        direction = np.zeros(len(prior))
        for _ in range(n_steps):
            marginals, expected = model.expectations(features, bounds)
            errors = (labels - marginals).astype(np.float32)
            gradient = np.append(errors @ features, observed - expected.ravel()) - (
                params - prior
            )
            agreement = np.sign(gradient) * direction
            step_sizes = (
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1)
            ).clip(max=1)
            direction = np.sign(gradient) * (agreement >= 0)
            params = params + step_sizes * direction
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

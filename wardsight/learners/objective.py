"""Weighted logistic loss with clipped Newton steps (Chen and Guestrin, 2016)."""

from typing import NamedTuple, Self

import numpy as np


class Objective(NamedTuple):
    """The training objective of one model (scalar fields) or of several models at once (array fields).

    ``leaf_cap`` clips a leaf's Newton step before the learning rate is applied, and may be infinite.
    """

    learning_rate: float | np.ndarray
    positive_weight: float | np.ndarray
    leaf_cap: float | np.ndarray
    l2_penalty: float | np.ndarray

    def of(self, model_ids: np.ndarray) -> Self:
        """Select objectives by model index. Each field of the result has the shape of ``model_ids``."""
        return Objective(*(param[model_ids] for param in self))

    def derivatives(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return each row's gradient (real part) and hessian (imaginary part), so that one sum aggregates both."""
        probability = 0.5 + 0.5 * np.tanh(margins / 2)
        weight = np.where(labels == 1, self.positive_weight, 1)
        grad_hess = np.stack(
            [weight * (probability - labels), weight * probability * (1 - probability)],
            axis=-1,
        )
        return grad_hess.view(np.complex128)[..., 0]

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Compute each leaf's contribution to the margin from its summed `derivatives`."""
        return self.learning_rate * self._newton_step(
            sums.real, sums.imag + self.l2_penalty
        )

    def merit(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from a leaf's clipped Newton step, before the learning rate is applied."""
        regularized_hessian = hessian + self.l2_penalty
        step = self._newton_step(gradient, regularized_hessian)
        return step * (-2 * gradient - regularized_hessian * step)

    def _newton_step(
        self, gradient: np.ndarray, regularized_hessian: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            np.maximum(-gradient / regularized_hessian, -self.leaf_cap), self.leaf_cap
        )

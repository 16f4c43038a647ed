"""The Adam optimizer (Kingma and Ba, 2015), for the small models trained in NumPy."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates parameter arrays in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, given one gradient per parameter array."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._taken))
            param -= (
                learning_rate
                * first_moment
                / (1 - _MEAN_DECAY**self._taken)
                / (rms + 1e-8)
            )

"""The Adam optimiser (Kingma and Ba, 2015) for parameters stored as named NumPy arrays."""

import numpy as np

Parameters = dict[str, np.ndarray]

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates the parameter arrays in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters = parameters
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self.n_steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Perform one optimisation step using the loss gradients."""
        self.n_steps += 1
        learning_rate *= (1 - SQUARE_DECAY**self.n_steps) ** 0.5 / (
            1 - MEAN_DECAY**self.n_steps
        )
        for name, gradient in gradients.items():
            # The offset keeps the moments of unused weights from decaying into slow subnormal numbers.
            gradient = gradient + EPSILON**2
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
            )

"""A two-layer neural network in NumPy, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.1
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.999

# Clip standardised inputs so that a single outlier feature can't dominate the prediction.
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    emphasis: np.ndarray | float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        units: int,
        steps: int,
        seed: int,
        feature_weights: np.ndarray | float = 1.0,
    ) -> "Network":
        """Minimise cross-entropy with AdamW, decaying the learning rate linearly to zero over `steps` batches.

        Each feature is scaled so that its standard deviation equals its weight in `feature_weights`.
        If the targets are constant or empty, the network always predicts their smoothed mean, (sum + 1) / (count + 2).
        """
        rng = np.random.default_rng(seed)
        input_dim = inputs.shape[1]
        prior = np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)])
        params = [
            rng.normal(0, input_dim**-0.5, (input_dim, units)),
            np.zeros(units),
            np.zeros(units),
            prior,
        ]
        if len(np.unique(targets)) < 2:
            return cls(
                np.zeros(input_dim), np.ones(input_dim), feature_weights, *params
            )

        network = cls(
            inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, feature_weights, *params
        )
        scaled_inputs = network._standardised(inputs)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(targets), size=_BATCH_SIZE)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            gradients = network.gradients(scaled_inputs[batch], targets[batch])
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SQUARED_MOMENTUM) * (gradient**2 - v)
                update = (
                    m
                    / (1 - _MOMENTUM**step)
                    / (np.sqrt(v / (1 - _SQUARED_MOMENTUM**step)) + 1e-8)
                )
                param -= learning_rate * (update + _WEIGHT_DECAY * param)
        return network

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> "Network":
        """Return the network with its temperature fitted to held-out examples, or unchanged if there are none.

        Label smoothing stops a small, perfectly classified sample from driving the temperature to zero.
        """
        if not len(targets):
            return self
        smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
        temperatures = np.geomspace(1 / 16, 16, 161)
        logits = self.logits(inputs)
        losses = [
            np.sum(np.logaddexp(0, logits / t) - smoothed * logits / t)
            for t in temperatures
        ]
        return replace(self, temperature=float(temperatures[np.argmin(losses)]))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        return (
            self._hidden(self._standardised(inputs)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each row."""
        return _logistic(self.logits(inputs) / self.temperature)

    def gradients(
        self, scaled_inputs: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the four parameter arrays in order, given standardised inputs."""
        hidden = self._hidden(scaled_inputs)
        errors = (
            _logistic(hidden @ self.output_weights + self.output_bias) - targets
        ) / len(targets)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            scaled_inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return (
            np.clip((inputs - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)
            * self.emphasis
        )

    def _hidden(self, scaled_inputs: np.ndarray) -> np.ndarray:
        return np.maximum(scaled_inputs @ self.hidden_weights + self.hidden_bias, 0)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
_FOLDS = 4
_STEPS = 1500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# The optimal temperature is 0 when held-out rows are perfectly separated, so the search needs a lower bound.
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, _with_bias((features - self.centre) / self.scale))[
            1
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit on all rows, using the temperature that minimises log loss on out-of-fold logits."""
    folds = np.arange(len(labels)) % _FOLDS
    logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        held_out = folds == fold
        logits[held_out] = _fit(features[~held_out], labels[~held_out]).logits(
            features[held_out]
        )
    margins = np.where(labels == 1, logits, -logits)
    temperature = min(
        _TEMPERATURES, key=lambda candidate: np.logaddexp(0, -margins / candidate).sum()
    )
    return replace(_fit(features, labels), temperature=float(temperature))


def _fit(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise log loss with Adam and a fixed seed. The output layer starts at zero, so with no data all logits are 0."""
    rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
    layers = rng.normal(
        0, n_features**-0.5, (n_features + 1, HIDDEN_UNITS)
    ), np.zeros(HIDDEN_UNITS + 1)
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
    inputs = _with_bias((features - network.centre) / network.scale)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(n_rows, size=min(n_rows, _BATCH_ROWS))
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        for layer, grad, m, v in zip(
            layers,
            _gradients(layers, inputs[batch], labels[batch]),
            first_moments,
            second_moments,
        ):
            grad += _WEIGHT_DECAY * layer
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            layer -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def _forward(
    layers: tuple[np.ndarray, np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = _with_bias(np.maximum(inputs @ layers[0], 0))
    return hidden, hidden @ layers[1]


def _gradients(
    layers: tuple[np.ndarray, np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden, logits = _forward(layers, inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    return [
        inputs.T @ (np.outer(errors, layers[1]) * (hidden > 0))[:, :-1],
        hidden.T @ errors,
    ]


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

"""Forward pass and backpropagation for a dense network, as run by a training task on one block of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Networks are broadcast to every task, so their size is bounded.
MAX_PARAMETERS = 20_000_000


def _sigmoid(values: np.ndarray) -> None:
    np.tanh(values * 0.5, out=values)
    values += 1
    values *= 0.5


# Maps each activation name to its in-place function and its derivative in terms of the output.
ACTIVATIONS = {
    "linear": (lambda values: None, lambda output: 1),
    "relu": (
        lambda values: np.maximum(values, 0, out=values),
        lambda output: output > 0,
    ),
    "sigmoid": (_sigmoid, lambda output: output * (1 - output)),
    "tanh": (
        lambda values: np.tanh(values, out=values),
        lambda output: 1 - output * output,
    ),
}


def count_parameters(sizes: Sequence[int]) -> int:
    """Count the weights and biases for these layer sizes. Raise ValueError if there are too many to broadcast."""
    count = sum((n_inputs + 1) * n_units for n_inputs, n_units in pairwise(sizes))
    if count > MAX_PARAMETERS:
        raise ValueError(
            f"A network of {count:,} parameters exceeds the limit of {MAX_PARAMETERS:,}"
        )
    return count


@dataclass
class Network:
    """A dense network: layer sizes from input to output, per-layer activations and a flat parameter array.

    In vectorised training, the parameters, layers and batches all have a leading replica axis.
    """

    sizes: tuple[int, ...]
    activations: tuple[str, ...]
    parameters: np.ndarray

    @classmethod
    def initialise(
        cls, sizes: Sequence[int], activation: str = "relu", seed: int = 0
    ) -> Network:
        """Create a single-precision network with Glorot-uniform weights, zero biases and a linear output layer."""
        if activation not in ACTIVATIONS:
            raise ValueError(f"Unknown activation {activation!r}")
        activations = (activation,) * (len(sizes) - 2) + ("linear",)
        network = cls(
            tuple(sizes), activations, np.zeros(count_parameters(sizes), np.float32)
        )
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers():
            weights[:] = rng.uniform(-1, 1, weights.shape) * math.sqrt(
                6 / sum(weights.shape)
            )
        return network

    def matrices(self, flat: np.ndarray | None = None) -> list[np.ndarray]:
        """Return one matrix view per layer of `flat` (default: the parameters), with the biases as the last row."""
        flat = self.parameters if flat is None else flat
        views, start = [], 0
        for n_inputs, n_units in pairwise(self.sizes):
            end = start + (n_inputs + 1) * n_units
            views.append(
                flat[..., start:end].reshape(*flat.shape[:-1], n_inputs + 1, n_units)
            )
            start = end
        return views

    def layers(
        self, flat: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-layer views of `flat` (default: the parameters) as weights (inputs by units) and biases."""
        return [
            (matrix[..., :-1, :], matrix[..., -1, :]) for matrix in self.matrices(flat)
        ]

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass on one row or a matrix of rows and return the last layer's outputs."""
        if inputs.shape[-1] != self.sizes[0]:
            raise ValueError(
                f"The network reads {self.sizes[0]} inputs, not {inputs.shape[-1]}"
            )
        for (weights, biases), activation in zip(self.layers(), self.activations):
            inputs = inputs @ weights
            inputs += biases
            ACTIVATIONS[activation][0](inputs)
        return inputs


class Gradient:
    """The gradient of a network's loss, summed over a batch.

    A network with one output is a regressor, and its loss is half the squared error. With more outputs it is a
    classifier, and its loss is softmax cross-entropy. Each replica has its own random generator for dropout.
    """

    def __init__(self, network: Network, dropout: float, *rngs: np.random.Generator):
        self.total = np.zeros_like(network.parameters)
        self._layers = [
            (weights, biases[..., None, :]) for weights, biases in network.layers()
        ]
        self._slots = network.layers(self.total)
        self._activations = [ACTIVATIONS[name] for name in network.activations]
        self._dropout, self._randoms = dropout, rngs

    def compute(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Write the batch gradient to `total` and return the network's outputs. Class targets must be one-hot."""
        last_layer, cache = len(self._layers) - 1, []
        for layer, ((weights, biases), (activate, derivative)) in enumerate(
            zip(self._layers, self._activations)
        ):
            outputs = inputs @ weights
            outputs += biases
            activate(outputs)
            activation_grad = derivative(outputs)
            if self._dropout and layer < last_layer:
                dropout_mask = self._kept_units(outputs)
                outputs *= dropout_mask
                activation_grad = np.multiply(
                    dropout_mask, activation_grad, out=dropout_mask
                )
            cache.append((inputs, activation_grad))
            inputs = outputs
        errors = (_softmax(outputs) if outputs.shape[-1] > 1 else outputs) - targets
        for layer in range(last_layer, -1, -1):
            (inputs, activation_grad), (weight_grad, bias_grad) = (
                cache[layer],
                self._slots[layer],
            )
            errors *= activation_grad
            np.matmul(inputs.mT, errors, out=weight_grad)
            np.add.reduce(errors, axis=-2, out=bias_grad)
            if layer:
                # For a single unit, the element-wise product equals the matrix product and is much faster.
                weights_t = self._layers[layer][0].mT
                errors = (
                    errors @ weights_t if errors.shape[-1] > 1 else errors * weights_t
                )
        return outputs

    def _kept_units(self, outputs: np.ndarray) -> np.ndarray:
        """Return an inverted dropout mask: 0 for dropped units, scaled up otherwise so inference needs no rescaling."""
        samples = np.empty(outputs.shape, np.float32)
        for rng, replica_samples in zip(
            self._randoms, samples.reshape(len(self._randoms), -1)
        ):
            rng.random(dtype=np.float32, out=replica_samples)
        return (samples >= self._dropout) * outputs.dtype.type(1 / (1 - self._dropout))


def _softmax(logits: np.ndarray) -> np.ndarray:
    probabilities = np.exp(logits - np.maximum.reduce(logits, axis=-1, keepdims=True))
    probabilities /= np.add.reduce(probabilities, axis=-1, keepdims=True)
    return probabilities


def encode_targets(network: Network, labels: np.ndarray) -> np.ndarray:
    """Encode labels to match the network's outputs: one-hot for a classifier, a single column for a regressor."""
    n_outputs = network.sizes[-1]
    dtype = network.parameters.dtype
    return (
        np.eye(n_outputs, dtype=dtype).take(labels, axis=0)
        if n_outputs > 1
        else labels.astype(dtype)[..., None]
    )


def output_gradients(
    network: Network, outputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of each row's loss with respect to its outputs."""
    return (_softmax(outputs) if outputs.shape[-1] > 1 else outputs) - encode_targets(
        network, labels
    )


def compute_row_scores(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a count of 1, the loss and a correct-prediction flag for each row. These can be summed across tasks."""
    # Column-major order speeds up the reductions over each row's few outputs.
    outputs = outputs.astype(np.float64, order="F")
    if outputs.shape[1] == 1:
        losses = np.square(outputs[:, 0] - labels) / 2
        is_correct = np.zeros(len(labels))
    else:
        shifted = outputs - outputs.max(axis=1, keepdims=True)
        losses = (
            np.log(np.exp(shifted).sum(axis=1))
            - shifted[np.arange(len(labels)), labels]
        )
        is_correct = outputs.argmax(axis=1) == labels
    return np.column_stack([np.ones(len(labels)), losses, is_correct])

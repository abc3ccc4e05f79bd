"""Single-node NumPy reference implementations used to validate the distributed neural network jobs."""

from itertools import groupby

import numpy as np

from tests.helpers import read_input_rows

_ACTIVATIONS = {
    "linear": (lambda z: z, np.ones_like),
    "relu": (lambda z: np.where(z > 0, z, 0), lambda z: z > 0),
    "tanh": (np.tanh, lambda z: 1 / np.cosh(z) ** 2),
    "sigmoid": (lambda z: 1 / (1 + np.exp(-z)), lambda z: 1 / (2 + 2 * np.cosh(z))),
}


def load_layers(data_dir, model, table="model_weights"):
    """Return each layer's activation name and weight matrix, with the bias as the last column."""
    units = sorted(
        (r for r in read_input_rows(data_dir, table) if r["model"] == model),
        key=lambda r: (r["layer"], r["unit"]),
    )
    layers = [list(rows) for _, rows in groupby(units, key=lambda row: row["layer"])]
    return [
        (
            rows[0]["activation"],
            np.array([[*row["weights"], row["bias"]] for row in rows]),
        )
        for rows in layers
    ]


def _add_bias_column(x):
    return np.column_stack([x, np.ones(len(x))])


def forward(layers, x):
    for activation, weights in layers:
        x = _ACTIVATIONS[activation][0](_add_bias_column(x) @ weights.T)
    return x


def log_softmax(logits):
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def loss_and_accuracy(layers, x, y):
    logits = forward(layers, x)
    return (
        -log_softmax(logits)[np.arange(len(y)), y].mean(),
        (logits.argmax(axis=1) == y).mean(),
    )


def compute_gradients(layers, x, y):
    """Return the gradient of the mean cross-entropy loss for each layer."""
    upstream_grad = np.exp(log_softmax(forward(layers, x)))
    upstream_grad[np.arange(len(y)), y] -= 1
    gradients = []
    for layer_idx in reversed(range(len(layers))):
        activation, weights = layers[layer_idx]
        inputs = _add_bias_column(forward(layers[:layer_idx], x))
        delta = upstream_grad * _ACTIVATIONS[activation][1](inputs @ weights.T)
        gradients.insert(0, delta.T @ inputs / len(y))
        upstream_grad = delta @ weights[:, :-1]
    return gradients


def run_gradient_descent(layers, x, y, rate, epochs, adam=False):
    """Yield the initial layers, then the layers after each full-batch update."""
    first_moments, second_moments = [0] * len(layers), [0] * len(layers)
    yield layers
    for t in range(1, epochs + 1):
        updates = compute_gradients(layers, x, y)
        if adam:
            first_moments = [0.9 * m + 0.1 * g for m, g in zip(first_moments, updates)]
            second_moments = [
                0.999 * v + 0.001 * g * g for v, g in zip(second_moments, updates)
            ]
            updates = [
                m / (1 - 0.9**t) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
                for m, v in zip(first_moments, second_moments)
            ]
        layers = [
            (activation, weights - rate * update)
            for (activation, weights), update in zip(layers, updates)
        ]
        yield layers


def resize_image(image):
    height, width, _ = image.shape
    return np.array(
        [
            [
                image[(2 * r + 1) * height // 448, (2 * c + 1) * width // 448]
                for c in range(224)
            ]
            for r in range(224)
        ]
    )


def centred(image):
    return image[:, :, ::-1] - np.array([103.939, 116.779, 123.68])


def embedding(layers, image):
    pixels = centred(resize_image(image))
    patches = [
        pixels[r : r + 16, c : c + 16].ravel()
        for r in range(0, 224, 16)
        for c in range(0, 224, 16)
    ]
    return forward(layers, np.array(patches)).mean(axis=0)


def image_log_probabilities(data_dir, model, image):
    features = embedding(load_layers(data_dir, f"backbone_{model}"), image)
    return log_softmax(forward(load_layers(data_dir, f"head_{model}"), features[None]))[
        0
    ]

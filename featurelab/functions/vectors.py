"""Vector operations on array columns: pixel scaling, one-hot encoding, activations and losses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    exp,
    get,
    lit,
    log,
    nullif,
    size,
    tanh,
    transform,
    try_divide,
    when,
)

from featurelab.functions import ColumnOrName, as_column

_ACTIVATIONS: dict[str, Callable[[Column], Column]] = {
    "sigmoid": lambda x: 1 / (1 + exp(-x)),
    "tanh": lambda x: tanh(x),
    "relu": lambda x: when(x < 0, 0.0).otherwise(x),
}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row instead of once per element of an array that `func` iterates over."""
    return transform(array(value), func)[0]


def first_or_zero(values: ColumnOrName) -> Column:
    """Return the first element, or 0 if it is null or missing."""
    return coalesce(get(values, 0), lit(0))


def mean_or_zero(values: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or 0 if there are none."""
    non_null = array_compact(values)
    total = aggregate(non_null, lit(0.0), lambda acc, x: acc + x)
    return coalesce(try_divide(total, size(non_null)), lit(0.0))


def rescale(values: ColumnOrName, divisor: float) -> Column:
    """Divide each element by `divisor` and cast it to single precision."""
    return transform(values, lambda x: (x / divisor).cast("float"))


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def one_hot(index: ColumnOrName, width: Column | int) -> Column:
    """One-hot encode `index` as an array of length `width`; all zeros if the index is null or out of range."""
    index = as_column(index).cast("int")
    width = lit(width).cast("int")
    zero = lit(0)
    encoded = concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, width - index - 1)
    )
    return when((index >= 0) & (index < width), encoded).otherwise(
        array_repeat(zero, width)
    )


def index_of(value: ColumnOrName, names: Sequence) -> Column:
    """Return the zero-based index of the value in `names`, or null if it is not found."""
    if not names:
        return lit(None).cast("int")
    return (
        nullif(array_position(lit(list(names)), as_column(value)), lit(0)) - 1
    ).cast("int")


def name_of(index: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the element of `names` at a zero-based index, or null if the index is out of range."""
    return get(lit(list(names)), as_column(index))


def _exp_sum(logits: Column, max_logit: Column) -> Column:
    return aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities, subtracting the maximum logit first to avoid overflow."""
    logits = as_column(logits)

    def normalize(shift: Column) -> Column:
        return _bind_once(
            _exp_sum(logits, shift),
            lambda total: transform(logits, lambda x: exp(x - shift) / total),
        )

    return _bind_once(array_max(logits), normalize)


def apply_activation(values: ColumnOrName, activation: str) -> Column:
    """Apply 'sigmoid', 'tanh', 'relu' or 'softmax' to a vector."""
    if activation == "softmax":
        return softmax(values)
    if activation not in _ACTIVATIONS:
        raise ValueError(f"Unknown activation {activation!r}")
    return transform(values, _ACTIVATIONS[activation])


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the unclipped softmax cross-entropy loss from logits. For a one-hot label, pass its `argmax`."""
    logits = as_column(logits)
    label_logit = get(logits, as_column(label))
    return _bind_once(
        array_max(logits),
        lambda shift: log(_exp_sum(logits, shift)) + (shift - label_logit),
    )


def probability_cross_entropy(
    probabilities: ColumnOrName, label: ColumnOrName, min_prob: float = 1e-7
) -> Column:
    """Compute cross-entropy from probabilities clipped to at least `min_prob`, for models that output no logits."""
    label_prob = get(probabilities, as_column(label))
    return -log(when(label_prob < min_prob, min_prob).otherwise(label_prob))

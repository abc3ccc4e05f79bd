"""Training and evaluation passes over one block of examples.

Scores are arrays of row count, total loss and number of correct predictions. Like the other pass results, they are
partial aggregates to be summed across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import count, groupby, islice

import numpy as np

from featurelab.models.examples import Block
from featurelab.models.learner import Learner
from featurelab.models.narrow import is_narrow, narrow_epochs
from featurelab.models.network import Gradient, encode_targets, compute_row_scores
from featurelab.models.sums import add

# Target number of values per layer in a chunk, small enough to fit in the CPU cache.
VALUES_PER_CHUNK = 2**17


def get_block_rng(learner: Learner, block: Block) -> np.random.Generator:
    """Return a random generator seeded by the learner's seed, its current epoch and the block number."""
    return np.random.default_rng([learner.recipe.seed, learner.epoch, block.number])


def get_row_indices(learner: Learner, block: Block, held_out: bool) -> np.ndarray:
    """Return the indices of the held-out rows, or of the training rows if `held_out` is false."""
    return np.flatnonzero((block.parts == learner.held_out) == held_out)


def _iter_chunks(
    learner: Learner, block: Block, indices: np.ndarray, batch_size: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the inputs and labels of the given rows, using a chunk size that is a multiple of `batch_size`."""
    chunk_size = (
        VALUES_PER_CHUNK // max(learner.network.sizes) // batch_size + 1
    ) * batch_size
    for start in range(0, len(indices), chunk_size):
        yield block.take(
            indices[start : start + chunk_size], learner.network.parameters.dtype
        )


def measuring_pass(learner: Learner, block: Block) -> dict[str, np.ndarray]:
    """Compute the `held_out` scores with dropout disabled."""
    chunks = _iter_chunks(
        learner, block, get_row_indices(learner, block, held_out=True)
    )
    return {
        "held_out": sum(
            (
                compute_row_scores(learner.network.forward(x), y).sum(axis=0)
                for x, y in chunks
            ),
            np.zeros(3),
        )
    }


def gradient_pass(learner: Learner, block: Block) -> dict[str, np.ndarray]:
    """Compute the summed training `gradient`, and the `train` and `held_out` scores at the current weights."""
    network = learner.network
    gradient = Gradient(network, learner.recipe.dropout, get_block_rng(learner, block))
    sums = {"gradient": np.zeros_like(network.parameters), "train": np.zeros(3)}
    for inputs, labels in _iter_chunks(
        learner, block, get_row_indices(learner, block, held_out=False)
    ):
        sums["train"] += compute_row_scores(
            gradient.compute(inputs, encode_targets(network, labels)), labels
        ).sum(axis=0)
        sums["gradient"] += gradient.total
    return sums | measuring_pass(learner, block)


def _train_epoch(
    replicas: Learner,
    blocks: Sequence[Block],
    orders: Sequence[np.ndarray],
    gradient: Gradient,
) -> np.ndarray:
    """Train each replica for one epoch in the given row order, and return each batch's scores before its update."""
    batch_size = replicas.recipe.batch_size
    scores = [np.zeros((len(blocks), 0, 3))]
    for chunks in zip(
        *(
            _iter_chunks(replicas, block, order, batch_size)
            for block, order in zip(blocks, orders)
        )
    ):
        inputs, labels = map(np.stack, zip(*chunks))
        targets = encode_targets(replicas.network, labels)
        starts = range(0, labels.shape[1], batch_size)
        outputs = np.empty_like(targets)
        for start in starts:
            batch = inputs[:, start : start + batch_size]
            outputs[:, start : start + batch_size] = gradient.compute(
                batch, targets[:, start : start + batch_size]
            )
            replicas.step(gradient.total, batch.shape[1])
        row_scores = compute_row_scores(
            outputs.reshape(labels.size, -1), labels.ravel()
        )
        scores.append(
            np.add.reduceat(row_scores.reshape(*labels.shape, 3), starts, axis=1)
        )
    return np.concatenate(scores, axis=1)


def _train_replicas_vectorized(
    learner: Learner, blocks: Sequence[Block], epochs: int
) -> Iterator[dict[str, np.ndarray]]:
    """Train one replica per block, vectorised across replicas. The blocks must have equal training row counts."""
    network = replace(
        learner.network, parameters=np.stack([learner.network.parameters] * len(blocks))
    )
    replicas = replace(
        learner,
        network=network,
        moments=np.stack([learner.moments] * len(blocks), axis=1),
    )
    rngs = [get_block_rng(learner, block) for block in blocks]
    train_indices = [
        get_row_indices(learner, block, held_out=False) for block in blocks
    ]
    if learner.recipe.fused and is_narrow(learner) and len(train_indices[0]):
        train_data = [
            block.take(indices, network.parameters.dtype)
            for block, indices in zip(blocks, train_indices)
        ]
        epoch_iter = narrow_epochs(replicas, train_data, rngs)
    else:
        gradient = Gradient(network, learner.recipe.dropout, *rngs)
        orders = (
            [rng.permutation(indices) for rng, indices in zip(rngs, train_indices)]
            for _ in count()
        )
        epoch_iter = (
            _train_epoch(replicas, blocks, order, gradient) for order in orders
        )
    by_epoch = list(
        islice(epoch_iter, min(epochs, learner.recipe.epochs - learner.epoch))
    )
    for parameters, moments, by_step in zip(
        network.parameters, replicas.moments.swapaxes(0, 1), np.stack(by_epoch, 1)
    ):
        replica = replace(
            replicas, network=replace(network, parameters=parameters), moments=moments
        )
        yield replica.weighted_state(len(train_indices[0])) | {
            "train": by_step.sum(axis=1),
            "by_step": by_step,
        }


@np.errstate(over="ignore", invalid="ignore")
def learning_passes(
    learner: Learner, blocks: Sequence[Block], epochs: int = 1
) -> list[dict[str, np.ndarray]]:
    """Return each block's `learning_pass`. NumPy call overhead dominates small networks, so replicas are vectorised."""
    size_groups = groupby(
        blocks, lambda block: len(get_row_indices(learner, block, held_out=False))
    )
    return [
        sums
        for _, group in size_groups
        for sums in _train_replicas_vectorized(learner, list(group), epochs)
    ]


@np.errstate(over="ignore", invalid="ignore")
def learning_pass(
    learner: Learner, block: Block, epochs: int = 1, measure: bool = False
) -> dict[str, np.ndarray]:
    """Train a replica of the learner on a single block for up to `epochs` epochs.

    Returns its weighted state, the per-epoch `train` scores and the per-step `by_step` scores. With `measure`,
    also returns the `held_out` scores at the starting weights.
    """
    [sums] = _train_replicas_vectorized(learner, [block], epochs)
    return sums | measuring_pass(learner, block) if measure else sums


def team_pass(
    learner: Learner, block: Block, n_replicas: int, replica_rows: int, epochs: int
) -> dict[str, np.ndarray]:
    """Sum the `learning_pass` of up to `n_replicas` replicas, each given the next `replica_rows` rows of every part."""
    replica_ids = np.empty(len(block.parts), int)
    for part in np.unique(block.parts):
        replica_ids[block.parts == part] = (
            np.arange(np.count_nonzero(block.parts == part)) // replica_rows
        )
    splits = zip(
        *(
            np.split(values, np.flatnonzero(np.diff(replica_ids)) + 1)
            for values in block[:3]
        )
    )
    blocks = [
        Block(*split, number, block.divisor)
        for number, split in enumerate(splits, block.number * n_replicas)
    ]
    results = learning_passes(learner, blocks, epochs)
    by_step = np.concatenate([sums.pop("by_step") for sums in results], axis=1)
    return reduce(add, ([sums] for sums in results))[0] | {"by_step": by_step}

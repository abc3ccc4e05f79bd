"""Data-parallel training of dense networks.

Runs that are fitted together share their Spark jobs. There are three training modes:

* `fit_full_batch` computes the exact gradient over all rows, once per epoch.
* `fit_sequential` is standard mini-batch gradient descent. A round is one batch, which can be split across tasks.
* `fit_mini_batch` is for batches too small to justify a job each. In each round a fixed number of replicas train on
  several consecutive batches each and are then averaged (local SGD; Stich, 2019). With one replica this is standard
  mini-batch gradient descent.

The last two reshuffle all rows in every epoch, and the number of sequential updates grows linearly with the row count.
The same algorithm applies at every scale, and the result does not depend on the cluster or the input partitioning.

Rounds run sequentially. A large round is one job with a task per block, or per group of small replicas. Small rounds
would be dominated by job startup overhead, so one job runs several consecutive rounds (a `Leg`), with a task per run.
All of these execution strategies produce the same updates.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from featurelab.functions import ColumnOrName, as_column
from featurelab.models.active_units import active_gradient_pass
from featurelab.models.examples import Block, BlockTable, PackedExamples, StepLogConfig
from featurelab.models.feed import Feed, Shuffle, seeded_shuffle
from featurelab.models.handover import average_by_round
from featurelab.models.learner import HELD_OUT, TRAINING, Learner
from featurelab.models.legs import Leg
from featurelab.models.passes import (
    gradient_pass,
    learning_passes,
    measuring_pass,
    team_pass,
)
from featurelab.models.step_log import StepLog, build_step_table
from featurelab.models.sums import add
from featurelab.runtime import run_concurrently, create_local_df

# More replicas increase parallelism; fewer give more sequential updates.
REPLICAS = 8
# More batches per replica need fewer jobs; fewer reduce the drift between replicas.
BATCHES_PER_REPLICA = 32
# Number of rows in a batch that justifies a separate task.
ROWS_PER_TASK = 500
# Up to this size (rows x parameters), one core finishes a round faster than Spark can launch and collect a job.
LIGHT_ROUND = 2**27
# Replicas in a large round share a task up to this size (rows x parameters), to amortise the task startup cost.
WORK_PER_TASK = 2**29
STEPS_PER_LOG_FILE = 1000
# Block size for full-batch gradients: large enough for fast matrix products, small enough to balance across tasks.
GRADIENT_BLOCK_ROWS = 256
# Selecting the active units has a fixed cost per block, so larger blocks are needed to amortise it.
NEIGHBOURHOOD_ROWS = 1024


class Scores(NamedTuple):
    """Mean loss and accuracy over a set of rows; both are None if the set is empty."""

    n_rows: int = 0
    loss: float | None = None
    accuracy: float | None = None

    @classmethod
    def of(cls, sums: np.ndarray) -> Scores:
        n_rows, loss, n_correct = sums.tolist()
        return cls(int(n_rows), loss / n_rows, n_correct / n_rows) if n_rows else cls()


@dataclass
class Run:
    """A named learner and its learning curves, keyed by epoch."""

    name: str
    learner: Learner
    train: dict[int, Scores] = field(default_factory=dict)
    held_out: dict[int, Scores] = field(default_factory=dict)


def to_examples(
    df: DataFrame,
    key: str,
    features: ColumnOrName,
    label: ColumnOrName,
    held_out: Column | bool = False,
) -> DataFrame:
    """Project `df` to the training schema. Held-out rows are evaluated but never affect the weights."""
    split = when(lit(held_out), HELD_OUT).otherwise(0)
    return df.select(
        col(key).alias("key"),
        as_column(features).alias("features"),
        as_column(label).alias("label"),
        split.alias("part"),
    )


def fit_full_batch(
    df: DataFrame,
    runs: Sequence[Run],
    divisor: float = 1.0,
    pause_after: int | None = None,
    *,
    skip_inactive: bool = False,
) -> None:
    """Train with one update per epoch, using the gradient over all training rows.

    The learning curves record the scores after each epoch, with the initial weights as epoch 0. A paused run
    can be passed in again and resumes as if it had not been interrupted.

    `skip_inactive` is for wide ReLU networks on 2D points. Blocks then contain neighbouring points, and units that
    output 0 for a whole block are excluded from its matrix products. The gradient still covers all rows.
    """
    task, size = (
        (active_gradient_pass, NEIGHBOURHOOD_ROWS)
        if skip_inactive
        else (gradient_pass, GRADIENT_BLOCK_ROWS)
    )
    with PackedExamples(
        df, runs[0].learner.network.sizes[0], size, divisor, neighbours=skip_inactive
    ) as examples:
        pending = list(runs)
        while pending:
            results = examples.total(task, [run.learner for run in pending])
            updated = []
            for run, sums in zip(pending, results):
                learner, (n_rows, loss, _) = run.learner, sums["train"].tolist()
                run.train.setdefault(learner.epoch, Scores.of(sums["train"]))
                run.held_out.setdefault(learner.epoch, Scores.of(sums["held_out"]))
                if (
                    n_rows
                    and learner.status == TRAINING
                    and (pause_after is None or learner.epoch < pause_after)
                ):
                    learner.step(sums["gradient"], int(n_rows))
                    learner.close_epoch(n_rows, loss)
                    updated.append(run)
            pending = updated


def _get_batch_size(runs: Sequence[Run]) -> int:
    sizes = {run.learner.recipe.batch_size for run in runs}
    if len(sizes) > 1 or None in sizes:
        raise ValueError("Runs that share their batches must have the same batch size")
    return sizes.pop()


def _create_feed(
    df: DataFrame, runs: Sequence[Run], block_rows: int, round_rows: int, **options
) -> Feed:
    held_out = {run.learner.held_out for run in runs}
    return Feed(
        df,
        runs[0].learner.network.sizes[0],
        block_rows,
        round_rows,
        held_out,
        **options,
    )


def _is_small_round(runs: Sequence[Run], n_rows: int) -> bool:
    return (
        n_rows * max(len(run.learner.network.parameters) for run in runs) <= LIGHT_ROUND
    )


def _replicas_per_task(runs: Sequence[Run], replicas: int, n_rows: int) -> int:
    """Return how many replicas of `n_rows` each share a task, split evenly over at least `REPLICAS` tasks if possible."""
    max_per_task = WORK_PER_TASK // (
        n_rows * max(len(run.learner.network.parameters) for run in runs)
    )
    return max(
        size
        for size in range(1, max(min(max_per_task, replicas // REPLICAS), 1) + 1)
        if replicas % size == 0
    )


def choose_replica_count(n_rows: int, replica_rows: int, n_rounds: int) -> int:
    """Return `REPLICAS`, doubled until `n_rounds` cover all rows at `replica_rows` per replica and round."""
    replicas = REPLICAS
    while replicas * replica_rows * n_rounds < n_rows:
        replicas *= 2
    return replicas


def _train_on_batches(
    _: int, learner: Learner, batches: Iterator[list[Block]]
) -> list[np.ndarray]:
    scores = []
    for blocks in batches:
        [sums] = reduce(add, ([gradient_pass(learner, block)] for block in blocks))
        if n_rows := int(sums["train"][0]):
            learner.step(sums["gradient"], n_rows)
        scores.append(sums["train"])
    return scores


def _train_on_rounds(
    place: int,
    learner: Learner,
    rounds: Iterator[list[Block]],
    epochs: int,
    logging: StepLogConfig | None,
) -> list[np.ndarray]:
    scores, step_tables = [], []
    for blocks in rounds:
        results = learning_passes(learner, blocks, epochs)
        by_step = [sums.pop("by_step") for sums in results]
        if logging:
            step_tables += [
                logging.table(place, learner, *block_and_steps)
                for block_and_steps in zip(blocks, by_step)
            ]
        [sums] = reduce(add, ([sums] for sums in results))
        learner.adopt(sums)
        scores.append(sums["train"])
    if logging:
        logging.log.write(step_tables, place)
    return scores


def _make_validation_action(feed: Feed, runs: Sequence[Run]) -> Callable[[], None]:
    """Return a callable that evaluates the held-out rows with a snapshot of the runs' current weights."""
    learners = [
        copy.deepcopy(replace(run.learner, moments=np.zeros(0))) for run in runs
    ]

    def validate() -> None:
        totals = (
            feed.held_out.total(measuring_pass, learners)
            if feed.held_out and runs
            else [None] * len(runs)
        )
        for run, learner, sums in zip(runs, learners, totals):
            run.held_out[learner.epoch] = (
                Scores.of(sums["held_out"]) if sums else Scores()
            )

    return validate


def _fit_over_shuffles(
    feed: Feed,
    runs: Sequence[Run],
    n_shuffles: int,
    train_fn: Callable[
        [Sequence[Run], Iterator[BlockTable | Leg]], Sequence[np.ndarray]
    ],
    measure_each: bool,
) -> None:
    """Call `train_fn` on the rounds of each shuffle in turn. It must return each run's summed scores by epoch."""
    pending, validate = [
        run for run in runs if run.learner.status == TRAINING
    ], _make_validation_action(feed, [])
    with feed:
        for rounds in feed.epochs(n_shuffles if pending else 0):
            scores, _ = run_concurrently(
                feed.spark, [partial(train_fn, pending, rounds), validate]
            )
            for run, by_epoch in zip(pending, scores):
                for total in by_epoch:
                    run.learner.close_epoch(*total[:2])
                    run.train[run.learner.epoch] = Scores.of(total)
            if not (
                pending := [run for run in pending if run.learner.status == TRAINING]
            ):
                break
            validate = _make_validation_action(feed, pending if measure_each else [])
        _make_validation_action(feed, runs)()


def fit_sequential(
    df: DataFrame,
    runs: Sequence[Run],
    divisor: float = 1.0,
    *,
    rows_per_task: int = ROWS_PER_TASK,
    shuffle: Shuffle = seeded_shuffle,
) -> DataFrame:
    """Train runs that share a batch size with strictly sequential updates, regardless of input size.

    Each epoch splits a new `shuffle` of all training rows into batches; only the last batch can be smaller. A batch's
    gradient is computed by tasks of `rows_per_task` rows, unless the batch is too small to justify a job. Training
    scores are accumulated during the epoch, and held-out rows are evaluated after each epoch. Returns the scores of
    every update; see `StepLog.read`.
    """
    if rows_per_task < 1:
        raise ValueError("A task takes at least one row")
    log = StepLog(df.sparkSession)
    use_legs = _is_small_round(runs, _get_batch_size(runs))

    def train_step(pending: Sequence[Run], batch: BlockTable) -> list[np.ndarray]:
        totals = batch.total(gradient_pass, [run.learner for run in pending])
        for run, sums in zip(pending, totals):
            if n_rows := int(sums["train"][0]):
                run.learner.step(sums["gradient"], n_rows)
        return [sums["train"] for sums in totals]

    def train_epoch(
        pending: Sequence[Run], rounds: Iterator[BlockTable | Leg]
    ) -> np.ndarray:
        learners = [run.learner for run in pending]
        totals = np.zeros((len(pending), 1, 3))
        if use_legs:
            scores = (
                step_scores
                for leg in rounds
                for step_scores in leg.advance(_train_on_batches, learners)
            )
        else:
            scores = (train_step(pending, batch) for batch in rounds)
        for file_index, steps in enumerate(batched(scores, STEPS_PER_LOG_FILE)):
            by_run, first_step = (
                np.stack(steps, axis=1)[:, None],
                file_index * STEPS_PER_LOG_FILE + 1,
            )
            log.write(
                [
                    build_step_table(run.name, run.learner.epoch + 1, first_step, sums)
                    for run, sums in zip(pending, by_run)
                ]
            )
            totals += by_run.sum(axis=2)
        return totals

    feed = _create_feed(
        df,
        runs,
        rows_per_task,
        _get_batch_size(runs),
        divisor=divisor,
        shuffle=shuffle,
        by_legs=use_legs,
    )
    _fit_over_shuffles(
        feed,
        runs,
        max(run.learner.recipe.epochs for run in runs),
        train_epoch,
        measure_each=True,
    )
    return log.read(df.sparkSession)


def fit_mini_batch(
    df: DataFrame,
    runs: Sequence[Run],
    divisor: float = 1.0,
    *,
    replicas: int = REPLICAS,
    batches_per_replica: int = BATCHES_PER_REPLICA,
    epochs_per_average: int = 1,
    measure_every_epoch: bool = False,
    keep_steps: bool = False,
) -> DataFrame | None:
    """Train runs that share a batch size with local SGD. Only the last batch of an epoch can be smaller.

    Each epoch reshuffles all training rows. In each round, up to `replicas` replicas start from the previous round's
    weights and make one update per batch. For very high epoch counts, `epochs_per_average` sets how many passes a
    replica makes over its own rows, each in a new order, before the next round or shuffle.

    Training scores are accumulated during each epoch. Held-out rows are evaluated at the end, or after every shuffle
    with `measure_every_epoch`. With `keep_steps`, returns the scores of every update; see `StepLog.read`.
    """
    if min(replicas, batches_per_replica, epochs_per_average) < 1:
        raise ValueError(
            "At least one replica must take at least one batch and one epoch before it is averaged"
        )
    log = StepLog(df.sparkSession) if keep_steps else None
    block_rows = _get_batch_size(runs) * batches_per_replica
    use_legs = replicas == 1 or _is_small_round(
        runs, block_rows * replicas * epochs_per_average
    )
    replicas_per_task = (
        1
        if use_legs
        else _replicas_per_task(runs, replicas, block_rows * epochs_per_average)
    )

    def train_epochs(
        pending: Sequence[Run], rounds: Iterator[BlockTable | Leg]
    ) -> list[np.ndarray]:
        learners = [run.learner for run in pending]
        log_config = log and StepLogConfig(
            log, [run.name for run in pending], batches_per_replica * replicas_per_task
        )
        scores = [
            np.zeros(
                (min(epochs_per_average, learner.recipe.epochs - learner.epoch), 3)
            )
            for learner in learners
        ]
        if use_legs:
            train_rounds = partial(
                _train_on_rounds, epochs=epochs_per_average, logging=log_config
            )
            by_round = (
                totals
                for leg in rounds
                for totals in leg.advance(train_rounds, learners)
            )
        else:
            task = partial(
                team_pass,
                n_replicas=replicas_per_task,
                replica_rows=block_rows,
                epochs=epochs_per_average,
            )
            by_round = average_by_round(
                df.sparkSession, task, learners, rounds, log_config
            )
        for totals in by_round:
            for by_epoch, total in zip(scores, totals):
                by_epoch += total
        return scores

    n_shuffles = math.ceil(
        max(run.learner.recipe.epochs for run in runs) / epochs_per_average
    )
    feed = _create_feed(
        df,
        runs,
        block_rows * replicas_per_task,
        block_rows * replicas,
        divisor=divisor,
        by_legs=use_legs,
    )
    _fit_over_shuffles(feed, runs, n_shuffles, train_epochs, measure_every_epoch)
    return log and log.read(df.sparkSession)


def learning_curves(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run and epoch with the row count, loss and accuracy of the training and held-out sets."""
    rows = [
        (run.name, epoch, *train_scores, *run.held_out.get(epoch, Scores()))
        for run in runs
        for epoch, train_scores in run.train.items()
    ]
    return create_local_df(
        spark,
        rows,
        "run string, epoch int, n_train bigint, train_loss double, train_accuracy double, "
        "n_held_out bigint, held_out_loss double, held_out_accuracy double",
    )

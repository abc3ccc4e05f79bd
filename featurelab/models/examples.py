"""Packing of training examples into NumPy blocks on the executors, and distributed passes over those blocks."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at
from pyspark.sql.types import BinaryType, LongType, StructType

from featurelab.arrow_columns import vectors_to_matrix, pickle_column, unpickle_column
from featurelab.functions.numbers import integer_divide
from featurelab.models.learner import Learner
from featurelab.models.step_log import StepLog, build_step_table
from featurelab.models.sums import FAN_IN, Sums, add, sum_partials, merge_slots
from featurelab.operators.ordering import number_rows, shuffle_rows
from featurelab.runtime import checkpoint, ship_package

SHUFFLE_SEED = 0
MIN_TASKS = 8
# Keeps each partition well below executor memory. A task holds only one block in memory at a time.
VALUES_PER_PARTITION = 2**27

_PARTIALS_SCHEMA = StructType().add("slot", LongType()).add("sums", BinaryType())


class Block(NamedTuple):
    """A contiguous chunk of shuffled examples: an input matrix plus each row's label and dataset split (`parts`)."""

    inputs: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    number: int = 0
    divisor: float = 1.0

    def take(
        self, indices: np.ndarray, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled inputs and the labels at the given row indices."""
        return (
            np.divide(self.inputs.take(indices, axis=0), self.divisor, dtype=dtype),
            self.labels[indices],
        )


# Computes a learner's partial result for one block as a dict of summable arrays. Must not mutate the learner.
BlockTask = Callable[[Learner, Block], dict[str, np.ndarray]]


class StepLogConfig(NamedTuple):
    """Per-step metric logging for a pass: the target log, the learner names, and the step count of a full block."""

    log: StepLog
    names: Sequence[str]
    steps_per_block: int

    def table(
        self, learner_idx: int, learner: Learner, block: Block, step_metrics: np.ndarray
    ) -> pa.Table:
        """Build the log rows for the steps that the learner at `learner_idx` ran on a block."""
        return build_step_table(
            self.names[learner_idx],
            learner.epoch + 1,
            block.number * self.steps_per_block + 1,
            step_metrics,
        )


def to_input_matrix(features: pa.Array) -> np.ndarray:
    """Convert a feature column to a matrix, using uint8 if the values fit."""
    if features.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(b"".join(features.to_pylist()), np.uint8).reshape(
            len(features), -1
        )
    inputs = vectors_to_matrix(features)
    return (
        inputs.astype(np.uint8)
        if inputs.dtype.kind == "i" and 0 <= inputs.min() and inputs.max() <= 255
        else inputs
    )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        inputs = to_input_matrix(batch["features"])
        labels, parts, block_ids = (
            batch[name].to_numpy() for name in ("label", "part", "number")
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(batch)]
        ):
            yield Block(
                inputs[start:end],
                labels[start:end],
                parts[start:end],
                int(block_ids[start]),
            )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, fragments in groupby(_pieces(batches), attrgetter("number")):
        arrays = map(np.concatenate, zip(*(fragment[:3] for fragment in fragments)))
        yield pa.record_batch(
            {"number": [block_id], "block": pickle_column(tuple(arrays))}
        )


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack consecutive rows with the same `number` into one `block`. Features are arrays or binary (a byte per value)."""
    return df.select("features", "label", "part", "number").mapInArrow(
        _pack_batches, "number bigint, block binary"
    )


def _split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(np.argsort(batch["number"].to_numpy(), kind="stable"))
        block_ids = []
        serialized = []
        positions = batch["position"].to_numpy()
        for fragment in _pieces([batch]):
            fragment_positions = positions[: len(fragment.labels)]
            positions = positions[len(fragment.labels) :]
            block_ids.append(fragment.number)
            serialized.append(pickle.dumps((*fragment[:3], fragment_positions)))
        yield pa.record_batch({"number": block_ids, "piece": serialized})


def _assemble_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["number"].to_pylist(), unpickle_column(batch["piece"]))
    )
    for block_id, fragments in groupby(rows, itemgetter(0)):
        inputs, labels, parts, positions = map(
            np.concatenate, zip(*(fragment for _, fragment in fragments))
        )
        order = np.lexsort((parts, positions))
        yield pa.record_batch(
            {
                "number": [block_id],
                "block": pickle_column((inputs[order], labels[order], parts[order])),
            }
        )


def shuffle_into_blocks(
    df: DataFrame, n_partitions: int, partition_id: Column
) -> DataFrame:
    """Build one `block` per `number`, sorted by `position` and `part`. `partition_id` must be derived from `number`.

    Rows are packed map-side, so the shuffle moves and sorts a few fragments per block instead of individual rows.
    """
    examples_df = df.select("features", "label", "part", "number", "position")
    fragments_df = examples_df.mapInArrow(
        _split_by_block, "number bigint, piece binary"
    ).repartitionById(n_partitions, partition_id)
    return fragments_df.sortWithinPartitions("number").mapInArrow(
        _assemble_blocks, "number bigint, block binary"
    )


@cache
def _exclude_modules_from_gc() -> None:
    """Freeze loaded modules. Python workers run GC after every task, and scanning them takes a third of a short pass."""
    gc.freeze()


def _aggregate_blocks(
    block_fn: BlockTask,
    learners: Sequence[Learner],
    blocks: Iterable[Block],
    logging: StepLogConfig | None,
) -> Sums:
    totals, step_tables = None, []
    for block in blocks:
        results = [block_fn(learner, block) for learner in learners]
        step_metrics = [sums.pop("by_step", None) for sums in results]
        if logging:
            step_tables += [
                logging.table(i, learners[i], block, metrics)
                for i, metrics in enumerate(step_metrics)
            ]
        totals = add(totals, results) if totals else results
    if logging:
        logging.log.write(step_tables)
    return totals


class BlockTable:
    """A table of packed blocks, each with a block `number` and a `slot` that assigns it to one of `n_slots` buckets.

    Results are summed per slot, so they do not depend on how slots are assigned to tasks. Features are divided by
    `divisor` on access, which allows pixels to be stored as uint8.
    """

    def __init__(self, table: DataFrame, n_slots: int, n_features: int, divisor: float):
        self.table = table
        self._n_slots = n_slots
        self._n_features = n_features
        self._divisor = divisor

    def partials(
        self,
        block_fn: BlockTask,
        get_learners: Callable[[], Sequence[Learner]],
        logging: StepLogConfig | None = None,
    ) -> DataFrame:
        """Return a few rows of partial `sums` of `block_fn`, to be reduced by `slot`. `get_learners` runs on the executors."""
        divisor = self._divisor

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _exclude_modules_from_gc()
            rows = (
                row
                for batch in batches
                for row in zip(batch["slot"], batch["number"], batch["block"])
            )
            for slot, slot_rows in groupby(rows, itemgetter(0)):
                blocks = (
                    Block(*pickle.loads(data.as_buffer()), block_id.as_py(), divisor)
                    for _, block_id, data in slot_rows
                )
                totals = _aggregate_blocks(block_fn, get_learners(), blocks, logging)
                yield pa.record_batch(
                    {"slot": [slot.as_py()], "sums": pickle_column(totals)}
                )

        return merge_slots(
            self.table.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA),
            self._n_slots,
            down_to=FAN_IN,
        )

    def total(self, block_fn: BlockTask, learners: Sequence[Learner]) -> Sums:
        """Run `block_fn` for every learner on every block in one job, and sum the results per learner."""
        broadcast_learners = self.table.sparkSession.sparkContext.broadcast(
            list(learners)
        )
        try:
            results = self.partials(
                block_fn, lambda: broadcast_learners.value
            ).toArrow()
        finally:
            broadcast_learners.destroy()
        empty_block = Block(
            np.zeros((0, self._n_features)), np.zeros(0, int), np.zeros(0, int)
        )
        return (
            sum_partials(results)
            if results.num_rows
            else [block_fn(learner, empty_block) for learner in learners]
        )


def _with_spatial_position(df: DataFrame, strip_rows: int) -> DataFrame:
    """Add a `position` that tiles each `part` into strips by the first feature and sorts each strip by the last."""
    first_feature, last_feature = (element_at("features", index) for index in (1, -1))
    ranked_df = number_rows(df, ["part", first_feature, "key"], start=0)
    strips_df = ranked_df.withColumn(
        "strip", integer_divide("position", strip_rows)
    ).drop("position")
    return number_rows(strips_df, ["part", "strip", last_feature, "key"], start=0)


class PackedExamples(BlockTable):
    """Rows with a unique `key`, `features`, a `label` and a small split ID (`part`), packed once for many passes.

    Each split is shuffled with a fixed seed, and block n takes the n-th `block_rows` rows of every split. Blocks and
    tasks therefore depend only on the data, not on its partitioning or on the cluster. The blocks are checkpointed
    and then cached, so losing an executor only costs a re-read. With `neighbours`, each block instead holds rows of
    one split that are close together in feature space.
    """

    def __init__(
        self,
        df: DataFrame,
        n_features: int,
        block_rows: int,
        divisor: float = 1.0,
        neighbours: bool = False,
    ):
        ship_package(df.sparkSession)
        df = checkpoint(
            df.select("key", "features", "label", col("part").cast("tinyint"))
        )
        split_sizes = [size for _, size in df.groupBy("part").count().collect()]
        n_blocks = math.ceil(max(split_sizes, default=1) / block_rows)
        # Every task returns a full model, so scale the task count and blocks per task together until partitions are full.
        n_tasks = min(
            n_blocks,
            max(
                MIN_TASKS,
                math.isqrt(n_blocks),
                sum(split_sizes) * n_features // VALUES_PER_PARTITION,
            ),
        )
        slot = (col("number") % n_tasks).cast("int")
        if neighbours:
            ordered_df = _with_spatial_position(df, math.isqrt(n_blocks) * block_rows)
        else:
            ordered_df = shuffle_rows(df, "key", SHUFFLE_SEED, by=["part"], start=0)
        blocks_df = pack_blocks(
            ordered_df.withColumn("number", integer_divide("position", block_rows))
            .repartitionById(n_tasks, slot)
            .sortWithinPartitions("position", "part")
        )
        super().__init__(
            checkpoint(blocks_df.withColumn("slot", slot)).persist(),
            n_tasks,
            n_features,
            divisor,
        )

    def __enter__(self) -> PackedExamples:
        return self

    def __exit__(self, *exc_info) -> None:
        self.table.unpersist()

"""Training and scoring one network per group, for any number of groups of any size.

Each group's rows are shuffled with a fixed seed and split into blocks of a fixed number of batches. One replica trains
on each block, and the replicas are averaged after every epoch. A task handles a bounded number of a group's replicas.
Groups that fit in one task are averaged locally; for larger groups, each epoch is a Spark job and the states stay in a
DataFrame. Both paths do the same arithmetic, and a group's model depends only on its own rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence

from featurelab.arrow_columns import (
    vectors_to_matrix,
    matrix_to_vectors,
    pickle_column,
    extend_schema,
    unpickle_column,
)
from featurelab.functions.draws import random_bits
from featurelab.functions.numbers import ceil_divide, integer_divide
from featurelab.models.examples import SHUFFLE_SEED, Block
from featurelab.models.learner import TRAINING, Learner
from featurelab.models.passes import learning_pass
from featurelab.models.sums import Sums, add, merge_slots
from featurelab.models.training import BATCHES_PER_REPLICA
from featurelab.operators.joins import LookupTable
from featurelab.operators.ordering import shuffle_rows
from featurelab.runtime import checkpoint, ship_package, get_shuffle_partitions

REPLICAS_PER_TASK = 16
SCORED_ROWS_PER_TASK = 50_000


def _replicate_to_shards(groups: DataFrame) -> DataFrame:
    return groups.withColumn("slot", explode(sequence(lit(0), col("n_slots") - 1)))


def _split_into_blocks(shard: pa.Table) -> list[Block]:
    shard = shard.sort_by("position")
    block_numbers, starts = np.unique(shard["block"], return_index=True)
    columns = (
        vectors_to_matrix(shard["features"]),
        shard["label"].to_numpy(),
        np.zeros(shard.num_rows, np.int8),
    )
    return list(
        map(
            Block,
            *(np.split(column, starts[1:]) for column in columns),
            block_numbers.tolist(),
        )
    )


def _train_on_blocks(learner: Learner, blocks: Sequence[Block]) -> Sums:
    replica_results = (learning_pass(learner, block) for block in blocks)
    return reduce(
        add,
        (
            [{name: sums[name] for name in sums if name != "by_step"}]
            for sums in replica_results
        ),
    )


def _finalize_epoch(learner: Learner, sums: dict[str, np.ndarray]) -> Learner:
    learner.adopt(sums)
    learner.close_epoch(*sums["train"][0, :2])
    return learner


def _fit_small_groups(
    df: DataFrame, by: Sequence[str], initial_state: bytes
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        learner = pickle.loads(initial_state)
        blocks = _split_into_blocks(group)
        while learner.status == TRAINING:
            _finalize_epoch(learner, _train_on_blocks(learner, blocks)[0])
        return (
            group.select(by).slice(0, 1).append_column("state", pickle_column(learner))
        )

    # Training costs far more than the data size suggests, so fix the partition count to prevent AQE coalescing.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(
        fit_group, extend_schema(df.select(*by), "state binary")
    )


def _fit_large_groups(
    df: DataFrame, states: DataFrame, by: Sequence[str], max_shards: int
) -> DataFrame:
    shard_key = [*by, "slot"]

    def train_shard(shard: pa.Table, state: pa.Table) -> pa.Table:
        sums = []
        if shard.num_rows and state.num_rows:
            sums.append(
                _train_on_blocks(
                    next(unpickle_column(state["state"])), _split_into_blocks(shard)
                )
            )
        return (
            state.select(shard_key)
            .slice(0, len(sums))
            .append_column("sums", pickle_column(*sums))
        )

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(unpickle_column(batch["state"]), unpickle_column(batch["sums"]))
            learners = [_finalize_epoch(learner, sums) for learner, (sums,) in pairs]
            yield (
                batch.select([*by, "n_slots"])
                .append_column("state", pickle_column(*learners))
                .append_column(
                    "training",
                    pa.array([learner.status == TRAINING for learner in learners]),
                )
            )

    state_schema = extend_schema(states, "training boolean")
    shards = df.repartition(
        get_shuffle_partitions(df.sparkSession), *shard_key
    ).persist()
    states = states.withColumn("training", lit(True))
    try:
        while not (active := states.filter("training")).isEmpty():
            cogrouped = shards.groupBy(*shard_key).cogroup(
                _replicate_to_shards(active).groupBy(*shard_key)
            )
            partial_sums = cogrouped.applyInArrow(
                train_shard, extend_schema(df.select(*shard_key), "sums binary")
            )
            sums = merge_slots(partial_sums, max_shards, down_to=1, by=by)
            updated = active.join(sums, list(by)).mapInArrow(
                update_states, state_schema
            )
            states = checkpoint(
                updated.unionByName(states.filter("NOT training")).repartition(*by)
            )
    finally:
        shards.unpersist()
    return states.select(*by, "state")


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    learner: Learner,
    batches_per_replica: int = BATCHES_PER_REPLICA,
) -> DataFrame:
    """Train a copy of `learner` on each group's `key`, `features` and `label`; return each group's pickled `state`."""
    ship_package(df.sparkSession)
    rows_per_block = learner.recipe.batch_size * batches_per_replica
    rows_per_shard = rows_per_block * REPLICAS_PER_TASK
    shard_columns = {
        "block": integer_divide("position", rows_per_block),
        "slot": integer_divide("position", rows_per_shard),
        "n_slots": ceil_divide("n_rows", rows_per_shard),
    }
    examples = checkpoint(df.select(*by, "key", "features", "label"))
    sharded = shuffle_rows(examples, "key", SHUFFLE_SEED, by, start=0).withColumns(
        shard_columns
    )
    sizes = examples.groupBy(*by).agg(
        ceil_divide(count("*"), rows_per_shard).alias("n_slots")
    )
    # Alias the keys to distinguish them from those of the input rows; Spark rejects ambiguous columns in a cogroup.
    large_groups = checkpoint(
        sizes.filter("n_slots > 1").select(
            *(col(name).alias(name) for name in sizes.columns)
        )
    )
    initial_state = pickle.dumps(learner)
    models = _fit_small_groups(sharded.filter("n_slots = 1"), by, initial_state)
    if max_shards := large_groups.agg(F.max("n_slots")).first()[0]:
        states = large_groups.withColumn("state", lit(initial_state))
        models = models.unionByName(
            _fit_large_groups(sharded.filter("n_slots > 1"), states, by, max_shards)
        )
    return checkpoint(models)


def score_per_group(
    df: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    key: str,
    rows_per_shard: int = SCORED_ROWS_PER_TASK,
) -> DataFrame:
    """Score each row with its group's model, replacing `features` with `outputs`. Drop groups that have no model."""
    ship_package(df.sparkSession)
    passthrough_cols = [name for name in df.columns if name != "features"]

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        outputs = np.zeros((0, 1))
        if shard.num_rows and model.num_rows:
            outputs = next(unpickle_column(model["state"])).network.forward(
                vectors_to_matrix(shard["features"])
            )
        return (
            shard.select(passthrough_cols)
            .slice(0, len(outputs))
            .append_column("outputs", matrix_to_vectors(outputs))
        )

    sizes = LookupTable(
        df.groupBy(*by).agg(ceil_divide(count("*"), rows_per_shard).alias("n_slots")),
        by,
    )
    sharded = sizes.attach(df, "inner").withColumn(
        "slot", pmod(random_bits("shard", key), "n_slots")
    )
    replicated_models = _replicate_to_shards(models.join(sizes.table, list(by)))
    cogrouped = sharded.groupBy(*by, "slot").cogroup(
        replicated_models.groupBy(*by, "slot")
    )
    return cogrouped.applyInArrow(
        score_shard,
        extend_schema(df.select(*passthrough_cols), "outputs array<double>"),
    )

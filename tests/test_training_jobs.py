"""Test how training is split into Spark jobs and that the split does not affect the training results."""

import pickle
import threading
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, sin

from featurelab import runtime
from featurelab.models import training
from featurelab.models.examples import Block, shuffle_into_blocks
from featurelab.models.learner import Learner, TrainingConfig
from featurelab.models.network import Network
from featurelab.models.passes import learning_pass, learning_passes
from featurelab.models.training import (
    Run,
    to_examples,
    fit_sequential,
    fit_mini_batch,
    choose_replica_count,
)
from tests.helpers import get_physical_plan


def _rows(spark, n_rows):
    features = array(sin("id"), cos("id"))
    return to_examples(
        spark.range(n_rows, numPartitions=2),
        "id",
        features,
        (sin("id") > 0).cast("int"),
    )


def _make_runs(solver="sgd", epochs=1):
    config = TrainingConfig(solver, 0.05, epochs, batch_size=4)
    return [
        Run(activation, Learner(Network.initialise((2, 5, 2), activation), config))
        for activation in ("tanh", "relu")
    ]


def _count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _collect_fit_results(fit, runs):
    steps = sorted(map(tuple, fit(runs).collect()))
    return steps, [
        (
            run.train,
            run.learner.network.parameters,
            run.learner.moments,
            run.learner.steps,
        )
        for run in runs
    ]


def test_small_batches_are_grouped_into_few_spark_jobs(spark):
    runs = _make_runs()
    assert 0 < _count_jobs(spark, lambda: fit_sequential(_rows(spark, 400), runs)) < 30
    assert [run.learner.steps for run in runs] == [100, 100]


def test_single_replica_processes_many_blocks_per_job_regardless_of_cost(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "LIGHT_ROUND", 0)
    runs = _make_runs()
    n_jobs = _count_jobs(
        spark,
        lambda: fit_mini_batch(
            _rows(spark, 800), runs, replicas=1, batches_per_replica=2
        ),
    )
    assert 0 < n_jobs < 30
    assert [run.learner.steps for run in runs] == [200, 200]


def test_small_multi_replica_rounds_are_grouped_into_few_spark_jobs(spark):
    runs = _make_runs(epochs=2)
    fit_kwargs = {"replicas": 3, "batches_per_replica": 1, "epochs_per_average": 2}
    assert (
        0
        < _count_jobs(
            spark, lambda: fit_mini_batch(_rows(spark, 1200), runs, **fit_kwargs)
        )
        < 30
    )
    assert [run.learner.steps for run in runs] == [200, 200]


@pytest.mark.parametrize("n_outputs", [1, 3])
@pytest.mark.parametrize(
    "setting",
    [{"solver": "adam", "l2": 0.1}, {"solver": "sgd", "momentum": 0.9, "dropout": 0.3}],
)
def test_lockstep_replica_training_matches_independent_training(n_outputs, setting):
    learner = Learner(
        Network.initialise((3, 6, 4, n_outputs)),
        TrainingConfig(rate=0.01, epochs=3, batch_size=4, **setting),
    )
    rng = np.random.default_rng(0)
    block_sizes = [10, 10, 10, 7, 0]
    blocks = [
        Block(rng.normal(size=(n, 3)), rng.integers(3, size=n), np.zeros(n), k)
        for k, n in enumerate(block_sizes)
    ]
    np.testing.assert_equal(
        learning_passes(learner, blocks, 2),
        [learning_pass(learner, block, 2) for block in blocks],
    )


def test_large_rounds_collect_one_model_per_epoch_and_clean_up_temp_files(
    spark, monkeypatch, tmp_path
):
    examples_df = _rows(spark, 64)
    collected_tables = []
    original_to_arrow = type(examples_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(examples_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(
        runtime,
        "scratch_folder",
        lambda _, purpose: f"{tmp_path}/{purpose}-{uuid.uuid4().hex}",
    )
    monkeypatch.setattr(training, "LIGHT_ROUND", 0)
    learner = Learner(
        Network.initialise((2, 100, 100, 2)),
        TrainingConfig("adam", 0.01, 1, batch_size=4),
    )
    fit_mini_batch(
        examples_df, [Run("run", learner)], replicas=4, batches_per_replica=1
    )
    model_bytes = learner.network.parameters.nbytes + learner.moments.nbytes
    assert learner.steps == 4
    assert (
        model_bytes
        < sum(table.nbytes for table in collected_tables)
        < 1.5 * model_bytes
    )
    assert not [
        path
        for path in tmp_path.iterdir()
        if path.name.startswith(("replicas-", "rounds-"))
    ]


def test_unordered_rows_are_packed_before_shuffle_into_ordered_blocks(
    spark, many_tasks
):
    position_exprs = "id % 2 AS part", "id DIV 2 AS position", "id DIV 40 AS number"
    unordered_df = spark.range(100, numPartitions=3).selectExpr("id * 37 % 100 AS id")
    examples_df = unordered_df.selectExpr(
        "array(int(id * 5)) AS features", "id AS label", *position_exprs
    )
    blocks_df = shuffle_into_blocks(examples_df, 2, (col("number") % 2).cast("int"))
    assert "MapInArrow" in get_physical_plan(blocks_df).partition("Exchange")[2]
    expected = [
        (ids[:, None] * 5, ids, ids % 2) for ids in np.split(np.arange(100), [40, 80])
    ]
    np.testing.assert_equal(
        [pickle.loads(row.block) for row in sorted(blocks_df.collect())], expected
    )


@pytest.mark.parametrize(
    ("n_rows", "replicas"), [(0, 8), (20_480, 8), (20_481, 16), (1_500_000, 1024)]
)
def test_replica_count_scales_with_row_count_to_bound_rounds(n_rows, replicas):
    assert choose_replica_count(n_rows, replica_rows=640, n_rounds=4) == replicas


def test_replica_groups_log_every_step_with_unique_step_number(spark, monkeypatch):
    fit_kwargs = {
        "replicas": 32,
        "batches_per_replica": 2,
        "epochs_per_average": 2,
        "keep_steps": True,
    }
    baseline_steps = sorted(
        fit_mini_batch(_rows(spark, 701), _make_runs(epochs=3), **fit_kwargs).collect()
    )
    monkeypatch.setattr(training, "LIGHT_ROUND", 0)
    step_log_df = fit_mini_batch(_rows(spark, 701), _make_runs(epochs=3), **fit_kwargs)
    grouped_steps = sorted(step_log_df.collect())
    assert len(step_log_df.inputFiles()) == 2 * (8 + 8 + 6)
    assert [row[:4] for row in grouped_steps] == [row[:4] for row in baseline_steps]
    assert [row.step for row in grouped_steps] == list(range(1, 177)) * 6
    np.testing.assert_allclose(
        [row.loss for row in grouped_steps],
        [row.loss for row in baseline_steps],
        atol=1e-5,
    )

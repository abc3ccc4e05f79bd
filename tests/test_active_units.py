import pickle

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, sin

from featurelab.models import training
from featurelab.models.learner import Learner, TrainingConfig
from featurelab.models.network import Network
from featurelab.models.training import Run, to_examples, fit_full_batch


def _make_learner(layer_sizes, dropout=0.0):
    network = Network.initialise(layer_sizes)
    network.parameters = np.random.default_rng(0).normal(
        0, 0.5, len(network.parameters)
    )
    return Learner(network, TrainingConfig("adam", 0.01, 3, dropout=dropout))


def _make_examples(spark, n_rows):
    features = array(sin("id"), cos(col("id") * 0.37))
    label = (sin("id") > 0).cast("int")
    return to_examples(
        spark.range(n_rows, numPartitions=3),
        "id",
        features,
        label,
        held_out=col("id") % 4 == 0,
    )


def test_skipping_inactive_units_matches_dense_training(spark, monkeypatch):
    monkeypatch.setattr(training, "NEIGHBOURHOOD_ROWS", 16)
    dense_run, sparse_run = (
        Run("net", _make_learner((2, 12, 12, 2))) for _ in range(2)
    )
    fit_full_batch(_make_examples(spark, 500), [dense_run])
    fit_full_batch(_make_examples(spark, 500), [sparse_run], skip_inactive=True)
    np.testing.assert_allclose(
        sparse_run.learner.network.parameters,
        dense_run.learner.network.parameters,
        rtol=1e-9,
    )
    for curve in ("train", "held_out"):
        np.testing.assert_allclose(
            *(list(getattr(run, curve).values()) for run in (sparse_run, dense_run)),
            rtol=1e-9
        )

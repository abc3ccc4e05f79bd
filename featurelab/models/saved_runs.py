"""Saving and loading training runs so that another application can resume them."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np

from featurelab.models.learner import Learner, TrainingConfig
from featurelab.models.network import Network
from featurelab.models.training import Run, Scores
from featurelab.runtime import create_local_df
from featurelab.sources.tables import Table

_RUN_SCHEMA = "description string, parameters array<double>, moments array<double>"


def save_run(table: Table, run: Run) -> None:
    """Save a run's weights, optimiser state and learning curves in a single write, without loss of precision."""
    learner = run.learner
    network = run.learner.network
    progress = {
        name: value
        for name, value in vars(learner).items()
        if name not in ("network", "recipe", "moments")
    }
    metadata = {
        "name": run.name,
        "sizes": network.sizes,
        "activations": network.activations,
        "precision": network.parameters.dtype.name,
        "recipe": asdict(learner.recipe),
        "progress": progress,
        "train": run.train,
        "held_out": run.held_out,
    }
    arrays = (
        array.astype(np.float64).ravel()
        for array in (network.parameters, learner.moments)
    )
    table.replace(
        create_local_df(table.spark, [(json.dumps(metadata), *arrays)], _RUN_SCHEMA)
    )


def load_run(table: Table) -> Run:
    """Load the run most recently written by `save_run`."""
    row = table.read().first()
    metadata = json.loads(row.description)
    parameters, moments = (
        np.array(values, metadata["precision"])
        for values in (row.parameters, row.moments)
    )
    network = Network(
        tuple(metadata["sizes"]), tuple(metadata["activations"]), parameters
    )
    config = TrainingConfig(**metadata["recipe"])
    learner = Learner(
        network,
        config,
        moments=moments.reshape(-1, len(parameters)),
        **metadata["progress"],
    )
    curves = (
        {int(epoch): Scores(*scores) for epoch, scores in metadata[name].items()}
        for name in ("train", "held_out")
    )
    return Run(metadata["name"], learner, *curves)

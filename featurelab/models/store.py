"""Convert networks to and from weight tables (one row per unit), and persist them by model name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    sequence,
    size,
    sort_array,
)

from featurelab.arrow_columns import vectors_to_matrix
from featurelab.models.network import ACTIVATIONS, Network, count_parameters
from featurelab.runtime import run_concurrently, create_local_df
from featurelab.sources.schemas import INPUTS, to_ddl
from featurelab.sources.tables import Table


def summarise_layers(weights: DataFrame) -> DataFrame:
    """Return one row per model and layer with its shape, parameter count, and weight and bias ranges."""
    n_units = count("*")
    n_inputs = F.max(size("weights"))
    layers = weights.groupBy("model", "layer").agg(
        F.min("activation").alias("activation"),
        n_inputs.alias("n_inputs"),
        n_units.cast("int").alias("n_units"),
        (n_units * (n_inputs + 1)).alias("n_parameters"),
        F.min(array_min("weights")).cast("double").alias("min_weight"),
        F.max(array_max("weights")).cast("double").alias("max_weight"),
        F.min("bias").cast("double").alias("min_bias"),
        F.max("bias").cast("double").alias("max_bias"),
    )
    model_total = (
        F.sum("n_parameters")
        .over(Window.partitionBy("model"))
        .alias("model_parameters")
    )
    range_columns = ["min_weight", "max_weight", "min_bias", "max_bias"]
    return layers.select(
        *layers.drop(*range_columns).columns, model_total, *range_columns
    )


def _empty_network(model: str, layers: Sequence[Row]) -> Network:
    sizes = [layers[0].widths[0]]
    for layer_number, layer in enumerate(layers, 1):
        checks = {
            "is not the next layer": layer.layer != layer_number,
            "has units missing or repeated": not layer.numbered,
            f"does not read the {sizes[-1]} values before it": layer.widths
            != [sizes[-1]],
            "has no single known activation": len(layer.activations) > 1
            or layer.activations[0] not in ACTIVATIONS,
        }
        for message, failed in checks.items():
            if failed:
                raise ValueError(f"Layer {layer.layer} of model {model!r} {message}")
        sizes.append(layer.units)
    return Network(
        tuple(sizes),
        tuple(layer.activations[0] for layer in layers),
        np.empty(count_parameters(sizes)),
    )


def validate_layers(weights: DataFrame) -> dict[str, Network]:
    """Check that each model's layers are compatible and small enough to collect; return uninitialised networks."""
    shapes = weights.groupBy("model", "layer").agg(
        count("*").alias("units"),
        (
            sort_array(collect_list("unit"))
            == sequence(lit(0), count("*").cast("int") - 1)
        ).alias("numbered"),
        collect_set(size("weights")).alias("widths"),
        collect_set("activation").alias("activations"),
    )
    by_model = groupby(sorted(shapes.collect()), key=lambda layer: layer.model)
    return {model: _empty_network(model, list(layers)) for model, layers in by_model}


def load_networks(weights: DataFrame, names: Sequence[str]) -> dict[str, Network]:
    """Load the named models from a weight table as double-precision networks, checked by `validate_layers`."""
    selected_df = weights.filter(col("model").isin(*names))
    networks = validate_layers(selected_df)
    if missing := [name for name in names if name not in networks]:
        raise ValueError(f"No saved model is named {', '.join(missing)}")
    units = selected_df.toArrow().sort_by("unit")
    for name, network in networks.items():
        for layer_number, (matrix, biases) in enumerate(network.layers(), 1):
            layer = units.filter(
                (pc.field("model") == name) & (pc.field("layer") == layer_number)
            )
            matrix[:], biases[:] = (
                vectors_to_matrix(layer["weights"]).T,
                layer["bias"].to_numpy(),
            )
    return {name: networks[name] for name in names}


def to_weight_table(spark: SparkSession, networks: Mapping[str, Network]) -> DataFrame:
    """Convert networks to a single-precision weight table."""
    rows = [
        (name, layer, unit, activation, float(bias), weights)
        for name, network in networks.items()
        for layer, ((matrix, biases), activation) in enumerate(
            zip(network.layers(), network.activations), 1
        )
        for unit, (weights, bias) in enumerate(
            zip(np.ascontiguousarray(matrix.T, np.float32), biases)
        )
    ]
    return create_local_df(spark, rows, to_ddl(INPUTS["model_weights"]))


class ModelStore:
    """A directory with one table per model. Saving overwrites a model, and a partial write is never loaded."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def _table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.location}/model-{quote(name, safe='').replace('%', '+')}",
        )

    def save(self, networks: Mapping[str, Network]) -> None:
        """Save trained networks under their names."""
        self.save_weights(to_weight_table(self.spark, networks), list(networks))

    def save_weights(self, weights: DataFrame, names: Sequence[str]) -> None:
        """Save the named models from a weight table concurrently."""
        save_actions = (
            partial(self._table(name).replace, weights.filter(col("model") == name))
            for name in names
        )
        run_concurrently(self.spark, save_actions)

    def read_weights(self, names: Sequence[str]) -> DataFrame:
        """Read the stored weights of the named models into one weight table."""
        return reduce(
            DataFrame.unionByName,
            (self._table(name).read() for name in names),
            to_weight_table(self.spark, {}),
        )

    def load(self, names: Sequence[str]) -> dict[str, Network]:
        """Load and validate the named networks for scoring."""
        return load_networks(self.read_weights(names), names)

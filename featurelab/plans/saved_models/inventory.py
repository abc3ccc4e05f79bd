"""Jobs on the `model_weights` table of saved networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.models.store import ModelStore, validate_layers, summarise_layers
from featurelab.runtime import scratch_folder
from featurelab.sources.inputs import read_input


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every saved network: layer shapes, parameter counts and the ranges of weights and biases."""
    return summarise_layers(read_input(spark, data_dir, "model_weights"))


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every network to a model store by name, then read the weights back and validate them."""
    weights = read_input(spark, data_dir, "model_weights")
    model_names = [row.model for row in weights.select("model").distinct().collect()]
    store = ModelStore(
        spark, f"{output or scratch_folder(spark, 'model-store')}/models"
    )
    store.save_weights(weights, model_names)
    loaded_weights = store.read_weights(model_names)
    validate_layers(loaded_weights)
    return loaded_weights


JOBS = (model_summary, model_store_roundtrip)

"""Scoring a table of feature vectors with dense networks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from featurelab.arrow_columns import vectors_to_matrix, matrix_to_vectors, extend_schema
from featurelab.models.network import Network
from featurelab.runtime import ship_package


def predict_outputs(spark: SparkSession, network: Network, features: Column) -> Column:
    """Apply a network to an array column and return its outputs in double precision."""
    ship_package(spark)
    broadcast_network = spark.sparkContext.broadcast(network)

    def forward(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            broadcast_network.value.forward(
                vectors_to_matrix(vectors).astype(np.float64)
            )
        )

    return arrow_udf(forward, "array<double>")(features)


def score(
    df: DataFrame, networks: Mapping[str, Network], divisor: float = 1.0
) -> DataFrame:
    """Return one row per input row and network, replacing `features` with the `model` name and its `outputs`.

    The features are transferred to Python once for all networks, divided by `divisor` and scored in double
    precision. A classifier's outputs are logits; see `functions.vectors` for post-processing.
    """
    ship_package(df.sparkSession)
    broadcast_networks = df.sparkSession.sparkContext.broadcast(dict(networks))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.divide(
                vectors_to_matrix(batch["features"]), divisor, dtype=np.float64
            )
            for name, network in broadcast_networks.value.items():
                model_batch = batch.drop_columns("features").append_column(
                    "model", pa.repeat(name, batch.num_rows)
                )
                yield model_batch.append_column(
                    "outputs", matrix_to_vectors(network.forward(inputs))
                )

    return df.mapInArrow(
        score_batches,
        extend_schema(df.drop("features"), "model string, outputs array<double>"),
    )

"""Frozen image models for `operators.pictures.apply_models` that map preprocessed images to vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from featurelab.models.network import Network
from featurelab.operators.pictures import MODEL_INPUT_SIZE, IMAGES_PER_MODEL_CALL

# Limit the model file size because it is broadcast to every executor.
MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class PatchBackbone:
    """A dense network applied to each square patch of an image, followed by average pooling."""

    network: Network

    def __post_init__(self):
        if 3 * self.side**2 != self.network.sizes[0] or MODEL_INPUT_SIZE % self.side:
            raise ValueError(
                f"{self.network.sizes[0]} inputs are no square patch that tiles {MODEL_INPUT_SIZE} pixels"
            )

    @property
    def side(self) -> int:
        """The side length of a patch, in pixels."""
        return math.isqrt(self.network.sizes[0] // 3)

    @cached_property
    def _patches(self) -> np.ndarray:
        """A reusable per-worker buffer. Allocating one per batch would cost more than the forward pass."""
        grid_size = MODEL_INPUT_SIZE // self.side
        return np.empty(
            (IMAGES_PER_MODEL_CALL, grid_size, grid_size, self.side, self.side * 3)
        )

    def __call__(self, images: np.ndarray) -> np.ndarray:
        n = len(images)
        grid_size = MODEL_INPUT_SIZE // self.side
        self._patches[:n] = images.reshape(
            n, grid_size, self.side, grid_size, -1
        ).swapaxes(2, 3)
        return (
            self.network.forward(self._patches[:n].reshape(n * grid_size**2, -1))
            .reshape(n, grid_size**2, -1)
            .mean(axis=1)
        )


@dataclass(frozen=True)
class ImageClassifier:
    """A backbone with a classification head that maps its embedding to one logit per class."""

    backbone: PatchBackbone
    head: Network

    def __post_init__(self):
        embedding_dim = self.backbone.network.sizes[-1]
        head_input_dim = self.head.sizes[0]
        if embedding_dim != head_input_dim:
            raise ValueError(
                f"The head reads {head_input_dim} values, but the backbone gives {embedding_dim}"
            )

    def __call__(self, images: np.ndarray) -> np.ndarray:
        return self.head.forward(self.backbone(images))


class OnnxBackbone:
    """A pretrained convolutional model in ONNX format. Requires `onnxruntime` on the executors.

    Supports channels-first and channels-last inputs. A feature map in the same layout is average-pooled, and an
    already pooled output is used as is. A model with a dynamic batch axis processes the whole batch in one call.
    """

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OnnxBackbone:
        """Load the model from any file system that Spark can access."""
        files_df = (
            spark.read.format("binaryFile")
            .load(str(path))
            .filter(col("length") <= MAX_MODEL_BYTES)
        )
        row = files_df.select("content").first()
        if row is None:
            raise ValueError(
                f"{path} is empty or larger than {MAX_MODEL_BYTES:,} bytes"
            )
        return cls(bytes(row.content))

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )

    def __call__(self, images: np.ndarray) -> np.ndarray:
        input_spec = self._session.get_inputs()[0]
        channels_first = input_spec.shape[1] == 3
        batch_size = (
            input_spec.shape[0] if isinstance(input_spec.shape[0], int) else len(images)
        )
        inputs = (images.transpose(0, 3, 1, 2) if channels_first else images).astype(
            np.float32, order="C"
        )
        # For models with a fixed batch size, pad the last batch by wrapping around to the first images.
        batches = (
            inputs.take(range(start, start + batch_size), axis=0, mode="wrap")
            for start in range(0, len(inputs), batch_size)
        )
        output = np.concatenate(
            [self._session.run(None, {input_spec.name: batch})[0] for batch in batches]
        )[: len(inputs)]
        if output.ndim == 4:
            return output.mean(axis=(2, 3) if channels_first else (1, 2))
        return output.reshape(len(inputs), -1)

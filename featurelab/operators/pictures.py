"""Per-image transformations on a DataFrame of images: resizing, mean subtraction and frozen model inference.

The input has each file's `content` and pixel `layout`. The layout is null for files that are not images.
Each image is sent to Python once, and full-size pixels return to the JVM only when they are the requested output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from featurelab.arrow_columns import extend_schema
from featurelab.runtime import ship_package

MODEL_INPUT_SIZE = 224
# The BGR channel means that the frozen image models expect to be subtracted from their input.
CHANNEL_MEANS = (103.939, 116.779, 123.68)
# Outputs can be a hundred times larger than the input files, so they are returned in small batches.
IMAGES_PER_BATCH = 64
# A mean-centred image takes over a megabyte, so larger batches would only be memory-bound.
IMAGES_PER_MODEL_CALL = 8

# Maps a batch of mean-centred BGR images, each MODEL_INPUT_SIZE by MODEL_INPUT_SIZE, to one vector per image.
ImageModel = Callable[[np.ndarray], np.ndarray]


def view_pixels(
    content: bytes, height: int, width: int, channels: int, top_row: int, row_step: int
) -> np.ndarray:
    """Return a (height, width, 3) BGR view of the image with its origin at the top left.

    Greyscale values are repeated across all three channels.
    """
    return np.ndarray(
        (height, width, 3),
        np.uint8,
        content,
        top_row,
        (row_step, channels, int(channels > 1)),
    )


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize by nearest neighbour, sampling the source pixel at the centre of each output pixel."""

    def nearest_indices(old_size: int, new_size: int) -> np.ndarray:
        return (2 * np.arange(new_size) + 1) * old_size // (2 * new_size)

    return image.take(nearest_indices(image.shape[1], width), axis=1).take(
        nearest_indices(image.shape[0], height), axis=0
    )


def subtract_channel_means(
    images: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Subtract the channel means from an image or a batch of images, in double precision."""
    width = images.shape[-2]
    out = np.empty(images.shape) if out is None else out
    np.subtract(
        images.reshape(-1, 3 * width),
        np.tile(CHANNEL_MEANS, width),
        out=out.reshape(-1, 3 * width),
    )
    return out


def _map_batches(
    files_df: DataFrame, func: Callable[[list, pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply `func` to each batch, replacing `content` and `layout` with the columns of `schema`.

    `func` takes the batch's images (None for non-image files) and its rows, and returns the new columns.
    """
    ship_package(files_df.sparkSession)
    fields = [
        (field.name, to_arrow_type(field.dataType))
        for field in StructType.fromDDL(schema)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, IMAGES_PER_BATCH):
                rows = batch.slice(start, IMAGES_PER_BATCH)
                images = [
                    view_pixels(content, **layout) if layout else None
                    for content, layout in zip(
                        rows["content"].to_pylist(), rows["layout"].to_pylist()
                    )
                ]
                rows = rows.drop_columns(["content", "layout"])
                for (name, arrow_type), values in zip(fields, func(images, rows)):
                    rows = rows.append_column(name, pa.array(values, arrow_type))
                yield rows

    return files_df.mapInArrow(
        process_partition, extend_schema(files_df.drop("content", "layout"), schema)
    )


def map_images(
    files_df: DataFrame, func: Callable[[np.ndarray], Sequence], schema: str
) -> DataFrame:
    """Replace `content` and `layout` with the columns of `schema`, computed by applying `func` to each image."""
    null_row = [None] * len(StructType.fromDDL(schema))

    def apply_per_image(images: list, rows: pa.RecordBatch) -> Iterable:
        return zip(*(null_row if image is None else func(image) for image in images))

    return _map_batches(files_df, apply_per_image, schema)


def resize_images(
    files_df: DataFrame, height: int = MODEL_INPUT_SIZE, width: int = MODEL_INPUT_SIZE
) -> DataFrame:
    """Resize by nearest neighbour, returning row-major RGB `pixels`, their MD5 hash and the channel means."""

    def resize_and_summarise(image: np.ndarray) -> tuple:
        resized = resize(image[:, :, ::-1], height, width)
        means = resized.sum(axis=0, dtype=np.uint32).sum(axis=0) / (height * width)
        return (
            resized.tobytes(),
            hashlib.md5(resized, usedforsecurity=False).hexdigest(),
            *means,
        )

    return map_images(
        files_df,
        resize_and_summarise,
        "pixels binary, pixel_md5 string, mean_red double, mean_green double, mean_blue double",
    )


def centre_images(files_df: DataFrame) -> DataFrame:
    """Subtract the channel means from each image at its original size, returning the flat BGR array `centred`."""
    return map_images(
        files_df,
        lambda image: [subtract_channel_means(image).astype(np.float32).ravel()],
        "centred array<float>",
    )


@cache
def _get_input_buffer() -> np.ndarray:
    """Return the worker's reusable input buffer. Allocating one per batch would cost more than running a small network."""
    return np.empty((IMAGES_PER_MODEL_CALL, MODEL_INPUT_SIZE, MODEL_INPUT_SIZE, 3))


def apply_models(
    files_df: DataFrame,
    models: Mapping[str, ImageModel],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add one vector column per model. Each image is decoded, resized and mean-centred once for all models.

    Models are called on batches of images. If a model has an entry in `conditions`, non-matching rows get null.
    """
    broadcast_models = files_df.sparkSession.sparkContext.broadcast(
        list(models.values())
    )
    model_flags = array(*(lit((conditions or {}).get(name, True)) for name in models))

    def run_inference(images: list, rows: pa.RecordBatch) -> list[list]:
        columns = [[None] * len(images) for _ in broadcast_models.value]
        model_masks = np.array(rows["_wanted"].to_pylist(), bool)
        valid_indices = (i for i, image in enumerate(images) if image is not None)
        for batch_indices in map(
            np.array, batched(valid_indices, IMAGES_PER_MODEL_CALL)
        ):
            resized = np.stack(
                [
                    resize(images[i], MODEL_INPUT_SIZE, MODEL_INPUT_SIZE)
                    for i in batch_indices
                ]
            )
            inputs = subtract_channel_means(
                resized, _get_input_buffer()[: len(batch_indices)]
            )
            for model, column, mask in zip(
                broadcast_models.value, columns, model_masks[batch_indices].T
            ):
                if mask.any():
                    for i, vector in zip(
                        batch_indices[mask],
                        model(inputs if mask.all() else inputs[mask]),
                    ):
                        column[i] = np.array(vector, np.float64)
        return columns

    schema = ", ".join(f"`{name}` array<double>" for name in models)
    return _map_batches(
        files_df.withColumn("_wanted", model_flags), run_inference, schema
    ).drop("_wanted")

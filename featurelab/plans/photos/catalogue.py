"""Load labelled images from a `split/class/name` directory tree and preprocess them for frozen models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, when

from featurelab.functions.flags import first_failure
from featurelab.models.backbones import OnnxBackbone, PatchBackbone
from featurelab.models.store import load_networks
from featurelab.operators.encoding import build_class_index
from featurelab.operators.joins import attach
from featurelab.operators.pictures import (
    ImageModel,
    apply_models,
    centre_images,
    resize_images,
)
from featurelab.runtime import scratch_folder, spread
from featurelab.sources.exports import export, export_and_quarantine, publish
from featurelab.sources.file_tree import (
    describe_files,
    inspect_bitmaps,
    list_file_tree,
    read_image_tree,
)
from featurelab.sources.inputs import read_input

SPLITS = ("train", "valid", "test")
BACKBONE = "backbone_a"


def read_image_files(
    spark: SparkSession,
    data_dir: str,
    tree: str | None = None,
    splits: Sequence[str] = (),
) -> DataFrame:
    """Read files and their image metadata from the `image_files` table, or from the `tree` directory if given.

    A directory may also contain JPEG and PNG files. If `splits` is given, only those split directories are read.
    """
    if tree:
        return read_image_tree(spark, tree, splits)
    files = read_input(spark, data_dir, "image_files")
    split_filters = [col("path").startswith(f"{split}/") for split in splits]
    return inspect_bitmaps(
        files.filter(reduce(or_, split_filters)) if split_filters else files
    )


def validate_image_files(files: DataFrame) -> DataFrame:
    """Add a validation `status` to each file, plus split, class and dimensions if it is 'ok'. Supports streaming."""
    segments = F.split("path", "/")
    metadata = {
        "split": get(segments, 0),
        "class_name": get(segments, 1),
        "height": col("layout.height"),
        "width": col("layout.width"),
        "layout": col("layout"),
    }
    checks = {
        "misplaced": (size(segments) >= 3) & metadata["split"].isin(*SPLITS),
        "not_image": col("is_image"),
        "unreadable": col("layout").isNotNull(),
    }
    metadata_cols = (
        when(col("status") == "ok", expr).alias(name) for name, expr in metadata.items()
    )
    return files.withColumn("status", first_failure(checks)).select(
        "path", "status", *metadata_cols, "content"
    )


def filter_valid_images(files: DataFrame) -> DataFrame:
    """Return the valid images, repartitioned across all cores because processing them costs more than the shuffle."""
    return (
        validate_image_files(spread(files, "path"))
        .filter("status = 'ok'")
        .drop("status")
    )


def load_backbone(
    spark: SparkSession, data_dir: str, onnx_model: str | None = None
) -> ImageModel:
    """Load a frozen backbone from `onnx_model` if given, otherwise from the saved weights in `data_dir`."""
    if onnx_model:
        return OnnxBackbone.load(spark, onnx_model)
    return PatchBackbone(
        load_networks(read_input(spark, data_dir, "model_weights"), [BACKBONE])[
            BACKBONE
        ]
    )


def input_file_manifest(
    spark: SparkSession, data_dir: str, *, tree: str | None = None
) -> DataFrame:
    """List every file, including non-images, with its folder, name, extension and size."""
    return describe_files(
        list_file_tree(spark, tree)
        if tree
        else read_input(spark, data_dir, "image_files")
    )


def labelled_image_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tree: str | None = None,
) -> DataFrame:
    """Label images by directory, write them with a class index table, and quarantine invalid files."""
    output = output or scratch_folder(spark, "image-scan")
    validated_df = validate_image_files(read_image_files(spark, data_dir, tree))
    is_valid = col("status") == "ok"
    valid_df, rejected_df = export_and_quarantine(
        validated_df,
        is_valid,
        f"{output}/pictures",
        f"{output}/rejected_files",
        ["split"],
    )
    class_index = export(build_class_index(valid_df, "class_name"), f"{output}/classes")
    catalogue = attach(valid_df, class_index, ["class_name"]).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return catalogue.select(
        "path", "status", "split", "class_name", "class_index", "height", "width"
    )


def picture_folder_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Sequence[str] = ("valid", "test"),
    classes: Sequence[str] = (),
) -> DataFrame:
    """Report each file's validation status and dimensions, reading only the selected split and class directories.

    `data_dir` is the root of the image tree. Defaults to the held-out splits, as a check before model evaluation.
    """
    validated_df = validate_image_files(
        read_image_tree(spark, data_dir, splits, classes)
    )
    return validated_df.select(
        "path", "status", "split", "class_name", "height", "width"
    )


def image_resizing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tree: str | None = None,
) -> DataFrame:
    """Resize every image to 224x224 pixels, write the results, and return their checksums and channel means."""
    resized_df = resize_images(
        filter_valid_images(read_image_files(spark, data_dir, tree))
    )
    resized_df = resized_df.withColumnsRenamed(
        {"height": "source_height", "width": "source_width"}
    )
    written_df = publish(
        output or scratch_folder(spark, "image-resizing"), resized_pictures=resized_df
    )["resized_pictures"]
    return written_df.drop("split", "class_name", "pixels")


def image_channel_centring(
    spark: SparkSession, data_dir: str, *, tree: str | None = None
) -> DataFrame:
    """Convert every image to the input format of the frozen models: BGR order with the channel means subtracted."""
    return centre_images(
        filter_valid_images(read_image_files(spark, data_dir, tree)).drop(
            "split", "class_name"
        )
    )


def write_embeddings(images: DataFrame, backbone: ImageModel, output: str) -> DataFrame:
    """Embed valid images with a frozen backbone and write the embeddings so that training can reuse them."""
    embeddings = apply_models(images, {"embedding": backbone})
    embeddings = embeddings.select(
        "path", "split", "class_name", col("embedding").cast("array<float>")
    )
    return publish(output, embeddings=embeddings)["embeddings"]


def image_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tree: str | None = None,
) -> DataFrame:
    """Write one average-pooled embedding per image using the saved backbone."""
    backbone = load_backbone(spark, data_dir)
    images = filter_valid_images(read_image_files(spark, data_dir, tree))
    return write_embeddings(
        images, backbone, output or scratch_folder(spark, "embeddings")
    )


def external_backbone_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    onnx_model: str,
    tree: str | None = None,
) -> DataFrame:
    """Write one average-pooled embedding per image using a convolutional ONNX model."""
    backbone = OnnxBackbone.load(spark, onnx_model)
    images = filter_valid_images(read_image_files(spark, data_dir, tree))
    return write_embeddings(
        images, backbone, output or scratch_folder(spark, "embeddings")
    )


JOBS = (
    input_file_manifest,
    labelled_image_scan,
    picture_folder_audit,
    image_resizing,
    image_channel_centring,
    image_embeddings,
    external_backbone_embeddings,
)

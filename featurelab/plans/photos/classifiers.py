"""Classify surfaces as cracked or intact using saved models, each a small head on a frozen backbone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.functions.vectors import argmax, index_of, name_of, softmax
from featurelab.models.backbones import PatchBackbone, ImageClassifier
from featurelab.models.store import load_networks
from featurelab.operators.metrics import classification_scores, fill_missing_groups
from featurelab.operators.ordering import number_rows
from featurelab.operators.pictures import apply_models
from featurelab.plans.photos.catalogue import read_image_files, filter_valid_images
from featurelab.runtime import checkpoint
from featurelab.sources.inputs import read_input

CLASSES = ("cracked", "intact")
SAVED_MODELS = ("b", "c")


def _get_component_names(model: str) -> tuple[str, str]:
    return f"backbone_{model}", f"head_{model}"


def load_classifiers(
    weights: DataFrame, models: Sequence[str]
) -> dict[str, ImageClassifier]:
    """Load each classifier's `backbone_<model>` and `head_<model>` weights and check that they are compatible."""
    components = {model: _get_component_names(model) for model in models}
    networks = load_networks(
        weights, [name for names in components.values() for name in names]
    )
    return {
        model: ImageClassifier(PatchBackbone(networks[backbone]), networks[head])
        for model, (backbone, head) in components.items()
    }


def p_cracked(logits: str) -> Column:
    """Return the probability that the surface is cracked."""
    return softmax(logits)[CLASSES.index("cracked")]


def predicted_class(logits: str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the name of the most probable class. Ties go to the first class."""
    return name_of(argmax(logits), classes)


def read_test_images(spark: SparkSession, data_dir: str, tree: str | None) -> DataFrame:
    """Read the valid images in the test split."""
    return filter_valid_images(read_image_files(spark, data_dir, tree, splits=["test"]))


def labelled(images: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Filter images to the given classes and add the class index as `label`."""
    return images.filter(col("class_name").isin(*classes)).withColumn(
        "label", index_of("class_name", classes)
    )


def compute_metrics_by_model(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute loss and accuracy per model, reading each model's logits from the column of the same name."""
    unpivoted_df = scored_df.unpivot("label", list(models), "model", "logits")
    metrics = classification_scores(unpivoted_df, "label", "logits", by=["model"])
    metrics = metrics.select(
        "model", col("n_rows").alias("n_images"), "n_correct", "loss", "accuracy"
    )
    return fill_missing_groups(metrics, "model", models, zero=["n_images", "n_correct"])


def load_saved_classifiers(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> Mapping[str, ImageClassifier]:
    """Load the named classifiers from the `model_weights` table in `data_dir`."""
    return load_classifiers(read_input(spark, data_dir, "model_weights"), models)


def saved_image_model_evaluation(
    spark: SparkSession, data_dir: str, *, tree: str | None = None
) -> DataFrame:
    """Compare the loss and accuracy of the two saved classifiers on the test split."""
    images = labelled(read_test_images(spark, data_dir, tree))
    return compute_metrics_by_model(
        apply_models(images, load_saved_classifiers(spark, data_dir, SAVED_MODELS)),
        SAVED_MODELS,
    )


def saved_image_predictions(
    spark: SparkSession, data_dir: str, *, tree: str | None = None
) -> DataFrame:
    """Classify every test image with both saved classifiers, numbering the images in path order."""
    images = read_test_images(spark, data_dir, tree)
    scored_df = apply_models(
        images, load_saved_classifiers(spark, data_dir, SAVED_MODELS)
    ).select("path", *SAVED_MODELS)
    numbered_df = number_rows(checkpoint(scored_df), ["path"])
    return numbered_df.unpivot(
        ["path", "position"], list(SAVED_MODELS), "model", "logits"
    ).select(
        "path",
        "model",
        "position",
        p_cracked("logits").alias("p_cracked"),
        argmax("logits").alias("predicted_index"),
        predicted_class("logits").alias("predicted_class"),
    )


JOBS = (saved_image_model_evaluation, saved_image_predictions)

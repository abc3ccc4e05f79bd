"""Scoring, comparison and continued training of the saved digit networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from featurelab.functions.numbers import ceil_divide
from featurelab.functions.vectors import argmax, softmax
from featurelab.models.feed import md5_shuffle
from featurelab.models.learner import Learner, TrainingConfig
from featurelab.models.network import Network
from featurelab.models.scoring import score
from featurelab.models.store import ModelStore, load_networks
from featurelab.models.training import (
    ROWS_PER_TASK,
    Run,
    fit_full_batch,
    fit_sequential,
    learning_curves,
)
from featurelab.operators.metrics import classification_scores, confusion_matrix
from featurelab.operators.ordering import rank_report
from featurelab.plans.grey_images.classifiers import digit_examples
from featurelab.plans.grey_images.preparation import (
    N_CLASSES,
    N_PIXELS,
    WHITE,
    has_label,
    read_labelled,
    read_pictures,
)
from featurelab.runtime import create_local_df, scratch_folder
from featurelab.sources.exports import publish
from featurelab.sources.inputs import read_input

DIGIT_MODELS = ("digits_sigmoid", "digits_tanh", "digits_relu")


def _load_digit_networks(spark: SparkSession, data_dir: str) -> dict[str, Network]:
    return load_networks(read_input(spark, data_dir, "model_weights"), DIGIT_MODELS)


def saved_digit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved network's predicted class and probabilities for every digit image, labelled or not."""
    images_df = read_pictures(spark, data_dir, "digits").select("image_id", "features")
    scored_df = score(images_df, _load_digit_networks(spark, data_dir), WHITE)
    return scored_df.select(
        "image_id",
        "model",
        argmax("outputs").alias("predicted"),
        softmax("outputs").alias("probabilities"),
    )


def saved_digit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved networks on each split, with their loss, accuracy and error rate."""
    scored_df = score(
        read_pictures(spark, data_dir, "digits").filter(has_label()),
        _load_digit_networks(spark, data_dir),
        WHITE,
    )
    metrics_df = classification_scores(
        scored_df, "label", "outputs", by=["model", "split"]
    )
    return rank_report(
        metrics_df.withColumnRenamed("n_rows", "n_images"),
        [-col("n_correct"), "model"],
        by=["split"],
    )


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's confusion matrix on the test images."""
    scored_df = score(
        read_labelled(spark, data_dir, "digits", "test"),
        _load_digit_networks(spark, data_dir),
        WHITE,
    )
    models_df = create_local_df(
        spark, [(name,) for name in DIGIT_MODELS], "model string"
    )
    matrix_df = confusion_matrix(
        scored_df.withColumn("predicted", argmax("outputs")),
        "label",
        "predicted",
        N_CLASSES,
        models_df,
    )
    return matrix_df.withColumnRenamed("n_rows", "n_images")


def digit_continued_training(
    spark: SparkSession, data_dir: str, *, epochs: int = 20
) -> DataFrame:
    """Continue training the saved networks with full-batch gradient descent, tracking training and test loss."""
    config = TrainingConfig("sgd", 0.01, epochs)
    runs = [
        Run(name, Learner(network, config))
        for name, network in _load_digit_networks(spark, data_dir).items()
    ]
    fit_full_batch(digit_examples(spark, data_dir), runs, WHITE)
    curves_df = learning_curves(spark, runs).filter("n_train > 0")
    return curves_df.select(
        col("run").alias("model"),
        "epoch",
        "train_loss",
        col("held_out_loss").alias("test_loss"),
        col("held_out_accuracy").alias("test_accuracy"),
    )


def digit_minibatch_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    network: str = "digits_relu",
    rate: float = 0.01,
    batch_size: int = 2000,
    epochs: int = 20,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Continue training a saved network with plain mini-batch SGD, then save the model and its per-step loss history.

    Each epoch orders all training images by the MD5 of '<epoch>:<image_id>', so the loss curve is reproducible on any
    cluster or with other tools. Each step's loss is measured before its update. The last step of each epoch also
    reports the test accuracy after its update.
    """
    output = output or scratch_folder(spark, "digit-minibatches")
    initial_network = load_networks(
        read_input(spark, data_dir, "model_weights"), [network]
    )[network]
    if (initial_network.sizes[0], initial_network.sizes[-1]) != (N_PIXELS, N_CLASSES):
        raise ValueError(
            f"A digit network has {N_PIXELS} inputs and {N_CLASSES} outputs, unlike {network}"
        )
    run = Run(
        network,
        Learner(initial_network, TrainingConfig("sgd", rate, epochs, batch_size)),
    )
    examples = digit_examples(spark, data_dir)
    steps_df = fit_sequential(
        examples, [run], WHITE, rows_per_task=rows_per_task, shuffle=md5_shuffle
    )
    ModelStore(spark, f"{output}/models").save({network: run.learner.network})

    last_step = ceil_divide("n_train", batch_size).alias("step")
    epoch_metrics_df = learning_curves(spark, [run]).select(
        "epoch", last_step, col("held_out_accuracy").alias("test_accuracy")
    )
    history_df = steps_df.select(
        "epoch", "step", col("n_rows").alias("batch_size"), "loss"
    )
    return publish(
        output,
        history=history_df.join(broadcast(epoch_metrics_df), ["epoch", "step"], "left"),
    )["history"]


JOBS = (
    saved_digit_predictions,
    saved_digit_model_comparison,
    digit_confusion_matrix,
    digit_continued_training,
    digit_minibatch_training,
)

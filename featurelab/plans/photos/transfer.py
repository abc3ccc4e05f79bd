"""Transfer learning: train a softmax head on stored embeddings from a frozen backbone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from featurelab.functions.vectors import index_of, name_of, softmax
from featurelab.models.learner import Learner, TrainingConfig
from featurelab.models.network import Network
from featurelab.models.scoring import score
from featurelab.models.store import load_networks, to_weight_table
from featurelab.models.training import Run, to_examples, fit_mini_batch, learning_curves
from featurelab.operators.encoding import fit_one_hot
from featurelab.operators.pictures import ImageModel, apply_models
from featurelab.plans.photos.catalogue import (
    validate_image_files,
    load_backbone,
    read_image_files,
)
from featurelab.plans.photos.classifiers import (
    CLASSES,
    labelled,
    p_cracked,
    predicted_class,
    read_test_images,
    load_saved_classifiers,
    compute_metrics_by_model,
)
from featurelab.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    scratch_folder,
    spread,
)
from featurelab.sources.exports import export, export_and_quarantine, publish

NEW_MODEL, RIVAL_MODEL = "new", "b"
PREVIEW_ROWS = 5

_PREDICTION_SCHEMA = "path string, split string, class_name string, class_index int, probabilities array<double>, predicted_class string"


@dataclass(frozen=True)
class ClassificationHead:
    """A softmax layer with the class name for each output unit."""

    network: Network
    classes: Sequence[str]

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the head as a weight table with a `class_name` for each unit."""
        weights = to_weight_table(spark, {NEW_MODEL: self.network})
        export(
            weights.withColumn("class_name", name_of("unit", self.classes)), location
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ClassificationHead:
        """Load the head saved at `location`."""
        weights = spark.read.parquet(location)
        network = load_networks(weights, [NEW_MODEL])[NEW_MODEL]
        return cls(
            network,
            [
                name
                for _, name in sorted(weights.select("unit", "class_name").collect())
            ],
        )

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace the `embedding` column with the head's logits in a column named `new`."""
        scored_df = score(
            vectors.withColumnRenamed("embedding", "features"),
            {NEW_MODEL: self.network},
        )
        # Round to single precision to mask floating-point differences between batches for identical embeddings.
        logits = col("outputs").cast("array<float>").cast("array<double>")
        return scored_df.withColumn(NEW_MODEL, logits).drop("model", "outputs")


def _cast_embeddings_to_float(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("embedding", col("embedding").cast("array<float>"))


def _embed_files(
    files: DataFrame, backbone: ImageModel, output: str, **test_models: ImageModel
) -> DataFrame:
    """Embed every valid image, score the test images with `test_models`, and write the results in a single pass.

    Invalid files are quarantined.
    """
    is_valid = col("status") == "ok"
    validated_df = validate_image_files(spread(files, "path")).withColumn(
        "rejected_content", when(~is_valid, col("content"))
    )
    model_filters = dict.fromkeys(test_models, col("split") == "test")
    vectors = _cast_embeddings_to_float(
        apply_models(
            validated_df, {"embedding": backbone, **test_models}, model_filters
        )
    )
    return export_and_quarantine(
        vectors, is_valid, f"{output}/embeddings", f"{output}/rejected_files"
    )[0]


def train_head(
    vectors: DataFrame, classes: Sequence[str], output: str, epochs: int
) -> None:
    """Train a head on the 'train' embeddings of the given classes, save it to `head`, and write its learning curve."""
    spark = vectors.sparkSession
    (embedding_dim,) = vectors.select(size("embedding")).first() or (1,)
    network = Network.initialise((embedding_dim, len(classes)))
    # Zero-initialise: a single layer needs no symmetry breaking, and random weights converge slowly on unscaled inputs.
    network.parameters[:] = 0
    run = Run(
        NEW_MODEL,
        Learner(network, TrainingConfig("adam", 0.001, epochs, batch_size=100)),
    )
    train_val_df = labelled(vectors.filter("split != 'test'"), classes)
    examples = to_examples(
        train_val_df, "path", "embedding", "label", held_out=col("split") == "valid"
    )
    fit_mini_batch(examples, [run], measure_every_epoch=True)
    writes = [
        partial(ClassificationHead(network, classes).save, spark, f"{output}/head"),
        partial(publish, output, learning_curve=learning_curves(spark, [run])),
    ]
    run_concurrently(spark, writes)


def _compare_with_baseline(vectors: DataFrame, output: str) -> DataFrame:
    head = ClassificationHead.load(vectors.sparkSession, f"{output}/head")
    scored_df = checkpoint(head.apply(labelled(vectors, head.classes)))
    predictions = scored_df.select(
        "path",
        "class_name",
        p_cracked(NEW_MODEL).alias("p_cracked"),
        predicted_class(NEW_MODEL, head.classes).alias("predicted_class"),
        predicted_class(RIVAL_MODEL, head.classes).alias("rival_class"),
    )
    metrics = compute_metrics_by_model(scored_df, [NEW_MODEL, RIVAL_MODEL])
    preview = predictions.orderBy("path")
    return publish(
        output,
        predictions=predictions,
        scores=metrics,
        preview=preview.limit(PREVIEW_ROWS),
    )["predictions"]


def image_transfer_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tree: str | None = None,
    onnx_model: str | None = None,
    classes: Sequence[str] = CLASSES,
    epochs: int = 10,
) -> DataFrame:
    """Train and save a binary classification head on a frozen backbone, then evaluate it against a saved baseline.

    `classes` names the directories of cracked and intact surfaces, in that order. For any other set of classes, see
    `external_backbone_classifier`.
    """
    if len(set(classes)) != len(CLASSES):
        raise ValueError("The rival knows two classes, so name two folders")
    output = output or scratch_folder(spark, "transfer")
    backbone = load_backbone(spark, data_dir, onnx_model)
    baseline = load_saved_classifiers(spark, data_dir, [RIVAL_MODEL])
    vectors = _embed_files(
        read_image_files(spark, data_dir, tree), backbone, output, **baseline
    )
    train_head(vectors, classes, output, epochs)
    return _compare_with_baseline(vectors.filter("split = 'test'"), output)


def image_transfer_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    tree: str | None = None,
    onnx_model: str | None = None,
) -> DataFrame:
    """Evaluate the head that `image_transfer_classifier` saved at `output` against the baseline, without retraining."""
    backbone = load_backbone(spark, data_dir, onnx_model)
    baseline = load_saved_classifiers(spark, data_dir, [RIVAL_MODEL])
    vectors = apply_models(
        read_test_images(spark, data_dir, tree), {"embedding": backbone, **baseline}
    )
    return _compare_with_baseline(_cast_embeddings_to_float(vectors), output)


def external_backbone_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tree: str | None = None,
    onnx_model: str | None = None,
    embeddings: str | None = None,
    epochs: int = 10,
) -> DataFrame:
    """Train a head on a frozen backbone, inferring classes from the training directories, and classify every image.

    If `embeddings` points to embeddings written by an earlier job, no images are read. If there are no training
    images, there are no classes and the result is empty.
    """
    output = output or scratch_folder(spark, "own-classifier")
    if embeddings:
        vectors = spark.read.parquet(embeddings)
    else:
        vectors = _embed_files(
            read_image_files(spark, data_dir, tree),
            load_backbone(spark, data_dir, onnx_model),
            output,
        )
    vectors = vectors.select("path", "split", "class_name", "embedding")
    classes = fit_one_hot(vectors.filter("split = 'train'"), ["class_name"]).levels[
        "class_name"
    ]
    if not classes:
        return publish(
            output, predictions=create_local_df(spark, [], _PREDICTION_SCHEMA)
        )["predictions"]
    train_head(vectors, classes, output, epochs)
    head = ClassificationHead.load(spark, f"{output}/head")
    scored_df = checkpoint(head.apply(vectors))
    predictions = scored_df.withColumns(
        {
            "class_index": index_of("class_name", head.classes),
            "probabilities": softmax(NEW_MODEL),
            "predicted_class": predicted_class(NEW_MODEL, head.classes),
        }
    )
    metrics = compute_metrics_by_model(
        labelled(scored_df.filter("split = 'test'"), head.classes), [NEW_MODEL]
    )
    return publish(output, predictions=predictions.drop(NEW_MODEL), scores=metrics)[
        "predictions"
    ]


JOBS = (
    image_transfer_classifier,
    image_transfer_evaluation,
    external_backbone_classifier,
)

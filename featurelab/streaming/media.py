"""Streaming jobs that update image datasets and predictions as video frames and image files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.joins import LookupTable
from featurelab.operators.pictures import apply_models
from featurelab.plans.photos.catalogue import validate_image_files
from featurelab.plans.photos.classifiers import (
    load_classifiers,
    p_cracked,
    predicted_class,
)
from featurelab.plans.videos.frames import (
    assign_image_names,
    sample_frames,
    select_sampling_settings,
    video_partition,
    deduplicate_frames,
)
from featurelab.runtime import scratch_folder
from featurelab.sources.file_tree import inspect_bitmaps
from featurelab.sources.inputs import read_input
from featurelab.sources.tables import Table
from featurelab.streaming.feeds import append_stream, merge_stream, read_input_stream


def stream_frame_sampling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every k-th frame to the image dataset exactly once, as frames arrive.

    An unreadable frame is skipped and does not end its video, since later frames may already be stored.
    Frames are deduplicated against the stored keys, however late they arrive, so the stream is stateless. The dataset
    is partitioned by video ID range, and each micro-batch reads only the partitions it touches.
    """
    output = output or scratch_folder(spark, "stream-frames")
    sampling_settings = LookupTable(
        select_sampling_settings(read_input(spark, data_dir, "videos")), ["video_id"]
    )

    def append_images(table: Table, frames: DataFrame) -> None:
        images = assign_image_names(
            deduplicate_frames(sample_frames(frames, sampling_settings))
        ).drop("image_no")
        table.append_new(images, ["video_id", "frame_no"], organise_by=["image_class"])

    frames = read_input_stream(spark, data_dir, "video_frames", output)
    return merge_stream(
        frames, output, "images", append_images, section=video_partition()
    )


def stream_image_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None, *, model: str = "b"
) -> DataFrame:
    """Classify image files with a saved model as they arrive; invalid files get an error status instead of a class."""
    output = output or scratch_folder(spark, "stream-scoring")
    classifier = load_classifiers(
        read_input(spark, data_dir, "model_weights"), [model]
    )[model]
    files = validate_image_files(
        inspect_bitmaps(read_input_stream(spark, data_dir, "image_files", output))
    )
    scored_df = apply_models(files, {"logits": classifier})
    predictions = scored_df.select(
        "path",
        "status",
        p_cracked("logits").alias("p_cracked"),
        predicted_class("logits").alias("predicted_class"),
    )
    return append_stream(predictions, output, "predictions")


JOBS = (stream_frame_sampling, stream_image_scoring)

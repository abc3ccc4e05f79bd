"""Sample every k-th frame of each video into a dataset of named, labelled images.

Frames are filtered row by row using their video's settings, so no task needs to hold a whole video.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    try_add,
    try_divide,
    when,
)

from featurelab.functions.flags import first_failure
from featurelab.functions.numbers import ceil_divide, is_positive, integer_divide
from featurelab.operators.joins import LookupTable
from featurelab.runtime import run_concurrently, scratch_folder
from featurelab.sources.exports import export, publish
from featurelab.sources.inputs import read_input

IMAGE_EXTENSION = ".jpg"
VIDEOS_PER_PARTITION = 1024


def read_videos(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `videos` and `video_frames` input tables."""
    return read_input(spark, data_dir, "videos"), read_input(
        spark, data_dir, "video_frames"
    )


def video_partition() -> Column:
    """Return the partition expression for incremental datasets, which groups video ids into ranges."""
    return integer_divide("video_id", VIDEOS_PER_PARTITION)


def _video_status() -> Column:
    return first_failure(
        {
            "no_class": col("image_class").isNotNull(),
            "bad_spacing": col("frame_spacing") >= 1,
        }
    )


def filter_valid_videos(videos: DataFrame) -> DataFrame:
    """Return the videos with a non-null class and a frame spacing of at least 1."""
    return videos.filter(_video_status() == "ok")


def skipped_videos(videos: DataFrame) -> DataFrame:
    """Return the videos that fail validation, with a `reason` column."""
    return videos.withColumn("reason", _video_status()).filter("reason != 'ok'")


def select_sampling_settings(videos: DataFrame) -> DataFrame:
    """Select the id, class and frame spacing of each valid video."""
    return filter_valid_videos(videos).select(
        "video_id", "image_class", "frame_spacing"
    )


def sample_frames(frames: DataFrame, settings: LookupTable) -> DataFrame:
    """Join readable frames to their video's settings and keep frames 0, k, 2k, ..."""
    readable_frames = frames.filter(col("content").isNotNull() & (col("frame_no") >= 0))
    return settings.attach(readable_frames, "inner").filter(
        col("frame_no") % col("frame_spacing") == 0
    )


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate by video id and frame number. Duplicates are identical, so their content need not be compared."""
    return frames.dropDuplicates(["video_id", "frame_no"])


def assign_image_names(
    sampled_frames: DataFrame, extension: str = IMAGE_EXTENSION
) -> DataFrame:
    """Number and name the sampled frames. Names include the video id to avoid collisions between videos."""
    image_class = col("image_class")
    image_no = integer_divide("frame_no", col("frame_spacing"))
    folder = concat(image_class, lit("_images_"), col("video_id").cast("string"))
    name = concat(
        folder, lit("/"), image_class, lit("_"), image_no.cast("string"), lit(extension)
    )
    return sampled_frames.select(
        "video_id",
        "frame_no",
        image_no.alias("image_no"),
        "image_class",
        name.alias("name"),
        "content",
    )


def _sample_until_unreadable(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Sample each video up to its first unreadable frame. The result may contain duplicates."""
    cutoffs = (
        frames.filter(col("content").isNull())
        .groupBy("video_id")
        .agg(F.min("frame_no").alias("ends_at"))
    )
    sampled = sample_frames(
        frames,
        LookupTable(
            select_sampling_settings(videos).join(cutoffs, "video_id", "left"),
            ["video_id"],
        ),
    )
    return sampled.filter("ends_at IS NULL OR frame_no < ends_at").drop("ends_at")


def extract_images(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Extract deduplicated images from the given videos, truncating each video at its first unreadable frame."""
    return assign_image_names(
        deduplicate_frames(_sample_until_unreadable(videos, frames))
    )


def _header_frame_count() -> Column:
    return when(col("n_frames") >= 0, col("n_frames"))


def video_frame_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every k-th frame of each video as a labelled image, partitioned by class, and report skipped videos."""
    output = output or scratch_folder(spark, "frame-dataset")
    videos, frames = read_videos(spark, data_dir)
    # Rebalance by class to avoid small files while still splitting skewed classes.
    images = extract_images(videos, frames).hint("rebalance", "image_class")
    writes = [
        partial(export, images, f"{output}/images", ["image_class"]),
        partial(publish, output, skipped_videos=skipped_videos(videos)),
    ]
    return run_concurrently(spark, writes)[0]


def video_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's duration and image count from header metadata only.

    The 'as_written' columns reproduce the legacy behaviour: they truncate the frame rate to an integer, and
    overcount images by one when the frame count is a multiple of the spacing.
    """
    n_frames = _header_frame_count()
    fps = when(is_positive("fps"), col("fps"))
    spacing = when(col("frame_spacing") >= 1, col("frame_spacing"))
    return read_input(spark, data_dir, "videos").select(
        "video_id",
        try_divide(n_frames, fps - fps % 1).alias("seconds_as_written"),
        (n_frames / fps).alias("seconds_standard"),
        try_add(integer_divide(n_frames, spacing), lit(1)).alias("images_as_written"),
        ceil_divide(n_frames, spacing).alias("images_standard"),
    )


def frame_yield_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the image count estimated from video headers with the extracted count, per class."""
    videos, frames = read_videos(spark, data_dir)
    image_counts = (
        _sample_until_unreadable(videos, frames)
        .groupBy("video_id")
        .agg(count_distinct("frame_no").alias("extracted"))
    )
    estimated = coalesce(
        ceil_divide(_header_frame_count(), col("frame_spacing")), lit(0)
    )
    extracted = coalesce("extracted", lit(0))
    return (
        filter_valid_videos(videos)
        .join(image_counts, "video_id", "left")
        .groupBy("image_class")
        .agg(
            count("*").alias("n_videos"),
            F.sum(estimated).alias("n_estimated"),
            F.sum(extracted).alias("n_extracted"),
            count_if(extracted < estimated).alias("n_short_videos"),
        )
    )


JOBS = (video_frame_dataset, video_statistics, frame_yield_by_class)

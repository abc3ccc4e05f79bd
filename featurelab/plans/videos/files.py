"""Export sampled frames as image files, one directory per video, for tools that read image folders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_extract, regexp_replace

from featurelab.plans.videos.frames import (
    IMAGE_EXTENSION,
    extract_images,
    assign_image_names,
    read_videos,
    select_sampling_settings,
    skipped_videos,
)
from featurelab.runtime import run_concurrently, scratch_folder
from featurelab.sources.exports import publish
from featurelab.sources.file_tree import list_file_tree, read_listed_files
from featurelab.sources.tree_source import is_within_name_limit, write_tree

MAX_FRAME_NO = 2**63 - 1


def read_frame_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the images under `root`, parsing `video_id` and `image_no` from the directory and file name suffixes."""
    image_files = list_file_tree(spark, root).filter(
        col("path").endswith(IMAGE_EXTENSION)
    )
    id_patterns = {
        "video_id": r"(-?[0-9]+)/[^/]*\z",
        "image_no": r"([0-9]+)[.][^./]*\z",
    }
    return read_listed_files(image_files, root).select(
        "path",
        *(
            regexp_extract("path", pattern, 1).try_cast("bigint").alias(name)
            for name, pattern in id_patterns.items()
        ),
        length("content").cast("bigint").alias("n_bytes"),
        "content",
    )


def _all_file_names_fit(videos: DataFrame) -> bool:
    """Return whether the longest possible image name for every video is within the file system's name limit."""
    max_frame_cols = {
        "frame_no": lit(MAX_FRAME_NO),
        "frame_spacing": lit(1),
        "content": lit(None),
    }
    longest_names_df = assign_image_names(
        select_sampling_settings(videos).withColumns(max_frame_cols)
    )
    return longest_names_df.filter(~is_within_name_limit(col("name"))).isEmpty()


def video_frame_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every k-th frame of each video to its own file under `images`, then read back and return the files.

    Slashes and NULs in class names are replaced with underscores, so each video's directory sits directly under
    `images`. Images whose directory or file name exceeds the file system limit are reported in `skipped_images`, and
    invalid videos in `skipped_videos`.
    """
    output = output or scratch_folder(spark, "frame-files")
    videos, frames = read_videos(spark, data_dir)
    sanitised_videos = videos.withColumn(
        "image_class", regexp_replace("image_class", r"[/\x00]", "_")
    )
    images = extract_images(sanitised_videos, frames).withColumnRenamed("name", "path")
    # If the video metadata proves that all names fit, a literal lets Spark avoid rescanning the frames for the report.
    is_valid_name = (
        lit(True)
        if _all_file_names_fit(sanitised_videos)
        else is_within_name_limit(col("path"))
    )
    skipped_images = images.filter(~is_valid_name).select(
        "video_id", "frame_no", "path", lit("name_too_long").alias("reason")
    )
    write_report = partial(
        publish,
        output,
        skipped_videos=skipped_videos(videos),
        skipped_images=skipped_images,
    )
    run_concurrently(
        spark,
        [
            partial(write_tree, images.filter(is_valid_name), f"{output}/images"),
            write_report,
        ],
    )
    return read_frame_files(spark, f"{output}/images")


JOBS = (video_frame_files,)

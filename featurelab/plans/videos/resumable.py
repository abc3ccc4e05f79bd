"""Resumable frame extraction in batches. An interrupted run loses only the batch in progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, percentile_approx

from featurelab.plans.videos.frames import extract_images, read_videos, video_partition
from featurelab.runtime import checkpoint, scratch_folder
from featurelab.sources.tables import Table


class FrameDataset:
    """An image table and a progress table (`ledger`) that tracks completed videos.

    Each batch writes its images before marking its videos as completed. Appends are idempotent by key, so retrying a
    batch that failed at any point writes only the missing rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.images = Table(spark, f"{location}/images", video_partition())
        self.ledger = Table(spark, f"{location}/finished_videos", video_partition())

    def pending(self, videos: DataFrame) -> DataFrame:
        """Return the videos not yet marked as completed."""
        return (
            videos.join(self.ledger.read(), "video_id", "left_anti")
            if self.ledger.exists()
            else videos
        )

    def extract(
        self,
        videos: DataFrame,
        frames: DataFrame,
        lots: int = 1,
        stop_after: int | None = None,
    ) -> None:
        """Extract the pending videos in up to `lots` batches, stopping after `stop_after` batches if set.

        Each batch is a range of video ids, so predicate pushdown lets the frame scan skip the other ranges.
        """
        pending_videos = checkpoint(self.pending(videos))
        batch_filters = _split_id_ranges(pending_videos, lots)
        if not batch_filters and not self.images.exists():
            batch_filters = [lit(False)]
        for batch_filter in batch_filters[:stop_after]:
            images = extract_images(
                pending_videos.filter(batch_filter), frames.filter(batch_filter)
            )
            self.images.append_new(
                images, ["video_id", "frame_no"], organise_by=["image_class"]
            )
            self.ledger.append_new(
                pending_videos.filter(batch_filter).select("video_id"), ["video_id"]
            )

    def summary(self, videos: DataFrame) -> DataFrame:
        """Summarise the stored images per video as `n_images`, `n_bytes` and `last_image_no`."""
        image_stats = (
            self.images.read()
            .groupBy("video_id")
            .agg(
                F.count("*").alias("n_images"),
                F.sum(length("content")).alias("n_bytes"),
                F.max("image_no").alias("last_image_no"),
            )
        )
        return (
            videos.select("video_id")
            .join(image_stats, "video_id", "left")
            .fillna(0, ["n_images", "n_bytes"])
        )


def _split_id_ranges(videos: DataFrame, count: int) -> list[Column]:
    """Return predicates that split the videos into at most `count` similarly sized id ranges, or [] for empty input."""
    video_id = col("video_id")
    quantiles = videos.agg(
        percentile_approx(video_id, [i / count for i in range(count)])
    ).first()[0]
    if not quantiles:
        return []
    boundaries = sorted(set(quantiles[1:]))
    lower_bounds = [lit(True), *(video_id > boundary for boundary in boundaries)]
    upper_bounds = [*(video_id <= boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def resume_frame_dataset(
    spark: SparkSession, data_dir: str, output: str, *, lots: int = 16
) -> DataFrame:
    """Extract the videos missing from the dataset at `output`, recording progress after each batch."""
    videos, frames = read_videos(spark, data_dir)
    dataset = FrameDataset(spark, output)
    dataset.extract(videos, frames, lots)
    return dataset.summary(videos)


def frame_dataset_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a restart by stopping extraction halfway and resuming it, then return the per-video summary."""
    output = output or scratch_folder(spark, "frame-restart")
    FrameDataset(spark, output).extract(
        *read_videos(spark, data_dir), lots=2, stop_after=1
    )
    return resume_frame_dataset(spark, data_dir, output, lots=1)


JOBS = (resume_frame_dataset, frame_dataset_restart)

import pytest

from featurelab.plans.videos import files, frames, resumable, sql
from tests.helpers import (
    assert_matches_sql,
    by_job,
    get_physical_plan,
    read_parquet_export,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (frames.video_frame_dataset, sql.FRAME_DATASET),
        (files.video_frame_files, sql.FRAME_FILES),
        (frames.video_statistics, sql.HEADER_STATISTICS),
        (frames.frame_yield_by_class, sql.YIELD_BY_CLASS),
        (resumable.frame_dataset_restart, sql.STORED_PER_VIDEO),
    ],
    ids=by_job,
)
def test_job_matches_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_frame_dataset_is_idempotent_and_reports_skipped_videos(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "not" / "there" / "yet"
    for _ in range(2):
        frames.video_frame_dataset(spark, awkward, str(output_dir))
    assert_matches_sql(
        read_parquet_export(spark, output_dir, "images").drop("image_class_folder"),
        awkward,
        sql.FRAME_DATASET,
    )
    assert len(list(output_dir.glob("images/image_class_folder=boat/*.parquet"))) == 1
    skipped_df = read_parquet_export(spark, output_dir, "skipped_videos").select(
        "video_id", "reason"
    )
    assert dict(skipped_df.collect()) == {4: "no_class", 5: "bad_spacing"}


def _get_file_mtimes(root, pattern):
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob(pattern)
        if path.is_file()
    }


def test_resume_reprocesses_partial_batch_and_skips_completed_batches(
    spark, awkward, tmp_path, monkeypatch
):
    videos_df, frames_df = frames.read_videos(spark, awkward)
    dataset = resumable.FrameDataset(spark, str(tmp_path))
    dataset.extract(videos_df, frames_df, lots=8, stop_after=1)
    first_batch_mtimes = _get_file_mtimes(tmp_path / "images", "*.parquet")

    def fail_append(df, keys):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(dataset.ledger, "append_new", fail_append)
        dataset.extract(videos_df, frames_df.filter("frame_no < 4"))
    assert dataset.pending(videos_df).count() == 7

    resumable.resume_frame_dataset(spark, awkward, str(tmp_path), lots=2)
    final_mtimes = _get_file_mtimes(tmp_path / "images", "*.parquet")
    assert first_batch_mtimes and first_batch_mtimes.items() < final_mtimes.items()
    assert_matches_sql(dataset.images.read(), awkward, sql.FRAME_DATASET)

    assert_matches_sql(
        resumable.resume_frame_dataset(spark, awkward, str(tmp_path)),
        awkward,
        sql.STORED_PER_VIDEO,
    )
    assert _get_file_mtimes(tmp_path / "images", "*.parquet") == final_mtimes


def test_frames_are_exported_as_files_and_not_rewritten_on_rerun(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "not there" / "100% yet"
    files_df = files.video_frame_files(spark, awkward, str(output_dir))
    mtimes = _get_file_mtimes(output_dir / "images", "*")
    assert {name: (output_dir / "images" / name).read_bytes() for name in mtimes} == {
        r[0]: r[4] for r in files_df.collect()
    }
    assert "in_out é_images_2/in_out é_2.jpg" in mtimes
    assert read_parquet_export(spark, output_dir, "skipped_images").select(
        "video_id", "reason"
    ).collect() == [(7, "name_too_long")]
    assert_matches_sql(
        files.video_frame_files(spark, awkward, str(output_dir)),
        awkward,
        sql.FRAME_FILES,
    )
    assert _get_file_mtimes(output_dir / "images", "*") == mtimes


def _make_video(video_id, image_class, frame_spacing=1):
    return {
        "video_id": video_id,
        "url": "",
        "image_class": image_class,
        "frame_spacing": frame_spacing,
    }


def test_skipped_images_report_avoids_rescan_when_no_file_name_is_too_long(
    spark, tmp_path, monkeypatch
):
    # The frame contents are placeholder bytes, not valid images.
    video_frames = [(video_id, 0, b"frame") for video_id in (1, 1, 2, 3, 4, 5)] + [
        (1, 1, None),
        (1, 2, b"late"),
    ]
    videos = [
        _make_video(1, "a/b"),
        _make_video(2, None),
        _make_video(3, "c" * 300, 0),
        _make_video(4, "c" * 300, None),
        _make_video(6, "d"),
    ]
    input_dir = write_tables(tmp_path, videos=videos, video_frames=video_frames)
    reports = {}
    monkeypatch.setattr(
        files, "publish", lambda output, **tables: reports.update(tables)
    )
    assert files.video_frame_files(spark, input_dir).collect() == [
        ("a_b_images_1/a_b_0.jpg", 1, 0, 5, b"frame")
    ]
    assert "FileScan" not in get_physical_plan(reports["skipped_images"])
    assert (reports["skipped_images"].count(), reports["skipped_videos"].count()) == (
        0,
        3,
    )


def test_file_name_too_long_due_to_image_number_is_reported_once(spark, tmp_path):
    # The frame contents are placeholder bytes, not valid images.
    video_frames = [
        (1, frame_no, b"frame") for frame_no in (10**18 - 1, 10**18, 10**18)
    ]
    input_dir = write_tables(
        tmp_path / "input",
        videos=[_make_video(1, "é" * 116)],
        video_frames=video_frames,
    )
    assert [
        row.image_no
        for row in files.video_frame_files(spark, input_dir, str(tmp_path)).collect()
    ] == [10**18 - 1]
    assert read_parquet_export(spark, tmp_path, "skipped_images").select(
        "frame_no"
    ).collect() == [(10**18,)]


def test_empty_input_produces_no_files(spark, tmp_path):
    assert (
        files.video_frame_files(
            spark, write_tables(tmp_path, videos=[], video_frames=[])
        ).collect()
        == []
    )

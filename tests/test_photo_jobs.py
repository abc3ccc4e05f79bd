import hashlib
import struct
import zlib
from functools import partial

import numpy as np
import pytest

from featurelab.models.backbones import OnnxBackbone
from featurelab.plans.photos import catalogue, classifiers, sql, transfer
from featurelab.sources.inputs import read_input
from tests import by_hand, onnx_files
from tests.awkward_rows import MONDAY, PHOTOS, encode_bmp
from tests.helpers import (
    assert_matches_sql,
    by_job,
    read_input_rows,
    read_parquet_export,
    write_tables,
)

TEST_PATHS = sorted(path for path in PHOTOS if path.startswith("test/"))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (catalogue.input_file_manifest, sql.FILE_MANIFEST),
        (catalogue.labelled_image_scan, sql.LABELLED_SCAN),
    ],
    ids=by_job,
)
def test_job_matches_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def _pair_rows_with_photos(df):
    rows_by_path = {row.path: row for row in df.collect()}
    assert rows_by_path.keys() == PHOTOS.keys()
    return [(rows_by_path[path], image) for path, image in PHOTOS.items()]


def test_resizing_uses_nearest_neighbour_interpolation(spark, awkward, tmp_path):
    catalogue.image_resizing(spark, awkward, str(tmp_path))
    for row, image in _pair_rows_with_photos(
        read_parquet_export(spark, tmp_path, "resized_pictures")
    ):
        expected = by_hand.resize_image(image)
        assert (row.source_height, row.source_width) == image.shape[:2]
        assert (row.pixels, row.pixel_md5) == (
            expected.tobytes(),
            hashlib.md5(expected.tobytes()).hexdigest(),
        )
        assert [row.mean_red, row.mean_green, row.mean_blue] == pytest.approx(
            expected.mean(axis=(0, 1))
        )


def test_centring_reorders_channels_and_subtracts_means(spark, awkward):
    for row, image in _pair_rows_with_photos(
        catalogue.image_channel_centring(spark, awkward)
    ):
        np.testing.assert_allclose(
            np.reshape(row.centred, (row.height, row.width, 3)),
            by_hand.centred(image),
            atol=1e-4,
        )


def test_embeddings_match_reference_patch_pooling(spark, awkward):
    backbone = by_hand.load_layers(awkward, "backbone_a")
    for row, image in _pair_rows_with_photos(
        catalogue.image_embeddings(spark, awkward)
    ):
        np.testing.assert_allclose(
            row.embedding, by_hand.embedding(backbone, image), atol=1e-5
        )


def test_write_embeddings_accepts_any_callable_as_backbone(spark, awkward, tmp_path):
    images_df = catalogue.filter_valid_images(
        catalogue.read_image_files(spark, awkward)
    )
    for row, image in _pair_rows_with_photos(
        catalogue.write_embeddings(
            images_df, partial(np.max, axis=(1, 2)), str(tmp_path)
        )
    ):
        np.testing.assert_allclose(
            row.embedding,
            by_hand.centred(by_hand.resize_image(image)).max(axis=(0, 1)),
            atol=1e-4,
        )


def test_saved_models_predict_in_path_order(spark, awkward):
    rows = classifiers.saved_image_predictions(spark, awkward).collect()
    assert sorted((row.position, row.path, row.model) for row in rows) == [
        (position, path, model)
        for position, path in enumerate(TEST_PATHS, 1)
        for model in "bc"
    ]
    for row in rows:
        expected = np.exp(
            by_hand.image_log_probabilities(awkward, row.model, PHOTOS[row.path])
        )
        assert row.p_cracked == pytest.approx(expected[0], abs=1e-9)
        assert (row.predicted_index, row.predicted_class) == (
            expected.argmax(),
            classifiers.CLASSES[expected.argmax()],
        )


def test_saved_models_are_evaluated_on_the_two_classes(spark, awkward):
    metrics_by_model = {
        row.model: row
        for row in classifiers.saved_image_model_evaluation(spark, awkward).collect()
    }
    for model in "bc":
        log_probs = np.array(
            [
                by_hand.image_log_probabilities(awkward, model, PHOTOS[path])
                for path in TEST_PATHS[:2]
            ]
        )
        n_correct = (log_probs.argmax(axis=1) == [0, 1]).sum()
        assert metrics_by_model[model][1:] == pytest.approx(
            (2, n_correct, -log_probs.diagonal().mean(), n_correct / 2)
        )


def test_load_classifiers_rejects_head_and_backbone_dimension_mismatch(spark, sample):
    swapped_weights_df = read_input(spark, sample, "model_weights").replace(
        {"head_b": "head_c", "head_c": "head_b"}, subset="model"
    )
    with pytest.raises(ValueError, match="head reads 8 values"):
        classifiers.load_classifiers(swapped_weights_df, ["b"])


def _write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def _encode_png(image):
    """Encode a greyscale, RGB or RGBA pixel array as PNG bytes."""
    height, width, channels = image.shape
    chunks = (
        b"IHDR"
        + struct.pack(">IIBB3x", width, height, 8, {1: 0, 3: 2, 4: 6}[channels]),
        b"IDAT" + zlib.compress(b"".join(b"\0" + row.tobytes() for row in image)),
        b"IEND",
    )
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def test_directory_input_supports_mixed_image_formats(spark, tmp_path):
    colour = PHOTOS["train/cracked/a.bmp"]
    grey = colour[:, :, :1]
    images = {
        "train/cracked/batch 2/a (copy) 50%.bmp": (encode_bmp(colour), colour),
        "train/cracked/a+b 50%.PNG": (_encode_png(colour), colour),
        "valid/intact/see-through.png": (
            _encode_png(np.dstack([colour, grey])),
            colour,
        ),
        "test/intact/grey.png": (_encode_png(grey), grey.repeat(3, axis=2)),
    }
    files = {path: content for path, (content, _) in images.items()} | {
        "notes.txt": b"x",
        "test/intact/x.jpg": b"x",
    }
    image_dir = _write_tree(tmp_path / "my photos", files)

    sizes_df = catalogue.input_file_manifest(spark, "", tree=image_dir).select(
        "path", "n_bytes"
    )
    assert dict(sizes_df.collect()) == {
        path: len(content) for path, content in files.items()
    }
    rejected_df = (
        catalogue.labelled_image_scan(spark, "", tree=image_dir)
        .filter("status != 'ok'")
        .select("path", "status")
    )
    assert dict(rejected_df.collect()) == {
        "notes.txt": "misplaced",
        "test/intact/x.jpg": "unreadable",
    }
    centred = {
        row.path: row.centred
        for row in catalogue.image_channel_centring(spark, "", tree=image_dir).collect()
    }
    assert centred.keys() == images.keys()
    for path, (_, expected) in images.items():
        np.testing.assert_allclose(
            centred[path], by_hand.centred(expected).ravel(), atol=1e-4
        )


def test_directory_input_includes_empty_and_hidden_files(spark, tmp_path):
    bmp_bytes = encode_bmp(PHOTOS["train/cracked/a.bmp"])
    files = {
        **dict.fromkeys(
            [
                "train/a/x.bmp",
                "train/a/_DSC1.bmp",
                "train/a/.x.bmp",
                "train/_b/x.bmp",
                "_c/x.bmp",
            ],
            bmp_bytes,
        ),
        **dict.fromkeys(["train/a/empty.bmp", "train/a/empty.png", "_SUCCESS"], b""),
        "test/a/_notes.txt.gz": b"not compressed",
    }
    image_dir = _write_tree(tmp_path / "tree", files)
    input_dir = write_tables(
        tmp_path,
        image_files=[(path, MONDAY, content) for path, content in files.items()],
    )
    for job in (catalogue.input_file_manifest, catalogue.labelled_image_scan):
        tree_rows, table_rows = (
            job(spark, input_dir, tree=root).drop("modified_at").collect()
            for root in (image_dir, None)
        )
        assert len(tree_rows) == len(files)
        assert sorted(tree_rows) == sorted(table_rows)


@pytest.mark.parametrize("pooled", [False, True])
@pytest.mark.parametrize("channels_first", [False, True])
@pytest.mark.parametrize("batch", ["any", 1, 2])
def test_onnx_backbone_returns_pooled_embeddings_for_every_layout(
    batch, channels_first, pooled
):
    images = np.random.default_rng(0).normal(
        [-1, 0, 2], 1, (3, 224, 224, 3)
    ) * np.reshape([1, 2, 3], (3, 1, 1, 1))
    embeddings = OnnxBackbone(
        onnx_files.build_relu_model(batch, channels_first, pooled)
    )(images)
    np.testing.assert_allclose(embeddings, images.clip(0).mean(axis=(1, 2)), rtol=1e-3)


def test_classifier_infers_classes_from_directory_names(spark, tmp_path):
    colours = {"rose": (250, 0, 0), "Moss": (0, 250, 0), "étang": (0, 0, 250)}
    rng = np.random.default_rng(0)
    files = {
        f"{split}/{name}/{n}.bmp": encode_bmp(
            (colour + rng.integers(0, 5, (4, 4, 3))).astype(np.uint8)
        )
        for name, colour in colours.items()
        for n, split in enumerate(["train"] * 5 + ["valid", "test"])
    }
    image_dir = _write_tree(
        tmp_path / "tree",
        files | {"test/unseen/0.bmp": files["test/rose/6.bmp"], "notes": b""},
    )
    (tmp_path / "model.onnx").write_bytes(
        onnx_files.build_relu_model("any", channels_first=False, pooled=False)
    )
    job_kwargs = {"tree": image_dir, "onnx_model": str(tmp_path / "model.onnx")}

    rows = {
        r.path: r
        for r in transfer.external_backbone_classifier(
            spark, "", f"{tmp_path}/out", **job_kwargs
        ).collect()
    }
    assert {
        (row.class_name, row.class_index, row.predicted_class) for row in rows.values()
    } == {
        ("Moss", 0, "Moss"),
        ("rose", 1, "rose"),
        ("étang", 2, "étang"),
        ("unseen", None, "rose"),
    }
    assert (
        rows["test/unseen/0.bmp"].probabilities == rows["test/rose/6.bmp"].probabilities
    )
    assert read_parquet_export(spark, tmp_path / "out", "scores").select(
        "n_images", "accuracy"
    ).collect() == [(3, 1)]

    catalogue.external_backbone_embeddings(
        spark, "", f"{tmp_path}/vectors", **job_kwargs
    )
    from_embeddings_df = transfer.external_backbone_classifier(
        spark, "", embeddings=f"{tmp_path}/vectors/embeddings"
    )
    assert {row.path: row for row in from_embeddings_df.collect()} == rows


def test_classifier_returns_no_rows_without_training_images(spark, awkward, tmp_path):
    image_dir = _write_tree(
        tmp_path, {"test/a/x.bmp": encode_bmp(PHOTOS["train/cracked/a.bmp"])}
    )
    assert (
        transfer.external_backbone_classifier(spark, awkward, tree=image_dir).collect()
        == []
    )


def test_directory_input_decodes_jpeg_files(spark, sample, tmp_path):
    jpeg = next(
        row["content"]
        for row in read_input_rows(sample, "video_frames")
        if row["content"]
    )
    (row,) = catalogue.image_resizing(
        spark, "", tree=_write_tree(tmp_path, {"train/boat/0.jpg": jpeg})
    ).collect()
    assert (row.path, row.source_height > 0) == ("train/boat/0.jpg", True)


def test_transfer_model_learns_and_reproduces_predictions_after_reload(
    spark, sample, tmp_path
):
    predictions = transfer.image_transfer_classifier(
        spark, sample, str(tmp_path)
    ).collect()
    baseline_classes = {
        row.path: row.predicted_class
        for row in classifiers.saved_image_predictions(spark, sample)
        .filter("model = 'b'")
        .collect()
    }
    assert {row.path: row.rival_class for row in predictions} == baseline_classes
    assert all(
        (row.p_cracked >= 0.5) == (row.predicted_class == "cracked")
        for row in predictions
    )
    assert (
        np.mean([row.class_name == row.predicted_class for row in predictions]) >= 0.7
    )
    assert sorted(
        transfer.image_transfer_evaluation(spark, sample, str(tmp_path)).collect()
    ) == sorted(predictions)
    assert (
        sorted(read_parquet_export(spark, tmp_path, "preview").collect())
        == sorted(predictions)[:5]
    )
    assert read_parquet_export(spark, tmp_path, "learning_curve").dropna().count() == 10
    n_processed = sum(
        read_parquet_export(spark, tmp_path, name).count()
        for name in ("embeddings", "rejected_files")
    )
    assert n_processed == len(read_input_rows(sample, "image_files"))

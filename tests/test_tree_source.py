import os

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col
from pyspark.sql.datasource import EqualTo, In, IsNotNull, Not, StringStartsWith
from pyspark.sql.types import StructType

from featurelab.plans.photos import catalogue, classifiers
from featurelab.runtime import create_local_df
from featurelab.sources import file_tree, storage
from featurelab.sources.tree_source import FileTreeDataSource, scan_tree, write_tree
from tests.awkward_rows import PHOTOS, encode_bmp

FILES = {
    "notes": b"",
    "test/.hidden": b"1",
    "test/cat/a.gz": b"not compressed",
    "test/dog é/deeper/_b 100%.bmp": b"2",
    "train/cat/c": b"3",
    "train/dog é/d": b"4",
}


def _create_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def _read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _rows(spark, files):
    return create_local_df(spark, files.items(), "path string, content binary")


def test_write_and_scan_round_trip_preserves_files(spark, tmp_path):
    write_tree(_rows(spark, FILES), str(tmp_path / "new" / "tree"))
    assert _read_files(tmp_path / "new") == {
        f"tree/{path}": content for path, content in FILES.items()
    }
    rows = {
        row.path: row
        for row in scan_tree(
            spark, str(tmp_path / "new" / "tree"), ["split", "kind"]
        ).collect()
    }
    assert {
        path: row.content
        for path, row in rows.items()
        if row.n_bytes == len(row.content)
    } == FILES
    assert [rows[path][1:3] for path in FILES][:4] == [
        (None, None),
        ("test", None),
        ("test", "cat"),
        ("test", "dog é"),
    ]


def test_listing_combines_small_directories_into_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "ENTRIES_PER_BATCH", 4)
    paths = [f"{i}/file" for i in range(6)]
    root = _create_files(tmp_path, dict.fromkeys(paths, b""))
    (tmp_path / "empty").mkdir()
    batches = list(
        file_tree._list_folders(
            f"file:{root}", [pa.record_batch({"path": ["empty", *"012345"]})]
        )
    )
    assert [batch["path"].to_pylist() for batch in batches] == [paths[:4], paths[4:]]


def test_lists_and_reads_empty_files_and_special_file_names(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert file_tree.list_file_tree(spark, str(tmp_path / "empty")).collect() == []
    listing_df = file_tree.list_file_tree(spark, _create_files(tmp_path, FILES))
    assert dict(listing_df.select("path", "n_bytes").collect()) == {
        path: len(content) for path, content in FILES.items()
    }
    assert (
        dict(file_tree.read_listed_files(listing_df, str(tmp_path)).collect()) == FILES
    )


def test_failed_write_leaves_no_partial_or_extra_files_and_can_be_retried(
    spark, tmp_path
):
    with pytest.raises(Exception, match="plain relative path"):
        write_tree(
            _rows(spark, {"notes": b"", "../escaped": b"x"}).coalesce(1),
            str(tmp_path / "tree"),
        )
    assert (_read_files(tmp_path), [path.name for path in tmp_path.iterdir()]) == (
        {"tree/notes": b""},
        ["tree"],
    )
    write_tree(_rows(spark, FILES), str(tmp_path / "tree"))
    with pytest.raises(Exception, match="has other content"):
        write_tree(_rows(spark, {"notes": b"changed"}), str(tmp_path / "tree"))
    assert _read_files(tmp_path / "tree") == FILES


def test_commit_cleans_up_temp_file_from_failed_task(spark, tmp_path, monkeypatch):
    class FailingFileSystem(fs.LocalFileSystem):
        def move(self, source, target):
            raise InterruptedError

    writer = FileTreeDataSource({"path": f"file:{tmp_path}/tree"}).writer(
        StructType(), overwrite=False
    )
    batches = _rows(spark, FILES).toArrow().to_batches()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            storage,
            "open_in_task",
            lambda location: (FailingFileSystem(), location.removeprefix("file:")),
        )
        writer.write(iter(batches))
    assert len(_read_files(tmp_path)) == 1 and not _read_files(tmp_path / "tree")
    writer.commit([writer.write(iter(batches))])
    assert _read_files(tmp_path) == {
        f"tree/{path}": content for path, content in FILES.items()
    }


@pytest.mark.parametrize(
    ("filters", "listed"),
    [
        (
            [EqualTo(("split",), "test"), IsNotNull(("split",))],
            {"", "test", "test/cat", "test/dog é"},
        ),
        (
            [In(("kind",), ("cat", None))],
            {"", "test", "train", "test/cat", "train/cat"},
        ),
        (
            [Not(StringStartsWith(("split",), "te")), Not(EqualTo(("kind",), "cat"))],
            {"", "train", "train/dog é"},
        ),
        ([EqualTo(("split",), "absent")], {""}),
    ],
)
def test_filter_pushdown_prunes_directories(
    spark, tmp_path, monkeypatch, filters, listed
):
    class RecordingFileSystem(fs.LocalFileSystem):
        def get_file_info(self, selector):
            visited_dirs.add(selector.base_dir.removeprefix(root).strip("/"))
            return super().get_file_info(selector)

    visited_dirs = set()
    root = _create_files(tmp_path, FILES)
    monkeypatch.setattr(
        storage, "open_in_task", lambda location: (RecordingFileSystem(), location)
    )
    source = FileTreeDataSource({"path": root, "levels": "split kind", "tasks": "7"})
    reader = source.reader(StructType.fromDDL(source.schema()))
    assert reader.pushFilters(filters) == filters
    paths = [
        path
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for path in batch["path"]
    ]
    assert visited_dirs == listed and len(set(paths)) == len(paths)


def test_scan_is_reusable_across_queries_with_different_filters(spark, tmp_path):
    files_df = scan_tree(
        spark, _create_files(tmp_path, FILES), ["split", "kind"], contents=False
    )
    split = col("split")
    queries = [
        files_df.filter(split == "test"),
        files_df,
        files_df.filter(split == "test").union(files_df.filter(split == "train")),
    ]
    assert [query.count() for query in queries] == [3, 6, 5]


def test_jobs_on_test_split_do_not_list_train_directory(spark, awkward, tmp_path):
    bmp_bytes = encode_bmp(PHOTOS["train/cracked/a.bmp"])
    root = _create_files(
        tmp_path,
        {
            "train/cracked/a.bmp": bmp_bytes,
            "test/intact/b.bmp": bmp_bytes,
            "test/intact/c.txt": b"",
        },
    )
    # Deliberately use a non-UTF-8 name so that any listing of the train directory fails.
    os.mkdir(os.fsencode(root) + b"/train/\xff")
    with pytest.raises(Exception, match="can't decode"):
        catalogue.picture_folder_audit(spark, root, splits=["train"])
    audit_df = catalogue.picture_folder_audit(spark, root).select("path", "status")
    assert dict(audit_df.collect()) == {
        "test/intact/b.bmp": "ok",
        "test/intact/c.txt": "not_image",
    }
    assert classifiers.saved_image_predictions(spark, awkward, tree=root).count() == 2

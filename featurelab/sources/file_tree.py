"""Read a directory tree as a DataFrame with one row per file, and load the images it contains."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from featurelab.functions.bitmaps import (
    parse_bitmap_header,
    bitmap_layout,
    make_pixel_layout,
)
from featurelab.functions.flags import all_of
from featurelab.functions.text import extension, file_name, parent_folder
from featurelab.operators.columns import evaluate_once
from featurelab.runtime import (
    checkpoint,
    create_local_df,
    ship_package,
    get_shuffle_partitions,
)
from featurelab.sources import storage
from featurelab.sources.tree_source import read_file, scan_tree

COMPRESSED_FORMATS = ("jpg", "jpeg", "png")
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 2**20

_HIDDEN_PATH_PATTERN = r"(\A|/)[._]|[.]_COPYING_(/|\z)"
_ENTRY_SCHEMA = pa.schema(
    {"path": "string", "is_folder": "bool", "n_bytes": "int64", "nanoseconds": "int64"}
)


def _relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    depth = sum(
        1 for segment in storage.qualify_path(spark, root).split("/") if segment
    )
    return regexp_replace(path, rf"\A([^/]+/+){{{depth}}}", "")


def _entries(root: str, folders: Iterable[str]) -> Iterator[tuple]:
    filesystem, root_path = storage.open_in_task(root)
    for folder in folders:
        prefix = posixpath.join(folder, "")
        for entry in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root_path, folder))
        ):
            yield prefix + entry.base_name, entry.type == fs.FileType.Directory, entry.size, entry.mtime_ns


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    # Batch entries across directories: building and sending a batch costs more than listing a small directory.
    for entries in batched(_entries(root, folders), ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def list_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root` with their relative `path`, `modified_at` and `n_bytes`.

    Directories are listed breadth-first on the executors. Spark's built-in file source would skip empty files, as
    well as files and directories whose names start with a dot or an underscore.
    """
    ship_package(spark)
    list_folders = partial(_list_folders, storage.qualify_path(spark, root))

    def list_level(folders: DataFrame) -> DataFrame:
        return checkpoint(
            folders.mapInArrow(list_folders, from_arrow_schema(_ENTRY_SCHEMA))
        )

    levels = [list_level(create_local_df(spark, [("",)], "path string"))]
    while not (folders := levels[-1].where("is_folder").select("path")).isEmpty():
        levels.append(
            list_level(folders.repartition(get_shuffle_partitions(spark), "path"))
        )
    modified_at = expr(
        "CAST(timestamp_micros(nanoseconds div 1000) AS timestamp_ntz) AS modified_at"
    )
    return (
        reduce(DataFrame.union, levels)
        .where("NOT is_folder")
        .select("path", modified_at, "n_bytes")
    )


def _read_contents(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = storage.open_in_task(root)
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // BYTES_PER_BATCH
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            paths = batch["path"][start:end]
            contents = (
                read_file(filesystem, posixpath.join(root_path, path))
                for path in paths.to_pylist()
            )
            yield pa.record_batch(
                {"path": paths, "content": pa.array(contents, pa.binary())}
            )


def read_listed_files(files: DataFrame, root: str) -> DataFrame:
    """Return the `path` and `content` of files from `list_file_tree`, distributing large directories across tasks."""
    spark = files.sparkSession
    repartitioned = files.select("path", "n_bytes").repartition(
        get_shuffle_partitions(spark), "path"
    )
    return repartitioned.mapInArrow(
        partial(_read_contents, storage.qualify_path(spark, root)),
        "path string, content binary",
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's folder, name, extension, depth and size. Content is read only if `n_bytes` is missing."""
    n_bytes = (
        col("n_bytes")
        if "n_bytes" in files.columns
        else length("content").cast("bigint")
    )
    return files.select(
        "path",
        parent_folder("path").alias("folder"),
        file_name("path").alias("file_name"),
        extension("path").alias("extension"),
        (size(split("path", "/")) - 1).alias("depth"),
        n_bytes.alias("n_bytes"),
        "modified_at",
    )


def inspect_bitmaps(files: DataFrame) -> DataFrame:
    """Return each file's `path`, `content`, extension-based `is_image` flag and, if readable, pixel `layout`.

    Supports both batch and streaming DataFrames.
    """
    headers = evaluate_once(
        files,
        {
            "header": parse_bitmap_header("content"),
            "is_image": extension("path") == "bmp",
        },
    )
    return evaluate_once(headers, {"layout": bitmap_layout("header")}).select(
        "path", "content", "is_image", "layout"
    )


def _read_decoded_images(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    extension_globs = ",".join(
        "".join(f"[{letter}{letter.upper()}]" for letter in ext)
        for ext in COMPRESSED_FORMATS
    )
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) for folder in folders]
    images = spark.read.format("image").load(
        escaped_paths,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{{{extension_globs}}}",
    )
    image = col("image")
    layout = make_pixel_layout(
        image.height,
        image.width,
        image.nChannels,
        lit(0),
        image.width * image.nChannels,
    )
    decoded = images.select(
        _relative_path(
            spark, url_decode(replace(image.origin, lit("+"), lit("%2B"))), root
        ).alias("path"),
        image.data.alias("content"),
        lit(True).alias("is_image"),
        when(image.height > 0, layout).alias("layout"),
    )
    return decoded.where(~col("path").rlike(_HIDDEN_PATH_PATTERN))


def read_image_tree(
    spark: SparkSession,
    root: str,
    splits: Sequence[str] = (),
    classes: Sequence[str] = (),
) -> DataFrame:
    """Read a `split/class/...` tree into the `inspect_bitmaps` schema, decoding JPEG and PNG with Spark's image source.

    That source skips empty files and hidden paths, so such JPEG and PNG files are treated as non-images. If `splits`
    or `classes` is given, the other directories are pruned without being listed or read.
    """
    filters = [
        col(level).isin(*names)
        for level, names in (("split", splits), ("class_name", classes))
        if names
    ]
    if filters:
        files = checkpoint(
            scan_tree(
                spark, root, ["split", "class_name"], all_of(filters), contents=False
            )
        )
        partitions = (
            files.select("split", *["class_name"] * bool(classes)).distinct().collect()
        )
        folders = [posixpath.join(root, *segments) for segments in partitions]
    else:
        files = list_file_tree(spark, root)
        folders = [root]
    is_empty_or_hidden = (col("n_bytes") == 0) | col("path").rlike(_HIDDEN_PATH_PATTERN)
    undecoded_files = files.where(
        is_empty_or_hidden | ~extension("path").isin(*COMPRESSED_FORMATS)
    )
    inspected_files = inspect_bitmaps(read_listed_files(undecoded_files, root))
    return (
        _read_decoded_images(spark, root, folders).union(inspected_files)
        if folders
        else inspected_files
    )

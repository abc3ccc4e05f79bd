"""A Spark data source for directory trees of plain files, with one row per file.

The reader exposes the leading directory levels as partition columns, such as `split` and `class_name`, and pushes down
filters on them: a pruned directory is never listed, and its files are never opened. Spark's built-in sources only
support this for directories named `key=value`.

The writer saves each row as a separate file at the exact path given. Spark's built-in sinks generate their file names.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import forall, lit, octet_length, spark_partition_id, split
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    Not,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab.runtime import ship_package, get_shuffle_partitions
from featurelab.sources import storage

BYTES_PER_BATCH = 16 * 2**20
FILES_PER_BATCH = 4096
# Every task that shares a directory lists it in full. Listing about 1,000 names costs as much as one file read.
MAX_TASKS_PER_FOLDER = 256
MAX_NAME_BYTES = 255

Folder = tuple[str, ...]


def read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes within a task, without inferring compression from its extension."""
    if isinstance(filesystem, fs.LocalFileSystem):
        # Arrow would memory-map the file first, which costs more than copying a small file.
        with open(path.encode(), "rb", buffering=0) as file:
            return file.read()
    with filesystem.open_input_stream(path, compression=None) as file:
        return file.read()


def _evaluate_partition_filter(
    predicate: Filter, level: str, dir_name: str
) -> bool | None:
    """Evaluate a filter against a directory name at the given level; return None if the filter does not apply."""
    match predicate:
        case EqualTo(attribute=(column,), value=value) if column == level:
            return dir_name == value
        case In(attribute=(column,), value=values) if column == level:
            return dir_name in values
        case StringStartsWith(attribute=(column,), value=prefix) if column == level:
            return dir_name.startswith(prefix)
        case Not(child=child) if (
            child_matches := _evaluate_partition_filter(child, level, dir_name)
        ) is not None:
            return not child_matches
    return None


@dataclass
class _FilePartition(InputPartition):
    """The files in `folders` whose path checksum modulo `n_parts` equals `part`."""

    folders: Sequence[Folder]
    part: int
    n_parts: int


class _TreeReader(DataSourceReader):
    def __init__(
        self, root: str, levels: Sequence[str], n_tasks: int, schema: StructType
    ):
        self._root = root
        self._levels = levels
        self._n_tasks = n_tasks
        self._schema = to_arrow_schema(schema)
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Record the filters for directory pruning. Spark still applies all of them to the rows."""
        self._filters = filters
        return filters

    def _is_wanted(self, depth: int, dir_name: str) -> bool:
        return all(
            _evaluate_partition_filter(predicate, self._levels[depth], dir_name)
            is not False
            for predicate in self._filters
        )

    def _has_filter_from(self, depth: int) -> bool:
        return any(
            _evaluate_partition_filter(predicate, level, "") is not None
            for predicate in self._filters
            for level in self._levels[depth:]
        )

    def _folders(
        self, filesystem: fs.FileSystem, root_path: str, folder: Folder = ()
    ) -> Iterator[Folder]:
        """Yield the directories, down to the last partition level, whose own files may match the filters."""
        depth = len(folder)
        if not self._has_filter_from(depth):
            yield folder
        if depth < len(self._levels):
            for entry in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root_path, *folder))
            ):
                if entry.type == fs.FileType.Directory and self._is_wanted(
                    depth, entry.base_name
                ):
                    yield from self._folders(
                        filesystem, root_path, (*folder, entry.base_name)
                    )

    def partitions(self) -> list[_FilePartition]:
        """List only the partition levels and assign directories round-robin, splitting them if there are few."""
        folders = sorted(self._folders(*storage.open_in_task(self._root)))
        folder_groups = [
            folders[offset :: self._n_tasks]
            for offset in range(min(len(folders), self._n_tasks))
        ] or [[]]
        n_parts = min(self._n_tasks // len(folder_groups), MAX_TASKS_PER_FOLDER)
        return [
            _FilePartition(group, part, n_parts)
            for group in folder_groups
            for part in range(n_parts)
        ]

    def _rows(self, partition: _FilePartition) -> Iterator[dict]:
        filesystem, root_path = storage.open_in_task(self._root)
        for folder in partition.folders:
            selector = fs.FileSelector(
                posixpath.join(root_path, *folder),
                recursive=len(folder) == len(self._levels),
            )
            for file in filesystem.get_file_info(selector):
                if (
                    file.is_file
                    and zlib.crc32(file.path.encode()) % partition.n_parts
                    == partition.part
                ):
                    yield dict(zip(self._levels, folder)) | {
                        "path": file.path.removeprefix(root_path).lstrip("/"),
                        "modified_at": file.mtime_ns // 1000,
                        "n_bytes": file.size,
                        "content": (
                            read_file(filesystem, file.path)
                            if "content" in self._schema.names
                            else b""
                        ),
                    }

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in self._rows(partition):
            rows.append(row)
            n_bytes += len(row["content"])
            if n_bytes >= BYTES_PER_BATCH or len(rows) >= FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


class _TreeWriter(DataSourceArrowWriter):
    """Writes each file to a staging directory next to the tree, then renames it to its target path in the same task.

    The tree therefore never contains partial or temporary files, even if a task or the driver fails, and no single
    process has to move or list all files. Files left by failed attempts are deleted with the staging directory.
    """

    def __init__(self, root: str):
        parent, name = posixpath.split(root)
        self._root = root
        self._staging = f"{parent}/_staging-{name[:50]}-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        (filesystem, root_path), (_, staging_dir) = storage.open_in_task(
            self._root
        ), storage.open_in_task(self._staging)
        filesystem.create_dir(staging_dir)
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        folder = None
        for batch in iterator:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                if (
                    path is None
                    or content is None
                    or "\0" in path
                    or {"", ".", ".."}.intersection(path.split("/"))
                ):
                    raise ValueError(
                        f"A file needs content and a plain relative path, unlike {path!r}"
                    )
                target = f"{root_path}/{path}"
                if filesystem.get_file_info(target).is_file:
                    if read_file(filesystem, target) != content:
                        raise FileExistsError(
                            f"{target} has other content, so it is left alone"
                        )
                    continue
                if folder != (folder := posixpath.dirname(target)):
                    filesystem.create_dir(folder)
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content)
                filesystem.move(temp_path, target)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        filesystem, root_path = storage.open_in_task(self._root)
        filesystem.create_dir(root_path)
        self.abort(messages)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        filesystem, staging_dir = storage.open_in_task(self._staging)
        if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
            filesystem.delete_dir(staging_dir)


class FileTreeDataSource(DataSource):
    """The 'file_tree' format; `scan_tree` and `write_tree` register it and set its options."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def _levels(self) -> list[str]:
        return self.options.get("levels", "").split()

    def schema(self) -> str:
        columns = ["path string", *(f"`{level}` string" for level in self._levels())]
        columns += ["modified_at timestamp_ntz", "n_bytes bigint"]
        return ", ".join(
            [*columns, "content binary"]
            if self.options.get("contents") != "false"
            else columns
        )

    def reader(self, schema: StructType) -> _TreeReader:
        return _TreeReader(
            self.options["path"],
            self._levels(),
            int(self.options.get("tasks", 1)),
            schema,
        )

    def writer(self, schema: StructType, overwrite: bool) -> _TreeWriter:
        if overwrite:
            raise ValueError("A tree is only ever added to")
        return _TreeWriter(self.options["path"])


def _register_data_source(spark: SparkSession) -> str:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the thread's active session, which may be unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(FileTreeDataSource)
    return FileTreeDataSource.name()


def scan_tree(
    spark: SparkSession,
    root: str,
    levels: Sequence[str],
    where: Column | bool = True,
    contents: bool = True,
) -> DataFrame:
    """Read the files under `root` as relative `path`, one column per level, `modified_at`, `n_bytes` and `content`.

    A level column is null for files above that depth. Empty and hidden files are included. `where` can be any filter;
    equality, IN and prefix predicates on level columns, and their negations, are used to prune directories.
    """
    reader = spark.read.format(_register_data_source(spark)).options(
        levels=" ".join(levels), contents=contents
    )
    files = reader.load(
        storage.qualify_path(spark, root), tasks=get_shuffle_partitions(spark)
    ).where(lit(where))
    # Spark 4.1 caches one pushdown per loaded source and reuses it for all queries on it, so a later filter would prune
    # directories from other queries too. This non-deterministic filter blocks any further pushdown.
    return files.where(spark_partition_id() >= 0)


def is_within_name_limit(path: Column) -> Column:
    """Check that every path component is within the filesystem name length limit."""
    return forall(
        split(path, "/"), lambda component: octet_length(component) <= MAX_NAME_BYTES
    )


def write_tree(files: DataFrame, root: str) -> None:
    """Write each row's `content` to its relative `path` under `root`, creating directories as needed.

    An existing file is skipped if its content matches and raises an error otherwise. The write is therefore
    idempotent: rerunning an interrupted export completes it, and rerunning a completed one is a no-op.
    """
    spark = files.sparkSession
    files.select("path", "content").write.save(
        storage.qualify_path(spark, root), _register_data_source(spark), mode="append"
    )

"""Read and write token ids as flat files that a trainer can memory-map.

A dataset is a directory of shards. Each shard consists of three headerless files of little-endian integers:

- `<shard>.ids`: the concatenated token ids of its documents, as uint16 if the vocabulary fits, otherwise uint32.
- `<shard>.offsets`: uint64; each document's start offset in the shard's ids, followed by the last document's end.
- `<shard>.docs`: int64; each document's `doc_id`. The shard's last `n_without_id` entries represent null ids.

The Parquet table `shards` is the manifest. It lists each shard with `first_token` and `first_doc`, the prefix sums
that give its global offsets. It is written last, and unlisted files, such as those left by a failed task, are not
part of the dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurelab.llm.documents import DOC_KEY, select_keyed_texts, materialize
from featurelab.llm.tokens import IDS_PER_BATCH, Vocabulary, ids_to_binary
from featurelab.llm.words import find_run_starts, slice_batches
from featurelab.operators.ordering import slice_offsets
from featurelab.runtime import ship_package
from featurelab.sources import storage

_SHARD_SUMMARY_SCHEMA = (
    "_slice bigint, shard string, n_docs bigint, n_tokens bigint, n_without_id bigint"
)


def _write_shard(
    folder: str, vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    fs, path = storage.open_in_task(folder)
    fs.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    # Use unique file names per task attempt so a retry never collides with partially written files.
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    n_docs = 0
    n_tokens = 0
    n_without_id = 0
    with ExitStack() as stack:
        id_file, offset_file, doc_file = (
            stack.enter_context(fs.open_output_stream(f"{path}/{shard}.{extension}"))
            for extension in ("ids", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for rows in chain([first_slice], slices):
            ids, offsets = vocabulary.encode(rows["text"])
            id_file.write(ids)
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(rows["place"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(rows), n_tokens + len(ids)
            n_without_id += np.count_nonzero(rows["version"].to_numpy() >= 0)
    counts = {"n_docs": n_docs, "n_tokens": n_tokens, "n_without_id": n_without_id}
    yield pa.RecordBatch.from_pylist(
        [{"_slice": partition_id, "shard": shard} | counts]
    )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize all documents into a new dataset in ascending `doc_id` order and return its shard manifest.

    Each range partition is encoded and written by one task. A null or empty text is encoded as just the end id. Null
    ids sort last, rows with the same id are all written in order of their text hash, and empty input produces a
    dataset with no shards. Raises `FileExistsError` if `folder` already contains a dataset.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/shards"):
        raise FileExistsError(f"{folder} already holds token files")
    ship_package(spark)
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    shards = summaries = materialize(
        sorted_docs.mapInArrow(
            partial(_write_shard, folder, vocabulary), _SHARD_SUMMARY_SCHEMA
        ),
        "shards",
    )
    for offset_col, count_col in (("first_doc", "n_docs"), ("first_token", "n_tokens")):
        prefix_sums = slice_offsets(summaries, weight=col(count_col))
        shards = shards.join(
            prefix_sums.select("_slice", col("_before").alias(offset_col)), "_slice"
        )
    shards.drop("_slice").withColumn(
        "id_type", lit(vocabulary.id_type.str)
    ).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def _read_array(
    file: pa.NativeFile, dtype: str, start: int = 0, end: int | None = None
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer(None if end is None else (end - start) * itemsize), dtype
    )


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = storage.open_in_task(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{path}/{shard['shard']}"
        n_with_id = shard["n_docs"] - shard["n_without_id"]
        with (
            fs.open_input_file(f"{stem}.ids") as id_file,
            fs.open_input_file(f"{stem}.offsets") as offset_file,
            fs.open_input_file(f"{stem}.docs") as doc_file,
        ):
            offsets, doc_ids = _read_array(offset_file, "<u8").astype(
                np.int64
            ), _read_array(doc_file, "<i8")
            for start, end in pairwise(
                [*find_run_starts(offsets[:-1] // IDS_PER_BATCH), len(doc_ids)]
            ):
                batch_offsets = offsets[start : end + 1]
                ids = _read_array(
                    id_file, shard["id_type"], batch_offsets[0], batch_offsets[-1]
                ).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(
                            doc_ids[start:end], mask=np.arange(start, end) >= n_with_id
                        ),
                        "start": shard["first_token"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": ids_to_binary(ids, batch_offsets - batch_offsets[0]),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, its global token offset `start`, `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers. Files on a mounted file system are memory-mapped, while files
    in an object store or HDFS use range reads.
    """
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    shards = spark.read.parquet(f"{folder}/shards")
    partitioned_shards = shards.repartitionByRange(
        max(shards.count(), 1), "first_token"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return partitioned_shards.mapInArrow(partial(_read_shards, folder), schema)

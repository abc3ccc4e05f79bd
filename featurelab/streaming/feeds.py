"""File stream sources, and the append and merge sinks used by the streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from featurelab.runtime import create_local_df
from featurelab.sources import storage
from featurelab.sources.exports import drafted
from featurelab.sources.inputs import get_input_location, read_input
from featurelab.sources.schemas import INPUTS, to_ddl
from featurelab.sources.tables import Table

TARGET_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _prepare_replay_folder(
    df: DataFrame, location: str, replay_dir: str, n_files: int
) -> str:
    """Split a single-file table into `replay_dir` once and return that path. Raise if the source has since changed."""
    spark = df.sparkSession
    source_fingerprint = json.dumps(
        [
            storage.qualify_path(spark, location),
            *storage.get_size_and_mtime(spark, location),
        ]
    ).encode()
    if not storage.exists(spark, replay_dir):
        with drafted(spark, replay_dir) as staging_dir:
            df.repartition(n_files).write.parquet(staging_dir)
            storage.create_file_atomically(
                spark, f"{staging_dir}/_source.json", source_fingerprint
            )
    if storage.read_bytes(spark, f"{replay_dir}/_source.json") != source_fingerprint:
        raise ValueError(
            f"{location} has changed since this stream began. Deliver new rows as further files of a folder, "
            "or start again with a new output folder"
        )
    return replay_dir


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read an input table, or selected `columns` of it, as a stream with its declared schema.

    A directory is monitored for new files, and any backlog is processed in several micro-batches. A single file
    cannot grow, so it is split into multiple files once and replayed.
    """
    column_types = {column: INPUTS[name][column] for column in columns or INPUTS[name]}
    location = get_input_location(data_dir, name)
    schema = to_ddl(column_types)
    n_files = len(spark.read.schema(schema).parquet(location).inputFiles())
    # The batch read validates the columns; an explicit schema would silently fill missing ones with nulls.
    input_df = read_input(spark, data_dir, name) if n_files else None
    if not storage.is_folder(spark, location):
        n_files = TARGET_BATCHES * spark.sparkContext.defaultParallelism
        location = _prepare_replay_folder(
            input_df.select(*column_types),
            location,
            f"{output}/replayed_{name}",
            n_files,
        )
    files_per_batch = min(max(n_files // TARGET_BATCHES, 1), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


@contextmanager
def state_off_the_heap(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def _run_to_completion(writer: DataStreamWriter, output: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, output: str, name: str) -> DataFrame:
    """Append a stream to a Parquet sink with exactly-once semantics, and return the sink's full contents."""
    _run_to_completion(
        stream.writeStream.format("parquet").option("path", f"{output}/{name}"),
        output,
        name,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{output}/{name}")


@contextmanager
def _inherit_adaptive_execution(
    spark: SparkSession, batch: DataFrame
) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of `spark` to the micro-batch's session.

    A stateful stream disables AQE for its sink too. Spark then ignores the table's rebalance hint, and every task
    writes a file to every table partition. The micro-batch itself is already planned and keeps its partitioning.
    """
    batch_conf = batch.sparkSession.conf
    original_value = batch_conf.get(ADAPTIVE_SETTING)
    batch_conf.set(ADAPTIVE_SETTING, spark.conf.get(ADAPTIVE_SETTING))
    try:
        yield
    finally:
        batch_conf.set(ADAPTIVE_SETTING, original_value)


def merge_stream(
    stream: DataFrame,
    output: str,
    name: str,
    merge: Callable[[Table, DataFrame], None],
    section: Column | None = None,
) -> DataFrame:
    """Merge each micro-batch into a table and return its contents. Aggregations emit only their updated rows.

    A micro-batch is replayed if the stream stops before committing it, so `merge` must be idempotent.
    """
    spark = stream.sparkSession
    location = f"{output}/{name}"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with _inherit_adaptive_execution(spark, batch):
            merge(Table(batch.sparkSession, location, section), batch)

    _run_to_completion(
        stream.writeStream.outputMode("update").foreachBatch(merge_batch), output, name
    )
    table = Table(spark, location, section)
    if not table.exists():
        merge(table, create_local_df(spark, [], stream.schema.toDDL()))
    return table.read()

"""Partitioned Parquet tables that support append and merge, and that any tool can read.

Each table has one `section=<n>` directory per partition. Writes filter on the partitions of the incoming rows, so
Spark prunes the rest. An append is an anti-join followed by Spark's native append. A merge is an anti-join and a
union, and rewrites the affected partitions.

Spark's dynamic partition overwrite deletes partitions before their replacements are in place, so a crash could lose
data. New partitions are instead written to a staging directory and committed by a single rename to `_pending`.
Replaced partitions are archived in `_replaced` for a retention policy to clean up. Concurrent writers are not
supported. For results that are written in full each time, see `exports`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from featurelab.operators.joins import attach
from featurelab.runtime import checkpoint
from featurelab.sources import storage
from featurelab.sources.exports import build_partition_columns

# Partition values are taken modulo this limit, which bounds the partition filter collected on the driver.
MAX_PARTITIONS = 4096
# The schema is stored separately because an empty table has no Parquet file to infer it from.
SCHEMA_FILE = "_schema.json"


class Table:
    """A partitioned Parquet table on storage shared by all executors.

    `section` is an integer partition expression derived from the row's key, such as its week. Reads do not need it.
    """

    def __init__(
        self, spark: SparkSession, location: str, section: Column | None = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._section = pmod(zeroifnull(lit(section)), lit(MAX_PARTITIONS))
        self._pending = f"{self.location}/_pending"

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return any(
            storage.exists(self.spark, f"{folder}/{SCHEMA_FILE}")
            for folder in (self.location, self._pending)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last commit, including any partitions an interrupted run left in `_pending`."""
        folders = (self.location, self._pending)
        latest_paths = {
            name: f"{folder}/{name}"
            for folder in folders
            for name in storage.list_names(self.spark, folder)
        }
        if SCHEMA_FILE not in latest_paths:
            raise FileNotFoundError(f"No completed table at {self.location}")
        schema = StructType.fromJson(
            json.loads(storage.read_bytes(self.spark, latest_paths[SCHEMA_FILE]))
        )
        partition_paths = [
            path for name, path in latest_paths.items() if name.startswith("section=")
        ]
        input_paths = partition_paths if "_pending" in latest_paths else [self.location]
        return self.spark.read.schema(schema).parquet(
            *input_paths, recursiveFileLookup=True
        )

    def replace(self, df: DataFrame, organise_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table with `df`."""
        self._settle()
        staging_path = self._draft(df, organise_by)
        for name in storage.list_names(self.spark, self.location):
            if name.startswith("section="):
                storage.make_folder(self.spark, f"{staging_path}/{name}")
        self._commit(staging_path)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], organise_by: Sequence[str] = ()
    ) -> None:
        """Append rows whose keys are not in the table yet. This is idempotent, so a failed load can be retried."""
        if not self.exists():
            self.replace(df, organise_by)
            return
        df = checkpoint(df)
        # Use the incoming keys as the lookup side, which avoids shuffling the stored keys when the batch is small.
        existing_keys = attach(
            self.rows_near(df).select(*keys), df.select(*keys).distinct(), keys, "inner"
        )
        writer = self._writer(
            df.join(existing_keys, list(keys), "left_anti").select(*df.columns),
            organise_by,
        )
        # Use a unique attempt id so that this job does not also commit task output left by an interrupted job.
        writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        ).parquet(self.location, "append")

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Replace all rows that match a non-null key in `updates`, and insert rows with new keys."""
        if not self.exists():
            self.replace(updates)
            return
        updates = checkpoint(updates)
        self.merge(updates, keys, lambda matched_df: updates)

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace rows matching the keys in `updates` with `merge_fn` of those rows. Evaluates `updates` repeatedly."""
        existing_df = self.rows_near(updates)
        update_keys = updates.select(*keys)
        matched_df, unmatched_df = (
            existing_df.join(update_keys, list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        self._commit(
            self._draft(
                unmatched_df.unionByName(merge_fn(matched_df)).select(
                    *existing_df.columns
                )
            )
        )

    def rows_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to. For writers only, as it applies any pending commit."""
        self._settle()
        schema = StructType.fromJson(
            json.loads(storage.read_bytes(self.spark, f"{self.location}/{SCHEMA_FILE}"))
        )
        partition_values = [
            value for (value,) in df.select(self._section).distinct().collect()
        ]
        table_df = self.spark.read.schema(
            StructType([*schema]).add("section", "integer")
        ).parquet(self.location)
        return table_df.filter(col("section").isin(partition_values)).select(
            *schema.names
        )

    def _writer(self, df: DataFrame, organise_by: Sequence[str]) -> DataFrameWriter:
        partition_cols = {"section": self._section} | build_partition_columns(
            organise_by
        )
        # Rebalance by the partition columns to avoid small files while still splitting skewed partitions.
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
        )

    def _draft(self, df: DataFrame, organise_by: Sequence[str] = ()) -> str:
        staging_path = f"{self.location}/_drafts/{uuid.uuid4().hex}"
        self._writer(df, organise_by).parquet(staging_path)
        storage.create_file_atomically(
            self.spark, f"{staging_path}/{SCHEMA_FILE}", df.schema.json().encode()
        )
        return staging_path

    def _commit(self, staging_path: str) -> None:
        storage.move_new(self.spark, staging_path, self._pending)
        self._settle()

    def _settle(self) -> None:
        """Move any pending commit into place, resuming where an interrupted run left off."""
        if not storage.exists(self.spark, self._pending):
            return
        archive_path = f"{self.location}/_replaced/{uuid.uuid4().hex}"
        existing_names = set(storage.list_names(self.spark, self.location))
        for name in storage.list_names(self.spark, self._pending):
            if name in existing_names:
                storage.move_new(
                    self.spark, f"{self.location}/{name}", f"{archive_path}/{name}"
                )
            storage.move_new(
                self.spark, f"{self._pending}/{name}", f"{self.location}/{name}"
            )
        storage.move_new(self.spark, self._pending, f"{archive_path}/_pending")

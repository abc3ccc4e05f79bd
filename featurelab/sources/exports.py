"""Export results to a fixed location as plain Parquet or CSV directories that any tool can read.

Exports are written to a staging directory and renamed into place, so a failed run leaves the previous export intact.
Nothing is deleted: replaced exports are archived in a sibling `_replaced` directory for a retention policy to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from featurelab.functions.flags import flag
from featurelab.functions.text import safe_folder_name
from featurelab.runtime import run_concurrently
from featurelab.sources import storage
from featurelab.sources.csv_files import LINE_END, read_csv, write_csv

# Only directories that contain this marker file can be replaced.
MARKER_FILE = "_EXPORT"


def _unique_sibling_path(location: str, sibling_dir: str) -> str:
    parent, _, name = location.rpartition("/")
    return f"{parent}/{sibling_dir}/{name}-{uuid.uuid4().hex}"


def _commit_staged_export(
    spark: SparkSession, staging_path: str, location: str
) -> None:
    storage.create_file_atomically(spark, f"{staging_path}/{MARKER_FILE}", b"")
    if storage.exists(spark, f"{location}/{MARKER_FILE}"):
        storage.move_new(spark, location, _unique_sibling_path(location, "_replaced"))
    storage.move_new(spark, staging_path, location)


def _new_staging_path(spark: SparkSession, location: str) -> str:
    if storage.exists(spark, location) and not storage.exists(
        spark, f"{location}/{MARKER_FILE}"
    ):
        raise FileExistsError(
            f"{location} is not an earlier export, so it is left alone"
        )
    return _unique_sibling_path(location, "_drafts")


@contextmanager
def drafted(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path and commit it to `location` if the block exits without an error."""
    staging_path = _new_staging_path(spark, location)
    yield staging_path
    _commit_staged_export(spark, staging_path, location)


def build_partition_columns(organise_by: Sequence[str]) -> dict[str, Column]:
    """Build a path-safe `<column>_folder` partition column for each column. The original values stay in the rows."""
    return {f"{name}_folder": safe_folder_name(name) for name in organise_by}


def _write_staged_export(
    df: DataFrame,
    staging_path: str,
    partition_cols: dict[str, Column],
    file_format: str = "parquet",
) -> None:
    if file_format == "csv":
        write_csv(df.withColumns(partition_cols), staging_path, list(partition_cols))
    else:
        df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            staging_path
        )


def _read_exported_files(
    df: DataFrame, location: str, file_format: str = "parquet"
) -> DataFrame:
    if file_format == "csv":
        return read_csv(df.sparkSession, location, df.schema, line_end=LINE_END)
    return df.sparkSession.read.schema(df.schema).parquet(
        location, recursiveFileLookup=True
    )


def export(
    df: DataFrame,
    location: str,
    organise_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write `df` to `location`, replacing any previous export, and return a DataFrame over the written files."""
    with drafted(df.sparkSession, location) as staging_path:
        _write_staged_export(
            df, staging_path, build_partition_columns(organise_by), file_format
        )
    return _read_exported_files(df, location, file_format)


def export_and_quarantine(
    df: DataFrame,
    is_valid: Column,
    location: str,
    quarantine_location: str,
    organise_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Export rows matching `is_valid` to `location` and the rest to `quarantine_location`, in one pass over `df`."""
    staging_path = _new_staging_path(df.sparkSession, location)
    _write_staged_export(
        df,
        staging_path,
        {"usable_folder": flag(is_valid)} | build_partition_columns(organise_by),
    )
    _commit_staged_export(
        df.sparkSession, f"{staging_path}/usable_folder=0", quarantine_location
    )
    _commit_staged_export(df.sparkSession, f"{staging_path}/usable_folder=1", location)
    return _read_exported_files(df, location), _read_exported_files(
        df, quarantine_location
    )


def publish(
    output: str, file_format: str = "parquet", **tables: DataFrame
) -> dict[str, DataFrame]:
    """Export several tables under `output` concurrently and return the exported DataFrames, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(export, df, f"{output}/{name}", file_format=file_format)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))

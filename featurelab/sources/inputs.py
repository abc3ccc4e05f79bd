"""Read input tables from a data directory, where each is stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.columns import require_columns
from featurelab.sources.schemas import INPUTS


def get_input_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of an input table. A missing column raises an error instead of being null-filled."""
    df = spark.read.parquet(get_input_location(data_dir, table_name))
    expected_cols = list(INPUTS[table_name])
    require_columns(df, expected_cols, table_name)
    return df if df.columns == expected_cols else df.select(*expected_cols)

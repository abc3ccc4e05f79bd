"""Single-pass data profiling: missing values, ranges and frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnan, lit, struct, when

from featurelab.functions.numbers import finite_or_null
from featurelab.operators.columns import FLOATING_TYPES


def profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and non-grouping column with its position, data type and null or NaN count."""
    columns = [(name, dtype) for name, dtype in df.dtypes if name not in by]
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(dtype).alias("data_type"),
            count("*").alias("n_rows"),
            count(
                when(~isnan(name), col(name)) if dtype in FLOATING_TYPES else name
            ).alias("n_present"),
        )
        for position, (name, dtype) in enumerate(columns)
    )
    return (
        df.groupBy(*by)
        .agg(array(*column_stats).alias("_entries"))
        .select(*by, inline("_entries"))
        .withColumn("n_missing", col("n_rows") - col("n_present"))
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count, minimum and maximum of its finite values."""
    n_rows = count("*")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            count(name).alias("n_present"),
            (n_rows - count(name)).alias("n_missing"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    )
    finite_df = df.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in columns)
    )
    return finite_df.agg(array(*column_stats).alias("_entries")).select(
        inline("_entries")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per column. The columns must share a data type."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def distinct_with_first_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the distinct non-null combinations of `columns`, each with its minimum key as `first_<key>`."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.min(key).alias(f"first_{key}"))
    )

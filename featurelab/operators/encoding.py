"""Categorical encoding: one-hot encoding and class indexing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.functions.flags import flags
from featurelab.functions.vectors import index_of, one_hot
from featurelab.operators.ordering import number_rows
from featurelab.runtime import create_local_df

MAX_LEVELS = 100_000


@dataclass(frozen=True)
class OneHotEncoding:
    """The sorted levels of each encoded column. No level is dropped; null and unseen values encode as all zeros."""

    levels: Mapping[str, Sequence]

    def as_arrays(self, df: DataFrame) -> DataFrame:
        """Add a one-hot array `<column>_hot` for each column, with one element per level."""
        indexes = {
            f"{name}_hot": index_of(name, levels)
            for name, levels in self.levels.items()
        }
        arrays = {
            f"{name}_hot": one_hot(f"{name}_hot", len(levels))
            for name, levels in self.levels.items()
        }
        return df.withColumns(indexes).withColumns(arrays)

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Add an indicator column `<column>_<level>` for each level."""
        conditions = {
            f"{name}_{level}": col(name) == level
            for name, levels in self.levels.items()
            for level in levels
        }
        return df.withColumns(flags(conditions))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level with its source column, position, value and indicator column name."""
        rows = [
            (name, position, str(level), f"{name}_{level}")
            for name, levels in self.levels.items()
            for position, level in enumerate(levels)
        ]
        return create_local_df(
            spark, rows, "column_name string, position int, level string, name string"
        )


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> OneHotEncoding:
    """Fit a one-hot encoding by collecting the distinct non-null values of all columns in one pass.

    Each level widens every encoded row, so exceeding `max_levels` raises; see `ml.preparation` for high cardinality.
    """
    levels_df = (
        df.groupingSets([[name] for name in columns], *columns)
        .count()
        .select(*columns)
        .dropna(how="all")
    )
    rows = levels_df.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_levels} levels; a SparseEncoder takes any number"
        )
    return OneHotEncoding(
        {
            name: sorted(row[name] for row in rows if row[name] is not None)
            for name in columns
        }
    )


def build_class_index(df: DataFrame, column: str) -> DataFrame:
    """Assign a zero-based `class_index` to a column's sorted distinct non-null values, with no cardinality limit."""
    indexed_df = number_rows(
        df.select(column).dropna().distinct(), [column], "class_index", start=0
    )
    return indexed_df.withColumn("class_index", col("class_index").cast("int"))

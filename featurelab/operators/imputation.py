"""Median imputation for numeric columns. Null, NaN and infinite values all count as missing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    percentile_approx,
    posexplode,
    when,
)

from featurelab.functions.numbers import finite_or_null, is_finite, integer_divide
from featurelab.operators.ordering import slice_offsets, assign_sorted_slices
from featurelab.operators.statistics import GroupStatistics


@dataclass(frozen=True)
class Medians:
    """Fitted column medians, either global or per group."""

    columns: Sequence[str]
    statistics: GroupStatistics

    def fill(self, df: DataFrame) -> DataFrame:
        """Cast the columns to double and impute missing values, leaving null where no median could be fitted."""
        imputed = {
            name: coalesce(finite_or_null(col(name).cast("double")), f"_median_{name}")
            for name in self.columns
        }
        return (
            self.statistics.attach(df).withColumns(imputed).drop(*self.statistics.names)
        )

    def table(self) -> DataFrame:
        """Return one row per group, with each median named after its source column."""
        return self.statistics.table.withColumnsRenamed(
            {f"_median_{name}": name for name in self.columns}
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Medians:
        """Restore fitted medians from the saved output of `table`."""
        medians = (col(name).alias(f"_median_{name}") for name in columns)
        return cls(columns, GroupStatistics(table.select(*by, *medians), by))


def _contains_median(offset: Column, size: Column) -> Column:
    """Check whether the `size` sorted values starting at `offset` include either of the two middle values."""
    total = col("_total")
    return (offset <= integer_divide(total, 2)) & (
        offset + size >= integer_divide(total + 1, 2)
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Medians:
    """Fit exact medians; for an even count, use the mean of the two middle values.

    Spark's built-in `median` collects a group's distinct values in a single task. This instead counts each distinct
    value, range-partitions the counts, and searches only the ranges that contain the median.
    """
    group_keys = [*by, "_column"]
    values = array(*(col(name).cast("double") for name in columns))
    value_counts = (
        df.select(*by, posexplode(values).alias("_column", "_value"))
        .filter(is_finite("_value"))
        .groupBy(*group_keys, "_value")
        .agg(F.count("*").alias("_count"))
    )
    count = col("_count")
    sliced_df = assign_sorted_slices(value_counts, [*group_keys, "_value"])
    median_slices = slice_offsets(sliced_df, group_keys, count).filter(
        _contains_median(col("_before"), col("_size"))
    )
    running_count = F.sum(count).over(
        Window.partitionBy(*group_keys, "_slice").orderBy("_value")
    )
    middle_values = (
        sliced_df.join(median_slices, [*group_keys, "_slice"])
        .withColumn("_below", col("_before") + running_count - count)
        .filter(_contains_median(col("_below"), count))
    )
    medians = (
        avg(when(col("_column") == index, col("_value"))).alias(f"_median_{name}")
        for index, name in enumerate(columns)
    )
    return Medians(
        columns, GroupStatistics(middle_values.groupBy(*by).agg(*medians), by)
    )


def approximate_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> Medians:
    """Fit approximate medians in one pass with a quantile sketch; the rank error is at most n / `accuracy`."""
    medians = (
        percentile_approx(
            finite_or_null(col(name).cast("double")), 0.5, accuracy
        ).alias(f"_median_{name}")
        for name in columns
    )
    return Medians(columns, GroupStatistics(df.groupBy(*by).agg(*medians), by))

"""Min-max scaling to [0, 1] and its inverse transform."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from featurelab.functions.numbers import finite_or_null
from featurelab.operators.columns import Selector, assemble_features, resolve_columns
from featurelab.operators.statistics import GroupStatistics


def _min_column(name: str) -> Column:
    return col(f"_min_{name}")


def _range_column(name: str) -> Column:
    return col(f"_span_{name}")


@dataclass(frozen=True)
class MinMaxScaling:
    """A fitted min-max scaler holding each column's minimum and maximum, globally or per group.

    A constant column scales to 0, missing values stay null, and values outside the fitted range are not clipped.
    """

    columns: Sequence[str]
    statistics: GroupStatistics

    def scale(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns that are present in `df`."""
        present_cols = [name for name in self.columns if name in df.columns]
        scaled = {
            name: (finite_or_null(col(name).cast("double")) - _min_column(name))
            / _range_column(name)
            for name in present_cols
        }
        return (
            self.statistics.attach(df).withColumns(scaled).drop(*self.statistics.names)
        )

    def restore(self, df: DataFrame, column: str, like: str) -> DataFrame:
        """Inverse-transform a scaled `column` to the units of the fitted column `like`."""
        unscaled = col(column) * _range_column(like) + _min_column(like)
        return (
            self.statistics.attach(df)
            .withColumn(column, unscaled)
            .drop(*self.statistics.names)
        )

    def matrix(
        self, df: DataFrame, inputs: Iterable[Selector], target: str | None = None
    ) -> DataFrame:
        """Replace the fitted columns with the scaled `features` array and, if given, the scaled `target`.

        Missing values are imputed with 0 after scaling, so they map to the minimum without affecting it.
        """
        output_cols = {"features": assemble_features(resolve_columns(df, inputs))}
        if target:
            output_cols["target"] = coalesce(target, lit(0.0))
        return self.scale(df).withColumns(output_cols).drop(*self.columns)

    def extents(self) -> DataFrame:
        """Return one row per group and column with `column_name`, `min_value` and `max_value`."""
        column_stats = (
            struct(
                lit(n).alias("column_name"),
                _min_column(n).alias("min_value"),
                col(f"_max_{n}").alias("max_value"),
            )
            for n in self.columns
        )
        return self.statistics.table.select(
            *self.statistics.by, inline(array(*column_stats))
        )


def fit_min_max(
    df: DataFrame, columns: Iterable[Selector], by: Sequence[str] = ()
) -> MinMaxScaling:
    """Fit a min-max scaler on the finite values of the columns, selected by name, position or range."""
    names = list(dict.fromkeys(resolve_columns(df, columns)))
    agg_exprs = []
    for name in names:
        min_value, max_value = F.min(name), F.max(name)
        span = when(min_value == max_value, 1.0).otherwise(max_value - min_value)
        agg_exprs += [
            min_value.alias(f"_min_{name}"),
            max_value.alias(f"_max_{name}"),
            span.alias(f"_span_{name}"),
        ]
    finite_df = df.select(
        *by, *(finite_or_null(col(name).cast("double")).alias(name) for name in names)
    )
    return MinMaxScaling(
        names, GroupStatistics(finite_df.groupBy(*by).agg(*agg_exprs), by)
    )

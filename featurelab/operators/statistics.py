"""Fitted statistics that are computed once and then applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from featurelab.operators.joins import LookupTable
from featurelab.runtime import create_local_df


class GroupStatistics:
    """An aggregate with one row per group of `by`, or a single row if there are no groups.

    A single row is attached as literal columns, which avoids a join.
    """

    def __init__(self, stats_df: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        self.names = [name for name in stats_df.columns if name not in self.by]
        if self.by:
            self._lookup = LookupTable(stats_df, self.by)
        else:
            self._spark = stats_df.sparkSession
            self._schema = stats_df.schema.toNullable()
            self._row = stats_df.first() or [None] * len(self.names)

    @property
    def table(self) -> DataFrame:
        """The statistics as a DataFrame."""
        return (
            self._lookup.table
            if self.by
            else create_local_df(self._spark, [self._row], self._schema.toDDL())
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's group statistics to `df` as columns. They are null for unseen groups."""
        if self.by:
            return self._lookup.attach(df)
        return df.withColumns(
            {
                f.name: lit(value).cast(f.dataType)
                for f, value in zip(self._schema, self._row)
            }
        )

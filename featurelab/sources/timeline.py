"""Static events, partitioned by time period so that an as-of join on a few timestamps can prune most partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, lit, struct, unix_date, when

from featurelab.operators.joins import attach
from featurelab.runtime import scratch_folder

HOURS_PER_PERIOD = 6


def period_of(time: str) -> Column:
    """Return the index of the period that contains a timestamp."""
    return floor(
        (unix_date(col(time).cast("date")).cast("bigint") * 24 + hour(time))
        / HOURS_PER_PERIOD
    )


def stored_by_period(rows: DataFrame, purpose: str, *above: str) -> DataFrame:
    """Materialize rows as Parquet, partitioned by the `above` columns and then `period`, for partition pruning."""
    location = scratch_folder(rows.sparkSession, purpose)
    partition_cols = [*above, "period"]
    # Rebalancing by the partition columns avoids small files while still splitting skewed periods.
    rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(
        location
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class Timeline:
    """Events partitioned by period, plus a `summary` row with the latest event per key and period.

    `table` therefore has at most two rows per event. Each event has join keys `on`, a `time` and at most one value
    column, as in `operators.joins.get_latest_as_of`.
    """

    def __init__(self, events: DataFrame, on: Sequence[str], time: str):
        self._columns, self._on = events.columns, list(on)
        events_with_period = events.withColumns(
            {"summary": lit(0), "period": period_of(time)}
        )
        latest_event = F.max(struct(time, *events.drop(*on, time).columns)).alias(
            "last"
        )
        summaries = (
            events_with_period.groupBy(*on, "period")
            .agg(latest_event)
            .select(*on, "last.*", lit(1).alias("summary"), "period")
        )
        self.table = stored_by_period(
            events_with_period.unionByName(summaries), "timeline", "summary"
        )

    def around(self, queries: DataFrame, as_of_col: str) -> DataFrame:
        """Return the candidates for an as-of join: events in the queried periods, plus earlier summary rows.

        Only the distinct periods are collected to the driver, and their number is bounded by the date range.
        """
        query_periods = sorted(
            period
            for (period,) in queries.select(period_of(as_of_col))
            .dropna()
            .distinct()
            .collect()
        )
        period = col("period")
        is_candidate = when(
            col("summary") == 1, period < max(query_periods, default=None)
        ).otherwise(period.isin(query_periods))
        keys = queries.select(*self._on).distinct()
        return attach(
            self.table.filter(is_candidate).select(*self._columns),
            keys,
            self._on,
            "inner",
        )

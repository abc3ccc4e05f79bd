"""Lookup and as-of joins that stay balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    hour,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from featurelab.functions.numbers import ceil_divide
from featurelab.runtime import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000
# Any key outside the 10,000 most frequent holds under 0.01% of the rows and does not need splitting.
HEAVIEST_KEYS = 10_000
# Spark buffers a window partition of up to this many rows without allocating a memory page.
ROWS_PER_WINDOW = 4096


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


class LookupTable:
    """A table with one row per join key that can be joined to any number of larger tables.

    The table is checkpointed once and its size estimated. A small table is broadcast to avoid shuffling the larger
    side. Otherwise a shuffle join is used: each hot key is salted across as many tasks as its row count requires, and
    if the larger side has few distinct keys, the lookup table is filtered to those first. Null keys never match.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = checkpoint(table)
        self.on = list(on)
        self.is_small = _estimate_size_bytes(self.table) <= BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table's non-key columns onto `df`; 'inner' drops unmatched rows."""
        joined = (
            df.join(broadcast(self.table), self.on, how)
            if self.is_small
            else self._salted_join(df, how)
        )
        return joined.select(
            *df.columns, *(name for name in self.table.columns if name not in self.on)
        )

    def _mark_heavy_keys(self, df: DataFrame) -> list[DataFrame]:
        """Return both sides of the join with `_salts`, the number of salt buckets for each hot key."""
        n_tasks = ceil_divide(count("*"), ROWS_PER_TASK).cast("int")
        key_salts = LookupTable(
            df.groupBy(*self.on).agg(n_tasks.alias("_salts")), self.on
        )
        table = (
            self.table.join(broadcast(key_salts.table), self.on, "left_semi")
            if key_salts.is_small
            else self.table
        )
        hot_keys = (
            key_salts.table.filter("_salts > 1")
            .orderBy(desc("_salts"), *self.on)
            .limit(HEAVIEST_KEYS)
        )
        # Use null-safe equality, because null can be the most frequent key.
        condition = [
            col(f"side.{name}").eqNullSafe(col(f"heavy.{name}")) for name in self.on
        ]
        broadcast_keys = broadcast(hot_keys).alias("heavy")
        return [
            side.alias("side")
            .join(broadcast_keys, condition, "left")
            .select("side.*", "_salts")
            for side in (df, table)
        ]

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        df, table = self._mark_heavy_keys(df)
        n_salts = coalesce("_salts", lit(1))
        # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
        left = df.withColumn("_salt", pmod(spark_partition_id(), n_salts))
        right = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return left.join(right, [*self.on, "_salt"], how)


def attach(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key onto `df`; see `LookupTable`."""
    return LookupTable(table, on).attach(df, how)


def _minute(time: str, kind: str) -> Column:
    if kind == "timestamp_ntz":
        return (
            unix_date(col(time).cast("date")).cast("bigint") * 1440
            + hour(time) * 60
            + F.minute(time)
        )
    return floor(unix_seconds(time) / 60)


def _is_skewed_group(sizes: DataFrame, group: Sequence[str]) -> Column:
    """Check whether a row's group is among the largest groups whose `_n_rows` exceeds `ROWS_PER_WINDOW`.

    Groups are identified by hash, which also handles null keys. A collision only causes an extra group to be split.
    """
    group_hash = xxhash64(*group)
    largest_groups = (
        sizes.filter(col("_n_rows") > ROWS_PER_WINDOW)
        .orderBy(desc("_n_rows"))
        .limit(HEAVIEST_KEYS)
    )
    return group_hash.isin(
        [skewed_hash for (skewed_hash,) in largest_groups.select(group_hash).collect()]
    )


def get_latest_as_of(
    queries: DataFrame, events: DataFrame, on: Sequence[str], as_of_col: str, time: str
) -> DataFrame:
    """Build the right side of an as-of join: for each distinct key and `as_of_col`, the latest event up to that time.

    Besides its key and time, `events` may have at most one value column, which can be a struct. Timestamp ties are
    broken by the greatest value. Time and value are null if there is no event yet. Both inputs are read more than once.

    No task processes a key's full history and no query is paired with more than one event. Rows are partitioned by key
    and day, which shuffles them once, and only one summary row per day goes through the per-key window. A skewed day
    is aggregated to one row per timestamp and further partitioned by minute, with one summary row per minute.
    """
    value_columns = events.drop(*on, time).columns
    if len(value_columns) > 1:
        raise ValueError(
            f"Put {', '.join(value_columns)} into one struct, in the order that decides ties"
        )
    event = when(col(time).isNotNull(), struct(time, *value_columns)).alias("_event")
    minute = _minute(as_of_col, dict(queries.dtypes)[as_of_col])
    combined_df = (
        events.select(*on, col(time).alias(as_of_col), event)
        .unionByName(
            queries.select(*on, as_of_col, lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .withColumn("_day", floor(minute / 1440))
    )
    aggs = [F.max(name).alias(name) for name in ("_asked", "_event")]

    def carry_forward(
        summaries: DataFrame, period: str, *parent_periods: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*on, *parent_periods)
            .orderBy(period)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried_df = summaries.withColumn("_event", F.max("_event").over(preceding))
        return carried_df.filter("_asked").select(
            *on, *parent_periods, period, "_event"
        )

    # A carried-forward row has a null timestamp, so it sorts first within its day or minute.
    daily_df = checkpoint(
        combined_df.groupBy(*on, "_day").agg(*aggs, count("*").alias("_n_rows"))
    )
    combined_df = combined_df.unionByName(
        carry_forward(daily_df, "_day"), allowMissingColumns=True
    )
    is_skewed = _is_skewed_group(daily_df, [*on, "_day"])
    skewed_df = (
        combined_df.filter(is_skewed)
        .groupBy(*on, "_day", as_of_col)
        .agg(*aggs)
        .withColumn("_minute", minute)
    )
    minute_carry_df = carry_forward(
        skewed_df.groupBy(*on, "_day", "_minute").agg(*aggs), "_minute", "_day"
    )
    # Rows of a non-skewed day have a null `_minute`, so they share one window partition.
    partition_keys = [*on, "_day", "_minute"]
    return (
        combined_df.filter(~is_skewed)
        .unionByName(skewed_df, allowMissingColumns=True)
        .unionByName(minute_carry_df, allowMissingColumns=True)
        .withColumn(
            "_event",
            F.max("_event").over(
                Window.partitionBy(*partition_keys).orderBy(as_of_col)
            ),
        )
        .filter("_asked")
        .dropDuplicates([*partition_keys, as_of_col])
        .select(*on, as_of_col, "_event.*")
    )

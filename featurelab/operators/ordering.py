"""Global row ordering without a single-partition sort.

The sort order is split into contiguous slices that are processed in parallel. Only the prefix sum over the slice
sizes is sequential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    conv,
    count,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from featurelab.functions import ColumnOrName
from featurelab.functions.draws import random_bits
from featurelab.functions.numbers import integer_divide
from featurelab.runtime import checkpoint, create_local_df, get_shuffle_partitions

SLICES_PER_TASK = 16


def slice_offsets(
    sliced_df: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute each slice's `_size`, its offset within its group (`_before`) and the group's `_total`.

    The number of slices depends on the session's shuffle partition count, never on the row count. This bounds the
    size of the per-group window and, without groups, of the broadcast table.
    """
    sizes_df = sliced_df.groupBy(*by, "_slice").agg(
        (count("*") if weight is None else F.sum(weight)).alias("_size")
    )
    if by:
        group_window = Window.partitionBy(*by)
        offset = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
        return sizes_df.withColumns(
            {"_before": offset, "_total": F.sum("_size").over(group_window)}
        )
    slices = sorted(sizes_df.collect())
    offsets = list(accumulate((size for _, size in slices), initial=0))
    rows = [
        (slice_id, size, start, offsets[-1])
        for (slice_id, size), start in zip(slices, offsets)
    ]
    schema = "_slice int, _size bigint, _before bigint, _total bigint"
    return broadcast(create_local_df(sliced_df.sparkSession, rows, schema))


def assign_sorted_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order`, adding the partition ID `_slice` and the zero-based index `_row` within it.

    Spark resamples the range boundaries for each action, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )


def _slice_bits(df: DataFrame) -> int:
    return (SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1).bit_length()


def assign_random_slices(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Add a seeded random value `_draw` per key and the range bucket `_slice` that it falls in."""
    random_df = df.withColumn("_draw", random_bits(seed, *key))
    return random_df.withColumn(
        "_slice", shiftright("_draw", 64 - _slice_bits(df)).cast("int")
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position", start: int = 1
) -> DataFrame:
    """Add a global row number following `order`, which should end in a unique key to break ties."""
    sliced_df = assign_sorted_slices(df, order)
    position = col("_before") + col("_row") + start
    return sliced_df.join(slice_offsets(sliced_df), "_slice").select(
        *df.columns, position.alias(name)
    )


def _number_by_random_order(
    sliced_df: DataFrame, key: str, by: Sequence[str], start: int
) -> DataFrame:
    slice_row_number = row_number().over(
        Window.partitionBy(*by, "_slice").orderBy("_draw", key)
    )
    return sliced_df.join(slice_offsets(sliced_df, by), [*by, "_slice"]).select(
        *sliced_df.drop("_draw", "_slice").columns,
        (col("_before") + slice_row_number + (start - 1)).alias("position"),
        col("_total").alias("n_rows"),
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int, by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add each row's `position` in a seeded random permutation of its group, and the group size `n_rows`.

    Each group is permuted independently, and the result does not depend on the input partitioning.
    """
    return _number_by_random_order(
        assign_random_slices(df, [*by, key], seed), key, by, start
    )


def order_by_digest(
    df: DataFrame, digest: Column, key: str, by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Like `shuffle_rows`, but order by a hex digest and then by the key.

    Digests are uniformly distributed, so the range boundaries need no sampling.
    """
    prefix = conv(substring("_draw", 1, 8), 16, 10).cast("bigint")
    sliced_df = df.withColumn("_draw", digest).withColumn(
        "_slice", shiftright(prefix, 32 - _slice_bits(df))
    )
    return _number_by_random_order(sliced_df, key, by, start)


def batch_number(position: ColumnOrName, size: int) -> Column:
    """Return the zero-based batch index of a zero-based position."""
    return integer_divide(position, size)


def head(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`.

    Each task keeps only `n` rows per group before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.select(position.alias("position"), "*").filter(col("position") <= n)


def rank_report(
    report_df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based `rank` by ascending `order` to a report with a small, fixed number of rows per group."""
    entry = struct(
        struct(*order).alias("order"), struct(*report_df.columns).alias("row")
    )
    collected_df = report_df.groupBy(*by).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return collected_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias("rank")
    )

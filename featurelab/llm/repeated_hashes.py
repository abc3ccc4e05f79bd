"""Find the few duplicates in a very large set of hashes, without a row or hash table entry per hash.

The hashes are distributed into sorted runs of bounded length. Every run is range-partitioned at the same boundaries,
and the slices for each range are merged so that equal hashes become adjacent. Spark only ever shuffles whole arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from featurelab.llm.documents import computed_once
from featurelab.runtime import get_shuffle_partitions

# Approximate number of hashes per sorted run, and per merged range.
HASHES_PER_RUN = 2**18


def _count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(lit([2**bit for bit in reversed(range(31))]), lit(0), advance)


def _pieces(df: DataFrame, column: str, width: int) -> DataFrame:
    """Build sorted runs and split each into one slice (`piece`) per hash `range`.

    Oversized slices keep at most two copies of each hash, so a frequent hash cannot skew its range.
    """
    n_runs = max(
        math.ceil(df.count() * width / HASHES_PER_RUN),
        2 * get_shuffle_partitions(df.sparkSession),
    )
    # Spark only uses a primitive sort when the array's element type is non-nullable.
    hashes = array(*(coalesce(col(column)[k], lit(0)) for k in range(width)))
    runs_df = df.groupBy(pmod(xxhash64("id"), lit(n_runs))).agg(
        flatten(collect_list(hashes)).alias("dealt")
    )
    run = col("run")
    offsets = col("cuts")
    run_slice = col("piece")
    ranges_per_sign = math.ceil(n_runs / 2)
    boundary_indices = sequence(lit(1 - ranges_per_sign), lit(ranges_per_sign - 1))
    inner_offsets = transform(
        boundary_indices,
        lambda k: _count_below(
            run, k * lit((2**63 - 1) // ranges_per_sign).cast("bigint")
        ),
    )
    offsets_df = computed_once(
        computed_once(runs_df, run=sort_array("dealt")),
        cuts=concat(array(lit(0)), inner_offsets, array(size(run))),
    )
    start = offsets[col("range")]
    end = offsets[col("range") + 1]
    ranges_df = offsets_df.select(
        run,
        offsets,
        explode(sequence(lit(0), lit(2 * ranges_per_sign - 1))).alias("range"),
    )
    slices_df = computed_once(
        ranges_df,
        piece=F.slice(run, start + 1, end - start),
        long=end - start > size(run) / ranges_per_sign,
    )
    at_most_two_copies = F.filter(
        run_slice, lambda value, index: ~value.eqNullSafe(get(run_slice, index - 2))
    )
    bounded_slice = when(col("long"), at_most_two_copies).otherwise(run_slice)
    return slices_df.filter(size(run_slice) > 0).select(
        "range", bounded_slice.alias("piece")
    )


def find_repeated_hashes(df: DataFrame, column: str, width: int) -> DataFrame:
    """Return one row for each `hash` that occurs more than once across the arrays in `column`.

    `df` must be materialized and have one row per `id`. Each array must hold `width` uniformly distributed, non-null
    64-bit hashes.
    """
    ranges_df = (
        _pieces(df, column, width)
        .groupBy("range")
        .agg(flatten(collect_list("piece")).alias("pieces"))
    )
    duplicates = F.filter(
        "merged", lambda value, index: value == get("merged", index - 1)
    )
    merged_df = computed_once(ranges_df, merged=sort_array("pieces"))
    return merged_df.select(explode(array_distinct(duplicates)).alias("hash"))

"""Train/validation/test splits and cross-validation fold assignment.

All splits are determined by the row keys, so they do not depend on the input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    get,
    row_number,
    sort_array,
    when,
)

from featurelab.functions.draws import uniform
from featurelab.functions.numbers import ceil_divide, integer_divide
from featurelab.operators.ordering import (
    assign_random_slices,
    shuffle_rows,
    slice_offsets,
)
from featurelab.operators.statistics import GroupStatistics

DEFAULT_HOLDOUT_FRACTION = Fraction(1, 5)


def _holdout_role(is_holdout: Column, name: str = "validation") -> Column:
    return when(is_holdout, name).otherwise("train").alias("role")


def hash_split(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    fraction: Fraction = DEFAULT_HOLDOUT_FRACTION,
) -> DataFrame:
    """Hold out each key with probability `fraction`. A key's `role` does not depend on the other rows."""
    return df.select("*", _holdout_role(uniform(seed, *key) < float(fraction)))


def _flag_shuffle_prefixes(
    df: DataFrame,
    key: str,
    seed: int,
    by: Sequence[str],
    **size_fns: Callable[[Column], Column],
) -> DataFrame:
    """Add a flag per entry of `size_fns`, marking the first k rows of each group in a seeded random order.

    Each function computes k from the group's row count. This avoids a full shuffle: only the slices of keys that
    contain a cutoff are sorted, and every row is then compared with the last key before each cutoff.
    """
    sliced_df = assign_random_slices(df, [key], seed)
    order = ["_draw", key]
    cutoff_ranks = {
        name: size_fn(col("_total")) - col("_before")
        for name, size_fn in size_fns.items()
    }
    has_cutoff = exists(
        array(*cutoff_ranks.values()), lambda rank: rank.between(1, col("_size"))
    )
    slice_rank = row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order))
    cutoff_aggs = (
        F.max(when(col("_place") == cutoff_ranks[name], col(column))).alias(
            f"{name}_{column}"
        )
        for name in size_fns
        for column in order
    )
    boundary_df = sliced_df.join(
        slice_offsets(sliced_df, by).filter(has_cutoff), [*by, "_slice"]
    ).withColumn("_place", slice_rank)

    def is_in_prefix(name: str) -> Column:
        draw = col("_draw")
        cutoff_draw = col(f"{name}__draw")
        return (draw < cutoff_draw) | (
            (draw == cutoff_draw) & (col(key) <= col(f"{name}_{key}"))
        )

    return (
        GroupStatistics(boundary_df.groupBy(*by).agg(*cutoff_aggs), by)
        .attach(sliced_df)
        .withColumns({n: is_in_prefix(n) for n in size_fns})
    )


def exact_split(
    df: DataFrame,
    key: str,
    seed: int,
    fraction: Fraction = DEFAULT_HOLDOUT_FRACTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Set `role` to 'validation' for exactly ceil(n * fraction) random rows per group and 'train' for the rest."""
    flagged_df = _flag_shuffle_prefixes(
        df,
        key,
        seed,
        by,
        _held_out=lambda n: ceil_divide(n * fraction.numerator, fraction.denominator),
    )
    return flagged_df.select(*df.columns, _holdout_role(col("_held_out")))


def _train_boundary(n_rows: Column) -> Column:
    return n_rows - ceil_divide(
        n_rows * DEFAULT_HOLDOUT_FRACTION.numerator,
        DEFAULT_HOLDOUT_FRACTION.denominator,
    )


def _dev_boundary(n_rows: Column) -> Column:
    return integer_divide(_train_boundary(n_rows) + n_rows, 2)


def _three_way_role(is_train: Column, is_train_or_dev: Column) -> Column:
    return (
        when(is_train, "train")
        .when(is_train_or_dev, "dev")
        .otherwise("test")
        .alias("role")
    )


def three_way_split(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add each row's `position` in a seeded random order and its `role`: 'train', 'dev' or 'test'.

    The first floor(4n/5) rows are 'train'. The rest are split evenly between 'dev' and 'test', with any extra row
    going to 'test'.
    """
    role = _three_way_role(
        *(
            col("position") <= boundary(col("n_rows"))
            for boundary in (_train_boundary, _dev_boundary)
        )
    )
    return shuffle_rows(df, key, seed).select(*df.columns, "position", role)


def three_way_roles(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Assign the same `role` as `three_way_split` but omit `position`, which avoids a full shuffle."""
    flagged_df = _flag_shuffle_prefixes(
        df, key, seed, (), _train=_train_boundary, _dev=_dev_boundary
    )
    return flagged_df.select(*df.columns, _three_way_role(col("_train"), col("_dev")))


def assign_folds(df: DataFrame, key: str, seed: int, n_folds: int) -> DataFrame:
    """Assign a zero-based `fold` round-robin in a seeded random order. Fold sizes differ by at most one."""
    fold = (col("position") % n_folds).cast("int")
    return shuffle_rows(df, key, seed, start=0).select(*df.columns, fold.alias("fold"))


def holdout_lowest_keys(df: DataFrame, key: str, size: int, one_in: int) -> DataFrame:
    """Set `role` to 'valid' for the `size` rows with the lowest keys, capped at 1 / `one_in` of all rows.

    Only the lowest `size * one_in` keys can affect the cutoff, so a top-k query is enough to find it.
    """
    lowest_keys_df = (
        df.select(key)
        .orderBy(key)
        .limit(size * one_in)
        .agg(sort_array(collect_list(key)).alias("keys"))
    )
    cutoff_df = lowest_keys_df.select(
        get("keys", integer_divide(F.size("keys"), one_in).cast("int") - 1).alias(
            "_last_key"
        )
    )
    return (
        GroupStatistics(cutoff_df)
        .attach(df)
        .select(*df.columns, _holdout_role(col(key) <= col("_last_key"), "valid"))
    )

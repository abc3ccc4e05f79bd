"""Pearson correlation over pairwise-complete rows.

Each pair uses every row in which both values are finite, regardless of missing values in other columns. Its `r` is
null if either column is constant on those rows, which is detected by comparing min and max, not by a near-zero variance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from featurelab.functions.numbers import is_finite
from featurelab.functions.vectors import name_of
from featurelab.operators.ordering import rank_report
from featurelab.runtime import ship_package

RANK_DECIMALS = 9
_MOMENTS_SCHEMA = "a int, b int, n double, product double, " + ", ".join(
    f"{moment}_{side} double"
    for moment in ("mean", "square", "min", "max")
    for side in "ab"
)

# Square matrices keyed by statistic. Entry (a, b) describes column a over the rows where column b is also finite.
Moments = dict[str, np.ndarray]


def _select_as_doubles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select the columns as doubles. If ungrouped, append a null row so that empty input still reports every pair."""
    values = df.select(
        *by, *(col(name).cast("double") for name in dict.fromkeys(columns))
    )
    return (
        values
        if by
        else values.unionByName(
            df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
        )
    )


def _pearson(
    covariance: Column, variance_a: Column, variance_b: Column, both_vary: Column
) -> Column:
    r = try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))
    return when(
        both_vary & is_finite(r), greatest(lit(-1.0), least(lit(1.0), r))
    ).alias("r")


def correlate_with(
    df: DataFrame, columns: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and `feature` with `n_pairs` and its correlation `r` with the target."""
    is_complete = is_finite("_value") & is_finite(target)
    pairs = (
        _select_as_doubles(df, [*columns, target], by)
        .select(*by, target, posexplode(array(*columns)).alias("_feature", "_value"))
        .withColumns(
            {"x": when(is_complete, col("_value")), "y": when(is_complete, col(target))}
        )
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = _pearson(covar_pop("x", "y"), var_pop("x"), var_pop("y"), both_vary)
    correlations = pairs.groupBy(*by, "_feature").agg(count("x").alias("n_pairs"), r)
    return correlations.select(
        *by, name_of("_feature", columns).alias("feature"), "n_pairs", "r"
    )


def rank_correlations(correlations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank features by signed `r` descending, nulls last. Ties at nine decimal places are broken by name."""
    return rank_report(
        correlations, [col("r").isNull(), -F.round("r", RANK_DECIMALS), "feature"], by
    )


def _batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    finite = np.isfinite(values)
    indicator = finite.astype(np.float64)
    centre = np.where(finite, values, 0).sum(1, keepdims=True) / np.maximum(
        indicator.sum(1, keepdims=True), 1
    )
    centred = np.where(finite, values - centre, 0)
    n = indicator @ indicator.T
    total = centred @ indicator.T
    offset = total / np.maximum(n, 1)
    min_candidates = np.where(finite, values, np.inf)
    max_candidates = np.where(finite, values, -np.inf)
    return {
        "n": n,
        "mean": centre + offset,
        "square": np.square(centred) @ indicator.T - total * offset,
        "product": centred @ centred.T - total * offset.T,
        "min": np.stack(
            [min_candidates.min(1, where=mask, initial=np.inf) for mask in finite],
            axis=1,
        ),
        "max": np.stack(
            [max_candidates.max(1, where=mask, initial=-np.inf) for mask in finite],
            axis=1,
        ),
    }


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / np.maximum(n, 1)
    return {
        "n": n,
        "mean": left["mean"] + delta * right_weight,
        "square": left["square"]
        + right["square"]
        + delta * delta * left["n"] * right_weight,
        "product": left["product"]
        + right["product"]
        + delta * delta.T * left["n"] * right_weight,
        "min": np.minimum(left["min"], right["min"]),
        "max": np.maximum(left["max"], right["max"]),
    }


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = map(_batch_moments, batches)
    first = next(batch_moments, None)
    if first is None:
        return
    moments = reduce(_merge_moments, batch_moments, first)
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(moments["n"])))
    pairs = {
        "a": a,
        "b": b,
        "n": moments["n"][a, b],
        "product": moments["product"][a, b],
    }
    for name in ("mean", "square", "min", "max"):
        pairs |= {f"{name}_a": moments[name][a, b], f"{name}_b": moments[name][b, a]}
    yield pa.record_batch(pairs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns: `feature_a`, `feature_b`, `n_pairs` and `r`.

    Hundreds of separate aggregates would disable whole-stage code generation. Instead, each task reduces its
    partition to the moments of all pairs with a few matrix products, and only those are shuffled and merged.
    """
    ship_package(df.sparkSession)
    n = col("n")
    pair_window = Window.partitionBy("a", "b")

    def delta_from_mean(mean_col: str) -> Column:
        return col(mean_col) - try_divide(
            F.sum(n * col(mean_col)).over(pair_window), F.sum(n).over(pair_window)
        )

    r = _pearson(
        expr("sum(product + n * gap_a * gap_b)"),
        expr("sum(square_a + n * gap_a * gap_a)"),
        expr("sum(square_b + n * gap_b * gap_b)"),
        expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)"),
    )
    return (
        _select_as_doubles(df, columns)
        .mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
        .withColumns(
            {"gap_a": delta_from_mean("mean_a"), "gap_b": delta_from_mean("mean_b")}
        )
        .groupBy("a", "b")
        .agg(F.sum(n.cast("bigint")).alias("n_pairs"), r)
        .withColumn(
            "sides", explode(array_distinct(array(array("a", "b"), array("b", "a"))))
        )
        .select(
            name_of(col("sides")[0], columns).alias("feature_a"),
            name_of(col("sides")[1], columns).alias("feature_b"),
            "n_pairs",
            when(col("a") == col("b"), signum("r")).otherwise(col("r")).alias("r"),
        )
    )

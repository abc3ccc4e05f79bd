"""Model evaluation metrics over scored rows. Use `by` to evaluate several models or splits in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from featurelab.functions.vectors import argmax, cross_entropy
from featurelab.runtime import create_local_df


def regression_errors(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `mae`, `mse`, `rmse` and `r2` over the rows where both values are non-null.

    `r2` is null when the actual values are constant.
    """
    error = col(predicted) - col(actual)
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            r2.alias("r2"),
        )
    )


def reference_line_bounds(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the min and max of both columns, the endpoints of the reference line in a predicted-vs-actual plot."""
    return df.agg(
        F.min(predicted).alias("min_predicted"),
        F.max(predicted).alias("max_predicted"),
        F.min(actual).alias("min_actual"),
        F.max(actual).alias("max_actual"),
    )


def classification_scores(
    df: DataFrame, label: str, logits: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_correct`, `accuracy`, `error_rate` and the mean cross-entropy `loss`."""
    n_rows = count("*")
    n_correct = count_if(argmax(logits) == col(label))
    accuracy = try_divide(n_correct, n_rows)
    return df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_correct.alias("n_correct"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("error_rate"),
        avg(cross_entropy(logits, label)).alias("loss"),
    )


def binary_scores(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, the confusion counts `tp`, `fp`, `fn` and `tn`, `accuracy`, and `f1` for class 1.

    `f1` is 0 where it is undefined. Rows with a null label or prediction are excluded from all counts.
    """

    def count_outcome(label_value: int, predicted_value: int) -> Column:
        return count_if(
            (col(label) == label_value) & (col(predicted) == predicted_value)
        )

    tp = count_outcome(1, 1)
    fp = count_outcome(0, 1)
    fn = count_outcome(1, 0)
    tn = count_outcome(0, 0)
    n_rows = tp + fp + fn + tn
    return df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp + tn, n_rows).alias("accuracy"),
        coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0)).alias("f1"),
    )


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, n_classes: int, groups_df: DataFrame
) -> DataFrame:
    """Count `n_rows` per true and predicted class for each group in `groups_df`, including zero counts."""
    classes = sequence(lit(0), lit(n_classes - 1))
    grid_df = groups_df.withColumn(label, explode(classes)).withColumn(
        predicted, explode(classes)
    )
    padded_df = df.select(*grid_df.columns, lit(1).alias("_seen")).unionByName(
        grid_df, allowMissingColumns=True
    )
    return padded_df.groupBy(*grid_df.columns).agg(count("_seen").alias("n_rows"))


def fill_missing_groups(
    report_df: DataFrame, by: str, groups: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each group missing from the report, with 0 in the `zero` columns and null in the others."""
    expected_df = create_local_df(
        report_df.sparkSession, [(group,) for group in groups], f"{by} string"
    )
    return expected_df.join(report_df, by, "left").fillna(0, list(zero))

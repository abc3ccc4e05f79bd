"""Standalone imputation, scaling, splitting and export jobs for the passenger dataset.

Fitted steps have two modes. 'standard' fits on the train split and transforms all rows.
'as_written' fits each split separately, which is how the model features are computed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurelab.functions.flags import flag
from featurelab.functions.numbers import finite_or_null
from featurelab.operators.imputation import approximate_medians, exact_medians
from featurelab.operators.scaling import fit_min_max
from featurelab.operators.splits import three_way_split
from featurelab.plans.passengers.features import (
    NUMERIC_COLUMNS,
    is_train_split,
    is_labelled,
    read_passengers,
)
from featurelab.runtime import run_concurrently, scratch_folder
from featurelab.sources.exports import export

SPLIT_SEED = 42


def _prepare_in_both_modes(
    passengers: DataFrame, prepare: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Run `prepare(fit_df, by)` in both modes and union the results, adding a `mode` column."""
    tasks_by_mode = {
        "as_written": partial(prepare, passengers, ["split"]),
        "standard": partial(prepare, passengers.filter(is_train_split()), []),
    }
    results = run_concurrently(passengers.sparkSession, tasks_by_mode.values())
    return DataFrame.unionByName(
        *(df.withColumn("mode", lit(mode)) for mode, df in zip(tasks_by_mode, results))
    )


def passenger_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages, family counts and fares with exact medians in both modes, and count imputed values per row."""
    passengers = read_passengers(spark, data_dir)
    n_missing = sum(
        flag(finite_or_null(col(name).cast("double")).isNull())
        for name in NUMERIC_COLUMNS
    )
    with_missing_count = passengers.withColumn("n_gaps", n_missing)
    imputed_df = _prepare_in_both_modes(
        passengers,
        lambda fit_df, by: exact_medians(fit_df, NUMERIC_COLUMNS, by).fill(
            with_missing_count
        ),
    )
    return imputed_df.select(
        "passenger_id",
        "mode",
        *NUMERIC_COLUMNS,
        (col("n_gaps") - n_missing).alias("n_filled"),
    )


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares with the train split's approximate medians, which avoids shuffling the values."""
    passengers = read_passengers(spark, data_dir)
    columns = ("age", "fare")
    missing_indicators = {
        f"{name}_missing": finite_or_null(name).isNull() for name in columns
    }
    imputer = approximate_medians(passengers.filter(is_train_split()), columns)
    return imputer.fill(passengers.withColumns(missing_indicators)).select(
        "passenger_id", *columns, *missing_indicators
    )


def passenger_min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale ages, family counts and fares in both modes, and inverse-transform the fare."""
    passengers = read_passengers(spark, data_dir)

    def fit_and_scale(fit_df: DataFrame, by: Sequence[str]) -> DataFrame:
        scaler = fit_min_max(fit_df, NUMERIC_COLUMNS, by)
        scaled_df = scaler.scale(passengers).withColumn("fare_restored", col("fare"))
        return scaler.restore(scaled_df, "fare_restored", like="fare")

    return _prepare_in_both_modes(passengers, fit_and_scale).select(
        "passenger_id", "mode", *NUMERIC_COLUMNS, "fare_restored"
    )


def passenger_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled passengers into train, dev and test sets of exact sizes, using a fixed seed."""
    labelled_df = read_passengers(spark, data_dir).filter(is_labelled())
    return three_way_split(labelled_df, "passenger_id", SPLIT_SEED).select(
        "passenger_id", "survived", "position", "role"
    )


def passenger_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the passengers as CSV partitioned by split, and read the files back with the same schema."""
    location = f"{output or scratch_folder(spark, 'passenger-csv')}/passengers"
    return export(
        read_passengers(spark, data_dir),
        location,
        organise_by=["split"],
        file_format="csv",
    )


JOBS = (
    passenger_median_imputation,
    approx_median_imputation,
    passenger_min_max_scaling,
    passenger_three_way_split,
    passenger_csv_roundtrip,
)

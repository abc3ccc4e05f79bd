"""Exploratory analysis of the passenger dataset and correlation reports for feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.functions.flags import flags
from featurelab.operators.correlation import (
    correlate_with,
    correlation_matrix,
    rank_correlations,
)
from featurelab.operators.imputation import exact_medians
from featurelab.operators.ordering import head, rank_report
from featurelab.operators.profiling import profile, value_counts
from featurelab.plans.passengers.features import (
    MODEL_FEATURES,
    OTHER_FEATURES,
    age_rules,
    engineer_features,
    family_rules,
    is_train_split,
    is_labelled,
    read_passengers,
)

PREVIEW_ROWS = 20
COUNTED_FLAGS = (
    "no_immediate_family",
    "lone_male",
    "lone_female",
    "second_class_child",
)
ALL_FEATURES = (*MODEL_FEATURES, *OTHER_FEATURES)


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, column types and missing values of each split."""
    return profile(read_passengers(spark, data_dir), by=["split"])


def passenger_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first twenty passengers of each split."""
    return head(
        read_passengers(spark, data_dir), PREVIEW_ROWS, ["passenger_id"], by=["split"]
    )


def passenger_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the family and class flags in the train split, to identify flags that are too rare."""
    train_df = read_passengers(spark, data_dir).filter(is_train_split())
    flagged_df = (
        exact_medians(train_df, ["age"])
        .fill(train_df)
        .withColumns(flags(family_rules() | age_rules()))
    )
    counts = value_counts(flagged_df, COUNTED_FLAGS).toDF(
        "flag", "value", "n_passengers"
    )
    return rank_report(counts, [-col("n_passengers"), "value"], by=["flag"])


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_passengers(spark, data_dir).filter(is_train_split())
    return engineer_features(train_df, ALL_FEATURES, by=()).filter(is_labelled())


def survival_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every engineered feature by its correlation with survival, to guide feature selection."""
    correlations = correlate_with(
        _load_labelled_features(spark, data_dir),
        ["survived", *ALL_FEATURES],
        "survived",
    )
    return rank_correlations(correlations.drop("n_pairs"))


def passenger_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and engineered features, to identify redundant features."""
    return correlation_matrix(
        _load_labelled_features(spark, data_dir), ["survived", *ALL_FEATURES]
    ).drop("n_pairs")


JOBS = (
    passenger_profile,
    passenger_head,
    passenger_flag_counts,
    survival_correlation_ranking,
    passenger_correlation_matrix,
)

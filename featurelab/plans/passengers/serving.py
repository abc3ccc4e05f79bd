"""A random forest survival model bundled with its preprocessing statistics, and its batch inference job."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.functions.flags import flag
from featurelab.ml.preparation import (
    MedianImputer,
    MedianImputerModel,
    RangeScaler,
    RangeScalerModel,
)
from featurelab.models.node_forest import with_mean_leaf_value
from featurelab.plans.passengers.features import (
    MODEL_FEATURES,
    derive_features,
    is_train_split,
    read_passengers,
)
from featurelab.runtime import run_concurrently, create_local_df, scratch_folder, spread
from featurelab.sources.exports import drafted, publish
from featurelab.sources.inputs import get_input_location, read_input
from featurelab.sources.schemas import INPUTS, to_ddl

PREPROCESSED_COLUMNS = ["age", "fare"]


@dataclass(frozen=True)
class SurvivalModel:
    """A random forest stored as a node table, with (median, min, max) statistics for age and fare."""

    nodes: DataFrame
    statistics: Mapping[str, tuple[float, float, float]]

    @classmethod
    def with_train_statistics(
        cls, nodes: DataFrame, passengers: DataFrame
    ) -> SurvivalModel:
        """Create a model from forest nodes and statistics fitted on the train split; missing statistics default to 0."""
        stages = [
            MedianImputer(inputCols=PREPROCESSED_COLUMNS),
            RangeScaler(inputCols=PREPROCESSED_COLUMNS),
        ]
        imputer, scaler = (
            Pipeline(stages=stages).fit(passengers.filter(is_train_split())).stages
        )
        train_stats = {
            name: (imputer["medians"][name], *scaler["extents"][name])
            for name in PREPROCESSED_COLUMNS
        }
        return cls(
            nodes,
            {
                name: tuple(value or 0.0 for value in values)
                for name, values in train_stats.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> SurvivalModel:
        """Load a model from a directory containing the `forest_nodes` and `forest_preparation` tables."""
        rows = (
            read_input(spark, location, "forest_preparation")
            .orderBy("feature")
            .take(len(PREPROCESSED_COLUMNS) + 1)
        )
        all_finite = all(
            value is not None and math.isfinite(value)
            for row in rows
            for value in row[1:]
        )
        if [row.feature for row in rows] != PREPROCESSED_COLUMNS or not all_finite:
            raise ValueError(
                f"The preparation at {location} must have one finite row each for age and fare"
            )
        return cls(
            read_input(spark, location, "forest_nodes"),
            {row.feature: row[1:] for row in rows},
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the `forest_nodes` and `forest_preparation` tables, overwriting the directory at `location`."""
        statistics = [(name, *values) for name, values in self.statistics.items()]
        tables = {
            "forest_nodes": self.nodes,
            "forest_preparation": create_local_df(
                spark, statistics, to_ddl(INPUTS["forest_preparation"])
            ),
        }
        with drafted(spark, location) as staging_dir:
            run_concurrently(
                spark,
                (
                    partial(df.write.parquet, get_input_location(staging_dir, name))
                    for name, df in tables.items()
                ),
            )

    def predict(self, passengers: DataFrame) -> DataFrame:
        """Score each raw passenger row independently, returning `survived`, `passenger_id` and `probability`."""
        imputer = MedianImputerModel(
            medians={name: values[0] for name, values in self.statistics.items()}
        )
        scaler = RangeScalerModel(
            extents={"fare": self.statistics["fare"][1:]}, constantIsZero=True
        )
        features = derive_features(passengers, imputer.transform, scaler.transform)
        features = features.select("passenger_id", *MODEL_FEATURES)
        nodes = self.nodes.withColumnRenamed("p_survived", "probability")
        scored_df = with_mean_leaf_value(features, nodes, MODEL_FEATURES, "probability")
        return scored_df.select(
            flag(col("probability") > 0.5).alias("survived"),
            "passenger_id",
            "probability",
        )


def saved_forest_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test split with a saved forest and its preprocessing statistics, and write the submission as CSV.

    `model_dir` contains the `forest_nodes` and `forest_preparation` tables and defaults to `data_dir`. The forest
    selection and forest search jobs write such a directory as `model`. Nothing is refitted.
    """
    output = output or scratch_folder(spark, "saved-forest")
    model = SurvivalModel.load(spark, model_dir or data_dir)
    passengers = spread(
        read_passengers(spark, data_dir).filter(col("split") == "test"), "passenger_id"
    )
    predictions = publish(output, predictions=model.predict(passengers))["predictions"]
    publish(
        output,
        "csv",
        submission=predictions.drop("probability").toDF("Survived", "PassengerId"),
    )
    return predictions


JOBS = (saved_forest_submission,)

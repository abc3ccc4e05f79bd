"""Fit, save and reuse a preprocessing pipeline that encodes passengers as sparse feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from featurelab.ml.preparation import MedianImputer, RangeScaler, SparseEncoder
from featurelab.ml.stages import Stage
from featurelab.plans.passengers.features import (
    NUMERIC_COLUMNS,
    deck,
    is_train_split,
    read_passengers,
)
from featurelab.runtime import scratch_folder
from featurelab.sources.exports import drafted, publish

CATEGORICAL_COLUMNS = ("embarked", "sex", "deck", "pclass", "ticket")


class DeckExtractor(Stage, Transformer):
    """Derives the `deck` column from `cabin`, so that a saved pipeline accepts raw passenger rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("deck", deck())


def build_preprocessing_stages(
    numbers: Sequence[str] = NUMERIC_COLUMNS,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
) -> list[Estimator | Transformer]:
    """Build the stages that assemble `features`: imputed and scaled numeric columns, then one-hot categories."""
    return [
        DeckExtractor(),
        MedianImputer(inputCols=list(numbers)),
        RangeScaler(inputCols=list(numbers)),
        SparseEncoder(numberCols=list(numbers), categoryCols=list(categories)),
    ]


def prepare_passengers(
    spark: SparkSession, data_dir: str, output: str, *, state_dir: str
) -> DataFrame:
    """Encode passengers as sparse vectors with a saved pipeline, without refitting, and write the `vectors` table.

    It includes the label and MLlib's `features`, ready for training. The `places` table maps vector indices to features.
    """
    pipeline_model = PipelineModel.load(state_dir)
    columns = ["passenger_id", "split", "n_features", "places", "entries"]
    vectors = pipeline_model.transform(read_passengers(spark, data_dir)).select(
        *columns, "survived", "features"
    )
    return publish(output, vectors=vectors, places=pipeline_model.stages[-1].table)[
        "vectors"
    ].select(*columns)


def passenger_saved_preparation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    numbers: Sequence[str] = NUMERIC_COLUMNS,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    state_dir: str | None = None,
) -> DataFrame:
    """Fit the preprocessing pipeline on the train split, save it, then reload it and transform all passengers.

    The `PipelineModel` is saved to `state_dir`, which defaults to `preparation` in the output directory.
    """
    output = output or scratch_folder(spark, "passenger-vectors")
    state_dir = state_dir or f"{output}/preparation"
    train_df = read_passengers(spark, data_dir).filter(is_train_split())
    with drafted(spark, state_dir) as staging_dir:
        Pipeline(stages=build_preprocessing_stages(numbers, categories)).fit(
            train_df
        ).save(staging_dir)
    return prepare_passengers(spark, data_dir, output, state_dir=state_dir)


JOBS = (passenger_saved_preparation, prepare_passengers)

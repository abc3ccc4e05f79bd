import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col
from featurelab.plans.passengers import saved_preparation, sql
from featurelab.plans.passengers.features import is_labelled, read_passengers
from tests.helpers import (
    assert_matches_sql,
    read_input_rows,
    read_parquet_export,
    write_tables,
)


def test_vectors_match_sql_and_single_row_transform_matches_batch(
    spark, sample, tmp_path
):
    vectors_df = saved_preparation.passenger_saved_preparation(
        spark, sample, str(tmp_path)
    )
    assert_matches_sql(vectors_df, sample, sql.SPARSE_VECTORS)
    feature_slots = sorted(read_parquet_export(spark, tmp_path, "places").collect())
    assert [row.place for row in feature_slots] == list(
        range(vectors_df.first().n_features)
    )
    assert (
        feature_slots[3] == (3, "fare", None)
        and feature_slots[-1].column_name == "ticket"
    )
    for row in read_parquet_export(spark, tmp_path, "vectors").collect():
        assert row.features == SparseVector(row.n_features, row.places, row.entries)

    passenger = next(
        row
        for row in read_input_rows(sample, "passengers")
        if row["split"] == "test" and row["age"] is None
    )
    input_dir = write_tables(tmp_path / "alone", passengers=[passenger])
    single_row_df = saved_preparation.prepare_passengers(
        spark, input_dir, input_dir, state_dir=f"{tmp_path}/preparation"
    )
    assert (
        single_row_df.collect()
        == vectors_df.filter(col("passenger_id") == passenger["passenger_id"]).collect()
    )


def test_vectors_match_sql_when_category_lookup_is_too_large_to_broadcast(
    spark, awkward, large_lookups, many_tasks
):
    assert_matches_sql(
        saved_preparation.passenger_saved_preparation(spark, awkward),
        awkward,
        sql.SPARSE_VECTORS,
    )


def test_vectors_are_empty_without_training_rows(spark, awkward, tmp_path):
    input_dir = write_tables(
        tmp_path,
        passengers=[
            r for r in read_input_rows(awkward, "passengers") if r["split"] != "train"
        ],
    )
    vectors_df = saved_preparation.passenger_saved_preparation(spark, input_dir)
    assert vectors_df.select(
        "n_features", "places", "entries"
    ).distinct().collect() == [(4, [], [])]


def test_reloaded_pipeline_single_row_scoring_matches_batch(spark, sample, tmp_path):
    passengers_df = read_passengers(spark, sample)
    classifier = LogisticRegression(labelCol="survived", maxIter=8)
    stages = saved_preparation.build_preprocessing_stages(categories=["sex", "pclass"])
    Pipeline(stages=[*stages, classifier]).fit(
        passengers_df.filter(is_labelled())
    ).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    predictions_by_id = {
        row.passenger_id: row for row in model.transform(passengers_df).collect()
    }
    (single_prediction,) = model.transform(
        passengers_df.filter("split = 'test' AND age IS NULL").limit(1)
    ).collect()
    assert single_prediction == predictions_by_id[single_prediction.passenger_id]
    is_correct = [
        row.prediction == row.survived
        for row in predictions_by_id.values()
        if row.survived is not None
    ]
    assert sum(is_correct) > 0.7 * len(is_correct)


def test_missing_column_error_includes_column_name(spark, awkward):
    with pytest.raises(ValueError, match="height"):
        saved_preparation.passenger_saved_preparation(
            spark, awkward, numbers=["height"]
        )

import pytest

from featurelab.models.node_forest import with_mean_leaf_value
from featurelab.plans.passengers import serving, sql
from featurelab.runtime import create_local_df
from featurelab.sources.inputs import read_input
from tests.awkward_rows import FOREST_NODES, TABLES
from tests.helpers import (
    assert_matches_sql,
    read_input_rows,
    read_csv_export,
    write_tables,
)


def _folder(tmp_path, **overrides):
    defaults = {
        name: TABLES[name]
        for name in ("passengers", "forest_nodes", "forest_preparation")
    }
    return write_tables(tmp_path, **(defaults | overrides))


def test_submission_matches_sql_and_single_row_scoring_matches_batch(
    spark, data_dir, tmp_path
):
    predictions_df = serving.saved_forest_submission(spark, data_dir, str(tmp_path))
    assert_matches_sql(predictions_df, data_dir, sql.SAVED_FOREST_PREDICTIONS)
    submission_df = read_csv_export(spark, tmp_path, "submission")
    assert submission_df.columns == ["Survived", "PassengerId"]
    assert sorted(submission_df.collect()) == sorted(
        predictions_df.drop("probability").collect()
    )

    passenger = next(
        row for row in read_input_rows(data_dir, "passengers") if row["split"] == "test"
    )
    input_dir = write_tables(tmp_path / "alone", passengers=[passenger])
    (single_prediction,) = serving.saved_forest_submission(
        spark, input_dir, model_dir=data_dir
    ).collect()
    assert single_prediction in predictions_df.collect()


def test_equal_min_and_max_scale_every_fare_to_zero(spark, tmp_path):
    input_dir = _folder(
        tmp_path,
        forest_preparation=[("age", 40.0, 0.0, 0.0), ("fare", 9.0, -3.0, -3.0)],
    )
    assert_matches_sql(
        serving.saved_forest_submission(spark, input_dir),
        input_dir,
        sql.SAVED_FOREST_PREDICTIONS,
    )


def test_scoring_handles_multiple_tree_groups_and_value_equal_to_threshold(
    spark, awkward
):
    df = create_local_df(
        spark,
        [(0.25, 1, 0), (0.26, 1, 1), (None, 0, None)],
        "fare double, minor int, cabin_ps int",
    )
    scored_df = with_mean_leaf_value(
        df, read_input(spark, awkward, "forest_nodes"), df.columns, "p_survived", 5
    )
    assert [row.p_survived for row in scored_df.collect()] == [
        1.75 / 4,
        3.5 / 4,
        1.75 / 4,
    ]


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        (
            {"forest_nodes": FOREST_NODES[1:]},
            "Node 0 of tree 6 leads to the absent node 2",
        ),
        ({"forest_nodes": FOREST_NODES[:-1]}, "tree 0 comes first, so the root"),
        ({"forest_nodes": FOREST_NODES * 2}, "listed twice"),
        (
            {"forest_nodes": [(0, 0, "height", 0.5, 1, 2, 0.5)]},
            "unknown feature 'height'",
        ),
        ({"forest_nodes": [(0, 0, "fare", 0.5, 0, 0, 0.5)]}, "reached in two ways"),
        ({"forest_nodes": []}, "no trees"),
        ({"forest_preparation": [("age", 1.0, 0.0, 2.0)]}, "age and fare"),
    ],
)
def test_rejects_malformed_model(spark, tmp_path, changed, message):
    with pytest.raises(ValueError, match=message):
        serving.saved_forest_submission(spark, _folder(tmp_path, **changed))

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from featurelab.models import counted_trees
from featurelab.models.cells import Binning
from featurelab.models.counted_trees import grow_tree
from featurelab.models.forest import Forest, ForestSettings, SubforestTrainer
from featurelab.models.forest_search import cross_validate
from featurelab.runtime import create_local_df

BINNING = Binning(["a", "b"], {"x": [0.5, 1.5, 2.5, 3.5, 4.5]})
BINS = np.indices((6, 2, 2), np.uint8).reshape(3, -1).T.copy()
COUNTS = np.random.default_rng(0).integers(1, 60, (len(BINS), 2))


def _rows(spark):
    cells = [
        (*bins, label, counts[label])
        for bins, counts in zip(BINS.tolist(), COUNTS.tolist())
        for label in (0, 1)
    ]
    df = create_local_df(spark, cells, "x double, a int, b int, label int, n int")
    return df.selectExpr("*", "explode(sequence(1, n)) AS copy").selectExpr(
        "*", "copy % 3 AS fold"
    )


def _predict_probabilities(spark, forest):
    cells = create_local_df(spark, BINS.tolist(), "x double, a int, b int").selectExpr(
        "array(x, a, b) AS bins"
    )
    predictions = forest.groves[0].transform(
        cells.withColumn("features", array_to_vector("bins"))
    )
    return [
        prob
        for (prob,) in predictions.orderBy("bins")
        .select(vector_to_array("probability")[1])
        .collect()
    ]


@pytest.mark.parametrize(("depth", "min_leaf"), [(2, 1), (30, 1), (30, 150)])
def test_tree_without_sampling_matches_mllib(spark, depth, min_leaf):
    settings = ForestSettings(1, "all", depth, min_leaf=min_leaf)
    mllib_forest = Forest.fit(_rows(spark), "label", BINNING, settings)
    assert grow_tree(BINS, COUNTS, settings, 0).votes() == pytest.approx(
        _predict_probabilities(spark, mllib_forest)
    )


def test_count_bootstrap_matches_row_bootstrap_mean_and_variance():
    settings = ForestSettings(max_depth=0, bootstrap=True)
    sampled_counts = np.array(
        [
            grow_tree(BINS, COUNTS, settings, tree_index).sums[0]
            for tree_index in range(1000)
        ]
    )
    assert sampled_counts.mean(axis=0) == pytest.approx(COUNTS.sum(axis=0), rel=0.01)
    assert sampled_counts.var(axis=0) == pytest.approx(COUNTS.sum(axis=0), rel=0.15)


def test_bootstrap_forest_trains_from_counts_and_saves_in_mllib_format(
    spark, monkeypatch, tmp_path
):
    monkeypatch.delattr(SubforestTrainer, "grow")
    settings = ForestSettings(60, max_depth=4, bootstrap=True)
    Forest.fit(_rows(spark), "label", BINNING, settings).save(spark, str(tmp_path))
    expected = np.mean(
        [
            grow_tree(BINS, COUNTS, settings, tree_index).votes()
            for tree_index in range(60)
        ],
        axis=0,
    )
    assert _predict_probabilities(
        spark, Forest.load(spark, str(tmp_path))
    ) == pytest.approx(expected)
    assert Forest.load_nodes(spark, str(tmp_path)).filter("node = 0").count() == 60


def test_cross_validation_from_counts_matches_mllib_fallback(spark, monkeypatch):
    base_settings = ForestSettings(2, "all", 2)
    candidates = [base_settings, replace(base_settings, n_trees=40, bootstrap=True)]
    with monkeypatch.context() as patch:
        patch.delattr(SubforestTrainer, "grow")
        count_scores = cross_validate(_rows(spark), "label", BINNING, candidates, 3)
    monkeypatch.setattr(counted_trees, "MAX_COUNTED_VALUES", 0)
    monkeypatch.delattr(counted_trees.CellCounts, "votes")
    mllib_scores = cross_validate(_rows(spark), "label", BINNING, candidates, 3)
    assert count_scores[0] == mllib_scores[0]
    assert count_scores[1][1] == pytest.approx(mllib_scores[1][1], abs=0.05)

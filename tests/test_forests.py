import re
from bisect import bisect_left

import numpy as np
import pytest

from featurelab.models.cells import Binning
from featurelab.models.forest import Forest, ForestSettings
from featurelab.models.forest_search import cross_validate, plan_subforests
from featurelab.runtime import create_local_df


def _make_xor_df(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS flag",
        "double(id div 2 % 10) AS number",
        "int(id div 20 % 3) AS fold",
    )
    return df.selectExpr("*", "int((flag = 1) != (number > 2)) AS label")


def _fit_on_single_flag(spark, rows, **settings):
    df = create_local_df(spark, rows, "flag int, label int")
    forest = Forest.fit(df, "label", Binning(["flag"], {}), ForestSettings(**settings))
    return forest, dict(forest.predict(df).select("flag", "probability").collect())


@pytest.mark.parametrize(
    ("min_leaf", "expected"),
    [(4, {0: 0, 1: 1}), (5, {0: 0.2, 1: 0.2}), (99, {0: 0.2, 1: 0.2})],
)
def test_min_leaf_counts_rows_not_cells(spark, min_leaf, expected):
    _, probabilities = _fit_on_single_flag(
        spark, [(1, 1)] * 4 + [(0, 0)] * 16, n_trees=2, min_leaf=min_leaf
    )
    assert probabilities == pytest.approx(expected)


def test_bootstrap_samples_rows_not_cells(spark):
    forest, _ = _fit_on_single_flag(
        spark, [(1, 1)] * 700 + [(0, 0)] * 300, n_trees=50, max_depth=0, bootstrap=True
    )
    assert re.findall("Predict: (.)", forest.groves[0].toDebugString) == ["1"] * 50


@pytest.mark.parametrize(
    "setting",
    [{"max_depth": 31}, {"max_depth": None}, {"min_split": 5}, {"max_features": "2"}],
)
def test_fit_rejects_unsupported_hyperparameters(spark, setting):
    with pytest.raises(ValueError, match="Cannot grow"):
        _fit_on_single_flag(spark, [], **setting)


def test_candidates_differing_only_in_tree_count_share_subforests():
    candidates = {
        0: ForestSettings(200),
        1: ForestSettings(600, "auto"),
        2: ForestSettings(200, min_leaf=2),
    }
    plan = [
        (trees.start, trees.stop, candidate_ids)
        for _, trees, candidate_ids in plan_subforests(candidates)
    ]
    assert plan == [(0, 200, [0, 1]), (200, 450, [1]), (450, 600, [1]), (0, 200, [2])]


def test_cross_validation_distinguishes_candidates(spark):
    df = _make_xor_df(spark)
    candidates = [
        ForestSettings(n_trees, max_depth=depth)
        for n_trees, depth in ((30, 30), (300, 1), (30, None))
    ]
    deep, stumps, unbounded = cross_validate(
        df, "label", Binning.fit(df, ["flag"], ["number"]), candidates, 3
    )
    assert deep == ("scored", [1, 1, 1])
    assert max(stumps[1]) < 0.9
    assert unbounded == ("unsupported", None)


def test_save_and_load_preserves_settings_and_predictions(spark, tmp_path):
    df = _make_xor_df(spark)
    settings = ForestSettings(n_trees=5, max_depth=3)
    Forest.fit(df, "label", Binning.fit(df, ["flag"], ["number"]), settings).save(
        spark, str(tmp_path)
    )
    loaded = Forest.load(spark, str(tmp_path))
    predictions = loaded.predict(df).collect()
    assert (len(predictions), loaded.settings) == (600, settings)
    assert all(row.predicted == row.label for row in predictions)


def _make_wide_df(spark, numeric_rows, flag_rows):
    numeric_cols = [f"x{k:02}" for k in range(len(numeric_rows[0]))]
    flag_cols = [f"f{k:02}" for k in range(len(flag_rows[0]))]
    schema = ", ".join(
        [
            *(f"{name} double" for name in numeric_cols),
            *(f"{name} int" for name in flag_cols),
        ]
    )
    return (
        create_local_df(
            spark, [[*a, *b] for a, b in zip(numeric_rows, flag_rows)], schema
        ),
        flag_cols,
        numeric_cols,
    )


def test_multi_word_cells_unpack_to_original_bin_indices(spark):
    rng = np.random.default_rng(0)
    numeric_rows = (rng.normal(size=(200, 14)) * 10.0 ** np.arange(-21, 21, 3)).tolist()
    numeric_rows += [
        [special_value] * 14
        for special_value in (None, np.inf, -np.inf)
        for _ in range(20)
    ]
    df, flag_cols, numeric_cols = _make_wide_df(
        spark, numeric_rows, rng.integers(0, 2, (260, 70)).tolist()
    )
    binning = Binning.fit(df, flag_cols, numeric_cols)
    for row in (
        df.select("*", binning.cell())
        .withColumn("unpacked", binning.features())
        .collect()
    ):
        bins = [
            0 if row[name] is None else bisect_left(binning.edges[name], row[name])
            for name in numeric_cols
        ]
        assert row.unpacked == [*bins, *(row[name] for name in flag_cols)]
        assert len(row.cell) == 3


def test_saved_forest_finds_informative_features_in_wide_data(
    spark, tmp_path, large_lookups
):
    df, _, numeric_cols = _make_wide_df(
        spark, np.random.default_rng(1).random((900, 15)).tolist(), [[]] * 900
    )
    df = df.selectExpr(
        "*", "int(x00 > 0.3 AND x14 > 0.3) AS label", "x07 < 0.3 AS held_out"
    )
    train_df = df.where("NOT held_out")
    settings = ForestSettings(n_trees=3, max_features="all", max_depth=3)
    Forest.fit(
        train_df, "label", Binning.fit(train_df, [], numeric_cols), settings
    ).save(spark, str(tmp_path))
    predictions = Forest.load(spark, str(tmp_path)).predict(df).toPandas()
    assert len(predictions) == 900
    assert (predictions.predicted == predictions.label)[
        predictions.held_out
    ].mean() >= 0.95
    roots = Forest.load_nodes(spark, str(tmp_path)).where("node = 0").collect()
    assert len(roots) == 3 and {root.feature for root in roots} <= {"x00", "x14"}


def test_binning_codegen_stays_below_jit_method_size_limit(
    spark, capsys, session_settings
):
    session_settings({"spark.sql.codegen.hugeMethodLimit": "65535"})
    edges = {f"x{n}": [edge / 4 for edge in range(31)] for n in range(15)}
    df = spark.range(40).selectExpr(
        *(f"nullif(id, -1) * {n + 1} / 16 AS {name}" for n, name in enumerate(edges))
    )
    binning = Binning([], edges)
    cells_df = df.select(binning.cell())
    cells_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    expected = [
        [bisect_left(edges[name], row[name]) for name in sorted(edges)]
        for row in df.collect()
    ]
    assert [
        bins for (bins,) in cells_df.select(binning.features()).collect()
    ] == expected

import math

import numpy as np
import pytest

from featurelab.operators import vector_correlation
from featurelab.operators.vector_correlation import vector_correlations
from featurelab.runtime import create_local_df


@np.errstate(invalid="ignore")
@pytest.mark.parametrize("held_bytes", [3000, 2**20])
def test_tiled_tree_aggregation_matches_numpy_with_large_means(
    spark, many_tasks, monkeypatch, held_bytes
):
    monkeypatch.setattr(vector_correlation, "FAN_IN", 2)
    values = np.random.default_rng(0).normal(size=(200, 8)).cumsum(axis=1) + 1e6
    values[:, 2], values[5, 7] = 0.1, math.inf
    rows = [
        *((None, row) for row in values),
        ("lone", [1.0, 2.0]),
        ("two", [1.0, 2.0]),
        ("two", [3.0, 0.0]),
    ]
    df = create_local_df(spark, rows, "g string, x array<double>").repartition(5)
    actual = vector_correlations(
        df, "x", ["g"], tile_width=3, held_bytes=held_bytes
    ).collect()

    numpy_corr = np.corrcoef(values, rowvar=False)
    expected = {
        (None, a, b, 200): None if {a, b} & {2, 7} else numpy_corr[a, b]
        for a, b in zip(*np.triu_indices(8))
    }
    for a, b, r in ((0, 0, 1), (0, 1, -1), (1, 1, 1)):
        expected |= {("lone", a, b, 1): None, ("two", a, b, 2): r}
    assert len(actual) == len(expected) and {
        row[:4]: row.r for row in actual
    } == pytest.approx(expected, abs=1e-10)

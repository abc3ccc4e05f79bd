import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from featurelab.functions import dates, draws, flags, numbers, text, vectors
from featurelab.runtime import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column `x`."""

    def evaluate_expression(expression, data_type, values):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_normal_cdf_matches_erfc_reference(evaluate):
    points = [*np.linspace(-40, 40, 1601).tolist(), -math.inf, math.inf, 1e200]
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    assert evaluate(numbers.normal_cdf("x"), "double", points) == pytest.approx(
        expected, rel=0, abs=1e-15
    )
    assert evaluate(numbers.normal_cdf("x"), "double", [None, math.nan]) == [None, None]


def test_parse_number_accepts_only_finite_decimal_literals(evaluate):
    cases = {"1": 1, "-.5": -0.5, "+2.": 2, "1E3": 1000}
    cases |= dict.fromkeys([".", "1e", " 1", "1\n", "1f", "NaN", "1e400", "", None])
    assert evaluate(numbers.parse_number("x"), "string", cases) == list(cases.values())


def test_parse_percent_returns_fractions(evaluate):
    assert evaluate(
        numbers.parse_percent("x"), "string", ["31.25%", " 1,131.25%", "N/A"]
    ) == [0.3125, 11.3125, None]


def test_row_max_ignores_null_and_nan(evaluate):
    assert evaluate(
        numbers.row_max("x", lit(0)), "double", [2.0, -2.0, math.nan, None]
    ) == [2, 0, 0, 0]


def test_business_days_matches_numpy_in_both_directions(evaluate):
    days = [date(1969, 12, 24) + timedelta(offset) for offset in range(24)]
    pairs = [{"a": start, "b": end} for start in days for end in days]
    actual = evaluate(
        dates.business_days("x.a", "x.b"), "struct<a: date, b: date>", pairs
    )
    assert actual == [np.busday_count(pair["a"], pair["b"]) for pair in pairs]


def test_replace_chars_replaces_or_deletes_regardless_of_mapping_order(evaluate):
    assert evaluate(
        text.replace_chars("x", {"A": "", "D": "0", "B": ""}), "string", ["ABD1", None]
    ) == ["01", None]


def test_folder_names_are_safe_and_distinct(evaluate):
    names = evaluate(
        text.safe_folder_name("x"),
        "string",
        ["boat", "Boat", "in/out", "in out", "..", "", "é" * 400],
    )
    assert names[0] == "boat"
    assert len(set(names)) == 7
    assert all(
        name.isascii() and 0 < len(name) < 64 and not set(name) & set("/. ")
        for name in names
    )


def test_first_failure_treats_null_as_failed(evaluate):
    status = flags.first_failure({"small": col("x") > 1, "odd": col("x") % 2 == 0})
    assert evaluate(status, "int", [None, 1, 3, 4]) == ["small", "small", "odd", "ok"]


def test_gaussian_samples_depend_only_on_seed_and_key(spark):
    def collect_samples(df, seed):
        return dict(df.select("id", draws.gaussian(seed, "id")).collect())

    baseline = collect_samples(spark.range(200), 1)
    assert baseline == collect_samples(spark.range(200).repartition(7), 1)
    assert not set(baseline.values()) & set(
        collect_samples(spark.range(200), 2).values()
    )


def test_argmax_returns_first_index_on_ties(evaluate):
    assert evaluate(vectors.argmax("x"), "array<double>", [[0.2, 0.4, 0.4], None]) == [
        1,
        None,
    ]


def test_one_hot_is_all_zeros_for_out_of_range_or_null_index(evaluate):
    assert evaluate(vectors.one_hot("x", 3), "int", [0, 2, 3, -1, None]) == [
        [1, 0, 0],
        [0, 0, 1],
        *[[0, 0, 0]] * 3,
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("sigmoid", [0, 0.5, 1]),
        ("tanh", [-1, 0, 1]),
        ("relu", [0, 0, 2000]),
        ("softmax", [0, 0, 1]),
    ],
)
def test_activations_stay_finite(evaluate, kind, expected):
    assert evaluate(
        vectors.apply_activation("x", kind), "array<double>", [[-2000.0, 0.0, 2000.0]]
    ) == [expected]


def test_cross_entropy_clips_probabilities_but_not_logits(evaluate):
    from_logits = evaluate(
        vectors.cross_entropy("x", lit(0)), "array<double>", [[0.0, 5000.0], [1.0, 1.0]]
    )
    clipped = evaluate(
        vectors.probability_cross_entropy("x", lit(0)),
        "array<double>",
        [[0.0, 1.0], [0.5, 0.5]],
    )
    assert from_logits == pytest.approx([5000, math.log(2)])
    assert clipped == pytest.approx([-math.log(1e-7), math.log(2)])

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from featurelab.operators import (
    columns,
    correlation,
    encoding,
    imputation,
    joins,
    metrics,
    ordering,
    scaling,
    splits,
)
from featurelab.runtime import create_local_df
from tests.helpers import get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_columns_resolve_by_name_position_or_inclusive_range(spark):
    df = create_local_df(spark, [], "a int, b int, c int, d int")
    assert columns.resolve_columns(
        df, [3, slice("b", "c"), "a", slice(None, "b")]
    ) == list("dbcaab")
    with pytest.raises(ValueError, match="x, y"):
        columns.drop_columns(df, ["a", "x", "y"])


def test_small_lookup_join_avoids_shuffle(spark):
    joined_df = joins.attach(
        spark.range(10),
        create_local_df(spark, [(3, "three")], "id bigint, name string"),
        ["id"],
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert dict(joined_df.collect()) == dict.fromkeys(range(10)) | {3: "three"}


def test_large_lookup_join_spreads_skewed_keys_across_partitions(spark, large_lookups):
    df = spark.range(0, 3000, 1, 16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = joins.attach(
        df,
        df.where("key < 1000").groupBy("key").agg(F.max("id").alias("last")),
        ["key"],
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    assert all(
        row.last
        == (2997 if row.key == 7 else row.key if (row.key or 1000) < 1000 else None)
        for row in rows
    )
    assert all(
        len({row.task for row in rows if row.key == key}) > 3 for key in (7, None)
    )


def test_large_lookup_is_pruned_by_semi_join_when_few_keys_are_needed(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.attach(
        spark.range(998, 1001),
        spark.range(1000).selectExpr("id", "-id AS value"),
        ["id"],
    )
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert dict(joined_df.collect()) == {998: -998, 999: -999, 1000: None}


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_as_of_join_matches_brute_force_search(spark, kind):
    rng = random.Random(1)

    def random_timestamp():
        return datetime(1969, 12, 31, 23, 30) + timedelta(
            seconds=15 * rng.randrange(240)
        )

    events = [
        (rng.choice("aab"), random_timestamp(), rng.randrange(9)) for _ in range(120)
    ]
    queries = [(rng.choice("aabc"), random_timestamp()) for _ in range(300)]
    latest_df = joins.get_latest_as_of(
        create_local_df(spark, queries, f"key string, asked {kind}"),
        create_local_df(spark, events, f"key string, time {kind}, value int"),
        ["key"],
        "asked",
        "time",
    )
    expected = [
        (
            key,
            as_of,
            *max(
                ((t, v) for k, t, v in events if k == key and t <= as_of),
                default=(None, None),
            ),
        )
        for key, as_of in set(queries)
    ]
    latest_df = columns.cast_columns(
        latest_df, {"asked": "timestamp_ntz", "time": "timestamp_ntz"}
    )
    assert Counter(map(tuple, latest_df.collect())) == Counter(expected)


@pytest.mark.parametrize("rows_per_window", [0, 30, 1000])
def test_as_of_join_handles_nulls_ties_and_duplicates_with_and_without_skew(
    spark, monkeypatch, rows_per_window
):
    monkeypatch.setattr(joins, "ROWS_PER_WINDOW", rows_per_window)
    monkeypatch.setattr(joins, "HEAVIEST_KEYS", 12)
    rng = random.Random(2)
    keys = ["a", "a", "a", "b", None]

    def random_timestamp():
        offset = timedelta(
            days=rng.choice([0, 1, 5]), seconds=20 * rng.randrange(-6, 6)
        )
        return datetime(1970, 1, 1) + offset if rng.random() < 0.9 else None

    def run_as_of_join(events, queries):
        queries_df = create_local_df(spark, queries, "key string, asked timestamp_ntz")
        events_df = create_local_df(
            spark, events, "key string, time timestamp_ntz, value int"
        )
        return Counter(
            map(
                tuple,
                joins.get_latest_as_of(
                    queries_df, events_df, ["key"], "asked", "time"
                ).collect(),
            )
        )

    def find_latest_event(key, as_of):
        prior_events = [
            (t, v) for k, t, v in events if k == key and t and as_of and t <= as_of
        ]
        return max(
            prior_events,
            key=lambda event: (event[0], event[1] or 0),
            default=(None, None),
        )

    events = [
        (rng.choice(keys), random_timestamp(), rng.choice([None, 1, 2, 3]))
        for _ in range(100)
    ]
    queries = [(rng.choice([*keys, "c"]), random_timestamp()) for _ in range(300)]
    assert run_as_of_join(events * 2, queries) == Counter(
        (*query, *find_latest_event(*query)) for query in set(queries)
    )
    assert run_as_of_join([], queries) == Counter(
        (*query, None, None) for query in set(queries)
    )
    assert not run_as_of_join(events, [])


def test_as_of_join_shuffles_small_day_once_and_splits_skewed_day(spark):
    def build_as_of_join(n_rows):
        events_df = spark.range(n_rows).selectExpr(
            "'a' AS key", "timestamp_seconds(id) AS time"
        )
        return joins.get_latest_as_of(
            events_df.withColumnRenamed("time", "asked"),
            events_df,
            ["key"],
            "asked",
            "time",
        )

    # Expect one shuffle for the rows and one for the per-day summaries.
    assert get_physical_plan(build_as_of_join(1000)).count("Exchange") == 2
    partition_sizes = Counter(
        pid
        for (pid,) in build_as_of_join(10_000).select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) < 2500


def test_number_rows_assigns_global_positions_without_single_partition(spark):
    df = (
        spark.range(2000)
        .selectExpr("id", "if(id % 3 = 0, 0, id % 17) AS key")
        .repartition(5)
    )
    numbered_df = ordering.number_rows(df, [desc("key"), "id"])
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.key, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, 2001))
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_shuffle_rows_is_independent_of_partitioning_and_slice_count(
    spark, monkeypatch
):
    baseline = set(
        ordering.shuffle_rows(spark.range(0, 900, 1, 1), "id", seed=3).collect()
    )
    monkeypatch.setattr(ordering, "SLICES_PER_TASK", 1)
    assert (
        set(
            ordering.shuffle_rows(
                spark.range(900).repartition(9), "id", seed=3
            ).collect()
        )
        == baseline
    )
    assert sorted(row.position for row in baseline) == list(range(1, 901))


def test_exact_split_holds_out_first_fifth_of_shuffled_rows(spark):
    validation_df = splits.exact_split(spark.range(1001), "id", seed=5).where(
        "role = 'validation'"
    )
    expected_df = ordering.shuffle_rows(spark.range(1001), "id", seed=5).where(
        "position <= 201"
    )
    assert {row.id for row in validation_df.collect()} == {
        row.id for row in expected_df.collect()
    }


def test_stratified_split_has_exact_size_per_group(spark):
    sizes = {0: 1, 1: 5, 2: 6, 3: 700}
    df = create_local_df(
        spark,
        [
            (group, 1000 * group + n)
            for group, size in sizes.items()
            for n in range(size)
        ],
        "g int, id int",
    )
    validation_df = splits.exact_split(df, "id", seed=5, by=["g"]).where(
        "role = 'validation'"
    )
    assert Counter(row.g for row in validation_df.collect()) == {
        0: 1,
        1: 1,
        2: 2,
        3: 140,
    }


def test_three_way_split_and_folds_have_exact_sizes(spark):
    for n in (1, 7, 891):
        split_rows = (
            splits.three_way_split(spark.range(n), "id", 1).drop("position").collect()
        )
        assert sorted(
            splits.three_way_roles(spark.range(n), "id", 1).collect()
        ) == sorted(split_rows)
    split_sizes = Counter(row.role for row in split_rows)
    assert split_sizes == {"train": 712, "dev": 89, "test": 90}
    assert Counter(
        r.fold for r in splits.assign_folds(spark.range(100), "id", 1, 3).collect()
    ) == {0: 34, 1: 33, 2: 33}


@pytest.mark.parametrize(("n_rows", "expected"), [(2, 0), (10, 3), (100, 5)])
def test_holdout_selects_lowest_keys(spark, n_rows, expected):
    split_df = splits.holdout_lowest_keys(
        spark.range(0, 2 * n_rows, 2), "id", size=5, one_in=3
    )
    assert sorted(row.id for row in split_df.where("role = 'valid'").collect()) == list(
        range(0, 2 * expected, 2)
    )


def test_imputation_uses_exact_group_medians_of_finite_values(spark):
    rng = random.Random(2)
    groups = {
        n: [float(rng.randrange(upper_bound)) for _ in range(n)]
        for n, upper_bound in [(1, 9), (2, 99), (50, 2), (301, 10**6), (400, 10**6)]
    }
    rows = [
        (n, x)
        for n, values in groups.items()
        for x in (*values, None, math.nan, math.inf)
    ]
    medians = imputation.exact_medians(
        create_local_df(spark, rows, "g int, x double"), ["x"], by=["g"]
    )
    imputed_df = medians.fill(
        create_local_df(spark, [(n, None) for n in (*groups, 0)], "g int, x double")
    )
    assert dict(imputed_df.collect()) == {
        n: statistics.median(values) for n, values in groups.items()
    } | {0: None}


def test_min_max_fills_missing_values_after_scaling_and_maps_constants_to_zero(spark):
    df = create_local_df(
        spark, [(10, 7.0), (20, 7.0), (None, math.nan), (30, 7.0)], "x int, y double"
    )
    scaler = scaling.fit_min_max(df, [slice("x", "y")])
    assert [row.features for row in scaler.matrix(df, [0, "y"]).collect()] == [
        [0, 0],
        [0.5, 0],
        [0, 0],
        [1, 0],
    ]
    assert [row.x for row in scaler.restore(scaler.scale(df), "x", "x").collect()] == [
        10,
        20,
        None,
        30,
    ]
    assert scaler.extents().collect() == [("x", 10, 30), ("y", 7, 7)]


def test_one_hot_columns_keep_every_level(spark):
    df = create_local_df(spark, [("S",), (None,), ("C",)], "port string")
    encoded_df = encoding.fit_one_hot(df, ["port"]).as_columns(df)
    assert encoded_df.select("port_C", "port_S").collect() == [(0, 1), (0, 0), (1, 0)]
    with pytest.raises(ValueError, match="more than 1 levels"):
        encoding.fit_one_hot(df, ["port"], max_levels=1)


def test_correlations_are_pairwise_complete_and_numerically_stable(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 300))
    pdf = pd.DataFrame(
        {
            "a": a,
            "b": np.where(b > 1, np.nan, a + b),
            "constant": 0.1,
            "beside_b": np.where(b > 1, a, 0.7),
        }
    )
    pdf["far"] = np.sort(rng.integers(0, 50, 300)).astype(float)
    df = spark.createDataFrame(pdf.assign(far=pdf.far + 1e9)).repartitionByRange(
        4, "far"
    )
    pairs = correlation.correlation_matrix(df, df.columns).toPandas()
    matrix = pairs.pivot(index="feature_a", columns="feature_b", values="r")
    corr_with_b = (
        correlation.correlate_with(df, df.columns, "b")
        .toPandas()
        .set_index("feature")
        .r
    )
    np.testing.assert_allclose(
        matrix.loc[df.columns, df.columns], pdf.corr(), atol=1e-9
    )
    np.testing.assert_allclose(corr_with_b[df.columns], pdf.corr()["b"], atol=1e-8)
    assert math.isnan(matrix.loc["b", "beside_b"])


def test_regression_errors_match_known_values(spark):
    df = create_local_df(
        spark,
        [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0), (None, 9.0)],
        "actual double, predicted double",
    )
    errors = metrics.regression_errors(df, "actual", "predicted").first()
    assert errors[:] == pytest.approx((3, 2 / 3, 4 / 3, (4 / 3) ** 0.5, -1))


def test_binary_scores_match_known_values(spark):
    df = create_local_df(
        spark, zip([1, 1, 1, 0, 0], [1, 1, 0, 1, 0]), "label int, predicted int"
    )
    assert metrics.binary_scores(df, "label", "predicted").first()[:] == pytest.approx(
        (5, 2, 1, 1, 1, 0.6, 2 / 3)
    )
    assert (
        metrics.binary_scores(df.where("label + predicted = 0"), "label", "predicted")
        .first()
        .f1
        == 0
    )

"""Tests for embedding deduplication. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from featurelab.llm import embedding_dedup, jobs, sql
from featurelab.llm.embedding_dedup import TilingConfig, find_similar_embeddings
from featurelab.llm.subspaces import Subspaces, directions
from featurelab.runtime import create_local_df
from tests.helpers import assert_matches_sql

CONFLICTING_COLUMNS = "id vector dimensions copies crowd root tile n_links hash_1 component_id dotted.name".split()


def _make_vectors_at_cosine(unit_vectors, cosines, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = directions(
        orthogonal - np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def _make_vectors_with_duplicates(dimensions):
    """Generate rows with unrelated vectors, pairs near the threshold, a transitive chain and a dense cluster.

    The cluster holds near or exact duplicates of a single vector and makes up about a third of the rows.
    """
    rng = np.random.default_rng(dimensions)
    unrelated = directions(rng.normal(size=(500, dimensions)))
    near_threshold = _make_vectors_at_cosine(
        unrelated[:250], rng.uniform(0.925, 0.935, 250), rng
    )
    chain = np.pad(
        [[math.cos(0.3 * n), math.sin(0.3 * n)] for n in range(15)],
        [(0, 0), (0, dimensions - 2)],
    )
    cluster = _make_vectors_at_cosine(
        np.tile(unrelated[300], (350, 1)), 1 - rng.exponential(0.015, 350), rng
    )
    vectors = np.concatenate(
        [unrelated, near_threshold, chain, cluster, cluster[:30], 3 * cluster[:10]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector, int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors.tolist())
    ]


def _table(spark, rows, element_type="double"):
    df = create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    ).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def _brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = propagated_ids
    return Counter(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "width", "threshold"),
    [(64, 8, 0.93), (21, 4, 0.8), (300, 16, 0.999), (2, 8, 0.5)],
)
def test_pairs_at_threshold_are_close_in_at_least_one_block(
    dimensions, width, threshold
):
    rng = np.random.default_rng(0)
    subspaces = Subspaces(threshold, width)
    unit_vectors = directions(rng.normal(size=(5000, dimensions)))
    codes = subspaces.codes(
        np.concatenate(
            [
                unit_vectors,
                _make_vectors_at_cosine(unit_vectors, np.full(5000, threshold), rng),
            ]
        )
    )
    pairs = np.arange(5000), np.arange(5000, 10_000)
    assert np.any(
        [subspaces.is_close(block, *pairs) for block in subspaces.blocks(codes)], axis=0
    ).all()


def test_few_unrelated_pairs_become_candidates():
    subspaces = Subspaces()
    blocks = subspaces.blocks(
        subspaces.codes(directions(np.random.default_rng(0).normal(size=(3000, 64))))
    )
    n_candidates = sum(
        len(a)
        for block in blocks
        for a, _ in subspaces.range_join(block, np.arange(3000), None)
    )
    assert 0 < n_candidates < 0.005 * math.comb(3000, 2)


@pytest.mark.parametrize("halvings", [1, 3, 7])
def test_close_pairs_are_compared_in_exactly_one_cell(halvings):
    subspaces, n = Subspaces(width=3), 400
    block = subspaces.blocks(
        subspaces.codes(directions(np.random.default_rng(0).normal(size=(n, 12))))
    )[0]
    row_idx, cell_idx, is_replica = subspaces.cells(block, halvings)
    membership, replicas = np.zeros((2, n, 2**halvings), int)
    membership[row_idx, cell_idx], replicas[row_idx, cell_idx] = 1, is_replica
    is_close = subspaces.is_close(block, *np.indices((n, n)).reshape(2, -1)).reshape(
        n, n
    )
    assert (
        is_close.sum() > 2 * n
        and ((membership @ membership.T - replicas @ replicas.T)[is_close] == 1).all()
    )


@pytest.mark.parametrize(
    ("dimensions", "tiling"),
    [
        (64, TilingConfig()),
        (64, TilingConfig(tile_values=64 * 100)),
        (19, TilingConfig(tile_values=19 * 150, tiles_without_grid=1)),
    ],
    ids=["one tile", "tiles and crowds", "grid"],
)
def test_result_matches_brute_force(spark, dimensions, tiling):
    rows = _make_vectors_with_duplicates(dimensions)
    result_df = find_similar_embeddings(_table(spark, rows), tiling=tiling)
    assert Counter(result_df.collect()) == _brute_force_dedup(rows)


def test_dense_cluster_cost_is_linear_in_size(spark, monkeypatch):
    rng = np.random.default_rng(0)
    row_counts = []
    original_tile_pairs = embedding_dedup._tile_pairs

    def tile_pairs_spy(distinct_df, tiling):
        row_counts.append(original_tile_pairs(distinct_df, tiling).count())
        return original_tile_pairs(distinct_df, tiling)

    monkeypatch.setattr(embedding_dedup, "_tile_pairs", tile_pairs_spy)
    vectors = np.concatenate(
        [1 + rng.normal(0, 0.05, (5000, 16)), -1 + rng.normal(0, 2, (40, 16))]
    )
    embeddings_df = _table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = find_similar_embeddings(
        embeddings_df, tiling=TilingConfig(tile_values=16 * 50)
    ).filter("vec_id < 5000")
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (4999, 0)
    ]
    assert row_counts[0] < 2 * len(vectors)


def test_handles_edge_case_rows(spark, large_lookups, many_tasks):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    cases = [
        *(
            ((n, vector, 1), (n, 0, n, True))
            for n, vector in enumerate(invalid_vectors)
        ),
        *(((n, [1.0, 0.0], None), (n, 0, n, True)) for n in (20, 21)),
        ((2**63 - 1, [1e300, 0.0], 1), (2**63 - 1, 4, -7, False)),
        ((None, [1e-320, -0.0], 1), (None, 4, -7, False)),
        *[((-7, [1.0, 0.0], 1), (-7, 4, -7, True))] * 2,
        ((30, [3.0, 4.0], 1), (30, 4, -7, False)),
        ((30, [-1.0, 0.0], 1), (30, 0, 30, True)),
        ((31, [1.0, 0.0, 0.0], 1), (31, 0, 31, True)),
        ((None, [1.0, 0.0], 2), (None, 0, None, True)),
    ]
    result_df = find_similar_embeddings(
        _table(spark, [row for row, _ in cases]), Subspaces(threshold=0.6)
    )
    assert Counter(result_df.collect()) == Counter(expected for _, expected in cases)


def test_empty_input_returns_empty_result(spark):
    result_df = find_similar_embeddings(_table(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        [],
    )


def test_job_matches_sql(spark, tmp_path):
    _table(spark, _make_vectors_with_duplicates(32)[:850], "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_sql(
        jobs.embedding_dedup(spark, str(tmp_path)),
        tmp_path,
        sql.SIMILAR_EMBEDDING_COMPONENTS,
    )

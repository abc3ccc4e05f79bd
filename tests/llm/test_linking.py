import random

import pytest
from pyspark.sql.functions import array, split

from featurelab.llm import union_find
from featurelab.llm.linking import JaccardMeasure, find_similar_components
from featurelab.runtime import create_local_df
from tests.llm.corpora import brute_force_components


def _make_edges(spark, pairs):
    return create_local_df(spark, pairs, "a bigint, b bigint")


def test_union_find_merges_long_chains_and_extends_existing_forest(spark):
    chain = random.Random(0).sample(range(40), 40)
    forest_df = union_find.union(
        _make_edges(spark, [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)])
    )
    assert dict(forest_df.collect()) == {**dict.fromkeys(range(1, 40), 0), 51: 50}
    merged_df = union_find.union(_make_edges(spark, [(51, 39), (3, 4)]), forest_df)
    assert dict(merged_df.collect()) == dict.fromkeys([*range(1, 40), 50, 51], 0)


def test_skewed_bucket_matches_brute_force_with_few_candidate_pairs(spark, many_tasks):
    rng = random.Random(2)
    boilerplate = {f"b{k}" for k in range(30)}
    sets = [
        *(boilerplate | {f"copy{n}"} for n in range(200)),
        *(boilerplate | {f"own{n}-{k}" for k in range(20)} for n in range(200)),
        *(
            boilerplate | {f"pair{n // 2}-{k}" for k in range(20 + n % 2)}
            for n in range(20)
        ),
        *(
            {f"w{k}" for k in rng.sample(range(14), rng.randint(5, 9))}
            for _ in range(60)
        ),
    ]
    # All items share one bucket, and the near-duplicates also share a second one.
    rows = [
        (n, [7, 8] if n < 200 else [7], " ".join(elements))
        for n, elements in enumerate(sets)
    ]
    items_df = create_local_df(
        spark, rows, "id bigint, buckets array<bigint>, text string"
    )
    pair_counts = []

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    measure = JaccardMeasure(lambda text: split(text, " "), 0.75)
    roots = dict(
        find_similar_components(
            items_df,
            lambda ids_df: items_df.join(ids_df, "id"),
            measure,
            record_pair_count,
        ).collect()
    )
    labels = brute_force_components(sets, 75)
    assert [roots.get(n, n) for n in range(len(sets))] == [
        labels.index(label) for label in labels
    ]
    assert sum(pair_counts) < 3 * len(sets)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardMeasure(array, 0)

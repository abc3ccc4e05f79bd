from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from featurelab.llm import jobs, sql
from featurelab.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from featurelab.llm.words import mix64
from featurelab.runtime import create_local_df
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    brute_force_components,
    make_corpus,
    replace_words,
    check_columns_and_collect,
    make_edge_case_rows,
    place,
    generate_text,
    split_on_whitespace,
)

_DRIFTING = generate_text("drift", 400).split()
_EXACT = generate_text("exact", 104).split()
ROWS = [
    *make_edge_case_rows(),
    *((n, " ".join(_DRIFTING[10 * n :][:100])) for n in range(12)),
    *(
        (100 + n, replace_words(generate_text("original", 200), 12 + 2 * n, n))
        for n in range(40)
    ),
    *(
        (200 + n, f"{generate_text('boilerplate', 60)} {generate_text(n, n)}")
        for n in range(40)
    ),
    (300, " ".join(_EXACT)),
    (301, " ".join(_EXACT[:79])),
    (302, " ".join(_EXACT[-78:])),
    (310, "Two  Words"),
    (311, "two\nwords"),
    (312, "words two"),
    (313, "É"),
    (314, "é"),
]


def _shingles(text):
    words = split_on_whitespace((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def _brute_force_dedup():
    shingle_sets = [_shingles(text) for _, text in ROWS]
    labels = brute_force_components(shingle_sets, 75)
    for (doc_id, _), shingles, label in zip(ROWS, shingle_sets, labels):
        component_id = min(
            (
                other_id
                for (other_id, _), other_label in zip(ROWS, labels)
                if other_label == label
            ),
            key=place,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def test_components_match_brute_force(spark):
    actual = find_near_duplicates(make_corpus(spark, ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(_brute_force_dedup())
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [
        component_ids[doc_id] for doc_id in (11, 301, 302, 311, 312, 314, 9002)
    ] == [0, 300, 302, 310, 312, 314, 9002]


def test_keeps_exactly_one_row_per_component(spark, large_lookups, many_tasks):
    docs_df = make_corpus(spark, ROWS)
    expected = {
        row for row, (*_, is_kept) in zip(ROWS, _brute_force_dedup()) if is_kept
    }
    assert check_columns_and_collect(drop_near_duplicates(docs_df), docs_df) == Counter(
        expected
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_similarity_estimate_is_unbiased(spark, bits):
    config, rows = NearDedupConfig(bits=bits), []
    for trial in range(200):
        shift = (0, 30, 90, 200)[trial % 4]
        shingles = mix64(
            np.r_[0:200, shift : shift + 200].astype(np.uint64) + 1000 * trial + 1
        )
        signatures = config.pack(config.minima(shingles, np.array([0, 200]))).view(
            np.int64
        )
        rows.append(((200 - shift) / (200 + shift), *signatures))
    pairs_df = create_local_df(
        spark, rows, "exact double, a array<bigint>, b array<bigint>"
    )
    for exact_jaccard, mean_estimate in (
        pairs_df.groupBy("exact")
        .agg(avg(config.estimate(col("a"), col("b"))))
        .collect()
    ):
        assert mean_estimate == pytest.approx(exact_jaccard, abs=0.04)


def test_rejects_signature_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="multiple of 64"):
        NearDedupConfig(bands=5)


def test_job_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.near_dedup(spark, sample), sample, sql.NEAR_DUPLICATE_COMPONENTS
    )

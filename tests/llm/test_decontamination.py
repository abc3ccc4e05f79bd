import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from featurelab.llm import decontamination
from featurelab.llm.decontamination import (
    DecontaminationConfig,
    align_pairs,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from featurelab.runtime import create_local_df
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    check_columns_and_collect,
    make_edge_case_rows,
    generate_text,
)

QUESTION = generate_text("question", 30)
ESSAY = generate_text("essay", 400)
SHORT = "Name three large moons"
BENCHMARK_ITEMS = [
    (7, QUESTION),
    (3, QUESTION),
    (8, ESSAY),
    (None, SHORT),
    (9, "the of"),
    (10, None),
    (11, ""),
]
CONTAMINATED_ROWS = [
    (1, f"{generate_text(1, 20)} {QUESTION} {generate_text(-1, 20)}"),
    (2, "“" + QUESTION.upper().replace(" ", ",\n") + "”—she asked"),
    (3, f"{generate_text(3, 5)} {replace_words(QUESTION, 5)}"),
    (4, " ".join(word for i, word in enumerate(QUESTION.split()) if i % 6)),
    (
        5,
        " ".join(
            word + " well" * (i % 6 == 0) for i, word in enumerate(QUESTION.split())
        ),
    ),
    (6, f"{generate_text(6, 50)} {' '.join(ESSAY.split()[200:220])} {QUESTION}"),
    (7, f"{generate_text(7, 80_000)} {SHORT}."),
    (None, QUESTION),
    (9006, QUESTION),
    *[(100, replace_words(QUESTION, 4))] * 2,
    *(
        (n, f"{generate_text(n, 10)} {replace_words(QUESTION, 4)}")
        for n in range(101, 160)
    ),
]
CLEAN_ROWS = [
    *make_edge_case_rows(),
    (20, " ".join(sorted(QUESTION.split()))),
    (21, f"{' '.join(QUESTION.split()[:6])} {generate_text(21, 40)}"),
    (22, "Name three large rivers"),
]


def _make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


def _reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 3), max_size=20)] * 2)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(
        np.array(item), np.array(passage), DecontaminationConfig()
    )
    assert (
        score
        == _reference_score(item, passage)
        == _reference_score(item, passage[start:end])
    )


def test_batched_alignment_matches_single_pair_alignment():
    rng = np.random.default_rng(0)
    pairs = [
        (rng.integers(1, 5, 5 + n % 2), rng.integers(1, 5, n))
        for n in (*range(400), 20_000)
    ]
    batch_results = align_pairs(*map(pa.array, zip(*pairs)), DecontaminationConfig())
    assert batch_results.to_pylist() == [
        smith_waterman(*pair, DecontaminationConfig()).tolist() for pair in pairs
    ]


def test_flags_only_verbatim_and_edited_copies(spark):
    actual = find_contamination(
        make_corpus(spark, CONTAMINATED_ROWS + CLEAN_ROWS), _make_benchmark(spark)
    ).collect()
    expected = [
        (doc_id, rows is CONTAMINATED_ROWS)
        for rows in (CONTAMINATED_ROWS, CLEAN_ROWS)
        for doc_id, _ in rows
    ]
    assert Counter((row.doc_id, row.contaminated) for row in actual) == Counter(
        expected
    )
    leaks = {row.doc_id: row.leaks for row in actual}
    assert leaks[1] == [(60, 1.0, 3, 20, 50)]
    assert [leak.item_id for leak in leaks[6]] == [3, 8]
    assert leaks[7] == [(8, 1.0, None, 80_000, 80_004)]
    assert (leaks[3][0].score, leaks[20]) == (2 * 24 - 5, [])


def test_detects_excerpts_shared_by_a_third_of_documents(spark):
    # A synthetic item, quoted both verbatim and with words deliberately replaced so that only one trigram matches.
    item = [f"word{i}" for i in range(150)]
    verbatim = " ".join(item[20:33])
    reworded = f"{item[80]} {replace_words(' '.join(item[81:104]), 3)}"
    rows = [
        (n, f"{generate_text(n, 10)} {(verbatim, reworded, '')[n % 3]}")
        for n in range(30)
    ]
    actual = find_contamination(
        make_corpus(spark, rows), _make_benchmark(spark, [(1, " ".join(item))])
    ).collect()
    spans = {
        row.doc_id: [(leak.score, leak.start, leak.end) for leak in row.leaks]
        for row in actual
    }
    assert spans == {n: ([(26, 10, 23)], [(27, 10, 34)], [])[n % 3] for n in range(30)}


def test_drops_contaminated_rows(spark, large_lookups, many_tasks):
    docs_df = make_corpus(spark, CONTAMINATED_ROWS + CLEAN_ROWS)
    assert check_columns_and_collect(
        drop_contaminated(docs_df, _make_benchmark(spark)), docs_df
    ) == Counter(CLEAN_ROWS)


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, CONTAMINATED_ROWS[:3]), _make_benchmark(spark, [])
        ).count()
        == 3
    )


def test_distinguishes_texts_with_same_id_and_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        format_string("alpha beta %d gamma", "id").alias("text")
    )
    collision = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.min("text").alias("a"), F.max("text").alias("b"))
        .filter("a < b")
        .first()
    )
    docs_df = make_corpus(spark, [(None, collision.a), (None, collision.b)])
    assert check_columns_and_collect(
        drop_contaminated(docs_df, _make_benchmark(spark, [(1, collision.a)])), docs_df
    ) == {(None, collision.b): 1}


def test_seeding_skips_common_phrases_but_covers_every_item(spark, monkeypatch):
    def passages_spy(*args):
        passage_counts.append((passages_df := original_passages(*args)).count())
        return passages_df

    passage_counts = []
    original_passages = decontamination._passages
    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    # Synthetic items: 100 with a common prefix, and 100 drawn from a four-word vocabulary so that no trigram is rare.
    items = [
        f"Which of the following is the best way to put {generate_text(n, 20)}"
        for n in range(100)
    ]
    items += [
        " ".join(random.Random(n).choices(["red", "tan", "blue", "grey"], k=40))
        for n in range(100)
    ]
    rows = [
        (n, f"w{n} one of the following is the best way to put it, red tan blue")
        for n in range(100)
    ]
    docs_df = make_corpus(spark, [*rows, (100, items[5]), (101, items[105])])
    result_df = find_contamination(docs_df, _make_benchmark(spark, enumerate(items)))
    assert {
        row.doc_id: row.leaks[0].item_id
        for row in result_df.filter("contaminated").collect()
    } == {100: 5, 101: 105}
    assert passage_counts[0] < 20


def _corrupt_text(text, rng):
    """Randomly delete, replace or insert a word after about a quarter of the words."""
    edits = [(word, "", "other", f"{word} extra") for word in text.split()]
    return " ".join(rng.choices(options, [9, 1, 1, 1])[0] for options in edits)


def test_seeded_alignment_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [generate_text(f"item {n}", 10 + n) for n in range(40)]
    texts = [
        f"{generate_text(n, 9)} {_corrupt_text(items[n % 40], rng)} {generate_text(-n, 9)}"
        for n in range(200)
    ]
    pairs = list(product(range(len(texts)), range(len(items))))
    word_hashes = [
        [[hash(word) for word in text.split()] for text in side]
        for side in (texts, items)
    ]
    scores = align_pairs(
        *(
            pa.array([word_hashes[side][pair[side]] for pair in pairs])
            for side in (1, 0)
        ),
        DecontaminationConfig(),
    )
    expected = {
        pair
        for pair, (score, *_) in zip(pairs, scores.to_pylist())
        if score >= min(max(10 + pair[1], 16), 26)
    }
    actual = find_contamination(
        make_corpus(spark, enumerate(texts)), _make_benchmark(spark, enumerate(items))
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in actual for leak in row.leaks}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 150

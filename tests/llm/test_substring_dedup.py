import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm import jobs, sql
from featurelab.llm.recompression import build_grammar, find_anchor_symbols
from featurelab.llm.substring_dedup import remove_repeated_passages
from featurelab.llm.words import WordBatch, find_run_starts, mix64
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    place,
    generate_text,
    split_on_whitespace,
)

_SEQUENCES = st.lists(st.integers(0, 2), max_size=60)


def _to_hashes(values):
    return mix64(np.array(values, np.uint64) + 1)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_SEQUENCES.filter(len), _SEQUENCES, _SEQUENCES)
def test_anchor_symbol_is_independent_of_window_context(window, prefix, suffix):
    expected = find_anchor_symbols(_to_hashes(window), len(window))[0]
    assert (
        find_anchor_symbols(_to_hashes(prefix + window + suffix), len(window))[
            len(prefix)
        ]
        == expected
    )


def test_run_is_compressed_to_one_symbol():
    _, runs, *_ = build_grammar(_to_hashes([1, *[2] * 20, 3]), max_context=50)
    assert (runs.size.tolist(), runs.low.tolist(), runs.high.tolist()) == (
        [20],
        [0],
        [22],
    )


def test_anchor_symbols_are_sparse_in_typical_text():
    hashes = WordBatch(pa.array([generate_text(0, 20_000)])).names()
    assert len(find_run_starts(find_anchor_symbols(hashes, 50))) < len(hashes) / 8


def _brute_force_dedup(rows, window_size):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: place(row[0])):
        words = split_on_whitespace(text)
        for i in range(len(words) - window_size + 1):
            first_seen.setdefault(tuple(words[i : i + window_size]), place(doc_id))
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = range(len(words) - window_size + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen[tuple(words[i : i + window_size])] < place(doc_id)
        ]
        removed = frozenset(i + k for i in duplicate_starts for k in range(window_size))
        remaining = tuple(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, remaining, len(words), len(removed), removed


def _normalise_results(rows):
    for row in rows:
        removed = frozenset(i for span in row.removed for i in range(*span))
        yield row.doc_id, tuple(
            split_on_whitespace(row.text)
        ), row.n_words, row.n_removed, removed


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = generate_text("passage", 120).split()
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(passage)),
        *(
            (
                n,
                f"{generate_text(n, 9)} {' '.join(passage[n % 7 :][:n])}\n{generate_text(-n, 9)}",
            )
            for n in range(45, 90)
        ),
        (100, " ".join([generate_text("own", 60)] * 2)),
        (101, "ha " * 80),
        (102, "ho " + "ha " * 200),
        (103, f"Kept\tas it\n\nis: {' '.join(passage)} the\nend"),
    ]
    result = remove_repeated_passages(make_corpus(spark, rows)).collect()
    assert Counter(_normalise_results(result)) == Counter(_brute_force_dedup(rows, 50))
    texts = {row.doc_id: row.text for row in result}
    assert (texts[103], texts[9001], texts[9003]) == (
        "Kept\tas it\n\nis: the\nend",
        None,
        dict(rows)[9003],
    )


def test_matches_brute_force_on_two_word_vocabulary(spark, large_lookups, many_tasks):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("ab", [1, n % 4 + 1], k=rng.randint(0, 80))))
        for n in range(80)
    ]
    result = remove_repeated_passages(make_corpus(spark, rows), window=12).collect()
    assert Counter(_normalise_results(result)) == Counter(_brute_force_dedup(rows, 12))


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_passages(make_corpus(spark, []), window=0)


def test_job_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.substring_dedup(spark, sample),
        sample,
        sql.WORDS_LEFT_AFTER_SUBSTRING_DEDUP,
    )

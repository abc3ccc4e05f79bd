import hashlib
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featurelab.llm import jobs
from featurelab.llm.merge_path import (
    group_bounds,
    linked_token_indices,
    compute_overlap_path,
)
from featurelab.llm.spellings import PairEncoder
from featurelab.llm.token_alignment import (
    DEFAULT_TOKENIZERS,
    TokenizerPair,
    align_tokenizers,
)
from tests.helpers import read_input_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text

UNICODE_SPACES = [*map(chr, (0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000))]
FRAGMENTS = [
    *UNICODE_SPACES,
    *" \n\t\r\x00\x1c▁aé漢😀—'1.",
    "  ",
    " ",
    "'s",
    "the",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
]
ROWS = [
    *make_edge_case_rows(long_words=20_000),
    *((n, generate_text(n % 30, 40)) for n in range(40)),
    *enumerate([" ", "a ", "a  b \n c  d", "not▁spelled", "<s> <unk> <0x41>"], 100),
]


@cache
def _read_tokenizer_files():
    return [
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()
        for name in DEFAULT_TOKENIZERS
    ]


@cache
def _load_tokenizers():
    tokenizer_a = Tokenizer.from_buffer(_read_tokenizer_files()[0])
    tokenizer_a.encode_special_tokens = True
    return (
        tokenizer_a,
        SentencePieceProcessor(model_proto=_read_tokenizer_files()[1]),
        PairEncoder(*_read_tokenizer_files()),
    )


def _tokens(text):
    """Encode the full text with both libraries and return (token ids, end byte offsets) for each."""
    (tokenizer_a, tokenizer_b, _), prefixed_text = _load_tokenizers(), f" {text}"
    a_encoding = tokenizer_a.encode(prefixed_text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in b_ids
    ]
    if sum(b_sizes) != len(prefixed_text.encode()):
        return ([], []), ([], [])
    return (a_encoding.ids, [*accumulate(map(len, a_encoding.tokens))]), (
        b_ids,
        [*accumulate(b_sizes)],
    )


def _reference_alignment(text):
    """Return both token counts, the overlapping token id pairs, and the groups as (start, end, A ids, B ids)."""
    (a_ids, a_ends), (b_ids, b_ends) = encodings = _tokens(text)
    overlaps = {
        (bisect_right(a_ends, offset), bisect_right(b_ends, offset))
        for offset in range(max(a_ends, default=0))
    }
    groups = [
        (
            start,
            end,
            *(
                ids[bisect_right(ends, start) : bisect_left(ends, end) + 1]
                for ids, ends in encodings
            ),
        )
        for start, end in pairwise([0, *sorted({*a_ends} & {*b_ends})])
    ]
    return len(a_ids), len(b_ids), [(a_ids[i], b_ids[j]) for i, j in overlaps], groups


def _reference_scores(rows):
    aligned = [_reference_alignment(text) for _, text in rows]
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    for (doc_id, _), (n_a, n_b, links, groups) in zip(rows, aligned):
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        yield doc_id, n_a, n_b, len(groups), len(
            links
        ), *scores, serialised and hashlib.sha256(serialised.encode()).hexdigest()


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 90))
def test_finds_all_overlaps_and_groups_for_any_chunk_size(
    a_boundaries, b_boundaries, chunk_size
):
    a, b = ([0, *sorted(boundaries), 40] for boundaries in (a_boundaries, b_boundaries))
    path = compute_overlap_path(np.array(a[1:]), np.array(b[1:]), chunk_size)
    pairs = product(range(len(a) - 1), range(len(b) - 1))
    assert list(zip(*linked_token_indices(path))) == [
        (i, j) for i, j in pairs if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]
    assert list(zip(*group_bounds(path))) == [
        (a.index(end), b.index(end)) for end in sorted({*a} & {*b})
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert all(side.keeps_words_apart for side in _load_tokenizers()[2].sides)
    actual = zip(
        *(ids.to_pylist() for ids in _load_tokenizers()[2].encode(pa.array(texts)))
    )
    assert list(actual) == [tuple(ids for ids, _ in _tokens(text)) for text in texts]


def test_encoding_matches_libraries_for_common_unicode_scripts():
    texts = [
        f"a{c}1 {c}{c}. '{c}s {c}"
        for c in map(chr, [*range(0x560), *range(0x2000, 0x2070), 0x4E00, 0x9FA5])
    ]
    actual = zip(
        *(ids.to_pylist() for ids in _load_tokenizers()[2].encode(pa.array(texts)))
    )
    assert list(actual) == [tuple(ids for ids, _ in _tokens(text)) for text in texts]


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    cross_word_json = (
        _read_tokenizer_files()[0]
        .replace(b'"normalizer": ', b'"normalizer":')
        .replace(
            b'"normalizer":null',
            b'"normalizer":{"type":"Replace","pattern":{"String":"w Y"},"content":"w-Y"}',
        )
    )
    a_ids, b_ids = (
        ids.to_pylist()
        for ids in PairEncoder(cross_word_json, _read_tokenizer_files()[1]).encode(
            pa.array(["New York", "old York"])
        )
    )
    assert list(zip(a_ids, b_ids)) == [
        ([], []),
        tuple(ids for ids, _ in _tokens("old York")),
    ]


def test_groups_and_scores_match_bytewise_reference(spark, tmp_path, many_tasks):
    aligned = align_tokenizers(
        make_corpus(spark, ROWS),
        TokenizerPair.load(spark),
        str(tmp_path / "aligned"),
        7,
    )
    expected = Counter(_reference_scores(ROWS))
    counts = aligned.pair_counts()
    assert (103, 0, 0, 0, 0, 0, 0, "") in expected
    for common_pairs in (10**6, 500, 0):
        actual = (
            aligned.scores(counts, common_pairs)
            .join(aligned.group_digests(), "row")
            .drop("row")
        )
        assert Counter(actual.collect()) == expected
    groups = (
        aligned.groups()
        .filter("doc_id = 9007")
        .orderBy("group")
        .select("start", "end", "a_ids", "b_ids")
    )
    assert groups.collect() == _reference_alignment(dict(ROWS)[9007])[-1]


def test_job_matches_reference_implementation(spark, sample):
    sample = str(Path(sample).with_name("sf0.001"))
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample, "documents")
    ]
    assert Counter(jobs.tokenizer_alignment(spark, sample).collect()) == Counter(
        _reference_scores(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_job_handles_corpus_without_tokens(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(jobs.tokenizer_alignment(spark, str(tmp_path)).collect()) == list(
        _reference_scores(rows)
    )

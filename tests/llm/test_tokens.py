"""Tests for encoding, token files and sequence packing, using full-text tokenization as the reference."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurelab.llm import jobs, word_cache
from featurelab.llm.hilbert import hilbert_keys
from featurelab.llm.packing import (
    HilbertCurveConfig,
    assemble_sequences,
    pack_along_curve,
)
from featurelab.llm.token_files import read_token_files, write_token_files
from featurelab.llm.tokens import DEFAULT_TOKENIZER, Encoder, Vocabulary
from tests.helpers import read_input_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, place, generate_text

_PIECES = [
    *"aZJé'sßİıĳª1.,!Σ漢😀 \t\n\x0b\x1c\x85 ́̌",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def _tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(_tokenizer_path(name)))


@cache
def _load_encoder(name):
    return Encoder(_tokenizer_path(name).read_text(), np.dtype("<u2"))


def _ids(text, name=DEFAULT_TOKENIZER, end_id=1):
    return (
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    )


def _unpack_ids(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_PIECES), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = _load_encoder(name).encode(pa.array(texts, pa.string()))
    assert [tuple(ids[start:end]) for start, end in pairwise(offsets)] == [
        _ids(text, name)[:-1] for text in texts
    ]
    assert _load_encoder(name).by_word == (name == DEFAULT_TOKENIZER)


def test_cache_collisions_and_eviction_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "REMEMBERED_BYTES", 3000)
    encoder = Encoder(_tokenizer_path().read_text(), np.dtype("<u2"))
    for text in (generate_text(n % 3, 100) for n in range(9)):
        assert tuple(encoder.encode(pa.array([text]))[0]) == _ids(text)[:-1]
        assert len(encoder.cache) < 300


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, many_tasks, end_id, id_type
):
    rows = [(n, generate_text(n, n)) for n in range(50)] + make_edge_case_rows()
    output_dir = tmp_path / "my tokens"
    vocabulary = Vocabulary.load(spark, str(_tokenizer_path()), end_id)
    shards = (
        write_token_files(make_corpus(spark, rows), str(output_dir), vocabulary)
        .orderBy("first_doc")
        .collect()
    )
    loaded = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert Counter((r.doc_id, _unpack_ids(r.ids)) for r in loaded) == Counter(
        (n, _ids(t, end_id=end_id)) for n, t in rows
    )
    assert [row.doc_id for row in loaded] == sorted(
        (doc_id for doc_id, _ in rows), key=place
    )
    assert [row.start for row in loaded] == list(
        accumulate((row.n_tokens for row in loaded[:-1]), initial=0)
    )
    assert len(shards) > 1
    for shard in shards:
        ids = np.memmap(output_dir / f"{shard.shard}.ids", id_type, "r")
        offsets = np.memmap(output_dir / f"{shard.shard}.offsets", "<u8", "r")
        assert tuple(ids[offsets[0] : offsets[1]]) == _unpack_ids(
            loaded[shard.first_doc].ids
        )
        assert (len(offsets), offsets[-1]) == (shard.n_docs + 1, len(ids))
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, rows), str(output_dir), vocabulary)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sequences_are_full_and_contain_every_token_once(
    spark, large_lookups, many_tasks
):
    rows = [(n, generate_text(n % 5, 3 * n)) for n in range(40)] + make_edge_case_rows()
    packed = pack_along_curve(
        make_corpus(spark, rows), Vocabulary.load(spark), length=100
    )
    segments, documents = packed.orderBy("sequence_id", "offset").collect(), []
    for segment, position in zip(
        segments, accumulate((segment.length for segment in segments), initial=0)
    ):
        documents += [(segment.doc_id, [])] * (segment.start == 0)
        assert (segment.sequence_id, segment.offset, segment.start) == (
            *divmod(position, 100),
            len(documents[-1][1]),
        )
        assert 0 < segment.length <= 100 - segment.offset
        documents[-1][1].extend(_unpack_ids(segment.ids))
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in documents) == Counter(
        (n, _ids(text)) for n, text in rows
    )

    sequences = (
        assemble_sequences(packed, length=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    stream = [token for _, ids in documents for token in ids]
    last_length = sequences[-1].n_tokens
    padding = [7] * (100 - last_length) * (last_length.bit_count() > 1)
    assert [
        token for row in sequences for token in _unpack_ids(row.ids)
    ] == stream + padding


def test_documents_are_packed_in_hilbert_key_order(spark, many_tasks):
    rows = [(n, generate_text(n % 50, 30)) for n in range(60)]
    keys = {
        n: HilbertCurveConfig().keys(
            np.array(_ids(text)), np.array([0, len(_ids(text))])
        )[0]
        for n, text in rows
    }
    segments = pack_along_curve(
        make_corpus(spark, rows), Vocabulary.load(spark), length=64
    ).orderBy("sequence_id", "offset")
    assert [row.doc_id for row in segments.filter("start = 0").collect()] == sorted(
        keys, key=keys.get
    )


def test_packing_clusters_documents_by_topic(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, " ".join(rng.choice(generate_text(n % 6, 40).split(), 300)))
        for n in range(180)
    ]
    first_segments = pack_along_curve(
        make_corpus(spark, rows), Vocabulary.load(spark)
    ).filter("start = 0")
    topics = [
        row.doc_id % 6
        for row in first_segments.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([a == b for a, b in pairwise(topics)]) > 0.8


def test_jobs_report_token_counts_and_checksums(spark, sample):
    expected = {
        row["doc_id"]: np.array(_ids(row["text"]), "<u4")
        for row in read_input_rows(sample, "documents")
    }
    written = {
        row.doc_id: (row.n_tokens, row.ids_crc32)
        for row in jobs.token_files(spark, sample).collect()
    }
    assert written == {
        doc_id: (len(ids), zlib.crc32(ids)) for doc_id, ids in expected.items()
    }
    packed_counts = defaultdict(int)
    for segment in jobs.curve_packing(spark, sample).collect():
        ids = expected[segment.doc_id]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(ids[segment.start :][: segment.length]),
            len(ids),
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}

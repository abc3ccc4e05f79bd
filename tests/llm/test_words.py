import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm.words import WordBatch, hash_ngrams, slice_batches, hash_strings
from tests.llm.corpora import split_on_whitespace


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aaaab\0é \n\x0b ", max_size=60), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    hashes = batch.names().tolist()
    assert batch.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    assert hash_strings(pa.array(expected, pa.string())).tolist() == hashes


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 9))
def test_ngram_hashes_match_iff_ngrams_are_equal(letters, n):
    hashes = hash_ngrams(WordBatch(pa.array([" ".join(letters)])).names(), n).tolist()
    ngrams = [tuple(letters[i : i + n]) for i in range(len(letters) - n + 1)]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_slice_batches_does_not_split_texts():
    texts = ["a" * size for size in (10, 5000, 0, 700, 700, 700)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=2000)
    ]
    assert len(slices) > 2
    assert sum(slices, []) == texts

"""Tokenize corpora using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from featurelab.llm.word_cache import WordCache
from featurelab.sources import storage

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
IDS_PER_BATCH = 2**21

_WHITESPACE_PROBE_TEXT = (
    " It's  a\ttest\n\nof 12 34, Ünï\r\n\x0b\x0c( ) 漢 字 \u0301e Σ "
)
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


class Encoder:
    """Encodes texts on an executor, producing the same ids as the underlying tokenizer.

    A tokenizer that discards whitespace encodes a word the same way in any context. In that case, words are encoded
    once and stored in a bounded cache, which is many times faster. If it also normalizes Latin words character by
    character and splits off a trailing period or comma, those words take a fast path directly to its model. All other
    tokenizers encode full texts.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = self._ids(_WHITESPACE_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, _WHITESPACE_PROBE_TEXT.split()))
        )
        self.letters = {
            ord(letter): pieces[0]
            for letter in _LATIN_LETTERS
            if len(pieces := self._pieces(letter)) == 1
        }
        self.stops = {
            punctuation: self._ids(punctuation) for punctuation in ("", ".", ",")
        }
        alphabet = "".join(map(chr, self.letters))
        self.plain_word = re.compile(f"([a{alphabet}]+)([.,]?)")
        probe_words = ("a", "The.", "camelCase,", alphabet)
        self.shortcut = all(
            self._ids_of_word(word) == self._ids(word) for word in probe_words
        )
        self.cache = WordCache(self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def _ids_of_word(self, word: str) -> list[int]:
        if not (match := self.plain_word.fullmatch(word)):
            return self._ids(word)
        return [
            token.id for token in self.model.tokenize(match[1].translate(self.letters))
        ] + self.stops[match[2]]

    def _as_lists(self, ids: list[list[int]]) -> pa.ListArray:
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return self._as_lists(
            [*map(self._ids_of_word if self.shortcut else self._ids, words.to_pylist())]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the end offset."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            id_lists = self.cache.look_up(words.flatten())
            bounds = words.offsets.to_numpy()
        else:
            id_lists = self._as_lists([*map(self._ids, texts.to_pylist())])
            bounds = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[bounds]


_get_encoder = lru_cache(maxsize=1)(Encoder)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, location: str | None = None, end_id: int = END_ID
    ) -> Vocabulary:
        """Load a tokenizer file from any Spark-readable path. Defaults to the word-level one in `$TOKENIZER_DIR`."""
        location = location or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        definition = storage.read_bytes(spark, location).decode()
        size = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        return cls(spark.sparkContext.broadcast(definition), size, end_id)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and their offsets. Runs on executors."""
        ids, offsets = _get_encoder(self.definition.value, self.id_type).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` into a binary column, preserving their byte layout."""
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

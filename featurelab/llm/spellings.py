"""Task-side adapters for lossless tokenizers, whose tokens decode back to the exact input bytes.

Both byte-level and SentencePiece tokenizers encode the text with a leading space; SentencePiece adds it itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from featurelab.llm.word_cache import WordCache
from featurelab.llm.words import sizes_to_offsets

SPACE_MARK = "▁"
WORDS_PER_CALL = 2048

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from 256 up.
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN_BYTES = dict(enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256))
_PROBE_TEXT = " It's  a\ttest \n\n of 12 34, Ünï\r\n ( ) 漢 字\N{NO-BREAK SPACE}  é New York 'll go. "
_CROSS_WORD_PATTERN = re.compile(rb"(?<![\xe1-\xe3].)(?<!\xc2)[^\x00- ] ")
# Plain words are short, have no trailing whitespace, and use scripts classified the same in every Unicode version.
_VISIBLE_CHARS = r"!-~\x{a1}-\x{52f}\x{2010}-\x{2027}\x{4e00}-\x{9fa5}"
_PLAIN_WORD_PATTERN = rf"\A[\x00- {_VISIBLE_CHARS}]*[{_VISIBLE_CHARS}]\z"
_MAX_PLAIN_WORD_BYTES = 256
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EncodeFn = Callable[[str], list[int]]


def split_into_words(prefixed_texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every space known to follow non-whitespace, unless the space is the text's last byte."""
    text_offsets = sizes_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    data = np.frombuffer(
        b"".join([b"   ", *prefixed_texts.cast(pa.binary()).to_pylist()]), np.uint8
    )
    space_positions = np.flatnonzero(data[3:] == ord(" "))
    third_last, second_last, last = (
        data[space_positions + shift] for shift in range(3)
    )
    # Multi-byte whitespace and `SPACE_MARK` start with one of these UTF-8 lead bytes.
    follows_non_whitespace = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[space_positions[follows_non_whitespace]] = True
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data[3:])
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _build_tiktoken_encoder(
    tokenizer: Tokenizer, tokens: Sequence[bytes]
) -> EncodeFn | None:
    """Build an equivalent `tiktoken` encoder, which is ten times faster, or return None if its IDs could differ.

    The IDs are guaranteed to match if they follow the merge order and each token's bytes merge back into that token.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    ranked_merges = enumerate(map("".join, config["model"]["merges"]), 256)
    ranks = {
        token: rank
        for rank, token in enumerate(tokens[: 256 + len(config["model"]["merges"])])
    }
    is_compatible = (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and all(token["special"] for token in config["added_tokens"])
        and all(bytes([byte]) in ranks for byte in range(256))
        and all(
            [token.id for token in tokenizer.model.tokenize(entry)] == [rank]
            for rank, entry in ranked_merges
        )
    )
    if not is_compatible:
        return None
    return Encoding(
        "ranked",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


class TokenizerAdapter:
    """Wraps an encoder for space-prefixed text, the bytes of each token, and an optional fast path for plain words."""

    def __init__(
        self,
        encode: EncodeFn,
        tokens: Sequence[bytes],
        encode_plain: EncodeFn | None = None,
    ):
        self._encode = encode
        self._encode_plain = encode_plain or encode
        self._tokens = pa.array(tokens, pa.binary())
        self.lengths = pc.binary_length(self._tokens).to_numpy()
        self.id_type = np.dtype("<u2" if len(tokens) <= 2**16 else "<u4")
        per_word_ids = chain.from_iterable(
            map(encode, split_into_words(pa.array([_PROBE_TEXT]))[0].as_py())
        )
        self.keeps_words_apart = encode(_PROBE_TEXT) == list(per_word_ids) and not any(
            map(_CROSS_WORD_PATTERN.search, tokens)
        )

    @classmethod
    def parse(cls, definition: bytes) -> TokenizerAdapter:
        """Load a serialized byte-level tokenizer from the `tokenizers` library, or a SentencePiece model."""
        return (
            cls._byte_level if definition.startswith(b"{") else cls._sentence_piece
        )(definition)

    @classmethod
    def _byte_level(cls, definition: bytes) -> TokenizerAdapter:
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        vocab_entries = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        tokens = [
            entry.translate(_HIDDEN_BYTES).encode("latin-1", "replace")
            for entry in vocab_entries
        ]
        tiktoken_encoder = _build_tiktoken_encoder(tokenizer, tokens)
        return cls(
            lambda prefixed_text: tokenizer.encode(
                prefixed_text, add_special_tokens=False
            ).ids,
            tokens,
            tiktoken_encoder,
        )

    @classmethod
    def _sentence_piece(cls, definition: bytes) -> TokenizerAdapter:
        model = SentencePieceProcessor(model_proto=definition)
        tokens = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]
        return cls(lambda prefixed_text: model.encode(prefixed_text[1:]), tokens)

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values)), b""
        )

    def encode_each(self, prefixed_texts: pa.StringArray) -> pa.ListArray:
        """Encode each space-prefixed text to token IDs."""
        return pa.array(
            map(self._encode, prefixed_texts.to_pylist()),
            pa.list_(pa.from_numpy_dtype(self.id_type)),
        )

    def _encode_together(self, words: pa.StringArray) -> pa.ListArray:
        ids = np.array(self._encode_plain("".join(words.to_pylist())), self.id_type)
        offsets = np.searchsorted(
            np.cumsum(self.lengths[ids]),
            sizes_to_offsets(pc.binary_length(words).to_numpy()),
            "right",
        )
        ids_by_word = pa.ListArray.from_arrays(offsets, ids)
        return (
            ids_by_word
            if self.spell(ids_by_word).equals(words.cast(pa.binary()))
            else self.encode_each(words)
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word to token IDs. Plain words cannot merge with the next word, so they are batched."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_WORD_BYTES)
        is_unbatchable = ~np.array(
            pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        )
        plain_words = words.filter(~is_unbatchable)
        batches = (
            plain_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(plain_words), WORDS_PER_CALL)
        )
        encoded_batches = [
            *map(self._encode_together, batches),
            self.encode_each(words.filter(is_unbatchable)),
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(is_unbatchable, kind="stable"))
        )


class PairEncoder:
    """Encodes texts with two tokenizers. If neither merges across words, each word is encoded once and cached."""

    def __init__(self, *definitions: bytes):
        self.sides = [*map(TokenizerAdapter.parse, definitions)]
        self._cache = (
            WordCache(self._encode_words)
            if all(tokenizer.keeps_words_apart for tokenizer in self.sides)
            else None
        )

    def _encode_words(self, words: pa.StringArray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [tokenizer.encode_words(words) for tokenizer in self.sides], ["a", "b"]
        )

    def _encode(self, prefixed_texts: pa.StringArray) -> list[pa.ListArray]:
        if self._cache is None:
            return [tokenizer.encode_each(prefixed_texts) for tokenizer in self.sides]
        words = split_into_words(prefixed_texts)
        per_word_ids = self._cache.look_up(words.values).flatten()
        return [
            pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
            for ids in per_word_ids
        ]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return both tokenizers' IDs for each text, or empty lists if it is empty or either fails to round-trip it."""
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        encoded, is_valid = self._encode(prefixed_texts), pc.not_equal(texts, "")
        for tokenizer, ids in zip(self.sides, encoded):
            is_valid = pc.and_(
                is_valid,
                pc.equal(tokenizer.spell(ids), prefixed_texts.cast(pa.binary())),
            )
        return [
            (
                pc.if_else(is_valid, ids, pa.scalar([], ids.type))
                if is_valid.false_count
                else ids
            )
            for ids in encoded
        ]

"""Align two tokenizers on a corpus to transfer token-level labels, logits or embeddings between them.

Tokens with overlapping byte ranges are linked, and token boundaries shared by both tokenizers split a text into groups.
Texts are tokenized and aligned once, using `merge_path`, without a shuffle. All reports read the stored alignment.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    monotonically_increasing_id,
)

from featurelab.llm.documents import materialize, select_texts, workspace
from featurelab.llm.merge_path import (
    A_ENDS,
    BOTH_END,
    ENDS_PER_PIECE,
    group_bounds,
    linked_token_indices,
    compute_overlap_path,
)
from featurelab.llm.spellings import TokenizerAdapter, PairEncoder
from featurelab.llm.tokens import ids_to_binary
from featurelab.llm.words import (
    find_run_starts,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
)
from featurelab.runtime import checkpoint
from featurelab.sources import storage
from featurelab.sources.exports import drafted

DEFAULT_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Broadcast counts for at most this many of the most frequent id pairs, at 17 bytes each. The rest use a join.
MAX_COMMON_PAIRS = 2**21
LINKS_PER_SLICE = 2**19

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_COUNTS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_ALIGNMENT_SCHEMA = f"{_COUNTS_SCHEMA}, a_ids binary, b_ids binary, path binary"
_SCORE_SCHEMA = (
    f"row bigint, {_COUNTS_SCHEMA}, n_best bigint, count_sum bigint, rare array<bigint>"
)

_get_pair_encoder = lru_cache(maxsize=1)(PairEncoder)


@dataclass(frozen=True)
class TokenizerPair:
    """Broadcast definitions of tokenizers A and B, with their vocabulary sizes and token id dtypes."""

    definitions: Broadcast
    sizes: tuple[int, int]
    id_types: tuple[np.dtype, np.dtype]

    @classmethod
    def load(
        cls, spark: SparkSession, a: str | None = None, b: str | None = None
    ) -> TokenizerPair:
        """Load two byte-level tokenizer files or SentencePiece models. Defaults to one of each in `$TOKENIZER_DIR`."""
        paths = (
            path or f"{os.environ['TOKENIZER_DIR']}/{name}"
            for path, name in zip((a, b), DEFAULT_TOKENIZERS)
        )
        definitions = tuple(storage.read_bytes(spark, path) for path in paths)
        sizes, id_types = zip(
            *(
                (len(adapter.lengths), adapter.id_type)
                for adapter in map(TokenizerAdapter.parse, definitions)
            )
        )
        return cls(spark.sparkContext.broadcast(definitions), sizes, id_types)

    def spellings(self) -> PairEncoder:
        """Return the cached encoder for both tokenizers. Runs on executors."""
        return _get_pair_encoder(*self.definitions.value)

    def unpack(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        """Decode a batch of aligned documents into concatenated arrays of A ids, B ids and paths."""
        column_dtypes = zip(("a_ids", "b_ids", "path"), (*self.id_types, np.uint8))
        return [
            np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
            for name, dtype in column_dtypes
        ]


def _align_batch(
    tokenizers: TokenizerPair, ends_per_piece: int, rows: pa.RecordBatch
) -> dict:
    encoder = tokenizers.spellings()
    (a, a_bounds), (b, b_bounds) = (
        (x.values.to_numpy(), x.offsets.to_numpy())
        for x in encoder.encode(rows["text"])
    )
    # Every text ends on a token boundary in both tokenizers, so the whole batch can be aligned as a single path.
    path = compute_overlap_path(
        *(
            np.cumsum(adapter.lengths[ids])
            for adapter, ids in zip(encoder.sides, (a, b))
        ),
        ends_per_piece,
    )
    path_bounds = np.concatenate(([0], np.flatnonzero(path & A_ENDS > 0) + 1))[a_bounds]
    group_offsets = np.searchsorted(np.flatnonzero(path == BOTH_END), path_bounds)
    return dict(
        zip(
            _COUNT_COLUMNS,
            map(np.diff, (a_bounds, b_bounds, group_offsets, path_bounds)),
        )
    ) | {
        "doc_id": rows["doc_id"],
        "a_ids": ids_to_binary(a, a_bounds.astype(np.int64)),
        "b_ids": ids_to_binary(b, b_bounds.astype(np.int64)),
        "path": ids_to_binary(path, path_bounds),
    }


def _list_groups(tokenizers: TokenizerPair, rows: pa.RecordBatch) -> dict:
    (a, b, path), n_groups = tokenizers.unpack(rows), rows["n_groups"].to_numpy()
    (a_bounds, b_bounds), doc_idx = group_bounds(path), np.repeat(
        np.arange(len(rows)), n_groups
    )
    offsets = sizes_to_offsets(tokenizers.spellings().sides[0].lengths[a])[a_bounds]
    doc_starts = offsets[sizes_to_offsets(n_groups)[doc_idx]]
    return {name: rows[name].take(doc_idx) for name in ("row", "doc_id")} | {
        "group": concat_ranges(0, n_groups),
        "start": offsets[:-1] - doc_starts,
        "end": offsets[1:] - doc_starts,
        "a_ids": pa.ListArray.from_arrays(a_bounds, a.astype(np.int32)),
        "b_ids": pa.ListArray.from_arrays(b_bounds, b.astype(np.int32)),
    }


@lru_cache(maxsize=1)
def _build_id_strings(size: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{delimiter}" for delimiter in ",|;" for token_id in range(size)],
        pa.binary(),
    )


def _hash_groups(tokenizers: TokenizerPair, rows: pa.RecordBatch) -> dict:
    (a, b, path), size = tokenizers.unpack(rows), max(tokenizers.sizes)
    (a_bounds, b_bounds), string_idx = group_bounds(path), np.empty(
        len(a) + len(b), np.int32
    )
    string_idx[np.arange(len(a)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = a
    string_idx[np.arange(len(b)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = b
    string_idx[a_bounds[1:] + b_bounds[:-1] - 1] += size
    string_idx[a_bounds[1:] + b_bounds[1:] - 1] += 2 * size
    bounds = sizes_to_offsets(rows["n_a"].to_numpy() + rows["n_b"].to_numpy())
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(bounds, _build_id_strings(size).take(string_idx)), b""
    ).to_pylist()
    return {
        "row": rows["row"],
        "digest": [
            hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in serialized
        ],
    }


def _count_pairs_per_document(
    tokenizers: TokenizerPair, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of id pairs (packed into integers, ascending), document indices and link counts."""
    a, b, path = tokenizers.unpack(rows)
    a_idx, b_idx = linked_token_indices(path)
    pairs = a[a_idx].astype(np.int64) * tokenizers.sizes[1] + b[b_idx]
    links = np.sort(
        pairs * len(rows) + np.repeat(np.arange(len(rows)), rows["n_links"])
    )
    starts = find_run_starts(links)
    return *np.divmod(links[starts], len(rows)), np.diff(starts, append=len(links))


def _count_pairs(tokenizers: TokenizerPair, rows: pa.RecordBatch) -> dict:
    pairs, _, _ = _count_pairs_per_document(tokenizers, rows)
    starts = find_run_starts(pairs)
    a_id, b_id = np.divmod(pairs[starts], tokenizers.sizes[1])
    return {"a_id": a_id, "b_id": b_id, "count": np.diff(starts, append=len(pairs))}


def _score_common_pairs(
    common: Broadcast, tokenizers: TokenizerPair, rows: pa.RecordBatch
) -> dict:
    (pairs, doc_idx, link_counts), (common_pairs, counts, is_best) = (
        _count_pairs_per_document(tokenizers, rows),
        common.value,
    )
    lookup_idx = np.searchsorted(common_pairs, pairs).clip(max=len(common_pairs) - 1)
    is_common = common_pairs[lookup_idx] == pairs
    scores = np.zeros((2, len(rows)), np.int64)
    for sums, values in zip(scores, (is_best, counts)):
        np.add.at(sums, doc_idx, values[lookup_idx] * link_counts * is_common)
    rare, rare_doc_idx = (
        np.repeat(values[~is_common], link_counts[~is_common])
        for values in (pairs, doc_idx)
    )
    rare = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rare_doc_idx, minlength=len(rows))),
        rare[np.argsort(rare_doc_idx)],
    )
    score_columns = {"n_best": scores[0], "count_sum": scores[1], "rare": rare}
    return {
        name: rows[name] for name in ("row", "doc_id", *_COUNT_COLUMNS)
    } | score_columns


@dataclass(frozen=True)
class Alignment:
    """A stored token alignment of a corpus.

    `table` has one row per document: a unique `row` number, `doc_id`, the counts `n_a`, `n_b`, `n_groups` and
    `n_links`, `a_ids` and `b_ids` packed as binary in the tokenizers' `id_types`, and `path`, with one byte per link.
    """

    table: DataFrame
    tokenizers: TokenizerPair

    def _map(
        self, func: Callable[[TokenizerPair, pa.RecordBatch], dict], schema: str
    ) -> DataFrame:
        return map_text_batches(
            self.table,
            partial(func, self.tokenizers),
            schema,
            LINKS_PER_SLICE,
            column="path",
        )

    def groups(self) -> DataFrame:
        """Return `a_ids`, `b_ids` and the byte range `start` to `end` for each `row` and zero-based `group`.

        Byte offsets refer to the space-prefixed text.
        """
        schema = "row bigint, doc_id bigint, group bigint, start bigint, end bigint, a_ids array<int>, b_ids array<int>"
        return self._map(_list_groups, schema)

    def group_digests(self) -> DataFrame:
        """Return the SHA-256 `digest` of each `row`'s groups serialized as 'a1,a2|b1;a3|b2,b3', or '' if no tokens."""
        return self._map(_hash_groups, "row bigint, digest string")

    def pair_counts(self) -> DataFrame:
        """Return the document `count` of each linked (`a_id`, `b_id`) pair, with `is_best` marking each A id's top pair.

        Tied pairs are all marked best. Counts are pre-aggregated in each task, and the vocabulary size bounds the
        broadcast.
        """
        counts = self._map(_count_pairs, "a_id int, b_id int, count bigint")
        counts = checkpoint(
            counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
        )
        max_counts = broadcast(
            counts.groupBy("a_id").agg(F.max("count").alias("highest"))
        )
        return counts.join(max_counts, "a_id").select(
            *counts.columns, expr("count = highest AS is_best")
        )

    def scores(
        self, pair_counts: DataFrame, common_pairs: int = MAX_COMMON_PAIRS
    ) -> DataFrame:
        """Score each document by how frequent its links are in this alignment's `pair_counts`.

        Returns `row`, `doc_id`, the four counts, `n_best` (links with a best pair) and `count_sum` over all links.
        The most frequent pairs are resolved with a broadcast lookup. Only links of the remaining pairs, none of which
        is a hot key, go through a join.
        """
        spark = self.table.sparkSession
        pair_key = col("a_id").cast("bigint") * self.tokenizers.sizes[1] + col("b_id")
        counts = pair_counts.select(pair_key.alias("pair"), "count", "is_best")
        min_count = _common_pair_threshold(counts, common_pairs)
        common = counts.filter(col("count") >= min_count).toArrow().sort_by("pair")
        # Prepend the sentinel -1, which matches no pair, so the arrays are never empty.
        common = [np.insert(column.to_numpy(), 0, -1) for column in common.columns]
        score_batch = partial(_score_common_pairs, spark.sparkContext.broadcast(common))
        with workspace(spark):
            scored = materialize(self._map(score_batch, _SCORE_SCHEMA), "link-scores")
            rare_links = scored.select("row", explode("rare").alias("pair")).join(
                counts.filter(f"count < {min_count}"), "pair"
            )
            rare_scores = rare_links.groupBy("row").agg(
                count_if("is_best").alias("more_best"), F.sum("count").alias("more")
            )
            total_exprs = (
                "n_best + zeroifnull(more_best) AS n_best",
                "count_sum + zeroifnull(more) AS count_sum",
            )
            return checkpoint(
                scored.join(rare_scores, "row", "left").selectExpr(
                    "row", "doc_id", *_COUNT_COLUMNS, *total_exprs
                )
            )


def _common_pair_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most `max_pairs` pairs have a count at or above it."""
    histogram = (
        counts.groupBy(length(F.bin("count")).alias("bits")).agg(count("*")).collect()
    )
    return next(
        2**power
        for power in range(63)
        if sum(size for bits, size in histogram if bits > power) <= max_pairs
    )


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    location: str,
    ends_per_piece: int = ENDS_PER_PIECE,
) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and write the alignment to Parquet at `location`.

    Special token strings are treated as plain text. A text has no tokens, and all its counts are zero, if it is null
    or empty or if either tokenizer cannot encode it losslessly. Every row is a separate document, including duplicate
    rows and rows with a null or shared id. Other columns are ignored, and empty input produces an empty alignment.
    """
    if ends_per_piece < 1:
        raise ValueError("A piece merges at least one token end")
    aligned = map_text_batches(
        select_texts(docs),
        partial(_align_batch, tokenizers, ends_per_piece),
        _ALIGNMENT_SCHEMA,
    )
    numbered = aligned.select(monotonically_increasing_id().alias("row"), "*")
    with drafted(docs.sparkSession, location) as staging_path:
        # Token ids compress poorly without entropy coding, and small row groups limit writer and reader memory.
        numbered.write.option("parquet.block.size", 2**25).parquet(
            staging_path, compression="zstd"
        )
    return Alignment(
        docs.sparkSession.read.schema(numbered.schema).parquet(location), tokenizers
    )

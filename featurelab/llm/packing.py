"""Pack documents into training sequences so that adjacent documents cover similar topics.

Each document's hashed token counts are randomly projected to a few dimensions, and the documents are range-sorted by
their Hilbert curve index in that space. Their token ids are concatenated in this order and split into sequences, so
only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from featurelab.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    materialize,
)
from featurelab.llm.hilbert import hilbert_keys
from featurelab.llm.tokens import IDS_PER_BATCH, Vocabulary, ids_to_binary
from featurelab.llm.words import (
    find_run_starts,
    map_text_batches,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from featurelab.operators.joins import attach
from featurelab.operators.ordering import slice_offsets, assign_sorted_slices

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = f"{DOC_KEY_SCHEMA}, curve bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Sort key settings: tokens are hashed into `buckets` and projected onto a grid with `2**bits` cells per side."""

    buckets: int = 512
    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each segment of token ids. Segments must be non-empty."""
        id_to_bucket = (
            mix64(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % self.buckets
        ).astype(np.intp)
        counts = [
            np.bincount(id_to_bucket[ids[start:end]], minlength=self.buckets)
            for start, end in pairwise(offsets)
        ]
        # Square roots of relative frequencies give unit vectors and keep the most frequent tokens from dominating.
        vectors = np.sqrt(counts / np.diff(offsets)[:, None])
        points = vectors @ np.random.default_rng(self.seed).standard_normal(
            (self.buckets, self.dimensions)
        )
        return hilbert_keys((2**self.bits - 1) / (1 + np.exp(-1.7 * points)), self.bits)


def _encode(
    vocabulary: Vocabulary, curve: HilbertCurveConfig, rows: pa.RecordBatch
) -> dict:
    ids, offsets = vocabulary.encode(rows["text"])
    encoded = {
        "curve": curve.keys(ids, offsets),
        "doc_tokens": np.diff(offsets),
        "ids": ids_to_binary(ids, offsets),
    }
    return {column: rows[column] for column in DOC_KEY} | encoded


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Return the number of tokens before each `row` in curve order. The token ids are left out of the sort."""
    sliced = assign_sorted_slices(encoded.drop("ids"), ["curve", *DOC_KEY, "row"])
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("_slice").orderBy("_row")
    )
    with_offsets = sliced.join(
        slice_offsets(sliced, weight=col("doc_tokens")), "_slice"
    )
    return with_offsets.select(
        "row", (col("_before") + running_total - col("doc_tokens")).alias("position")
    )


def _split_into_pieces(
    id_type: np.dtype, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["doc_tokens"].to_numpy()
        for start, end in pairwise(
            [
                *find_run_starts(sizes_to_offsets(sizes)[:-1] // IDS_PER_BATCH),
                len(batch),
            ]
        ):
            rows = batch[start:end]
            doc_sizes = sizes[start:end]
            doc_starts = rows["position"].to_numpy()
            doc_ids = rows["place"].to_numpy()
            n_pieces = (doc_starts + doc_sizes - 1) // length - doc_starts // length + 1
            doc_idx = np.repeat(np.arange(len(rows)), n_pieces)
            sequence_ids = concat_ranges(doc_starts // length, n_pieces)
            piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
            piece_lengths = (
                np.minimum(
                    (doc_starts + doc_sizes)[doc_idx], (sequence_ids + 1) * length
                )
                - piece_starts
            )
            ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(
                        doc_ids[doc_idx], mask=rows["version"].to_numpy()[doc_idx] >= 0
                    ),
                    "start": piece_starts - doc_starts[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": doc_sizes[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts - sequence_ids * length,
                    "ids": ids_to_binary(ids, sizes_to_offsets(piece_lengths)),
                }
            )


def pack_along_curve(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
) -> DataFrame:
    """Split all documents into pieces that fill sequences of `length` tokens without gaps.

    Returns per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its `sequence_id`
    and `offset` in that sequence, and its `ids` as little-endian unsigned 32-bit integers. A null or empty text encodes
    to just the end-of-text token. Every row is packed, including duplicates. Ties on the curve are broken by `doc_id`,
    nulls last, which also lets the range sort split any number of copies across partitions.
    """
    if length < 1:
        raise ValueError("A sequence has at least one id")
    encoded = map_text_batches(
        select_keyed_texts(docs), partial(_encode, vocabulary, curve), _ENCODED_SCHEMA
    )
    encoded = materialize(
        encoded.withColumn("row", monotonically_increasing_id()), "token-ids"
    )
    return attach(encoded, _compute_token_offsets(encoded), ["row"]).mapInArrow(
        partial(_split_into_pieces, vocabulary.id_type, length), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its pieces' `doc_ids` and `offsets`, and the padded `ids`.

    A sequence is padded to `length`, unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    n_tokens = col("n_tokens")
    n_bytes = (4 * when(bit_count(n_tokens) == 1, n_tokens).otherwise(length)).cast(
        "int"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            n_tokens,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(ids, n_bytes, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )

"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Documents with the same word sequence are treated as one item. LSH banding of an item's MinHash values determines its
buckets; after that only the low bits of each value are kept, packed into a few integers. Candidate pairs are
prefiltered by counting matching bits, and those that may meet the threshold are verified on their full shingle sets,
so there are no false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from featurelab.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    bind_once,
    doc_id_from_key,
    select_keyed_texts,
    restore_columns,
    materialize,
    join_doc_results,
    split_words,
    workspace,
)
from featurelab.llm.linking import (
    JaccardMeasure,
    with_component_min,
    join_pair_attributes,
    find_similar_components,
)
from featurelab.llm.words import (
    WordBatch,
    combine_hashes,
    map_text_batches,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
)
from featurelab.operators.joins import attach
from featurelab.runtime import checkpoint

# A pair is still verified if its estimated similarity is at most this many standard deviations below the threshold.
SCREEN_DEVIATIONS = 5.5

_SIGNATURE_SCHEMA = f"{DOC_KEY_SCHEMA}, id bigint, check bigint, n_shingles bigint, buckets array<bigint>, bits array<bigint>"


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings. With the defaults, a pair at the threshold has a 1 in 190,000 chance of sharing no bucket."""

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    rows: int = 4
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of each minimum, and a multiple of 64 bits in all"
            )

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values per document."""
        return self.bands * self.rows

    def minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per segment of shingle hashes, rehashed so that the low bits are uniform."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.n_hashes, dtype=np.uint64
            )
            | 1
        )
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return combine_hashes(minhashes, np.arange(self.n_hashes))

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of MinHash values into 64-bit integers."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minhashes & (2**self.bits - 1)).reshape(
            len(minhashes), self.n_hashes // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two packed signatures, correcting for bits that match by chance."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))
        n_mismatches = lit(0)
        for index in range(self.n_hashes * self.bits // 64):
            any_diff = diff_bits = a[index].bitwiseXOR(b[index])
            for shift in range(1, self.bits):
                any_diff = any_diff.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            n_mismatches += bit_count(any_diff.bitwiseAND(mask))
        return 1 - n_mismatches / (self.n_hashes * (1 - 2.0**-self.bits))

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is worth verifying."""
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - self.threshold) * p_no_collision
        return (
            self.threshold
            - SCREEN_DEVIATIONS
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.n_hashes)
            / p_no_collision
        )


def _compute_signatures(settings: NearDedupConfig, rows: pa.RecordBatch) -> dict:
    words = WordBatch(pc.ascii_lower(rows["text"]))
    hashes = words.names()
    has_words = words.counts > 0
    # Fingerprint each document with two independent hashes of its whole word sequence.
    positional = combine_hashes(hashes, concat_ranges(0, words.counts))
    doc_hashes = np.zeros((2, len(rows)), np.uint64)
    doc_hashes[:, has_words] = [
        np.add.reduceat(x, words.bounds[:-1][has_words])
        for x in (positional, combine_hashes(positional, hashes))
    ]
    ngrams = hash_ngrams(hashes, settings.shingle_words)
    doc_shingles = [
        (
            np.sort(ngrams[start : start + n - settings.shingle_words + 1])
            if n >= settings.shingle_words
            else doc_hash[None]
        )
        for start, n, doc_hash in zip(
            words.bounds[:-1][has_words],
            words.counts[has_words],
            doc_hashes[0, has_words],
            strict=True,
        )
    ]
    n_shingles = np.zeros(len(rows), np.int64)
    n_shingles[has_words] = [
        1 + np.count_nonzero(shingles[1:] != shingles[:-1]) for shingles in doc_shingles
    ]
    minhashes = settings.minima(
        np.concatenate([hashes[:0], *doc_shingles]),
        sizes_to_offsets([*map(len, doc_shingles)])[:-1],
    )
    buckets = minhashes.reshape(len(minhashes), settings.bands, settings.rows).sum(
        axis=2
    )

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_words * matrix.shape[1]), matrix.ravel().view(np.int64)
        )

    return {column: rows[column] for column in DOC_KEY} | {
        "id": doc_hashes[0].view(np.int64),
        "check": doc_hashes[1].view(np.int64),
        "n_shingles": n_shingles,
        "buckets": to_list_array(buckets),
        "bits": to_list_array(settings.pack(minhashes)),
    }


def _lowercase_texts(rows: pa.RecordBatch) -> dict:
    return {"id": rows["id"], "text": pc.ascii_lower(rows["text"])}


def _hash_shingles(n: int, text: Column) -> Column:
    def hash_word_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - n, lit(0)))
        return transform(
            starts, lambda start: xxhash64(*(get(words, start + k) for k in range(n)))
        )

    return bind_once(split_words(text), hash_word_ngrams)


def _find_components(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return each row's `DOC_KEY`, `n_shingles` and `first`, the smallest key in its component (null for singletons)."""
    texts = select_keyed_texts(docs)
    signatures = materialize(
        map_text_batches(
            texts, partial(_compute_signatures, settings), _SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    items = materialize(
        signatures.filter("n_shingles > 0").dropDuplicates(["id"]),
        "distinct-signatures",
    )

    def load_texts(ids: DataFrame) -> DataFrame:
        keys = items.join(ids, "id", "left_semi").select(*DOC_KEY, "id")
        candidate_texts = (
            attach(texts, keys, DOC_KEY, "inner")
            .select("id", "text")
            .dropDuplicates(["id"])
        )
        return map_text_batches(
            candidate_texts, _lowercase_texts, "id bigint, text string"
        )

    def prefilter(pairs: DataFrame) -> DataFrame:
        estimate = settings.estimate(col("bits_a"), col("bits_b"))
        return (
            join_pair_attributes(pairs, items, "bits")
            .filter(estimate >= settings.lowest_estimate)
            .select("a", "b")
        )

    measure = JaccardMeasure(
        partial(_hash_shingles, settings.shingle_words), settings.threshold
    )
    forest = find_similar_components(items, load_texts, measure, prefilter)
    return with_component_min(
        signatures.select(*DOC_KEY, "n_shingles", "id", "check"),
        forest,
        DOC_KEY,
        col("n_shingles") > 0,
    )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or transitively.

    Returns per row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its group) and `kept` (whether that
    is the row's own id). Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a
    null or blank text has none and is never linked. Null ids sort last, and rows that share an id are grouped
    independently, each by its own text.
    """
    doc_id = doc_id_from_key(struct(*DOC_KEY))
    component_id = doc_id_from_key(coalesce("first", struct(*DOC_KEY)))
    with workspace(docs.sparkSession):
        components = checkpoint(_find_components(docs, settings))
    return components.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, and identical rows are deduplicated.
    Texts without words belong to no group and are all kept.
    """
    is_duplicate = (struct(*DOC_KEY) != col("first")).alias("later")
    with workspace(docs.sparkSession):
        grouped = _find_components(docs, settings).filter(col("first").isNotNull())
        flagged = join_doc_results(
            docs,
            grouped.groupBy(*DOC_KEY, is_duplicate)
            .count()
            .filter("later OR count > 1")
            .drop("count"),
        )
    deduped_firsts = flagged.filter("NOT later").dropDuplicates(DOC_KEY)
    return restore_columns(
        flagged.filter("later IS NULL").unionByName(deduped_firsts), docs
    )

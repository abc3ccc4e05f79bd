"""Detect exact and edited copies of benchmark items in training documents.

1. Select each item's rare n-grams as seeds. Rarity is measured within the benchmark only: an excerpt may be common in
   the corpus precisely because it leaked, whereas a phrase shared by many items identifies none of them. An excerpt
   with no rare n-gram falls back to its rarest longer n-gram, so every excerpt long enough to match has a seed.
2. Join the corpus n-grams to the seeds. Hits that imply a similar item start offset form one candidate passage.
3. Align each passage with its item using word-level Smith-Waterman, which tolerates substitutions, insertions and
   deletions.

A fixed-size, single-hash Bloom filter discards most n-grams before the shuffle. The benchmark itself is broadcast only
when it is small, so it can be of any size. All matching ignores case and punctuation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from featurelab.arrow_columns import extend_schema
from featurelab.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    restore_columns,
    materialize,
    text_or_empty,
    join_doc_results,
    workspace,
)
from featurelab.llm.words import (
    WordBatch,
    map_text_batches,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
)
from featurelab.operators.joins import attach
from featurelab.runtime import spread

FILTER_BITS = 26
# Passage words per vectorized alignment block; small enough to keep the working arrays in the CPU cache.
BLOCK_WORDS = 2**14
# Word bytes are ASCII alphanumerics and all non-ASCII bytes; Unicode punctuation is replaced with spaces beforehand.
_WORD_BYTE_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_UNICODE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}\x{feff}]"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seeding, scoring and threshold settings for contamination detection.

    An item is detected when its alignment scores at least `min_similarity` times the score of an exact copy, and at
    least the score of `min_words` matches. The score of `enough_words` matches is sufficient for items of any length.

    An n-gram of length `seed_words` is rare if it occurs in at most `rare_items` items. The longer fallback seeds have
    length `min_words`.
    """

    seed_words: int = 3
    rare_items: int = 4
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_words(self, item_words: Column) -> Column:
        """Return the word matches required to detect an item of this length; very short items must match in full."""
        threshold = greatest(item_words * self.min_similarity, lit(self.min_words))
        return least(threshold, lit(self.enough_words), item_words)


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, settings: DecontaminationConfig
) -> np.ndarray:
    """Return the score of the best local alignment and its start and end offsets in the passage.

    For 2-D inputs with one item and one passage per row, align all pairs at once and return one row per pair.
    """
    # Each cell packs its score and its alignment's start offset into one integer: score * scale + start.
    scale = passage.shape[-1] + 1
    start_offsets = np.arange(scale)
    gap_penalties = settings.gap * scale * start_offsets
    row = best = np.broadcast_to(start_offsets, (*passage.shape[:-1], scale))
    for word in item.T[..., None]:
        cells = np.maximum(row + settings.gap * scale, start_offsets)
        diagonal = row[..., :-1] + np.where(
            passage == word, settings.match * scale, settings.mismatch * scale
        )
        np.maximum(cells[..., 1:], diagonal, out=cells[..., 1:])
        row = np.maximum.accumulate(cells - gap_penalties, axis=-1) + gap_penalties
        best = np.maximum(best, row)
    end = np.argmax(best // scale, axis=-1, keepdims=True)
    return np.concatenate(
        [*divmod(np.take_along_axis(best, end, -1), scale), end], axis=-1
    )


def _pad_sequences(sequences: pa.Array) -> np.ndarray:
    """Zero-pad word sequences into a matrix. Padding matches no word, so it cannot improve an alignment."""
    sizes = pc.list_value_length(sequences).to_numpy()
    padded = np.zeros((len(sequences), sizes.max()), np.int64)
    padded[np.arange(sizes.max()) < sizes[:, None]] = sequences.flatten().to_numpy()
    return padded


def align_pairs(
    items: pa.Array, passages: pa.Array, settings: DecontaminationConfig
) -> pa.Array:
    """Run `smith_waterman` on each item-passage pair, in blocks bucketed by length."""
    buckets = defaultdict(list)
    alignments = np.zeros((len(items), 3), np.int32)
    sizes = zip(
        *(
            pc.list_value_length(sequences).to_pylist()
            for sequences in (items, passages)
        ),
        strict=True,
    )
    for pair_index, (item_words, passage_words) in enumerate(sizes):
        buckets[item_words, passage_words.bit_length()].append(pair_index)
    for (_, length_bits), pair_indices in buckets.items():
        for block in map(
            np.array, batched(pair_indices, max(1, BLOCK_WORDS >> length_bits))
        ):
            alignments[block] = smith_waterman(
                _pad_sequences(items.take(block)),
                _pad_sequences(passages.take(block)),
                settings,
            )
    return pa.FixedSizeListArray.from_arrays(alignments.ravel(), 3).cast(
        pa.list_(pa.int32())
    )


def _words(texts: pa.Array) -> WordBatch:
    return WordBatch(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        _WORD_BYTE_MASK,
    )


def _build_bit_filter(hashes_df: DataFrame) -> Broadcast:
    """Build and broadcast a bitset of fixed size `2**FILTER_BITS`, indexed by the high bits of each `name` hash."""
    slots = hashes_df.select(
        shiftrightunsigned("name", 64 - FILTER_BITS).cast("int").alias("slot")
    )
    cells = slots.groupBy(shiftright("slot", 6).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
    )
    nonzero_cells = cells.toArrow()
    bitset = np.zeros(2**FILTER_BITS // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _might_contain(bit_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> (64 - FILTER_BITS)
    return (bit_filter.value[(slots >> 6).view(np.int64)] >> (slots & 63) & 1).astype(
        bool
    )


def _hash_item_words(rows: pa.RecordBatch) -> dict:
    words = _words(rows["text"])
    return {
        "item_id": rows["item_id"],
        "words": pa.ListArray.from_arrays(words.bounds, words.names().view(np.int64)),
    }


def _hash_item_ngrams(
    lengths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, n in ((batch, n) for batch in batches for n in lengths):
        sizes = pc.list_value_length(items["words"]).to_numpy()
        ngram_counts = np.maximum(sizes - n + 1, 0)
        item_index = np.repeat(np.arange(len(items)), ngram_counts)
        position = concat_ranges(0, ngram_counts)
        hashes = hash_ngrams(items["words"].flatten().to_numpy().view(np.uint64), n)[
            sizes_to_offsets(sizes)[item_index] + position
        ]
        yield pa.record_batch(
            {
                "item": items["item"].take(item_index),
                "item_words": sizes[item_index],
                "length": np.full(len(item_index), n, np.int32),
                "item_position": position.astype(np.int32),
                "name": hashes.view(np.int64),
            }
        )


def _select_seeds(items: DataFrame, settings: DecontaminationConfig) -> DataFrame:
    """Return the hash (`name`), `length` and `item_position` of each item's seed n-grams."""
    lengths = sorted(
        {settings.seed_words, max(settings.seed_words, settings.min_words)}
    )
    schema = "item bigint, item_words int, length int, item_position int, name bigint"
    ngrams = materialize(
        items.mapInArrow(partial(_hash_item_ngrams, lengths), schema), "item-ngrams"
    )
    with_counts = attach(
        ngrams,
        ngrams.groupBy("name").agg(count_distinct("item").alias("holders")),
        ["name"],
    )
    is_rare = (col("length") == settings.seed_words) & (
        col("holders") <= settings.rare_items
    )
    rarity_key = struct(
        when(is_rare, 0).otherwise(col("holders")), -col("length"), *ngrams.columns[2:]
    )
    ngram_structs = (
        when(col("length") == n, struct("item_position", rarity_key.alias("gram")))
        for n in lengths
    )
    sorted_ngrams = (
        sort_array(collect_list(ngram))["gram"].alias(f"grams_{n}")
        for n, ngram in zip(lengths, ngram_structs)
    )
    excerpt_length = ceil(settings.needed_words(col("item_words"))).cast("int")

    def select_rarest_ngram(start: Column) -> Column:
        candidates = (
            F.slice(f"grams_{n}", start, greatest(excerpt_length - n + 1, lit(0)))
            for n in lengths
        )
        return array_min(concat(*candidates))

    rarest_per_excerpt = transform(
        sequence(lit(1), col("item_words") - excerpt_length + 1), select_rarest_ngram
    )
    excerpt_seeds = (
        with_counts.groupBy("item", "item_words")
        .agg(*sorted_ngrams)
        .select("item", "item_words", inline(rarest_per_excerpt))
    )
    return (
        with_counts.filter(is_rare)
        .select(*ngrams.columns)
        .union(excerpt_seeds.select(*ngrams.columns))
        .distinct()
    )


def _find_seed_hits(
    lengths: Sequence[int], seeds: Broadcast, rows: pa.RecordBatch
) -> dict:
    words = _words(rows["text"])
    hits = [np.zeros((3, 0), np.int64)]
    word_hashes = words.names()
    for n in lengths:
        ngram_hashes = hash_ngrams(word_hashes, n)
        start = np.flatnonzero(_might_contain(seeds, ngram_hashes))
        doc_index = np.searchsorted(words.bounds, start, "right") - 1
        start, doc_index = (
            values[start + n <= words.bounds[doc_index + 1]]
            for values in (start, doc_index)
        )
        hits.append(
            [
                doc_index,
                start - words.bounds[doc_index],
                ngram_hashes[start].view(np.int64),
            ]
        )
    doc_index, position, hit_hashes = np.concatenate(hits, axis=1)
    return {column: rows[column].take(doc_index) for column in DOC_KEY} | {
        "position": position,
        "name": hit_hashes,
    }


def _extract_passages(rows: pa.RecordBatch) -> dict:
    words = _words(rows["text"])
    spans = rows["marked"].flatten()
    doc_index = pc.list_parent_indices(rows["marked"]).to_numpy()
    start, end = (
        np.clip(spans.field(name).to_numpy(), 0, words.counts[doc_index])
        for name in ("start", "end")
    )
    word_hashes = words.names()[
        concat_ranges(words.bounds[doc_index] + start, end - start)
    ].view(np.int64)
    passage = pa.ListArray.from_arrays(sizes_to_offsets(end - start), word_hashes)
    passage_columns = {"item": spans.field("item"), "start": start, "passage": passage}
    return {
        column: rows[column].take(doc_index) for column in DOC_KEY
    } | passage_columns


def _passages(
    texts: DataFrame, seeds: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Extract a candidate passage per group of seed hits: the item's span, plus half its length on each side."""
    find_hits = partial(
        _find_seed_hits,
        [n for (n,) in seeds.select("length").distinct().collect()],
        _build_bit_filter(seeds),
    )
    hits = materialize(
        map_text_batches(
            texts, find_hits, f"{DOC_KEY_SCHEMA}, position int, name bigint"
        ),
        "hits",
    )
    hits = attach(hits, seeds, ["name"], "inner")
    item_start = col("position") - col("item_position")
    n_words = col("item_words")
    margin = shiftright(n_words, 1)
    spans = (
        hits.groupBy(*DOC_KEY, "item", "item_words", floor(item_start / n_words))
        .agg(
            (F.min(item_start) - margin).alias("start"),
            (F.max(item_start) + n_words + margin).alias("end"),
        )
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("item", "start", "end")).alias("marked"))
    )
    schema = f"{DOC_KEY_SCHEMA}, item bigint, start int, passage array<bigint>"
    return map_text_batches(
        attach(texts, spans, DOC_KEY, "inner"), _extract_passages, schema
    )


def _align_batches(
    settings: DecontaminationConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alignments = align_pairs(batch["words"], batch["passage"], settings)
        yield batch.drop_columns(["words", "passage"]).append_column(
            "found", alignments
        )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return the `leaks` of each contaminated document: the best alignment per matched item, highest score first."""
    texts = select_keyed_texts(docs)
    item_texts = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = map_text_batches(
        item_texts, _hash_item_words, "item_id bigint, words array<bigint>"
    )
    items = (
        items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )
    items = materialize(items, "benchmark-items")
    seeds = materialize(_select_seeds(items, settings), "seeds")
    passages = spread(
        materialize(_passages(texts, seeds, settings), "seeded-passages"), *DOC_KEY
    )
    pairs = attach(passages, items, ["item"]).withColumn("item_words", size("words"))
    schema = extend_schema(pairs.drop("words", "passage"), "found array<int>")
    aligned = pairs.mapInArrow(partial(_align_batches, settings), schema)
    score, start, end = (col("found")[k] for k in range(3))
    leak = struct(
        score.alias("score"),
        (score / (settings.match * col("item_words"))).alias("similarity"),
        "item_id",
        (col("start") + start).alias("start"),
        (col("start") + end).alias("end"),
    )
    best_leak = F.max(
        when(score >= settings.match * settings.needed_words(col("item_words")), leak)
    ).alias("leak")
    item_leaks = (
        aligned.groupBy(*DOC_KEY, "item").agg(best_leak).filter(col("leak").isNotNull())
    )
    return item_leaks.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("leak"), asc=False).alias("leaks")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Check every document for matches with the benchmark items (`item_id`, `text`).

    Returns `doc_id`, `contaminated` and `leaks` (highest score first) for each row. Each leak has the alignment
    `score`, its `similarity` to an exact copy, the `item_id`, and zero-based `start` and `end` word offsets in the
    document.

    Null and empty texts are never contaminated, and an empty benchmark matches nothing. Items shorter than a seed are
    never detected, and items with identical words are deduplicated to the smallest id. Rows with null or duplicate ids
    are checked like any other. Leaks with equal score and similarity are ordered by descending item id.
    """
    with workspace(docs.sparkSession):
        results = join_doc_results(docs, _find_leaks(docs, benchmark, settings))
    leaks = coalesce("leaks", array().cast(results.schema["leaks"].dataType))
    return results.select(
        "doc_id", col("leaks").isNotNull().alias("contaminated"), leaks.alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    with workspace(docs.sparkSession):
        return restore_columns(
            join_doc_results(docs, _find_leaks(docs, benchmark, settings)).filter(
                isnull("leaks")
            ),
            docs,
        )

"""Substring deduplication: remove long passages that also occur in an earlier document.

1. Recompression assigns each window of words a high-level anchor symbol that identical windows always share.
   Consecutive windows with the same anchor form a passage, and only passages are shuffled.
2. A symbol that occurs in multiple documents marks its passages as duplicate candidates.
3. Among a symbol's passages, later copies of a whole passage are flagged as duplicates immediately. Only the first
   copy of each variant is then compared window by window to find the exact boundaries of the duplicates.

Passages and windows are considered equal when both their symbol and a 64-bit hash of all their words match. Each is
compared only with the minimum id in its group, so heavily duplicated text needs no pairwise comparisons.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from featurelab.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    bind_once,
    computed_once,
    select_keyed_texts,
    materialize,
    text_or_empty,
    join_doc_results,
    workspace,
)
from featurelab.llm.recompression import find_anchor_symbols
from featurelab.llm.words import (
    WordBatch,
    find_run_starts,
    combine_hashes,
    map_text_batches,
    hash_ngrams,
    concat_ranges,
)
from featurelab.operators.joins import attach

WINDOW_WORDS = 50

_PASSAGE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, n_windows int, symbol bigint, name bigint"
)


def _build_passages(
    rows: pa.RecordBatch,
    words: WordBatch,
    doc_idx: np.ndarray,
    start: np.ndarray,
    **columns,
) -> dict:
    signed = {name: values.view(np.int64) for name, values in columns.items()}
    return (
        {name: rows[name].take(doc_idx) for name in DOC_KEY}
        | {"start": start - words.bounds[doc_idx]}
        | signed
    )


def _passages(window: int, rows: pa.RecordBatch) -> dict:
    words = WordBatch(rows["text"])
    word_hashes, (doc_idx, start) = words.names(), words.ngram_starts(window)
    symbol = find_anchor_symbols(word_hashes, window)[start]
    run_starts = find_run_starts(doc_idx, symbol)
    n_windows = np.diff(run_starts, append=len(start))
    hashes = np.add.reduceat(
        combine_hashes(
            hash_ngrams(word_hashes, window)[start], concat_ranges(0, n_windows)
        ),
        run_starts,
    )
    return _build_passages(
        rows,
        words,
        doc_idx[run_starts],
        start[run_starts],
        n_windows=n_windows,
        symbol=symbol[run_starts],
        name=hashes,
    )


def _expand_windows(window: int, rows: pa.RecordBatch) -> dict:
    """Expand each text's `passages` into windows. Consecutive identical windows (e.g. a repeated word) share a row."""
    words = WordBatch(rows["text"])
    passages = rows["passages"].flatten()
    word_hashes = words.names()
    sizes = passages.field("n_windows").to_numpy()
    doc_idx = np.repeat(pc.list_parent_indices(rows["passages"]).to_numpy(), sizes)
    start = words.bounds[doc_idx] + concat_ranges(
        passages.field("start").to_numpy(), sizes
    )
    hashes = hash_ngrams(word_hashes, window)[start]
    run_starts = find_run_starts(doc_idx, hashes, start - np.arange(len(start)))
    n_windows = np.diff(run_starts, append=len(start))
    symbol = find_anchor_symbols(word_hashes, window)[start[run_starts]]
    return _build_passages(
        rows,
        words,
        doc_idx[run_starts],
        start[run_starts],
        n_windows=n_windows,
        symbol=symbol,
        name=hashes[run_starts],
    )


def _find_cross_document_groups(
    rows: DataFrame, group_cols: list[str], agg_expr: Column
) -> DataFrame:
    has_multiple_docs = (F.min("place") < F.max("place")).alias("several")
    return (
        rows.groupBy(*group_cols)
        .agg(has_multiple_docs, agg_expr)
        .filter("several")
        .drop("several")
    )


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    dedup_keys = ["symbol", "name"]
    earliest = _find_cross_document_groups(
        rows, dedup_keys, F.min("place").alias("earliest")
    )
    return attach(rows, earliest, dedup_keys).withColumn(
        "repeat", col("place") > coalesce("earliest", "place")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans. Both their starts and their ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges covered by each document's duplicate windows."""
    passages = materialize(
        map_text_batches(texts, partial(_passages, window), _PASSAGE_SCHEMA), "passages"
    )
    shared_symbols = _find_cross_document_groups(
        passages, ["symbol"], (F.min("name") < F.max("name")).alias("varies")
    )
    candidates = _flag_duplicates(
        materialize(
            attach(passages, shared_symbols, ["symbol"], "inner"), "suspect-passages"
        )
    )
    passage_set = collect_set(struct("start", "n_windows")).alias("passages")
    unresolved = attach(
        texts,
        candidates.filter("varies AND NOT repeat").groupBy(*DOC_KEY).agg(passage_set),
        DOC_KEY,
        "inner",
    )
    windows = materialize(
        map_text_batches(unresolved, partial(_expand_windows, window), _PASSAGE_SCHEMA),
        "suspect-windows",
    )
    duplicates = (
        candidates.drop("varies")
        .unionByName(_flag_duplicates(windows))
        .filter("repeat")
    )
    span = struct(
        "start", (col("start") + col("n_windows") + (window - 1)).alias("end")
    )
    doc_spans = duplicates.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))
    return doc_spans.withColumn("spans", bind_once(sort_array("spans"), _merge_spans))


def _complement_spans(spans: Column, n_words: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], n_words)
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap.start < gap.end)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns, for each row: `doc_id`, the remaining `text`, the input's `n_words`, `n_removed`, and the `removed` word
    ranges (zero-based, end-exclusive). Each word is removed together with its trailing whitespace.

    Windows are compared on the original input. Duplicates within a document are kept, as are duplicates between rows
    with the same id, since neither is earlier. Null ids sort last. A text with nothing to remove, such as a null,
    empty or short one, is returned unchanged.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    with workspace(docs.sparkSession):
        with_spans = join_doc_results(
            docs, _find_repeated_spans(select_keyed_texts(docs), window)
        )
    spans = coalesce("spans", array().cast(with_spans.schema["spans"].dataType))
    with_words = computed_once(
        with_spans, words=regexp_extract_all(text_or_empty(), lit(r"\S+\s*"), 0)
    )
    n_words = size("words")
    retained_spans = _complement_spans(spans, n_words)
    retained_words = flatten(
        transform(
            retained_spans,
            lambda span: F.slice("words", span.start + 1, span.end - span.start),
        )
    )
    return computed_once(
        with_words, left=when(col("spans").isNotNull(), retained_words)
    ).select(
        "doc_id",
        coalesce(array_join("left", ""), "text").alias("text"),
        n_words.cast("bigint").alias("n_words"),
        coalesce(n_words - array_size("left"), lit(0))
        .cast("bigint")
        .alias("n_removed"),
        _complement_spans(retained_spans, n_words).alias("removed"),
    )

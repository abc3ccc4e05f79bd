"""Corpus-wide removal of exact and near-duplicate lines using MinHash LSH.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH bucket are verified by
exact Jaccard similarity, union-find merges the verified pairs, and the first line of each connected component is kept.
The search shuffles only signatures and candidate texts, and uses only built-in DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    encode,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from featurelab.llm.documents import (
    DOC_KEY,
    bind_once,
    computed_once,
    key_columns,
    restore_columns,
    materialize,
    text_or_empty,
    join_doc_results,
    workspace,
)
from featurelab.llm.linking import (
    JaccardMeasure,
    with_component_min,
    find_similar_components,
)
from featurelab.llm.repeated_hashes import find_repeated_hashes
from featurelab.operators.joins import attach

# Shingles are batched to amortize the aggregation's per-row cost of looking up and updating a line's MinHash values.
# Must be a power of two, so that a shingle's offset can be combined with the row's start by bitwise OR, not addition.
SHINGLES_PER_ROW = 16
# A hash orders shingles by its leading bits, so a left shift gives a new permutation. Adjacent permutations are
# correlated, so they alternate between min and max and go to different bands; otherwise dissimilar lines would collide.
BITS_PER_ORDER, ORDERS_PER_HASH = 3, 14


@dataclass(frozen=True)
class LineDedupConfig:
    """MinHash LSH settings. With the defaults, candidate recall is 99% at the threshold and nearly 100% at 0.9."""

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the hash of its text as `id`."""
    sort_key, version = key_columns()
    keyed_docs = computed_once(
        docs.select("doc_id", sort_key, text_or_empty().alias("text")), version=version
    )
    lines = keyed_docs.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    # Checking the first character almost always short-circuits, which avoids decoding the line for the regex.
    not_blank = (F.ascii("text") > ord(" ")) | col("text").rlike(r"\S")
    return computed_once(lines.filter(not_blank), id=xxhash64("text"))


def _encode_code_points(line: Column) -> Column:
    """Encode a line as fixed-width UTF-32, so that shingles can be sliced by byte offset without scanning."""
    return encode(line, "UTF-32")


def _last_shingle_start(n: int, code_points: Column) -> Column:
    return greatest(octet_length(code_points) - (4 * n - 1), lit(1))


def _hash_shingles(n: int, line: Column) -> Column:
    def hash_encoded(code_points: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(n, code_points), lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(code_points, start, 4 * n))
        )

    return bind_once(_encode_code_points(line), hash_encoded)


def _minhash_value(number: int) -> Column:
    """Return the aggregate for permutation `number`: the min or max of a left-shifted hash over a line's shingles."""
    hash_index, step = divmod(number, ORDERS_PER_HASH)
    values = ", ".join(
        f"shiftleft(hash_{k}_{hash_index}, {BITS_PER_ORDER * step})"
        for k in range(SHINGLES_PER_ROW)
    )
    return expr(f"max(greatest({values}))" if step % 2 else f"min(least({values}))")


def _compute_signatures(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per line `id`, with its LSH `buckets` (one per band) and its occurrence count as `copies`.

    Per-shingle work uses only hashes and bitwise operations, because overflow-checked arithmetic is much slower.
    """
    n = config.shingle_chars
    seed = lit(config.seed)
    slots = range(SHINGLES_PER_ROW)
    last_start = col("last")
    distinct = lines.groupBy("id").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    encoded = computed_once(distinct, code_points=_encode_code_points(col("text")))
    starts = explode(sequence(lit(1), last_start, lit(4 * SHINGLES_PER_ROW)))
    shingles = (
        substring(
            "code_points", least(col("start").bitwiseOR(4 * k), last_start), 4 * n
        )
        for k in slots
    )
    rehash_indices = product(
        slots, range(1, math.ceil(config.n_hashes / ORDERS_PER_HASH))
    )
    hashed = (
        computed_once(encoded, last=_last_shingle_start(n, col("code_points")))
        .withColumn("start", starts)
        .select(
            "id",
            "copies",
            *(
                xxhash64(seed, shingle).alias(f"hash_{k}_0")
                for k, shingle in enumerate(shingles)
            ),
        )
        .selectExpr(
            "*",
            *(f"xxhash64(hash_{k}_0 ^ {i}) AS hash_{k}_{i}" for k, i in rehash_indices),
        )
    )
    bands = (
        map(_minhash_value, range(band, config.n_hashes, config.bands))
        for band in range(config.bands)
    )
    return hashed.groupBy("id", "copies").agg(
        array(*(xxhash64(*band) for band in bands)).alias("buckets")
    )


def compute_line_signatures(
    docs: DataFrame, config: LineDedupConfig, counted: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return each line with its position and `id`, and one row per `id` with `buckets` and, if `counted`, `copies`."""
    lines = _explode_lines(docs)
    signatures = _compute_signatures(lines, config)
    return lines.withColumn("check", crc32("text")), (
        signatures if counted else signatures.drop("copies")
    )


def _filter_shared_buckets(signatures: DataFrame, bands: int) -> DataFrame:
    """Return the lines that share at least one bucket with another line, keeping only the shared `buckets`."""
    members = signatures.select("id", explode("buckets").alias("hash"))
    collisions = attach(
        members, find_repeated_hashes(signatures, "buckets", bands), ["hash"], "inner"
    )
    return materialize(
        collisions.groupBy("id").agg(collect_list("hash").alias("buckets")),
        "sharing-lines",
    )


def _find_duplicate_line_numbers(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per document with duplicate lines, listing the line numbers to drop as `removed`."""
    occurrences, signatures = compute_line_signatures(docs, config, counted=True)
    signatures = materialize(signatures, "line-signatures")

    def load_candidate_texts(ids: DataFrame) -> DataFrame:
        # Only exact duplicates and candidates can be removed, so this scan also narrows `occurrences` to those lines.
        nonlocal occurrences
        duplicate_ids = signatures.filter("copies > 1").select(
            "id", lit(False).alias("candidate")
        )
        target_ids = ids.withColumn("candidate", lit(True)).unionByName(duplicate_ids)
        matched = attach(
            occurrences,
            target_ids.groupBy("id").agg(F.max("candidate").alias("candidate")),
            ["id"],
            "inner",
        )
        occurrences = materialize(
            matched.withColumn("text", when(col("candidate"), col("text"))),
            "line-places",
        )
        return (
            occurrences.filter("candidate").select("id", "text").dropDuplicates(["id"])
        )

    measure = JaccardMeasure(
        partial(_hash_shingles, config.shingle_chars), config.threshold
    )
    forest = find_similar_components(
        _filter_shared_buckets(signatures, config.bands), load_candidate_texts, measure
    )
    sort_key = [*DOC_KEY, "line_no"]
    duplicates = with_component_min(occurrences, forest, sort_key, lit(True)).filter(
        struct(*sort_key) != col("first")
    )
    return duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed")
    )


def _remove_duplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return every document with its deduplicated `text` and the `removed` line numbers."""
    with workspace(docs.sparkSession):
        joined = join_doc_results(docs, _find_duplicate_line_numbers(docs, config))
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    remaining_text = array_join(
        transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return computed_once(joined, lines=split(text_or_empty(), "\n")).withColumns(
        {
            "text": coalesce(remaining_text, "text"),
            "n_bytes": octet_length("text"),
            "n_lines": size("lines").cast("bigint"),
            "removed": coalesce("removed", array().cast("array<int>")),
        }
    )


def find_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate directly or transitively similar lines, keeping the first by `doc_id` and line number.

    Returns one row per input row: `doc_id`, the deduplicated `text`, `n_lines` in the input, `n_removed`, and
    `removed`, the zero-based numbers of the removed lines. Lines are split on line feeds and compared without
    normalization; a line shorter than a shingle matches only exact duplicates. Blank lines are always kept. Null and
    empty texts are returned unchanged and count as one line. Null ids sort last, rows with the same id are ordered by
    text hash, and duplicate input rows produce duplicate output rows.
    """
    n_removed = size("removed").cast("bigint").alias("n_removed")
    return _remove_duplicate_lines(docs, config).select(
        "doc_id", "text", "n_lines", n_removed, "removed"
    )


def drop_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    min_words: int = 1,
    min_share: float = 0.0,
) -> DataFrame:
    """Return the documents with all their columns, with `text` deduplicated as in `find_repeated_lines`.

    A document that loses lines is kept only if at least `min_words` words and `min_share` of its bytes remain. A
    near-duplicate document is reduced to its edited lines, which no longer resemble the original, so no downstream
    step would detect it.
    """
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{max(min_words, 1)}}}")
    should_keep = (size("removed") == 0) | (
        has_min_words & (octet_length("text") >= min_share * col("n_bytes"))
    )
    return restore_columns(
        computed_once(_remove_duplicate_lines(docs, config), stays=should_keep).filter(
            "stays"
        ),
        docs,
    )

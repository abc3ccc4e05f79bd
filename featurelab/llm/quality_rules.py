"""Quality filtering by divergence from per-language reference distributions, using built-in DataFrame operations.

Each document is described by two histograms: character class counts, and counts of the language's most frequent
words. Each is compared with the language's reference by Jensen-Shannon distance. The first detects symbol spam,
all-caps text and tables; the second detects keyword lists and degenerate repetition.

Short texts diverge through sampling noise alone, so the thresholds are widened by the expected sampling error, and
the distance checks are skipped when the text or the reference is below a minimum length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from featurelab.llm.documents import (
    bind_once,
    computed_once,
    restore_columns,
    alias_passthrough_columns,
    text_or_empty,
    split_words,
)
from featurelab.operators.joins import LookupTable
from featurelab.operators.ordering import head

# Character classes other than whitespace and non-uppercase letters. Any remaining character counts as a symbol.
MARKED_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，",
}
N_CLASSES = len(MARKED_CLASSES) + 3
COUNTED_SYMBOLS = "[#*$%&|<>]"
# Class proportions are quantized to this many steps before taking the median, to bound the aggregation state.
SHARE_STEPS = 2000


@dataclass(frozen=True)
class DivergenceRules:
    """Quality thresholds.

    Distances use base-2 logarithms and range from 0 to 1. Their thresholds are widened by `chance_factor` times the
    sampling error.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_class_distance: float = 0.15
    max_word_distance: float = 0.2
    chance_factor: float = 2.5
    min_reference_words: int = 2000


def _with_language(docs: DataFrame) -> DataFrame:
    language = (
        text_or_empty("lang") if "lang" in map(str.lower, docs.columns) else lit("")
    )
    return alias_passthrough_columns(docs, "doc_id", "text", "lang").withColumn(
        "language", language
    )


def _with_char_class_counts(docs: DataFrame) -> DataFrame:
    # Strip ASCII spaces and lowercase letters first. This is cheap and leaves little input for the Unicode regexes.
    df = computed_once(
        docs,
        n_chars=length(text_or_empty()),
        unspaced=replace(text_or_empty(), lit(" ")),
    )
    df = computed_once(df, unusual=regexp_replace("unspaced", "[a-z]+", ""))
    n_spaces = (
        octet_length(text_or_empty())
        - octet_length("unspaced")
        + regexp_count("unusual", lit(r"\s"))
    )
    df = computed_once(
        df,
        word_chars=(col("n_chars") - n_spaces).cast("bigint"),
        marked=regexp_replace("unusual", r"[\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+", ""),
    )
    n_marked = length("marked")
    word_chars = col("word_chars")
    patterns = [
        *(f"[^{class_chars}]+" for class_chars in MARKED_CLASSES.values()),
        f"[{''.join(MARKED_CLASSES.values())}]+",
    ]
    counts = [length(regexp_replace("marked", pattern, "")) for pattern in patterns]
    return computed_once(
        df, classes=array(word_chars - n_marked, col("n_chars") - word_chars, *counts)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return bind_once(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return array_append(counts.cast("array<double>"), total - _array_sum(counts))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms, or null if either is empty."""

    def bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q))
            / 2
        )

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(
                    _normalize_counts(counts),
                    _normalize_counts(reference),
                    bin_divergence,
                )
            )
        )
    )


def build_language_references(
    docs: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> DataFrame:
    """Compute `common_words` and both reference histograms per `language`, from documents of the minimum length.

    Class proportions are medians across documents, which makes them robust to a minority of low-quality ones. Null and
    empty language tags are grouped as a single language, as are all rows of a table without `lang`. Ties in word
    frequency are broken by sort order.
    """
    eligible_docs = _with_language(docs).filter(
        col("text").rlike(rf"\A(?:\s*+\S++){{{max(rules.min_words, 1)}}}")
    )
    quantized_shares = [
        F.round(col("classes")[k] / col("n_chars") * SHARE_STEPS).cast("int")
        for k in range(N_CLASSES)
    ]
    class_medians = (
        _with_char_class_counts(eligible_docs)
        .groupBy("language")
        .agg(array(*map(median, quantized_shares)).alias("usual_classes"))
    )
    words = eligible_docs.select("language", explode(split_words("text")).alias("word"))
    word_counts = words.groupBy("language", "word").count()
    # Apply the letters-only check as a weight to avoid predicate pushdown, so it runs once per distinct word.
    weighted_counts = word_counts.withColumn(
        "count", col("count") * col("word").rlike(r"\A[\p{L}\p{M}]+\z").cast("int")
    )
    top_words = head(
        weighted_counts.filter("count > 0"),
        rules.common_words,
        [desc("count"), "word"],
        ["language"],
    )
    sorted_word_counts = sort_array(collect_list(struct("word", "count")))
    return (
        class_medians.join(
            word_counts.groupBy("language").agg(
                F.sum("count").alias("reference_words")
            ),
            "language",
        )
        .join(
            top_words.groupBy("language").agg(sorted_word_counts.alias("common")),
            "language",
            "left",
        )
        .select(
            "language",
            "reference_words",
            "usual_classes",
            col("common.word").alias("common_words"),
            _append_remainder(col("common.count"), col("reference_words")).alias(
                "usual_words"
            ),
        )
    )


def _with_candidate_trigrams(hashed_docs: DataFrame) -> DataFrame:
    """Add a sorted array of the word trigrams whose hash occurs more than once.

    Sorting the integer hashes first avoids most string comparisons.
    """
    word_hashes = col("codes")
    sort_keys = col("tags")

    def pack_hash_and_position(word_hash: Column, position: Column) -> Column:
        return shiftleft(
            xxhash64(word_hash, word_hashes[position + 1], word_hashes[position + 2]),
            32,
        ).bitwiseOR(position)

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        matches_previous, matches_next = (
            shiftright(key.bitwiseXOR(get(sort_keys, index + offset)), 32) == 0
            for offset in (-1, 1)
        )
        return matches_previous | matches_next

    def build_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            *(col("words")[position + k].alias(name) for k, name in enumerate("abc")),
            position.alias("at"),
        )

    first_word_hashes = F.slice(word_hashes, 1, greatest(size(word_hashes) - 2, lit(0)))
    return (
        computed_once(
            hashed_docs, tagged=transform(first_word_hashes, pack_hash_and_position)
        )
        .transform(computed_once, tags=sort_array("tagged"))
        .transform(
            computed_once,
            suspects=transform(F.filter(sort_keys, has_duplicate_hash), build_trigram),
        )
        .transform(computed_once, triples=sort_array("suspects"))
    )


def _count_repeated_words(triples: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        previous_trigram = get(triples, index - 1)
        next_trigram = get(triples, index + 1)
        matches = [
            (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)
            for other in (previous_trigram, next_trigram)
        ]
        return matches[0] | matches[1]

    covered_positions = transform(
        F.filter(triples, is_repeated),
        lambda trigram: sequence(trigram.at, trigram.at + 2),
    )
    return size(array_distinct(flatten(covered_positions)))


def _apply_quality_rules(
    docs: DataFrame, references: DataFrame | None, rules: DivergenceRules
) -> DataFrame:
    """Return every document with its quality metrics and pass/fail flags appended."""
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    reference_lookup = LookupTable(
        references.filter(col("reference_words") >= rules.min_reference_words),
        ["language"],
    )
    words = col("words")
    n_words = size("words").cast("bigint")
    hashed_docs = computed_once(
        computed_once(
            _with_char_class_counts(reference_lookup.attach(_with_language(docs))),
            words=split_words(text_or_empty()),
        ),
        codes=transform(words, lambda word: xxhash64(word)),
        common_codes=transform("common_words", lambda word: xxhash64(word)),
        lines=F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")),
    )
    other_word_counts = [
        array_size(array_remove("codes", get("common_codes", k)))
        for k in range(rules.common_words)
    ]
    features_df = computed_once(
        _with_candidate_trigrams(hashed_docs),
        common=array(*(n_words - n_others for n_others in other_word_counts)),
    )
    word_counts = bind_once(
        array_compact("common"), lambda counts: _append_remainder(counts, n_words)
    )
    has_min_words = n_words >= rules.min_words
    metrics = {
        "n_words": n_words,
        "n_symbols": regexp_count("marked", lit(COUNTED_SYMBOLS)).cast("bigint"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("bigint"),
        "n_repeat_words": _count_repeated_words(col("triples")).cast("bigint"),
        "class_distance": when(
            has_min_words, jensen_shannon_distance(col("classes"), col("usual_classes"))
        ),
        "word_distance": when(
            has_min_words, jensen_shannon_distance(word_counts, col("usual_words"))
        ),
    }

    def exceeds_threshold(distance_col: str, threshold: float, n_bins: int) -> Column:
        # Digits and capitals cluster within words, so the word count is the sample size for both histograms.
        sampling_error = try_divide(lit((n_bins - 1) / (8 * math.log(2))), "n_words")
        return coalesce(
            col(distance_col) ** 2
            > threshold**2 + rules.chance_factor * sampling_error,
            lit(False),
        )

    base_failed = ~has_min_words | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_class_outlier = exceeds_threshold(
        "class_distance", rules.max_class_distance, N_CLASSES
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_class_outlier | is_word_outlier),
    }
    return computed_once(features_df, **metrics).withColumns(flags)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Evaluate each document against the reference for its `lang`. References are built from `docs` by default.

    Returns one row per input row: `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words covered by a repeated trigram), `base_failed` (too short or too
    repetitive), `kept`, `class_distance` and `word_distance`.

    A null or empty text gets zero counts and fails. If the text is too short or its language's reference is too small,
    the distances are null and do not cause a rejection. IDs are only passed through, so they may be null or duplicated.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = _apply_quality_rules(docs, references, rules)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "class_distance", "word_distance"
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return restore_columns(
        _apply_quality_rules(docs, references, rules).filter("kept"), docs
    )

import math
import re
import statistics
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from featurelab.llm import jobs
from featurelab.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
    build_language_references,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    COMMON_WORDS,
    make_corpus,
    check_columns_and_collect,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)

CLEAN_ROWS = [(n, generate_text(n, 50 + 10 * n)) for n in range(40)]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_ROWS = [
    (100, generate_text(100, 300).upper()),
    (101, generate_text(101, 300).replace(" ", "### ")),
    (
        102,
        " ".join(
            word for word in generate_text(102, 600).split() if word not in COMMON_WORDS
        ),
    ),
    (
        103,
        " ".join(
            f"{word} {i}" for i, word in enumerate(generate_text(103, 300).split())
        ),
    ),
]
BASE_CASES = [
    (200, generate_text(200, 49)),
    (
        201,
        f"{generate_text('again', 25)} {generate_text(201, 50)} {generate_text('again', 25)}",
    ),
    (
        202,
        f"{generate_text('again', 26)} {generate_text(201, 50)} {generate_text('again', 26)}",
    ),
    (203, "a a a a\n\n\n<b> & c\n<b> & c\n<b> & c \n \n "),
    (204, "one two"),
]


def _reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_quality_metrics_and_filter_decisions(spark):
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + BASE_CASES + make_edge_case_rows()
    result = evaluate_quality(make_corpus(spark, rows))
    actual = result.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *_reference_metrics(text)) for doc_id, text in rows
    )
    assert {row.doc_id for row in actual if row.kept} == {
        *range(40),
        201,
        9004,
        9006,
        -5,
        2**63 - 1,
        None,
    }
    assert not any(
        row.base_failed for row in actual if row.doc_id in dict(LOW_QUALITY_ROWS)
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_references_are_per_language_and_skip_rare_languages(spark, large_lookups):
    uppercase_rows = [(doc_id + 1000, text.upper()) for doc_id, text in CLEAN_ROWS]
    untagged = make_corpus(spark, uppercase_rows, lit(None).cast("string"))
    docs = (
        make_corpus(spark, CLEAN_ROWS + LOW_QUALITY_ROWS)
        .union(untagged)
        .union(make_corpus(spark, [(2000, LOW_QUALITY_ROWS[1][1])], "rare"))
    )
    assert check_columns_and_collect(filter_by_quality(docs), docs) == Counter(
        [*CLEAN_ROWS, *uppercase_rows, (2000, LOW_QUALITY_ROWS[1][1])]
    )


def test_filters_with_references_from_trusted_corpus(spark):
    references = build_language_references(make_corpus(spark, CLEAN_ROWS))
    assert set(COMMON_WORDS) <= set(references.first().common_words)
    assert (
        filter_by_quality(
            make_corpus(spark, LOW_QUALITY_ROWS + CLEAN_ROWS[:1]), references
        ).count()
        == 1
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 0], [0, 5]), ([2, 2], [7, 7]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert distances[:] == pytest.approx((1, 0, 0.557923, None), abs=1e-6)


def test_job_agrees_with_labels(spark, sample):
    evaluated = (
        jobs.quality_rules(spark, sample)
        .join(jobs.read_table(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    long_enough = evaluated[evaluated.n_words >= 50]
    assert (long_enough.kept == long_enough.quality).mean() >= 0.98


def test_missing_lang_column_is_treated_as_single_language(spark):
    docs = make_corpus(spark, [(n, generate_text(n, 150)) for n in range(30)])
    assert sorted(evaluate_quality(docs.drop("lang")).collect()) == sorted(
        evaluate_quality(docs).collect()
    )


def _char_class(character):
    category = unicodedata.category(character)
    class_matches = {
        "space": not split_on_whitespace(character),
        "letter": category in ("Ll", "Lm", "Lo") or category[0] == "M",
        "capital": category in ("Lu", "Lt"),
        "digit": category[0] == "N",
        "punctuation": category in ("Pd", "Pi", "Pf") or character in ".,;:'\"()、。，",
        "symbol": True,
    }
    return list(class_matches.values()).index(True)


def _char_class_counts(text):
    counts = [0] * 6
    for character, n in Counter(text).items():
        counts[_char_class(character)] += n
    return counts


def _word_counts(counts, common_words):
    return [
        *(counts[word] for word in common_words),
        counts.total() - sum(counts[word] for word in common_words),
    ]


def _reference_js_distance(counts, reference):
    pairs = [
        (a / sum(counts), b / sum(reference))
        for a, b in zip(counts, reference, strict=True)
    ]
    return math.sqrt(
        abs(sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x))
        / 2
    )


def _reference_filter_results(texts):
    """Yield (kept, character class distance, word distance) for each text of a single language."""
    long_enough = [text for text in texts if len(split_on_whitespace(text)) >= 50]
    class_freqs = [
        [math.floor(n / len(text) * 2000 + 0.5) for n in _char_class_counts(text)]
        for text in long_enough
    ]
    class_reference = [statistics.median(column) for column in zip(*class_freqs)]
    counts = Counter(word for text in long_enough for word in split_on_whitespace(text))
    alphabetic = (
        word
        for word in counts
        if all(unicodedata.category(character)[0] in "LM" for character in word)
    )
    common_words = sorted(alphabetic, key=lambda word: (-counts[word], word))[:16]
    word_reference = _word_counts(counts, common_words)
    for text in texts:
        n_words, *_, failed = _reference_metrics(text)
        if n_words < 50 or sum(word_reference) < 2000:
            yield not failed, None, None
            continue
        class_distance = _reference_js_distance(
            _char_class_counts(text), class_reference
        )
        word_distance = _reference_js_distance(
            _word_counts(Counter(split_on_whitespace(text)), common_words),
            word_reference,
        )
        sampling_noise = 2.5 / (8 * math.log(2) * n_words)
        within_limits = (
            class_distance**2 <= 0.15**2 + 5 * sampling_noise
            and word_distance**2 <= 0.2**2 + 16 * sampling_noise
        )
        yield within_limits and not failed, class_distance, word_distance


def test_job_distances_and_decisions_match_reference_implementation(spark, sample):
    docs = jobs.read_documents(spark, sample).collect()
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, sample).collect()
    }
    assert len(results_by_id) == len(docs)
    assert any(not row.kept and not row.base_failed for row in results_by_id.values())
    for language in {doc.lang or "" for doc in docs}:
        language_docs = [doc for doc in docs if (doc.lang or "") == language]
        for doc, (kept, *distances) in zip(
            language_docs,
            _reference_filter_results([doc.text for doc in language_docs]),
        ):
            row = results_by_id[doc.doc_id]
            assert (row.kept, [row.class_distance, row.word_distance]) == (
                kept,
                pytest.approx(distances, abs=1e-7),
            )

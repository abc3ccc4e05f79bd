"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import lit

from featurelab.llm.documents import NULL_ID_SORT_KEY
from featurelab.runtime import create_local_df

# Column names that collide with the operators' internal columns, plus some that need escaping.
CONFLICTING_COLUMNS = [
    *"place version id text_a words lines removed spans first later leaks kept n_words language entry address".split(),
    *("_aside_0", "_salts", "dotted.name", "back`tick"),
]
COMMON_WORDS = "the of and to in a is that".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_text(seed, n_words):
    """Generate deterministic synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_words(text, interval, seed=0):
    """Replace one word in every `interval` words with a placeholder token."""
    words = text.split()
    return " ".join(
        f"x{seed}y{i}" if i % interval == interval - 1 else word
        for i, word in enumerate(words)
    )


def make_edge_case_rows(long_words=60_000):
    """Return (doc_id, text) rows covering null, empty and very long texts, and null, negative and duplicate ids."""
    duplicate_text = generate_text("twice", 70)
    null_id_text = generate_text("anonymous", 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, generate_text("long", long_words)),
        (9005, "z" * 100_000),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_text("same id", 70)),
        (9007, "  Ünï cödé 😀 漢字\x00 <|endoftext|> İ\n\nΣ\n"),
        (-5, generate_text("negative", 70)),
        (NULL_ID_SORT_KEY, generate_text("largest", 70)),
        (None, duplicate_text),
        (None, null_id_text),
        (None, None),
    ]


def make_corpus(spark, rows, lang="en"):
    """Build a multi-partition documents DataFrame from (doc_id, text) rows, with extra passthrough columns."""
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select(
        "*",
        lit(lang).alias("lang"),
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def check_columns_and_collect(result_df, docs_df):
    """Assert that a filter preserved the schema and passthrough columns, and return a Counter of (doc_id, text)."""
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return Counter((row.doc_id, row.text) for row in rows)


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def place(doc_id):
    """Return the sort key for a document id, with nulls last."""
    return NULL_ID_SORT_KEY + 1 if doc_id is None else doc_id


def brute_force_components(sets, threshold_pct):
    """Return a connected component label per set, linking all pairs whose Jaccard similarity meets the threshold."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
            and labels[i] != labels[j]
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]
    return labels

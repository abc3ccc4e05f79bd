import string
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from featurelab.llm import jobs, quality_classifier
from featurelab.llm.quality_classifier import (
    NeighbourClassifier,
    NeighbourClassifierConfig,
    fit_neighbour_classifier,
)
from featurelab.llm.words import WordBatch
from featurelab.runtime import create_local_df, get_shared_dir
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)


def _make_text(doc_id):
    # Odd ids get synthetic, deliberately corrupted text.
    return generate_text(doc_id, 100).replace(" ", "$$$ " if doc_id % 2 else " ")


def _make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_blockwise_voting_matches_brute_force_knn(monkeypatch):
    rng = np.random.default_rng(0)
    examples, queries = (
        rng.integers(-3, 4, (n, 4)).astype(np.float32) for n in (200, 50)
    )
    labels, queries[0] = rng.integers(0, 2, 200).astype(float), 0
    monkeypatch.setattr(quality_classifier, "PRODUCTS_PER_BLOCK", 1500)
    expected = [labels.mean()]
    for cosines in queries[1:] @ examples.T:
        nearest = cosines >= sorted(cosines)[-5]
        expected.append(np.average(labels[nearest], weights=cosines[nearest] ** 2))
    config = NeighbourClassifierConfig(neighbours=5, sharpness=2)
    assert NeighbourClassifier(None, examples, labels, config).vote(
        queries
    ) == pytest.approx(expected)


def test_scores_unseen_and_edge_case_rows_from_bounded_sample(spark):
    rows = [(n, _make_text(n)) for n in range(100)] + make_edge_case_rows()
    label_rows = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (None, 1),
        (80, None),
        (81, 7),
        (9001, 0),
        (9006, 1),
    ]
    config = NeighbourClassifierConfig(max_examples=60, neighbours=5)
    classifier = fit_neighbour_classifier(
        make_corpus(spark, rows), _make_labels(spark, label_rows), config
    )
    scored = classifier.score(make_corpus(spark, rows)).collect()
    scores = dict(scored)
    assert len(classifier.labels) == 60
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [scores[n] for n in range(80, 100)] == [1, 0] * 10
    assert scores[9001] == scores[9002] == classifier.labels.mean()
    assert all(0 <= row.score <= 1 for row in scored)


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_corpus(spark, [(1, _make_text(1))])
    assert fit_neighbour_classifier(docs, _make_labels(spark, [])).score(
        docs
    ).collect() == [(1, 0.5)]


def test_job_is_accurate_on_held_out_documents(spark, sample):
    scored = (
        jobs.quality_classifier(spark, sample)
        .join(jobs.read_table(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == scored.quality)[scored.held_out].mean() >= 0.95


@cache
def _hash_bucket(word):
    return (
        int(WordBatch(pa.array([word])).names()[0]) >> 32
    ) * quality_classifier.WORD_BUCKETS >> 32


def _byte_class(byte):
    classes = [
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "\"'()[]-",
        string.punctuation,
    ]
    return next((k for k, members in enumerate(classes, 1) if chr(byte) in members), 0)


def _reference_term_counts(text):
    counts = np.zeros(quality_classifier.N_TERMS)
    words = split_on_whitespace(text)
    for prev_word, word in zip([None, *words], words):
        word_bytes = word.encode()
        boundary_class = 7 * _byte_class(word_bytes[0]) + _byte_class(word_bytes[-1])
        shape = 4 * boundary_class + 2 * (len(word_bytes) <= 3) + (word == prev_word)
        counts[[_hash_bucket(word), quality_classifier.WORD_BUCKETS + shape]] += 1
    return counts


def _reference_scores(texts, labels, config):
    """Yield each text's k-NN score and its last neighbour's similarity margin over the runner-up.

    Uses a full SVD and unrounded cosine similarities. The first `len(labels)` texts are the labelled examples.
    """
    counts = np.array([_reference_term_counts(text) for text in texts])
    n = len(labels)
    tfidf = np.sqrt(counts) * (
        1 + np.log((1 + n) / (1 + np.count_nonzero(counts[:n], axis=0)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    latent = (
        tfidf @ np.linalg.svd(tfidf[:n], full_matrices=False)[2][: config.dimensions].T
    )
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    for cosines in latent @ latent[:n].T:
        *nearest, runner_up = np.argsort(-cosines)[: config.neighbours + 1]
        score = np.average(
            labels[nearest], weights=cosines[nearest] ** config.sharpness
        )
        yield score, cosines[nearest[-1]] - cosines[runner_up]


def test_scores_match_reference_svd_and_knn(spark, many_tasks):
    # Random labels give mixed votes, so every neighbour's weight affects the score.
    texts = [_make_text(n) for n in range(120)]
    labels = np.random.default_rng(0).integers(0, 2, 70)
    docs = make_corpus(spark, list(enumerate(texts)))
    config = NeighbourClassifierConfig(dimensions=24, neighbours=5)
    classifier = fit_neighbour_classifier(
        docs, _make_labels(spark, list(enumerate(labels.tolist()))), config
    )
    scores = dict(classifier.score(docs).collect())
    # Skip near-ties: rounding the vectors can swap the last neighbour with the runner-up.
    expected = {
        n: score
        for n, (score, margin) in enumerate(_reference_scores(texts, labels, config))
        if margin > 1e-3
    }
    assert len(expected) >= 80
    assert {n: scores[n] for n in expected} == pytest.approx(expected, abs=0.005)


def test_fit_cleans_up_temporary_example_files(spark):
    fit_neighbour_classifier(
        make_corpus(spark, [(1, _make_text(1))]), _make_labels(spark, [(1, 0)])
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert shared_dir.is_dir() and not list(shared_dir.rglob("labelled-examples-*"))

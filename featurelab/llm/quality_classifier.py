"""Score document quality with a k-nearest-neighbour classifier over labelled documents.

Texts are converted to hashed counts of their words and word shapes, weighted by inverse document frequency. Latent
semantic analysis of the labelled examples reduces these to low-dimensional unit vectors. The examples are broadcast,
each document's exact cosine similarity to every example is computed in blocks, and its nearest neighbours vote,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, xxhash64

from featurelab.arrow_columns import vectors_to_matrix, matrix_to_vectors
from featurelab.llm.documents import materialize, select_texts, workspace
from featurelab.llm.words import (
    WordBatch,
    map_text_batches,
    concat_ranges,
    slice_batches,
)

WORD_BUCKETS = 768
# A word's shape: the classes of its first and last byte, whether it is short, and whether it repeats the previous word.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+/<=>@\\^_`{|}~",
]
_N_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(k for k, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
N_TERMS = WORD_BUCKETS + 4 * _N_CLASSES**2
# Latent vectors are scaled to about this norm and rounded to integers. Their dot products are then exact in single
# precision, so ties are exact and a score does not depend on how the rows are split into blocks.
VECTOR_LENGTH = 2048
PRODUCTS_PER_BLOCK = 2**21


@dataclass(frozen=True)
class NeighbourClassifierConfig:
    """Settings for the nearest-neighbour classifier.

    `max_examples` caps the number of labelled rows used, and therefore the broadcast size. Each vote is weighted by its
    cosine similarity to the power of `sharpness`, so that the few examples of a rare kind of text are not outvoted by
    many less similar ones.
    """

    max_examples: int = 16_384
    dimensions: int = 48
    neighbours: int = 25
    sharpness: float = 16
    seed: int = 0


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and one column per word bucket or word shape."""
    words = WordBatch(texts)
    hashes = words.names()
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    is_repeat = (hashes == np.roll(hashes, 1)) & (concat_ranges(0, words.counts) > 0)
    class_pair = (
        _BYTE_TO_CLASS[words.data[words.starts]] * _N_CLASSES
        + _BYTE_TO_CLASS[words.data[words.ends - 1]]
    )
    shape = (
        WORD_BUCKETS + 4 * class_pair + 2 * (words.ends - words.starts <= 3) + is_repeat
    )
    bucket = ((hashes >> 32) * WORD_BUCKETS >> 32).view(np.int64)
    flat_indices = np.concatenate(
        [text_idx * N_TERMS + bucket, text_idx * N_TERMS + shape]
    )
    return np.bincount(flat_indices, minlength=len(texts) * N_TERMS).reshape(
        len(texts), N_TERMS
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.sqrt(count_terms(texts)) * idf)


@dataclass(frozen=True)
class LatentSpace:
    """The IDF weight of each term and the top singular vectors of the examples' TF-IDF matrix."""

    idf: np.ndarray
    directions: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the latent vector of each text, or all zeros for a text without words."""
        return np.rint(
            VECTOR_LENGTH
            * _normalize_rows(_tfidf_vectors(texts, self.idf) @ self.directions)
        ).astype(np.float32)


@dataclass(frozen=True)
class NeighbourClassifier:
    """A fitted k-nearest-neighbour classifier holding the latent vectors and labels of its examples."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    settings: NeighbourClassifierConfig

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's k nearest examples, including ties for k-th place."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.settings.neighbours, len(self.labels))
        block_size = max(1, PRODUCTS_PER_BLOCK // max(1, len(self.labels)))
        for start in range(0, len(vectors) if k else 0, block_size):
            cosines = vectors[start : start + block_size] @ self.vectors.T
            cutoff = np.maximum(np.partition(cosines, -k)[:, -k, None], 1)
            row, example = np.divmod(
                np.flatnonzero(cosines >= cutoff), len(self.labels)
            )
            weights = (
                cosines[row, example].astype(np.float64) / VECTOR_LENGTH**2
            ) ** self.settings.sharpness
            total, positive = (
                np.bincount(row, votes, len(cosines))
                for votes in (weights, weights * self.labels[example])
            )
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return scores

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on the text.

        A text that resembles no example, such as a null or empty one, gets the examples' mean label. Without examples,
        every score is 0.5. Ids do not affect the score, so null and duplicate ids need no special handling.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_text_batches(
            select_texts(docs),
            partial(_score_batch, broadcast_model),
            "doc_id bigint, score double",
        )


def _score_batch(classifier: Broadcast, rows: pa.RecordBatch) -> dict:
    return {
        "doc_id": rows["doc_id"],
        "score": classifier.value.vote(classifier.value.space.embed(rows["text"])),
    }


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: NeighbourClassifierConfig
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sampled = mean_labels.orderBy(
        xxhash64("doc_id", lit(settings.seed)), "doc_id"
    ).limit(settings.max_examples)
    labelled = select_texts(docs).join(broadcast(sampled), "doc_id")
    return labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _count_document_frequencies(rows: pa.RecordBatch) -> dict:
    return {
        "term": np.arange(N_TERMS),
        "n": np.count_nonzero(count_terms(rows["text"]), axis=0),
    }


def _compute_partial_gram(
    idf: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((N_TERMS, N_TERMS))
    for rows in slice_batches(batches):
        vectors = _tfidf_vectors(rows["text"], idf)
        gram += vectors.T @ vectors
    yield pa.RecordBatch.from_pydict(
        {"term": np.arange(N_TERMS), "products": matrix_to_vectors(gram)}
    )


def _sum_gram_rows(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "term": rows["term"][:1],
            "products": matrix_to_vectors(
                vectors_to_matrix(rows["products"]).sum(axis=0)[None]
            ),
        }
    )


def _fit_latent_space(examples: DataFrame, dimensions: int) -> LatentSpace:
    doc_freq = np.zeros(N_TERMS)
    gram = np.zeros((N_TERMS, N_TERMS))
    for term, n in (
        map_text_batches(examples, _count_document_frequencies, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
        .collect()
    ):
        doc_freq[term] = n
    idf = 1 + np.log((1 + examples.count()) / (1 + doc_freq))
    schema = "term bigint, products array<double>"
    partial_sums = examples.mapInArrow(partial(_compute_partial_gram, idf), schema)
    if len(
        sums := partial_sums.groupBy("term")
        .applyInArrow(_sum_gram_rows, schema)
        .toArrow()
    ):
        gram[sums["term"].to_numpy()] = vectors_to_matrix(sums["products"])
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return LatentSpace(
        idf, (eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:].copy()
    )


def _embed_batch(space: LatentSpace, rows: pa.RecordBatch) -> dict:
    return {
        "doc_id": rows["doc_id"],
        "label": rows["label"],
        "vector": matrix_to_vectors(space.embed(rows["text"])),
    }


def fit_neighbour_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourClassifierConfig = NeighbourClassifierConfig(),
) -> NeighbourClassifier:
    """Fit the classifier on the documents listed in `labels` (`doc_id`, `quality` 0 or 1).

    At most `max_examples` ids are used, sampled by a seeded hash. Rows with a null id or any other quality value are
    ignored. An id with several labels uses their mean, and an id with several texts uses the lexicographically
    greatest one.
    """
    with workspace(docs.sparkSession):
        examples = materialize(
            _sample_examples(docs, labels, settings), "labelled-examples"
        )
        space = _fit_latent_space(examples, settings.dimensions)
        schema = "doc_id bigint, label double, vector array<double>"
        embedded = (
            map_text_batches(examples, partial(_embed_batch, space), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    vectors = (
        vectors_to_matrix(embedded["vector"])
        if len(embedded)
        else np.zeros((0, settings.dimensions))
    )
    return NeighbourClassifier(
        space, vectors.astype(np.float32), embedded["label"].to_numpy(), settings
    )

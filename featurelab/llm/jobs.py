"""Jobs that run each operator with its default settings on the tables in a data directory.

Where an operator returns texts or ids, the job reports a digest of them, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
    zeroifnull,
)

from featurelab.llm.decontamination import find_contamination
from featurelab.llm.documents import text_or_empty, split_words
from featurelab.llm.embedding_dedup import find_similar_embeddings
from featurelab.llm.line_dedup import find_repeated_lines
from featurelab.llm.merkle_manifest import verify_documents, write_manifest
from featurelab.llm.near_dedup import find_near_duplicates
from featurelab.llm.packing import pack_along_curve
from featurelab.llm.quality_classifier import fit_neighbour_classifier
from featurelab.llm.quality_rules import evaluate_quality
from featurelab.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from featurelab.llm.subspaces import Subspaces
from featurelab.llm.substring_dedup import remove_repeated_passages
from featurelab.llm.token_alignment import TokenizerPair, align_tokenizers
from featurelab.llm.token_files import read_token_files, write_token_files
from featurelab.llm.tokens import Vocabulary
from featurelab.llm.url_filter import evaluate_captures
from featurelab.runtime import checkpoint, scratch_folder, spread
from featurelab.sources.exports import export
from featurelab.sources.inputs import get_input_location

HOLDOUT_FOLDS = 5
QUALITY_CUT_OFF = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(get_input_location(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from the data directory."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and report word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match for each."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = get("leaks", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        best_match.item_id.alias("item_id"),
        zeroifnull(best_match.similarity).alias("similarity"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how far each document's character and common-word distributions diverge from those of its language."""
    return evaluate_quality(read_documents(spark, data_dir))


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack similar documents next to each other into 2,048-token sequences, and return one row per segment."""
    segments = pack_along_curve(read_documents(spark, data_dir), Vocabulary.load(spark))
    digest = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential assignments, access keys, long hex strings and random-looking tokens."""
    secrets = col("secrets")
    counts = {
        kind: size(secrets) - size(array_remove(secrets.kind, kind))
        for kind in PATTERNS
    }
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(
            _format_spans(F.filter(secrets, lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the `captures` table against the `list_entries` table as of each page's fetch time."""
    return evaluate_captures(
        read_table(spark, data_dir, "captures"),
        read_table(spark, data_dir, "list_entries"),
    )


def _held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its nearest labelled neighbours, holding out a fifth of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    classifier = fit_neighbour_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~_held_out())
    )
    predicted = (col("score") >= QUALITY_CUT_OFF).cast("int")
    return classifier.score(docs).select(
        "doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first, and return the remaining text."""
    deduplicated = find_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, and flag the first in each cluster."""
    return find_near_duplicates(read_documents(spark, data_dir))


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as flat files of token ids, then read them back and return one row per document."""
    folder = f"{output}/tokens" if output else scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, Vocabulary.load(spark)
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = Subspaces.threshold
) -> DataFrame:
    """Cluster same-label embeddings whose cosine similarity meets the threshold, and flag the first in each cluster."""
    return find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), Subspaces(threshold)
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle root and an inclusion proof for each document to the `manifest` table."""
    return write_manifest(
        read_documents(spark, data_dir),
        f"{output or scratch_folder(spark, 'merkle')}/manifest",
    )


def manifest_verification(
    spark: SparkSession, data_dir: str, *, manifest: str
) -> DataFrame:
    """Verify each document against a stored manifest."""
    return verify_documents(
        read_documents(spark, data_dir), spark.read.parquet(manifest)
    ).drop("proof")


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    a: str | None = None,
    b: str | None = None,
) -> DataFrame:
    """Align two tokenizers on the corpus, write the alignment and token id pair counts, and score each document."""
    output = output or scratch_folder(spark, "tokenizer-alignment")
    aligned = align_tokenizers(
        read_documents(spark, data_dir),
        TokenizerPair.load(spark, a, b),
        f"{output}/alignment",
    )
    scores = aligned.scores(export(aligned.pair_counts(), f"{output}/pair_counts"))
    digests = checkpoint(
        aligned.group_digests().withColumnRenamed("digest", "groups_sha256")
    )
    return export(scores.join(digests, "row").drop("row"), f"{output}/document_scores")


JOBS = (
    substring_dedup,
    benchmark_decontamination,
    quality_rules,
    curve_packing,
    secret_scan,
    url_filter,
    quality_classifier,
    line_dedup,
    near_dedup,
    token_files,
    embedding_dedup,
    merkle_manifest,
    manifest_verification,
    tokenizer_alignment,
)

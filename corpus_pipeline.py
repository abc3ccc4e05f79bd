"""Pipeline from raw documents to packed training sequences: `spark-submit corpus_pipeline.py INPUT OUTPUT`.

Each stage takes the SparkSession, the previous stage's output and the input directory. Its result is written to
Parquet and read back, so losing an executor only recomputes the current stage. Each stage handles nulls, duplicate
rows and extra columns the same way as its underlying operator; see `featurelab.llm`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from featurelab.llm.decontamination import drop_contaminated
from featurelab.llm.jobs import read_documents, read_table
from featurelab.llm.line_dedup import drop_repeated_lines
from featurelab.llm.near_dedup import drop_near_duplicates
from featurelab.llm.packing import pack_along_curve
from featurelab.llm.quality_rules import DivergenceRules, filter_by_quality
from featurelab.llm.tokens import Vocabulary
from featurelab.runtime import build_session, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language, including null and empty ones."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars` if the column exists.

    Documents that lose more than half of their text are dropped as duplicates, as are those that become too short.
    """
    deduped_df = drop_repeated_lines(
        docs, min_words=DivergenceRules.min_words, min_share=0.5
    )
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into full training sequences and return the segments with their token ids."""
    return pack_along_curve(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage writes a table under `output` (default: a new shared scratch directory). The tables must not exist yet.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "input", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run(session, arguments.input, arguments.output)

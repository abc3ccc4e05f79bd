import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from featurelab.llm import jobs
from featurelab.runtime import create_local_df
from tests.llm.corpora import (
    make_corpus,
    check_columns_and_collect,
    make_edge_case_rows,
    generate_text,
)

QUESTION = generate_text("question", 30)
FOOTER = generate_text("footer", 12)


def _folder(spark, path, docs_df):
    docs_df.write.parquet(str(path / "documents.parquet"))
    create_local_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    create_local_df(spark, [(1, 1)], "doc_id bigint, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rows = [
        *((n, f"{generate_text(n, 150)}\n{FOOTER}") for n in range(30)),
        # Synthetic text, deliberately corrupted.
        (100, generate_text(100, 200).replace(" ", " | ")),
        (101, generate_text(3, 150)),
        (102, generate_text(4, 150).replace(" the ", "\nthe ")),
        (103, f"{generate_text(103, 80)} {QUESTION}"),
        # Near-duplicates with too little text remaining once their duplicate lines are removed.
        (104, f"{generate_text(5, 150)}\n{generate_text(104, 60)}"),
        (105, f"{generate_text(105, 45)}\n{FOOTER}"),
        *make_edge_case_rows(),
    ]
    docs_df = make_corpus(spark, rows).select(
        length("text").cast("bigint").alias("n_chars"), "*"
    )
    chunks_df = corpus_pipeline.run(
        spark, _folder(spark, tmp_path, docs_df), str(tmp_path / "out")
    )
    stage_dfs = {
        name: spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    rows_by_stage = {
        name: check_columns_and_collect(stage_df, docs_df)
        for name, stage_df in stage_dfs.items()
    }
    clean_ids = {*range(30), 9004, 9006, -5, 2**63 - 1, None}
    assert {
        name: {doc_id for doc_id, _ in stage_rows}
        for name, stage_rows in rows_by_stage.items()
    } == {
        "quality_rules": clean_ids | {101, 102, 103, 104, 105},
        "line_dedup": clean_ids | {102, 103},
        "near_dedup": clean_ids | {103},
        "decontamination": clean_ids,
    }
    assert [
        doc_id for doc_id, text in rows_by_stage["line_dedup"] if FOOTER in text
    ] == [0]
    assert stage_dfs["line_dedup"].filter("n_chars != length(text)").isEmpty()
    assert max(rows_by_stage["near_dedup"].values()) == 1
    assert (
        chunks_df.filter("start = 0").count()
        == rows_by_stage["decontamination"].total()
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.substring_dedup,
        jobs.secret_scan,
        jobs.quality_classifier,
        jobs.token_files,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, job):
    result_df = job(spark, _folder(spark, tmp_path, make_corpus(spark, [])))
    assert ("doc_id" in result_df.columns, result_df.collect()) == (True, [])

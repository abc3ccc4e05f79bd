"""Helpers for reading documents, materializing intermediate tables, and joining results back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from featurelab.functions import ColumnOrName
from featurelab.operators.joins import attach
from featurelab.runtime import scratch_folder, temporary_folder

# Composite document key: `place` is the sort key derived from the id, and `version` is a text hash that distinguishes
# rows with the same id. A null id sorts last, tied with the maximum bigint, and is the only id with `version` >= 0.
DOC_KEY = ["place", "version"]
DOC_KEY_SCHEMA = "place bigint, version bigint"
NULL_ID_SORT_KEY = 2**63 - 1

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Splitting on a literal space avoids a regex match per word."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def key_columns() -> list[Column]:
    """Return the expressions for the `DOC_KEY` columns, both of which are non-null."""
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SORT_KEY))
    sign_bit = when(isnull("doc_id"), 0).otherwise(-(2**63))
    return [
        sort_key.alias("place"),
        shiftrightunsigned(xxhash64(text_or_empty()), 1)
        .bitwiseOR(sign_bit)
        .alias("version"),
    ]


def doc_id_from_key(key: Column) -> Column:
    """Recover the `doc_id` from a `DOC_KEY` struct."""
    return when(key.version < 0, key.place)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and a non-null `text`."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def alias_passthrough_columns(df: DataFrame, *used_columns: str) -> DataFrame:
    """Give all columns except `used_columns` positional aliases to avoid collisions with intermediate columns."""
    return df.toDF(
        *(
            name if name.lower() in used_columns else f"_aside_{i}"
            for i, name in enumerate(df.columns)
        )
    )


def restore_columns(aliased_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo `alias_passthrough_columns`: select the leading columns and restore their names from `original_df`."""
    return aliased_df.select(aliased_df.columns[: len(original_df.columns)]).toDF(
        *original_df.columns
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join `results`, which has at most one row per `DOC_KEY`, to the documents, aliasing their passthrough columns.

    The results are checkpointed, and the documents are shuffled only if the results are too large to broadcast.
    """
    return attach(
        alias_passthrough_columns(docs, "doc_id", "text").select("*", *key_columns()),
        results,
        DOC_KEY,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope `materialize` to a temporary folder that is deleted on exit. Checkpoint anything needed afterwards."""
    with temporary_folder(spark, "workspace") as folder:
        token = _workspace.set(folder)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame, prefix: str, *reference_dfs: DataFrame) -> DataFrame:
    """Write `df` to Parquet in shared storage and read it back, so that it is computed only once.

    Like a checkpoint, the result survives executor loss, but it also supports column pruning and has size statistics.
    Pass materialized tables of similar size as `reference_dfs` to coalesce the output to their largest partition
    count, regardless of the session's shuffle partition count, which is sized for the whole corpus.
    """
    if reference_dfs:
        df = df.coalesce(
            max(1, *(table.rdd.getNumPartitions() for table in reference_dfs))
        )
    folder = _workspace.get()
    location = (
        f"{folder}/{prefix}-{uuid.uuid4().hex}"
        if folder
        else scratch_folder(df.sparkSession, prefix)
    )
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that predicate pushdown cannot re-evaluate them.

    If any expression contains a lambda function, Spark interprets all of them, so add expressions that benefit from
    codegen in a separate call.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]

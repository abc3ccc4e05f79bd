"""Rank rows by id within each group, using bitmaps instead of a sort.

Each group's ids are stored as a sparse bitmap that omits empty 64-bit words. Tasks set the bits for their own rows,
and an aggregation merges them. A rank directory holds prefix sums of the words' popcounts, computed in tiers with
bounded fan-out so that no task processes a whole group. An id's rank is its word's directory entry plus the number
of lower bits set in that word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    zeroifnull,
)

from featurelab.llm.documents import materialize
from featurelab.operators.joins import LookupTable, attach
from featurelab.operators.ordering import number_rows

WORD_INDEX_BITS = 64 - 6
# Each directory entry has at most 2**TIER_BITS children.
TIER_BITS = 15

_WORD_KEY = ["group", "word"]


def _word_index(doc_id: Column) -> Column:
    """Return the index of the id's bitmap word. Null ids map to a word that sorts last."""
    return coalesce(shiftright(doc_id, 6), lit(2 ** (WORD_INDEX_BITS - 1)))


def build_id_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate the `bits` and row `count` of each non-empty `word` per `group`.

    The count is the word's popcount plus the number of rows that set no new bit because their id is null or duplicate.
    """
    bits = zeroifnull(expr("bit_or(shiftleft(1L, int(doc_id & 63)))")).alias("bits")
    return df.groupBy("group", _word_index(col("doc_id")).alias("word")).agg(
        bits, count("*").alias("count")
    )


def with_rank_directory(
    entries: DataFrame, index_bits: int = WORD_INDEX_BITS
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `count` by `word` within each group, and the group's `size`."""
    is_top_tier = index_bits <= TIER_BITS
    entries = entries.withColumn(
        "parent", lit(0) if is_top_tier else shiftright("word", TIER_BITS)
    )
    window = Window.partitionBy("group", "parent")
    prefix_sums = entries.withColumn(
        "before", F.sum("count").over(window.orderBy("word")) - col("count")
    )
    if is_top_tier:
        return prefix_sums.withColumn("size", F.sum("count").over(window)).drop(
            "parent"
        )
    parents = entries.groupBy("group", col("parent").alias("word")).agg(
        F.sum("count").alias("count")
    )
    parent_offsets = with_rank_directory(parents, index_bits - TIER_BITS).select(
        "group", "word", "before", "size"
    )
    joined = prefix_sums.join(
        parent_offsets.toDF("group", "parent", "base", "size"), ["group", "parent"]
    )
    return joined.withColumn("before", col("base") + col("before")).drop(
        "parent", "base"
    )


def _rank_with_ties(df: DataFrame, tie_break: str) -> DataFrame:
    """Rank rows within each word using a range sort, since a bitmap cannot represent duplicate ids."""
    numbered = number_rows(df, [*_WORD_KEY, "doc_id", tie_break], "number")
    offsets = numbered.groupBy(*_WORD_KEY).agg(F.min("number").alias("first"))
    return (
        attach(numbered, offsets, _WORD_KEY)
        .withColumn("rank", col("number") - col("first"))
        .drop("number", "first")
    )


def rank_by_id(df: DataFrame, tie_break: str) -> DataFrame:
    """Add each row's zero-based `position` by ascending `doc_id` within its non-null `group`, and the group's `size`.

    Null ids sort last, and the `tie_break` column orders duplicate ids. `df` is scanned more than once.
    """
    directory = LookupTable(
        with_rank_directory(materialize(build_id_bitmaps(df), "id-bitmaps", df)),
        _WORD_KEY,
    )
    joined = directory.attach(
        df.withColumn("word", _word_index(col("doc_id"))), "inner"
    )
    has_ties = col("count") > bit_count("bits")
    ranked = joined.filter(~has_ties).withColumn(
        "rank", expr("bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))")
    )
    if not directory.table.filter(has_ties).isEmpty():
        ranked = ranked.unionByName(_rank_with_ties(joined.filter(has_ties), tie_break))
    return ranked.select(
        *df.columns, (col("before") + col("rank")).alias("position"), "size"
    )

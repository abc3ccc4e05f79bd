"""Connected components of similar sets from MinHash buckets, without an all-pairs comparison within each bucket.

1. Every member of a bucket is compared with the bucket's hub: the member with the largest total bucket size, which
   among near duplicates is the original or close to it. This resolves two-member buckets, and near-duplicate groups
   of any size, with one comparison per member.
2. If a hub's members still span several components, they may be similar to one another but not to the hub. Such
   members must have differences from the hub in common: elements that both add or both lack. Prefix filtering (Xiao
   et al., 2008) on the differences finds all such pairs, because they must share one of their rarest differences.
   Members that only share boilerplate, or are already in the same component, are never paired.

As a result, bucket sizes are not capped and no link within a bucket is lost. Only built-in DataFrame operations are
used. Aggregates are materialized before they are joined back, because only then can AQE split a skewed join key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_union,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    struct,
    when,
    xxhash64,
)

from featurelab.llm import union_find
from featurelab.llm.documents import computed_once, materialize
from featurelab.operators.joins import attach
from featurelab.runtime import get_shuffle_partitions, spread

# The filters relax the threshold by this much, so that rounding never drops a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9
# For hubs with at most this many members, comparing all pairs is cheaper than listing and ranking their differences.
SMALL_HUB_SIZE = 6


@dataclass(frozen=True)
class JaccardMeasure:
    """Links two texts if the Jaccard similarity of their 64-bit `shingles` hash sets is at least `threshold`."""

    shingles: Callable[[Column], Column]
    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    def with_shingles(self, df: DataFrame, **texts: str) -> DataFrame:
        """Add the shingles of text columns, including duplicates, under the given names."""
        return computed_once(
            df,
            **{name: self.shingles(col(text_col)) for name, text_col in texts.items()},
        )

    def with_sets(self, df: DataFrame, **texts: str) -> DataFrame:
        """Add the distinct shingles of text columns under the given names."""
        shingled = self.with_shingles(
            df, **{f"all_{name}": text_col for name, text_col in texts.items()}
        )
        return computed_once(
            shingled, **{name: array_distinct(f"all_{name}") for name in texts}
        )

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets with these sizes and overlap meet the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        overlap = overlap.cast("bigint")
        return (
            overlap * ratio.denominator >= (size_a - overlap + size_b) * ratio.numerator
        )


def join_pair_attributes(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add `<column>_a` and `<column>_b` to (`a`, `b`) pairs from a lookup table with one row per `id`."""
    for side in "ab":
        pairs = pairs.join(
            lookup.select(col("id").alias(side), col(column).alias(f"{column}_{side}")),
            side,
        )
    return pairs


def _build_star_edges(signatures: DataFrame) -> DataFrame:
    """Pair each `hub` with the other members of its buckets; `crowded` marks edges from buckets of more than two."""
    members = signatures.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    members = materialize(
        attach(members, bucket_sizes, ["bucket"], "inner"), "shared-buckets"
    )
    scored = members.withColumn("company", F.sum("n").over(Window.partitionBy("id")))
    hubs = scored.groupBy("bucket").agg(
        F.max(struct("company", "id"))["id"].alias("hub")
    )
    edges = members.join(materialize(hubs, "hubs", members), "bucket").filter(
        "id != hub"
    )
    return materialize(
        edges.groupBy("hub", "id").agg((F.max("n") > 2).alias("crowded")),
        "spokes",
        members,
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, measure: JaccardMeasure
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    Duplicate shingles can only inflate the similarity, so they are removed only for pairs that pass a first check.
    """

    def meets_threshold(size_a: Column, size_b: Column) -> Column:
        return measure.reached(size_a - col("either") + size_b, size_a, size_b)

    shingled = measure.with_shingles(
        join_pair_attributes(pairs, texts, "text"), all_a="text_a", all_b="text_b"
    )
    with_union_size = computed_once(
        shingled, either=F.size(array_union("all_a", "all_b"))
    )
    candidates = with_union_size.filter(
        meets_threshold(F.size("all_a"), F.size("all_b"))
    )
    with_sizes = computed_once(
        candidates,
        **{f"size_{side}": F.size(array_distinct(f"all_{side}")) for side in "ab"},
    )
    return with_sizes.filter(meets_threshold(col("size_a"), col("size_b"))).select(
        "a", "b"
    )


def _find_unresolved_members(star_edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the members, with their `root`, of hubs that still span several components; `few` marks small hubs."""
    members = union_find.with_root(
        star_edges.filter("crowded").select("hub", "id"), forest
    )
    is_split = F.min("root") < F.max("root")
    is_small = count("*") <= SMALL_HUB_SIZE
    split_hubs = (
        members.groupBy("hub")
        .agg(is_split.alias("divided"), is_small.alias("few"))
        .filter("divided")
        .drop("divided")
    )
    return materialize(
        members.join(materialize(split_hubs, "divided", star_edges), "hub"),
        "unsettled",
        star_edges,
    )


def _all_pairs_across_components(members: DataFrame) -> DataFrame:
    a, b = (
        members.select("hub", col("id").alias(side), col("root").alias(f"root_{side}"))
        for side in "ab"
    )
    return a.join(b, "hub").filter("a < b AND root_a != root_b").select("a", "b")


def _diff_against_hubs(
    members: DataFrame, texts: DataFrame, measure: JaccardMeasure
) -> DataFrame:
    """Return one row per `element` in the symmetric difference of a member and its hub; `distance` is its size.

    Each element is hashed together with its hub, because Spark sorts a single number much faster than a pair.
    """
    pairs = join_pair_attributes(
        members.withColumns({"a": col("hub"), "b": col("id")}), texts, "text"
    )
    # Shingling costs far more than the data size suggests, so repartition evenly instead of letting partitions coalesce.
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession))
    symmetric_diff = concat(
        array_except("own", "of_hub"), array_except("of_hub", "own")
    )
    sets = computed_once(
        measure.with_sets(pairs, of_hub="text_a", own="text_b"),
        different=symmetric_diff,
    )
    size_cols = [F.size("own").alias("size"), F.size("different").alias("distance")]
    exploded = sets.select(
        "hub", "id", "root", *size_cols, explode("different").alias("element")
    )
    return materialize(
        exploded.withColumn("element", xxhash64("hub", "element")), "differences"
    )


def _build_filter_prefixes(differences: DataFrame, threshold: float) -> DataFrame:
    """Return each member's prefix: the traits that could be the rarest it shares with a linked member of its hub.

    A `trait` groups all differences held by exactly the same members. `rest` counts a member's differences from this
    trait onward, ordered rarest first. Two members are linked if their overlap is at least the mean of their `need`.
    """
    trait_aggs = [count("*").alias("holders"), bit_xor(xxhash64("id")).alias("trait")]
    shared = materialize(
        differences.groupBy("element").agg(*trait_aggs).filter("holders > 1"),
        "traits",
        differences,
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("hub", "id").orderBy(desc("holders"), "trait")
    )
    size = col("size")
    distance = col("distance")
    min_similarity = threshold - ROUNDING_TOLERANCE
    prefixes = (
        differences.join(shared, "element")
        .groupBy("hub", "id", "root", "size", "distance", "holders", "trait")
        .count()
        .withColumns(
            {
                "rest": suffix_size,
                "need": distance - size * (1 - min_similarity) / (1 + min_similarity),
            }
        )
        .filter(distance - col("rest") <= size * (1 - min_similarity) / min_similarity)
    )
    return materialize(
        prefixes.select("hub", "trait", "id", "root", "need", "rest"),
        "prefixes",
        differences,
    )


def _prefix_join_across_components(prefixes: DataFrame) -> DataFrame:
    """Pair each member with those in other components that have no greater `need` and can still overlap it enough."""
    join_keys = ["hub", "trait"]

    def select_side(df: DataFrame, side: str) -> DataFrame:
        suffixed_cols = (
            col(column).alias(f"{column}_{side}") for column in ("root", "need", "rest")
        )
        return df.select(*join_keys, col("id").alias(side), *suffixed_cols)

    left = select_side(prefixes, "a")
    right = select_side(prefixes.filter("rest >= need"), "b")
    can_match = "need_b <= need_a AND 2 * least(rest_a, rest_b) >= need_a + need_b"
    # Join to each component's best-case bounds first, so a member skips its own component and any that cannot match.
    bounds = right.groupBy(*join_keys, "root_b").agg(
        F.min("need_b").alias("need_b"), F.max("rest_b").alias("rest_b")
    )
    viable = (
        left.join(materialize(bounds, "best-cases", prefixes), join_keys)
        .filter("root_a != root_b")
        .filter(can_match)
    )
    pairs = (
        viable.drop("need_b", "rest_b")
        .join(right, [*join_keys, "root_b"])
        .filter(can_match)
    )
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def find_similar_components(
    signatures: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    measure: JaccardMeasure,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Return the union-find forest of the items that share a bucket and are linked by `measure`.

    `signatures` has one row per `id` with its `buckets`. `load_texts` takes a DataFrame of distinct `id` values and
    returns one `text` for each. `prefilter` may cheaply discard candidate pairs before their full sets are compared.
    """
    star_edges = _build_star_edges(signatures)
    candidate_ids = star_edges.select(
        explode(array("hub", "id")).alias("id")
    ).distinct()
    texts = materialize(
        load_texts(candidate_ids).select("id", "text"), "candidate-texts"
    )
    hub_pairs = spread(star_edges, "id").select(
        col("hub").alias("a"), col("id").alias("b")
    )
    forest = union_find.union(_verify_pairs(prefilter(hub_pairs), texts, measure))
    unresolved = _find_unresolved_members(star_edges, forest)
    if unresolved.isEmpty():
        return forest
    pairs = _all_pairs_across_components(unresolved.filter("few"))
    large_hub_members = unresolved.filter("NOT few")
    if not large_hub_members.isEmpty():
        prefixes = _build_filter_prefixes(
            _diff_against_hubs(large_hub_members, texts, measure), measure.threshold
        )
        pairs = pairs.unionByName(_prefix_join_across_components(prefixes))
    return union_find.union(
        _verify_pairs(prefilter(pairs.distinct()), texts, measure), forest
    )


def with_component_min(
    df: DataFrame, forest: DataFrame, order_cols: list[str], is_eligible: Column
) -> DataFrame:
    """Add `first`, the minimum of `order_cols` over the eligible rows of each component; null if fewer than two.

    Each row is an occurrence of the item `id`. For items outside the forest, the secondary hash `check` must also match.
    """
    nodes = forest.unionByName(
        forest.select(col("root").alias("id"), "root").distinct()
    )
    component_key = {
        "id": coalesce("root", "id"),
        "check": when(isnull("root"), col("check")).otherwise(0),
    }
    labelled = attach(df, nodes, ["id"]).withColumns(component_key)
    groups = labelled.filter(is_eligible).groupBy(*component_key)
    minima = (
        groups.agg(F.min(struct(*order_cols)).alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return attach(labelled, minima, list(component_key)).drop("root", *component_key)

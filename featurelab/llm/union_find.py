"""Union-find on DataFrames.

A forest is a table of `id` and `root` with one row per non-root node, where each root is the smallest id in its tree.
Each iteration hooks every root under its smallest linked root and compresses all paths by pointer jumping, so both
loops take a logarithmic number of steps. Each step is materialized to shared storage, and nothing is collected.

Skew from a giant component is handled by partial aggregation and by adaptive query execution splitting skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from featurelab.llm.documents import materialize

JUMPS_PER_STEP = 3


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str = "id", output_col: str = "root"
) -> DataFrame:
    """Set `output_col` to the parent of the node in `node_col`, or to the node itself if it has no parent."""
    parents = forest.select(col("id").alias(node_col), col("root").alias("_parent"))
    return (
        df.join(parents, node_col, "left")
        .withColumn(output_col, coalesce("_parent", node_col))
        .drop("_parent")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        compressed = forest
        for _ in range(JUMPS_PER_STEP):
            compressed = with_root(
                compressed.withColumn("before", col("root")), forest, "root"
            )
        root_changed = (col("root") != col("before")).alias("moving")
        compressed = materialize(
            compressed.select("id", "root", root_changed), "forest", forest
        )
        forest = compressed.drop("moving")
        if compressed.filter("moving").isEmpty():
            return forest


def _filter_cross_component_links(links: DataFrame, forest: DataFrame) -> DataFrame:
    root_links = with_root(with_root(links, forest, "a", "a"), forest, "b", "b")
    return materialize(
        root_links.filter("a != b").select("a", "b"), "open-links", links, forest
    )


def union(links: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components of each link's nodes `a` and `b` into a flat forest, starting from `forest` if given."""
    links = materialize(links.filter("a != b"), "links")
    if forest is None:
        forest = links.select(col("a").alias("id"), col("b").alias("root")).filter(
            lit(False)
        )
    else:
        links = _filter_cross_component_links(links, forest)
    while not links.isEmpty():
        new_parents = links.groupBy(greatest("a", "b").alias("id")).agg(
            F.min(least("a", "b")).alias("root")
        )
        forest = _compress_paths(
            materialize(forest.unionByName(new_parents), "hooked", forest, links)
        )
        links = _filter_cross_component_links(links, forest)
    return forest

"""Scoring with a forest that is stored as a table with one row per node.

A node is keyed by `tree` and `node` (0 for the root). It is either a leaf or a split on a `feature`: values of at most
`threshold` go to `left_node`, all others to `right_node`. Trees are broadcast in subforests of bounded size, and each
task traverses all trees of a subforest at once for a batch of rows. The rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from featurelab.arrow_columns import vectors_to_matrix
from featurelab.operators.columns import assemble_features, require_columns
from featurelab.runtime import checkpoint, ship_package

LEAF = "leaf"
# A subforest uses 40 bytes per node. No single tree may exceed this node limit.
NODES_PER_SUBFOREST = 2**21
# Number of (row, tree) pairs traversed together, small enough to fit in the CPU cache.
TRAVERSALS_PER_STEP = 2**16


@dataclass(frozen=True)
class FlatSubforest:
    """A subforest as flat arrays. Both children of a leaf point to itself, so every traversal takes `depth` steps."""

    roots: np.ndarray
    tested: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, nodes: pd.DataFrame, features: Sequence[str], value_col: str
    ) -> FlatSubforest:
        """Validate that the nodes form well-formed trees over `features`, and flatten them into arrays."""

        def raise_if_any(is_invalid: np.ndarray, message: str) -> None:
            if is_invalid.any():
                node = nodes[is_invalid].iloc[0]
                raise ValueError(
                    f"Node {node['node']} of tree {node['tree']} {message.format_map(node)}"
                )

        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        raise_if_any(nodes.isna().any(axis=1), "is incomplete")
        raise_if_any(nodes.duplicated(["tree", "node"]), "is listed twice")
        is_split = (nodes["feature"] != LEAF).to_numpy()
        feature_idx = pd.Index(features).get_indexer(nodes["feature"])
        raise_if_any(
            is_split & (feature_idx < 0), "tests the unknown feature {feature!r}"
        )
        is_root = ~nodes.duplicated("tree").to_numpy()
        raise_if_any(
            is_root & (nodes["node"] != 0),
            "comes first, so the root, node 0, is absent",
        )
        keys = [
            pd.MultiIndex.from_frame(nodes[["tree", name]])
            for name in ("node", "left_node", "right_node")
        ]
        children = np.column_stack(
            [
                np.where(is_split, keys[0].get_indexer(key), nodes.index)
                for key in keys[1:]
            ]
        )
        raise_if_any(children[:, 0] < 0, "leads to the absent node {left_node}")
        raise_if_any(children[:, 1] < 0, "leads to the absent node {right_node}")
        raise_if_any(
            np.bincount(children[is_split].ravel(), minlength=len(nodes)) + is_root > 1,
            "is reached in two ways",
        )
        level, depth = np.flatnonzero(is_root), 0
        while len(level := children[level[is_split[level]]].ravel()):
            depth += 1
        thresholds, values = (
            nodes[name].to_numpy(np.float64) for name in ("threshold", value_col)
        )
        return cls(
            np.flatnonzero(is_root),
            feature_idx.clip(0),
            thresholds,
            children.ravel(),
            values,
            depth,
        )

    def leaf_sums(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values over all trees. Duplicate rows are evaluated only once."""
        unique_rows, inverse = np.unique(inputs, axis=0, return_inverse=True)
        sums = np.empty(len(unique_rows))
        chunk_size = TRAVERSALS_PER_STEP // len(self.roots) + 1
        for start in range(0, len(unique_rows), chunk_size):
            rows = unique_rows[start : start + chunk_size]
            nodes = np.tile(self.roots, (len(rows), 1))
            offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            for _ in range(self.depth):
                nodes = self.children[
                    2 * nodes
                    + (rows.take(offsets + self.tested[nodes]) > self.thresholds[nodes])
                ]
            sums[start : start + chunk_size] = self.values[nodes].sum(axis=1)
        return sums[inverse.ravel()]


def _iter_subforests(
    nodes: DataFrame, features: Sequence[str], value_col: str, max_nodes: int
) -> Iterator[FlatSubforest]:
    tree_sizes = sorted(nodes.groupBy("tree").count().collect())
    starts = []
    remaining_capacity = 0
    if not tree_sizes:
        raise ValueError("The forest has no trees")
    for tree, size in tree_sizes:
        if size > max_nodes:
            raise ValueError(
                f"Tree {tree} has {size:,} nodes, but a grove takes only {max_nodes:,}"
            )
        if size > remaining_capacity:
            starts.append(tree)
            remaining_capacity = max_nodes
        remaining_capacity -= size
    for start, stop in zip(starts, [*starts[1:], tree_sizes[-1].tree + 1]):
        subforest_nodes = nodes.where(col("tree").between(start, stop - 1))
        yield FlatSubforest.of(
            subforest_nodes.toArrow().to_pandas(), features, value_col
        )


def _sum_leaf_values(
    df: DataFrame, subforest: FlatSubforest, features: Sequence[str]
) -> Column:
    broadcast = df.sparkSession.sparkContext.broadcast(subforest)
    return arrow_udf(
        lambda inputs: pa.array(broadcast.value.leaf_sums(vectors_to_matrix(inputs))),
        "double",
    )(assemble_features(features))


def with_mean_leaf_value(
    df: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    value_col: str,
    max_nodes: int = NODES_PER_SUBFOREST,
) -> DataFrame:
    """Add `value_col` with each row's mean leaf value over all trees. Null features are treated as 0.

    Raises ValueError if the forest is malformed or splits on a feature outside `features`. Each subforest of up to
    `max_nodes` nodes takes one pass over the rows.
    """
    require_columns(df, features)
    ship_package(df.sparkSession)
    df = df.withColumn(value_col, lit(0.0))
    n_trees = 0
    for subforest in _iter_subforests(nodes, features, value_col, max_nodes):
        df = checkpoint(df) if n_trees else df
        df = df.withColumn(
            value_col, df[value_col] + _sum_leaf_values(df, subforest, features)
        )
        n_trees += len(subforest.roots)
    return df.withColumn(value_col, df[value_col] / n_trees)

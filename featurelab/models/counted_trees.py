"""Random forest training from label counts per cell, independent of the underlying row count.

Bootstrapping samples each row Poisson(1) times, so it draws Poisson(n) samples from the n rows that share a cell and
label. MLlib does not support per-tree weights and has to sample row by row. Here Spark aggregates the counts and the
trees are distributed across tasks. Training follows MLlib: Gini gain, a random feature subset per node, and pruning of
sibling leaves with the same prediction.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from featurelab.arrow_columns import vectors_to_matrix
from featurelab.models.cells import Binning
from featurelab.runtime import create_local_df, ship_package

if TYPE_CHECKING:
    from featurelab.models.forest import ForestSettings

# Upper bound on cells times features, because the counts are broadcast.
MAX_COUNTED_VALUES = 2**22
TREES_PER_TASK = 50

_NODE_SCHEMA = "tree int, id int, n0 double, n1 double, feature int, bin int, left int"
_ML_CLASSIFICATION_PACKAGE = "org.apache.spark.ml.classification"


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays, with parents before their children.

    `sums` holds the row counts by label, `feature` the split feature, `bin` the last bin routed left, and `left` the
    left child index (-1 for a leaf). The right child is at `left + 1`. `leaves` maps each cell to its leaf node.
    """

    sums: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    leaves: np.ndarray

    def votes(self) -> np.ndarray:
        """Return each cell's probability of label 1, or 0 if the tree sampled no rows."""
        return (self.sums[:, 1] / np.maximum(self.sums.sum(axis=1), 1))[self.leaves]


def _resolve_max_features(max_features: str, n_features: int) -> int:
    sqrt_features = math.ceil(math.sqrt(n_features))
    strategies = {
        "sqrt": sqrt_features,
        "auto": sqrt_features,
        "log2": max(math.ceil(math.log2(n_features)), 1),
        "all": n_features,
    }
    return strategies.get(max_features) or int(max_features)


def _find_best_splits(
    bins: np.ndarray,
    counts: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    n_bins: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each node's best split and return whether its gain is positive, its feature and its bin.

    `candidates` holds each node's candidate features, and `bins` each cell's bins for the candidates of its node.
    """
    widths = n_bins[candidates].ravel()
    n_candidates = candidates.shape[1]
    ends = np.cumsum(widths)
    histogram_ids = np.repeat(np.arange(candidates.size), widths)
    starts = ends - widths
    flat_bins = (starts.reshape(candidates.shape).take(nodes, axis=0) + bins).ravel()
    child_counts = []
    for weights in counts.T:
        cumulative = np.bincount(
            flat_bins + 1, np.repeat(weights, n_candidates), ends[-1] + 1
        ).cumsum()
        child_counts.append(
            (
                cumulative[1:] - cumulative[starts][histogram_ids],
                cumulative[ends][histogram_ids] - cumulative[1:],
            )
        )
    (left0, right0), (left1, right1) = child_counts
    n_left, n_right = left0 + left1, right0 + right1
    gains = np.square(left0 * right1 - left1 * right0) / np.maximum(n_left * n_right, 1)
    gains *= np.minimum(n_left, n_right) >= min_leaf
    max_gains = np.maximum.reduceat(gains, starts[::n_candidates])
    max_gain_idx = np.flatnonzero(gains == max_gains[histogram_ids // n_candidates])
    best_idx = max_gain_idx[np.searchsorted(max_gain_idx, starts[::n_candidates])]
    return (
        max_gains > 0,
        candidates.ravel()[histogram_ids[best_idx]],
        best_idx - starts[histogram_ids[best_idx]],
    )


def _prune_redundant_splits(tree: Tree, levels: Sequence[np.ndarray]) -> Tree:
    """Collapse every split whose two leaves predict the same class. `levels` lists the internal nodes by depth."""
    left = tree.left.copy()
    predicted = tree.sums.argmax(axis=1)
    merged_into = np.arange(len(tree.left))
    for parents in reversed(levels):
        left_ids = left[parents]
        right_ids = left[parents] + 1
        left[
            parents[
                (left[left_ids] < 0)
                & (left[right_ids] < 0)
                & (predicted[left_ids] == predicted[right_ids])
            ]
        ] = -1
    for parents in levels:
        collapsed = parents[left[parents] < 0]
        merged_into[tree.left[collapsed]] = merged_into[tree.left[collapsed] + 1] = (
            merged_into[collapsed]
        )
    keep_mask = merged_into == np.arange(len(left))
    new_ids = np.cumsum(keep_mask) - 1
    left = np.where(left < 0, -1, new_ids[left])
    return Tree(
        tree.sums[keep_mask],
        tree.feature[keep_mask],
        tree.bin[keep_mask],
        left[keep_mask],
        new_ids[merged_into[tree.leaves]],
    )


def grow_tree(
    bins: np.ndarray, counts: np.ndarray, settings: ForestSettings, number: int
) -> Tree:
    """Train one tree, seeded by `number`, from each cell's bins and label counts. Empty cells are only routed to a leaf."""
    rng = np.random.default_rng(number)
    n_features = bins.shape[1]
    counts = (rng.poisson(counts) if settings.bootstrap else counts).astype(np.float64)
    n_bins = bins.max(axis=0).astype(np.int64) + 1
    n_candidates = _resolve_max_features(settings.max_features, n_features)
    cells, (nodes, leaves) = np.arange(len(bins)), np.zeros((2, len(bins)), np.int64)
    node_arrays, levels, level_start, n_nodes = [], [], 0, 1
    while n_nodes:
        candidates, active_counts = rng.random((n_nodes, n_features)).argsort(axis=1)[
            :, :n_candidates
        ], counts.take(cells, axis=0)
        candidate_bins = bins.take(
            cells[:, None] * n_features + candidates.take(nodes, axis=0)
        )
        is_split, feature, last_bin = _find_best_splits(
            candidate_bins, active_counts, nodes, candidates, n_bins, settings.min_leaf
        )
        is_split &= len(levels) < settings.max_depth
        left_child, leaves[cells] = 2 * np.cumsum(is_split) - 2, level_start + nodes
        label_counts = np.column_stack(
            [np.bincount(nodes, weights, n_nodes) for weights in active_counts.T]
        )
        node_arrays.append(
            (
                label_counts,
                feature,
                last_bin,
                np.where(is_split, level_start + n_nodes + left_child, -1),
            )
        )
        levels.append(level_start + np.flatnonzero(is_split))
        cells, nodes = cells[is_split[nodes]], nodes[is_split[nodes]]
        nodes = left_child[nodes] + (
            bins.take(cells * n_features + feature[nodes]) > last_bin[nodes]
        )
        level_start, n_nodes = level_start + n_nodes, 2 * len(levels[-1])
    return _prune_redundant_splits(
        Tree(*map(np.concatenate, zip(*node_arrays)), leaves), levels
    )


def _model_metadata_json(model: str, params: dict, **sizes: int) -> str:
    base_metadata = {
        "class": f"{_ML_CLASSIFICATION_PACKAGE}.{model}",
        "timestamp": 0,
        "sparkVersion": "4.1.0",
        "uid": uuid.uuid4().hex,
    }
    return json.dumps(
        base_metadata
        | {"paramMap": params | {"impurity": "gini"}, "defaultParamMap": {}}
        | sizes
    )


class CellCounts:
    """A table of `cell`, `fold`, `n0` and `n1` that is small enough to broadcast; see `fit`."""

    def __init__(self, counts_df: DataFrame, binning: Binning):
        self._spark = counts_df.sparkSession
        self._n_features = len(binning.widths)
        ship_package(self._spark)
        table = counts_df.select(
            binning.features().alias("bins"), "fold", "n0", "n1"
        ).toArrow()
        bins, cells = np.unique(
            vectors_to_matrix(table["bins"].combine_chunks()).astype(np.uint8),
            axis=0,
            return_inverse=True,
        )
        folds = table["fold"].to_numpy()
        fold_counts = np.zeros((folds.max() + 1, len(bins), 2), np.int64)
        fold_counts[folds, cells] = np.column_stack([table["n0"], table["n1"]])
        self._shared = self._spark.sparkContext.broadcast((bins, fold_counts))

    @classmethod
    def fit(cls, counts_df: DataFrame, binning: Binning) -> CellCounts | None:
        """Broadcast the materialized `counts_df` for tree training, or return None if it is empty or too large."""
        return (
            cls(counts_df, binning)
            if 0 < counts_df.count() * len(binning.widths) <= MAX_COUNTED_VALUES
            else None
        )

    def _by_tasks(
        self,
        task_fn: Callable[..., Iterator[dict]],
        task_args: Sequence[tuple],
        schema: str,
    ) -> DataFrame:
        broadcast_counts = self._shared

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                yield from map(
                    pa.record_batch,
                    task_fn(*broadcast_counts.value, *task_args[task_id]),
                )

        return self._spark.range(
            len(task_args), numPartitions=len(task_args)
        ).mapInArrow(map_partition, schema)

    def votes(
        self,
        subforests: Sequence[tuple[ForestSettings, range, list[int]]],
        n_folds: int,
    ) -> DataFrame:
        """Return each subforest's out-of-fold `margin` for label 1 per `fold` and `cell`, along with `n0` and `n1`.

        A subforest's rows are repeated for every `candidate` that includes it.
        """

        def score_fold(
            bins,
            fold_counts,
            fold: int,
            settings: ForestSettings,
            trees: range,
            candidates: list[int],
        ):
            train_counts = fold_counts.sum(axis=0) - fold_counts[fold]
            cells = np.flatnonzero(fold_counts[fold].any(axis=1))
            margin = sum(
                2 * grow_tree(bins, train_counts, settings, tree_id).votes()[cells] - 1
                for tree_id in trees
            )
            for candidate in candidates:
                key_cols = {
                    "candidate": np.full(len(cells), candidate),
                    "fold": np.full(len(cells), fold),
                    "cell": cells,
                }
                yield key_cols | {
                    "n0": fold_counts[fold, cells, 0],
                    "n1": fold_counts[fold, cells, 1],
                    "margin": margin,
                }

        task_args = [
            (fold, *subforest) for subforest in subforests for fold in range(n_folds)
        ]
        return self._by_tasks(
            score_fold,
            task_args,
            "candidate long, fold long, cell long, n0 long, n1 long, margin double",
        )

    def save_grove(self, settings: ForestSettings, trees: range, path: str) -> None:
        """Train a subforest on all folds and save it in MLlib's model format."""

        def train_trees(bins, fold_counts, tree_ids: range):
            for tree_id in tree_ids:
                tree = grow_tree(bins, fold_counts.sum(axis=0), settings, tree_id)
                node_ids = np.arange(len(tree.left), dtype=np.int32)
                key_cols = {
                    "tree": np.full_like(node_ids, tree_id - trees.start),
                    "id": node_ids,
                }
                split_cols = {
                    name: getattr(tree, name).astype(np.int32)
                    for name in ("feature", "bin", "left")
                }
                yield key_cols | {
                    "n0": tree.sums[:, 0],
                    "n1": tree.sums[:, 1],
                } | split_cols

        task_args = [
            (trees[start : start + TREES_PER_TASK],)
            for start in range(0, len(trees), TREES_PER_TASK)
        ]
        # Split thresholds lie midway between two bins. The gain is not stored.
        node_expr = """struct(
            id, double(n1 > n0) AS prediction, zeroifnull(try_divide(2 * n0 * n1, pow(n0 + n1, 2))) AS impurity,
            array(n0, n1) AS impurityStats, bigint(n0 + n1) AS rawCount, -1D AS gain,
            left AS leftChild, if(left < 0, -1, left + 1) AS rightChild,
            struct(
                if(left < 0, -1, feature) AS featureIndex,
                if(left < 0, array(), array(bin + 0.5D)) AS leftCategoriesOrThreshold, -1 AS numCategories
            ) AS split
        )"""
        nodes_df = self._by_tasks(train_trees, task_args, _NODE_SCHEMA).selectExpr(
            "tree AS treeID", f"{node_expr} AS nodeData"
        )
        nodes_df.write.parquet(f"{path}/data")
        tree_metadata = lit(
            _model_metadata_json("DecisionTreeClassificationModel", {})
        ).alias("metadata")
        tree_ids_df = self._spark.range(len(trees), numPartitions=1).selectExpr(
            "int(id) AS treeID"
        )
        tree_ids_df.select(
            "treeID", tree_metadata, lit(1.0).alias("weights")
        ).write.parquet(f"{path}/treesMetadata")
        sizes = {
            "numFeatures": self._n_features,
            "numClasses": 2,
            "numTrees": len(trees),
        }
        forest_metadata = _model_metadata_json(
            "RandomForestClassificationModel", {"numTrees": len(trees)}, **sizes
        )
        create_local_df(self._spark, [(forest_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")

"""Near-duplicate detection for embeddings, using an exact similarity join based on the subspace pigeonhole principle.

1. Exact duplicates are collapsed into one weighted vector, which is rotated and split into blocks; see `subspaces`.
2. Each block is range-joined using its share of the distance threshold. Spark partitions the vectors into grid cells
   and tiles of bounded size, and each task joins two tiles.
3. A pair is emitted only for the first block in which it is close, so deduplicating candidates needs no shuffle. The
   task verifies cosine similarity and returns only per-vector link counts and a spanning forest, never the pairs.

A very large group of near duplicates would still have quadratic cost. However, vectors within half the threshold
angle of a common centre are all linked to each other, so these dense clusters (the `crowd` column) are counted in
aggregate and compared only with vectors outside the cluster.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from featurelab.arrow_columns import vectors_to_matrix, extend_schema
from featurelab.functions.draws import uniform
from featurelab.llm import union_find
from featurelab.llm.documents import materialize, workspace
from featurelab.llm.subspaces import Subspaces, directions, rescale_rows
from featurelab.llm.words import sizes_to_offsets
from featurelab.operators.joins import LookupTable, attach
from featurelab.runtime import ship_package, get_shuffle_partitions

# Maximum number of vectors sampled to detect dense clusters. This affects only performance, never the result.
SAMPLE_SIZE = 4096
MIN_SAMPLED_MEMBERS = 8
NO_CROWD = EVERY_BLOCK = -1
ROWS_PER_STEP = 2048

_SPACE_KEY = ["label", "dimensions"]
_CONTENT_KEY = ["hash_1", "hash_2"]
_CELL_KEY = [*_SPACE_KEY, "block", "cell"]
_TILE_GROUP_KEY = [*_CELL_KEY, "visiting", "crowd"]
_PLACEMENT_SCHEMA = "codes binary, crowd int, places array<struct<block int, cell bigint, visiting boolean>>"


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the join. They affect only performance, never the result.

    A tile holds about `tile_values` vector components. If a label's vectors fill at most `tiles_without_grid` tiles,
    each vector is replicated once per tile for all blocks. Above that, a grid per block needs less replication.
    """

    tile_values: int = 2**20
    tiles_without_grid: int = 128

    def tiles(self, n_vectors: Column) -> Column:
        """Return the fractional number of tiles needed to hold `n_vectors` vectors."""
        return n_vectors / greatest(
            self.tile_values / greatest("dimensions", lit(16)), lit(1)
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id`, `label`, `vector`, `dimensions` and two content hashes, which are null for invalid rows."""
    vector, label = col("embedding"), col("label")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    min_value = array_min(vector)
    max_value = array_max(vector)
    # This also rejects null elements: `array_contains` returns null, not false, if it finds a null but no match.
    is_complete = ~array_contains(vector, lit(math.nan).cast("float"))
    is_valid = (
        label.isNotNull()
        & is_complete
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value < 0) | (max_value > 0))
    )
    hashes = (
        when(is_valid, xxhash64(lit(name), label, vector)).alias(name)
        for name in _CONTENT_KEY
    )
    base_columns = [
        col("vec_id").cast("bigint").alias("vec_id"),
        label.alias("label"),
        vector.alias("vector"),
    ]
    return embeddings.select(*base_columns, size(vector).alias("dimensions"), *hashes)


def _find_dense_cluster_centres(
    vectors: DataFrame, subspaces: Subspaces, tiling: TilingConfig
) -> dict[int, np.ndarray]:
    """Return the centres of near-duplicate clusters that fill about half a tile or more, keyed by dimensionality."""
    sampled = vectors.select(
        "vector", "dimensions", uniform("crowds", *_CONTENT_KEY).alias("draw")
    )
    sampled = sampled.filter(
        col("draw") < tiling.tiles(lit(2 * MIN_SAMPLED_MEMBERS))
    ).distinct()
    sample = sampled.orderBy("draw").limit(SAMPLE_SIZE).toArrow()
    centres = defaultdict(list)
    for dimensions in sample["dimensions"].unique().to_pylist():
        unit = directions(
            vectors_to_matrix(
                sample.filter(pc.field("dimensions") == dimensions)["vector"]
            )
        )
        adjacency = np.array([unit @ row >= subspaces.threshold for row in unit])
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= MIN_SAMPLED_MEMBERS:
            centres[dimensions].append(unit[members].mean(axis=0))
            adjacency[:, members] = False
    return {
        dimensions: directions(np.array(means)) for dimensions, means in centres.items()
    }


def _assign_dense_clusters(
    unit: np.ndarray, centres: np.ndarray | None, threshold: float
) -> np.ndarray:
    if centres is None:
        return np.full(len(unit), NO_CROWD, np.int32)
    in_cluster = unit @ centres.T >= math.sqrt((1 + threshold) / 2) + 1e-9
    return np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), NO_CROWD).astype(
        np.int32
    )


def _assign_grid_cells(
    codes: np.ndarray, grid_depth: int, subspaces: Subspaces
) -> pa.Array:
    blocks = subspaces.blocks(codes)
    indexed_blocks = enumerate(blocks) if grid_depth else [(EVERY_BLOCK, blocks[0])]
    block_cells = [
        np.broadcast_arrays(np.int32(i), *subspaces.cells(block, grid_depth))
        for i, block in indexed_blocks
    ]
    block, row, cell, is_replica = map(np.concatenate, zip(*block_cells))
    assignments = pa.StructArray.from_arrays(
        [block, cell, is_replica], ["block", "cell", "visiting"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row)), assignments.take(np.argsort(row))
    )


def _place(
    subspaces: Subspaces, centres: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[i : i + ROWS_PER_STEP]
        for batch in batches
        for i in range(0, len(batch), ROWS_PER_STEP)
    ):
        group_keys = np.column_stack([chunk["dimensions"], chunk["halvings"]])
        for dimensions, grid_depth in np.unique(group_keys, axis=0).tolist():
            rows = chunk.filter((group_keys == (dimensions, grid_depth)).all(axis=1))
            unit = directions(vectors_to_matrix(rows["vector"]))
            codes = subspaces.codes(unit)
            yield (
                rows.append_column(
                    "codes", pa.array(map(np.ndarray.tobytes, codes), pa.binary())
                )
                .append_column(
                    "crowd",
                    pa.array(
                        _assign_dense_clusters(
                            unit, centres.value.get(dimensions), subspaces.threshold
                        )
                    ),
                )
                .append_column(
                    "places", _assign_grid_cells(codes, grid_depth, subspaces)
                )
            )


def _deduplicate_vectors(
    vectors: DataFrame, subspaces: Subspaces, tiling: TilingConfig
) -> DataFrame:
    """Return one row per distinct label and vector, with `id`, `copies`, `first_id`, `codes`, `crowd` and `places`."""
    n_tiles = tiling.tiles(approx_count_distinct("hash_1"))
    grid_depth = when(
        n_tiles > max(tiling.tiles_without_grid, 1), ceil(log2(n_tiles))
    ).otherwise(0)
    grid_lookup = LookupTable(
        vectors.groupBy(*_SPACE_KEY).agg(grid_depth.alias("halvings")), _SPACE_KEY
    )
    centres = vectors.sparkSession.sparkContext.broadcast(
        _find_dense_cluster_centres(vectors, subspaces, tiling)
    )
    aggregates = [count("*").alias("copies"), F.min("vec_id").alias("first_id")]
    distinct = grid_lookup.attach(
        vectors.groupBy(*_CONTENT_KEY, *_SPACE_KEY, "vector").agg(*aggregates)
    )
    assigned = distinct.mapInArrow(
        partial(_place, subspaces, centres), extend_schema(distinct, _PLACEMENT_SCHEMA)
    )
    return materialize(
        assigned.withColumn("id", monotonically_increasing_id()), "distinct-vectors"
    )


def _tile_pairs(distinct: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Replicate each vector per tile pair, skipping pairs of two `visiting` tiles or within one dense cluster."""

    def needs_comparison(other: Column) -> Column:
        return ~(other.visiting & col("visiting")) & (
            (other.crowd == NO_CROWD) | (other.crowd != col("crowd"))
        )

    assignments = distinct.select(
        *_SPACE_KEY, "id", "copies", "vector", "codes", "crowd", inline("places")
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    tile_groups = (
        assignments.groupBy(*_TILE_GROUP_KEY)
        .agg(ceil(tiling.tiles(count("*"))).alias("n_tiles"))
        .withColumn(
            "last_tile", F.sum("n_tiles").over(cell_window.orderBy("visiting", "crowd"))
        )
        .withColumn(
            "lots",
            collect_list(struct("visiting", "crowd", "n_tiles", "last_tile")).over(
                cell_window
            ),
        )
        .withColumn("lots", F.filter("lots", needs_comparison))
    )
    return (
        attach(assignments, tile_groups, _TILE_GROUP_KEY, "inner")
        .withColumn("tile", col("last_tile") - pmod(xxhash64("id"), "n_tiles"))
        .withColumn("lot", explode("lots"))
        .withColumn(
            "other",
            explode(expr("sequence(lot.last_tile - lot.n_tiles + 1, lot.last_tile)")),
        )
        .withColumns(
            {"left": least("tile", "other"), "right": greatest("tile", "other")}
        )
        .select(*_CELL_KEY, "left", "right", "tile", "id", "copies", "vector", "codes")
    )


def _find_candidate_pairs(
    rows: pa.Table, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs from two tiles that are close in the tiles' block but not in any earlier block."""
    blocks = subspaces.blocks(
        np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int8).reshape(
            len(rows), -1
        )
    )
    is_left = pc.equal(rows["tile"], rows["left"]).to_numpy()
    tile_block = rows["block"][0].as_py()
    right_indices = (
        None if rows["left"][0] == rows["right"][0] else np.flatnonzero(~is_left)
    )
    if right_indices is not None and not 0 < len(right_indices) < len(rows):
        return
    for block_index in (
        range(len(blocks)) if tile_block == EVERY_BLOCK else [tile_block]
    ):
        for a, b in subspaces.range_join(
            blocks[block_index], np.flatnonzero(is_left), right_indices
        ):
            for earlier_block in blocks[:block_index]:
                is_new = ~subspaces.is_close(earlier_block, a, b)
                a, b = a[is_new], b[is_new]
            yield a, b


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _join_tiles(rows: pa.Table, subspaces: Subspaces) -> pa.Table:
    """Join two tiles and return each linked vector's `id`, with its `n_links` and component `root` in that pair."""
    vectors = rescale_rows(vectors_to_matrix(rows["vector"]))
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    sq_norms = np.vecdot(vectors, vectors)
    n_links = np.zeros(len(rows), np.int64)
    root = np.arange(len(rows))
    for candidates in _find_candidate_pairs(rows, subspaces):
        for start in range(0, len(candidates[0]), ROWS_PER_STEP):
            a, b = (indices[start : start + ROWS_PER_STEP] for indices in candidates)
            is_match = (
                np.vecdot(vectors[a], vectors[b]) / np.sqrt(sq_norms[a] * sq_norms[b])
                >= subspaces.threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
            _union_components(root, a, b)
    return pa.table({"id": ids, "n_links": n_links, "root": ids[root]}).filter(
        n_links > 0
    )


def _find_links(
    distinct: DataFrame, subspaces: Subspaces, tiling: TilingConfig
) -> DataFrame:
    """Return the partial link counts and component roots from all tile pairs and dense clusters."""
    tiles = _tile_pairs(distinct, tiling)
    pair_key = [*_CELL_KEY, "left", "right"]
    # The join costs far more than its input size suggests, so AQE must not coalesce these partitions.
    tiles = tiles.repartition(
        get_shuffle_partitions(distinct.sparkSession), *pair_key
    ).groupBy(*pair_key)
    tile_links = tiles.applyInArrow(
        lambda rows: _join_tiles(rows, subspaces),
        "id bigint, n_links bigint, root bigint",
    )
    members = distinct.filter(col("crowd") != NO_CROWD)
    cluster_key = [*_SPACE_KEY, "crowd"]
    cluster_sizes = members.groupBy(*cluster_key).agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    cluster_links = attach(members, cluster_sizes, cluster_key).select(
        "id", col("size") - col("copies"), "root"
    )
    return materialize(tile_links.union(cluster_links), "links")


def _summarize_links(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return the total link count and connected component for each content key that has links."""
    forest = union_find.union(
        links.select(col("id").alias("a"), col("root").alias("b"))
    )
    totals = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    with_counts = distinct.join(totals, "id", "left").withColumn(
        "n_links", zeroifnull("n_links") + col("copies") - 1
    )
    linked = union_find.with_root(with_counts.filter("n_links > 0"), forest).select(
        *_CONTENT_KEY, "n_links", "first_id", "root"
    )
    linked = materialize(linked, "linked", distinct)
    components = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
        linked,
    )
    return linked.join(components, "root").drop("root", "first_id")


def find_similar_embeddings(
    embeddings: DataFrame,
    subspaces: Subspaces = Subspaces(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label whose cosine similarity meets the threshold.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked to it), `component_id` (the
    smallest id in its connected component) and `kept` (true for the row with that id). Cosine similarity is computed
    exactly, in double precision, and the threshold is inclusive.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or has a null or non-finite
    element. Vectors of different dimensionality are never linked. Duplicate rows are linked to each other, and rows
    that share an id are evaluated independently, each on its own vector. Null ids sort last. Other columns are
    ignored, and an empty input gives an empty result.
    """
    ship_package(embeddings.sparkSession)
    vectors = _prepare_vectors(embeddings)
    with workspace(embeddings.sparkSession):
        distinct = _deduplicate_vectors(
            vectors.dropna(subset=_CONTENT_KEY[:1]), subspaces, tiling
        )
        link_summary = _summarize_links(
            distinct, _find_links(distinct, subspaces, tiling)
        )
        joined = attach(
            vectors.select("vec_id", *_CONTENT_KEY), link_summary, _CONTENT_KEY
        )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )

"""Pairwise correlations between the elements of a vector column, for data too wide for one column per feature.

The centred Gram matrix is split into square tiles, one per pair of stripes (blocks of adjacent features). Each task
reduces its rows to per-tile moments with one matrix product per tile, and buffers only a bounded number of tiles before
emitting them. Spark merges each tile by tree aggregation, so no process ever holds the full matrix and the input rows
are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.arrow_columns import (
    vectors_to_matrix,
    pickle_column,
    extend_schema,
    unpickle_column,
)
from featurelab.functions.numbers import integer_divide
from featurelab.runtime import ship_package

TILE_WIDTH = 256
MAX_BUFFER_BYTES = 64 * 2**20
FAN_IN = 32


@dataclass(frozen=True)
class _StripeStats:
    """The mean, sum of squared deviations, minimum and maximum of each feature in a stripe."""

    mean: np.ndarray
    square: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, other: _StripeStats, n_rows: int, weight: float) -> _StripeStats:
        delta = other.mean - self.mean
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return _StripeStats(
            self.mean + delta * weight,
            self.square + other.square + delta * delta * n_rows * weight,
            *bounds,
        )

    def spread(self) -> np.ndarray:
        """Return the L2 norm of each feature's deviations, or NaN for a constant feature.

        Constant features are detected by comparing min and max, since the deviations are subject to rounding error.
        """
        return np.where(self.low < self.high, np.sqrt(self.square), np.nan)


@dataclass(frozen=True)
class _Tile:
    """The co-moments (sums of products of deviations) of two stripes."""

    n_rows: int
    a: _StripeStats
    b: _StripeStats
    product: np.ndarray

    def merged(self, other: _Tile) -> _Tile:
        """Merge with the pairwise update of Chan, Golub and LeVeque (1979), which is numerically stable for large means."""
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / n_rows
        correction = np.outer(
            other.a.mean - self.a.mean, other.b.mean - self.b.mean
        ) * (self.n_rows * weight)
        stripes = self.a.merged(other.a, self.n_rows, weight), self.b.merged(
            other.b, self.n_rows, weight
        )
        return _Tile(n_rows, *stripes, self.product + other.product + correction)


def _centre_stripe(values: np.ndarray) -> tuple[_StripeStats, np.ndarray]:
    mean = values.mean(axis=0, dtype=np.float64)
    deviations = values - mean
    sum_of_squares = np.einsum("ij,ij->j", deviations, deviations)
    return (
        _StripeStats(mean, sum_of_squares, values.min(axis=0), values.max(axis=0)),
        deviations,
    )


def _iter_tiles(
    batch: pa.RecordBatch, by: Sequence[str], width: int
) -> Iterator[tuple[tuple, _Tile]]:
    """Yield the tiles of each group in a batch, keyed by the group and the start indices of both stripes."""
    indexed_table = pa.Table.from_batches([batch]).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_table.group_by(["_all", *by], use_threads=False).aggregate(
        [("_row", "list")]
    )
    for group in groups.to_pylist():
        values = vectors_to_matrix(batch["_vector"].take(group["_row_list"]))
        stripes = [
            (start, *_centre_stripe(values[:, start : start + width]))
            for start in range(0, values.shape[1], width)
        ]
        for (a, stripe_a, left), (b, stripe_b, right) in combinations_with_replacement(
            stripes, 2
        ):
            yield (*(group[name] for name in by), a, b), _Tile(
                len(values), stripe_a, stripe_b, left.T @ right
            )


def _aggregate_partition_tiles(
    by: Sequence[str],
    width: int,
    held_bytes: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple, _Tile] = {}

    def serialise_tile(key: tuple, tile: _Tile) -> pa.RecordBatch:
        return pa.record_batch(
            [*([value] for value in key), pickle_column(tile)], schema
        )

    for batch in batches:
        for key, tile in _iter_tiles(batch, by, width):
            if key in buffer:
                buffer[key] = buffer[key].merged(tile)
            elif 8 * (width + 8) ** 2 * (len(buffer) + 1) <= held_bytes:
                buffer[key] = tile
            else:
                yield serialise_tile(key, tile)
    yield from map(serialise_tile, buffer, buffer.values())


def _merge_tiles(tiles: pa.Table) -> _Tile:
    return reduce(_Tile.merged, unpickle_column(tiles["_tile"]))


def _tiles_to_correlations(tiles: pa.Table, by: Sequence[str]) -> pa.Table:
    tile = _merge_tiles(tiles)
    first_row = tiles.slice(0, 1)
    a, b = np.indices(tile.product.shape, np.int32).reshape(2, -1) + np.array(
        [first_row["a"], first_row["b"]]
    )
    r = (tile.product / tile.a.spread()[:, None] / tile.b.spread()).clip(-1, 1).ravel()
    columns = {name: pa.repeat(first_row[name][0], len(r)) for name in by} | {
        "a": a,
        "b": b,
    }
    columns |= {
        "n_rows": np.full(len(r), tile.n_rows),
        "r": pa.array(np.where(a == b, 1.0, r), mask=np.isnan(r)),
    }
    return pa.table(columns).filter(a <= b)


def vector_correlations(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    tile_width: int = TILE_WIDTH,
    held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Compute `n_rows` and Pearson's `r` per group and pair of zero-based indices `a` <= `b` of an array column.

    The vectors in a group must have equal length and no missing values. `r` is null if either feature is constant
    (always the case in a single-row group) or has a non-finite value. Otherwise the diagonal is exactly 1.
    """
    ship_package(df.sparkSession)
    vectors_df = df.select(*by, lit(True).alias("_all"), col(column).alias("_vector"))
    key = [*by, "a", "b"]
    schema = extend_schema(df.select(*by), "a int, b int, _tile binary")
    n_slots = vectors_df.rdd.getNumPartitions()
    tiles_df = vectors_df.mapInArrow(
        partial(
            _aggregate_partition_tiles,
            by,
            tile_width,
            held_bytes,
            to_arrow_schema(schema),
        ),
        schema,
    )
    tiles_df = tiles_df.withColumn("_slot", spark_partition_id())

    def merge_partials(partials: pa.Table) -> pa.Table:
        return (
            partials.drop_columns("_tile")
            .slice(0, 1)
            .append_column("_tile", pickle_column(_merge_tiles(partials)))
        )

    while n_slots > FAN_IN:
        tiles_df = tiles_df.withColumn("_slot", integer_divide("_slot", FAN_IN))
        n_slots = math.ceil(n_slots / FAN_IN)
        tiles_df = tiles_df.groupBy(*key, "_slot").applyInArrow(
            merge_partials, tiles_df.schema
        )
    output_schema = extend_schema(
        df.select(*by), "a int, b int, n_rows bigint, r double"
    )
    return tiles_df.groupBy(*key).applyInArrow(
        lambda group: _tiles_to_correlations(group, by), output_schema.toNullable()
    )

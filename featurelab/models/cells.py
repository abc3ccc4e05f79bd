"""Feature binning and pre-aggregation for decision tree training.

A tree depends only on binned feature values, so rows with identical bins are grouped into a cell, and one aggregation
yields the label counts per cell that training needs. With few features the number of cells is bounded, so downstream
cost is independent of the row count. With many features nearly every row has its own cell, so cells are always kept
in a DataFrame.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    expr,
    lit,
    shiftleft,
    shiftright,
)

from featurelab.functions.flags import flag

BITS_PER_NUMBER = 5
N_BINS = 2**BITS_PER_NUMBER
BITS_PER_WORD = 63


def _bin_index(col_name: str, edges: Sequence[float]) -> Column:
    """Count the ascending `edges` that a value exceeds, using binary search (five comparisons for 32 bins)."""
    escaped_name = col_name.replace("`", "``")

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{escaped_name}` > double('{edges[mid]}'), {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return expr(build_search_expr(0, len(edges)))


@dataclass(frozen=True)
class Binning:
    """Bit-packs a row's 0/1 flags and binned numeric features into an array of bigints. Nulls are encoded as 0."""

    flags: Sequence[str]
    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, flag_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> Binning:
        """Compute bin edges from the approximate quantiles of the numeric columns."""
        quantiles = df.approxQuantile(
            list(numeric_cols), [n / N_BINS for n in range(1, N_BINS)], 1e-4
        )
        return cls(
            list(flag_cols),
            {name: sorted(set(edges)) for name, edges in zip(numeric_cols, quantiles)},
        )

    @property
    def widths(self) -> list[int]:
        """The bit width of each feature: numeric features sorted by name, then flags."""
        return [BITS_PER_NUMBER] * len(self.edges) + [1] * len(self.flags)

    @property
    def places(self) -> list[tuple[int, int]]:
        """The word index and bit offset of each feature. No feature spans two words."""
        positions, word, shift = [], 0, 0
        for width in self.widths:
            if shift + width > BITS_PER_WORD:
                word, shift = word + 1, 0
            positions.append((word, shift))
            shift += width
        return positions

    def cell(self) -> Column:
        """Build the `cell` column, an array of bit-packed bigint words."""
        bins = [_bin_index(name, self.edges[name]) for name in sorted(self.edges)]
        values = [*bins, *(flag(col(name) == 1) for name in self.flags)]
        fields_by_word = defaultdict(list)
        for value, (word, shift) in zip(values, self.places):
            fields_by_word[word].append(shiftleft(value.cast("bigint"), shift))
        # With a plain sum, codegen would put every comparison into one method, too large for the JVM to compile.
        words = (
            aggregate(array(*fields), lit(0).cast("bigint"), lambda acc, x: acc + x)
            for fields in fields_by_word.values()
        )
        return array(*words).alias("cell")

    def features(self) -> Column:
        """Unpack the `cell` column into an array of doubles."""
        shifted = (shiftright(col("cell")[word], shift) for word, shift in self.places)
        values = (bits % 2**width for bits, width in zip(shifted, self.widths))
        return array(*values).cast("array<double>")

    def count(self, df: DataFrame, label: Column, by: Sequence[str] = ()) -> DataFrame:
        """Count the rows with label 0 (`n0`) and label 1 (`n1`), grouped by cell and the `by` columns."""
        return df.groupBy(self.cell(), *by).agg(
            count_if(label == 0).alias("n0"), count_if(label == 1).alias("n1")
        )

"""Tree aggregation of per-task partial results, so that no single process receives all of them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featurelab.arrow_columns import pickle_column, unpickle_column
from featurelab.functions.numbers import integer_divide

FAN_IN = 16

# One dict of named arrays per model. The arrays can be summed across tasks.
Sums = list[dict[str, np.ndarray]]


@np.errstate(over="ignore", invalid="ignore")
def add(totals: Sums, more: Sums) -> Sums:
    """Add `more` to `totals` in place and return `totals`."""
    for acc, increment in zip(totals, more):
        for name in acc:
            acc[name] += increment[name]
    return totals


def sum_partials(partials: pa.Table) -> Sums:
    """Sum the pickled `sums` column, in `slot` order to keep the result deterministic."""
    return reduce(
        add,
        unpickle_column(
            partials["sums"][row_index] for row_index in np.argsort(partials["slot"])
        ),
    )


def merge_slots(
    partials: DataFrame, n_slots: int, down_to: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the `sums` of adjacent slots, FAN_IN at a time, until each group has at most `down_to` rows."""

    def sum_group(group: pa.Table) -> pa.Table:
        key = group.select([*by, "parent"]).rename_columns([*by, "slot"]).slice(0, 1)
        return key.append_column("sums", pickle_column(sum_partials(group)))

    while n_slots > down_to:
        by_parent = partials.withColumn(
            "parent", integer_divide(col("slot"), FAN_IN)
        ).groupBy(*by, "parent")
        partials = by_parent.applyInArrow(sum_group, partials.schema)
        n_slots = math.ceil(n_slots / FAN_IN)
    return partials

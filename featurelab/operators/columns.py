"""Column selection, validation and casting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from featurelab.functions.flags import all_of
from featurelab.functions.numbers import finite_or_null, is_finite

FLOATING_TYPES = ("double", "float")

# A column name, a zero-based index, or an inclusive `slice(first, last)` of names.
Selector = str | int | slice


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "The input"
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns like `DataFrame.drop`, but raise an error if one does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def parse_selector(text: str) -> Selector:
    """Parse a command-line column selector such as 'strike', '3' or 'p_bid:p_ask'."""
    if ":" in text:
        return slice(*text.split(":", 1))
    return int(text) if text.isdecimal() else text


def resolve_columns(df: DataFrame, selectors: Iterable[Selector]) -> list[str]:
    """Resolve selectors to column names, in order. Either end of a range may be omitted."""
    available, names = df.columns, []
    for selector in selectors:
        if isinstance(selector, slice):
            first = selector.start or available[0]
            last = selector.stop or available[-1]
            require_columns(df, [first, last])
            names += available[available.index(first) : available.index(last) + 1]
        else:
            names.append(available[selector] if isinstance(selector, int) else selector)
    require_columns(df, names)
    return names


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    require_columns(df, types)
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in FLOATING_TYPES
        }
    )


def drop_incomplete(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the rows in which all the named columns are non-null and, if floating-point, finite."""
    require_columns(df, names)
    types = dict(df.dtypes)
    return df.filter(
        all_of(
            is_finite(n) if types[n] in FLOATING_TYPES else col(n).isNotNull()
            for n in names
        )
    )


def assemble_features(names: Sequence[str], fill_value: float = 0.0) -> Column:
    """Combine the named columns into an array of doubles, replacing nulls with `fill_value`."""
    return array(
        *(coalesce(col(name).cast("double"), lit(fill_value)) for name in names)
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in downstream filters.

    Catalyst inlines a projected expression into every filter that references it. It does not push such filters
    through a generator, so the values are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )

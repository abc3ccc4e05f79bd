"""Helpers for combining boolean conditions and converting them to 0/1 flags."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from featurelab.functions import ColumnOrName, as_column

Rules = Mapping[str, Column]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def flags(rules: Rules) -> dict[str, Column]:
    """Build one flag column per named condition, for use with `withColumns`."""
    return {name: flag(condition) for name, condition in rules.items()}


def cross_conditions(left: Rules, right: Rules) -> dict[str, Column]:
    """Combine every left condition with every right condition using AND, naming each `<left>_<right>`."""
    return {
        f"{a}_{b}": left_cond & right_cond
        for a, left_cond in left.items()
        for b, right_cond in right.items()
    }


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def all_zero(*values: ColumnOrName) -> Column:
    """Check whether every value is 0; null does not count as 0."""
    return all_of(as_column(value) == 0 for value in values)


def first_failure(checks: Rules, default: str = "ok") -> Column:
    """Return the name of the first check that is false or null, or `default` if all pass."""
    status = lit(default)
    for name, condition in reversed(list(checks.items())):
        status = when(condition, status).otherwise(name)
    return status

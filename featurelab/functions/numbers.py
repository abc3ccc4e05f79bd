"""Numeric expressions: missing values, strict parsing, integer division and the normal distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    translate,
    trim,
    when,
)

from featurelab.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Up to 18 digits always fit in a bigint.
DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

# Hart's (1968) rational approximation of the normal tail, as given by West (2005); highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_END = 37.0


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null, and true otherwise."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def _null_if_nan(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal with optional sign, point and exponent; return null for any other input."""
    text = as_column(text)
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Overflow gives infinity, and 0 * inf is NaN. Unlike `finite_or_null`, this is branch-free, so Spark parses once.
    return _null_if_nan(number + 0.0 * number)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for any other input."""
    text = as_column(text)
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Parse a number with comma thousands separators, e.g. ' 1,204' becomes 1204."""
    return parse_number(trim(translate(text, ",", "")))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage as a fraction, e.g. '1,131.25%' becomes 11.3125."""
    return parse_number(trim(translate(text, "%,", ""))) / 100


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division of non-negative numbers without casting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def ceil_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide like `integer_divide`, but round up."""
    return integer_divide(dividend, divisor) + (as_column(dividend) % divisor > 0).cast(
        "bigint"
    )


def parity(number: ColumnOrName) -> Column:
    """Return 1 if the number is odd, and 0 if it is even or null."""
    return coalesce(pmod(as_column(number), lit(2)), lit(0)).cast("int")


def row_max(*values: ColumnOrName) -> Column:
    """Return the row-wise maximum of the columns, ignoring null and NaN."""
    return greatest(*map(_null_if_nan, values))


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def normal_pdf(x: ColumnOrName) -> Column:
    """Compute the standard normal probability density function."""
    x = as_column(x)
    return exp(x * x * -0.5) / math.sqrt(2 * math.pi)


def normal_cdf(x: ColumnOrName) -> Column:
    """Compute the standard normal cumulative distribution function, accurate to about 1e-15."""
    x = as_column(x)
    abs_x = least(F.abs(x), lit(_TAIL_END))
    ratio = _evaluate_polynomial(abs_x, _TAIL_NUMERATOR) / _evaluate_polynomial(
        abs_x, _TAIL_DENOMINATOR
    )
    tail = exp(x * x * -0.5) * ratio
    return _null_if_nan(F.abs((x > 0).cast("double") - tail))

"""Date construction, parsing, formatting and day counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    floor,
    least,
    lit,
    pmod,
    translate,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from featurelab.functions import ColumnOrName, as_column

DAYS_PER_YEAR = 365
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"
# 5 January 1970, four days after the epoch, was a Monday.
_FIRST_MONDAY = 4


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a Gregorian date, or return null if it is invalid or outside years 1 to 9999."""
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(as_column(year).between(1, 9999), midnight.cast("date"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd or yyyy/MM/dd date; return null for any other input."""
    return when(
        as_column(text).rlike(_DATE_PATTERN), translate(text, "/", "-").try_cast("date")
    )


def format_month_day_year(date: ColumnOrName) -> Column:
    """Format a date as month/day/year without zero padding, e.g. '1/17/2025'."""
    month, day, year = (
        part(date).cast("string") for part in (F.month, dayofmonth, F.year)
    )
    return concat(month, lit("/"), day, lit("/"), year)


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the year fraction from `start` to `end`, as calendar days divided by 365."""
    return datediff(end, start) / DAYS_PER_YEAR


def business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from `start` (inclusive) to `end` (exclusive); negative if `end` is earlier."""
    is_reversed = (as_column(start) > as_column(end)).cast("int")

    def count_weekdays_before(date: ColumnOrName) -> Column:
        days = unix_date(date) + is_reversed - _FIRST_MONDAY
        return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))

    return (count_weekdays_before(end) - count_weekdays_before(start)).cast("int")

"""Parse raw lines from the option vendor's files into typed quotes.

A CSV reader cannot account for every line of these files: they contain byte-order marks, repeated headers and
truncated lines. Parsing uses only projections, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    get,
    posexplode,
    regexp_replace,
    split,
    trim,
    when,
)

from featurelab.functions.dates import parse_date
from featurelab.functions.flags import all_of, first_failure
from featurelab.functions.numbers import INTEGER_PATTERN, parse_digits, parse_number
from featurelab.functions.vectors import name_of
from featurelab.operators.columns import evaluate_once
from featurelab.sources.schemas import VENDOR_QUOTE

FIELDS = list(VENDOR_QUOTE)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER_MARKER = "[QUOTE_UNIXTIME]"
KEY_FIELDS = ("quote_unixtime", "expire_date", "strike")
# Put-side fields, in file order; call-side fields, sizes and most Greeks are unused.
PUT_FIELDS = (
    "underlying_last",
    "expire_date",
    "dte",
    "strike",
    "p_bid",
    "p_ask",
    "p_last",
    "p_delta",
    "p_rho",
    "p_iv",
    "p_volume",
    "strike_distance_pct",
)
QUOTE_FIELDS = ("quote_unixtime", *PUT_FIELDS)
# Strings that represent a missing value.
NULL_VALUES = ("", "NaN", "nan", "NA", "N/A", "NULL", "null")

SKIPPED_OUTCOMES = ("blank", "header")
REJECTED_OUTCOMES = ("wrong_width", "bad_key")
ACCEPTED_OUTCOME = "accepted"

_PARSERS = {"bigint": parse_digits, "date": parse_date, "double": parse_number}


def _get_field(name: str) -> Column:
    return trim(get("fields", FIELDS.index(name)))


def _split_fields(lines: DataFrame) -> DataFrame:
    line = col("line")
    has_bom_or_cr = line.startswith(BYTE_ORDER_MARK) | line.endswith("\r")
    stripped_line = when(
        has_bom_or_cr, regexp_replace(line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(line)
    return evaluate_once(lines, {"fields": split(stripped_line, ",")})


def _layout_checks() -> dict[str, Column]:
    n_fields = array_size("fields")
    first_field = _get_field(FIELDS[0])
    return {
        "blank": (n_fields > 1) | (first_field != ""),
        "header": first_field != HEADER_MARKER,
        "wrong_width": n_fields == len(FIELDS),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed quote fields and an `outcome` column that marks each line as skipped, rejected or accepted."""
    typed_df = _split_fields(lines).withColumns(
        {name: _PARSERS[VENDOR_QUOTE[name]](_get_field(name)) for name in QUOTE_FIELDS}
    )
    checks = _layout_checks() | {
        "bad_key": all_of(col(name).isNotNull() for name in KEY_FIELDS)
    }
    return typed_df.withColumn("outcome", first_failure(checks, ACCEPTED_OUTCOME)).drop(
        "fields"
    )


def select_accepted_quotes(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted quotes with their source file and line number."""
    accepted_df = parsed_df.filter(col("outcome") == ACCEPTED_OUTCOME)
    return accepted_df.select(
        "file_id", "line_no", "ticker", "delivered_at", *QUOTE_FIELDS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that failed to parse, with their raw text and the rejection `reason`."""
    rejected_df = parsed_df.filter(col("outcome").isin(*REJECTED_OUTCOMES))
    return rejected_df.select(
        "file_id", "line_no", "ticker", "line", col("outcome").alias("reason")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer each field's narrowest type and count its values by kind, using lines with the expected field count."""
    text = trim("text")
    value_kind = (
        when(text.isin(*NULL_VALUES), "missing")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(parse_number(text).isNotNull(), "decimal")
        .otherwise("text")
    )
    values = (
        _split_fields(lines)
        .filter(all_of(_layout_checks().values()))
        .select(posexplode("fields").alias("position", "text"))
        .select("position", value_kind.alias("kind"))
    )
    all_positions = lines.sparkSession.range(0, len(FIELDS), 1, 1).select(
        col("id").cast("int").alias("position")
    )
    counts = {
        f"n_{name}": count_if(col("kind") == name)
        for name in ("missing", "integer", "decimal", "text")
    }
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(expr("n_integer > 0 AND n_missing + n_decimal = 0"), "bigint")
        .otherwise("double")
    )
    return (
        values.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "position",
            name_of("position", FIELDS).alias("column_name"),
            inferred_type.alias("inferred_type"),
            *counts,
        )
    )

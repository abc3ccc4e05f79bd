"""Read and write standard CSV: UTF-8, a header row, no index column, and quotes escaped by doubling."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, nullif, trim
from pyspark.sql.types import StructType

from featurelab.functions.dates import parse_date
from featurelab.functions.numbers import finite_or_null
from featurelab.operators.columns import cast_columns, require_columns
from featurelab.sources.schemas import Schema

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"


def write_csv(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as CSV to a new directory. Empty strings and non-finite numbers become empty fields."""
    cleaned_cols = {
        name: finite_or_null(name)
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    cleaned_cols |= {
        name: nullif(name, lit("")) for name, dtype in df.dtypes if dtype == "string"
    }
    writer = df.withColumns(cleaned_cols).write.partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, lineSep=LINE_END).csv(
        location
    )


def _build_reader(
    spark: SparkSession, skip_space: bool, multiline: bool
) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=skip_space,
        multiLine=multiline,
        recursiveFileLookup=True,
    )


def read_csv(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | str | None = None,
    *,
    skip_space: bool = False,
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Recursively read the CSV files under `location`.

    If `schema` is given, every file's header must match it; otherwise the schema is inferred. `skip_space` ignores
    leading whitespace in fields. `multiline` allows line breaks in quoted fields, but makes files non-splittable.
    `line_end` is auto-detected by default; set it to preserve carriage returns inside values.
    """
    reader = _build_reader(spark, skip_space, multiline)
    return reader.csv(
        location,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        lineSep=line_end,
    )


def _normalise_header(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


def read_csv_columns(
    spark: SparkSession,
    location: str,
    schema: Schema,
    *,
    skip_space: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the columns in `schema` from third-party CSV files.

    Header matching ignores case and punctuation, so 'PassengerId' and '[P_LAST]' map to `passenger_id` and
    `p_last`. A missing column raises an error; values that cannot be cast become null.
    """
    raw_df = _build_reader(spark, skip_space, multiline).csv(
        str(location), enforceSchema=False
    )
    header_map = {_normalise_header(name): name for name in schema}
    renamed_df = raw_df.toDF(
        *(
            header_map.get(_normalise_header(header), f"_other_{i}")
            for i, header in enumerate(raw_df.columns)
        )
    )
    require_columns(renamed_df, schema, str(location))
    date_cols = {
        name: parse_date(trim(name))
        for name, dtype in schema.items()
        if dtype == "date"
    }
    return cast_columns(renamed_df.withColumns(date_cols), schema).select(*schema)

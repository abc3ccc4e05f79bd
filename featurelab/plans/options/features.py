"""Feature engineering on the quote history: derived features, missing value filtering, splits and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurelab.operators.columns import (
    drop_columns,
    drop_incomplete,
    null_non_finite,
    parse_selector,
    require_columns,
)
from featurelab.operators.ordering import number_rows
from featurelab.operators.pricing import (
    AS_WRITTEN,
    STANDARD,
    with_binomial_step,
    with_put_values,
)
from featurelab.operators.scaling import fit_min_max
from featurelab.operators.splits import exact_split, hash_split
from featurelab.runtime import checkpoint, scratch_folder, spread
from featurelab.sources.csv_files import read_csv_columns
from featurelab.sources.exports import publish
from featurelab.sources.inputs import read_input
from featurelab.sources.schemas import VENDOR_QUOTE
from featurelab.sources.vendor_lines import PUT_FIELDS

# The models target short-term premiums, so quotes with at least this many days to expiry are excluded.
MAX_DAYS_TO_EXPIRY = 60
SPLIT_SEED = 1

TARGET = "p_last"
QUOTED_INPUTS = tuple(
    name for name in PUT_FIELDS if name not in ("expire_date", TARGET)
)
DERIVED_INPUTS = ("p_int_value", "p_ext_value", "put_up", "put_dn", "p_0")
# Time value is derived from the target, so the standard model excludes it to avoid target leakage.
MODEL_INPUTS = {
    AS_WRITTEN: (*QUOTED_INPUTS, *DERIVED_INPUTS),
    STANDARD: (
        *QUOTED_INPUTS,
        *(name for name in DERIVED_INPUTS if name != "p_ext_value"),
    ),
}


def read_history(
    spark: SparkSession,
    data_dir: str,
    vendor_csv: str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Read the history table, or a single ticker's history from the vendor's CSV files if `vendor_csv` is set."""
    if not vendor_csv:
        return read_input(spark, data_dir, "option_history")
    if not ticker:
        raise ValueError(
            "The vendor's files do not name their ticker, so it must be given"
        )
    quotes = read_csv_columns(
        spark, vendor_csv, VENDOR_QUOTE, skip_space=True, multiline=False
    )
    # Assign IDs by sorting on column values, so IDs and seeded splits do not depend on how the files are partitioned.
    quotes_with_ids = number_rows(checkpoint(quotes), list(VENDOR_QUOTE), "quote_id")
    return quotes_with_ids.select(
        "quote_id", lit(ticker).alias("ticker"), *VENDOR_QUOTE
    )


def filter_short_dated(
    quotes: DataFrame, max_days: float = MAX_DAYS_TO_EXPIRY
) -> DataFrame:
    """Keep quotes with a finite `dte` below `max_days`. Both predicates are pushed down to the scan."""
    return quotes.filter((col("dte") < max_days) & (col("dte") > -math.inf))


def select_put_quotes(history: DataFrame) -> DataFrame:
    """Drop the vendor columns that no model uses. Raises an error if a required column is missing."""
    require_columns(history, ["quote_id", "ticker", *PUT_FIELDS], "The option history")
    return drop_columns(
        history, [name for name in VENDOR_QUOTE if name not in PUT_FIELDS]
    )


def derive_features(quotes: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """Replace non-finite values with null and add the intrinsic value, time value and binomial features."""
    valued_quotes = with_put_values(
        null_non_finite(quotes), "underlying_last", "strike", TARGET, mode
    )
    return with_binomial_step(valued_quotes, "underlying_last", "strike", mode)


def build_history_features(history: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """Build the feature table: the put columns and derived features of every short-dated quote."""
    return derive_features(
        spread(filter_short_dated(select_put_quotes(history)), "quote_id"), mode
    )


def option_feature_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    vendor_csv: str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Derive the value and binomial features of all short-dated quotes and export them as CSV."""
    features = build_history_features(read_history(spark, data_dir, vendor_csv, ticker))
    publish(
        output or scratch_folder(spark, "option-features"),
        "csv",
        option_features=features,
    )
    return features


def option_standard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the standard intrinsic value, time value and one-step binomial price of every quote."""
    return derive_features(
        select_put_quotes(read_history(spark, data_dir)), STANDARD
    ).select("quote_id", *DERIVED_INPUTS)


def option_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep short-dated quotes that have every input and the target, for models that cannot handle missing values."""
    required_columns = [*QUOTED_INPUTS, TARGET]
    return drop_incomplete(
        filter_short_dated(read_history(spark, data_dir)), required_columns
    ).select("quote_id", *required_columns)


def option_train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the short-dated quotes for validation, using a seeded random split."""
    return exact_split(
        filter_short_dated(read_history(spark, data_dir)).select("quote_id"),
        "quote_id",
        SPLIT_SEED,
    )


def option_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the short-dated quotes by hash, so assignments stay stable as the history grows."""
    return hash_split(
        filter_short_dated(read_history(spark, data_dir)).select("quote_id"),
        ["quote_id"],
        SPLIT_SEED,
    )


def option_scaled_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    inputs: Sequence[str] = MODEL_INPUTS[AS_WRITTEN],
) -> DataFrame:
    """Min-max scale the inputs and target to [0, 1], fill missing values with 0, and save the fitted ranges.

    Each input selects feature table columns by name, zero-based index, or inclusive range 'first:last'.
    """
    features = derive_features(
        filter_short_dated(select_put_quotes(read_history(spark, data_dir)))
    )
    selectors = [parse_selector(spec) for spec in inputs]
    scaler = fit_min_max(features, [*selectors, TARGET])
    publish(output or scratch_folder(spark, "option-matrix"), extents=scaler.extents())
    return scaler.matrix(features, selectors, TARGET).select(
        "quote_id", "features", "target"
    )


JOBS = (
    option_feature_export,
    option_standard_features,
    option_complete_rows,
    option_train_validation_split,
    option_stable_split,
    option_scaled_matrix,
)

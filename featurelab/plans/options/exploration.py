"""Exploratory analysis of the quote history: profiling, sorting and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from featurelab.functions.numbers import finite_or_null, is_finite
from featurelab.operators.correlation import (
    correlate_with,
    correlation_matrix,
    rank_correlations,
)
from featurelab.operators.joins import attach
from featurelab.operators.ordering import number_rows
from featurelab.operators.profiling import distinct_with_first_key, numeric_profile
from featurelab.plans.options.features import (
    TARGET,
    build_history_features,
    read_history,
)
from featurelab.plans.options.market import live_prices
from featurelab.sources.inputs import read_input

EXPECTED_MOVE = 0.10
# 2**14 HyperLogLog registers keep the standard error of distinct counts under 1%.
SKETCH_BITS = 14
MEDIAN_ACCURACY = 1_000


def option_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing value count and range of each floating-point column in the history."""
    history = read_history(spark, data_dir)
    return numeric_profile(
        history, [name for name, dtype in history.dtypes if dtype == "double"]
    )


def approx_option_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticker in one pass with mergeable sketches: expiry and contract counts, median IV and volume."""

    def approx_distinct_if(condition: Column, *columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, xxhash64(*columns)), SKETCH_BITS)
        )

    has_expiry = col("expire_date").isNotNull()
    return (
        read_history(spark, data_dir)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_quotes"),
            approx_distinct_if(has_expiry, "expire_date").alias("n_expiries"),
            approx_distinct_if(
                has_expiry & is_finite("strike"), "expire_date", "strike"
            ).alias("n_contracts"),
            percentile_approx(finite_or_null("p_iv"), 0.5, MEDIAN_ACCURACY).alias(
                "median_iv"
            ),
            percentile_approx(finite_or_null("p_volume"), 0.5, MEDIAN_ACCURACY).alias(
                "median_volume"
            ),
        )
    )


def expiry_dates_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticker's distinct expiry dates in order of first appearance in the history."""
    expiry_dates = distinct_with_first_key(
        read_history(spark, data_dir), ["ticker", "expire_date"], "quote_id"
    )
    # Each window partition has at most one row per calendar day, regardless of the ticker's quote count.
    return expiry_dates.withColumn(
        "position",
        row_number().over(Window.partitionBy("ticker").orderBy("first_quote_id")),
    )


def option_history_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the history, ordered by expiry date and then days to expiry, both descending."""
    quotes = read_history(spark, data_dir).select(
        "quote_id", "expire_date", finite_or_null("dte").alias("dte")
    )
    return number_rows(
        quotes, [desc_nulls_last("expire_date"), desc_nulls_last("dte"), "quote_id"]
    )


def expected_move_filter(
    spark: SparkSession, data_dir: str, *, move: float = EXPECTED_MOVE
) -> DataFrame:
    """Keep quotes whose underlying price is above the ticker's live price minus the expected move."""
    live_price = col("price")
    thresholds = live_prices(read_input(spark, data_dir, "spot_prices")).select(
        "ticker",
        live_price.alias("live_price"),
        (live_price - live_price * move).alias("threshold"),
    )
    quotes = read_history(spark, data_dir).select(
        "quote_id", "ticker", "underlying_last"
    )
    valid_quotes = quotes.filter(is_finite("underlying_last"))
    return attach(valid_quotes, thresholds, ["ticker"], "inner").filter(
        "underlying_last > threshold"
    )


def _numeric_features(features: DataFrame) -> list[str]:
    return features.drop("quote_id", "ticker", "expire_date").columns


def premium_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw and derived features by their correlation with the premium, for each ticker."""
    features = build_history_features(read_history(spark, data_dir))
    return rank_correlations(
        correlate_with(features, _numeric_features(features), TARGET, ["ticker"]),
        ["ticker"],
    )


def option_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the raw and derived features across all tickers."""
    features = build_history_features(read_history(spark, data_dir))
    return correlation_matrix(features, _numeric_features(features))


JOBS = (
    option_history_profile,
    approx_option_profile,
    expiry_dates_first_seen,
    option_history_sorted,
    expected_move_filter,
    premium_correlation_ranking,
    option_correlation_matrix,
)

"""Black-Scholes prices and Greeks for the full quote history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.functions.dates import years_between
from featurelab.functions.numbers import is_finite
from featurelab.operators.columns import evaluate_once
from featurelab.operators.metrics import regression_errors
from featurelab.operators.pricing import (
    GREEKS,
    MODES,
    RISK_FREE_RATE,
    explode_modes,
    with_black_scholes,
)
from featurelab.plans.options.features import TARGET, read_history


def _price_quotes(quotes: DataFrame, mode: str | Column, rate: float) -> DataFrame:
    years_to_expiry = years_between("quote_date", "expire_date")
    return with_black_scholes(
        quotes, "underlying_last", "strike", "p_iv", years_to_expiry, mode, rate
    )


def put_fair_prices(
    spark: SparkSession, data_dir: str, *, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Price every put in the history with Black-Scholes, returning one price column per mode."""
    quotes = read_history(spark, data_dir)
    for mode in MODES:
        quotes = _price_quotes(quotes, mode, rate).withColumnRenamed(
            "fair_price", f"price_{mode}"
        )
    return quotes.select("quote_id", *(f"price_{mode}" for mode in MODES))


def put_greeks(
    spark: SparkSession, data_dir: str, *, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute delta, gamma, vega, theta and rho of every put in the history, in both modes."""
    quotes = explode_modes(read_history(spark, data_dir))
    return _price_quotes(quotes, col("mode"), rate).select("quote_id", "mode", *GREEKS)


def fair_price_errors(
    spark: SparkSession, data_dir: str, *, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute error metrics for fair prices against traded premiums, per ticker and mode."""
    traded_df = explode_modes(read_history(spark, data_dir).filter(is_finite(TARGET)))
    priced_df = evaluate_once(
        _price_quotes(traded_df, col("mode"), rate), {"fair_price": col("fair_price")}
    )
    return regression_errors(
        priced_df, TARGET, "fair_price", ["ticker", "mode"]
    ).withColumnRenamed("n_rows", "n_quotes")


JOBS = (put_fair_prices, put_greeks, fair_price_errors)

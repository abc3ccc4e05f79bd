"""Put option prices, Greeks and value features, computed as projections over a DataFrame of quotes.

Every formula has two modes. 'standard' is the textbook form. 'as_written' is the legacy form that earlier
results were computed with; it is kept so that they can be reproduced and compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, sqrt, try_divide, when

from featurelab.functions import ColumnOrName, as_column
from featurelab.functions.flags import all_of
from featurelab.functions.numbers import is_positive, normal_cdf, normal_pdf, row_max

AS_WRITTEN, STANDARD = MODES = ("as_written", "standard")
GREEKS = ("delta", "gamma", "vega", "theta", "rho")
RISK_FREE_RATE = 0.015


@dataclass(frozen=True)
class BinomialStep:
    """Parameters of one binomial tree step, in which the spot price is multiplied or divided by `up`."""

    up: float = 1.25
    up_probability: float = 0.6
    down_probability: float = 0.4
    rate: float = RISK_FREE_RATE


def explode_modes(df: DataFrame) -> DataFrame:
    """Duplicate each row once per mode, adding a `mode` column to pass to the pricing functions."""
    return df.withColumn("mode", explode(lit(list(MODES))))


def _select_by_mode(mode: str | Column, as_written: Column, standard: Column) -> Column:
    if isinstance(mode, Column):
        return when(mode == AS_WRITTEN, as_written).otherwise(standard)
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}")
    return as_written if mode == AS_WRITTEN else standard


def is_priceable(
    spot: ColumnOrName,
    strike: ColumnOrName,
    volatility: ColumnOrName,
    years: ColumnOrName,
) -> Column:
    """Check that all four inputs are finite and positive, as the Black-Scholes formula requires."""
    return all_of(map(is_positive, (spot, strike, volatility, years)))


def with_black_scholes(
    df: DataFrame,
    spot: ColumnOrName,
    strike: ColumnOrName,
    volatility: ColumnOrName,
    years: ColumnOrName,
    mode: str | Column = STANDARD,
    rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Add a European put's `fair_price` and five Greeks, assuming no dividends. All are null unless `is_priceable`.

    In 'as_written' mode, d1 omits the rate and the time to expiry, d2 multiplies the log-moneyness by the time, and
    theta divides by the time instead of its square root, so prices can be negative.
    """
    s, k, v = (as_column(value) for value in (spot, strike, volatility))
    t, sqrt_t, log_moneyness, pdf_d1, bond = (
        col(name) for name in ("_t", "_root", "_moneyness", "_density", "_bond")
    )
    half_variance = v * v / 2
    d1 = _select_by_mode(
        mode,
        try_divide(log_moneyness + half_variance, v),
        try_divide(log_moneyness + (rate + half_variance) * t, v * sqrt_t),
    )
    d2 = _select_by_mode(
        mode,
        try_divide((log_moneyness + rate - half_variance) * t, v * sqrt_t),
        col("_d1") - v * sqrt_t,
    )
    # Use separate projections so that common subexpressions are evaluated only once.
    projections = (
        {"_t": when(is_priceable(s, k, v, years), as_column(years))},
        {"_root": sqrt(t), "_moneyness": when(t.isNotNull(), log(try_divide(s, k)))},
        {"_d1": d1},
        {"_d2": d2},
        {
            "_density": normal_pdf("_d1"),
            "_bond": k * exp(t * -rate) * normal_cdf(-col("_d2")),
            "delta": -normal_cdf(-col("_d1")),
        },
        {
            "fair_price": bond + s * col("delta"),
            "gamma": try_divide(pdf_d1, s * v * sqrt_t),
            "vega": s * pdf_d1 * sqrt_t,
            "theta": rate * bond
            - try_divide(s * pdf_d1 * v, 2 * _select_by_mode(mode, t, sqrt_t)),
            "rho": -t * bond,
        },
    )
    for projection in projections:
        df = df.withColumns(projection)
    return df.drop(
        *(
            name
            for projection in projections
            for name in projection
            if name.startswith("_")
        )
    )


def strike_distance(spot: ColumnOrName, strike: ColumnOrName) -> Column:
    """Return the signed relative distance from spot to strike, (strike - spot) / spot."""
    return try_divide(as_column(strike) - as_column(spot), as_column(spot))


def with_put_values(
    df: DataFrame,
    spot: ColumnOrName,
    strike: ColumnOrName,
    premium: ColumnOrName,
    mode: str | Column = STANDARD,
) -> DataFrame:
    """Add the intrinsic value `p_int_value` and the time value `p_ext_value`. Null inputs propagate.

    In 'as_written' mode, both are absolute differences, so an out-of-the-money put also has intrinsic value.
    """
    exercise_value = as_column(strike) - as_column(spot)
    time_value = as_column(premium) - col("p_int_value")
    intrinsic = _select_by_mode(
        mode,
        F.abs(exercise_value),
        when(exercise_value < 0, 0.0).otherwise(exercise_value),
    )
    extrinsic = _select_by_mode(mode, F.abs(time_value), time_value)
    return df.withColumn("p_int_value", intrinsic).withColumn("p_ext_value", extrinsic)


def with_binomial_step(
    df: DataFrame,
    spot: ColumnOrName,
    strike: ColumnOrName,
    mode: str | Column = STANDARD,
    step: BinomialStep = BinomialStep(),
) -> DataFrame:
    """Add the one-step binomial price `p_0` and its intermediate terms. A missing input gives a payoff of 0.

    In 'as_written' mode, the expected payoff is divided by the rate itself instead of one plus the rate.
    """
    s, k = as_column(spot), as_column(strike)
    expected_payoff = (
        col("put_up") * step.up_probability + col("put_dn") * step.down_probability
    )
    return (
        df.withColumns({"exp_up": s * step.up, "exp_dn": s * (1 / step.up)})
        .withColumns(
            {"up_temp": k - col("exp_up"), "dn_temp": k - col("exp_dn"), "zero": lit(0)}
        )
        .withColumns(
            {"put_up": row_max("up_temp", "zero"), "put_dn": row_max("dn_temp", "zero")}
        )
        .withColumn("put_exp", expected_payoff)
        .withColumn(
            "p_0",
            try_divide(
                "put_exp", _select_by_mode(mode, lit(step.rate), lit(1 + step.rate))
            ),
        )
    )

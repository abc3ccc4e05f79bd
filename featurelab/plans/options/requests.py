"""Serve price requests using point-in-time market data as of each request's timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, trim, when

from featurelab.functions.dates import (
    business_days,
    date_from_parts,
    format_month_day_year,
    years_between,
)
from featurelab.functions.flags import all_of, first_failure
from featurelab.functions.numbers import finite_or_null
from featurelab.functions.text import ascii_upper
from featurelab.operators.joins import LookupTable, attach, get_latest_as_of
from featurelab.operators.pricing import (
    AS_WRITTEN,
    GREEKS,
    RISK_FREE_RATE,
    STANDARD,
    BinomialStep,
    explode_modes,
    strike_distance,
    with_binomial_step,
    with_black_scholes,
    with_put_values,
)
from featurelab.plans.options.features import MODEL_INPUTS
from featurelab.plans.options.market import (
    CHAIN_KEY,
    LISTING_KEY,
    QUOTE_COLUMNS,
    SNAPSHOT_KEY,
    deduplicate_listings,
    filter_valid_ticks,
)
from featurelab.runtime import checkpoint, run_concurrently
from featurelab.sources.inputs import read_input
from featurelab.sources.timeline import Timeline, period_of, stored_by_period

# Maps the columns of a priced request to their names in the quote history.
_HISTORY_COLUMN_MAP = {
    "spot": "underlying_last",
    "bid": "p_bid",
    "ask": "p_ask",
    "delta": "p_delta",
    "rho": "p_rho",
    "iv": "p_iv",
    "volume": "p_volume",
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Normalise user input to an upper-case ticker, valid expiry date and finite strike, and add the time to expiry."""
    parsed = requests.select(
        "request_id",
        "requested_at",
        ascii_upper(trim("ticker")).alias("ticker"),
        date_from_parts("exp_year", "exp_month", "exp_day").alias("expiry"),
        finite_or_null("strike").alias("strike"),
        col("requested_at").cast("date").alias("as_of"),
    )
    time_to_expiry = {
        "days_left": datediff("expiry", "as_of"),
        "years_left": years_between("as_of", "expiry"),
    }
    return parsed.withColumns(time_to_expiry)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and parse the price requests."""
    return parse_requests(read_input(spark, data_dir, "price_requests").distinct())


def join_market_as_of(
    requests: DataFrame, snapshots: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Add the latest snapshot's `fetched_at` and the latest `spot` price as of each parsed request's timestamp."""
    latest_snapshots = get_latest_as_of(
        requests, snapshots, CHAIN_KEY, "requested_at", "fetched_at"
    )
    latest_ticks = get_latest_as_of(
        requests, ticks, ["ticker"], "requested_at", "priced_at"
    )
    return (
        requests.join(latest_snapshots, [*CHAIN_KEY, "requested_at"], "left")
        .join(latest_ticks, ["ticker", "requested_at"], "left")
        .withColumnRenamed("price", "spot")
    )


def _with_status(found: DataFrame, request_columns: Sequence[str]) -> DataFrame:
    checks = {
        "bad_request": all_of(col(name).isNotNull() for name in (*CHAIN_KEY, "strike")),
        "no_chain": col("fetched_at").isNotNull(),
        "no_strike": col("ambiguous").isNotNull(),
        "ambiguous": ~col("ambiguous"),
        "no_spot": col("spot").isNotNull(),
    }
    market_columns = (
        when(col("status") == "ok", col(name)).alias(name)
        for name in ("fetched_at", "spot", *QUOTE_COLUMNS)
    )
    return found.withColumn("status", first_failure(checks)).select(
        *request_columns, "status", *market_columns
    )


@dataclass(frozen=True)
class MarketData:
    """The put chains and spot prices used to serve requests."""

    snapshots: DataFrame
    listings: DataFrame
    ticks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> MarketData:
        """Read the market data from `data_dir`."""
        chains, ticks = (
            read_input(spark, data_dir, name) for name in ("put_chains", "spot_prices")
        )
        return cls(
            chains.select(*SNAPSHOT_KEY),
            deduplicate_listings(chains),
            filter_valid_ticks(ticks),
        )

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Add each parsed request's `status` and, when it is 'ok', the snapshot timestamp, quote and `spot` price."""
        joined = join_market_as_of(requests, self.snapshots.distinct(), self.ticks)
        tasks = [
            partial(LookupTable, self.listings, LISTING_KEY),
            partial(checkpoint, joined),
        ]
        listings, joined = run_concurrently(requests.sparkSession, tasks)
        return _with_status(listings.attach(joined), requests.columns)


class TimePartitionedMarketData:
    """Market data partitioned by time up front, so each lookup reads only the partitions its requests need."""

    def __init__(self, market: MarketData):
        spark = market.ticks.sparkSession
        tasks = [
            partial(Timeline, market.snapshots.distinct(), CHAIN_KEY, "fetched_at"),
            partial(Timeline, market.ticks, ["ticker"], "priced_at"),
            partial(
                stored_by_period,
                market.listings.withColumn("period", period_of("fetched_at")),
                "listings",
            ),
        ]
        self.snapshots, self.ticks, self.listings = run_concurrently(spark, tasks)

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Return the same result as `MarketData.look_up`, using partition pruning."""
        snapshots, ticks = (
            timeline.around(requests, "requested_at")
            for timeline in (self.snapshots, self.ticks)
        )
        joined = checkpoint(join_market_as_of(requests, snapshots, ticks))
        periods = [
            period
            for (period,) in joined.select(period_of("fetched_at")).distinct().collect()
        ]
        listings = self.listings.filter(col("period").isin(periods)).drop("period")
        return _with_status(attach(joined, listings, LISTING_KEY), requests.columns)


def price_requests(
    found: DataFrame, mode: str | Column, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Add the Black-Scholes fair price and Greeks to requests already joined with market data."""
    return with_black_scholes(found, "spot", "strike", "iv", "years_left", mode, rate)


def build_request_features(
    found: DataFrame, mode: str | Column, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Build the model features for requests with status 'ok', using the quote history's column names."""
    priced_requests = price_requests(found.filter(col("status") == "ok"), mode, rate)
    derived_columns = {
        "dte": col("days_left").cast("double"),
        "strike_distance_pct": strike_distance("spot", "strike"),
        "p_ext_value": when(lit(mode) == AS_WRITTEN, col("p_ext_value")),
    }
    return (
        priced_requests.transform(with_put_values, "spot", "strike", "last_price", mode)
        .transform(
            with_binomial_step, "spot", "strike", STANDARD, BinomialStep(rate=rate)
        )
        .withColumns(derived_columns)
        .withColumnsRenamed(_HISTORY_COLUMN_MAP)
    )


def look_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests and market data from `data_dir` and join them as of each request's timestamp."""
    return MarketData.read(spark, data_dir).look_up(read_requests(spark, data_dir))


def request_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's expiry date and time to expiry in calendar days, years and business days."""
    return read_requests(spark, data_dir).select(
        "request_id",
        "as_of",
        "expiry",
        format_month_day_year("expiry").alias("expiry_text"),
        "days_left",
        "years_left",
        business_days("as_of", "expiry").alias("business_days"),
    )


def put_chain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the chain row and spot price as of each request's timestamp. `status` gives the reason for any failure."""
    return look_up_requests(spark, data_dir).select(
        "request_id",
        *CHAIN_KEY,
        "status",
        "fetched_at",
        "spot",
        "bid",
        "ask",
        "last_price",
        "volume",
        "iv",
    )


def put_request_valuation(
    spark: SparkSession, data_dir: str, *, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute each request's fair put price and Greeks in both pricing modes. `status` flags failed lookups."""
    priced_requests = price_requests(
        explode_modes(look_up_requests(spark, data_dir)), col("mode"), rate
    )
    return priced_requests.select(
        "request_id", "mode", "status", "days_left", "fair_price", *GREEKS
    )


def put_request_features(
    spark: SparkSession, data_dir: str, *, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Build the premium model's features for every request with status 'ok', in both pricing modes."""
    features = build_request_features(
        explode_modes(look_up_requests(spark, data_dir)), col("mode"), rate
    )
    return features.select("request_id", "mode", *MODEL_INPUTS[AS_WRITTEN])


JOBS = (
    request_expiry_calendar,
    put_chain_lookup,
    put_request_valuation,
    put_request_features,
)

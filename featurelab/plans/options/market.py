"""Clean and deduplicate market data: scraped put chains and live spot prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from featurelab.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    parse_grouped_number,
    parse_percent,
)
from featurelab.runtime import scratch_folder
from featurelab.sources.exports import publish
from featurelab.sources.inputs import read_input

CHAIN_KEY = ("ticker", "expiry")
SNAPSHOT_KEY = (*CHAIN_KEY, "fetched_at")
LISTING_KEY = (*SNAPSHOT_KEY, "strike")
QUOTE_COLUMNS = ("last_price", "bid", "ask", "volume", "iv")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite, positive price."""
    return ticks.filter(is_positive("price"))


def live_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest valid tick per ticker, breaking ties by highest price. Supports batch and streaming input."""
    latest_ticks = (
        filter_valid_ticks(ticks)
        .groupBy("ticker")
        .agg(F.max(struct("priced_at", "price")).alias("latest"))
    )
    return latest_ticks.select("ticker", "latest.*")


def get_latest_snapshots(chains: DataFrame) -> DataFrame:
    """Return the `fetched_at` of each chain's latest snapshot."""
    return chains.groupBy(*CHAIN_KEY).agg(F.max("fetched_at").alias("fetched_at"))


def deduplicate_listings(chains: DataFrame) -> DataFrame:
    """Return one typed row per snapshot and finite strike, flagged `ambiguous` if its raw rows conflict.

    Conflicts are detected by comparing each group's min and max, which avoids collecting its rows.
    """
    raw_quote = struct("last_price", "bid", "ask", "volume", "implied_volatility")
    grouped = chains.filter(is_finite("strike")).groupBy(*LISTING_KEY)
    return grouped.agg(
        F.min(raw_quote).alias("raw"),
        (F.min(raw_quote) != F.max(raw_quote)).alias("ambiguous"),
    ).select(
        *LISTING_KEY,
        *(
            finite_or_null(f"raw.{name}").alias(name)
            for name in ("last_price", "bid", "ask")
        ),
        parse_grouped_number("raw.volume").alias("volume"),
        parse_percent("raw.implied_volatility").alias("iv"),
        "ambiguous",
    )


def clean_chains(chains: DataFrame) -> DataFrame:
    """Return the deduplicated listings, excluding ambiguous ones."""
    return deduplicate_listings(chains).filter(~col("ambiguous")).drop("ambiguous")


def rejected_chain_rows(chains: DataFrame) -> DataFrame:
    """Return the distinct raw rows that `clean_chains` excludes, with the rejection `reason`."""
    distinct_rows = chains.distinct()
    missing_strike_rows = distinct_rows.filter(
        finite_or_null("strike").isNull()
    ).withColumn("reason", lit("no_strike"))
    conflicting_rows = distinct_rows.join(
        deduplicate_listings(chains).filter("ambiguous"), list(LISTING_KEY), "left_semi"
    )
    return missing_strike_rows.unionByName(
        conflicting_rows.withColumn("reason", lit("conflicting_rows"))
    )


def put_chain_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate scraped chains to one typed row per snapshot and strike, and quarantine rejected rows."""
    chains = read_input(spark, data_dir, "put_chains")
    output = output or scratch_folder(spark, "put-chains")
    return publish(
        output, chains=clean_chains(chains), rejected_rows=rejected_chain_rows(chains)
    )["chains"]


JOBS = (put_chain_cleaning,)

"""Streaming jobs that update option tables from vendor lines, scraped chains, spot prices and price requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year

from featurelab.functions.numbers import integer_divide
from featurelab.operators.joins import attach
from featurelab.operators.pricing import GREEKS, RISK_FREE_RATE, STANDARD
from featurelab.plans.options.features import (
    DERIVED_INPUTS,
    TARGET,
    derive_features,
    filter_short_dated,
)
from featurelab.plans.options.market import (
    CHAIN_KEY,
    QUOTE_COLUMNS,
    SNAPSHOT_KEY,
    clean_chains,
    live_prices,
    get_latest_snapshots,
)
from featurelab.plans.options.outcomes import CONTRACT_KEY, contract_outcomes
from featurelab.plans.options.requests import (
    MarketData,
    TimePartitionedMarketData,
    parse_requests,
    price_requests,
)
from featurelab.runtime import checkpoint, run_concurrently, scratch_folder
from featurelab.sources.tables import Table
from featurelab.sources.vendor_lines import (
    KEY_FIELDS,
    select_accepted_quotes,
    parse_lines,
    rejected_lines,
)
from featurelab.streaming.feeds import (
    append_stream,
    merge_stream,
    read_input_stream,
    state_off_the_heap,
)

REQUESTS_PER_PARTITION = 2**22


def _expiry_month(expiry: str) -> Column:
    """Return the partition key for merged tables, so a micro-batch does not rewrite earlier expiry months."""
    return year(expiry) * 12 + month(expiry)


def stream_option_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse vendor lines as they arrive, append the features of short-dated quotes, and quarantine bad lines."""
    output = output or scratch_folder(spark, "stream-features")
    parsed_df = parse_lines(
        read_input_stream(spark, data_dir, "option_csv_lines", output)
    )
    features = derive_features(
        filter_short_dated(select_accepted_quotes(parsed_df))
    ).select(
        "file_id",
        "line_no",
        "ticker",
        *KEY_FIELDS,
        "dte",
        "underlying_last",
        TARGET,
        *DERIVED_INPUTS,
    )
    streams = {"option_features": features, "rejected_lines": rejected_lines(parsed_df)}
    return run_concurrently(
        spark,
        (
            partial(append_stream, stream, output, name)
            for name, stream in streams.items()
        ),
    )[0]


def stream_live_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest spot price for each ticker; a late tick never overwrites a newer one."""
    output = output or scratch_folder(spark, "stream-prices")
    ticks = read_input_stream(spark, data_dir, "spot_prices", output)
    return merge_stream(
        live_prices(ticks),
        output,
        "live_prices",
        partial(Table.upsert, keys=["ticker"]),
    )


def stream_contract_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each contract as its quotes arrive, recording whether it has expired and had value at expiry."""
    output = output or scratch_folder(spark, "stream-outcomes")
    quotes = read_input_stream(
        spark,
        data_dir,
        "option_history",
        output,
        columns=[*CONTRACT_KEY, "dte", TARGET],
    )
    # There is no watermark, so the state store retains every contract ever seen.
    with state_off_the_heap(spark):
        upsert = partial(Table.upsert, keys=CONTRACT_KEY)
        return merge_stream(
            contract_outcomes(quotes),
            output,
            "contracts",
            upsert,
            _expiry_month("expire_date"),
        )


def _upsert_chains(table: Table, batch: DataFrame) -> None:
    """Replace each chain in the micro-batch with the deduplicated raw rows of its latest snapshot.

    Raw rows are stored because a conflicting row may still arrive later.
    """
    rows = batch
    if table.exists():
        rows = rows.unionByName(
            attach(
                table.rows_near(batch),
                batch.select(*CHAIN_KEY).distinct(),
                CHAIN_KEY,
                "inner",
            )
        )
    rows = checkpoint(rows.distinct())
    table.upsert(
        attach(rows, get_latest_snapshots(rows), SNAPSHOT_KEY, "inner"), CHAIN_KEY
    )


def stream_current_put_chains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest put chain for each ticker and expiry as scraped snapshots arrive."""
    output = output or scratch_folder(spark, "stream-chains")
    snapshots = read_input_stream(spark, data_dir, "put_chains", output)
    raw_chains = merge_stream(
        snapshots, output, "current_chains", _upsert_chains, _expiry_month("expiry")
    )
    return clean_chains(raw_chains).select(
        *CHAIN_KEY, "strike", "fetched_at", *QUOTE_COLUMNS
    )


def stream_request_valuation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Price requests as they arrive, using market data as of each request's timestamp.

    Results are keyed by request ID, so repeated requests are deduplicated without streaming state.
    """
    output = output or scratch_folder(spark, "stream-requests")
    market_data = TimePartitionedMarketData(MarketData.read(spark, data_dir))

    def append_valuations(table: Table, batch: DataFrame) -> None:
        requests = checkpoint(parse_requests(batch.distinct()))
        valuations = price_requests(market_data.look_up(requests), STANDARD, rate)
        table.append_new(
            valuations.select("request_id", "status", "fair_price", *GREEKS),
            ["request_id"],
        )

    request_stream = read_input_stream(spark, data_dir, "price_requests", output)
    return merge_stream(
        request_stream,
        output,
        "answers",
        append_valuations,
        integer_divide("request_id", REQUESTS_PER_PARTITION),
    )


JOBS = (
    stream_option_features,
    stream_live_prices,
    stream_contract_outcomes,
    stream_current_put_chains,
    stream_request_valuation,
)

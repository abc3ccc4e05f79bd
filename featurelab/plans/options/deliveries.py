"""Ingest, audit and upsert the vendor's file deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from featurelab.functions.flags import all_of
from featurelab.functions.numbers import integer_divide
from featurelab.operators.columns import null_non_finite
from featurelab.operators.joins import attach
from featurelab.plans.options.features import read_history
from featurelab.runtime import checkpoint, run_concurrently, scratch_folder
from featurelab.sources.exports import publish
from featurelab.sources.inputs import read_input
from featurelab.sources.tables import Table
from featurelab.sources.vendor_lines import (
    ACCEPTED_OUTCOME,
    KEY_FIELDS,
    QUOTE_FIELDS,
    REJECTED_OUTCOMES,
    SKIPPED_OUTCOMES,
    select_accepted_quotes,
    infer_field_types,
    parse_lines,
    rejected_lines,
)

LINE_KEY = ("file_id", "line_no")
QUOTE_KEY = ("ticker", *KEY_FIELDS)
QUOTE_VALUES = tuple(name for name in QUOTE_FIELDS if name not in KEY_FIELDS)
# Sort order for versions of a quote. Nulls sort lowest, so a delivered line always supersedes a history row.
VERSION_ORDER = ("delivered_at", *LINE_KEY, "quote_id")
# Lines are partitioned by file ID range and quotes by week, so a delivery reads only the affected partitions.
FILES_PER_SECTION = 1024
SECONDS_PER_SECTION = 7 * 86_400


def _line_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, section=integer_divide("file_id", FILES_PER_SECTION))


def _quote_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark,
        f"{output}/current_quotes",
        section=integer_divide("quote_unixtime", SECONDS_PER_SECTION),
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "option_csv_lines")


def _quarantine_lines(parsed: DataFrame, output: str) -> None:
    _line_table(parsed.sparkSession, f"{output}/rejected_lines").append_new(
        rejected_lines(parsed), LINE_KEY
    )


def option_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered lines into a typed quote table and quarantine invalid lines. The load is idempotent."""
    output = output or scratch_folder(spark, "option-ingest")
    parsed = parse_lines(_read_lines(spark, data_dir))
    quote_table = _line_table(spark, f"{output}/quotes")
    append_quotes = partial(
        quote_table.append_new,
        select_accepted_quotes(parsed).drop("delivered_at"),
        LINE_KEY,
    )
    run_concurrently(spark, [append_quotes, partial(_quarantine_lines, parsed, output)])
    return quote_table.read()


def option_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by parse outcome to help detect corrupt deliveries."""
    outcome = col("outcome")
    is_complete = all_of(col(name).isNotNull() for name in QUOTE_FIELDS)
    return (
        parse_lines(_read_lines(spark, data_dir))
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(outcome == name).alias(f"n_{name}")
                for name in (*SKIPPED_OUTCOMES, *REJECTED_OUTCOMES, ACCEPTED_OUTCOME)
            ),
            count_if((outcome == ACCEPTED_OUTCOME) & ~is_complete).alias(
                "n_incomplete"
            ),
        )
    )


def option_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each vendor field's type from all lines and count the values that cannot be parsed as numeric."""
    return infer_field_types(_read_lines(spark, data_dir))


def _get_latest_versions(versions: DataFrame, in_history: Column) -> DataFrame:
    """Return the latest version of each quote. Uses an aggregate, not a window, to deduplicate before the shuffle."""
    latest_versions = versions.groupBy(*QUOTE_KEY).agg(
        F.max(struct(*VERSION_ORDER, *QUOTE_VALUES)).alias("winner"),
        F.max(in_history).alias("in_history"),
    )
    return latest_versions.select(*QUOTE_KEY, "winner.*", "in_history")


def store_history(history: DataFrame, output: str) -> None:
    """Initialise the current quotes table from the history and quarantine rows without a valid key."""
    quotes = null_non_finite(history.select("quote_id", "ticker", *QUOTE_FIELDS))
    has_key = all_of(col(name).isNotNull() for name in QUOTE_KEY)
    lineage_types = {
        "delivered_at": "timestamp_ntz",
        "file_id": "bigint",
        "line_no": "bigint",
    }
    # Aggregate only keys and IDs, then join back only the few keys that have multiple versions.
    id_ranges = (
        quotes.filter(has_key)
        .groupBy(*QUOTE_KEY)
        .agg(F.min("quote_id").alias("first"), F.max("quote_id").alias("last"))
    )
    versions = attach(
        quotes.filter(has_key),
        id_ranges.filter("first < last").drop("first"),
        QUOTE_KEY,
    )
    current_quotes = versions.filter("last IS NULL OR quote_id = last").select(
        *QUOTE_KEY,
        *(lit(None).cast(dtype).alias(name) for name, dtype in lineage_types.items()),
        "quote_id",
        *QUOTE_VALUES,
        lit(True).alias("in_history"),
    )
    spark = history.sparkSession
    rejected = quotes.filter(~has_key).withColumn("reason", lit("bad_key"))
    quarantine = partial(publish, output, rejected_history=rejected)
    run_concurrently(
        spark,
        [quarantine, partial(_quote_table(spark, output).replace, current_quotes)],
    )


def _stage_delivery(lines: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid lines and checkpoint the latest version of each accepted quote."""
    parsed = parse_lines(lines)
    versions = select_accepted_quotes(parsed).withColumn(
        "quote_id", lit(None).cast("bigint")
    )
    tasks = [
        partial(checkpoint, _get_latest_versions(versions, lit(False))),
        partial(_quarantine_lines, parsed, output),
    ]
    return run_concurrently(lines.sparkSession, tasks)[0]


def _upsert_quotes(updates: DataFrame, output: str) -> DataFrame:
    def merge_versions(existing: DataFrame) -> DataFrame:
        return _get_latest_versions(existing.unionByName(updates), col("in_history"))

    table = _quote_table(updates.sparkSession, output)
    table.merge(updates, QUOTE_KEY, merge_versions)
    return table.read()


def upsert_deliveries(lines: DataFrame, output: str) -> DataFrame:
    """Upsert delivered lines into the quote table, reading and rewriting only the affected weekly partitions.

    Each stored row records its lineage, so deliveries can be replayed or applied out of order.
    """
    return _upsert_quotes(_stage_delivery(lines, output), output)


def option_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected deliveries into the history, keeping the latest version of each quote."""
    output = output or scratch_folder(spark, "option-upsert")
    tasks = [partial(_stage_delivery, _read_lines(spark, data_dir), output)]
    if not _quote_table(spark, output).exists():
        tasks.append(partial(store_history, read_history(spark, data_dir), output))
    action = (
        when(col("file_id").isNull(), "kept")
        .when(col("in_history"), "updated")
        .otherwise("inserted")
    )
    return _upsert_quotes(run_concurrently(spark, tasks)[0], output).select(
        "ticker", *QUOTE_FIELDS, action.alias("action")
    )


JOBS = (
    option_csv_ingest,
    option_csv_file_audit,
    option_csv_type_inference,
    option_history_upsert,
)

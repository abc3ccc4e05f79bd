"""Labels for whether a put expired in the money (ITM), and a classifier that predicts them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from featurelab.functions.flags import flag
from featurelab.functions.numbers import finite_or_null, is_positive
from featurelab.operators.columns import assemble_features, drop_incomplete
from featurelab.operators.imputation import approximate_medians
from featurelab.operators.joins import LookupTable, attach
from featurelab.operators.metrics import binary_scores
from featurelab.operators.splits import hash_split
from featurelab.plans.options.features import (
    QUOTED_INPUTS,
    SPLIT_SEED,
    TARGET,
    build_history_features,
    read_history,
    filter_short_dated,
)
from featurelab.runtime import checkpoint, scratch_folder
from featurelab.sources.exports import publish

CONTRACT_KEY = ("ticker", "expire_date", "strike")
# A put that last traded at or below this price is treated as having expired worthless.
WORTHLESS_PRICE = 0.01


def contract_outcomes(quotes: DataFrame) -> DataFrame:
    """Aggregate each contract's quote count, minimum `dte` and `itm_exp` label (null until it is quoted at expiry).

    Supports batch and streaming input.
    """
    return (
        drop_incomplete(quotes, CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY)
        .agg(
            count("*").alias("n_quotes"),
            F.min(finite_or_null("dte")).alias("min_dte"),
            F.max(when(col("dte") == 0, _itm_flag())).alias("itm_exp"),
        )
    )


def _itm_flag() -> Column:
    return flag(finite_or_null("p_last") > WORTHLESS_PRICE)


def expired_contracts(history: DataFrame) -> DataFrame:
    """Return the contracts that were quoted on their expiry date, with their `itm_exp` label."""
    return contract_outcomes(history.filter(col("dte") == 0)).select(
        *CONTRACT_KEY, "itm_exp"
    )


def itm_at_expiry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each quote with its contract's outcome. Quotes on the expiry date are labelled from their own price."""
    history = read_history(spark, data_dir)
    labelled = attach(
        history, expired_contracts(history).filter("itm_exp = 1"), CONTRACT_KEY
    )
    label = when(col("dte") == 0, _itm_flag()).otherwise(
        flag(is_positive("dte") & (col("itm_exp") == 1))
    )
    return labelled.select("quote_id", label.alias("itm_exp"))


def _get_latest_values(
    quotes: DataFrame, value_column: str, by: Sequence[str], name: str
) -> DataFrame:
    """Return each group's latest non-missing value. Null timestamps sort first; a higher ID (a correction) breaks ties."""
    latest_value = max_by(value_column, struct("quote_unixtime", "quote_id")).alias(
        name
    )
    return drop_incomplete(quotes, [*by, value_column]).groupBy(*by).agg(latest_value)


def option_expiry_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every short-dated quote enriched with the underlying price, premium and payoff on its expiry date.

    Values that were not quoted on that exact date are null.
    """
    history = read_history(spark, data_dir)
    expiry_key = ("ticker", "expire_date")
    keyed_by_quote_date = history.withColumn("expire_date", col("quote_date"))
    prices = LookupTable(
        _get_latest_values(
            keyed_by_quote_date, "underlying_last", expiry_key, "expiry_underlying"
        ),
        expiry_key,
    )
    premiums = LookupTable(
        _get_latest_values(
            history.filter("quote_date = expire_date"),
            TARGET,
            CONTRACT_KEY,
            "expiry_premium",
        ),
        CONTRACT_KEY,
    )
    binomial_columns = ("put_up", "put_dn", "put_exp")
    quotes = build_history_features(history).select(
        "quote_id", *CONTRACT_KEY, "underlying_last", TARGET, *binomial_columns
    )
    raw_payoff = col("strike") - col("expiry_underlying")
    dataset = premiums.attach(prices.attach(quotes)).withColumn(
        "expiry_payoff", when(raw_payoff < 0, 0.0).otherwise(raw_payoff)
    )
    return publish(
        output or scratch_folder(spark, "expiry-dataset"), expiry_dataset=dataset
    )["expiry_dataset"]


def _with_probability(quotes: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and score all quotes, imputing with the training medians."""
    is_train = col("role") == "train"
    if quotes.filter(is_train).isEmpty():
        return quotes.withColumn("probability", lit(0.5))
    imputed = approximate_medians(
        quotes.filter(is_train), QUOTED_INPUTS, accuracy=100
    ).fill(quotes)
    examples = imputed.withColumn(
        "features", array_to_vector(assemble_features(QUOTED_INPUTS))
    )
    estimator = LogisticRegression(
        labelCol="itm_exp", family="binomial", regParam=1e-3, tol=1e-4
    )
    scored = estimator.fit(examples.filter(is_train)).transform(examples)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def itm_expiry_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict from pre-expiry quotes whether a put will expire in the money.

    The split is by contract to avoid label leakage, since all quotes for a contract share the same label.
    """
    output = output or scratch_folder(spark, "expiry-classifier")
    history = read_history(spark, data_dir)
    pre_expiry_quotes = attach(
        filter_short_dated(history).filter(col("dte") > 0),
        expired_contracts(history),
        CONTRACT_KEY,
        "inner",
    )
    split = hash_split(pre_expiry_quotes, CONTRACT_KEY, SPLIT_SEED)
    quotes = checkpoint(split.select("quote_id", "itm_exp", "role", *QUOTED_INPUTS))
    scored = _with_probability(quotes).select(
        "quote_id",
        "itm_exp",
        "role",
        "probability",
        flag(col("probability") > 0.5).alias("predicted"),
    )
    predictions = publish(output, predictions=scored)["predictions"]
    publish(
        output, scores=binary_scores(predictions, "itm_exp", "predicted", by=["role"])
    )
    return predictions


JOBS = (itm_at_expiry_labels, option_expiry_dataset, itm_expiry_classifier)

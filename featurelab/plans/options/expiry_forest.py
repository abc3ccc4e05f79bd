"""Random forest that predicts whether a put expires in the money, using all quoted and derived features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from featurelab.models.cells import Binning
from featurelab.models.forest import Forest, ForestSettings
from featurelab.operators.columns import drop_incomplete
from featurelab.operators.imputation import Medians, approximate_medians
from featurelab.operators.joins import attach
from featurelab.operators.metrics import binary_scores
from featurelab.operators.pricing import STANDARD
from featurelab.operators.splits import hash_split
from featurelab.plans.options.features import (
    DERIVED_INPUTS,
    QUOTED_INPUTS,
    SPLIT_SEED,
    build_history_features,
    read_history,
)
from featurelab.plans.options.outcomes import CONTRACT_KEY, expired_contracts
from featurelab.runtime import checkpoint, scratch_folder
from featurelab.sources.exports import publish
from featurelab.sources.tables import Table

INPUTS = (*QUOTED_INPUTS, *DERIVED_INPUTS)
# Role for unlabelled contracts, which have no quote on their expiry date.
OPEN_ROLE = "open"


@dataclass(frozen=True)
class ExpiryForest:
    """A random forest that imputes with its training medians, so predictions do not depend on the scoring batch."""

    medians: Medians
    forest: Forest

    @classmethod
    def fit(cls, quotes: DataFrame, settings: ForestSettings) -> ExpiryForest:
        """Train on `INPUTS` with `itm_exp` as the label. An empty training set yields a probability of 0 for all rows."""
        medians = approximate_medians(quotes, INPUTS)
        imputed = medians.fill(quotes)
        return cls(
            medians,
            Forest.fit(imputed, "itm_exp", Binning.fit(imputed, [], INPUTS), settings),
        )

    def predict(self, quotes: DataFrame) -> DataFrame:
        """Add the `probability` of expiring in the money and the `predicted` class, and drop the `INPUTS`."""
        return self.forest.predict(self.medians.fill(quotes)).drop(*INPUTS)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the `medians` and the `forest` under `location`."""
        Table(spark, f"{location}/medians").replace(self.medians.table())
        self.forest.save(spark, f"{location}/forest")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ExpiryForest:
        """Load the model most recently saved at `location`."""
        medians = Medians.from_table(Table(spark, f"{location}/medians").read(), INPUTS)
        return cls(medians, Forest.load(spark, f"{location}/forest"))


def get_pre_expiry_quotes(history: DataFrame) -> DataFrame:
    """Return short-dated pre-expiry quotes that have a complete contract key, with their `itm_exp` and `role`.

    The split is by contract to avoid label leakage, since all quotes for a contract share the same label.
    """
    quotes = drop_incomplete(
        build_history_features(history.filter(col("dte") > 0), STANDARD), CONTRACT_KEY
    )
    split = hash_split(
        attach(quotes, expired_contracts(history), CONTRACT_KEY),
        CONTRACT_KEY,
        SPLIT_SEED,
    )
    role = when(isnull("itm_exp"), OPEN_ROLE).otherwise(col("role"))
    return split.select("quote_id", "itm_exp", role.alias("role"), *INPUTS)


def itm_expiry_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    trees: int = 60,
    depth: int = 8,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save an in-the-money classifier on expired puts, then score both expired and open contracts.

    Returns every short-dated pre-expiry quote with a role of 'train', 'validation' or 'open'. To skip training, pass
    the `model` directory of a previous run as `model_dir`.
    """
    output = output or scratch_folder(spark, "expiry-forest")
    quotes = checkpoint(get_pre_expiry_quotes(read_history(spark, data_dir)))
    if model_dir:
        model = ExpiryForest.load(spark, model_dir)
    else:
        model = ExpiryForest.fit(
            quotes.filter(col("role") == "train"),
            ForestSettings(trees, max_depth=depth),
        )
        model.save(spark, f"{output}/model")
    predictions = publish(output, predictions=model.predict(quotes))["predictions"]
    labelled = predictions.filter(col("role") != OPEN_ROLE)
    publish(output, scores=binary_scores(labelled, "itm_exp", "predicted", by=["role"]))
    return predictions


JOBS = (itm_expiry_forest,)

"""Feature engineering for the passenger dataset."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from featurelab.functions.flags import all_zero, cross_conditions, flags
from featurelab.functions.numbers import parity
from featurelab.functions.text import (
    parse_int_tokens,
    prefix_category,
    replace_values,
    replace_chars,
)
from featurelab.functions.vectors import first_or_zero, mean_or_zero
from featurelab.operators.encoding import MAX_LEVELS, fit_one_hot
from featurelab.operators.imputation import exact_medians
from featurelab.operators.scaling import fit_min_max
from featurelab.runtime import checkpoint, run_concurrently, scratch_folder, spread
from featurelab.sources.csv_files import read_csv_columns
from featurelab.sources.exports import publish
from featurelab.sources.inputs import read_input
from featurelab.sources.schemas import INPUTS

DECKS = "ABCDEFG"
PORTS = "CQS"
SEXES = ("female", "male")
TRAVEL_CLASSES = {"first_class": 1, "second_class": 2, "third_class": 3}
# A passenger of exactly this age counts both as a child and as an adult.
CHILD_AGE = 12
SENIOR_AGE = 60
NUMERIC_COLUMNS = ("age", "sibsp", "parch", "fare")

# Deck letter replacements applied before parsing cabin numbers. The train and test mappings differ only for F.
TRAIN_CABIN_LETTERS = {
    "A": "",
    "B": "",
    "C": "",
    "D": "0",
    "E": "",
    "F": "",
    "G": "",
    "T": "0",
}
TEST_CABIN_LETTERS = TRAIN_CABIN_LETTERS | {"F": "0"}

CLASS_FLAGS = tuple(
    f"{name}_{person}"
    for name in TRAVEL_CLASSES
    for person in ("woman", "child", "man")
)
MODEL_FLAGS = (
    "oh_c",
    "oh_q",
    "oh_s",
    "no_immediate_family",
    "lone_male",
    "lone_female",
    "no_deck_indicated",
    "cabin_ps",
    "minor",
    *CLASS_FLAGS,
)
MODEL_FEATURES = ("fare", *MODEL_FLAGS)
# Candidate features that were evaluated but excluded from the model.
OTHER_FEATURES = (
    "age",
    "sibsp",
    "parch",
    *(f"oh_{sex}" for sex in SEXES),
    *(f"{letter.lower()}_deck" for letter in DECKS),
    *TRAVEL_CLASSES,
)


def read_passengers(
    spark: SparkSession,
    data_dir: str,
    train_csv: str | None = None,
    test_csv: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the passenger table, or parse and checkpoint the train and test CSVs; the test CSV needs no label."""
    if not (train_csv or test_csv):
        return read_input(spark, data_dir, "passengers")
    if not (train_csv and test_csv):
        raise ValueError("Give both the train and the test list")
    train_schema = {
        name: dtype for name, dtype in INPUTS["passengers"].items() if name != "split"
    }
    test_schema = {
        name: dtype for name, dtype in train_schema.items() if name != "survived"
    }
    train_df = read_csv_columns(
        spark, train_csv, train_schema, multiline=multiline
    ).withColumn("split", lit("train"))
    test_df = read_csv_columns(
        spark, test_csv, test_schema, multiline=multiline
    ).withColumn("split", lit("test"))
    combined_df = train_df.unionByName(test_df, allowMissingColumns=True).select(
        *INPUTS["passengers"]
    )
    return checkpoint(spread(combined_df, "passenger_id"))


def is_train_split() -> Column:
    """Return a predicate matching rows in the train split."""
    return col("split") == "train"


def is_labelled() -> Column:
    """Return a predicate matching train rows with a valid label (0 or 1)."""
    return is_train_split() & col("survived").isin(0, 1)


def deck() -> Column:
    """Extract the leading deck letter from `cabin`, or an empty string if there is none."""
    return prefix_category("cabin", DECKS)


def _cabin_digits() -> Column:
    cabin = replace_values("cabin", {None: "0", "nan": "0"})
    train_digits = replace_chars(cabin, TRAIN_CABIN_LETTERS)
    test_digits = replace_chars(cabin, TEST_CABIN_LETTERS)
    return when(is_train_split(), train_digits).otherwise(test_digits)


def family_rules() -> dict[str, Column]:
    """Return conditions for travelling without family. Apply before imputation, since a null count is not 0."""
    is_alone = all_zero("sibsp", "parch")
    return {"no_immediate_family": is_alone} | cross_conditions(
        {"lone": is_alone}, {sex: col("sex") == sex for sex in SEXES}
    )


def _class_rules() -> dict[str, Column]:
    return {name: col("pclass") == pclass for name, pclass in TRAVEL_CLASSES.items()}


def age_rules() -> dict[str, Column]:
    """Return conditions for minors and for women, children and men by class. Apply after imputation, before scaling."""
    sex = col("sex")
    is_minor = col("age") <= CHILD_AGE
    is_adult = col("age") >= CHILD_AGE
    demographic_rules = {
        "woman": is_adult & (sex == "female"),
        "child": is_minor,
        "man": is_adult & (sex == "male"),
    }
    return {"minor": is_minor} | cross_conditions(_class_rules(), demographic_rules)


def _category_rules() -> dict[str, Column]:
    deck_letter = deck()
    return {
        **{f"oh_{port.lower()}": col("embarked") == port for port in PORTS},
        **{f"oh_{sex}": col("sex") == sex for sex in SEXES},
        **{f"{name.lower()}_deck": deck_letter == name for name in DECKS},
        **_class_rules(),
        "no_deck_indicated": deck_letter == "",
        # Odd and even cabin numbers lie on opposite sides of the ship.
        "cabin_ps": _cabin_digits().rlike(r"\A *[0-9]*[13579]( |\z)"),
    }


def derive_features(
    passengers: DataFrame,
    impute: Callable[[DataFrame], DataFrame],
    scale: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add all feature columns to raw passenger rows, using the given imputation and scaling functions."""
    imputed_df = impute(
        passengers.withColumns(flags(_category_rules() | family_rules()))
    )
    return scale(imputed_df.withColumns(flags(age_rules())))


def engineer_features(
    passengers: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Return each passenger's id, split, label and features. Medians and min/max ranges are fitted per `by` group."""
    numeric_cols = [
        name for name in NUMERIC_COLUMNS if name == "age" or name in features
    ]
    # Median imputation cannot change the min or max, so both can be fitted concurrently on the raw values.
    fit_tasks = (
        partial(fit, passengers, numeric_cols, by)
        for fit in (exact_medians, fit_min_max)
    )
    imputer, scaler = run_concurrently(passengers.sparkSession, fit_tasks)
    features_df = derive_features(passengers, imputer.fill, scaler.scale)
    return features_df.select("passenger_id", "split", "survived", *features)


def export_features(features: DataFrame, output: str) -> None:
    """Write the train features with the label, and the test features without it, as CSV."""
    publish(
        output,
        "csv",
        train_features=features.filter(is_train_split()).drop("split"),
        test_features=features.filter(col("split") == "test").drop("split", "survived"),
    )


def passenger_feature_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the 19 model features for the train and test splits and export them as CSV."""
    features = checkpoint(engineer_features(read_passengers(spark, data_dir)))
    export_features(features, output or scratch_folder(spark, "passenger-features"))
    return features


def passenger_one_hot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """One-hot encode port, sex, deck and class, fitting on the train split so both splits share one encoding."""
    passengers = read_passengers(spark, data_dir).withColumn("deck", deck())
    columns = ("embarked", "sex", "deck", "pclass")
    encoder = fit_one_hot(passengers.filter(is_train_split()), columns, max_levels)
    publish(
        output or scratch_folder(spark, "passenger-levels"), levels=encoder.table(spark)
    )
    return encoder.as_arrays(passengers).select(
        "passenger_id", "deck", *(f"{name}_hot" for name in columns)
    )


def passenger_cabin_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text `cabin` column into the deck, cabin numbers, their mean and the side of the ship."""
    cabins = read_passengers(spark, data_dir).select(
        "passenger_id",
        deck().alias("deck"),
        parse_int_tokens(_cabin_digits()).alias("numbers"),
    )
    first_number = first_or_zero("numbers")
    cabin_features = {
        "first_number": first_number,
        "mean_number": mean_or_zero("numbers"),
        "cabin_ps": parity(first_number),
    }
    return cabins.withColumns(cabin_features)


def passenger_age_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minors and seniors, and which of them travel alone. Missing ages are imputed with the split's median."""
    passengers = read_passengers(spark, data_dir)
    family_conditions = family_rules()
    is_minor = age_rules()["minor"]
    is_senior = col("age") >= SENIOR_AGE
    rules = {
        "minor": is_minor,
        "senior": is_senior,
        "lone_minor": is_minor & family_conditions["no_immediate_family"],
        "lone_male_senior": is_senior & family_conditions["lone_male"],
        "lone_female_senior": is_senior & family_conditions["lone_female"],
    }
    imputed_df = exact_medians(passengers, ["age"], by=["split"]).fill(passengers)
    return imputed_df.withColumns(flags(rules)).select("passenger_id", "age", *rules)


JOBS = (
    passenger_feature_export,
    passenger_one_hot,
    passenger_cabin_parsing,
    passenger_age_segments,
)

"""Random forest jobs for predicting passenger survival."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurelab.models.cells import Binning
from featurelab.models.forest import Forest, ForestSettings
from featurelab.models.forest_search import cross_validate
from featurelab.models.search import FOLDS, rank_trials, sample_settings
from featurelab.operators.metrics import binary_scores, fill_missing_groups
from featurelab.operators.splits import assign_folds, three_way_roles
from featurelab.plans.passengers.features import (
    MODEL_FEATURES,
    MODEL_FLAGS,
    engineer_features,
    export_features,
    is_labelled,
    read_passengers,
)
from featurelab.plans.passengers.preparation import SPLIT_SEED
from featurelab.plans.passengers.serving import SurvivalModel
from featurelab.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    scratch_folder,
)
from featurelab.sources.exports import publish

ROLES = ("train", "dev", "test")
SUBMISSION = "submission"
# Forest spec fields: number of trees, max depth, min rows per leaf, features per node, and whether to bootstrap.
SHALLOW_FOREST = "2000:5:1:sqrt:false"
COMPARED_FORESTS = (f"shallow={SHALLOW_FOREST}", "deep=2000:30:4:sqrt:false")

# Hyperparameter values sampled by the random search.
SEARCH_SPACE = {
    "n_trees": range(200, 2001, 200),
    "max_features": ("auto", "sqrt"),
    "max_depth": (*range(10, 111, 10), None),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
    "bootstrap": (True, False),
}
SEARCH_SEED = 42
FOLD_SEED = 43

_RANKING_SCHEMA = (
    "candidate int, n_trees int, max_features string, max_depth int, min_split int, min_leaf int, bootstrap boolean, "
    "status string, fold_accuracy array<double>, mean_accuracy double, rank int"
)


def parse_forest_settings(description: str) -> ForestSettings:
    """Parse a 'trees:depth:leaf:features:bootstrap' spec, raising an error if it is malformed or unsupported."""
    match description.split(":"):
        case [
            trees,
            depth,
            leaf,
            features,
            "true" | "false" as bootstrap,
        ] if f"{trees}{depth}{leaf}".isdecimal():
            settings = ForestSettings(
                int(trees), features, int(depth), 2, int(leaf), bootstrap == "true"
            )
            settings.check(len(MODEL_FEATURES))
            return settings
    raise ValueError(
        f"Write a forest as trees:depth:leaf:features:bootstrap, like {SHALLOW_FOREST}, not {description}"
    )


def _assign_roles(features: DataFrame) -> DataFrame:
    """Add `role` to materialised features: train, dev or test for labelled rows, 'submission' for the test set."""
    submission_df = features.filter(col("split") == "test").withColumn(
        "role", lit(SUBMISSION)
    )
    return three_way_roles(
        features.filter(is_labelled()), "passenger_id", SPLIT_SEED
    ).unionByName(submission_df)


def _load_passengers_with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assign_roles(
        checkpoint(engineer_features(read_passengers(spark, data_dir)))
    )


def _prepare_training_data(passengers: DataFrame) -> tuple[DataFrame, Binning]:
    train_df = passengers.filter(col("role") == "train")
    return train_df, Binning.fit(train_df, MODEL_FLAGS, ["fare"])


def _fit_and_predict_forest(
    passengers: DataFrame, settings: ForestSettings
) -> DataFrame:
    train_df, binning = _prepare_training_data(passengers)
    return Forest.fit(train_df, "survived", binning, settings).predict(passengers)


def _compute_metrics_by_role(predicted: DataFrame) -> DataFrame:
    metrics = binary_scores(
        predicted, "survived", "predicted", by=["role"]
    ).withColumnRenamed("n_rows", "n_passengers")
    return fill_missing_groups(
        metrics, "role", ROLES, zero=["n_passengers", "tp", "fp", "fn", "tn", "f1"]
    )


def _write_submission(predicted: DataFrame, output: str) -> DataFrame:
    """Write the test set predictions as CSV and return them."""
    submission = predicted.filter(col("split") == "test").select(
        col("predicted").alias("survived"), "passenger_id"
    )
    publish(output, "csv", submission=submission.toDF("Survived", "PassengerId"))
    return submission


def _write_submission_and_metrics(predicted: DataFrame, output: str) -> DataFrame:
    writes = [
        partial(_write_submission, predicted, output),
        partial(publish, output, scores=_compute_metrics_by_role(predicted)),
    ]
    return run_concurrently(predicted.sparkSession, writes)[0]


def _save_model(forest: Forest, passengers: DataFrame, output: str) -> None:
    """Save the forest to `forest` in MLlib format, and to `model` with its preprocessing statistics for serving."""
    spark = passengers.sparkSession
    forest.save(spark, f"{output}/forest")
    nodes = Forest.load_nodes(spark, f"{output}/forest").withColumnRenamed(
        "probability", "p_survived"
    )
    SurvivalModel.with_train_statistics(nodes, passengers).save(
        spark, f"{output}/model"
    )


def passenger_survival_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    train_csv: str | None = None,
    test_csv: str | None = None,
    multiline: bool = True,
    forest: str = SHALLOW_FOREST,
) -> DataFrame:
    """Build train and test features, fit the forest, and write its metrics and a prediction for every test passenger.

    `forest` has the format 'trees:depth:leaf:features:bootstrap'. Disable `multiline` if no CSV field contains a line
    break, so that Spark can split a large file across tasks.
    """
    output = output or scratch_folder(spark, "survival")
    settings = parse_forest_settings(forest)
    features = checkpoint(
        engineer_features(
            read_passengers(spark, data_dir, train_csv, test_csv, multiline)
        )
    )
    steps = [
        lambda: _fit_and_predict_forest(_assign_roles(features), settings),
        partial(export_features, features, output),
    ]
    return _write_submission_and_metrics(run_concurrently(spark, steps)[0], output)


def passenger_forest_evaluation(
    spark: SparkSession, data_dir: str, *, forest: str = SHALLOW_FOREST
) -> DataFrame:
    """Fit the survival forest and evaluate it on the train, dev and test splits to detect overfitting."""
    settings = parse_forest_settings(forest)
    return _compute_metrics_by_role(
        _fit_and_predict_forest(_load_passengers_with_roles(spark, data_dir), settings)
    )


def passenger_forest_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    forests: Sequence[str] = COMPARED_FORESTS,
) -> DataFrame:
    """Fit several forests, save the one with the best dev accuracy, and write its submission file.

    Each entry in `forests` has the format 'name=trees:depth:leaf:features:bootstrap'. Ties go to the earliest entry.
    """
    output = output or scratch_folder(spark, "forest-selection")
    settings_by_name = {
        name: parse_forest_settings(spec)
        for name, _, spec in (entry.partition("=") for entry in forests)
    }
    if not 0 < len(settings_by_name) == len(forests):
        raise ValueError("List at least one forest, each under its own name")
    passengers = _load_passengers_with_roles(spark, data_dir)
    train_df, binning = _prepare_training_data(passengers)

    def fit_and_evaluate(name: str) -> tuple[Forest, DataFrame, DataFrame]:
        forest = Forest.fit(train_df, "survived", binning, settings_by_name[name])
        predicted = forest.predict(passengers)
        setting_col = lit(name).alias("setting")
        return (
            forest,
            predicted.select(setting_col, "*"),
            _compute_metrics_by_role(predicted).select(setting_col, "*"),
        )

    models, prediction_dfs, metrics = zip(
        *run_concurrently(
            spark, (partial(fit_and_evaluate, name) for name in settings_by_name)
        )
    )
    metrics = publish(output, scores=reduce(DataFrame.union, metrics))["scores"]
    correct_counts = dict(
        metrics.filter("role = 'dev'")
        .select("setting", col("tp") + col("tn"))
        .collect()
    )
    best_name = max(settings_by_name, key=correct_counts.get)
    _save_model(
        dict(zip(settings_by_name, models))[best_name],
        read_passengers(spark, data_dir),
        output,
    )
    _write_submission(
        Forest.load(spark, f"{output}/forest").predict(
            passengers.filter(col("role") == SUBMISSION)
        ),
        output,
    )
    columns = [
        "setting",
        "passenger_id",
        "role",
        "survived",
        "probability",
        "predicted",
    ]
    return reduce(DataFrame.union, prediction_dfs).select(
        *columns, (col("setting") == best_name).alias("chosen")
    )


def passenger_forest_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    candidates: int = 100,
) -> DataFrame:
    """Run a random search with three-fold cross-validation, then refit and save the best forest and its submission.

    MLlib limits tree depth to 30 and has no minimum split size, so settings that need a greater depth or a minimum
    split size are reported as unsupported.
    """
    output = output or scratch_folder(spark, "forest-search")
    passengers = _load_passengers_with_roles(spark, data_dir)
    train_df, binning = _prepare_training_data(passengers)
    sampled_settings = [
        ForestSettings(**params)
        for params in sample_settings(SEARCH_SPACE, candidates, SEARCH_SEED)
    ]
    folds_df = assign_folds(train_df, "passenger_id", FOLD_SEED, FOLDS)
    trials = rank_trials(
        cross_validate(folds_df, "survived", binning, sampled_settings, FOLDS),
        lowest_first=False,
    )
    rows = [
        (candidate_id, *astuple(settings), *trial)
        for candidate_id, (settings, trial) in enumerate(
            zip(sampled_settings, trials), 1
        )
    ]
    ranking = create_local_df(spark, rows, _RANKING_SCHEMA)
    publish(output, ranking=ranking, best_setting=ranking.filter("rank = 1"))
    for settings, trial in zip(sampled_settings, trials):
        if trial.rank == 1:
            best_model = Forest.fit(train_df, "survived", binning, settings)
            _save_model(best_model, read_passengers(spark, data_dir), output)
            _write_submission_and_metrics(best_model.predict(passengers), output)
    return ranking


JOBS = (
    passenger_survival_submission,
    passenger_forest_evaluation,
    passenger_forest_selection,
    passenger_forest_search,
)

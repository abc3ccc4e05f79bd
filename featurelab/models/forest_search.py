"""Cross-validation of random forest hyperparameters.

A smaller forest is a prefix of a larger one, so candidates that differ only in tree count share subforests.
Subforests and folds are fitted concurrently, and each subforest is released once its votes are computed. Training uses
per-cell counts regardless of the row count, and falls back to MLlib only if there are too many cells for one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from featurelab.models.cells import Binning
from featurelab.models.counted_trees import CellCounts
from featurelab.models.forest import (
    GROVE_SIZE,
    ForestSettings,
    SubforestTrainer,
    add_votes,
    init_votes,
)
from featurelab.models.search import Outcome
from featurelab.runtime import checkpoint, run_concurrently


def plan_subforests(
    candidates: Mapping[int, ForestSettings],
) -> Iterator[tuple[ForestSettings, range, list[int]]]:
    """Yield the settings and tree indices of each subforest to train, with the IDs of the candidates that share it."""
    groups = defaultdict(dict)
    for candidate_id, settings in candidates.items():
        base_settings = replace(
            settings,
            n_trees=0,
            max_features=settings.max_features.replace("auto", "sqrt"),
        )
        groups[base_settings][candidate_id] = settings.n_trees
    for base_settings, tree_counts in groups.items():
        for start, stop in pairwise(sorted({0, *tree_counts.values()})):
            candidate_ids = [
                candidate_id
                for candidate_id, n_trees in tree_counts.items()
                if n_trees >= stop
            ]
            for first_tree in range(start, stop, GROVE_SIZE):
                yield base_settings, range(
                    first_tree, min(first_tree + GROVE_SIZE, stop)
                ), candidate_ids


def _compute_mllib_votes(
    df: DataFrame,
    label: str,
    binning: Binning,
    counts: DataFrame,
    plan: Sequence[tuple],
    n_folds: int,
) -> DataFrame:
    trainers = {
        (fold, bootstrap): SubforestTrainer(
            df.filter(col("fold") != fold), label, binning, bootstrap
        )
        for fold, bootstrap in product(
            range(n_folds), {settings.bootstrap for settings, *_ in plan}
        )
    }
    cells = checkpoint(init_votes(counts, binning))

    def fit_and_vote(
        fold: int, settings: ForestSettings, trees: range, candidate_ids: list[int]
    ) -> DataFrame:
        subforest = trainers[fold, settings.bootstrap].grow(settings, trees)
        votes = checkpoint(
            add_votes(cells.filter(col("fold") == fold), subforest).drop("features")
        )
        margin = (2 * col("votes") - len(trees)).alias("margin")
        return votes.select(
            "fold",
            "cell",
            "n0",
            "n1",
            margin,
            explode(lit(candidate_ids)).alias("candidate"),
        )

    jobs = (
        partial(fit_and_vote, fold, *spec) for spec in plan for fold in range(n_folds)
    )
    return reduce(DataFrame.union, run_concurrently(df.sparkSession, jobs))


def _compute_fold_accuracies(
    df: DataFrame,
    label: str,
    binning: Binning,
    candidates: Mapping[int, ForestSettings],
    n_folds: int,
) -> dict[tuple[int, int], float]:
    counts = checkpoint(binning.count(df, col(label), ["fold"]))
    plan = list(plan_subforests(candidates))
    if counts.select("fold").distinct().count() < n_folds:
        raise ValueError(f"Cross-validation needs rows in each of {n_folds} folds")
    cell_counts = CellCounts.fit(counts, binning)
    votes = (
        cell_counts.votes(plan, n_folds)
        if cell_counts
        else _compute_mllib_votes(df, label, binning, counts, plan, n_folds)
    )
    accuracies = (
        votes.groupBy("candidate", "fold", "cell", "n0", "n1")
        .agg(F.round(F.sum("margin"), 9).alias("margin"))
        .groupBy("candidate", "fold")
        .agg(expr("sum(if(margin > 0, n1, n0)) / sum(n0 + n1)"))
    )
    return {
        (candidate, fold): accuracy
        for candidate, fold, accuracy in accuracies.collect()
    }


def cross_validate(
    df: DataFrame,
    label: str,
    binning: Binning,
    candidates: Sequence[ForestSettings],
    n_folds: int,
) -> list[Outcome]:
    """Return each candidate's accuracy on every `fold` after training on the other folds, or 'unsupported'."""
    supported = {
        i: settings
        for i, settings in enumerate(candidates)
        if not settings.obstacles(len(binning.widths))
    }
    accuracies = (
        _compute_fold_accuracies(checkpoint(df), label, binning, supported, n_folds)
        if supported
        else {}
    )
    return [
        (
            ("scored", [accuracies[i, fold] for fold in range(n_folds)])
            if i in supported
            else ("unsupported", None)
        )
        for i in range(len(candidates))
    ]

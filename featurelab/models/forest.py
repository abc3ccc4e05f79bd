"""A binary random forest classifier on binned features, trained by MLlib or, when bootstrapping, by `counted_trees`."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, when, zeroifnull
from pyspark.sql.types import StructType

from featurelab.functions.flags import flag
from featurelab.functions.vectors import name_of
from featurelab.models.cells import N_BINS, Binning
from featurelab.models.counted_trees import CellCounts
from featurelab.models.node_forest import LEAF
from featurelab.operators.joins import attach
from featurelab.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    temporary_folder,
)
from featurelab.sources.tables import Table

MAX_DEPTH = 30
# Deeper trees are too large to ship with the tasks at every level, so node IDs are cached per row instead.
SHALLOW_DEPTH = 5
# MLlib parallelizes over rows, and few remain after aggregation, so trees are trained as concurrent subforests.
GROVE_SIZE, SHALLOW_GROVE_SIZE = 250, 500

_NODE_SCHEMA = (
    "tree bigint, node bigint, feature string, threshold double, left_node bigint, right_node bigint, "
    "probability double"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `max_features` per node is 'sqrt', its alias 'auto', 'log2', 'all' or a count. A `max_depth` of None means
    unlimited. `min_split` and `min_leaf` are row counts.
    """

    n_trees: int = 2000
    max_features: str = "sqrt"
    max_depth: int | None = 5
    min_split: int = 2
    min_leaf: int = 1
    bootstrap: bool = False

    def obstacles(self, n_features: int) -> list[str]:
        """Return the reasons MLlib cannot train with these exact settings, or an empty list if it can."""
        strategies = (
            "sqrt",
            "auto",
            "log2",
            "all",
            *map(str, range(1, n_features + 1)),
        )
        checks = {
            "it needs at least one tree": self.n_trees >= 1,
            f"the depth must be from 0 to {MAX_DEPTH}": self.max_depth
            in range(MAX_DEPTH + 1),
            "the least size of a split must be 2": self.min_split == 2,
            "a leaf needs at least one row": self.min_leaf >= 1,
            f"features per node must be sqrt, log2, all or up to {n_features}": self.max_features
            in strategies,
        }
        return [message for message, passed in checks.items() if not passed]

    def check(self, n_features: int) -> None:
        """Raise ValueError if MLlib does not support these exact settings."""
        if errors := self.obstacles(n_features):
            raise ValueError(f"Cannot grow {self}: {'; '.join(errors)}")


class _SubforestModel(RandomForestClassificationModel):
    """Overrides `trees` as a plain property so that PySpark does not eagerly wrap every tree in a Python object.

    For shallow trees, wrapping takes longer than training. This is only an optimization: the trees are unchanged.
    """

    @property
    def trees(self):
        return super().trees

    @classmethod
    def load(cls, path: str) -> _SubforestModel:
        return cls(RandomForestClassificationModel.read()._jread.load(path))


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _SubforestModel:
        return _SubforestModel(java_model)


class SubforestTrainer:
    """Prepares the training data once and trains any number of subforests on it.

    Without bootstrapping, rows are aggregated by cell and label and weighted by their count. Bootstrapping has to
    sample individual rows.
    """

    def __init__(self, df: DataFrame, label: str, binning: Binning, bootstrap: bool):
        labelled_df = df.select(binning.cell(), col(label).alias("label"))
        weighted_df = (
            labelled_df.withColumn("count", lit(1))
            if bootstrap
            else labelled_df.groupBy("cell", "label").count()
        )
        features = array_to_vector(binning.features()).alias("features")
        self.rows = checkpoint(
            weighted_df.sortWithinPartitions("cell", "label").select(
                features, "label", "count"
            )
        )
        self.n_rows = self.rows.agg(zeroifnull(F.sum("count"))).first()[0]
        self.bootstrap = bootstrap

    def grow(
        self, settings: ForestSettings, trees: range
    ) -> RandomForestClassificationModel:
        """Train a subforest for the given range of tree indices."""
        # MLlib counts a weighted cell as one instance, so express the minimum leaf size as a fraction of all rows.
        can_split = self.n_rows >= 2 * settings.min_leaf
        classifier = _SubforestClassifier(
            numTrees=len(trees),
            seed=trees.start,
            maxDepth=settings.max_depth if can_split else 0,
            minWeightFractionPerNode=(
                (settings.min_leaf - 0.5) / self.n_rows if can_split else 0.0
            ),
            featureSubsetStrategy=settings.max_features.replace("auto", "sqrt"),
            bootstrap=self.bootstrap,
            maxBins=N_BINS,
            weightCol="count",
            cacheNodeIds=settings.max_depth > SHALLOW_DEPTH,
        )
        return classifier.fit(self.rows)


def _fit_from_counts(
    spark: SparkSession, counts: CellCounts, settings: ForestSettings, trees: range
) -> RandomForestClassificationModel:
    with temporary_folder(spark, "grove") as tmp_dir:
        counts.save_grove(settings, trees, tmp_dir)
        return _SubforestModel.load(tmp_dir)


def add_votes(cells: DataFrame, grove: RandomForestClassificationModel) -> DataFrame:
    """Score `features` with a subforest and add each tree's probability of label 1 to `votes`."""
    votes = col("votes") + grove.getNumTrees - vector_to_array("rawPrediction")[0]
    return grove.transform(cells).withColumn("votes", votes).select(*cells.columns)


def init_votes(cells: DataFrame, binning: Binning) -> DataFrame:
    """Unpack each `cell` into a `features` vector and initialize `votes` to zero."""
    return cells.withColumns(
        {"features": array_to_vector(binning.features()), "votes": lit(0.0)}
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. If the training data was empty, it has no subforests and predicts 0."""

    settings: ForestSettings
    binning: Binning
    groves: Sequence[RandomForestClassificationModel]

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, binning: Binning, settings: ForestSettings
    ) -> Forest:
        """Train the forest. Raises ValueError if the settings are unsupported."""
        settings.check(len(binning.widths))
        counts = settings.bootstrap and CellCounts.fit(
            checkpoint(binning.count(df, col(label)).withColumn("fold", lit(0))),
            binning,
        )
        if counts:
            fit_subforest, trees = partial(
                _fit_from_counts, df.sparkSession, counts
            ), range(settings.n_trees)
        else:
            trainer = SubforestTrainer(df, label, binning, settings.bootstrap)
            fit_subforest, trees = trainer.grow, range(
                settings.n_trees if trainer.n_rows else 0
            )
        subforest_size = (
            SHALLOW_GROVE_SIZE if settings.max_depth <= SHALLOW_DEPTH else GROVE_SIZE
        )
        fit_jobs = (
            partial(fit_subforest, settings, trees[start : start + subforest_size])
            for start in trees[::subforest_size]
        )
        return cls(settings, binning, run_concurrently(df.sparkSession, fit_jobs))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of label 1 and the `predicted` class. Each distinct cell is scored only once."""
        binned_df = df.select("*", self.binning.cell())
        votes_df = reduce(
            add_votes,
            self.groves,
            init_votes(binned_df.select("cell").distinct(), self.binning),
        )
        probabilities_df = votes_df.select(
            "cell", (col("votes") / self.settings.n_trees).alias("probability")
        )
        scored_df = attach(binned_df, probabilities_df, ["cell"]).drop("cell")
        return scored_df.withColumn("predicted", flag(col("probability") > 0.5))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the subforests in MLlib's format, then commit the save by writing the metadata table that lists them."""
        subdirs = [f"grove-{uuid.uuid4().hex}" for _ in self.groves]
        run_concurrently(
            spark,
            (
                partial(subforest.save, f"{path}/{name}")
                for subforest, name in zip(self.groves, subdirs)
            ),
        )
        metadata = (
            json.dumps(asdict(self.settings)),
            self.binning.flags,
            self.binning.edges,
            subdirs,
        )
        schema = "settings string, flags array<string>, edges map<string, array<double>>, groves array<string>"
        Table(spark, f"{path}/description").replace(
            create_local_df(spark, [metadata], schema)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load the forest most recently saved at `path`."""
        metadata = Table(spark, f"{path}/description").read().first()
        load_jobs = (
            partial(_SubforestModel.load, f"{path}/{name}") for name in metadata.groves
        )
        settings = ForestSettings(**json.loads(metadata.settings))
        return cls(
            settings,
            Binning(metadata.flags, metadata.edges),
            run_concurrently(spark, load_jobs),
        )

    @staticmethod
    def load_nodes(spark: SparkSession, path: str) -> DataFrame:
        """Load a saved forest as a `node_forest` table over unbinned features, with each node's `probability`."""
        metadata = Table(spark, f"{path}/description").read().first()
        if not metadata.groves:
            return create_local_df(
                spark, [(0, 0, LEAF, 0.0, -1, -1, 0.0)], _NODE_SCHEMA
            )
        subforest_dfs = [
            spark.read.parquet(f"{path}/{name}/data") for name in metadata.groves
        ]
        subforest_size = subforest_dfs[0].agg(F.max("treeID")).first()[0] + 1
        node_dfs = (
            df.selectExpr(f"treeID + {i * subforest_size} AS tree", "nodeData.*")
            for i, df in enumerate(subforest_dfs)
        )
        # Split thresholds lie between two bins. Use them as is for flags, and map them to bin edges for numeric features.
        numeric_cols = sorted(metadata.edges)
        is_internal = col("leftChild") >= 0
        feature_idx = col("split.featureIndex")
        bin_threshold = get("split.leftCategoriesOrThreshold", 0)
        edges = array(*(lit(metadata.edges[name]) for name in numeric_cols)).cast(
            "array<array<double>>"
        )
        nodes_df = reduce(DataFrame.union, node_dfs).select(
            "tree",
            "id",
            when(
                is_internal, name_of(feature_idx, [*numeric_cols, *metadata.flags])
            ).otherwise(LEAF),
            when(
                is_internal,
                coalesce(
                    get(get(edges, feature_idx), bin_threshold.cast("int")),
                    bin_threshold,
                ),
            ).otherwise(0.0),
            "leftChild",
            "rightChild",
            expr(
                "1 - impurityStats[0] / (impurityStats[0] + zeroifnull(get(impurityStats, 1)))"
            ),
        )
        schema = StructType.fromDDL(_NODE_SCHEMA)
        return nodes_df.toDF(*schema.names).to(schema)

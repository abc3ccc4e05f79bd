"""A Merkle tree over a corpus, with one root hash for all documents and a short inclusion proof for each.

The documents of a group, by default a language, form a binary tree in id order. The groups' subroots, in name order,
form the upper tree. Each node is the SHA-256 of its children's hex digests; the last node of a level may have one child.

Bitmap ranking assigns each leaf its position without a sort. Nodes are then grouped into runs of consecutive positions
and placed in an array, from which one task reduces ten levels at once. A billion leaves therefore take three shuffles,
each a thousandth the size of the previous one, and the upper part of a proof is computed once per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    when,
    xxhash64,
)

from featurelab.arrow_columns import extend_schema
from featurelab.functions.numbers import ceil_divide
from featurelab.llm.bitmap_rank import rank_by_id
from featurelab.llm.documents import computed_once, materialize, workspace
from featurelab.operators.joins import attach
from featurelab.operators.ordering import number_rows
from featurelab.runtime import ship_package
from featurelab.sources.exports import export

LEVELS_PER_SUBTREE = 10

_PROOF_SCHEMA = "proof array<struct<sibling string, on_left boolean>>, top string"
_ENTRY_KEY = ["group", "position"]


def _length_prefix(column: str) -> Column:
    value = col(column).cast("string")
    return coalesce(
        concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
    )


@dataclass(frozen=True)
class LeafSpec:
    """The `fields` hashed into each leaf, which should include `doc_id`, and the column that groups the leaves."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"

    def of(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, `group` and `leaf` hash of each row.

        A field is encoded as '-' if it is null, otherwise as its UTF-8 length, ':' and its text. A group name is '-' for
        null, otherwise ':' followed by the value, so null sorts first.
        """
        group = coalesce(concat(lit(":"), col(self.group_by).cast("string")), lit("-"))
        leaf = sha2(concat(*map(_length_prefix, self.fields)), 256)
        return docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            group.alias("group"),
            leaf.alias("leaf"),
        )


def _build_subtree(nodes: pa.Table, levels: int) -> pa.Table:
    """Add the subtree root (`top`) of a run of nodes, and each node's `proof` up to that root."""
    slots = nodes["position"].to_numpy() % 2**levels
    height = min(levels, (nodes["size"][0].as_py() - 1).bit_length())
    level = np.empty(len(nodes), object)
    level[slots] = nodes["leaf"].to_pylist()
    digests = []
    sibling_indices = np.empty((len(nodes), height), np.int64)
    for step in range(height):
        sibling_indices[:, step] = len(digests) + (slots >> step ^ 1)
        digests += [*level, ""]
        level = [
            hashlib.sha256("".join(children).encode()).hexdigest()
            for children in batched(level, 2)
        ]
    on_left = (slots[:, None] >> np.arange(height) & 1).astype(bool).ravel()
    steps = [
        pa.array(digests, pa.string()).take(sibling_indices.ravel()),
        pa.array(on_left),
    ]
    steps = pa.StructArray.from_arrays(steps, ["sibling", "on_left"])
    proofs = pa.ListArray.from_arrays(np.arange(len(nodes) + 1) * height, steps)
    return nodes.append_column("proof", proofs).append_column(
        "top", pa.repeat(level[0], len(nodes))
    )


def _build_proofs(nodes: DataFrame, levels: int) -> DataFrame:
    """Add the group's root (`top`) and the `proof` up to it to each `leaf`, given its `position` and group `size`."""
    keyed = nodes.withColumn("run", shiftright("position", levels))
    runs = keyed.groupBy("group", "run")
    schema = extend_schema(keyed, _PROOF_SCHEMA)
    runs = materialize(
        runs.applyInArrow(lambda run: _build_subtree(run, levels), schema),
        "merkle-runs",
    )
    parents = runs.filter(
        (col("position") % 2**levels == 0) & (col("size") > 2**levels)
    )
    if parents.isEmpty():
        return runs.drop("run")
    parents = parents.select(
        "group", "run", ceil_divide("size", 2**levels), "top"
    ).toDF(*_ENTRY_KEY, "size", "leaf")
    upper_proofs = (
        _build_proofs(parents, levels)
        .select(*_ENTRY_KEY, "proof", "top")
        .toDF("group", "run", "rest", "summit")
    )
    merged_cols = {
        "proof": coalesce(concat("proof", "rest"), "proof"),
        "top": coalesce("summit", "top"),
    }
    return (
        attach(runs, upper_proofs, ["group", "run"])
        .withColumns(merged_cols)
        .drop("run", "rest", "summit")
    )


def _build_upper_tree(leaf_proofs: DataFrame, levels: int) -> DataFrame:
    """Return, per `group`, the corpus `root` and the proof steps from the group's subroot up to it (`rest`)."""
    subroots = leaf_proofs.filter("position = 0").select(
        col("group").alias("name"), col("top").alias("leaf")
    )
    subroots = number_rows(materialize(subroots, "subroots"), ["name"], start=0)
    upper_leaves = subroots.withColumns(
        {"group": lit(""), "size": lit(subroots.count()).cast("bigint")}
    )
    return (
        _build_proofs(upper_leaves, levels)
        .select("name", "proof", "top")
        .toDF("group", "rest", "root")
    )


def write_manifest(
    docs: DataFrame,
    location: str,
    leaf_spec: LeafSpec = LeafSpec(),
    levels_per_run: int = LEVELS_PER_SUBTREE,
) -> DataFrame:
    """Write the manifest of a corpus as Parquet to `location` and return it.

    Each row has `doc_id`, `group`, `position` within the group, `leaf`, `subroot`, `root` and `proof`. A proof has one
    step per level, holding the `sibling` hash (empty if the node has no sibling) and whether that sibling is `on_left`.

    Every row becomes a leaf, including duplicates. Null ids sort last in their group, and equal ids are ordered by leaf
    hash. Null and empty values hash differently in every field, texts are hashed in full, and other columns are ignored.
    A single leaf is its own subroot, a single subroot is the root, and an empty input gives an empty manifest.
    """
    if not 1 <= levels_per_run <= 16:
        raise ValueError("A task reduces 1 to 16 levels at once")
    ship_package(docs.sparkSession)
    with workspace(docs.sparkSession):
        leaf_proofs = _build_proofs(
            rank_by_id(materialize(leaf_spec.of(docs), "leaves"), tie_break="leaf"),
            levels_per_run,
        )
        entries = attach(
            leaf_proofs, _build_upper_tree(leaf_proofs, levels_per_run), ["group"]
        ).select(
            "doc_id",
            *_ENTRY_KEY,
            "leaf",
            col("top").alias("subroot"),
            "root",
            concat("proof", "rest").alias("proof"),
        )
        return export(entries, location)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            when(step.on_left, concat(step.sibling, node)).otherwise(
                concat(node, step.sibling)
            ),
            256,
        )

    return aggregate(proof, leaf, hash_parent)


def verify_documents(
    docs: DataFrame, manifest: DataFrame, leaf_spec: LeafSpec = LeafSpec()
) -> DataFrame:
    """Verify any set of documents against a manifest using their inclusion proofs. The texts are not shuffled.

    Returns per row: `doc_id`, the manifest's `leaf`, `subroot`, `root` and `proof` for it, the `folded_root` recomputed
    from the row's current contents, and `verified`, whether that equals the root. If several entries have the row's id,
    one with a matching leaf hash is used, or else the first. A row whose id is not in the manifest gets nulls and is not
    verified.
    """
    first_entry = F.min(struct(*_ENTRY_KEY))
    id_key = _length_prefix("doc_id").alias("name")
    by_leaf = manifest.groupBy(col("leaf").alias("found")).agg(
        first_entry.alias("same_leaf")
    )
    keyed_docs = (
        leaf_spec.of(docs)
        .select("doc_id", id_key, col("leaf").alias("found"))
        .join(by_leaf, "found", "left")
        .join(
            manifest.groupBy(id_key).agg(first_entry.alias("same_id")), "name", "left"
        )
        .withColumn("entry", coalesce("same_leaf", "same_id"))
        # Unmatched rows get a null group and a hashed position, which salts the join key to avoid skew.
        .select(
            "doc_id",
            "found",
            "entry.group",
            coalesce("entry.position", xxhash64("found")).alias("position"),
        )
    )
    with_proofs = keyed_docs.join(manifest.drop("doc_id"), _ENTRY_KEY, "left")
    recomputed = computed_once(
        with_proofs, folded_root=compute_root_from_proof(col("found"), col("proof"))
    )
    verified = coalesce(col("folded_root") == col("root"), lit(False)).alias("verified")
    return recomputed.select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
    )

import hashlib
import random
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit

from featurelab.llm import jobs
from featurelab.llm.bitmap_rank import rank_by_id
from featurelab.llm.merkle_manifest import verify_documents, write_manifest
from featurelab.runtime import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import make_edge_case_rows, generate_text

CONFLICTING_COLUMNS = (
    "group leaf position size word proof root name found dotted.name".split()
)
_RNG = random.Random(0)
IDS = sorted(
    {
        -(2**63),
        2**63 - 1,
        *range(-70, 200),
        *(_RNG.getrandbits(n) - 2 ** (n - 1) for n in range(16, 64)),
    }
)
ROWS = [
    *(
        (doc_id, "web", ("en", "en", "de")[n % 3], 9, generate_text(n, 3))
        for n, doc_id in enumerate(IDS)
    ),
    *(
        (doc_id, None, "en", text and len(text) or None, text)
        for doc_id, text in make_edge_case_rows()
    ),
    *(
        (500 + n, "", lang, 0, "-")
        for n, lang in enumerate([None, None, "", "-", "Z", "é", chr(0xFFFF), "😀"])
    ),
]


def table(spark, rows):
    """Build a documents DataFrame from (doc_id, source, lang, n_chars, text) rows."""
    docs_df = create_local_df(
        spark,
        rows,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
    )
    return docs_df.repartition(3).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def sha256_concat(*texts):
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    """Return the Merkle leaf hash of a row."""
    return sha256_concat(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_merkle_tree(nodes):
    proofs, positions = [() for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        proofs = [
            (*proof, ([*nodes, ""][pos ^ 1], pos % 2 == 1))
            for proof, pos in zip(proofs, positions)
        ]
        nodes, positions = [sha256_concat(*pair) for pair in batched(nodes, 2)], [
            pos // 2 for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows):
    """Yield (row, leaf, subroot, root, proof) for each row, using a sort-based reference implementation."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[2])]
    subtrees = [_build_merkle_tree([*map(leaf_of, group)]) for group in groups]
    root, subroot_proofs = _build_merkle_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, leaf_of(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def fold(node, proof):
    """Recompute the Merkle root from a node hash and its inclusion proof."""
    for sibling, sibling_is_left in proof:
        node = (
            sha256_concat(sibling, node)
            if sibling_is_left
            else sha256_concat(node, sibling)
        )
    return node


def _collect_entries(manifest_df):
    return Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(row.proof))
        for row in manifest_df.collect()
    )


def test_ranks_distinct_ids_without_sorting(spark):
    ranked_df = rank_by_id(
        create_local_df(spark, [("a", n) for n in IDS], "group string, doc_id bigint"),
        "doc_id",
    )
    assert sorted(ranked_df.collect()) == [
        ("a", doc_id, rank, len(IDS)) for rank, doc_id in enumerate(IDS)
    ]
    assert "Sort" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize(
    ("rows", "levels"), [(ROWS, 10), (ROWS, 3), (ROWS[:1], 10), (ROWS[2:27:3], 3)]
)
def test_manifest_matches_reference_merkle_tree(spark, tmp_path, rows, levels):
    manifest_df = write_manifest(
        table(spark, rows), str(tmp_path / "manifest"), levels_per_run=levels
    )
    assert _collect_entries(manifest_df) == Counter(
        (row[0], *entry) for row, *entry in reference_manifest(rows)
    )


def test_only_unchanged_rows_pass_verification(
    spark, tmp_path, large_lookups, many_tasks
):
    manifest_df = write_manifest(
        table(spark, ROWS), str(tmp_path / "manifest"), levels_per_run=6
    )
    entries = {row: entry for row, *entry in reference_manifest(ROWS)}
    # Map tampered rows to their originals: a character moves between fields, null becomes empty, n_chars is off by one.
    tampered = {
        (IDS[0], "webe", "n", *ROWS[0][3:]): ROWS[0],
        (500, "", "", 0, "-"): ROWS[-8],
    }
    tampered[(*ROWS[5][:3], 10, ROWS[5][4])] = ROWS[5]
    result_df = verify_documents(
        table(spark, [*ROWS, *tampered, (777, *ROWS[0][1:])]), manifest_df
    )
    assert Counter(
        result_df.select("doc_id", "leaf", "folded_root", "verified").collect()
    ) == Counter(
        [
            *((row[0], leaf_of(row), entries[row][2], True) for row in ROWS),
            *(
                (
                    row[0],
                    leaf_of(original),
                    fold(leaf_of(row), entries[original][3]),
                    False,
                )
                for row, original in tampered.items()
            ),
            (777, None, None, False),
        ]
    )


@pytest.mark.parametrize("rows", [[], ROWS[:5]])
def test_verifies_corpus_against_stored_manifest(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.merkle_manifest(spark, str(tmp_path), str(tmp_path)).count() == len(
        rows
    )
    result_df = jobs.manifest_verification(
        spark, str(tmp_path), manifest=str(tmp_path / "manifest")
    )
    assert [row.verified for row in result_df.collect()] == [True] * len(rows)

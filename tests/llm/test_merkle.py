"""Tests for the Merkle manifest against a pure-Python reference. All documents are synthetic."""

import random
from hashlib import sha256

import pytest

from haulometer.llm import merkle
from haulometer.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from haulometer.llm.queries import document_manifest
from haulometer.llm.tables import read_table
from haulometer.sources.workspace import stage
from tests.llm.support import uses_python_workers, table, sort_rows_null_safe

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", None, 0, ""),
    (7, "-", "", -1, "1:a"),
    *[(8, "web", "é", 4, "same")] * 3,
    (8, "web", "é", 5, "other"),
    (9, "web", "￿", 3, "😀" * 500_000),
    (-3, "web", "😀", None, "last by its bytes"),
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each node's inclusion proof as a list of (left siblings, right siblings)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Return the expected (row, leaf, subroot, root, proof) for each row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    shards = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, shard)), arity) for shard in shards
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for shard, (subroot, proofs), subroot_proof in zip(
            shards, trees, subroot_proofs
        )
        for row, proof in zip(shard, proofs)
    ]


def assert_matches_reference(manifest_df, rows, arity=2):
    actual = manifest_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        proof_digest(),
        compute_root_from_proof("leaf"),
    )
    expected = [
        (row[0], leaf, subroot, root, proof, digest(*map("".join, proof)), root)
        for row, leaf, subroot, root, proof in reference_manifest(rows, arity)
    ]
    actual = [
        (*row[:4], list(map(tuple, row.proof)), *row[5:]) for row in actual.collect()
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected)


@pytest.mark.usefixtures("short_ranges", "no_broadcasts")
@pytest.mark.parametrize("arity", [2, 3])
def test_matches_reference_for_varied_tree_sizes_and_edge_cases_across_blocks(
    spark, monkeypatch, arity
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", 9)
    ids = iter(random.Random(0).sample(range(10, 5000), 400))
    rows = [
        (next(ids), "web", f"l{size}", n, "text")
        for size in (1, 2, 3, 8, 9, 10, 64, 65, 82)
        for n in range(size)
    ]
    assert_matches_reference(
        build_manifest(table(spark, rows + EDGE_CASE_ROWS, SCHEMA), arity),
        rows + EDGE_CASE_ROWS,
        arity,
    )


def test_sample_manifest_matches_reference(spark, sample_dir):
    manifest_df = document_manifest(spark, sample_dir)
    assert not uses_python_workers(manifest_df)
    assert_matches_reference(
        manifest_df,
        read_table(spark, sample_dir, "documents")
        .select(*merkle.LEAF_COLUMNS)
        .collect(),
    )


def test_single_leaf_is_root_and_empty_table_yields_empty_manifest(spark):
    (row,) = build_manifest(table(spark, EDGE_CASE_ROWS[:1], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == digest("-----") and row.proof == []
    assert build_manifest(table(spark, [], SCHEMA)).collect() == []


def test_verification_reports_changed_missing_and_unlisted_documents(spark):
    rows = [(doc_id, "web", "aa", 4, "text") for doc_id in (None, 1, 2, 3, 4, 4)]
    manifest_df = stage(build_manifest(table(spark, rows, SCHEMA)), "manifest")
    modified_df = table(
        spark,
        [*rows[:2], (2, "web", "aa", 4, "test"), *rows[4:], rows[4], (5, *rows[0][1:])],
        SCHEMA,
    )
    expected = [
        (None, "verified"),
        (1, "verified"),
        (2, "changed"),
        (3, "missing"),
        (5, "unlisted"),
    ]
    expected += [(4, "verified"), (4, "verified"), (4, "unlisted")]
    assert sort_rows_null_safe(
        verify_documents(modified_df, manifest_df, manifest_df.first().root)
    ) == sort_rows_null_safe(expected)
    assert (
        verify_documents(modified_df, manifest_df, digest("another root"))
        .where("status = 'verified'")
        .isEmpty()
    )


def test_rejects_proof_forged_from_leaf_hash_embedded_in_document(spark):
    forged_row = (2, "web", "aa", 6, "forged")
    row_with_hash = (1, "web", "aa", 64, plain_leaf(forged_row))
    prefix = "1:13:web2:aa2:6464:"
    root = plain_leaf(row_with_hash)
    schema = "doc_id bigint, position bigint, leaf string, proof array<struct<before: string, after: string>>"
    manifest_df = spark.createDataFrame(
        [(1, 0, root, []), (2, 1, plain_leaf(forged_row), [(prefix, "")])], schema
    )
    assert (
        sort_rows_null_safe(manifest_df.select(compute_root_from_proof("leaf")))
        == [(root,)] * 2
    )
    result_df = verify_documents(
        table(spark, [row_with_hash, forged_row], SCHEMA), manifest_df, root
    )
    assert sort_rows_null_safe(result_df) == [(1, "verified"), (2, "changed")]


@pytest.mark.usefixtures("short_ranges")
def test_verification_matches_duplicate_rows_one_to_one_across_ranges(spark):
    rows = [(None, "web", "aa", 4, "text")] * 300
    manifest_df = stage(build_manifest(table(spark, rows, SCHEMA)), "manifest")
    result_df = verify_documents(
        table(spark, rows[2:], SCHEMA), manifest_df, manifest_df.first().root
    )
    assert sort_rows_null_safe(result_df.groupBy("status").count()) == [
        ("missing", 2),
        ("verified", 298),
    ]


def test_rejects_arity_of_one(spark):
    with pytest.raises(ValueError, match="arity"):
        build_manifest(table(spark, [], SCHEMA), arity=1)

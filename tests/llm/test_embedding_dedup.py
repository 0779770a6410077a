"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

from math import inf, nan, sqrt

import numpy as np

from haulometer.llm import similarity
from haulometer.llm.cross_polytope import CrossPolytopeHash, hadamard
from haulometer.llm.embedding_dedup import link_embeddings
from tests.llm.support import connected_components, table, sort_rows_null_safe

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / sqrt(2)
    assert np.allclose(hadamard(np.eye(8)), np.kron(h2, np.kron(h2, h2)))


def test_tuning_uses_fewer_tables_with_multiprobe_and_more_hashes_at_scale():
    single_probe, multi_probe, large_scale = (
        CrossPolytopeHash.tuned(64, n_vectors, 0.95, 0.98, probes)
        for n_vectors, probes in ((10**5, 1), (10**5, 4), (10**9, 4))
    )
    assert (
        multi_probe.tables < single_probe.tables
        and multi_probe.hashes < large_scale.hashes
    )


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    above, below = normalize(rng.standard_normal((2000, 96))).reshape(2, 1000, 96)
    vectors = np.vstack(
        [
            above,
            make_vectors_at_cosine(above, 0.95 + 1e-9, rng),
            below,
            make_vectors_at_cosine(below, 0.95 - 1e-9, rng),
        ]
    )
    result_df = link_embeddings(table(spark, list(enumerate(vectors.tolist())), SCHEMA))
    linked_ids = [row.vec_id for row in result_df.where("n_links > 0").collect()]
    assert max(linked_ids) < 2000 and len(linked_ids) >= 0.96 * 2000


def test_skewed_bucket_is_split_with_exact_link_counts(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(similarity, "BLOCK_NODES", 16)
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((200, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), 0.975, rng
    )
    vectors = np.vstack([base_vectors, cluster, cluster[:20], 3 * base_vectors[5:10]])
    is_linked = (normalize(vectors) @ normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    result_df = link_embeddings(table(spark, list(enumerate(vectors.tolist())), SCHEMA))
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(
        connected_components([np.flatnonzero(row).tolist() for row in is_linked])
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e-200, 2e-200]),
        (None, [1e200, 2e200]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result_df = link_embeddings(
        table(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (23, [1.0] * 3000)],
            SCHEMA,
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 23)
    ]
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(
        [
            *singletons,
            *[(20, 3, 20, True)] * 2,
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_empty_table(spark):
    assert link_embeddings(table(spark, [], SCHEMA)).collect() == []

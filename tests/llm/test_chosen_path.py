"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random

import pytest

from haulometer.llm import chosen_path, similarity
from haulometer.llm.chosen_path import (
    drop_near_duplicates,
    jaccard_join,
    compute_num_runs,
)
from tests.llm.support import (
    connected_components,
    make_documents_df,
    replace_words,
    prose,
    sort_rows_null_safe,
)


def brute_force_clusters(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    return connected_components(
        [
            [
                j
                for j, b in enumerate(shingle_sets)
                if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
            ]
            for i, a in enumerate(shingle_sets)
        ]
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base = prose("base", 200)
    passage = prose("passage", 60)
    long_text = prose("long", 100_000)
    chain_words = prose("chain", 400).split()
    return [
        *(prose(i, 80) for i in range(30)),
        *(
            replace_words(base, rng.sample(range(200), rng.randint(0, 4)), i)
            for i in range(120)
        ),
        *(f"{passage} {prose(-i, 40)}" for i in range(1, 120)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        *[prose("copy", 50)] * 20,
        *(
            None,
            None,
            "",
            " \n",
            "Two words",
            "two\xa0 WORDS",
            "words two",
            long_text,
            replace_words(long_text, [99_000]),
        ),
    ]


def test_link_counts_and_clusters_match_brute_force(spark, texts):
    assert sort_rows_null_safe(
        jaccard_join(make_documents_df(spark, texts))
    ) == sort_rows_null_safe(brute_force_clusters(texts))


def test_deep_paths_and_split_buckets_match_brute_force(
    spark, texts, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(chosen_path, "BRUTE_FORCE_MEMBERS", 4)
    monkeypatch.setattr(similarity, "BLOCK_NODES", 16)
    assert sort_rows_null_safe(
        jaccard_join(make_documents_df(spark, texts), recall=0.9999)
    ) == sort_rows_null_safe(brute_force_clusters(texts))


def test_deduplication_with_oversized_buckets_matches_brute_force(
    spark, texts, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(similarity, "BLOCK_NODES", 8)
    monkeypatch.setattr(similarity, "CROWD_BLOCKS", 1)
    # Use so few anchors that many bucket members match none and must fall back to the tiled comparison.
    monkeypatch.setattr(similarity, "_MOST_ANCHORS", 2)
    expected_ids = {cluster_id for _, _, cluster_id, _ in brute_force_clusters(texts)}
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts), recall=0.9999
    )
    assert sorted(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == sorted(expected_ids)


def test_oversized_bucket_avoids_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_NODES", 64)
    original_map_tiles = similarity._map_tiles
    tile_row_counts = []

    def spy_map_tiles(entries, tile_fn, schema):
        tile_row_counts.append(entries.count())
        return original_map_tiles(entries, tile_fn, schema)

    monkeypatch.setattr(similarity, "_map_tiles", spy_map_tiles)
    base = prose("crowd", 200)
    near_duplicates = [f"{replace_words(base, [i % 200], i)} {i}" for i in range(2000)]
    assert sort_rows_null_safe(
        drop_near_duplicates(make_documents_df(spark, near_duplicates)).select("doc_id")
    ) == [(0,)]
    assert sum(tile_row_counts) < 3 * len(near_duplicates)


def test_meets_recall_at_threshold_without_false_positives(spark):
    # A 104-word text has 100 shingles. Its first 84 words share 80 (Jaccard 0.80), and its first 83 share 79 (0.79).
    word_lists = [prose(seed, 104).split() for seed in range(600)]
    texts = [
        " ".join(words[:size])
        for n, words in enumerate(word_lists)
        for size in (104, 84 if n < 300 else 83)
    ]
    matched_ids = [
        row.doc_id
        for row in jaccard_join(make_documents_df(spark, texts))
        .where("n_links > 0")
        .collect()
    ]
    assert max(matched_ids) < 600 and len(matched_ids) >= 0.99 * 600


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    a, b, c = (prose(seed, 200) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, replace_words(a, [0])),
        (5, b),
        (None, c),
        (None, replace_words(c, [0])),
        (1, None),
        (1, None),
    ]
    ids, texts = zip(*rows)
    input_df = make_documents_df(spark, texts, ids)
    expected = (
        [(1, 0, 1)] * 2
        + [(5, 0, 5), (5, 3, 5), (5, 3, 5), (9, 3, 5), (None, 3, 5)]
        + [(None, 1, None)] * 2
    )
    assert sort_rows_null_safe(
        jaccard_join(input_df).drop("kept")
    ) == sort_rows_null_safe(expected)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sort_rows_null_safe(deduplicated_df.select("doc_id")) == [
        (1,),
        (1,),
        (5,),
        (5,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_num_runs_increases_with_higher_recall_or_lower_threshold():
    assert (
        1
        == compute_num_runs(1, 0.9)
        < compute_num_runs(0.8, 0.9)
        < compute_num_runs(0.8, 0.99)
        < compute_num_runs(0.7, 0.99)
    )
    with pytest.raises(ValueError):
        compute_num_runs(0.8, 1)

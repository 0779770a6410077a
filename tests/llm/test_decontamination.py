"""Tests for decontamination against a brute-force Smith-Waterman reference. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulometer.llm import decontamination
from haulometer.llm.alignment import align
from haulometer.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.support import (
    make_documents_df,
    replace_words,
    prose,
    table,
    sort_rows_null_safe,
)

SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM = prose("item", 40)
BEFORE = prose("before", 100)
AFTER = prose("after", 50)
SHARED_PASSAGE = prose("shared", 20)
SINGLE_SEED_PASSAGE = " ".join(
    f"{word} indeed" if n and n % 2 == 0 else word
    for n, word in enumerate(SHARED_PASSAGE.split())
)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(2, 5), min_size=1, max_size=25)] * 2),
        min_size=1,
    )
)
def test_alignment_scores_match_reference(pairs):
    scores, starts, ends = align(
        *([np.array(words, np.uint64) for words in side] for side in zip(*pairs))
    )
    for (item, passage), score, start, end in zip(pairs, scores, starts, ends):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_flags_and_scores_exact_and_edited_copies(spark):
    words = BENCHMARK_ITEM.split()
    passages = [
        BENCHMARK_ITEM,
        replace_words(BENCHMARK_ITEM, range(3, 40, 4)),
        " ".join(word for i, word in enumerate(words) if i % 6 != 5),
        " ".join(
            f"{word} indeed" if i % 5 == 4 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
        " ".join(words[10:22]),
        " ".join(reversed(words)),
    ]
    texts = [f"{BEFORE} {passage} {AFTER}" for passage in passages]
    benchmark_df = table(
        spark,
        [
            (7, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
            *((n, prose(n, 30)) for n in range(10, 30)),
        ],
        SCHEMA,
    )
    actual = (
        flag_contaminated(make_documents_df(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.contaminated for row in actual] == [True] * 6 + [False] * 2
    assert [row.score for row in actual[:6]] == [
        reference_alignment_score(words, text.split()) / 80 for text in texts[:6]
    ]
    assert actual[0][-5:] == (1, 7, 1.0, 100, 140) and actual[-1][-5:] == (
        0,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize(
    "leak",
    [
        BENCHMARK_ITEM,
        replace_words(BENCHMARK_ITEM, range(3, 40, 4)),
        " ".join(BENCHMARK_ITEM.split()[5:18]),
    ],
    ids=["whole", "edited", "fragment"],
)
def test_item_leaked_into_half_the_corpus_still_has_seeds(
    spark, monkeypatch, no_broadcasts, leak
):
    monkeypatch.setattr(decontamination, "FILTER_BYTES", 8)
    texts = [f"{prose(i, 20)} {leak * (i % 2)}" for i in range(400)]
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), table(spark, [(1, BENCHMARK_ITEM)], SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 400, 2))


@pytest.mark.parametrize(
    "n_sharing, copies",
    [
        (13, [SHARED_PASSAGE, SINGLE_SEED_PASSAGE]),
        (300, [SINGLE_SEED_PASSAGE]),
        (300, [SHARED_PASSAGE] * 40),
    ],
)
def test_shared_passage_matches_every_item_containing_it(spark, n_sharing, copies):
    # The last item is the shortest, so the passage covers the largest fraction of it.
    items = [
        (n, f"{SHARED_PASSAGE} {prose(n, 30 if n == n_sharing - 1 else 40, 'qvwxyz')}")
        for n in range(n_sharing)
    ]
    passages = [*copies, " ".join(SHARED_PASSAGE.split()[:12])]
    texts = [
        f"{prose(-1 - n, 30)} {passage} {AFTER}" for n, passage in enumerate(passages)
    ]
    actual = (
        flag_contaminated(make_documents_df(spark, texts), table(spark, items, SCHEMA))
        .orderBy("doc_id")
        .collect()
    )

    best_id, best_text = items[-1]
    expected_leaks = [
        (
            n_sharing,
            best_id,
            reference_alignment_score(best_text.split(), text.split()) / 100,
        )
        for text in texts[:-1]
    ]
    assert [(row.n_items, row.item_id, row.score) for row in actual] == [
        *expected_leaks,
        (0, None, None),
    ]


def test_flags_reworded_items_regardless_of_document_frequency(spark):
    items = {n_copies: prose(f"item {n_copies}", 20) for n_copies in (10, 11, 1000)}
    texts = [
        f"{prose((n_copies, i), 12)} {reworded} {prose((i, n_copies, 0), 12)}"
        for n_copies, item in items.items()
        for reworded in [
            " ".join(
                f"{word} so" if n and n % 2 == 0 else word
                for n, word in enumerate(item.split())
            )
        ]
        for i in range(n_copies)
    ]
    result_df = flag_contaminated(
        make_documents_df(spark, texts), table(spark, list(items.items()), SCHEMA)
    )
    assert dict(result_df.groupBy("item_id").count().collect()) == {
        n_copies: n_copies for n_copies in items
    }


def test_recall_against_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_PER_ROW", 2)
    rng = random.Random(0)
    vocabulary = [f"w{rank}" for rank in range(1, 3000)]
    weights = [rank**-1.15 for rank in range(1, 3000)]

    def apply_random_edits(words):
        edit_rate = rng.uniform(0, 0.5)
        edits = [[], *(rng.choices(vocabulary, weights, k=n) for n in (1, 1, 2))]
        return [
            token
            for word in words
            for token in (rng.choice(edits) if rng.random() < edit_rate else [word])
        ]

    items = [rng.choices(vocabulary, weights, k=30) for _ in range(20)]
    texts = [rng.choices(vocabulary, weights, k=150) for _ in range(600)]
    for text in texts[::2]:
        text[70:70] = apply_random_edits(rng.choice(items))
    token_ids = [
        [np.array([int(word[1:]) + 1 for word in words], np.uint64) for words in side]
        for side in (items, texts)
    ]
    best_scores = np.max(
        [align([item] * len(texts), token_ids[1])[0] for item in token_ids[0]], axis=0
    )
    expected_ids = set(
        np.flatnonzero(
            best_scores >= 2 * decontamination.SUFFICIENT_MATCH_WORDS
        ).tolist()
    )

    input_df = make_documents_df(spark, list(map(" ".join, texts)))
    benchmark_df = table(spark, list(enumerate(map(" ".join, items))), SCHEMA)
    rare_seed_hits, all_seed_hits = (
        {
            row.doc_id
            for row in flag_contaminated(input_df, benchmark_df, every_seed=every_seed)
            .where("contaminated")
            .collect()
        }
        for every_seed in (False, True)
    )
    print(
        f"{len(expected_ids)} leaks, {len(all_seed_hits)} found by every seed, {len(rare_seed_hits)} by rare ones"
    )
    assert (
        rare_seed_hits <= all_seed_hits <= expected_ids
        and len(rare_seed_hits) >= 0.98 * len(expected_ids) > 200
    )


def test_flags_item_in_text_without_spaces(spark):
    item = "一只蓝色的猫在星期三买了七个苹果还剩几个"
    texts = [
        f"老师今天问我们{item}大家都答不上来",
        f"老师问{item.replace('七', '九')}呢",
        "大家在星期三都答不上来",
    ]
    result_df = flag_contaminated(
        make_documents_df(spark, texts), table(spark, [(1, item)], SCHEMA)
    )
    assert [row.contaminated for row in sorted(result_df.collect())] == [
        True,
        True,
        False,
    ]


def test_edge_case_rows(spark):
    other_item = prose("other", 20)
    repetitive_item = "la " * 30
    items = [
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (2, f"{BENCHMARK_ITEM}!"),
        (None, other_item),
        (4, None),
        (5, ""),
        (6, "yes no"),
        (8, repetitive_item),
    ]
    texts = [
        None,
        "",
        f"{prose(0, 500_000)} {BENCHMARK_ITEM}",
        other_item,
        other_item,
        "Yes, no.",
        "well yes no",
        "la " * 5000,
    ]
    input_df = make_documents_df(
        spark, texts, [0, 1, 2, None, None, 5, 6, 7]
    ).withColumnRenamed("rank", "score")
    result_df = flag_contaminated(input_df, table(spark, items, SCHEMA)).select(
        "doc_id", "n_items", "item_id"
    )
    clean_rows = [(doc_id, 0, None) for doc_id in (0, 1, 6)]
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(
        [*clean_rows, (2, 2, 2), (None, 1, None), (None, 1, None), (5, 1, 6), (7, 1, 8)]
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_tables(spark, texts, items):
    input_df = make_documents_df(spark, texts)
    assert (
        drop_contaminated(input_df, table(spark, items, SCHEMA)).collect()
        == input_df.collect()
    )

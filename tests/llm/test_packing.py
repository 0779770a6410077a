"""Tests for sequence packing: plans against bounds and known optima, and exact chunk round trips."""

from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulometer.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from haulometer.llm.packing_plan import (
    solve_configuration_lp,
    plan_layouts,
    round_up_lengths,
)
from haulometer.llm.tokenizer import Encoder
from tests.llm.support import make_documents_df, prose, sort_rows_null_safe


def count_packed_sequences(lengths, capacity, num_groups=64, small_share=0.25):
    """Assert that the plan places each chunk exactly once and return its sequence count."""
    layouts = plan_layouts(
        np.bincount(np.array(lengths, int), minlength=capacity + 1),
        num_groups,
        small_share,
    )
    placed_counts = Counter()
    for slack, copies, contents in layouts:
        assert (
            copies > 0
            and 0
            <= slack
            == capacity - sum(length * count for length, count in contents)
            < capacity
        )
        for length, count in contents:
            placed_counts[length] += copies * count
    assert placed_counts == Counter(lengths)
    return sum(layout.copies for layout in layouts)


def optimal_sequence_count(lengths, capacity):
    """Compute the minimum number of sequences by dynamic programming over subsets of chunks."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        states = (
            (*best[subset ^ 1 << last], length)
            for last, length in enumerate(lengths)
            if subset >> last & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in states
            )
        )
    return best[-1][0]


def test_small_plans_are_within_one_sequence_of_optimum():
    rng = np.random.default_rng(0)
    cases = [
        rng.integers(low, high, 10).tolist()
        for low, high in [(1, 101), (20, 60), (5, 40)] * 50
    ]
    excess = Counter(
        count_packed_sequences(lengths, 100) - optimal_sequence_count(lengths, 100)
        for lengths in cases
    )
    assert excess.keys() <= {0, 1} and excess[0] >= 0.9 * len(cases)


def test_lengths_round_up_within_equal_sized_groups():
    sizes, demands = round_up_lengths(np.bincount([3, 4, 5, 6, 7, 9]), 3)
    assert (sizes.tolist(), demands.tolist()) == ([4, 6, 9], [2, 2, 2])


def test_configuration_lp_finds_optimal_solution():
    selected = [
        pair
        for pair in solve_configuration_lp(np.array([3, 4]), np.array([20, 10]), 10)
        if pair[1] > 1e-9
    ]
    assert selected == [([4, 3, 3], pytest.approx(10))]


def test_plan_improves_on_best_fit_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_packed_sequences(lengths, 100, small_share=1) == 1100
    assert count_packed_sequences(lengths, 100, small_share=0.2) == 900


def test_large_plan_is_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.1, 100_000).astype(int) % 4096 + 1
    ).tolist()
    assert count_packed_sequences(lengths, 4096) <= 1.001 * sum(lengths) / 4096


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50)),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25]),
)
def test_each_chunk_is_placed_exactly_once(length_counts, num_groups, small_share):
    lengths = list(Counter(length_counts).elements())
    assert (
        ceil(sum(lengths) / 40)
        <= count_packed_sequences(lengths, 40, num_groups, small_share)
        <= len(lengths)
    )


def test_sequences_contain_all_documents_without_gaps(spark, plain_ids):
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        prose(0, 3000),
        "same",
        "same",
        *(prose(n, n % 12) for n in range(200)),
    ]
    doc_ids = [None, 1, 2, 3, 4, 5, 5, *range(10, 210)]
    packed_df = pack_pieces(
        chunk_documents(
            make_documents_df(spark, texts, doc_ids), Encoder(), 1, capacity=32
        ),
        capacity=32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = [
        (doc_id, start // 32, start, token_ids[start : start + 32])
        for doc_id, token_ids in zip(doc_ids, ([*plain_ids(text), 1] for text in texts))
        for start in range(0, len(token_ids), 32)
    ]
    chunks = packed_df.collect()
    actual = [
        (c.doc_id, c.piece, c.start, sequences[c.sequence_id][c.offset :][: c.length])
        for c in chunks
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    assert max(map(len, sequences.values())) == 32
    assert len(sequences) <= ceil(sum(chunk.length for chunk in chunks) / 32) + 2


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = spark.range(3).selectExpr(
        "2 AS length", "'mine' AS rank", "-1 AS offset"
    )
    assert sort_rows_null_safe(
        pack_pieces(chunks_df, capacity=4).drop("sequence_id")
    ) == [(2, "mine", 0)] * 2 + [(2, "mine", 2)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(chunks_df, capacity=1)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            chunk_documents(make_documents_df(spark, []), Encoder(), 1)
        ).collect()
        == []
    )

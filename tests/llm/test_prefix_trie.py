"""Tests for the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulometer.llm import prefix_trie
from haulometer.llm.prefix_trie import build_trie
from haulometer.llm.queries import conversation_prefixes, shared_prefixes
from haulometer.llm.radix_tree import RadixTree
from haulometer.llm.tables import read_table
from haulometer.operators.ranges import number_rows
from tests.llm.support import table, sort_rows_null_safe

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_nodes(conversations):
    """Compute the expected ``shared_prefixes`` rows from lists of (role, text) keyed by conversation ID."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    subtree = defaultdict(list)
    for prefix in members:
        children[prefix[:-1] if prefix else None].append(prefix)
        for depth in range(len(prefix) + 1):
            subtree[prefix[:depth]].append(prefix)
    return sort_rows_null_safe(
        (
            *(
                ids[0],
                len(prefix),
                members[prefix[:-1]][0] if prefix else None,
                len(ids),
                len(children[prefix]),
            ),
            sum(not children[node] for node in subtree[prefix]),
            sum(
                (len(members[node]) - 1) * len(node[-1][1].encode())
                for node in subtree[prefix]
                if node
            ),
            sha256(
                ",".join(
                    str(n) for n in ids if len(conversations[n]) == len(prefix)
                ).encode()
            ).hexdigest(),
        )
        for prefix, ids in members.items()
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0\0", b"\0\1", b"\1\0", b"\xff\1"]), min_size=1
        ).map(b"".join)
    )
)
def test_radix_tree_yields_distinct_aligned_prefixes_in_order(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    prefixes = sorted(
        {key[:length] for key in keys for length in range(2, len(key) + 1, 2)}
    )
    actual = [(key[:length], value) for key, length, value in tree.prefixes(2)]
    assert actual == [
        (prefix, prefix if prefix in keys else None) for prefix in prefixes
    ]


def test_node_capacity_grows_below_compressed_path():
    tree, capacities, keys = RadixTree(), [], []
    for byte in random.Random(0).sample(range(256), 256):
        keys.append(b"long stem" + bytes([byte]))
        tree.insert(keys[-1], byte)
        ((_, node),) = tree.root.children.items()
        capacities.append(node.children and node.children.capacity)
        assert [key for key, _, _ in tree.prefixes(10)] == sorted(keys)
    assert (
        node.depth == 9
        and capacities == [None] + [4] * 3 + [16] * 12 + [48] * 32 + [256] * 208
    )


@pytest.mark.usefixtures("short_ranges", "no_broadcasts")
def test_trie_matches_reference_across_ranges_trees_and_segments(spark, monkeypatch):
    for name, value in {
        "SEGMENT_TURNS": 3,
        "TREE_TURNS": 12,
        "BLOCK_MEMBERS": 7,
    }.items():
        monkeypatch.setattr(prefix_trie, name, value)
    rng = random.Random(1)
    messages = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("use", "rhi"), ("", "")]
    hot_conversation = rng.choices(messages, k=6)
    conversations = {
        conv_id: rng.choice(
            [
                hot_conversation,
                rng.choices(messages, [9, 3, 1, 1, 1], k=rng.randrange(11)),
            ]
            * 2
        )
        for conv_id in rng.sample(range(-50, 5000), 500)
    }
    conversations |= {9000 + n: [messages[0]] * n for n in range(0, 40, 2)}
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = table(spark, list(zip(conversations)), "conv_id bigint")
    result_df = shared_prefixes(
        table(spark, rng.sample(rows, len(rows)), SCHEMA), conv_ids_df
    )
    assert sort_rows_null_safe(result_df) == reference_trie_nodes(conversations)


def test_range_numbering_applies_only_to_long_conversations_and_hot_terminal_nodes(
    spark, monkeypatch
):
    conv_ids_per_call = []

    def spy_number_rows(df, *args):
        conv_ids_per_call.append(
            sorted(conv_id for (conv_id,) in df.select("conv_id").collect())
        )
        return number_rows(df, *args)

    for name, value in {
        "SEGMENT_TURNS": 3,
        "BLOCK_MEMBERS": 2,
        "number_rows": spy_number_rows,
    }.items():
        monkeypatch.setattr(prefix_trie, name, value)
    lengths = {1: 3, 2: 4, 9: 1, 10: 1, -3: 2, 20: 2, 100: 2}
    conversations = {
        conv_id: [("user", "hi")] * length for conv_id, length in lengths.items()
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert sort_rows_null_safe(
        shared_prefixes(table(spark, rows, SCHEMA))
    ) == reference_trie_nodes(conversations)
    assert conv_ids_per_call == [[2, 2, 2, 2], [-3, 20, 100]]


def test_handles_nulls_and_duplicates_in_short_and_long_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 3)
    edge_cases = [
        (None, None, None),
        (0, "a", "twice"),
        (0, "a", "twice"),
        (1, "b", None),
        (2, None, "last"),
    ]
    turns = [(role or "", text or "") for _, role, text in edge_cases]
    rows = [(length, *row) for length in range(6) for row in edge_cases[:length]] + [
        (None, 0, "a", "ignored")
    ]
    conv_ids_df = table(
        spark, [(None,), (0,), (0,), (2,), (3,), (5,), (5,)], "conv_id bigint"
    )
    result_df = shared_prefixes(table(spark, rows[::-1], SCHEMA), conv_ids_df)
    assert sort_rows_null_safe(result_df) == reference_trie_nodes(
        {length: turns[:length] for length in range(6)}
    )


def test_sample_conversations_match_reference(spark, sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_table(spark, sample_dir, "conversations").collect()
    ):
        conversations[conv_id].append((role, text))
    assert sort_rows_null_safe(
        conversation_prefixes(spark, sample_dir)
    ) == reference_trie_nodes(conversations)


def test_build_trie_handles_edge_case_rows(spark):
    long_text = "ü" * 2_000_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (None, 0, "a", "ignored"),
    ]
    rows += [(3, 0, "", ""), (3, 1, "a", f"{long_text}!"), *[(4, 0, "b", "twice")] * 2]
    rows += [
        (5, 0, "c", "tied"),
        (5, 0, "c", "too!"),
        (6, 7, "c", "too!"),
        (6, 7, "c", "tied"),
    ]
    trie = build_trie(table(spark, rows, SCHEMA))
    nodes = trie.nodes.collect()
    # (minimum conversation ID, depth, conversation count, bytes saved)
    expected = [
        (1, 0, 6, 4_000_008),
        (1, 1, 3, 4_000_000),
        (1, 2, 2, 4_000_000),
        (3, 2, 1, 0),
    ]
    expected += [(4, 1, 1, 0), (4, 2, 1, 0), (5, 1, 2, 8), (5, 2, 2, 4)]
    assert (
        sorted((row.conv_id, row.depth, row.n_convs, row.saved_bytes) for row in nodes)
        == expected
    )
    node_positions = {bytes(row.node): (row.conv_id, row.depth) for row in nodes}
    assert all(
        node_positions[bytes(row.parent)] == (row.parent_conv_id, row.depth - 1)
        for row in nodes
        if row.depth
    )
    terminal_nodes = {
        conv_id: node_positions[bytes(node)] for conv_id, node in trie.ends.collect()
    }
    assert terminal_nodes == {
        1: (1, 2),
        2: (1, 2),
        3: (3, 2),
        4: (4, 2),
        5: (5, 2),
        6: (5, 2),
    }


def test_empty_input_has_no_root_node(spark):
    assert shared_prefixes(table(spark, [], SCHEMA)).collect() == []

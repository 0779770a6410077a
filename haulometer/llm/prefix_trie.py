"""Build a prefix trie of conversation turns and measure the bytes that prefix deduplication would save.

Each turn is encoded as a fixed-width id, and each conversation as a key of concatenated ids. Spark sorts and
range-partitions the distinct keys, and tasks build an adaptive radix tree per range. Adjacent trees overlap by one key,
so only boundary nodes appear in several trees. Their partial aggregates are merged afterwards, which avoids skew from
common prefixes.

To bound key size, long conversations are split into *segments*, each keyed by the node it descends from (``top``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lpad,
    monotonically_increasing_id,
    sha2,
    unhex,
    zeroifnull,
)

from haulometer.functions.expressions import alias_columns
from haulometer.llm.keys import stage_for_join
from haulometer.llm.radix_tree import RadixTree
from haulometer.llm.tasks import map_rows
from haulometer.operators.joins import union_by_name
from haulometer.operators.ranges import number_rows, with_overlapping_ranges
from haulometer.session import get_shuffle_partitions
from haulometer.sources.workspace import stage, stage_with_aggregate

# A turn id is a 96-bit hash of the role and text, followed by the text's byte length (big-endian).
HASH_BYTES, SIZE_BYTES = 12, 4
ID_BYTES = HASH_BYTES + SIZE_BYTES
ROOT = bytes(ID_BYTES)

# Maximum turns per key, turn count at which a task starts a new tree, and maximum conversation ids per block.
SEGMENT_TURNS = 256
TREE_TURNS = 100_000
BLOCK_MEMBERS = 10_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PARTIAL_NODE_FIELDS = {
    "node": "binary",
    "parent": "binary",
    **dict.fromkeys(("conv_id", "depth", "parent_conv_id", *_COUNTS), "bigint"),
    "is_shared": "boolean",
}


class Trie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie from (``conv_id``, ``turn``, ``role``, ``text``) rows; ``conversations`` may add ids with no turns.

    Each distinct prefix of turns is a node, under a root at depth 0. A node's members are the conversations with that
    prefix. Each row has the ``node`` and ``parent`` ids, the minimum member id of each (``conv_id``,
    ``parent_conv_id``), ``depth``, ``n_convs`` and ``n_children``. Over the node and its descendants, ``n_leaves``
    counts the leaves and ``saved_bytes`` sums (members - 1) times the UTF-8 byte length of each node's last turn.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort first, ties are
    broken by turn id, and each duplicate row counts as another turn. Rows with a null conv_id and any other columns
    are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    segments, max_start = stage_with_aggregate(
        _build_segments(turns, conversations), "turn-segments", "max(start)"
    )
    with_totals = segments.selectExpr("*", "0L AS leaves_below", "0L AS saved_below")
    if max_start:
        non_terminal = _with_descendant_totals(
            segments.where("NOT is_last"),
            _build_partial_nodes(with_totals.where("start > 0")),
        )
        with_totals = union_by_name([with_totals.where("is_last"), non_terminal])
    nodes = _merge_partial_nodes(stage(_build_partial_nodes(with_totals), "trie-parts"))
    return Trie(nodes, segments.where("is_last").select("conv_id", "node"))


def with_ends_digest(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the ascending, comma-joined ids of the conversations ending there.

    Hashing is sequential, so id lists too large for one row are concatenated in blocks, which are then streamed
    through the hash in order.
    """
    members = expr("binary(listagg(conv_id, ',') WITHIN GROUP (ORDER BY conv_id))")
    regular_ends, hot_ends = _split_hot_keys(trie.ends, "node", BLOCK_MEMBERS)
    blocks = (
        number_rows(hot_ends, ["node"], ["conv_id"], "place")
        .groupBy("node", expr(f"place div {BLOCK_MEMBERS} AS block"))
        .agg(members.alias("members"))
        .repartition("node")
        .sortWithinPartitions("node", "block")
    )
    hot_digests = map_rows(blocks, _hash_blocks, "node binary, ends_sha256 string")
    digests = regular_ends.groupBy("node").agg(sha2(members, 256).alias("ends_sha256"))
    return trie.nodes.join(
        union_by_name([digests, hot_digests]), "node", "left"
    ).fillna({"ends_sha256": sha256().hexdigest()})


def _split_hot_keys(
    rows: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split into (regular, hot) rows by ``key``. Only hot keys, with over ``max_rows`` rows, need range partitioning."""
    hot_keys = stage_for_join(
        rows.groupBy(key).count().where(col("count") > max_rows).select(key),
        "crowded-keys",
    )
    return rows.join(hot_keys, key, "left_anti"), rows.join(hot_keys, key, "left_semi")


def _build_segments(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Split conversations into segments, each holding the turn ``ids`` from node ``top`` (depth ``start``) to ``node``."""
    valid_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    hash_sql = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * HASH_BYTES})"
    size_sql = f"lpad(hex(octet_length(text)), {2 * SIZE_BYTES}, '0')"
    ids = valid_turns.selectExpr(
        "conv_id", "turn", f"unhex(concat({hash_sql}, {size_sql})) AS id"
    )
    if conversations is not None:
        conv_ids = conversations.selectExpr("bigint(conv_id) AS conv_id").where(
            "conv_id IS NOT NULL"
        )
        ids = union_by_name([ids, conv_ids.distinct()])
    short_convs, long_convs = _split_hot_keys(
        stage(ids, "turn-ids"), "conv_id", SEGMENT_TURNS
    )
    # The serial is a tiebreaker that lets range partitioning split many identical rows.
    long_convs = stage(
        long_convs.where("id IS NOT NULL").withColumn(
            "serial", monotonically_increasing_id()
        ),
        "long-turn-ids",
    )
    ranked = number_rows(long_convs, ["conv_id"], ["turn", "id", "serial"], "place")
    return union_by_name(
        [
            _concat_turns(short_convs, "0L"),
            _concat_turns(ranked, f"place div {SEGMENT_TURNS} * {SEGMENT_TURNS}"),
        ]
    )


def _concat_turns(ids: DataFrame, start: str) -> DataFrame:
    """Aggregate complete conversations for ``_build_segments``; ``start`` is SQL for each turn's segment start depth."""
    ordered_ids = expr(
        "coalesce(listagg(id) WITHIN GROUP (ORDER BY turn, id), X'') AS ids"
    )
    segments = ids.groupBy("conv_id", expr(start).alias("start")).agg(ordered_ids)

    # A node id is its segment root's id XOR the hash of the path from there. This must match ``_collect_partial_nodes``.
    window = Window.partitionBy("conv_id").orderBy("start")
    segments = segments.withColumn(
        "way", expr("sha2(concat(binary(concat(start, ':')), ids), 256)")
    )
    halves = (
        expr(f"if(length(ids) = 0, 0L, bigint(conv(substr(way, {pos}, 16), 16, -10)))")
        for pos in (1, 17)
    )
    node = unhex(
        concat(*(lpad(F.hex(bit_xor(half).over(window)), 16, "0") for half in halves))
    )
    boundary_cols = alias_columns(
        top=lag("node", 1, ROOT).over(window),
        is_last=isnull(lead("start").over(window)),
    )
    return segments.withColumn("node", node).select(
        "conv_id", "start", "ids", "node", *boundary_cols
    )


def _with_descendant_totals(
    segments: DataFrame, descendant_parts: DataFrame
) -> DataFrame:
    """Add descendant leaf and saved-byte totals to each segment, propagated only via each segment root's minimum conv_id."""
    roots = descendant_parts.where("parent IS NULL").groupBy(
        "node", (col("depth") - SEGMENT_TURNS).alias("start")
    )
    # Subtract one because the node that a segment descends from is no longer a leaf.
    roots = roots.agg(
        *alias_columns(
            conv_id="min(conv_id)", leaves="sum(n_leaves) - 1", saved="sum(saved_bytes)"
        )
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    return segments.join(roots.drop("node"), ["conv_id", "start"], "left").withColumns(
        {
            f"{name}_below": zeroifnull(F.sum(name).over(bottom_up_window))
            for name in ("leaves", "saved")
        }
    )


def _build_partial_nodes(segments: DataFrame) -> DataFrame:
    """Compute per-tree partial aggregates for each node. They are already complete unless ``is_shared`` is set."""
    keys = segments.groupBy(concat("top", "ids").alias("key"), "start").agg(
        *alias_columns(
            conv_id="min(conv_id)",
            n_convs="count(*)",
            n_leaves="sum(leaves_below)",
            saved_bytes="sum(saved_below)",
        )
    )
    ranges = (
        with_overlapping_ranges(stage(keys, "trie-keys"), [], ["key"])
        .select("_range", *keys.columns, "_is_carried")
        .repartition(get_shuffle_partitions(keys.sparkSession), "_range")
        .sortWithinPartitions("_range", "key")
    )
    return map_rows(
        ranges,
        partial(_build_trees, TREE_TURNS, SEGMENT_TURNS),
        ", ".join(map(" ".join, _PARTIAL_NODE_FIELDS.items())),
    )


def _merge_partial_nodes(parts: DataFrame) -> DataFrame:
    # A segment root at depth > 0 also ends the previous segment, which already counted everything except its children.
    counts = {
        name: f"sum(if(parent IS NULL AND depth > 0, 0, {name}))" for name in _COUNTS
    }
    aggregates = alias_columns(
        parent="max(parent)",
        conv_id="min(conv_id)",
        parent_conv_id="min(parent_conv_id)",
        **counts | {"n_children": "sum(n_children)"},
    )
    shared = stage(
        parts.where("is_shared").groupBy("node", "depth").agg(*aggregates),
        "shared-nodes",
    )
    parents = stage_for_join(
        shared.selectExpr("node AS parent", "conv_id AS lowest"), "shared-parents"
    )
    nodes = parts.where("NOT is_shared").drop("is_shared").unionByName(shared)
    return (
        nodes.join(parents, "parent", "left")
        .withColumn("parent_conv_id", coalesce("lowest", "parent_conv_id"))
        .select(*nodes.columns)
    )


class _Entry(NamedTuple):
    """A distinct segment. If ``is_carried`` is set, the previous tree counted it and it only marks the boundary."""

    key: bytes
    start: int
    conv_id: int
    n_convs: int
    n_leaves: int
    saved_bytes: int
    is_carried: bool


@dataclass(slots=True)
class _Part:
    node: bytes
    depth: int
    above: "_Part | None" = None
    size: int = 0
    is_shared: bool = True
    is_leaf: bool = True
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    @property
    def parent(self) -> bytes | None:
        return self.above and self.above.node

    @property
    def parent_conv_id(self) -> int | None:
        return self.above and self.above.conv_id

    def add(self, members: "_Entry | _Part") -> None:
        self.conv_id = (
            members.conv_id
            if self.conv_id is None
            else min(self.conv_id, members.conv_id)
        )
        self.n_convs += members.n_convs
        self.n_leaves += members.n_leaves
        self.saved_bytes += members.saved_bytes


def _build_trees(
    tree_turns: int, segment_turns: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each range's partial nodes, using size-bounded trees that overlap by one key, as the ranges do."""
    for _, range_rows in groupby(rows, itemgetter(0)):
        entries, n_turns = [], 0
        for _, *fields in range_rows:
            if n_turns >= tree_turns:
                yield from _emit_partial_node_rows(entries, segment_turns)
                entries = [entries[-1]._replace(is_carried=True)]
                n_turns = 0
            entries.append(_Entry(*fields))
            n_turns += len(entries[-1].key) // ID_BYTES
        yield from _emit_partial_node_rows(entries, segment_turns)


def _emit_partial_node_rows(
    entries: Sequence[_Entry], segment_turns: int
) -> Iterator[tuple]:
    """Return one tree's partial nodes as rows, without recounting the path carried over from the previous tree."""
    first, n_carried = entries[0], 0
    if first.is_carried:
        first, n_carried = (
            first._replace(n_convs=0, n_leaves=-1, saved_bytes=0),
            len(first.key) // ID_BYTES,
        )
    parts = _collect_partial_nodes([first, *entries[1:]], segment_turns)
    for index, part in reversed(list(enumerate(parts))):
        is_new = index >= n_carried
        part.is_shared |= not is_new
        part.n_leaves += part.is_leaf
        part.saved_bytes += (part.n_convs - is_new) * part.size
        if part.above:
            part.above.add(part)
            part.above.n_children += is_new
            part.above.is_leaf = False
    return map(attrgetter(*_PARTIAL_NODE_FIELDS), parts)


def _collect_partial_nodes(
    entries: Sequence[_Entry], segment_turns: int
) -> list[_Part]:
    """Return a partial node per turn-aligned prefix, in pre-order, with the counts of any entry that ends there."""
    tree = RadixTree()
    for entry in entries:
        tree.insert(entry.key, entry)
    start_depths = {entry.key[:ID_BYTES]: entry.start for entry in entries}

    parts, path, path_hashes = [], [], []
    for key, length, entry in tree.prefixes(ID_BYTES):
        root_id = key[:ID_BYTES]
        turn_id = key[length - ID_BYTES : length]
        n_turns = length // ID_BYTES - 1
        del path[n_turns:], path_hashes[n_turns:]
        if path:
            path_hash = path_hashes[-1].copy()
            path_hash.update(turn_id)
            node = (
                _bytes_to_int(root_id) ^ _bytes_to_int(path_hash.digest()[:ID_BYTES])
            ).to_bytes(ID_BYTES, "big")
            part = _Part(
                node,
                path[-1].depth + 1,
                path[-1],
                _bytes_to_int(turn_id[HASH_BYTES:]),
                n_turns == segment_turns,
            )
        else:
            path_hash = sha256(b"%d:" % start_depths[root_id])
            part = _Part(root_id, start_depths[root_id])
        if entry:
            part.add(entry)
        parts.append(part)
        path.append(part)
        path_hashes.append(path_hash)
    for part in path:
        part.is_shared = True
    return parts


def _bytes_to_int(data: bytes) -> int:
    return int.from_bytes(data, "big")


def _hash_blocks(rows: Iterator[tuple]) -> Iterator[tuple[bytes, str]]:
    for node, blocks in groupby(rows, itemgetter(0)):
        digest = sha256()
        for _, block_index, members in blocks:
            digest.update(b"," + members if block_index else members)
        yield node, digest.hexdigest()

"""Compute verified similarity links and classes from candidate buckets, without materialising all pairs.

Exact duplicates collapse into one weighted *node*. Nodes are compared in *tiles*: one block of about a thousand
against another, or against itself, so a bucket of any size is split into tasks of bounded size.

1. Within each bucket, 256-bit sketches select the candidate pairs.
2. Each node is assigned to the *cell* of the minimum node any tile connects it to, so near-duplicates form few cells.
3. Cells that share a candidate pair are compared exactly. Each pair falls in one such tile, however many buckets
   it shared, so its link is counted once, and a node's full content is shuffled to few tasks.
4. Each tile returns one row per node: its link count and the root of its connected component within the tile.

Counting the links in a *crowd* (an oversized bucket of near-duplicates) requires all its tiles. When only classes are
needed, the crowd is first linked through a few anchor nodes, and pairs then *known* to share a class are skipped.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulometer.llm.arrays import from_binary
from haulometer.llm.keys import FINGERPRINT_TYPE, stage_for_join
from haulometer.llm.tasks import Batches, Columns, map_partitions
from haulometer.operators.components import connected_components
from haulometer.operators.joins import lookup_join
from haulometer.session import get_shuffle_partitions
from haulometer.sources.workspace import stage

NODE_SCHEMA = f"node bigint, fingerprint {FINGERPRINT_TYPE}, id bigint, weight bigint"

SKETCH_BITS = 256

# Target block size: BLOCK_NODES nodes, or fewer if their content exceeds BLOCK_VALUES 8-byte values.
BLOCK_NODES = 1024
BLOCK_VALUES = 1 << 19

# A bucket with more blocks than this is oversized: its tiles cost more than an extra pass over the contents.
CROWD_BLOCKS = 8

# Approximate number of anchors that every node of an oversized bucket is compared with; fewer for very large nodes.
_MOST_ANCHORS = 64
_MIN_ANCHORS = 4

# Sketch agreement tolerance in standard errors; about 1 in 20,000 pairs exactly at the threshold is missed.
_SKETCH_MARGIN = 5.3

# Takes the contents of a batch and returns a function that computes the match matrix between two row slices.
Matcher = Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]


def collapse_exact_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return one ``node`` per non-null ``fingerprint``, with the given ``columns``, minimum ``id`` and row count.

    Node ids are non-deterministic, so the result must be written out before it is reused.
    """
    aggs = [
        F.min("id").alias("id"),
        count("*").alias("weight"),
        *(first(name).alias(name) for name in columns),
    ]
    nodes = df.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*aggs)
    return nodes.withColumn("node", monotonically_increasing_id())


def link_nodes(
    nodes: DataFrame,
    buckets: DataFrame,
    bit_agreement: float,
    with_content: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
) -> DataFrame:
    """Return ``fingerprint``, ``id``, ``n_links``, ``class_id`` and ``leads`` for nodes with a duplicate or a link.

    ``nodes`` is the output of ``collapse_exact_duplicates``, with a ``sketch`` and the content ``size``. ``buckets``
    has one row per ``node`` and ``bucket``, with the bucket size in ``members``. ``bit_agreement`` is the expected
    fraction of matching sketch bits for a pair at the threshold. ``with_content`` adds a ``content`` column to a
    subset of the nodes, and ``matcher`` compares it exactly. ``leads`` marks the node with the lowest id in each class.
    """
    entries = _plan_all_block_pairs(_attach_sketches(nodes, buckets))
    return _assign_classes(
        nodes,
        _find_links(
            _with_null_class(nodes), entries, bit_agreement, with_content, matcher
        ),
    )


def classify_nodes(
    nodes: DataFrame,
    buckets: DataFrame,
    bit_agreement: float,
    with_content: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
) -> DataFrame:
    """Return the same classes as ``link_nodes``, without ``n_links``, in linear time on large near-duplicate groups."""
    entries = _attach_sketches(nodes, buckets)
    oversized = entries.where(col("members") > CROWD_BLOCKS * BLOCK_NODES)
    find_links = partial(
        _find_links,
        bit_agreement=bit_agreement,
        with_content=with_content,
        matcher=matcher,
    )
    if oversized.isEmpty():
        return _assign_classes(
            nodes, find_links(_with_null_class(nodes), _plan_all_block_pairs(entries))
        ).drop("n_links")

    known = stage_for_join(
        _find_anchor_classes(nodes, oversized, with_content, matcher), "known-classes"
    )
    findings = find_links(
        nodes.join(known, "node", "left"),
        _plan_unresolved_block_pairs(entries.join(known, "node", "left")),
    )
    return _assign_classes(
        nodes, findings.union(known.selectExpr("node", "1L", "known"))
    ).drop("n_links")


def label_rows(df: DataFrame, linked: DataFrame) -> DataFrame:
    """Return ``id``, ``n_links`` and ``class_id`` for every row (``id``, ``fingerprint``), including unlinked rows."""
    return df.join(linked.drop("id"), "fingerprint", "left").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )


def _attach_sketches(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    return stage(buckets.join(nodes.select("node", "sketch"), "node"), "buckets")


def _with_null_class(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("known", lit(None).cast("bigint"))


def _find_links(
    nodes: DataFrame,
    entries: DataFrame,
    bit_agreement: float,
    with_content: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
) -> DataFrame:
    """Return per-tile link counts and roots for cells sharing a candidate pair not already in one ``known`` class."""
    screen = partial(_make_sketch_matcher, bit_agreement)
    cells = stage_for_join(_assign_cells(nodes, entries, screen), "cells")

    labelled = _replicate_to_tiles(
        entries.join(
            cells.selectExpr("node", "cell", "coalesce(known, node) AS known"), "node"
        )
    )
    tiles = _map_tiles(
        labelled, partial(_cell_pairs, screen), "low bigint, high bigint"
    ).distinct()
    tile_blocks = stage_for_join(
        tiles.withColumn("block", explode(array_distinct(array("low", "high")))),
        "tiles",
    )
    contents = with_content(cells).select(
        "node", "weight", "content", col("cell").alias("block")
    )
    return _verify(contents.join(tile_blocks, "block"), matcher)


def _verify(contents: DataFrame, matcher: Matcher) -> DataFrame:
    return _map_tiles(
        contents,
        partial(_count_links, matcher),
        "node bigint, n_links bigint, root bigint",
    )


def _find_anchor_classes(
    nodes: DataFrame,
    oversized: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
) -> DataFrame:
    """Return the ``known`` class of each ``node`` with a verified link to an anchor of its largest oversized bucket."""
    oversized = oversized.select("node", "bucket", "members").join(
        nodes.select("node", "size"), "node"
    )
    assignments = oversized.groupBy("node", "size").agg(
        expr("max(struct(members, bucket)).bucket AS bucket")
    )
    assignments = _split_oversized_cells(
        stage(assignments.withColumn("cell", col("bucket")), "crowds")
    )
    assignments = assignments.selectExpr(
        "node", "bucket", "cell AS block", "cell AS low"
    )

    n_anchors = (
        f"least(greatest({BLOCK_VALUES} div size, {_MIN_ANCHORS}), {_MOST_ANCHORS})"
    )
    anchors = oversized.where(f"pmod(xxhash64(node, bucket), members) < {n_anchors}")
    anchors = anchors.groupBy("bucket").agg(collect_list("node").alias("anchors"))
    tile_anchors = lookup_join(
        assignments.select("bucket", "low").distinct(), anchors, "bucket", "inner"
    )
    entries = assignments.union(
        tile_anchors.selectExpr("explode(anchors)", "bucket", "bucket", "low")
    )
    entries = stage_for_join(
        entries.withColumnRenamed("bucket", "high"), "anchor-tiles"
    )

    candidates = stage_for_join(
        nodes.select("node", "fingerprint", "id", "weight").join(
            entries, "node", "left_semi"
        ),
        "crowded",
    )
    findings = _verify(
        with_content(candidates)
        .select("node", "weight", "content")
        .join(entries, "node"),
        matcher,
    )
    edges = findings.selectExpr("root AS a", "node AS b").where("a != b")
    return connected_components(stage(edges, "anchor-links")).selectExpr(
        "node", "component AS known"
    )


def _assign_cells(nodes: DataFrame, entries: DataFrame, screen: Matcher) -> DataFrame:
    """Assign a ``cell`` to each node that has a candidate match. Each ``known`` class gets dedicated cells."""
    roots = _map_tiles(
        _replicate_to_tiles(entries),
        partial(_candidate_roots, screen),
        "node bigint, root bigint",
    )
    cells = roots.groupBy("node").agg(F.min("root").alias("root")).join(nodes, "node")
    cells = cells.selectExpr(
        "node",
        "fingerprint",
        "id",
        "weight",
        "size",
        "known",
        "coalesce(~known, root) AS cell",
    )
    return _split_oversized_cells(stage(cells, "candidates")).drop("size")


def _split_oversized_cells(cells: DataFrame) -> DataFrame:
    """Split each ``cell`` that exceeds the block size by salting its key."""
    blocks = ceil(greatest(count("*") / BLOCK_NODES, F.sum("size") / BLOCK_VALUES))
    oversized = stage_for_join(
        cells.groupBy("cell").agg(blocks.alias("blocks")).where("blocks > 1"),
        "large-cells",
    )
    cells = cells.join(oversized, "cell", "left").fillna({"blocks": 1})
    return cells.withColumn("cell", xxhash64("cell", _block_index(col("blocks")))).drop(
        "blocks"
    )


def _block_index(blocks: Column) -> Column:
    return pmod(xxhash64("node"), blocks)


def _plan_all_block_pairs(entries: DataFrame) -> DataFrame:
    """Add each entry's block index in its bucket (``place``) and the number of blocks to compare with (``meets``)."""
    blocks = ceil(col("members") / BLOCK_NODES)
    return entries.select(
        "node",
        "bucket",
        "sketch",
        _block_index(blocks).alias("place"),
        blocks.alias("meets"),
    )


def _plan_unresolved_block_pairs(entries: DataFrame) -> DataFrame:
    """Like ``_plan_all_block_pairs``, but order each bucket's largest ``known`` class last and skip pairs within it."""
    classes = (
        entries.where("known IS NOT NULL")
        .groupBy("bucket", "known")
        .agg(count("*").alias("members"))
    )
    largest = classes.groupBy("bucket").agg(
        F.max(struct("members", "known")).alias("largest")
    )
    entries = entries.join(stage_for_join(largest, "largest-classes"), "bucket", "left")

    is_resolved = col("known") == col("largest.known")
    n_resolved = zeroifnull("largest.members")
    unresolved_blocks = ceil((col("members") - n_resolved) / BLOCK_NODES)
    resolved_blocks = ceil(n_resolved / BLOCK_NODES)
    index = when(
        is_resolved, unresolved_blocks + _block_index(resolved_blocks)
    ).otherwise(_block_index(unresolved_blocks))
    n_tiles = unresolved_blocks + when(is_resolved, 0).otherwise(resolved_blocks)
    return entries.select(
        "node", "bucket", "sketch", index.alias("place"), n_tiles.alias("meets")
    ).where("meets > 0")


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry once for every block in its bucket that it must be compared with."""
    entries = entries.withColumn("met", expr("explode(sequence(0, meets - 1))"))
    block = xxhash64("bucket", "place")
    other = xxhash64("bucket", "met")
    entries = entries.withColumns(
        {"block": block, "low": least(block, other), "high": greatest(block, other)}
    )
    return entries.drop("bucket", "place", "meets", "met")


def _map_tiles(
    entries: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``step`` to batches of complete tiles. Each row belongs to one ``block`` of tile (``low``, ``high``)."""
    partitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "low", "high"
    )
    partitioned = partitioned.sortWithinPartitions("low", "high", "block")
    return map_partitions(
        partitioned, lambda batches: map(step, _rebatch_by_tile(batches)), schema
    )


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    low = batch["low"].to_numpy()
    high = batch["high"].to_numpy()
    return [
        0,
        *(1 + np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1]))).tolist(),
    ]


def _rebatch_by_tile(batches: Batches) -> Batches:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        last_start = _tile_starts(batch)[-1]
        remainder = [batch.slice(last_start)]
        if last_start:
            yield batch.slice(0, last_start)
    yield from remainder


def _find_matching_pairs(
    batch: pa.RecordBatch, column: str, matcher: Matcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile's matching pairs, skipping tiles without matches."""
    match = matcher(batch[column])
    blocks = batch["block"].to_pylist()
    for start, stop in pairwise([*_tile_starts(batch), batch.num_rows]):
        right_start = blocks.index(blocks[stop - 1], start)
        left, right = match(
            slice(start, right_start if right_start > start else stop),
            slice(right_start, stop),
        ).nonzero()
        if right_start == start:
            left, right = left[left < right], right[left < right]
        if len(left):
            yield start + left, right_start + right


def _make_sketch_matcher(
    bit_agreement: float, sketches: pa.Array
) -> Callable[[slice, slice], np.ndarray]:
    signs = (
        np.unpackbits(from_binary(sketches, "u1")[0]).reshape(-1, SKETCH_BITS)
        * np.float32(2)
        - 1
    )
    min_agreement = bit_agreement - _SKETCH_MARGIN * sqrt(
        bit_agreement * (1 - bit_agreement) / SKETCH_BITS
    )
    return (
        lambda left, right: signs[left] @ signs[right].T
        >= (2 * min_agreement - 1) * SKETCH_BITS
    )


def _union_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union one tile's pairs in place, setting ``root`` to each component's first row. Rows must start as roots."""
    tile = slice(a.min(), b.max() + 1)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[tile] != root[root[tile]]).any():
            root[tile] = root[root[tile]]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]


def _min_node_per_root(nodes: np.ndarray, root: np.ndarray) -> np.ndarray:
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    return min_nodes[root]


def _candidate_roots(screen: Matcher, batch: pa.RecordBatch) -> Columns:
    nodes = batch["node"].to_numpy()
    root = np.arange(batch.num_rows)
    for a, b in _find_matching_pairs(batch, "sketch", screen):
        _union_pairs(root, a, b)
    has_candidate = np.bincount(root)[root] > 1
    return {
        "node": nodes[has_candidate],
        "root": _min_node_per_root(nodes, root)[has_candidate],
    }


def _cell_pairs(screen: Matcher, batch: pa.RecordBatch) -> Columns:
    cells, codes = np.unique(batch["cell"].to_numpy(), return_inverse=True)
    known = batch["known"].to_numpy()
    pairs = [
        pa.array((codes[a] * len(cells) + codes[b])[known[a] != known[b]]).unique()
        for a, b in _find_matching_pairs(batch, "sketch", screen)
    ]
    a, b = np.divmod(
        pa.chunked_array(pairs, pa.int64()).unique().to_numpy(), len(cells)
    )
    return {"low": cells[np.minimum(a, b)], "high": cells[np.maximum(a, b)]}


def _count_links(matcher: Matcher, batch: pa.RecordBatch) -> Columns:
    nodes = batch["node"].to_numpy()
    weights = batch["weight"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for a, b in _find_matching_pairs(batch, "content", matcher):
        np.add.at(n_links, a, weights[b])
        np.add.at(n_links, b, weights[a])
        _union_pairs(root, a, b)
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "n_links": n_links[has_links],
        "root": _min_node_per_root(nodes, root)[has_links],
    }


def _assign_classes(nodes: DataFrame, findings: DataFrame) -> DataFrame:
    per_node = findings.groupBy("node").agg(
        F.sum("n_links").alias("to_others"), collect_set("root").alias("roots")
    )
    linked = nodes.join(per_node, "node", "left").selectExpr(
        "struct(id IS NULL AS is_unknown, id, fingerprint) AS own",
        "coalesce(to_others, 0) + weight - 1 AS n_links",
        "coalesce(array_min(roots), node) AS root",
        "roots",
    )
    linked = stage(linked.where("n_links > 0"), "linked")

    # Most classes fit within one tile. Components only need merging when a node has different roots across tiles.
    edges = linked.selectExpr("root AS a", "explode(roots) AS b").where("a != b")
    if not edges.isEmpty():
        merged = stage_for_join(
            connected_components(edges).selectExpr("node AS root", "component"),
            "merged-roots",
        )
        linked = linked.join(merged, "root", "left").withColumn(
            "root", coalesce("component", "root")
        )
    representatives = linked.groupBy("root").agg(F.min("own").alias("leader"))
    return lookup_join(linked, representatives, "root", "inner").selectExpr(
        "own.fingerprint",
        "own.id",
        "n_links",
        "leader.id AS class_id",
        "own = leader AS leads",
    )

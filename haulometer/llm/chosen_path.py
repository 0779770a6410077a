"""Near-duplicate detection: a Jaccard self-join on word shingles using Chosen Path (Christiani et al., 2018).

Each document is represented by a MinHash signature; the fraction of matching values estimates Jaccard similarity.
Each run buckets all documents by their values at a few sampled positions. Large buckets are split again along
two branches, at positions derived from the bucket's path. Small buckets are compared by brute force, as are
buckets that barely shrink when split, since their members really are similar. Enough independent runs to reach
the target recall execute in parallel.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, xxhash64

from haulometer.llm import similarity
from haulometer.llm.arrays import mix_hash, to_binary
from haulometer.llm.keys import (
    FINGERPRINT_TYPE,
    fingerprint,
    stage_for_join,
    with_text_fingerprint,
)
from haulometer.llm.tasks import Columns, map_batches
from haulometer.llm.words import WHITESPACE_PATTERN, ngram_hashes, split_words
from haulometer.operators.joins import lookup_join, union_by_name
from haulometer.sources.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99

BRUTE_FORCE_MEMBERS = 250

_NUM_MINHASHES = similarity.SKETCH_BITS // 2
_MINHASHES_PER_SPLIT = 3
_BRANCHES = 2
_MAX_SPLIT_DEPTH = 4

_PERMUTATIONS = mix_hash(np.arange(1, _NUM_MINHASHES + 1)).astype(np.uint32)[
    :, None
] | np.uint32(1)
_SHINGLE_BATCH_SIZE = 2048


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_links`` (the number of other rows directly linked to it), ``class_id`` (the
    lowest doc_id in its connected component) and ``kept`` (whether doc_id equals class_id). Every link is verified
    on the full shingle sets. A pair exactly at the threshold is found with probability at least ``recall``, and
    more similar pairs with higher probability.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms one shingle;
    null or blank texts are never linked. Every row is a separate document, even if its doc_id is duplicated or
    null (nulls sort last). Other columns are ignored, and empty input returns no rows.
    """
    labelled = similarity.label_rows(
        *_link_documents(
            documents, threshold, shingle_words, recall, similarity.link_nodes
        )
    )
    return labelled.selectExpr(
        "id AS doc_id", "n_links", "class_id", "id <=> class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Keep exactly one row with the lowest doc_id from each ``jaccard_join`` cluster, preserving all columns.

    Links are not counted, so documents already known to be in the same cluster are not compared.
    """
    _, linked = _link_documents(
        documents, threshold, shingle_words, recall, similarity.classify_nodes
    )
    fingerprinted = with_text_fingerprint(documents)
    representatives = fingerprinted.join(linked.where("leads"), "fingerprint").where(
        "bigint(row.doc_id) <=> id"
    )
    unlinked = fingerprinted.join(linked, "fingerprint", "left_anti")
    return unlinked.select("row.*").union(
        representatives.dropDuplicates(["fingerprint"]).select("row.*")
    )


def compute_num_runs(threshold: float, recall: float) -> int:
    """Return the number of runs needed to find a pair at the threshold with probability ``recall``, even at maximum depth."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    collision_prob = threshold**_MINHASHES_PER_SPLIT
    subtree_recall = 1.0
    for _ in range(_MAX_SPLIT_DEPTH - 1):
        subtree_recall = 1 - (1 - collision_prob * subtree_recall) ** _BRANCHES
    return (
        1
        if threshold == 1
        else ceil(log(1 - recall) / log(1 - collision_prob * subtree_recall))
    )


def _link_documents(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    recall: float,
    link_fn: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame]:
    num_runs = compute_num_runs(threshold, recall)
    texts = documents.selectExpr("bigint(doc_id) AS id", "string(text) AS text")
    texts = texts.withColumn("fingerprint", fingerprint("text"))
    schema = f"id bigint, fingerprint {FINGERPRINT_TYPE}, size int, tokens binary, sketch binary"
    signatures = stage(
        map_batches(texts, partial(_compute_signatures, shingle_words), schema),
        "minhashes",
    )
    nodes = stage(
        similarity.collapse_exact_duplicates(signatures, "size", "tokens", "sketch"),
        "distinct-texts",
    )

    def with_text(candidates: DataFrame) -> DataFrame:
        matched = texts.join(
            candidates.withColumnRenamed("id", "first_id"), "fingerprint"
        ).where("id <=> first_id")
        return matched.withColumnRenamed("text", "content").distinct()

    buckets = _build_leaf_buckets(nodes.select("node", "tokens"), num_runs, threshold)
    matcher_factory = partial(_make_jaccard_matcher, threshold, shingle_words)
    # A sketch bit always matches when its MinHash value matches, and with probability 1/2 otherwise.
    linked = link_fn(nodes, buckets, (1 + threshold) / 2, with_text, matcher_factory)
    return signatures, stage_for_join(linked, "near-duplicates")


def _build_leaf_buckets(nodes: DataFrame, num_runs: int, threshold: float) -> DataFrame:
    """Repeatedly split large buckets and return the leaf buckets that contain at least two nodes."""
    should_split = f"members > {BRUTE_FORCE_MEMBERS} AND (members >= {threshold**_MINHASHES_PER_SPLIT} * parent_members) IS NOT TRUE"
    root_bucket = nodes.selectExpr("*", "0L AS bucket", "bigint(NULL) AS members")
    paths = _split_buckets(root_bucket, num_runs)
    leaves = []
    for _ in range(_MAX_SPLIT_DEPTH - 1):
        bucket_sizes = paths.groupBy("bucket", "parent_members").agg(
            count("*").alias("members")
        )
        large_buckets = stage_for_join(
            bucket_sizes.where(should_split).drop("parent_members"), "large-buckets"
        )
        if large_buckets.isEmpty():
            break
        leaves.append(paths.join(large_buckets, "bucket", "left_anti"))
        paths = _split_buckets(
            nodes.join(
                stage_for_join(paths.join(large_buckets, "bucket"), "open-paths"),
                "node",
            ),
            _BRANCHES,
        )

    leaf_assignments = union_by_name([*leaves, paths]).select("node", "bucket")
    candidate_buckets = (
        leaf_assignments.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where("members > 1")
    )
    return lookup_join(leaf_assignments, candidate_buckets, "bucket", "inner")


def _split_buckets(parents: DataFrame, num_branches: int) -> DataFrame:
    """Assign each node to one child bucket per branch, using its MinHash values at positions derived from its path."""
    sampled_minhashes = [
        expr(
            f"substring(tokens, 1 + 2 * int(pmod(xxhash64(bucket, branch, {sample_index}), {_NUM_MINHASHES})), 2)"
        )
        for sample_index in range(_MINHASHES_PER_SPLIT)
    ]
    return parents.withColumn("branch", explode(lit(list(range(num_branches))))).select(
        "node",
        xxhash64("bucket", "branch", *sampled_minhashes).alias("bucket"),
        col("members").alias("parent_members"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = split_words(texts, WHITESPACE_PATTERN)
    shingles, offsets = ngram_hashes(words.hashes(), words.bounds, shingle_words)
    for doc_shingles in np.split(mix_hash(shingles), offsets[1:-1]):
        doc_shingles.sort()
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        )


def _compute_signatures(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    """Compute each text's 16-bit MinHash values and a sketch of two bits per value. Blank texts get a null fingerprint."""
    minhashes = np.full(
        (batch.num_rows, _NUM_MINHASHES), np.iinfo(np.uint32).max, np.uint32
    )
    sizes = np.zeros(batch.num_rows, np.int32)
    for row, shingles in enumerate(_shingle_sets(batch["text"], shingle_words)):
        sizes[row], hashes32 = len(shingles), shingles.astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = _PERMUTATIONS * hashes32[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(minhashes[row], permuted.min(axis=1), out=minhashes[row])
    signatures = mix_hash(minhashes).astype("<u2")
    sketches = np.packbits(np.hstack([signatures & 1, signatures & 2]), axis=1)
    row_offsets = np.arange(batch.num_rows + 1)
    return {
        "id": batch["id"],
        "fingerprint": pc.if_else(sizes > 0, batch["fingerprint"], None),
        "size": sizes,
        "tokens": to_binary(signatures, row_offsets * signatures.shape[1]),
        "sketch": to_binary(sketches, row_offsets * sketches.shape[1]),
    }


def _make_jaccard_matcher(
    threshold: float, shingle_words: int, texts: pa.Array
) -> Callable[[slice, slice], np.ndarray]:
    """Build a matcher that tests exact Jaccard similarity against ``threshold``.

    Intersection sizes are computed by multiplying binary incidence matrices over the shingles that occur at least twice.
    """
    shingle_sets = list(_shingle_sets(texts, shingle_words))
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def match(left: slice, right: slice) -> np.ndarray:
        n_left = left.stop - left.start
        n_right = right.stop - right.start
        n_rows = right.stop - left.start
        values = np.concatenate(shingle_sets[left.start : right.stop])
        order = values.argsort()
        is_first = np.concatenate([[True], np.diff(values[order]) != 0, [True]])
        is_shared = ~(is_first[:-1] & is_first[1:])
        rows = np.repeat(np.arange(n_rows), sizes[left.start : right.stop])[
            order[is_shared]
        ]
        columns = np.cumsum(is_first[:-1][is_shared]) - 1

        intersection_sizes = np.zeros((n_left, n_right))
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
            chunk = slice(*columns.searchsorted([start, start + _SHINGLE_BATCH_SIZE]))
            incidence = np.zeros(
                (n_rows, min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersection_sizes += incidence[:n_left] @ incidence[-n_right:].T
        return (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= threshold
        )

    return match

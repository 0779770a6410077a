"""Near-duplicate embeddings: candidates from multiprobe cross-polytope buckets, verified by exact cosine."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from math import acos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, posexplode, size, when

from haulometer.llm import similarity
from haulometer.llm.arrays import to_binary
from haulometer.llm.cross_polytope import MIN_WIDTH, CrossPolytopeHash
from haulometer.llm.keys import fingerprint, stage_for_join
from haulometer.llm.tasks import Batches, Columns, map_partitions
from haulometer.operators.joins import lookup_join
from haulometer.sources.workspace import stage

THRESHOLD = 0.95
RECALL = 0.98
PROBES = 4

# NaN sorts above infinity, and a null component makes the test null.
_IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    probes: int = PROBES,
) -> DataFrame:
    """Link rows whose ``embedding`` has a cosine of at least ``threshold``, in double precision.

    Returns for each row its ``vec_id``, ``n_links`` (the other rows linked to it directly), ``component_id``
    (the lowest vec_id reachable by links) and ``kept`` (whether that is its own). No pair below the threshold is
    linked; one right at it is found with probability ``recall``, and closer ones more surely.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing, and vectors
    of different lengths never link. Every row is a vector, also if its vec_id is repeated or null (which counts
    as the highest). Other columns are ignored, and an empty table gives no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    rows = rows.withColumn(
        "fingerprint", when(expr(_IS_VALID_VECTOR), fingerprint("vector"))
    )
    vectors = stage(
        similarity.collapse_exact_duplicates(rows, "vector").withColumn(
            "size", size("vector")
        ),
        "vectors",
    )

    # One row for each power of two.
    widths = (
        vectors.groupBy(
            expr(f"shiftleft(1L, length(bin(greatest(size, {MIN_WIDTH}) - 1)))")
        )
        .count()
        .collect()
    )
    hashers = {
        width: CrossPolytopeHash.tuned(width, count, threshold, recall, probes)
        for width, count in widths
    }
    schema = f"{similarity.NODE_SCHEMA}, size int, sketch binary, buckets array<bigint>"
    hashed = stage(
        map_partitions(vectors, partial(_hash_vectors, hashers), schema),
        "vector-hashes",
    )

    linked = similarity.link_nodes(
        hashed,
        _find_candidate_buckets(hashed, probes),
        1 - acos(threshold) / pi,
        lambda wanted: wanted.join(
            vectors.selectExpr("node", "vector AS content"), "node"
        ),
        partial(_make_cosine_matcher, threshold),
    )
    labelled = similarity.label_rows(rows, stage_for_join(linked, "near-duplicates"))
    return labelled.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _find_candidate_buckets(hashed: DataFrame, probes: int) -> DataFrame:
    """The buckets that are some vector's own and that another one has or probes."""
    entries = hashed.select("node", posexplode("buckets").alias("place", "bucket"))
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        bool_or(col("place") % probes == 0).alias("is_inhabited"),
    )
    shared = shared.where("members > 1 AND is_inhabited").select("bucket", "members")
    return lookup_join(entries.drop("place"), shared, "bucket", "inner")


def _normalise_vectors(values: np.ndarray, length: int) -> np.ndarray:
    """Vectors of one length, end to end, as rows of norm 1. Scaling first keeps the squares in range."""
    rows = values.astype(np.float64).reshape(-1, length)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash_vectors(
    hashers: Mapping[int, CrossPolytopeHash], batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            alike = batch.filter(lengths == length)
            vectors = _normalise_vectors(alike["vector"].flatten().to_numpy(), length)
            hasher = hashers[min(width for width in hashers if width >= length)]
            sketches = hasher.sign_bits(vectors, similarity.SKETCH_BITS)
            buckets = hasher.buckets(vectors)
            rows = np.arange(len(vectors) + 1)
            yield {
                **dict(zip(alike.column_names, alike.columns)),
                "sketch": to_binary(sketches, rows * sketches.shape[1]),
                "buckets": pa.ListArray.from_arrays(
                    rows * buckets[0].size, buckets.ravel()
                ),
            }


def _make_cosine_matcher(
    threshold: float, contents: pa.Array
) -> Callable[[slice, slice], np.ndarray]:
    """Exact cosine tests. The length of a vector is part of its bucket keys, so a tile has only one."""
    values = contents.values.to_numpy(zero_copy_only=False)
    offsets = contents.offsets.to_numpy()

    def units(rows: slice) -> np.ndarray:
        first = offsets[rows.start]
        return _normalise_vectors(
            values[first : offsets[rows.stop]], offsets[rows.start + 1] - first
        )

    return lambda left, right: units(left) @ units(right).T >= threshold

"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from haulometer.llm.arrays import ranges, to_binary
from haulometer.llm.packing_plan import Layout, plan_layouts
from haulometer.llm.tasks import Columns, map_batches
from haulometer.llm.tokenizer import Encoder
from haulometer.session import get_shuffle_partitions
from haulometer.sources.workspace import stage

CAPACITY = 4096

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, encoder: Encoder, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text yields one piece containing only the EOS token. Every row is treated
    as a document, even if its doc_id is null or duplicated; other columns are ignored.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = broadcast_encoder.value.encode(batch["text"], eos_id)
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
        piece_indices = ranges(0, piece_counts)
        piece_bounds = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "ids": to_binary(ids, piece_bounds),
        }

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = 64,
    small_threshold: float = 0.25,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, both starting at 0 with no gaps.

    Packing is planned on the length histogram, which has at most ``capacity`` rows (see ``plan_layouts``).
    Each piece is then assigned a slot by its rank among pieces of the same length. Ties are ordered by content hash,
    and duplicate rows get separate slots. Input columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Empty input returns no rows. Raises ``ValueError`` unless every ``length`` is
    between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    slots = _build_slot_ranges(
        spark, plan_layouts(_length_counts(pieces, capacity), n_groups, small_threshold)
    )

    ranked = _rank_within_length(pieces.select("length", struct("*").alias("row")))
    # The slots are safe to broadcast: a plan has only a few layouts per length, regardless of the number of pieces.
    assigned = ranked.join(broadcast(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    return counts


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length, using hash buckets to avoid skew when one length dominates."""
    pieces = pieces.withColumn("order", xxhash64("row"))
    pieces = pieces.withColumn(
        "bucket", pmod("order", lit(get_shuffle_partitions(pieces.sparkSession)))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    buckets = (
        pieces.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("order")) - 1
    )
    return pieces.join(buckets, ["length", "bucket"]).select(
        "length", "row", (col("earlier") + local_rank).alias("rank")
    )


def _build_slot_ranges(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Return one row per length in each layout, with the range of ranks assigned to those slots."""
    slot_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for _, copies, contents in layouts:
        offset = 0
        for length, per_sequence in contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * per_sequence
            slot_ranges.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += copies
    columns = np.array(slot_ranges, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))

"""Read and write a corpus as flat arrays of token ids, with Elias-Fano encoded document boundaries.

A folder holds shards in ascending ``doc_id`` order:

- ``<shard>.ids``: concatenated little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``<shard>.index``: a header, the boundaries, and the doc_ids relative to the first; about two bytes per document;
- ``manifest``: a Parquet table of the shards and their global token offsets. It is written last.
"""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from haulometer.llm import storage
from haulometer.llm.arrays import to_binary
from haulometer.llm.elias_fano import EliasFano
from haulometer.llm.tasks import Batches, Columns, map_partitions
from haulometer.llm.tokenizer import ID_TYPE, Encoder
from haulometer.session import get_shuffle_partitions

# Soft limits: the writer rolls over to a new shard after the batch that reaches either one.
SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20

# Approximate number of token ids per read split.
READ_TOKENS = 1 << 21

_MAGIC = b"EFIX"
_HEADER = struct.Struct("<4sBq")


@dataclass(frozen=True)
class ShardIndex:
    """Token offsets of the documents in a shard. Documents beyond the end of ``doc_ids`` have a null doc_id."""

    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_ids: EliasFano

    @classmethod
    def of(
        cls, id_bytes: int, boundaries: np.ndarray, doc_ids: np.ndarray
    ) -> "ShardIndex":
        relative_ids = (doc_ids - doc_ids[:1]).view(np.uint64)
        return cls(
            id_bytes,
            int(doc_ids[:1].sum()),
            EliasFano.encode(boundaries),
            EliasFano.encode(relative_ids),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "ShardIndex":
        stream = io.BytesIO(content)
        magic, id_bytes, first_doc_id = _HEADER.unpack(stream.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("not the index of a token shard")
        return cls(
            id_bytes, first_doc_id, EliasFano.read(stream), EliasFano.read(stream)
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(_MAGIC, self.id_bytes, self.first_doc_id)
        return header + self.boundaries.to_bytes() + self.doc_ids.to_bytes()

    def select_doc_ids(self, start: int, stop: int) -> pa.Array:
        non_null_ids = pa.array(
            self.doc_ids.select(start, stop).view(np.int64) + self.first_doc_id
        )
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Texts are never truncated or split across shards. Rows with
    duplicate doc_ids are all written, ordered by text hash; null doc_ids sort last. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    uri = storage.qualify_path(spark, folder)
    # Sort before tokenizing: text compresses better than ids, and range sampling then skips the tokenizer.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    write_partition = partial(
        _write_shards, uri, spark.sparkContext.broadcast(encoder), end_id, shard_tokens
    )
    shards = map_partitions(
        texts, write_partition, "shard string, n_documents bigint, n_tokens bigint"
    )
    # This unpartitioned window is the only global step, and it processes just one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, read_tokens: int = READ_TOKENS
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their stored width. Shards are read in
    parallel splits; each split selects its own boundaries and reads only that range of ids.
    """
    uri = storage.qualify_path(spark, folder)
    splits = (
        spark.read.parquet(f"{folder}/manifest")
        .withColumn(
            "step", expr(f"greatest(n_documents * {read_tokens} div n_tokens, 1)")
        )
        .withColumn("first", expr("explode(sequence(0, n_documents - 1, step))"))
        .selectExpr(
            "shard", "start", "first", "least(first + step, n_documents) AS stop"
        )
        .repartition(get_shuffle_partitions(spark))
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        return (
            _read_shard_range(uri, **split)
            for batch in batches
            for split in batch.to_pylist()
        )

    return map_partitions(
        splits, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _write_shards(
    folder: str, encoder: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Columns]:
    for shard_number, first_batch in enumerate(batches):
        shard = storage.attempt_file_name(shard_number)
        id_bytes = 2 if max(encoder.value.largest_id, end_id) < 1 << 16 else 4
        boundaries = [np.zeros(1, np.int64)]
        doc_ids = []
        n_documents = 0
        n_tokens = 0
        with storage.create(f"{folder}/{shard}.ids") as file:
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.value.encode(batch["text"], end_id)
                file.write(ids.astype(f"<u{id_bytes}"))
                boundaries.append(n_tokens + offsets[1:])
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                n_documents, n_tokens = n_documents + batch.num_rows, n_tokens + len(
                    ids
                )
                if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
                    break
        with storage.create(f"{folder}/{shard}.index") as file:
            file.write(
                ShardIndex.of(
                    id_bytes, np.concatenate(boundaries), np.concatenate(doc_ids)
                ).to_bytes()
            )
        yield {"shard": [shard], "n_documents": [n_documents], "n_tokens": [n_tokens]}


def _read_shard_range(
    folder: str, shard: str, start: int, first: int, stop: int
) -> Columns:
    index = ShardIndex.from_bytes(storage.read_bytes(f"{folder}/{shard}.index"))
    offsets = index.boundaries.select(first, stop + 1).astype(np.int64)
    start_byte, end_byte = (int(offset) * index.id_bytes for offset in offsets[[0, -1]])
    with storage.open_random_access(f"{folder}/{shard}.ids") as file:
        content = file.read_at(end_byte - start_byte, start_byte)
    if len(content) != end_byte - start_byte:
        raise ValueError(f"{shard}.ids is shorter than its index says")
    ids = np.frombuffer(content, f"<u{index.id_bytes}").astype(ID_TYPE)
    return {
        "doc_id": index.select_doc_ids(first, stop),
        "start": start + offsets[:-1],
        "ids": to_binary(ids, offsets - offsets[0]),
    }

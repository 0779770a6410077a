"""A two-level index from URLs to archived records.

Entries are sorted by a key that starts with the reversed host, so a site's pages are contiguous. An index folder contains:

- ``<shard>.cdxj.gz``: ``key {json}`` lines in blocks, each compressed as a separate gzip member;
- ``<shard>.blocks``: the sparse block index, with one ``first-key last-key offset length`` line per block;
- ``shards``: a Parquet table of each shard's first and last key. It is written last.

A lookup binary-searches the shards, then the shard's block index, and reads only the blocks that may contain its key.
"""

import gzip
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    when,
)

from haulometer.llm import storage
from haulometer.llm.tasks import map_rows
from haulometer.session import get_shuffle_partitions

BLOCK_LINES = 3_000

# These limits allow up to 30 million entries per shard, which keeps the shard list small for any crawl.
SHARD_BLOCKS = 10_000
MAX_SHARDS = 1_000_000

_URL_PARTS = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
_MAX_UNICODE_CHAR = chr(sys.maxunicode)

# Percent-encodings for characters that would terminate a key or a header line.
_ESCAPES = {" ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def escape_whitespace(url: Column) -> Column:
    """Percent-encode the whitespace in a URL."""
    for character, escape in _ESCAPES.items():
        url = replace(url, lit(character), lit(escape))
    return url


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``HTTP://www.Example.com:80/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    Any text has a key; that of a null or empty one is ``)/``.
    """
    url = lower(escape_whitespace(coalesce(url, lit(""))))
    authority, path, query = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = array_join(
        reverse(split(regexp_replace(authority, r"\.?(:\d*)?$", ""), r"\.")), ","
    )
    port = regexp_extract(authority, r"(:(?!80$|443$)\d+)$", 1)
    sorted_query = when(query != "", array_join(sort_array(split(query, "&")), "&"))
    return concat_ws(
        "?", concat(host, port, lit(")/"), substr(path, lit(2))), sorted_query
    )


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index rows by ``key``, storing the other columns as JSON. Hot keys are spread across shards."""
    write_partition = partial(
        _write_shards, storage.qualify_path(entries.sparkSession, folder), block_lines
    )
    lines = entries.select(
        "key", to_json(struct(*entries.drop("key").columns)).alias("entry")
    )
    lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    map_rows(
        lines, write_partition, "first string, last string, shard string"
    ).repartition(1).write.parquet(f"{folder}/shards")


def lookup_entries(
    keys: DataFrame, folder: str, schema: str, by_prefix: bool = False
) -> DataFrame:
    """Look up the entries for each distinct ``key``, treating it as a prefix if ``by_prefix`` is set.

    Returns the entry's own ``key`` and the columns of ``schema``. An entry matching several prefixes is returned
    once per prefix. Block references are repartitioned before reading, so a hot key is read by many tasks.
    """
    spark = keys.sparkSession
    shards = spark.read.parquet(f"{folder}/shards").take(MAX_SHARDS + 1)
    if len(shards) > MAX_SHARDS:
        raise ValueError(
            f"the index has more than {MAX_SHARDS} shards; write it with fewer partitions"
        )
    uri = storage.qualify_path(spark, folder)

    # Sort by key so that each task loads only a few block indexes, one at a time.
    key_ranges = keys.select("key").dropna().distinct().orderBy("key")
    key_ranges = key_ranges.select(
        "key",
        concat("key", lit(_MAX_UNICODE_CHAR if by_prefix else "")).alias("highest"),
    )
    find_blocks = partial(
        _find_blocks, uri, spark.sparkContext.broadcast(sorted(map(tuple, shards)))
    )
    blocks = map_rows(
        key_ranges,
        find_blocks,
        "lowest string, highest string, shard string, offset bigint, length bigint",
    )
    blocks = blocks.repartition(
        get_shuffle_partitions(spark), "shard", "offset"
    ).sortWithinPartitions("shard", "offset")
    lines = map_rows(blocks, partial(_read_blocks, uri), "key string, entry string")
    return lines.select("key", inline(array(from_json("entry", schema))))


def _write_shards(
    folder: str, block_lines: int, lines: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = iter(lambda: list(islice(lines, block_lines)), [])
    for shard_number, first_block in enumerate(blocks):
        shard, block_index = storage.attempt_file_name(shard_number), []
        with storage.create(f"{folder}/{shard}.cdxj.gz") as file:
            for block in chain([first_block], islice(blocks, SHARD_BLOCKS - 1)):
                compressed = gzip.compress(
                    "".join(f"{key} {entry}\n" for key, entry in block).encode(),
                    6,
                    mtime=0,
                )
                block_index.append(
                    (block[0][0], block[-1][0], file.tell(), len(compressed))
                )
                file.write(compressed)
        with storage.create(f"{folder}/{shard}.blocks") as file:
            file.write(
                "".join(
                    "{} {} {} {}\n".format(*block) for block in block_index
                ).encode()
            )
        yield block_index[0][0], block_index[-1][1], shard


def _find_overlapping_spans(
    spans: Sequence[Sequence], min_key: str, max_key: str
) -> Sequence[Sequence]:
    """Binary-search sorted (first key, last key, ...) spans for those that overlap an inclusive key range."""
    return spans[
        bisect_left(spans, min_key, key=itemgetter(1)) : bisect_right(
            spans, max_key, key=itemgetter(0)
        )
    ]


def _find_blocks(
    folder: str, shards: Broadcast, wanted: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=1)
    def load_block_index(shard: str) -> list[list[str]]:
        return [
            line.split(" ")
            for line in storage.read_bytes(f"{folder}/{shard}.blocks")
            .decode()
            .split("\n")[:-1]
        ]

    for min_key, max_key in wanted:
        for _, _, shard in _find_overlapping_spans(shards.value, min_key, max_key):
            for _, _, offset, length in _find_overlapping_spans(
                load_block_index(shard), min_key, max_key
            ):
                yield min_key, max_key, shard, int(offset), int(length)


def _read_blocks(folder: str, wanted: Iterator[tuple]) -> Iterator[list[str]]:
    for (shard, offset, length), key_ranges in groupby(wanted, itemgetter(2, 3, 4)):
        with storage.open_random_access(f"{folder}/{shard}.cdxj.gz") as file:
            text = gzip.decompress(file.read_at(length, offset)).decode()
        lines = [line.split(" ", 1) for line in text.split("\n")[:-1]]
        keys = [key for key, _ in lines]
        for min_key, max_key, *_ in key_ranges:
            yield from lines[bisect_left(keys, min_key) : bisect_right(keys, max_key)]

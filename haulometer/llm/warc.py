"""Read and write web pages as WARC 1.1 archives, with deduplicated payloads and a capture index for URL lookups.

A folder holds ``archives/*.warc.gz``, in which each record is a separate gzip member, and ``index``.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from haulometer.llm import storage
from haulometer.llm.capture_index import (
    BLOCK_LINES,
    escape_whitespace,
    lookup_entries,
    url_key,
    write_index,
)
from haulometer.llm.keys import stage_for_join
from haulometer.llm.tasks import map_rows
from haulometer.session import get_shuffle_partitions
from haulometer.sources.workspace import stage

# Below this size, a revisit record would be no smaller than the payload it replaces.
MIN_REVISIT_BYTES = 100

# File rollover size recommended by the WARC standard.
ARCHIVE_BYTES = 10**9

# Placeholders for an unknown target URI or date, both of which the standard requires.
DEFAULT_URL = "urn:x-unknown:url"
DEFAULT_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([^:]+): ([^\r]*)")
_GZIP_WBITS = 31
_GZIP_LEVEL = 3

_LOCATION_SCHEMA = "archive string, offset bigint, length bigint"
_INDEX_ENTRY_SCHEMA = f"{_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"

# Records that start in the same chunk of an archive are read by the same task.
_READ_CHUNK_BYTES = 1 << 18


class Page(NamedTuple):
    """A page to be written. For a revisit, ``original`` holds the response's page_id and url; the payload is None."""

    key: str
    page_id: int | None
    url: str | None
    digest: str
    size: int
    original: dict | None
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = DEFAULT_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and index the records.

    The payload is the full html in UTF-8; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id becomes the response record and the
    others become revisit records. Null page_ids sort last, url breaks ties, and exact duplicates of the response
    row are also written as responses. Whitespace in a url is percent-encoded. Other columns are ignored, and empty
    input produces an empty index.
    """
    pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        escape_whitespace(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).selectExpr("*", "sha2(payload, 256) AS digest", "length(payload) AS size")
    pages = pages.withColumn(
        "identity", expr("struct(page_id IS NULL AS is_unknown, page_id, url)")
    )

    duplicate_digests = (
        pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("identity").alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicate_digests = stage_for_join(duplicate_digests, "repeated-payloads")
    records = pages.join(duplicate_digests, "digest", "left").select(
        url_key(col("url")).alias("key"),
        *("page_id", "url", "digest", "size"),
        expr("if(identity != first, first, NULL)").alias("original"),
        expr("if(identity != first, NULL, payload)").alias("payload"),
    )

    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_records,
        storage.qualify_path(pages.sparkSession, folder),
        date,
        archive_bytes,
    )
    captures = stage(
        map_rows(
            records,
            write,
            f"key string, digest string, is_revisit boolean, {_LOCATION_SCHEMA}",
        ),
        "captures",
    )
    write_index(
        _with_original_locations(captures, duplicate_digests),
        f"{folder}/index",
        block_lines,
    )


def fetch_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose URL key matches an input ``url``, returning each once. See ``fetch_keys``."""
    return fetch_keys(
        urls.select(url_key(col("url").cast("string")).alias("key")), folder
    )


def fetch_keys(keys: DataFrame, folder: str, by_prefix: bool = False) -> DataFrame:
    """Look up each ``key`` in the index and read only the matching records from the archives.

    With ``by_prefix``, ``com,example)`` matches a host, ``com,example,`` its subdomains and an empty key everything.
    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page_id, for a revisit) and
    ``payload``, which for a revisit is read from the original response.
    """
    spark = keys.sparkSession
    locations = (
        lookup_entries(keys, f"{folder}/index", _INDEX_ENTRY_SCHEMA, by_prefix)
        .drop("key")
        .repartition(
            get_shuffle_partitions(spark),
            "archive",
            expr(f"offset div {_READ_CHUNK_BYTES}"),
        )
        .sortWithinPartitions("archive", "offset")
    )
    read = partial(_read_records, storage.qualify_path(spark, folder))
    return map_rows(
        locations,
        read,
        "page_id bigint, url string, record_type string, refers_to bigint, payload binary",
    )


def _with_original_locations(
    captures: DataFrame, duplicate_digests: DataFrame
) -> DataFrame:
    """Build index entries, adding the original response's location to each revisit to avoid a join at read time."""
    originals = (
        captures.where("NOT is_revisit")
        .join(duplicate_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(struct("archive", "offset", "length")).alias("original"))
    )
    entries = captures.join(stage_for_join(originals, "originals"), "digest", "left")
    return entries.selectExpr(
        "key",
        "archive",
        "offset",
        "length",
        "if(is_revisit, original, NULL) AS original",
    )


def _write_records(
    folder: str, date: str, archive_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    pages = map(Page._make, rows)
    for file_number, first_page in enumerate(pages):
        archive = f"{storage.attempt_file_name(file_number)}.warc.gz"
        with storage.create(f"{folder}/archives/{archive}") as file:
            offset = 0
            for page in chain([first_page], pages):
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
                length = file.write(
                    compressor.compress(_serialize_record(page, date))
                    + compressor.flush()
                )
                yield page.key, page.digest, page.original is not None, archive, offset, length
                offset += length
                if offset >= archive_bytes:
                    break


def _serialize_record(page: Page, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % page.size + (page.payload or b"")
    fields = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.url, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.url or DEFAULT_URL,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
    }
    if original := page.original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], page.digest
        )
        fields["WARC-Refers-To-Target-URI"] = original["url"] or DEFAULT_URL
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _BLANK_LINE.join([header.encode(), block, b""])


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _read_records(folder: str, places: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def read_original_payload(archive: str, offset: int, length: int) -> bytes:
        with storage.open_random_access(f"{folder}/archives/{archive}") as file:
            return _read_record(file, offset, length)[1]

    for archive, locations in groupby(places, itemgetter(0)):
        with storage.open_random_access(f"{folder}/archives/{archive}") as file:
            for _, offset, length, original in locations:
                fields, payload = _read_record(file, offset, length)
                page_id, url, refers_to = map(
                    fields.get, ("Page-ID", "WARC-Target-URI", "Refers-To-Page-ID")
                )
                yield (
                    page_id and int(page_id),
                    None if url == DEFAULT_URL else url,
                    fields["WARC-Type"],
                    refers_to and int(refers_to),
                    read_original_payload(**original) if original else payload,
                )


def _read_record(
    file: pa.NativeFile, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Read one record's header fields and payload. A corrupt record fails the gzip checksum."""
    header, _, payload = zlib.decompress(
        file.read_at(length, offset), _GZIP_WBITS
    ).split(_BLANK_LINE, 2)
    return dict(_HEADER_FIELD_PATTERN.findall(header.decode())), payload.removesuffix(
        _BLANK_LINE
    )

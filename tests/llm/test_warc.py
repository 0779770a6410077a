"""Tests for WARC archives and their index, using exact round trips and independent parsing of the files."""

import gzip
import re

import pytest
from pyspark.sql.functions import col, lit

from haulometer.llm.capture_index import url_key
from haulometer.llm.warc import fetch_keys, fetch_urls, write_archives
from tests.llm.support import prose, table, sort_rows_null_safe

SCHEMA = "page_id bigint, url string, html string"
JUST_ENOUGH, TOO_SMALL = "é" * 50, "x" * 99

# (page_id, url, html, record type, refers_to)
PAGES = [
    (7, "http://a.example.com/copy", JUST_ENOUGH, "revisit", 0),
    (0, "http://b.example.org/first", JUST_ENOUGH, "response", None),
    (None, "http://a.example.com/no-id", JUST_ENOUGH, "revisit", 0),
    (8, None, JUST_ENOUGH, "revisit", 0),
    (1, "http://example.com/small", TOO_SMALL, "response", None),
    (2, "http://example.com/small", TOO_SMALL, "response", None),
    (3, "http://example.com/null", None, "response", None),
    (4, "ünï code", "", "response", None),
    (
        5,
        "http://example.net/nested",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        "response",
        None,
    ),
    (6, "http://example.net/long", prose(0, 600_000), "response", None),
    *[(9, "http://example.net/twice", prose(1, 50), "response", None)] * 2,
    *(
        (page_id, "http://hot.example.net/", prose(page_id, 30), "response", None)
        for page_id in range(10, 40)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc")
    write_archives(
        table(spark, [page[:3] for page in PAGES], SCHEMA),
        str(warc_dir),
        archive_bytes=2000,
        block_lines=4,
    )
    return warc_dir


def test_all_pages_round_trip_through_index(spark, folder):
    result_df = fetch_urls(
        table(spark, [page[:3] for page in PAGES], SCHEMA), str(folder)
    )
    expected = [
        (page_id, url, kind, refers_to, (html or "").encode())
        for page_id, url, html, kind, refers_to in PAGES
    ]
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(expected)


@pytest.mark.parametrize(
    "key, by_prefix, page_ids",
    [
        ("net,example,hot)/", False, range(10, 40)),
        ("com,example)/sm", False, []),
        ("com,example)", True, [1, 2, 3]),
        ("com,example,", True, [7, None]),
        ("zzz", True, []),
    ],
)
def test_exact_and_prefix_key_lookups(spark, folder, key, by_prefix, page_ids):
    result_df = fetch_keys(
        spark.range(2).select(lit(key).alias("key")), str(folder), by_prefix
    )
    assert sort_rows_null_safe(result_df.select("page_id")) == sort_rows_null_safe(
        zip(page_ids)
    )


def test_archives_conform_to_warc_spec(folder):
    records = []
    for archive in folder.glob("archives/*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall("\r\n(.+?): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records.append((fields, remaining[:length]))
            remaining = remaining[length + 4 :]
    assert len(records) == len(PAGES)
    blocks_by_id = {fields["WARC-Record-ID"]: block for fields, block in records}
    revisits = [
        (fields, block) for fields, block in records if fields["WARC-Type"] == "revisit"
    ]
    assert [
        block + JUST_ENOUGH.encode() == blocks_by_id[fields["WARC-Refers-To"]]
        for fields, block in revisits
    ] == [True] * 3


def test_lookup_reads_only_required_index_blocks(spark, tmp_path, no_broadcasts):
    pages_df = table(
        spark,
        [(n, f"http://example.com/{n:02d}", JUST_ENOUGH) for n in range(40)],
        SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), block_lines=4)
    (index_path,) = tmp_path.glob("index/*.cdxj.gz")
    content = index_path.read_bytes()
    # Deliberately corrupt the first half of the index, which the lookup should not read.
    index_path.write_bytes(bytes(len(content) // 2) + content[len(content) // 2 :])
    assert sort_rows_null_safe(
        fetch_urls(pages_df.where("page_id = 39"), str(tmp_path)).select(
            "page_id", "refers_to"
        )
    ) == [(39, 0)]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://me@www.Example.com:80/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "https://blog.example.com.:8080": "com,example,blog:8080)/",
        "example.com/a b\r\nWARC-Type: x": "com,example)/a%20b%0d%0awarc-type:%20x",
        None: ")/",
    }
    urls_df = spark.createDataFrame(zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_archives(table(spark, [], SCHEMA), str(tmp_path))
    assert (
        fetch_urls(table(spark, [PAGES[0][:3]], SCHEMA), str(tmp_path)).collect() == []
    )

"""Tests for queries on the sample tables against reference SQL or the tokenizers library."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from haulometer.cli import discover_commands
from haulometer.llm import queries, statements
from tests.llm.support import sort_rows_null_safe


@pytest.fixture(scope="module")
def with_copies(sample_dir, tmp_path_factory):
    """Add synthetic duplicates to the sample tables and return their Parquet directory and DuckDB connection."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    conn = duckdb.connect()
    overrides_by_table = {
        "documents": "doc_id + 5000 AS doc_id, NULL AS text",
        "pages": "page_id + 5000 AS page_id",
        "embeddings": "vec_id + 5000 AS vec_id, [x + 0.01::FLOAT FOR x IN embedding] AS embedding",
    }
    for table_name, overrides in overrides_by_table.items():
        conn.execute(
            f"CREATE TABLE {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
        )
        conn.execute(
            f"INSERT INTO {table_name} SELECT * REPLACE ({overrides}) FROM {table_name} LIMIT 20"
        )
        conn.execute(f"COPY {table_name} TO '{corpus_dir}/{table_name}.parquet'")
    return str(corpus_dir), conn


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["pages", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, with_copies, query, statement):
    corpus_dir, conn = with_copies
    result_df = query(spark, corpus_dir)
    expected = conn.sql(statement)
    assert result_df.columns == expected.columns
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(expected.fetchall())


def test_stored_and_packed_tokens_match_reference_tokenizer(
    spark, with_copies, plain_ids
):
    corpus_dir, conn = with_copies
    tokens_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in sorted(
            conn.sql("SELECT doc_id, text FROM documents").fetchall()
        )
    }

    def get_length_and_crc32(tokens: list[int]) -> tuple[int, int]:
        return len(tokens), zlib.crc32(np.array(tokens, "<u4"))

    offsets = accumulate(
        (len(tokens) + 1 for tokens in tokens_by_doc.values()), initial=0
    )
    expected_stored = [
        (doc_id, start, *get_length_and_crc32([*tokens, 2]))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert sort_rows_null_safe(
        queries.stored_tokens(spark, corpus_dir)
    ) == sort_rows_null_safe(expected_stored)

    expected_chunks = [
        (
            doc_id,
            start // 4096,
            start,
            *get_length_and_crc32([*tokens, 1][start : start + 4096]),
        )
        for doc_id, tokens in tokens_by_doc.items()
        for start in range(0, len(tokens) + 1, 4096)
    ]
    packed_rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert sort_rows_null_safe(row[:5] for row in packed_rows) == sort_rows_null_safe(
        expected_chunks
    )
    assert (
        len({row.sequence_id for row in packed_rows})
        < sum(row.length for row in packed_rows) / 4096 + 2
    )


def test_queries_are_discovered_as_cli_commands():
    assert {"page_texts", "stored_tokens"} <= discover_commands(
        [queries]
    ).keys() and "read_table" not in discover_commands([queries])

"""End-to-end pipeline tests on a synthetic corpus with content for each cleaning stage to remove."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import replace_words, speech, table, sort_rows_null_safe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = speech("item", 30)
ORIGINAL = speech("original", 300)
CLEAN = speech("clean", 100)

# The credential below is fake.
TEXTS = {
    1: CLEAN,
    2: "12345 !!!",
    3: None,
    4: ORIGINAL,
    5: ORIGINAL,
    6: replace_words(ORIGINAL, [7]),
    7: f"{speech(7, 50)} {replace_words(ITEM, [9])}",
    8: f"{speech(8, 50)} password=hunter22 end",
    9: speech("long", 150_000),
    10: "",
    11: "текст на другом языке",
    None: speech(9, 60),
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, "aa", None, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    table(spark, rows + rows[:1], SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    corpus_dir = write_corpus(spark, tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = (
        [1, 1, 4, 5, 6, 7, 8, 9, None],
        [1, 4, 7, 8, 9, None],
        [1, 4, 8, 9, None],
        [1, 4, 8, 9, None],
    )
    for (stage_name, run_stage), doc_ids in zip(corpus_pipeline.STAGES, expected_ids):
        run_stage(spark, docs_df, corpus_dir).write.parquet(
            f"{corpus_dir}/{stage_name}"
        )
        input_df = docs_df
        docs_df = spark.read.parquet(f"{corpus_dir}/{stage_name}")
        assert docs_df.schema == input_df.schema
        assert sort_rows_null_safe(docs_df.select("doc_id")) == list(zip(doc_ids))

    expected_texts = {
        doc_id: TEXTS[doc_id].replace("password=hunter22", "[SECRET]")
        for doc_id in expected_ids[-1]
    }
    assert sort_rows_null_safe(
        docs_df.select("text", "n_chars")
    ) == sort_rows_null_safe((text, len(text)) for text in expected_texts.values())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    checksums = [
        (doc_id, start, zlib.crc32(np.array(token_ids[start : start + 4096], "<u4")))
        for doc_id, token_ids in (
            (doc_id, [*plain_ids(text), 1]) for doc_id, text in expected_texts.items()
        )
        for start in range(0, len(token_ids), 4096)
    ]
    assert sort_rows_null_safe(
        packed_df.select("doc_id", "start", "ids_crc32")
    ) == sort_rows_null_safe(checksums)


@pytest.mark.parametrize("texts", [{}, {1: CLEAN}])
def test_handles_empty_and_single_document_corpora(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert sort_rows_null_safe(packed_df.select("doc_id", "offset")) == [
        (doc_id, 0) for doc_id in texts
    ]

"""Tests for quality rules against Python and tokenizer references. All texts and corruptions are synthetic."""

import os
import random
import re
from base64 import b64encode
from collections import Counter
from math import log2

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haulometer.llm.fertility import (
    Vocabulary,
    load_default_vocabularies,
    detect_dominant_scripts,
    measure_fertility,
)
from haulometer.llm.quality import (
    COUNTS,
    MIN_MARGINS,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
    measure_documents,
)
from haulometer.llm.queries import document_quality
from haulometer.llm.tables import read_table
from haulometer.llm.text_counts import compute_text_counts, split_on_whitespace
from tests.llm.support import (
    make_documents_df,
    speech,
    make_string_array,
    table,
    sort_rows_null_safe,
)

SCHEMA = "doc_id bigint, lang string, text string"
COMMON_WORDS = (
    "the of and a to in is that it was for on are as with they at be this from have or by one had not but what all "
    "were when we there can an your which their said if do will each about how up out them then many some so these "
    "would other into has more two like see time could no make than first been its who now people made over did down "
    "only way find use may water long little very after words called just where most know through before"
).split()
DENSE_SYLLABLES = "qø zxä jŧ wþy ßk vçh"


def make_common_word_text(seed, n_words=150):
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=n_words))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a#é😀 \t\n\r\x0b\x1c\xa0", "a a a ", "b A\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_python_reference(texts):
    batch = make_string_array("sliced off", *texts, *texts).slice(1)
    counts = compute_text_counts(batch, split_on_whitespace(batch))
    assert list(zip(*map(counts.get, COUNTS))) == list(map(plain_counts, texts * 2))


def test_fertility_metrics_match_sentencepiece_reference():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    texts = [
        "one",
        "no no no no",
        "ሰላም ለዓለም and 😀",
        make_common_word_text(0, 90),
        speech(0, 700, DENSE_SYLLABLES),
    ]
    n_chars = np.array([len(text.replace(" ", "")) for text in texts])
    metrics = measure_fertility(
        split_on_whitespace(make_string_array(*texts)), n_chars, [Vocabulary(path)]
    )
    for i, ids in enumerate(tokenizer.encode(texts)):
        windows = np.array_split(ids[::-1], max(round(len(ids) / 128), 1))
        bits = sum(
            n * log2(len(window) / n)
            for window in windows
            for n in Counter(window).values()
        )
        max_bits = sum(len(window) * log2(len(window)) for window in windows)
        expected = [
            n_chars[i] / len(ids),
            sum(map(tokenizer.is_byte, ids)) / len(ids),
            bits / max_bits if max_bits else 1,
        ]
        assert [metric[i].as_py() for metric in metrics.values()] == pytest.approx(
            expected
        )


def test_byte_level_vocabulary_counts_partial_characters_as_fallback():
    words = split_on_whitespace(make_string_array("plain words", "ꙮꙮ", ""))
    metrics = measure_fertility(
        words, np.array([10, 2, 0]), load_default_vocabularies()[1:]
    )
    ascii_share, rare_share, empty_share = metrics["fallback_share"].to_pylist()
    assert ascii_share == 0 and rare_share > 0.8 and empty_share is None
    with pytest.raises(ValueError, match="neither"):
        Vocabulary("words.txt")


def test_detects_dominant_script_by_word_count():
    texts = make_string_array(
        "(один) два three", "1 2 3 é", "", "12 + 3", "中文", "α b"
    )
    assert detect_dominant_scripts(split_on_whitespace(texts)).to_pylist() == [
        "CYRILLIC",
        "LATIN",
        None,
        None,
        "CJK",
        "GREEK",
    ]


def test_applies_quality_bands_per_language(spark, no_broadcasts):
    rng = random.Random(0)
    cases = [("en", make_common_word_text(n), None) for n in range(120)] + [
        ("en", make_common_word_text(0), None)
    ] * 200
    cases += [("xx", speech(n, 100, DENSE_SYLLABLES), None) for n in range(25)]
    cases += [
        ("en", speech("dense", 100, "qo zxa jt wpy sk vch"), "fragmented"),
        (
            "en",
            " ".join(b64encode(rng.randbytes(9)).decode() for _ in range(100)),
            "fragmented",
        ),
        (None, " ".join(rng.randbytes(5).hex() for _ in range(100)), "fragmented"),
        ("en", make_common_word_text(1).replace("e ", "e\U000f0001 "), "byte_fallback"),
        (
            "en",
            " ".join(word for word in COMMON_WORDS[:60] for _ in range(7)),
            "low_entropy",
        ),
        ("en", " ".join(map(str, range(100))), "no_letters"),
        ("en", make_common_word_text(2, 19), "too_short"),
        (
            "en",
            f"{make_common_word_text(3, 16)} {make_common_word_text(4, 68)} {make_common_word_text(3, 16)}",
            "repetitive",
        ),
        (
            "en",
            f"{make_common_word_text(3, 15)} {make_common_word_text(4, 70)} {make_common_word_text(3, 15)}",
            None,
        ),
        ("rare", make_common_word_text(5), None),
        ("am", speech(0, 100, "ሰ ላ ም ለ ዓ ቡ ጥ ኛ ደ ፍ"), None),
    ]
    input_df = table(
        spark,
        [(doc_id, lang, text) for doc_id, (lang, text, _) in enumerate(cases)],
        SCHEMA,
    )
    assert [row.reason for row in sorted(evaluate_quality(input_df).collect())] == [
        reason for _, _, reason in cases
    ]

    bands_df = fit_bands(measure_documents(input_df))
    assert sort_rows_null_safe(bands_df.select("lang", "n_texts")) == [
        ("en", 125),
        ("xx", 25),
        (None, 152),
    ]
    filtered_df = drop_low_quality(
        input_df.where(f"doc_id >= {len(cases) - 11}"), bands=bands_df
    )
    assert filtered_df.columns == input_df.columns and filtered_df.count() == 3


@pytest.mark.parametrize(
    ("of_length", "of_entropy", "reason"),
    [
        (0.9, 0, None),
        (0.45, 0.45, None),
        (0.55, 0.55, "several_measures"),
        (0.2, 1.1, "low_entropy"),
    ],
)
def test_metric_deviations_count_toward_shared_margin(
    spark, of_length, of_entropy, reason
):
    input_df = table(spark, [(0, "en", make_common_word_text(0))], SCHEMA)
    metrics = measure_documents(input_df).first()
    margin_fractions = {
        "chars_per_token": of_length,
        "fallback_share": 0,
        "token_entropy": of_entropy,
    }
    quartiles = {
        name: metrics[name] + fraction * MIN_MARGINS[name]
        for name, fraction in margin_fractions.items()
    }
    band_exprs = (
        f"struct({value}D AS low, {value}D AS high) AS {name}"
        for name, value in quartiles.items()
    )
    bands_df = spark.range(1).selectExpr(
        "'LATIN' AS script", "'en' AS lang", *band_exprs
    )
    assert evaluate_quality(input_df, bands=bands_df).first().reason == reason


def test_evaluate_quality_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n ",
        speech(0, 400_000),
        f"{make_common_word_text(0, 20)} {'x' * 1_000_000}",
        *[make_common_word_text(1)] * 2,
    ]
    input_df = make_documents_df(
        spark, texts, [0, 1, 2, 3, 4, None, None]
    ).withColumnRenamed("rank", "kept")
    result_df = evaluate_quality(input_df).select(
        "doc_id", "n_words", "base_failed", "reason"
    )
    expected = [(n, 0, True, "too_short") for n in range(3)]
    expected += [(3, 400_000, False, None), (4, 21, False, "low_entropy")]
    assert sort_rows_null_safe(result_df) == expected + [(None, 150, False, None)] * 2
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference_counts_and_quality_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = quality_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert [tuple(map(row.__getitem__, COUNTS)) for row in rows] == [
        plain_counts(row.text) for row in rows
    ]
    high_quality_kept = [
        row.kept for row in rows if row.quality and not row.base_failed
    ]
    assert len(high_quality_kept) > 100 and sum(high_quality_kept) >= 0.99 * len(
        high_quality_kept
    )
    low_quality_kept = [
        row.kept for row in rows if row.quality == 0 and not row.base_failed
    ]
    assert len(low_quality_kept) > 10 and sum(low_quality_kept) <= 0.15 * len(
        low_quality_kept
    )

"""Tests for word splitting, hashing and tokenization against plain Python and the tokenizers library."""

import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulometer.llm import tokenizer
from haulometer.llm.tokenizer import Encoder
from haulometer.llm.words import (
    NON_ALPHANUMERIC_PATTERN,
    WHITESPACE_PATTERN,
    ngram_hashes,
    split_words,
)
from tests.llm.support import prose, make_string_array

EDGE_CASE_FRAGMENTS = [
    *"aZéÉßÿµ×Σςİ'sll.,-_19 \t\n\x00\x1c\x85\xa0́ 中😀",
    "'re",
    "<|endoftext|>",
    "</w>",
]
ENCODER = Encoder()


def texts_strategy(alphabet):
    return st.lists(
        st.none() | st.lists(st.sampled_from(alphabet)).map("".join),
        min_size=1,
        max_size=5,
    )


def rows(values, offsets):
    return [row.tolist() for row in np.split(values, offsets[1:-1])]


@settings(deadline=None)
@given(texts_strategy(list("abÉ1.,- \n\xa0")))
def test_split_words_matches_python_reference(texts):
    for pattern, reference_split in (
        (WHITESPACE_PATTERN, str.split),
        (NON_ALPHANUMERIC_PATTERN, re.compile(r"\w+").findall),
    ):
        words = split_words(make_string_array("sliced off", *texts).slice(1), pattern)
        decoded_words = np.array(words.vocabulary.to_pylist(), object)[words.codes]
        assert rows(decoded_words, words.bounds) == [
            reference_split((text or "").lower()) for text in texts
        ]


def test_ngram_hashes_match_only_for_same_word_sequence():
    words = split_words(
        make_string_array("a b c d", "", "B c D", "a b", "c b a", "a b", None),
        WHITESPACE_PATTERN,
    )
    abcd, empty, bcd, ab, cba, ab_duplicate, null = rows(
        *ngram_hashes(words.hashes(), words.bounds, 3)
    )
    assert (abcd[1:], ab, empty, null) == (bcd, ab_duplicate, [], [])
    assert len({*abcd, *ab, *cba}) == 4


@settings(deadline=None, max_examples=500)
@given(texts_strategy(EDGE_CASE_FRAGMENTS))
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    assert rows(*ENCODER.encode(make_string_array(*texts), 7)) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_full_cache_does_not_affect_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 4096)
    encoder = Encoder()
    for seed in range(20):
        text = prose(seed, 40).title()
        assert encoder.encode(make_string_array(text), 1)[0].tolist() == [
            *plain_ids(text),
            1,
        ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  Words,\n and more "
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert rows(*Encoder(path).encode(make_string_array(text, None), 0)) == [
        [*expected, 0],
        [0],
    ]

"""Word, symbol and repetition counts for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulometer.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix_hash,
    ranges,
    row_sums,
)
from haulometer.llm.words import Words, ngram_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalization. The texts must not be null."""
    chunks = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(chunks.flatten(), "")
    words = chunks.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        chunks.offsets.to_numpy()
    ]
    return Words(words.dictionary, words.indices.to_numpy(), offsets)


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute five counts per text, given its ``split_on_whitespace`` words. See ``quality.evaluate_quality``."""
    data, offsets = from_binary(words.vocabulary, "u1")
    symbol_counts = row_sums(
        np.isin(np.arange(256), list(SYMBOLS)).astype(np.int64)[data], offsets
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths[words.codes], words.bounds),
        "n_symbols": row_sums(symbol_counts[words.codes], words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_duplicate_ngrams(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_ids = lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    distinct_keys = np.unique(
        row_ids << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(row_ids, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_words_in_duplicate_ngrams(words: Words) -> np.ndarray:
    # Include the row id in each word's hash so that n-grams only match within the same text.
    row_ids = np.repeat(np.arange(len(words.counts)) + 1, words.counts)
    hashes, offsets = ngram_hashes(
        mix_hash(row_ids << 32 | words.codes), words.bounds, WINDOW_WORDS
    )
    sorted_hashes = np.sort(hashes)
    is_duplicate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = ranges(words.bounds[:-1], np.diff(offsets))[
        is_duplicate.to_numpy(zero_copy_only=False)
    ]
    in_duplicate_ngram = np.zeros(len(words.codes), np.int64)
    for position in range(WINDOW_WORDS):
        in_duplicate_ngram[starts + position] = 1
    return row_sums(in_duplicate_ngram, words.bounds)

"""Word splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass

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

# Word separator patterns in RE2 syntax. Each one also matches whitespace.
WHITESPACE_PATTERN = r"[\s\pZ\x{85}]+"
NON_LETTER_PATTERN = r"[^\pL\pM]+"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"

# One character, plus combining marks, from a script without spaces between words. Each is at least 3 bytes in UTF-8.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)
_UTF8_THREE_BYTE_LEAD = 0xE0

# Small enough for the working arrays to fit in the CPU cache.
_WORDS_PER_BATCH = 4096

_ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word in every text."""
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, stable across batches and processes, by summing (position, byte) hashes."""
    sums = np.empty(len(words), np.uint64)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        data, offsets = from_binary(words.slice(start, _WORDS_PER_BATCH), "u1")
        sums[start : start + _WORDS_PER_BATCH] = row_sums(
            mix_hash(ranges(1, np.diff(offsets)) << 8 | data), offsets
        )
    return mix_hash(sums)


def split_words(
    texts: pa.Array, separator_pattern: str, cut_unspaced: bool = False
) -> Words:
    """Lowercase the texts and split them on ``separator_pattern``. A null text has no words.

    With ``cut_unspaced``, each character of a script such as Chinese or Thai is treated as a separate word.
    Texts are first split on ASCII whitespace, so that the slower Unicode operations run once per distinct chunk.
    """
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_chunks = chunks.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded_chunks.dictionary)
    if (
        cut_unspaced
        and from_binary(lowercased, "u1")[0].max(initial=0) >= _UTF8_THREE_BYTE_LEAD
    ):
        lowercased = pc.replace_substring_regex(
            lowercased, _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    parts = pc.split_pattern_regex(lowercased, separator_pattern)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()

    chunk_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    codes = pa.ListArray.from_arrays(chunk_offsets, words.indices).take(
        encoded_chunks.indices
    )
    return Words(
        words.dictionary,
        codes.values.to_numpy(),
        codes.offsets.take(chunks.offsets).to_numpy(),
    )


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram in each text, in order, and the per-text offsets into those hashes.

    A text with fewer than ``ngram_size`` words yields a single n-gram of all its words; an empty text yields none.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.where(
        word_counts > 0, np.maximum(word_counts - ngram_size + 1, 1), 0
    )
    # Zero-pad each text so that a short text's n-gram does not include words from the next one.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], ngram_size - 1), 0)
    hashes = padded[: len(padded) - ngram_size + 1].copy()
    for shift in range(1, ngram_size):
        hashes *= _ORDER_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    starts = offsets[:-1] + np.arange(len(word_counts)) * (ngram_size - 1)
    return hashes[ranges(starts, ngram_counts)], lengths_to_offsets(ngram_counts)

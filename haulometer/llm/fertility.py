"""Fertility metrics from public tokenizers: characters per token, byte fallback rate and token entropy.

The vocabularies were trained on ordinary prose. Encoded data and numeric tables produce far more tokens than prose,
corrupted text triggers byte fallback, and repetitive text uses few distinct tokens.
"""

import os
import unicodedata
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from haulometer.llm.arrays import lengths_to_offsets, from_binary, ranges, to_binary
from haulometer.llm.tokenizer import ID_TYPE, WordCache
from haulometer.llm.words import Words

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Entropy is computed over windows of about this many tokens, so it does not depend on text length.
ENTROPY_WINDOW_TOKENS = 128

# BPE merging takes superlinear time, so longer words are encoded in chunks of this size.
CHUNK_CHARS = 256

# Pre-tokenization pattern for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A SentencePiece ``.model`` or ``.tiktoken`` rank file, read on the driver and parsed lazily on executors."""

    def __init__(self, path: str) -> None:
        if Path(path).suffix not in (".model", ".tiktoken"):
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
        self._is_ranks = Path(path).suffix == ".tiktoken"
        self._content = Path(path).read_bytes()

    def tokens_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, encoding each word as if preceded by a space."""
        ids, offsets = from_binary(
            self._cache.get(words.vocabulary, self._encode).take(words.codes), ID_TYPE
        )
        return ids, offsets[words.bounds]

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than complete characters."""
        if not self._is_ranks:
            return np.array(
                [
                    self._pieces.is_byte(token_id)
                    for token_id in range(len(self._pieces))
                ]
            )
        flags = np.zeros(self._ranks.n_vocab, bool)
        for token in self._ranks.token_byte_values():
            flags[self._ranks.encode_single_token(token)] = (
                token.decode(errors="ignore").encode() != token
            )
        return flags

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _ranks(self) -> Encoding:
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        return Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _encode(self, words: pa.Array) -> pa.Array:
        chunks = [
            word[i : i + CHUNK_CHARS]
            for word in words.to_pylist()
            for i in range(0, len(word), CHUNK_CHARS)
        ]
        if self._is_ranks:
            encoded = [self._ranks.encode_ordinary(f" {chunk}") for chunk in chunks]
        else:
            encoded = self._pieces.encode(chunks, num_threads=1)
        chunk_offsets = lengths_to_offsets(
            -(-pc.utf8_length(words).to_numpy() // CHUNK_CHARS)
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))[
            chunk_offsets
        ]
        return to_binary(np.fromiter(chain.from_iterable(encoded), ID_TYPE), offsets)


def load_default_vocabularies(folder: str | None = None) -> list[Vocabulary]:
    """Load ``DEFAULT_VOCABULARIES`` from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return [
        Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        for name in DEFAULT_VOCABULARIES
    ]


def measure_fertility(
    words: Words, word_chars: np.ndarray, vocabularies: Sequence[Vocabulary]
) -> dict[str, pa.Array]:
    """Compute ``METRICS`` for each text, averaged over the vocabularies. Texts without words get nulls."""
    sums = np.zeros((len(METRICS), len(word_chars)))
    for vocabulary in vocabularies:
        ids, offsets = vocabulary.tokens_of(words)
        n_tokens = np.maximum(np.diff(offsets), 1)
        n_fallbacks = np.diff(
            np.flatnonzero(vocabulary.is_fallback[ids]).searchsorted(offsets)
        )
        sums += [
            word_chars / n_tokens,
            n_fallbacks / n_tokens,
            _normalised_entropy(ids, offsets),
        ]
    return {
        name: pa.array(total / len(vocabularies), mask=word_chars == 0)
        for name, total in zip(METRICS, sums)
    }


def detect_dominant_scripts(words: Words) -> pa.Array:
    """Return each text's most common script (e.g. ``LATIN``) by each word's first letter; null if it has no letters."""
    letters = (
        pc.extract_regex(words.vocabulary, r"(?P<letter>\pL)")
        .flatten()[0]
        .dictionary_encode()
    )
    names = [
        unicodedata.name(letter, "UNNAMED").split()[0]
        for letter in letters.dictionary.to_pylist()
    ]
    scripts = [None, *sorted(set(names))]
    script_ids = np.array([*map(scripts.index, names), 0])[
        letters.indices.fill_null(len(names)).to_numpy()
    ]
    flat_indices = (
        np.repeat(np.arange(len(words.counts)) * len(scripts), words.counts)
        + script_ids[words.codes]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(scripts)
    ).reshape(-1, len(scripts))
    script_counts[:, 0] = 0
    return pa.array(scripts, pa.string()).take(script_counts.argmax(axis=1))


def _normalised_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's windowed token entropy as a fraction of the maximum, reached when no token repeats."""
    n_tokens = np.diff(offsets)
    n_windows = np.maximum(
        (n_tokens + ENTROPY_WINDOW_TOKENS // 2) // ENTROPY_WINDOW_TOKENS, 1
    )
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    window_sizes = (n_tokens[text_indices] + ranges(0, n_windows)) // n_windows[
        text_indices
    ]

    pairs, counts = np.unique(
        np.repeat(np.arange(len(window_sizes)), window_sizes) << 32 | ids,
        return_counts=True,
    )
    pairs = pairs[counts > 1]
    counts = counts[counts > 1]
    redundant_bits = np.bincount(
        text_indices[pairs >> 32], counts * np.log2(counts), len(n_tokens)
    )
    max_bits = np.bincount(
        text_indices, window_sizes * np.log2(np.maximum(window_sizes, 1))
    )
    return 1 - redundant_bits / np.maximum(max_bits, 1)

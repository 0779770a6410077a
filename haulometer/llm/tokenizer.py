"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulometer.llm.arrays import from_binary, to_binary
from haulometer.llm.words import hash_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Dtype of token ids packed into a binary column: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Holds about a million words per Python worker; the index uses the same amount of memory again. There is no
# eviction, because the words seen first tend to be the most frequent.
CACHE_BYTES = 24 << 20

# Latin-1 letters, which lowercase unambiguously, followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[[:punct:]]*)$"

_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's  Two\twords,\n12 MORE... Éléphant?! (well) o'clock' "


class Encoder:
    """A tokenizer that is loaded on the driver and broadcast, so that executors do not need the vocabulary file."""

    def __init__(self, path: str | None = None) -> None:
        """Load the vocabulary from ``path``, which defaults to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._by_word(texts) if self._works_by_word else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "WordCache":
        return WordCache()

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens with an end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(self.largest_id + 1, bool)
        for token, token_id in self._tokenizer.get_vocab().items() if suffix else ():
            is_word_end[token_id] = token.endswith(suffix)
        return is_word_end

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether the tokenizer ignores case and whitespace and splits off punctuation, as ``_by_word`` assumes."""
        probe = pa.array([_PROBE_TEXT])
        return self._ends_word.any() and np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary(self._encode_each(texts), ID_TYPE)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, tokenizing only cache misses. Several times faster than tokenizing whole texts."""
        chunks = pc.ascii_split_whitespace(texts)
        # A chunk is cheap to rebuild from its cached word, so only frequent chunks are worth caching.
        ids, chunk_offsets = from_binary(
            self._cache.get(chunks.flatten(), self._encode_chunks, min_count=3), ID_TYPE
        )
        return ids, chunk_offsets[chunks.offsets.to_numpy()]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode the lowercased word and its punctuation separately, as most new chunks contain a cached word."""
        letters, punctuation = pc.extract_regex(chunks, _PLAIN_WORD_PATTERN).flatten()
        return pc.binary_join_element_wise(
            self._cache.get(pc.utf8_lower(letters.fill_null("")), self._encode_words),
            self._cache.get(pc.coalesce(punctuation, chunks), self._encode_each),
            b"",
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the resulting ids at end-of-word tokens."""
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)],
            words.cast(pa.string()),
        )
        ids, _ = self._by_text(pc.binary_join(batches, " "))
        word_ends = 1 + np.flatnonzero(self._ends_word[ids])
        return (
            to_binary(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [
                np.array(encode([text])[0].ids, ID_TYPE).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )


class WordCache:
    """Words and their token ids, interleaved in a flat buffer that is far smaller than a dict and is read in bulk.

    Each hash table slot points to the last word inserted there. The first entry is the empty string.
    """

    def __init__(self) -> None:
        self._slots = np.frombuffer(bytearray(CACHE_BYTES // 2), np.int32)
        self._data = np.frombuffer(bytearray(CACHE_BYTES), np.uint8)
        self._bounds = np.frombuffer(bytearray(CACHE_BYTES // 2), np.int32)
        self._count = 2

    def get(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], pa.Array],
        min_count: int = 1,
    ) -> pa.Array:
        """Return each word's ids. Misses go to ``encode`` and are cached if they occur at least ``min_count`` times."""
        encoded = words.dictionary_encode()
        slots = hash_words(encoded.dictionary) % len(self._slots)
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        entry_indices = self._slots[slots]
        ids = entries.take(entry_indices + 1)
        is_miss = pc.not_equal(
            entries.take(entry_indices), encoded.dictionary.cast(pa.binary())
        )
        if is_miss.true_count:
            ids = pc.replace_with_mask(
                ids, is_miss, encode(encoded.dictionary.filter(is_miss))
            )
            to_cache = pc.and_(
                is_miss, np.bincount(encoded.indices.to_numpy()) >= min_count
            ).to_numpy(zero_copy_only=False)
            self._add(
                slots[to_cache],
                encoded.dictionary.filter(to_cache),
                ids.filter(to_cache),
            )
        return ids.take(encoded.indices)

    def _add(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = from_binary(
            pa.concat_arrays([words.cast(pa.binary()), ids]).take(interleaved_indices),
            "u1",
        )
        used_bytes = int(self._bounds[self._count])
        new_count = self._count + len(interleaved_indices)
        if used_bytes + len(data) <= len(self._data) and new_count < len(self._bounds):
            self._data[used_bytes : used_bytes + len(data)] = data
            self._bounds[self._count : new_count + 1] = used_bytes + offsets
            self._slots[slots] = np.arange(self._count, new_count, 2)
            self._count = new_count

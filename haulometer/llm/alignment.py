"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Sequence

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start position into this many low bits and its score into the high bits.
_START_BITS = 32
_MAX_CELLS_PER_ROW = 1 << 15


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return the best local alignment's score, passage start and passage end for each pair of word-hash sequences.

    Ties are broken by the earliest end position in the item.
    """
    results = np.zeros((3, len(items)), np.int64)
    # Batch pairs of similar length together, since each batch is padded to its longest sequence.
    pending = np.argsort(
        [-max(len(item), len(passage)) for item, passage in zip(items, passages)]
    )
    while len(pending):
        max_length = max(len(items[pending[0]]), len(passages[pending[0]]), 1)
        batch, pending = np.split(pending, [max(_MAX_CELLS_PER_ROW // max_length, 1)])
        results[:, batch] = _align_padded(
            _pad_sequences(items, batch, 0), _pad_sequences(passages, batch, 1)
        )
    return results


def _pad_sequences(
    sequences: Sequence[np.ndarray], indices: np.ndarray, pad_value: int
) -> np.ndarray:
    padded = np.full(
        (len(indices), max(len(sequences[index]) for index in indices)),
        pad_value,
        np.uint64,
    )
    for row, index in zip(padded, indices):
        row[: len(sequences[index])] = sequences[index]
    return padded


def _align_padded(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    positions = np.arange(passages.shape[1] + 1)
    cells = np.tile(positions, (len(items), 1))
    best, end = np.zeros((2, len(items)), np.int64)
    for words in items.T:
        diagonal = cells[:, :-1] + np.where(passages == words[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + gap), positions[1:]
        )
        # The gap penalty is linear, so the best score from the left reduces to a cumulative maximum.
        cells = np.maximum.accumulate(cells - gap * positions, axis=1) + gap * positions
        row_max = cells.max(axis=1)
        is_better = row_max >> _START_BITS > best >> _START_BITS
        best[is_better], end[is_better] = row_max[is_better], cells[is_better].argmax(
            axis=1
        )
    return best >> _START_BITS, best & (1 << _START_BITS) - 1, end

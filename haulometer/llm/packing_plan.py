"""Bin packing by linear grouping (de la Vega and Lueker, 1981), planned on a histogram of lengths.

Sequences with the same layout are planned together, so running time and plan size depend on the sequence
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9

# Maximum simplex pivots per size. Every basis is a feasible packing, so stopping early never drops a piece.
_PIVOTS_PER_SIZE = 50


class Layout(NamedTuple):
    """A layout shared by ``copies`` sequences: ``contents`` as (length, count) pairs, and unused capacity ``room``."""

    room: int
    copies: int
    contents: tuple[tuple[int, int], ...]


def plan_layouts(
    counts: np.ndarray, n_groups: int, small_threshold: float
) -> list[Layout]:
    """Pack ``counts[length]`` pieces of each length into sequences of capacity ``len(counts) - 1``.

    Pieces longer than ``small_threshold * capacity`` are rounded up to at most ``n_groups`` sizes. The configuration
    LP is solved for those sizes, and its slots are filled with actual lengths. Small pieces, along with the few left
    over from fractional configurations, are then packed with best-fit decreasing.
    """
    capacity = len(counts) - 1
    large_counts = np.where(
        np.arange(capacity + 1) > small_threshold * capacity, counts, 0
    )
    # Exclude full-length pieces: they cannot share a sequence, and grouping them would round shorter ones up to capacity.
    large_counts[capacity] = 0
    other_counts = counts - large_counts

    layouts = []
    for slots, copies in solve_configuration_lp(
        *round_up_lengths(large_counts, n_groups), capacity
    ):
        layouts += _fill_slots(slots, int(copies + _TOLERANCE), large_counts)
    return _best_fit_decreasing(layouts, other_counts + large_counts)


def round_up_lengths(
    counts: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sorted pieces into groups of equal cardinality and return each group's maximum length and demand."""
    cumulative_counts = np.cumsum(counts)
    group_ends = np.unique(
        -(-cumulative_counts[-1] * np.arange(1, n_groups + 1) // n_groups)
    )
    group_ends = group_ends[group_ends > 0]
    sizes = np.unique(np.searchsorted(cumulative_counts, group_ends))
    # Pieces equal to a group's maximum length need no rounding, even if they fall in the next group.
    return sizes, np.diff(cumulative_counts[sizes], prepend=0)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Minimize the sequences needed to meet the demands, returning (slot sizes, fractional sequence count) pairs.

    This is the configuration linear program, solved by column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        basis[
            :,
            candidates[
                np.argmin((inverse @ demands)[candidates] / direction[candidates])
            ],
        ] = entering
    configurations = [
        np.repeat(sizes, column.astype(int))[::-1].tolist() for column in basis.T
    ]
    return sorted(
        zip(configurations, np.linalg.solve(basis, demands).tolist()), reverse=True
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack: return the count of each size that maximizes total price within ``capacity``."""
    # Pad with -inf to handle the negative indices that occur when a size does not fit.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        best_value[capacities] = (best_value[capacities[:, None] - sizes] + prices).max(
            axis=1, initial=0
        )
    counts = np.zeros(len(sizes))
    free_space = capacity
    while best_value[free_space] > 0:
        best_index = np.argmax(best_value[free_space - sizes] + prices)
        counts[best_index] += 1
        free_space -= sizes[best_index]
    return counts


def _fill_slots(
    slots: list[int], copies: int, unassigned: np.ndarray
) -> Iterator[Layout]:
    """Fill ``copies`` of a configuration with actual lengths, decrementing ``unassigned`` in place.

    Each slot takes the longest piece that leaves space for the remaining slots. This recovers capacity lost to
    rounding and leaves only shorter pieces for later slots, so they still fit.
    """
    while copies > 0:
        free_space, selected, remaining = (
            len(unassigned) - 1,
            Counter(),
            unassigned.copy(),
        )
        for slot_index in range(len(slots)):
            candidates = np.flatnonzero(
                remaining[: free_space - sum(slots[slot_index + 1 :]) + 1]
            )
            if len(candidates):
                length = int(candidates[-1])
                selected[length] += 1
                remaining[length] -= 1
                free_space -= length
        if not selected:
            return
        n_filled = min(
            copies,
            *(
                int(unassigned[length]) // per_sequence
                for length, per_sequence in selected.items()
            )
        )
        unassigned -= n_filled * (unassigned - remaining)
        copies -= n_filled
        yield Layout(free_space, n_filled, tuple(selected.items()))


def _best_fit_decreasing(layouts: list[Layout], counts: np.ndarray) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, opening a new sequence if needed."""
    capacity = len(counts) - 1
    layouts = sorted(layouts)
    for length in np.flatnonzero(counts)[::-1].tolist():
        unassigned = int(counts[length])
        while unassigned:
            best_index = bisect_left(layouts, (length,))
            fits_existing = best_index < len(layouts)
            free_space, copies, contents = (
                layouts.pop(best_index) if fits_existing else (capacity, unassigned, ())
            )
            # Once a sequence receives a piece, it remains the best fit for this length until no more fit.
            per_sequence = min(free_space // length, unassigned)
            n_filled = min(copies, unassigned // per_sequence)
            insort(
                layouts,
                Layout(
                    free_space - per_sequence * length,
                    n_filled,
                    (*contents, (length, per_sequence)),
                ),
            )
            if fits_existing and n_filled < copies:
                insort(layouts, Layout(free_space, copies - n_filled, contents))
            unassigned -= n_filled * per_sequence
    return layouts

"""An adaptive radix tree over byte strings (after Leis, Kemper and Neumann, 2013).

Each node branches on one byte and stores its children in the smallest of four layouts that fits. Non-branching
paths are compressed: each node stores its depth and a reference to one key that passes through it.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any


class _SortedChildren:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel sorted array of byte labels."""

    __slots__ = ("capacity", "labels", "slots")

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.labels = bytearray()
        self.slots = []

    def place_of(self, byte: int) -> int:
        return self.labels.find(byte)

    def add(self, byte: int, child: "_Node") -> "_Layout":
        if len(self.slots) == self.capacity:
            return _copy_children(
                self, _SortedChildren(16) if self.capacity == 4 else _IndexedChildren()
            ).add(byte, child)
        index = bisect(self.labels, byte)
        self.labels.insert(index, byte)
        self.slots.insert(index, child)
        return self

    def items(self) -> Iterable[tuple[int, "_Node"]]:
        return zip(self.labels, self.slots)


class _IndexedChildren:
    """Node48 layout: up to 48 children, with a lookup table from byte to 1-based slot index."""

    __slots__ = ("places", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.places, self.slots = bytearray(256), []

    def place_of(self, byte: int) -> int:
        return self.places[byte] - 1

    def add(self, byte: int, child: "_Node") -> "_Layout":
        if len(self.slots) == self.capacity:
            return _copy_children(self, _DirectChildren()).add(byte, child)
        self.slots.append(child)
        self.places[byte] = len(self.slots)
        return self

    def items(self) -> Iterable[tuple[int, "_Node"]]:
        return (
            (byte, self.slots[index - 1])
            for byte, index in enumerate(self.places)
            if index
        )


class _DirectChildren:
    """Node256 layout: one slot per byte value."""

    __slots__ = ("slots",)
    capacity = 256

    def __init__(self) -> None:
        self.slots = [None] * self.capacity

    def place_of(self, byte: int) -> int:
        return byte if self.slots[byte] else -1

    def add(self, byte: int, child: "_Node") -> "_Layout":
        self.slots[byte] = child
        return self

    def items(self) -> Iterable[tuple[int, "_Node"]]:
        return ((byte, child) for byte, child in enumerate(self.slots) if child)


_Layout = _SortedChildren | _IndexedChildren | _DirectChildren


def _copy_children(source: _Layout, target: _Layout) -> _Layout:
    for byte, child in source.items():
        target.add(byte, child)
    return target


@dataclass(slots=True)
class _Node:
    """Node for the prefix ``key[:depth]``. ``value`` is set if that prefix was inserted; leaves have no layout."""

    key: bytes
    depth: int
    value: Any = None
    children: _Layout | None = None

    def adopt(self, child: "_Node") -> "_Node":
        self.children = (self.children or _SortedChildren(4)).add(
            child.key[self.depth], child
        )
        return child


class RadixTree:
    """A mapping from byte-string keys to non-None values. One key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = _Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        """Insert a key, or replace its value if it already exists."""
        node = self.root
        while node.depth < len(key):
            index = node.children.place_of(key[node.depth]) if node.children else -1
            if index < 0:
                node = node.adopt(_Node(key, len(key)))
                break
            slots = node.children.slots
            child = slots[index]
            common_prefix_len = _first_difference(
                key, child.key, node.depth, min(child.depth, len(key))
            )
            if common_prefix_len < child.depth:
                slots[index] = _Node(key, common_prefix_len)
                slots[index].adopt(child)
            node = slots[index]
        node.value = value

    def prefixes(self, width: int) -> Iterator[tuple[bytes, int, Any]]:
        """Yield each distinct prefix whose length is a positive multiple of ``width`` bytes, in ascending order.

        Each tuple holds a key with that prefix, the prefix length, and its value (None unless it is itself a key).
        Branches between multiples of ``width`` yield nothing; a compressed path yields one prefix per multiple spanned.
        """
        stack = [(self.root, 0)]
        while stack:
            node, parent_depth = stack.pop()
            for length in range(
                parent_depth - parent_depth % width + width, node.depth + 1, width
            ):
                yield node.key, length, node.value if length == node.depth else None
            if node.children:
                stack += reversed(
                    [(child, node.depth) for _, child in node.children.items()]
                )


def _first_difference(left: bytes, right: bytes, start: int, stop: int) -> int:
    """Return the first index in ``[start, stop)`` where the keys differ, or ``stop`` if there is none."""
    difference = int.from_bytes(left[start:stop], "big") ^ int.from_bytes(
        right[start:stop], "big"
    )
    return stop - (difference.bit_length() + 7) // 8

"""Array and regex column helpers with no built-in Spark equivalent. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative ints, with a leading 0.

    Appending to an array copies it, so long arrays are scanned in blocks, followed by a scan of the block totals.
    """

    def scan(block: Column) -> Column:
        initial = array(lit(0)).cast("array<int>")
        return aggregate(
            block,
            initial,
            lambda acc, value: array_append(acc, combine(_last(acc), value)),
        )

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK))
        return transform(
            starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefix(prefix: Column, index: Column) -> Column:
            block_values = F.slice(
                coalesce(get(blocks, index), array(lit(0))), 2, _SCAN_BLOCK
            )
            return transform(block_values, lambda value: combine(prefix, value))

        return array_prepend(
            flatten(transform(scan(transform(blocks, _last)), apply_prefix)), 0
        )

    return let(let(values, scan_blocks), merge_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as (``value``, ``start``, ``end``) structs.

    Offsets are zero-based and counted in code points; ``end`` is exclusive.
    """

    def add_offsets(values: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: F.length(concat_ws("", gap, value)),
        )

        def build_match(ends: Column, value: Column, index: Column) -> Column:
            end = ends[index + 1]
            return struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            )

        ends = when(
            size(values) > 0, prefix_scan(lengths, lambda acc, length: acc + length)
        )
        return let(
            ends,
            lambda ends: transform(
                values, lambda value, index: build_match(ends, value, index)
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _last(values: Column) -> Column:
    return element_at(values, -1)

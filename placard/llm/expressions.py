"""Helpers for operators implemented purely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or maximum of an array of non-negative integers, starting from 0.

    Appending to an array copies it, so ``combine`` is applied within blocks first and then across them.
    """

    def scan(array: Column) -> Column:
        def append_prefix(acc: Column, value: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), value)))

        return aggregate(array, F.array(lit(0)), append_prefix)

    def scan_blocks(array: Column) -> Column:
        block_indices = indices(ceil(size(array) / _SCAN_BLOCK_SIZE).cast("int"))
        return transform(
            block_indices,
            lambda i: scan(F.slice(array, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefix(block: Column, prefix: Column) -> Column:
            return transform(
                F.slice(block, 1, size(block) - 1), lambda value: combine(prefix, value)
            )

        block_prefixes = scan(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(
            zip_with(blocks, F.slice(block_prefixes, 1, size(blocks)), apply_prefix)
        )

    return let(let(values, scan_blocks), merge_blocks)

"""Column expressions for row-level array operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each array element and return the sum as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the input is processed in blocks to avoid quadratic time.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) + x))

        return aggregate(values, array(initial), append_sum)

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(blocks, lambda block: total(block).cast("int"))
        offsets = F.slice(scan(block_sums, lit(0)), 1, size(blocks))
        return zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _BLOCK_SIZE),
        )

    return flatten(bind(bind(numbers, split_into_blocks), scan_blocks))

"""Bitmap helpers for counting distinct integers with a regular aggregate.

Group by :func:`block_index` and apply ``bit_or`` to :func:`bit_mask`. Unlike a distinct count, this
pre-aggregates rows before the shuffle. It works best when the values are densely packed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    floor,
    lit,
    pmod,
    xxhash64,
)

# Use half a bigint so that arithmetic on a block's bitmap never overflows.
BITS_PER_BLOCK = 32


def block_index(value: Column) -> Column:
    """Return the index of the bitmap block that contains the value's bit."""
    return floor(value / BITS_PER_BLOCK).alias("block")


def bit_mask(value: Column, bits: int = BITS_PER_BLOCK) -> Column:
    """Return the single-bit mask for the value within its block."""
    offset = pmod(value, lit(bits)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def distinct_count_lower_bound(value: Column) -> Column:
    """Return an aggregate that gives a lower bound on the distinct count, capped at 64."""
    return bit_count(bit_or(bit_mask(xxhash64(value), bits=64)))

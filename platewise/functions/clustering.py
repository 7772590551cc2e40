"""A sort key that keeps rows close in several columns at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each column is cut into 2 to the power of this many ranges.
BITS = 10


def bucket_of(value: Column, largest: int | None) -> Column:
    """The range, from 0 to 2^BITS - 1, in which a whole number from 0 to ``largest`` lies."""
    return F.floor(value.cast("bigint") * F.lit(2**BITS) / F.lit((largest or 0) + 1)).cast("bigint")


def interleaved(*buckets: Column) -> Column:
    """One number made of the bits of all buckets in turn, the highest bits first (a Z-order curve).

    Rows sorted by it form blocks that are narrow in every column, whereas an ordinary sort
    is narrow in its first column only.
    """
    many = len(buckets)
    bits = [
        F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * many + many - 1 - i)
        for i, bucket in enumerate(buckets)
        for bit in range(BITS)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)

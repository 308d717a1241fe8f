"""Membership tests on large sets of small integers, without a join or a long IN list in the plan."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import getbit, lit, shiftright, split


def is_in_bitmap(value: Column, members: Iterable[int], max_value: int) -> Column:
    """Check whether an integer between 0 and `max_value` is in `members`, using a bitmap lookup."""
    words = [0] * (max_value // 32 + 1)
    for member in members:
        words[member // 32] |= 1 << member % 32
    bitmap = split(lit(",".join(map(str, words))), ",").cast("array<bigint>")
    return getbit(bitmap[shiftright(value, 5)], value % 32) == 1

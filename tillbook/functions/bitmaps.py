"""Exact, mergeable bitmaps of 64-bit integers, stored as rows of a ``word`` index and its ``bits``.

Each word covers 64 consecutive integers. Unions use ``bit_or`` per word and distinct counts use
``bit_count``; both support map-side aggregation and codegen. Tills number their orders
sequentially, so a store day needs few words. Spark's built-in bitmaps take 4 KB even for one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.amounts import as_column


def bitmap_word_index(number: Column | str) -> Column:
    return F.shiftright(as_column(number).cast("long"), 6).alias("word")


def bitmap_word_agg(number: Column | str, where: Column | None = None) -> Column:
    """Aggregate numbers that share a word index into a bitmask; 0 if there are none."""
    bit_position = as_column(number).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    return F.zeroifnull(F.bit_or(mask if where is None else F.when(where, mask)))


def bitmap_cardinality(bits: Column | str) -> Column:
    """Count the set bits across rows. Each row must have a distinct word index."""
    return F.sum(F.bit_count(bits))

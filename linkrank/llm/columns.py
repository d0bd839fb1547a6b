"""Column helpers shared by the operators that run on built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE, -1), lambda w: w != "")


def _prefix_sums(numbers: Column) -> Column:
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(numbers, start, lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_total(numbers: Column) -> Column:
    """Sums before each element of an array of longs, and after the last one.

    Works in blocks, so that an array of a million elements does not copy its
    whole result once per element.
    """
    def in_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, n: s + n))
        return let(_prefix_sums(totals), lambda offsets: F.concat(
            F.flatten(F.transform(blocks, lambda b, i: F.transform(
                F.slice(_prefix_sums(b), F.lit(1), F.size(b)), lambda s: s + offsets[i]))),
            F.array(F.element_at(offsets, -1))))

    count = F.size(numbers)
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(_BLOCK)),
                         lambda at: F.slice(numbers, at + 1, F.lit(_BLOCK)))
    return let(blocks, in_blocks)

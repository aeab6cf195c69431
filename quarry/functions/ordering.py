"""Orderings that treat nulls as larger than every value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MISSING = 1 << 31  # one more than the largest code


def packed_codes(first: str, second: str) -> Column:
    """Two non-negative int codes in one number that sorts by them in turn, nulls last.

    The minimum of a number needs no sort, unlike that of a struct: it is
    hashed and combined on the map side.
    """
    high, low = (F.coalesce(F.col(c).cast("bigint"), F.lit(_MISSING)) for c in (first, second))
    return F.shiftleft(high - _MISSING, 32) + low


def unpacked_codes(packed: Column) -> tuple[Column, Column]:
    """The two codes of ``packed_codes``, nulls restored."""
    parts = F.shiftright(packed, 32) + _MISSING, packed.bitwiseAND(F.lit(0xFFFFFFFF))
    return tuple(F.when(p != _MISSING, p).cast("int") for p in parts)

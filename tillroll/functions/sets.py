"""Enumerate subsets of a small array using bitmasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subset_masks(array_col: str, proper: bool = False) -> Column:
    """Return a bitmask for each non-empty subset of an array, excluding the full set if ``proper`` is true."""
    return F.expr(
        f"sequence(1L, shiftleft(1L, size({array_col})) - {2 if proper else 1}, 1L)"
    )


def subset(array_col: str, mask_col: str) -> Column:
    """Return the array elements selected by a bitmask, preserving order."""
    return F.expr(
        f"filter({array_col}, (element, place) -> getbit({mask_col}, place) = 1)"
    )

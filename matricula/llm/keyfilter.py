"""A bit set of fixed size that tells which keys may be in a large DataFrame.

It lets a scan leave out most rows that a following join would drop, before they are
shuffled.  The set takes 8 MB however many keys there are; when it fills up, it lets more rows
pass, and the join still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The bit set of a column of integer keys, by their low bits."""
    words = (
        keys.selectExpr(f"{column} & {(1 << BITS) - 1} AS place")
        .groupBy(F.expr("shiftright(place, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of some 64-bit keys may be in the set; those that are always pass."""
    place = keys.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) > 0

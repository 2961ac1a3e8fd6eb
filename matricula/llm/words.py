"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes that are not ASCII white space.  Texts arrive as Arrow string
columns, so no Python string is made per word: one pass over the column's bytes finds the
words and hashes them.  Batches are cut into slices of a few megabytes, which bounds the
memory of the intermediate arrays by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_RADIX = 0x9E3779B97F4A7C15
_INVERSE_RADIX = pow(_RADIX, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a slice of texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[_WHITE] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


class _Powers:
    """Powers of an odd radix and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_RADIX, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE_RADIX, size, 1 << 64))])
        return self.up, self.down


_POWERS = _Powers()


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets)`` of about ``most`` bytes."""
    if not len(column):
        return
    data, offsets = string_bytes(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of texts that lie end to end in ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~_WHITE[data]
    opens = np.ones(n + 1, bool)
    opens[1:n] = ~solid[:-1]
    opens[offsets] = True
    starts = np.flatnonzero(solid & opens[:-1])
    ends = np.flatnonzero(solid & np.append(~solid[1:], True) | solid & opens[1:]) + 1
    up, down = _POWERS.reach(n)
    if len(starts):
        hashes = np.add.reduceat(_CODES[fold_case][data] * up[:n], starts) * down[starts]
        hashes = mix(hashes)
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def runs(keys: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive keys within one text, and where they start.

    Runs never cross the ``bounds`` between texts.
    """
    n = len(keys)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(np.arange(n) + length <= last)
    return stretches(keys, at, at + length), at


def stretches(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the sequences ``keys[starts[i]:ends[i]]``, wherever they lie."""
    n = len(keys)
    up, down = _POWERS.reach(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(keys * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])

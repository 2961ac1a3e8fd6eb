"""Fast similarity sketches: MinHash signatures that need few hashes for each element.

Every round hashes all elements of a set into the bins of its signature; a bin keeps the
smallest value of the first round that reached it.  Two sets agree in a coordinate with a
probability equal to their Jaccard similarity.  After ``bins`` ordinary rounds, round
``bins + j`` sends every element to bin ``j``, so each coordinate is filled for certain, and
the shared rounds keep the number of agreeing coordinates concentrated around its mean.
"""

from __future__ import annotations

import numpy as np

from matricula.llm.words import mix

_SEEDS = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(elements: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Signatures ``(sets, bins)`` of the sets ``elements[bounds[i]:bounds[i + 1]]``.

    Repeated elements don't change a signature.  An empty set keeps the largest value in
    every coordinate.
    """
    sets = len(bounds) - 1
    out = np.full(sets * bins, _EMPTY)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(sets), sizes)
    for turn in range(2 * bins):
        if not len(owner):
            break
        h = (elements ^ _SEEDS[turn]) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
        if turn < bins:
            column = ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            column = turn - bins
        # The round is the high part, so that a bin keeps what its first round brought.
        value = (np.uint64(turn) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, owner * bins + column, value)
        open_sets = (out.reshape(sets, bins) == _EMPTY).any(axis=1)
        keep = open_sets[owner]
        if not keep.all():
            owner, elements = owner[keep], elements[keep]
    return out.reshape(sets, bins)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` coordinates; equal only for equal bands at the same place."""
    sets, bins = signatures.shape
    bands = bins // rows
    keys = np.tile(_SEEDS[:bands], (sets, 1))
    for r in range(rows):
        keys = mix(keys ^ signatures[:, r:bands * rows:rows]) + np.uint64(r + 1)
    return keys

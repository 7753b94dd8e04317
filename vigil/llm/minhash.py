"""SuperMinHash signatures and their bands.

Every shingle draws a random permutation of the signature's slots, one slot at a time: the
slot drawn at step j gets a value between j and j + 1 if that is its lowest so far. So a slot's
values from different shingles are spread evenly, which gives estimates of lower variance
than independent hashes, and a text is finished at the first step after which every slot is
filled: a long text takes one or two.
"""

from __future__ import annotations

import numpy as np

from vigil.llm.words import mix

BANDS, ROWS = 40, 6
"""Sets of similarity 0.8 agree on no band with a chance of 6 in a million, of 0.85 with 1 in 100 million."""

SLOTS = BANDS * ROWS
_EMPTY = np.uint64(2**64 - 1)


def signatures(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """One row of SLOTS values for each of ``n`` sets, given their distinct elements and owners."""
    out = np.full((n, SLOTS), _EMPTY)
    flat = out.reshape(-1)
    drawn: list[np.ndarray] = []
    for step in range(SLOTS):
        if not len(hashes):
            break
        random = mix(hashes + np.uint64((2 * step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = step + ((random & np.uint64(0xFFFFF)) * np.uint64(SLOTS - step) >> np.uint64(20)).astype(np.int64)
        slot = place
        for earlier in range(step - 1, -1, -1):  # what earlier swaps moved to this place
            slot = np.where(drawn[earlier] == slot, earlier, slot)
        np.minimum.at(flat, owners * SLOTS + slot, (random >> np.uint64(20)) | np.uint64(step << 44))
        drawn.append(place)
        going = (out == _EMPTY).any(axis=1)[owners]
        if not going.all():
            hashes, owners, drawn = hashes[going], owners[going], [d[going] for d in drawn]
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signature[:, row::ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))

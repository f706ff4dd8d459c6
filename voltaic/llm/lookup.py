"""A read-only table from 64-bit keys to numbers, for looking up whole arrays."""

from __future__ import annotations

import numpy as np

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class Lookup:
    """Finds the values of keys in a few vectorised steps.

    Each round has about four places for each key still left, and keeps the keys
    that have a place to themselves; the others go on to the next.  After the
    last round the few keys left lie in a sorted array.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys, self.rounds = keys.view(np.uint64), []
        for factor in FACTORS:
            bits = max(4, int(4 * len(keys)).bit_length())
            place = (keys * factor) >> np.uint64(64 - bits)
            alone = (np.bincount(place.astype(np.int64), minlength=1 << bits) == 1)[place]
            held, found = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan, values.dtype)
            held[place[alone]], found[place[alone]] = keys[alone], values[alone]
            self.rounds.append((factor, np.uint64(64 - bits), held, found))
            keys, values = keys[~alone], values[~alone]
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN where there is none."""
        keys = keys.view(np.uint64)
        factor, shift, held, found = self.rounds[0]
        place = (keys * factor) >> shift
        out = np.where(held[place] == keys, found[place], np.nan)
        left = np.flatnonzero(np.isnan(out))
        for factor, shift, held, found in self.rounds[1:]:
            place = (keys[left] * factor) >> shift
            out[left] = np.where(held[place] == keys[left], found[place], np.nan)
            left = left[np.isnan(out[left])]
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys[left]), len(self.keys) - 1)
            out[left] = np.where(self.keys[at] == keys[left], self.values[at], np.nan)
        return out

"""Sets of hashed word shingles and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted hashes of all runs of ``words`` words in a text.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words has one run, all of it; one without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, each.size)
    runs = each[:each.size - words + 1]
    for k in range(1, words):
        runs = runs * _STEP + each[k:each.size - words + 1 + k]
    return np.unique(_mixed(runs))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """For each of several hash functions the least value over the set, cut to 32 bits."""
    keys = _mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * _STEP)
    out = np.empty(coordinates, np.uint32)
    for i in range(coordinates):
        x = (shingles ^ keys[2 * i]) * (keys[2 * i + 1] | np.uint64(1))
        out[i] = (x ^ (x >> np.uint64(29))).min() >> np.uint64(32) if x.size else 0
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    least, most = sorted((a.size, b.size))
    if 100 * least < percent * most or not least:
        return False
    shared = a.size + b.size - np.union1d(a, b).size
    return 100 * shared >= percent * (a.size + b.size - shared)

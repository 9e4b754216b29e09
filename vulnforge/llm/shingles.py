"""Words and word shingles of a text as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text of fewer words than a shingle has its whole word sequence as
its one shingle; a text without words (or a missing text) has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20_117)
_BYTE_CODES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _rng.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WIDTH_CODES = _rng.integers(0, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_BASE_INVERSE, 1 << 16)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n = len(raw)
    _Powers.reach(n + 1)
    inside = np.zeros(n + 2, dtype=bool)
    np.take(_IS_WORD, raw, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _Powers.up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted signed 64-bit integers."""
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, dtype=np.int64)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, _WIDTH_CODES[width], dtype=np.uint64)
    for k in range(width):
        total += words[k : k + n] * _PLACE_CODES[k]
    found = np.sort(mix(total).view(np.int64))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]

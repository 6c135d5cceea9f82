"""Hashed word shingles of texts, computed over whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers_of: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, kept for the next batch."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        known = np.full(n + n // 4, base, dtype=np.uint64)
        known[:1] = 1
        _powers_of[base] = known = np.multiply.accumulate(known)
    return known[:n]


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` gives the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_STEP, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[begins]) * _powers(_BACK, len(sums))[begins]


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """:func:`span_hashes` of every stretch of ``length`` bytes."""
    return (sums[length:] - sums[:-length]) * _powers(_BACK, len(sums))[:len(sums) - length]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Words are parted by ASCII white space and compared with A-Z lower-cased.  A
    text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    # A space after each text ends its last word; bytes.lower() changes A-Z only.
    coded = [t.encode().lower() + b" " if t else b" " for t in texts]
    data = np.frombuffer(b"".join(coded), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.diff(np.r_[True, space].astype(np.int8))
    begins, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    word = mix(span_hashes(prefix_sums(data), begins, ends) + (ends - begins).astype(np.uint64))
    reach = np.cumsum(np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)))
    last = np.searchsorted(begins, reach)
    first = 0
    rolled = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled = mix(rolled + word[i:i + len(rolled)] + np.uint64(i))
    for stop in last:
        if stop - first >= words:
            yield np.unique(rolled[first:stop - words + 1])
        elif stop > first:
            whole = np.full(1, stop - first, dtype=np.uint64)
            for i in range(first, stop):
                whole = mix(whole + word[i:i + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
        first = stop

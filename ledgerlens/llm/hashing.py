"""Vectorised 64-bit hashes of words, word runs and byte windows, for use inside tasks.

Every function takes one text as bytes and works on whole numpy arrays. Sums of
``value[byte] * BASE**position`` wrap modulo 2**64, so the hash of any stretch is
the difference of two prefix sums, moved back to position 0 by the inverse power.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_607)
BASE = int(_RANDOM.integers(1 << 62, dtype=np.uint64)) * 2 + 1
#: One random 64-bit value per byte, for case-sensitive hashes of raw bytes.
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: White space is 0x20 and 0x09 to 0x0D; no other byte ends a word.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but letters and digits ends a word; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n``; kept and grown by doubling."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        steps = np.full(size, BASE, np.uint64)
        back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(raw: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Prefix sums of the positioned byte values: entry i covers the first i bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * powers(len(raw))[0], out=sums[1:])
    return sums


def word_hashes(text: bytes, ends_word: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One hash per word of the text, in order; A-Z count as a-z."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(ends_word[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, stops = edges[0::2], edges[1::2]
    sums = prefix_sums(raw, FOLDED_VALUES)
    return mix((sums[stops] - sums[starts]) * powers(len(raw))[1][starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` words in a row; fewer words make one shorter shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total + np.uint64(size)))


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` bytes in a row, by start."""
    n = len(sums) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[size:] - sums[:-size]) * powers(len(sums))[1][:n])

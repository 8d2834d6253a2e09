"""Words and word shingles of a text as 64-bit hashes, computed for a whole text at once.

A word's hash is a polynomial of its bytes modulo 2**64, read off running
sums over the text, then mixed. Texts are UTF-8.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def byte_codes(separators: bytes) -> np.ndarray:
    """One random odd number per byte value, 0 for separators; A-Z read as a-z."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def word_hashes(text: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end byte of every maximal run of bytes that are not separators."""
    values = codes[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total * MULTIPLIER + words[k : k + count])
    return total

"""Words, word shingles and their 64-bit hashes, computed on whole arrays.

Texts are UTF-8 bytes. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return; only A-Z are lower-cased.
"""

from __future__ import annotations

import re
import string

import numpy as np

_seed = np.random.default_rng(20240)
_BYTE_CODE = _seed.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z hash like a-z
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
# the same beyond ASCII: Latin, general, ideographic and full-width punctuation
_WIDE_MARK = re.compile(
    rb"\xc2[\xa1\xa7\xab\xb6\xb7\xbb\xbf]|\xe2\x80[\x90-\xbf]|\xe3\x80[\x81-\x83\x88-\x91]|\xef\xbc[\x81-\x8f\x9a-\x9f]")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_FACTOR = _seed.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
    """One 64-bit hash for each word; equal words hash equally in any text."""
    if starts is None:
        starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[np.frombuffer(text, np.uint8)] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def bare_word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words without punctuation at their edges; a word of nothing else stays whole."""
    if not text.isascii():
        text = _WIDE_MARK.sub(lambda m: b"." * len(m[0]), text)
    starts, ends = word_spans(text)
    inner = np.flatnonzero(~_IS_MARK[np.frombuffer(text, np.uint8)])
    if not len(starts) or not len(inner):
        return word_hashes(text, starts, ends)
    first = inner[np.minimum(np.searchsorted(inner, starts), len(inner) - 1)]
    last = inner[np.maximum(np.searchsorted(inner, ends) - 1, 0)] + 1
    bare = (first >= starts) & (first < ends)
    return word_hashes(text, np.where(bare, first, starts), np.where(bare, last, ends))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out += hashes[i : len(hashes) - n + 1 + i] * _WORD_FACTOR[i]
    return mix(out)


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty without words."""
    return np.unique(shingles(word_hashes(text or b""), n))

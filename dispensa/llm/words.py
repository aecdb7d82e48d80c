"""Hashes of words and of word n-grams, computed for a whole text at once.

A word's hash is a polynomial over its bytes: the sum of a random value for each byte times
a power for its place.  Sums over the whole text with running powers, divided by the power
at each word's start, give all words in a few array operations.
"""

from __future__ import annotations

import numpy as np

NGRAM = 5
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(_BASE)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)

BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Random values of the bytes; capitals A to Z have those of the small letters.
BYTE_VALUES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[BLANK] = 0


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, _BLOCK), self.base)
            steps[0] = 1
            self.known = np.cumprod(steps)
        return self.known[:n]


_powers, _inverse = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))


def bytes_of(text: str | None) -> np.ndarray:
    """The text's bytes in UTF-8."""
    return np.frombuffer((text or "").encode(), np.uint8)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others; changes the given array."""
    hashes ^= hashes >> np.uint64(31)
    hashes *= _FINISH
    hashes ^= hashes >> np.uint64(29)
    return hashes


def polynomial_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of `values`, from one start to the next; trailing zeros don't count."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, base + _BLOCK)))
        end = starts[stop] if stop < len(starts) else len(values)
        places = starts[at:stop] - base
        np.add.reduceat(values[base:end] * _powers(end - base), places, out=out[at:stop])
        out[at:stop] *= _inverse(int(places[-1]) + 1)[places]
        at = stop
    return mixed(out)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where each run of anything but ASCII white space starts."""
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] > blank[1:]) + 1
    return starts if not len(data) or blank[0] else np.concatenate(([0], starts))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word: a run of anything but ASCII white space, A to Z in either case alike."""
    data = bytes_of(text)
    return polynomial_hashes(BYTE_VALUES[data], word_starts(data))


def ngram_hashes(words: np.ndarray, n: int = NGRAM) -> np.ndarray:
    """One hash per `n` consecutive words; a shorter text is a single n-gram, an empty one has none."""
    if not len(words):
        return words
    n = min(n, len(words))
    size = len(words) - n + 1
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total *= _MULTIPLIER
        total += words[k : k + size]
    return mixed(total)

"""Word shingles of many texts at once, as 64-bit hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from candlebridge.llm.grams import padded_bytes

_rng = np.random.default_rng(20)
#: A random number per byte; white space has none.
_EXACT = _rng.integers(1, 1 << 63, 256, dtype="u8")
_EXACT[[9, 10, 11, 12, 13, 32]] = 0
#: The same, but A-Z share the numbers of a-z.
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of ``x`` over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype="u8")


def word_spans(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words: their hashes, the first word of each text (plus the end), the bytes, and where each word begins and ends there.

    ``fold`` reads A-Z as lower case.
    """
    data, bounds = padded_bytes(texts)
    value = (_FOLDED if fold else _EXACT)[data]
    inside = value > 0
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(begins):
        return np.zeros(0, "u8"), np.zeros(len(bounds), "i8"), data, begins, begins
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # Each byte is weighted by its place in its word; white space adds nothing.
    place = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(data)]])))
    longest = int((ends - begins).max())
    value *= _powers(_BASE, longest + 1)[np.minimum(place, longest)]
    return mixed(np.add.reduceat(value, begins)), np.searchsorted(begins, bounds), data, begins, ends


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the first word of each text (plus the end); see ``word_spans``."""
    return word_spans(texts, fold)[:2]


def shingle_hashes(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The hashes of each text's runs of ``words`` words, in order, with repeats.

    A shorter text has one shingle, its whole sequence; one without words has none.
    """
    hashes, first = word_hashes(texts)
    powers = _powers(_STEP, words)
    runs = np.zeros(max(len(hashes) - words + 1, 0), "u8")
    for k in range(words):
        runs += hashes[k : k + len(runs)] * powers[k]
    runs = mixed(runs)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            yield runs[a : b - words + 1]
        elif b > a:
            yield mixed((hashes[a:b] * powers[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]

"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes (null as empty), about ``most`` bytes at a time, with the first one's position."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text if isinstance(text, bytes) else (text or "").encode("utf-8"))
        size += len(held[-1])
        if size >= most:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    at = np.flatnonzero(inside)
    lengths = np.diff(np.searchsorted(at, starts), append=len(at))
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    return mix(np.add.reduceat(_BYTE[data[at]] * powers[place], np.cumsum(lengths) - lengths)), counts


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after another, and the size of each set.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle has one: all its words. A text without words has none.
    """
    words, counts = _word_hashes(texts)
    padded = np.concatenate((words, np.zeros(WORDS - 1, np.uint64)))
    whole = mix(sum(padded[j:len(words) + j] * _PLACE[j] for j in range(WORDS)))
    sets, first = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            found = np.sort(whole[first:first + n - WORDS + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif n:
            sets.append(mix((words[first:first + n] * _PLACE[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(words[:0])
        first += n
    return np.concatenate(sets), np.array([len(s) for s in sets])

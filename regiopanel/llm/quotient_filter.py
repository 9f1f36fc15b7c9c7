"""Counting quotient filters: compact, lossless counters of n-grams of 64-bit word ids.

An n-gram is permuted invertibly so that its first 64 bits are spread evenly. Their leading bits, the
quotient, are not stored: entries are sorted, and each occupied quotient only keeps the length of its
run. All other bits are the remainder and are kept in full, so every n-gram can be read back exactly.
The leading bits of the quotient also say which shard counts the n-gram. Filters of one shard merge
into a filter of the same kind by merging their sorted entries.
"""

from __future__ import annotations

import numpy as np

from regiopanel.llm.shingles import mix

#: Counts from this one on are stored beside the one-byte counters.
LARGE = 255


def _spread(grams: np.ndarray) -> np.ndarray:
    """A hash of all words but the first; it is added to the first word, which keeps the permutation invertible."""
    total = np.zeros(len(grams), np.uint64)
    for j in range(1, grams.shape[1]):
        total = mix(total + grams[:, j] + np.uint64(j))
    return total


def permute(grams: np.ndarray) -> np.ndarray:
    """``grams`` (one row each) with evenly spread first values."""
    out = grams.copy()
    out[:, 0] += _spread(grams)
    return out


def restore(keys: np.ndarray) -> np.ndarray:
    """The n-grams behind permuted ``keys``."""
    out = keys.copy()
    out[:, 0] -= _spread(keys)
    return out


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts; sorted runs in the input are merged."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")
    found = keys[order]
    same_lead = found[1:, 0] == found[:-1, 0]
    if (same_lead & (found[1:] != found[:-1]).any(axis=1)).any():  # different n-grams with one leading value
        order = np.lexsort(keys.T[::-1])
        found = keys[order]
    first = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]).any(axis=1))))
    return found[first], np.add.reduceat(counts[order], first)


def quotient_bits(shard_bits: int) -> int:
    """Whole bytes, and at least six bits more than say the shard."""
    return 8 * -(-(shard_bits + 6) // 8)


def pack(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> list[tuple[int, bytes]]:
    """Sorted keys and their counts as one filter per shard: (shard, bytes)."""
    q = quotient_bits(shard_bits)
    quotients = keys[:, 0] >> np.uint64(64 - q)
    shards = quotients >> np.uint64(q - shard_bits)
    bounds = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1], [True]))) if len(keys) else []
    remainders = np.hstack([np.ascontiguousarray(keys[:, [0]], ">u8").view(np.uint8)[:, q // 8:],
                            np.ascontiguousarray(keys[:, 1:], ">u8").view(np.uint8)]) if len(keys) else None
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside = (quotients[a:b] & np.uint64((1 << (q - shard_bits)) - 1)).astype(np.uint16)
        occupied = np.flatnonzero(np.concatenate(([True], inside[1:] != inside[:-1])))
        runs = np.diff(occupied, append=b - a).astype(np.uint32)
        small = np.minimum(counts[a:b], LARGE).astype(np.uint8)
        large = counts[a:b][small == LARGE].astype(np.uint64)
        head = np.array([b - a, len(runs), len(large)], np.uint64)
        parts = (head, inside[occupied], runs, remainders[a:b], small, large)
        out.append((int(shards[a]), b"".join(p.tobytes() for p in parts)))
    return out


def unpack(shard: int, data: bytes, words: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of ``words`` values each, and their counts."""
    q = quotient_bits(shard_bits)
    width = 8 * words - q // 8
    n, n_runs, n_large = (int(v) for v in np.frombuffer(data, np.uint64, 3))
    at = 24
    inside = np.frombuffer(data, np.uint16, n_runs, at)
    runs = np.frombuffer(data, np.uint32, n_runs, at := at + 2 * n_runs)
    remainders = np.frombuffer(data, np.uint8, n * width, at := at + 4 * n_runs).reshape(n, width)
    small = np.frombuffer(data, np.uint8, n, at := at + n * width)
    quotients = np.repeat(inside.astype(np.uint64) | np.uint64(shard << (q - shard_bits)), runs)
    whole = np.zeros((n, 8 * words), np.uint8)
    whole[:, q // 8:] = remainders
    keys = whole.view(">u8").astype(np.uint64)
    keys[:, 0] |= quotients << np.uint64(64 - q)
    counts = small.astype(np.int64)
    counts[small == LARGE] = np.frombuffer(data, np.uint64, n_large, at + n).astype(np.int64)
    return keys, counts


def merge(shard: int, filters, words: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One shard's filters as one: sorted keys and their total counts."""
    parts = [unpack(shard, data, words, shard_bits) for data in filters]
    return counted(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))

"""Suffix arrays by induced sorting, and their permuted common prefixes, on numpy arrays.

The suffixes are classed as smaller or larger than the next one. The leftmost
smaller ones are sorted, and all others follow from them in two passes over the
buckets of equal first bytes, a whole bucket at a time. The names of the leftmost
smaller substrings form a shorter string over a large alphabet; where they are
not unique, doubling the compared length sorts it.
"""

from __future__ import annotations

import numpy as np


def _append(ptr: np.ndarray, chars: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of ``chars`` and the slot of each in its bucket; moves the buckets' pointers on."""
    order = np.argsort(chars, kind="stable")
    chars = chars[order]
    count = np.bincount(chars, minlength=len(ptr))
    rank = np.arange(len(chars)) - np.repeat(np.cumsum(count) - count, count)
    slots = ptr[chars] + rank if step > 0 else ptr[chars] - 1 - rank
    ptr += step * count
    return order, slots


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost smaller ones among each first character."""
    counts = np.bincount(s)
    tails = np.cumsum(counts)
    heads = tails - counts
    sa = np.full(len(s), -1, np.int32)
    seeds = seeds[np.argsort(s[seeds], kind="stable")]
    until = np.cumsum(np.bincount(s[seeds], minlength=len(counts)))
    present = np.flatnonzero(counts)
    ptr = heads.copy()

    def push(found: np.ndarray, kind: bool, step: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            order, slots = _append(ptr, s[before], step)
            sa[slots] = before[order]

    for c in present:
        done = heads[c]
        while done < ptr[c]:  # a run of one character puts suffixes into the bucket being read
            found, done = sa[done:ptr[c]], ptr[c]
            push(found, False, 1)
        push(seeds[until[c - 1] if c else 0:until[c]], False, 1)
    larger_end = ptr
    ptr = tails.copy()
    for c in present[::-1]:
        done = tails[c]
        while done > ptr[c]:
            found, done = sa[ptr[c]:done][::-1], ptr[c]
            push(found, True, -1)
        push(sa[heads[c]:larger_end[c]][::-1], True, -1)
    sa[0] = len(s) - 1
    return sa


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string over a large alphabet."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        if rank[order[-1]] == len(rank) - 1:
            return order
        step *= 2


def common_prefix(text: bytes, a: np.ndarray, b: np.ndarray, enough: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to the end of the text.

    With ``enough``, comparing stops once that many bytes are known to be equal.
    """
    n = len(text)
    words = np.ndarray(n + 1, "<u8", text + bytes(16), strides=(1,))
    length = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        x, y = a[active] + length[active], b[active] + length[active]
        inside = np.maximum(x, y) < n
        active, x, y = active[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        same = differ == 0
        lowest = differ[~same]
        length[active[~same]] += (np.frexp((lowest & (~lowest + np.uint64(1))).astype(np.float64))[1] - 1) // 8
        active = active[same]
        length[active] += 8
        if enough is not None:
            active = active[length[active] < enough[active]]
    return np.minimum(length, n - np.maximum(a, b))


def build(text: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in lexicographic order."""
    n = len(text)
    s = np.zeros(n + 1, np.uint16)
    s[:n] = np.frombuffer(text, np.uint8)
    s[:n] += 1  # 0 ends the string
    turn = np.where(s[:-1] != s[1:], np.arange(n), n)
    smaller = np.ones(n + 1, bool)
    smaller[:-1] = (s[:-1] < s[1:])[np.minimum.accumulate(turn[::-1])[::-1]]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    marked = np.zeros(n + 1, np.int32)
    marked[leftmost] = np.diff(leftmost, append=n)  # from each to the next
    if len(leftmost) > 1:
        first = _induce(s, smaller, leftmost)
        marked[n] = 1
        ordered = first[marked[first] > 0]
        a, b = ordered[:-1].astype(np.int64), ordered[1:].astype(np.int64)
        equal = marked[a] == marked[b]
        equal[0] = False  # the end of the string
        equal[equal] = common_prefix(text, a[equal], b[equal], marked[a[equal]] + 1) > marked[a[equal]]
        names = np.empty(n + 1, np.int64)
        names[ordered] = np.cumsum(np.concatenate(([0], ~equal)))
        leftmost = ordered if not equal.any() else leftmost[_by_doubling(names[leftmost])]
    return _induce(s, smaller, leftmost)[1:]


def permuted_common_prefixes(text: bytes, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, its common prefix with the suffix sorted just before it, and that suffix (-1: none).

    Where both suffixes follow the same byte, the value is one less than that of the position before,
    so only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    data = np.frombuffer(text, np.uint8)
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = data[at[follows] - 1] == data[before[follows] - 1]
    start = np.flatnonzero(~follows)
    length = np.zeros(len(start), np.int64)
    known = before[start] >= 0
    length[known] = common_prefix(text, start[known], before[start[known]])
    return np.repeat(length, np.diff(start, append=n)) - (at - np.repeat(start, np.diff(start, append=n))), before

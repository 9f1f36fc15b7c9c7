"""Byte-level BPE encoding and decoding with given merge ranks.

Merges are taken from a rank queue: one bucket of linked-list positions for
each merge rank, and a two-level bitmap of the ranks whose buckets hold
anything. Find-first-set on the bitmap gives the next rank, and entries that an
earlier merge has made stale are skipped, so one very long pre-token costs
little more for each byte than a short one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 1 << 19
CACHED_LENGTH = 64


class Cache(dict):
    """Token ids of each string as 32-bit numbers, worked out by ``make`` when first asked for; short ones are kept, up to a bound."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        ids = self.make(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = ids
        return ids


def merge(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one pre-token: the lowest-ranked adjacent pair is merged first, the leftmost of equals."""
    if word in ranks:
        return (ranks[word],)
    n, rank_of = len(word), ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # The rank that joins the part at each position with the next part; a queued entry is stale once it differs.
    pair = [rank_of(word[i:i + 2], -1) for i in range(n - 1)]
    pair.append(-1)
    buckets: dict[int, list[int]] = {}  # heaps of positions by rank
    groups: dict[int, int] = {}  # bitmap of the ranks in use among each 256
    top = 0  # bitmap of the groups in use
    new = [(rank, i) for i, rank in enumerate(pair) if rank >= 0]
    while True:
        for rank, at in new:
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                group = rank >> 8
                groups[group] = groups.get(group, 0) | 1 << (rank & 255)
                top |= 1 << group
        if not top:
            break
        group = (top & -top).bit_length() - 1
        bits = groups[group]
        low = bits & -bits
        rank = group << 8 | low.bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            groups[group] = bits ^ low
            if bits == low:
                top ^= 1 << group
        new = []
        if pair[at] != rank:
            continue
        gone = after[at]
        pair[gone] = -1
        end = after[at] = after[gone]
        pair[at] = -1
        if end < n:
            before[end] = at
            pair[at] = rank = rank_of(word[at:after[end]], -1)
            if rank >= 0:
                new.append((rank, at))
        if at:
            left = before[at]
            pair[left] = rank = rank_of(word[left:end], -1)
            if rank >= 0:
                new.append((rank, left))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return tuple(ids)


#: A lone surrogate, which no valid text holds, marks where a text may be cut.
CUT = "\ud800"
BESIDE_SPACE = re.compile(r" \s|\s ")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """The text cut before each space that stands alone; a pre-token never crosses such a cut."""
    marked = LONE_SPACE.sub(f"{CUT} ", text) if BESIDE_SPACE.search(text) else text.replace(" ", f"{CUT} ")
    return marked.split(CUT)


class Codec:
    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        # Most chunks are one pre-token, and a pre-token is never split further, so both are kept in one place.
        self.words = Cache(self._ids)

    def _ids(self, chunk: str) -> bytes:
        words = self.split(chunk)
        if len(words) == 1:
            return array("i", merge(chunk.encode("utf-8"), self.ranks)).tobytes()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, chunks(text or ""))), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, () if ids is None else ids.tolist()))


_codecs: dict[bytes, Codec] = {}


def _codec(rank_file: bytes) -> Codec:
    """One codec for each rank file and Python worker, so its words are kept between tasks."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _codecs:
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


class Tokenizer:
    """Column functions for one rank file (lines of base64 token and rank), read once and sent to the executors."""

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())

        @F.pandas_udf(ArrayType(IntegerType()))
        def encode(texts: pd.Series) -> pd.Series:
            codec = _codec(shared.value)
            return pd.Series([codec.encode(t) for t in texts], dtype=object)

        @F.pandas_udf(BinaryType())
        def decode(ids: pd.Series) -> pd.Series:
            codec = _codec(shared.value)
            return pd.Series([codec.decode(i) for i in ids], dtype=object)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text, without special tokens; null and empty texts give no ids."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes of token ids; null gives no bytes. An unknown id is an error."""
        return self._decode(ids)

"""URL filtering by listed hosts and paths with a Bloom filter cascade.

The first filter encodes the listed keys. Its false positives among all keys
that occur in the corpus are encoded by a second filter, the listed keys that
the second one wrongly holds by a third, and so on until no error is left. For
every key of the corpus the cascade then answers exactly, without a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import bloom
from regiopanel.sources import workspace

HASHES = 4
BITS_PER_KEY = 10


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both with a column ``key``).

    The filters' total size follows the list, not the corpus; ``max_filter_bits`` bounds each.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, max_filter_bits: int = 1 << 28):
        inside = listed.select("key").distinct().checkpoint()
        outside = universe.select("key").join(inside, "key", "left_anti")
        self.levels: list[tuple[Column, int]] = []
        while items := inside.count():
            bits = bloom.bits_for(items, BITS_PER_KEY, max_filter_bits)
            hits = inside.select(F.explode(bloom.positions(F.col("key"), bits, HASHES, len(self.levels))).alias("pos"))
            self.levels.append((bloom.build(listed.sparkSession, hits, bits), bits))
            wrong = outside.filter(self._holds(len(self.levels) - 1, F.col("key"))).checkpoint()
            inside, outside = wrong, inside

    def _holds(self, level: int, key: Column) -> Column:
        bits_column, bits = self.levels[level]
        return bloom.contains(bits_column, key, bits, HASHES, level)

    def contains(self, key: Column) -> Column:
        """Even levels (from 0) hold listed keys, odd ones unlisted keys; the last has no errors."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(level, key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row by the longest rule that fits.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict`` (``block`` or ``allow``).
    A rule fits its host and all subdomains when the path starts with the rule's path; between
    rules of equal length the longer host wins, and a rule listed with both verdicts blocks.
    Pages that no rule fits have a null ``rule`` and the ``default`` verdict. Input columns with
    the names of the added ones are replaced. Pages are not shuffled.

    Each page is tested for one key per shape of the rules (number of host labels, path length),
    so the expression grows with the number of different shapes, not of rules.
    """
    spark = pages.sparkSession
    workspace.checkpoint_root(spark)
    shapes = (rules.filter("host IS NOT NULL AND path IS NOT NULL")
              .select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect())
    host, path = host_and_path(F.col(url_col))
    placed = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return placed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    parts = F.split("host", r"\.")

    def key_of(shape) -> Column:
        """The one rule of this shape that could fit the page; null if its host or path is shorter."""
        tail = F.array_join(F.slice(parts, -shape.labels, shape.labels), ".")
        fits = (F.size(parts) >= shape.labels) & (F.length("path") >= shape.length)
        return F.when(fits, F.concat(tail, F.substring("path", 1, shape.length)))

    keys = [key_of(shape) for shape in shapes]
    universe = placed.select(F.explode(F.array(*keys)).alias("key")).filter("key IS NOT NULL").distinct().checkpoint()
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    cascades = {v: Cascade(listed.filter(F.col("verdict") == v), universe) for v in ("block", "allow")}

    def judged(key: Column) -> Column:
        verdict = F.when(cascades["block"].contains(key), "block").when(cascades["allow"].contains(key), "allow")
        return F.when(verdict.isNotNull(), F.struct(F.length(key).alias("length"), F.instr(key, "/").alias("host_length"),
                                                    key.alias("rule"), verdict.alias("verdict")))

    found = placed.withColumn("_best", F.array_max(F.array(*(judged(key) for key in keys))))
    return found.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")

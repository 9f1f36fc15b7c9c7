"""Bloom filters built and tested with built-in Spark functions only.

A filter is one value: an array of blocks, each an array of 64-bit words. It is
computed by Spark, kept as a checkpointed one-row table and read back into
expressions as a scalar subquery, so testing a row needs no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.sources import workspace

BLOCK_WORDS = 1024
BLOCK_BITS = BLOCK_WORDS * 64


def bits_for(items: int, bits_per_item: int, max_bits: int) -> int:
    """Filter length in bits: whole blocks, at most ``max_bits`` (which bounds what is broadcast)."""
    wanted = min(max(items * bits_per_item, 1), max_bits)
    return -(-wanted // BLOCK_BITS) * BLOCK_BITS


def positions(key: Column, bits: int, hashes: int, seed: int = 0) -> Column:
    """The bit positions of a key, one for each hash function."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)))


def build(spark: SparkSession, hits: DataFrame, bits: int) -> Column:
    """The filter with the bits in ``hits.pos`` set, as a value usable in any expression."""
    workspace.checkpoint_root(spark)
    one = F.lit(1).cast("bigint")
    words = hits.groupBy(F.expr("pos div 64").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", one, (F.col("pos") % 64).cast("int"))).alias("bits"))
    dense = spark.range(bits // 64).join(words, F.col("id") == F.col("word"), "left").select(
        F.expr(f"id div {BLOCK_WORDS}").alias("block"), "id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))
    blocks = dense.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("w"))
    whole = blocks.agg(F.sort_array(F.collect_list(F.struct("block", F.col("w.bits").alias("w")))).alias("b"))
    return whole.select(F.col("b.w").alias("filter")).checkpoint().scalar()


def contains(bloom: Column, key: Column, bits: int, hashes: int, seed: int = 0) -> Column:
    """Whether all bits of the key are set: always true for keys put in, rarely for others."""

    def is_set(pos: Column) -> Column:
        word = F.get(F.get(bloom, F.floor(pos / BLOCK_BITS).cast("int")), (F.floor(pos / 64) % BLOCK_WORDS).cast("int"))
        return F.getbit(word, (pos % 64).cast("int")) == 1

    each = [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]
    return reduce(lambda a, b: a & b, (is_set(p) for p in each))

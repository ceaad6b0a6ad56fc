"""Bloom filters as tables, and whole-key sampling.

A filter of ``n`` bits is stored as ``(word_index, bits)`` rows: bit b lives in word ``b div 64``
at position ``b mod 64`` (position 63 is the sign bit), and only words with a set bit are kept.
Building is one aggregate (``bit_or`` per word); testing is an equi-join on the word index, so
the filter never has to fit on one machine. Bit positions come from MD5, so any engine with
``md5`` computes the same bits.

Key sampling keeps a row when a hash of its key text falls below a cut, so every key keeps all
or none of its rows and the result does not depend on order or batching; the same expression
filters a batch table and a stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_hex_int


def optimal_hashes(n_bits: int, n_keys: int) -> int:
    """``max(1, round((n/m)·ln 2))``: the number of hash functions that minimises false positives."""
    if n_keys <= 0:
        return 1
    return max(1, round((n_bits / n_keys) * math.log(2)))


def predicted_rate(k: int, m: int, n: int) -> float:
    """``(1 - e^(-k·m/n))^k``: expected false-positive rate for m keys in n bits with k hashes."""
    return (1.0 - math.exp(-k * m / n)) ** k if n else 1.0


def key_bits(key: Column, n_bits: int, k: int) -> Column:
    """Array of the k bit positions of ``key``: ``(h1 + i·h2) mod n`` with h1, h2 the integers of
    hex digits 1-8 and 9-16 of MD5 of the key's decimal text."""
    text = key.cast("string")
    h1 = md5_hex_int(text, 1, 8)
    h2 = md5_hex_int(text, 9, 8)
    n = F.lit(n_bits).cast("bigint")
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.pmod(F.pmod(h1, n) + F.pmod(i.cast("bigint") * F.pmod(h2, n), n), n))


@dataclass
class BloomFilter:
    words: DataFrame    # (word_index, bits)
    keys: int           # m
    bits: int           # n
    hashes: int         # k


def bloom_build(keys: DataFrame, key: str, bits_per_key: int = 10, n_bits: int | None = None,
                k: int | None = None) -> BloomFilter:
    """Filter of the distinct values of ``keys[key]``; n defaults to ``bits_per_key·m`` and k to
    the optimal count."""
    distinct = keys.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    m = distinct.count()
    n = n_bits if n_bits is not None else max(1, bits_per_key * m)
    k = k if k is not None else optimal_hashes(n, m)
    bit = F.explode(key_bits(F.col("key"), n, k)).alias("bit")
    words = (distinct.select(bit)
             .select(F.floor(F.col("bit") / 64).cast("bigint").alias("word_index"),
                     F.expr("shiftleft(CAST(1 AS BIGINT), CAST(bit % 64 AS INT))").alias("mask"))
             .groupBy("word_index").agg(F.bit_or("mask").alias("bits")))
    return BloomFilter(words, m, n, k)


def passing_keys(candidates: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Distinct values of ``candidates[key]`` whose k bits are all set.

    Each distinct key is tested once: its k positions are exploded and left-joined to the words;
    a missing word means an unset bit.
    """
    distinct = candidates.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    probes = distinct.select("key", F.explode(key_bits(F.col("key"), bloom.bits, bloom.hashes)).alias("bit"))
    probes = probes.select("key", F.floor(F.col("bit") / 64).cast("bigint").alias("word_index"),
                           (F.col("bit") % 64).cast("int").alias("pos"))
    tested = probes.join(bloom.words, "word_index", "left").select(
        "key", F.coalesce(F.bit_get(F.col("bits"), F.col("pos")) == 1, F.lit(False)).cast("int").alias("ok"))
    return tested.groupBy("key").agg(F.min("ok").alias("all_set")).filter(F.col("all_set") == 1).select(F.col("key").alias(key))


def bloom_filter(df: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Rows of ``df`` whose key passes the filter; every row of a member key is kept."""
    return df.join(passing_keys(df, key, bloom), key, "left_semi")


def bloom_error_rate(bloom: BloomFilter, probes: DataFrame, key: str, members: DataFrame, member_key: str) -> DataFrame:
    """One row: m, n, k, set bits, fill, probes (distinct probe keys that are not members), false
    positives among them, measured and predicted rate."""
    non_members = (probes.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
                   .join(members.select(F.col(member_key).alias("key")), "key", "left_anti"))
    passed = passing_keys(non_members, "key", bloom)
    counts = non_members.agg(F.count(F.lit(1)).alias("probes")).withColumn("_k", F.lit(1)).join(
        passed.agg(F.count(F.lit(1)).alias("false_positives")).withColumn("_k", F.lit(1)), "_k").join(
        bloom.words.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("bits_set")).withColumn("_k", F.lit(1)), "_k")
    return counts.select(
        F.lit(bloom.keys).cast("bigint").alias("keys"), F.lit(bloom.bits).cast("bigint").alias("bits"),
        F.lit(bloom.hashes).cast("int").alias("hashes"), "bits_set",
        (F.col("bits_set") / F.lit(float(bloom.bits))).alias("fill"), "probes", "false_positives",
        F.when(F.col("probes") > 0, F.col("false_positives") / F.col("probes")).alias("measured_rate"),
        F.lit(predicted_rate(bloom.hashes, bloom.keys, bloom.bits)).alias("predicted_rate"))


# -- whole-key sampling ----------------------------------------------------------------------

def key_text(cols: Sequence[str]) -> Column:
    """Key columns joined by '|', numbers in decimal, NULL written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def in_sample(keys: Sequence[str], fraction: float = 0.1, buckets: int = 100) -> Column:
    """Whether the key's hash falls in the first ``fraction`` of ``buckets`` buckets: the integer of
    the first 8 hex digits of MD5 of the key text, modulo ``buckets``."""
    return F.pmod(md5_hex_int(key_text(keys)), F.lit(buckets)) < F.lit(round(buckets * fraction, 9))


def sample_by_key(df: DataFrame, keys: Sequence[str], fraction: float = 0.1, buckets: int = 100) -> DataFrame:
    """Rows whose key is ``in_sample``. Stateless, so it runs unchanged on a stream."""
    return df.filter(in_sample(keys, fraction, buckets))

"""Hashes computed as Spark column expressions.

MD5 prefixes are used wherever another engine must reproduce the exact bits: the integer of the
first eight hex digits of an MD5 digest is the same in every SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mersenne prime 2^31 - 1, the modulus of the linear MinHash functions.
MINHASH_PRIME = 2147483647


def md5_hex_int(text: Column, start: int = 1, digits: int = 8) -> Column:
    """Integer value of ``digits`` hex digits of MD5(text), from 1-based position ``start``."""
    return F.conv(F.substring(F.md5(text), start, digits), 16, 10).cast("bigint")


def minhash_coefficients(count: int, prime: int = MINHASH_PRIME) -> list[tuple[int, int]]:
    """The ``(a_i, b_i)`` of the i-th linear hash ``(a_i·x + b_i) mod p``:
    a_i = 48271·(i+1) mod p and b_i = 16807·(i+7) mod p, for i = 0..count-1."""
    return [((48271 * (i + 1)) % prime, (16807 * (i + 7)) % prime) for i in range(count)]


def linear_hash(x: Column, a: Column | int, b: Column | int, prime: int = MINHASH_PRIME) -> Column:
    """``(a·(x mod p) + b) mod p`` without overflow: both factors stay below 2^31."""
    a = F.lit(a) if isinstance(a, int) else a
    b = F.lit(b) if isinstance(b, int) else b
    return F.pmod(a.cast("bigint") * F.pmod(x, F.lit(prime)) + b.cast("bigint"), F.lit(prime))


def bucket_of_pair(i: Column, j: Column, buckets: int) -> Column:
    """``(i·j) mod buckets`` for non-negative ids. Each factor is reduced first, so the product fits
    64 bits for up to 3 billion buckets."""
    if buckets > 3_000_000_000:
        raise ValueError("at most 3 billion buckets")
    m = F.lit(buckets).cast("bigint")
    return F.pmod(F.pmod(i.cast("bigint"), m) * F.pmod(j.cast("bigint"), m), m)

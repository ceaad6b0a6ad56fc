"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has one coordinate per bin. In every round each shingle is hashed to one bin, and a bin keeps the smallest
hash of the first round that reached it; bins that stay empty get a round of their own. So every coordinate is
filled, in time that hardly grows with the number of coordinates, and the share of equal coordinates estimates
Jaccard similarity as sharply as that many independent MinHashes.

Documents with equal shingle sets are one class from the start, and only its first document goes on. Documents that
agree on a band of coordinates meet in a bucket:

1. Each is compared with the first document of its buckets, and the links found give components.
2. In buckets that still hold several components, documents outside the largest one are compared with those of other
   components, unless their sketches already tell them apart.

Comparisons are exact, on whole shingle sets. Pairs inside a component are never listed, so a group of copies costs in
proportion to its size. With 30 bands of 5 coordinates, two documents of similarity 0.8 miss each other in every bucket
with a chance of 7 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

from .components import connected_components
from .worker_state import held

BANDS, ROWS = 30, 5
BINS = BANDS * ROWS
#: Bits of the signatures that tell unlike documents apart before their texts are compared.
BITS = 4096
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes of words, kept until there are too many."""

    def __init__(self) -> None:
        from xxhash import xxh3_64_intdigest

        self.digest = xxh3_64_intdigest

    def __missing__(self, word: bytes) -> int:
        value = self[word] = self.digest(word)
        return value


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of the whole text if it has fewer words, none if it has
    no words. A to Z count as lower case."""
    hashes = held("word hashes", _WordHashes)
    if len(hashes) > 1_000_000:
        hashes.clear()
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return codes
    total = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        total = _mix(total * _ODD[0] + codes[j:len(codes) - width + 1 + j])
    return np.unique(total)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value per bin: the round in the high 16 bits, a hash below. ``shingles`` must not be empty."""
    out, start = np.full(bins, np.iinfo(np.uint64).max, np.uint64), 0
    step = max(1, int(1.5 * bins * np.log(bins) / len(shingles)))
    while start < bins and (out == np.iinfo(np.uint64).max).any():
        rounds = np.arange(start, min(start + step, bins), dtype=np.uint64)[:, None]
        h = _mix(shingles[None, :] ^ _mix(rounds + _ODD[1]))
        np.minimum.at(out, (h % np.uint64(bins)).ravel(), ((rounds << np.uint64(48)) | (h >> np.uint64(16))).ravel())
        start += step
    for b in np.flatnonzero(out == np.iinfo(np.uint64).max):
        r = np.array([bins + b], np.uint64)
        out[b] = ((r << np.uint64(48)) | (_mix(shingles ^ _mix(r + _ODD[1])) >> np.uint64(16)).min())[0]
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """One bit of every coordinate of a long sketch, as 64-bit integers."""
    return np.packbits((_mix(sketch(shingles, BITS)) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _features(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal shingle sets; null for none) and bands."""
    weights = _mix(np.arange(1, 17, dtype=np.uint64))[:ROWS]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                s = shingle_hashes(text.as_py(), width)
                sizes.append(len(s))
                if not len(s):
                    keys.append(None)
                    bands.append([])
                    continue
                keys.append(np.array([_mix(s ^ o).sum() for o in _ODD[1:]]).tobytes())
                mixed = (_mix(sketch(s)).reshape(BANDS, ROWS) * weights).sum(axis=1)
                bands.append(_mix(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two signatures differ in no more bits than those of similar sets do, but for one pair in 300,000."""
    share = (1 - percent / 100) / 2
    most = BITS * share + 4.5 * (BITS * share * (1 - share)) ** 0.5
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BITS // 64)), F.lit(0)) <= int(most)


def _wanted_bits(ids: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of hashed ids, of fixed size whatever their number."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.select(place.alias("p")).groupBy(F.expr("p div 64").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("m")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[words.w.to_numpy(np.int64)] = words.m.to_numpy(np.int64)
    return out


def _described(docs: DataFrame, ids: DataFrame, width: int, describe: Callable[[np.ndarray], np.ndarray], bits: int = 1 << 25) -> DataFrame:
    """doc_id and ``describe(shingles)``, an array<long>, for the documents in ``ids`` and perhaps some more.

    A bitmap of ``bits`` bits tells most other documents before any work is done; joins with the result drop the rest.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_wanted_bits(ids, bits))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted.value[place // 64] >> (place % 64)) & 1 == 1))
            shingles = (shingle_hashes(t.as_py(), width) for t in batch.column(1))
            values = [describe(s) if len(s) else [] for s in shingles]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(values, pa.list_(pa.int64()))], names=["doc_id", "value"])

    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(work, "doc_id long, value array<long>")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) with 100 * common shingles >= percent * all their shingles."""
    found = _described(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width, lambda s: s.view(np.int64))
    side = lambda n: found.select(F.col("doc_id").alias(n), F.col("value").alias(f"s{n}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id unique, text) whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (whether it is that document). Texts
    without words are linked with nothing, not even each other. Other columns are ignored.
    """
    features = cut_lineage(_features(docs, width))
    classes = features.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = features.where("set_key is not null").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Bands, and pairs of neighbouring bands: the narrower buckets bring closer documents together.
    wider = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 2), F.lit(2)), lambda i: F.xxhash64(F.get("bands", i), F.get("bands", i + 1)))
    keyed = firsts.select("doc_id", F.concat("bands", wider).alias("buckets"))
    buckets = keyed.select("doc_id", F.explode("buckets").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("bucket", "a")
    members = cut_lineage(buckets.join(heads, "bucket"))
    pairs = cut_lineage(members.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct())
    links = cut_lineage(_verified(docs, pairs, width, percent))
    groups = connected_components(links)

    labels = groups.select(F.col("id").alias("doc_id"), "component")
    placed = cut_lineage(members.join(labels, "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    largest = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = cut_lineage(placed.join(largest.select("bucket", "main"), "bucket"))
    signatures = _described(docs, mixed.select("doc_id"), width, signature)
    mixed = cut_lineage(mixed.join(signatures.join(keyed, "doc_id"), "doc_id"))
    outside = mixed.where("component <> main").select("bucket", F.col("doc_id").alias("b"), F.col("component").alias("cb"), F.col("value").alias("pb"),
                                                   F.col("buckets").alias("kb"))
    inside = mixed.select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("ca"), F.col("value").alias("pa"),
                          F.col("buckets").alias("ka"), "main")
    # Each pair once: in the first bucket that both are in, with the main component or else by order.
    alike = (F.col("ca") != F.col("cb")) & _may_be_similar("pa", "pb", percent) & (
        (F.col("ca") == F.col("main")) | (F.col("a") < F.col("b"))) & (F.get(F.array_intersect("ka", "kb"), F.lit(0)) == F.col("bucket"))
    more = inside.join(outside, "bucket").where(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = cut_lineage(more.join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(_verified(docs, more, width, percent)))

    named = features.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.coalesce("component", "first", "doc_id")
    return named.join(groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))

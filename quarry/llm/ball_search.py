"""Ranked lexical search: exact inner products, found with ball trees over sparse vectors.

A document's coordinate for a term is a whole number: the term's weight times a share that rises with its count and
falls with the document's length. A query has 1 for each of its terms, so the inner product is the score.

Every task builds trees over its own documents. A node knows the centroid of its documents and the radius of the ball
that holds them, so no document below it scores more than ``query * centroid + |query| * radius``. Documents have many
terms that a query lacks, and these widen the ball. So terms are also dealt into groups with a ball each, and the radii of
the query's groups add up to a second, mostly tighter bound.

A query visits nodes in the order of these bounds, scores documents at the leaves in whole numbers, and stops once no
bound reaches the worst of the best scores so far. Bounds are rounded up, so no document is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.session import run_dir

LEAF_DOCS, TREE_DOCS, GROUPS = 64, 16_384, 1024
#: Squared distances are raised by this share of the longest vector's square, more than floating-point sums can lose.
ROUNDING = 1e-12
#: Lower case for A to Z and a space for every other ASCII character but digits and letters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """The terms of each query as numbers; equal terms have equal numbers."""

    ids: list[int | None]
    terms: list[np.ndarray]
    codes: dict[bytes, int]

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        """``rows``: id and text. Texts with the same id are one query; those without terms are left out."""
        found: dict[int | None, set[bytes]] = {}
        for i, text in rows:
            found.setdefault(i, set()).update(split_terms(text))
        found = {i: terms for i, terms in found.items() if terms}
        codes = {t: n for n, t in enumerate(sorted(set().union(*found.values())))}
        return cls(list(found), [np.array(sorted(codes[t] for t in terms)) for terms in found.values()], codes)


def term_weight(n_docs: int, found_in: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in + 1)))


def term_shares(counts: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """Shares of terms that occur ``counts`` times in documents of ``n_terms`` terms, in millionths."""
    lengths = np.array([100 - 50 + (50 * n * n_docs) // all_terms for n in n_terms.tolist()], np.int64)
    return (1_000_000_000 * counts) // (1000 * counts + 20 * lengths)


def _entries(starts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries of ``docs``, and to which of them each belongs."""
    lengths = starts[docs + 1] - starts[docs]
    shift = starts[docs] - np.cumsum(lengths) + lengths
    return np.repeat(shift, lengths) + np.arange(lengths.sum()), np.repeat(np.arange(len(docs)), lengths)


class BallTree:
    """Documents with at least one entry each: ``terms`` and whole ``values``, of document i from starts[i] to starts[i + 1]."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple] = {}
        self.group_terms = -(-(int(terms.max()) + 1) // GROUPS)
        radii, group_radii, centroids = [], [], []
        waiting = [(np.arange(len(ids)), -1, 0)]
        links: dict[int, list[int]] = {}
        while waiting:
            docs, parent, side = waiting.pop()
            node = len(radii)
            if parent >= 0:
                links.setdefault(parent, [0, 0])[side] = node
            at, row = _entries(starts, docs)
            own, where = np.unique(terms[at], return_inverse=True)
            value = values[at].astype(float)
            products = lambda vector: np.bincount(row, value * vector[where], len(docs))
            norms = np.bincount(row, value * value, len(docs))
            centroid = np.bincount(where, value) / len(docs)
            away = norms - 2 * products(centroid) + centroid @ centroid
            radii.append(math.sqrt(max(0.0, away.max()) + ROUNDING * norms.max()))
            group_radii.append(self._group_radii(row, own // self.group_terms, where, value, centroid, ROUNDING * norms.max()))
            centroids.append((own, centroid))
            if len(docs) <= LEAF_DOCS:
                self.leaves[node] = (docs, terms[at], values[at], np.flatnonzero(np.diff(row, prepend=-1)))
                continue
            # Order documents between the one farthest from the centroid and the one farthest from that.
            first = self._vector(int(away.argmax()), row, where, value, len(own))
            near_first = products(first)
            other = self._vector(int((norms - 2 * near_first).argmax()), row, where, value, len(own))
            order = np.argsort(near_first - products(other), kind="stable")
            waiting += [(docs[order[:len(docs) // 2]], node, 0), (docs[order[len(docs) // 2:]], node, 1)]
        self.links, self.radii, self.group_radii = links, np.array(radii), np.array(group_radii).T.copy()
        # Centroid entries by term, so a query reads only those of its own terms.
        all_terms = np.concatenate([own for own, _ in centroids])
        by_term = np.argsort(all_terms, kind="stable")
        self.centroid_terms = all_terms[by_term]
        self.centroid_nodes = np.repeat(np.arange(len(centroids)), [len(own) for own, _ in centroids])[by_term]
        self.centroid_values = np.concatenate([c for _, c in centroids])[by_term]

    @staticmethod
    def _vector(doc: int, row: np.ndarray, where: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(size)
        begin, end = np.searchsorted(row, [doc, doc + 1])
        out[where[begin:end]] = value[begin:end]
        return out

    @staticmethod
    def _group_radii(row: np.ndarray, groups: np.ndarray, where: np.ndarray, value: np.ndarray, centroid: np.ndarray, error: float) -> np.ndarray:
        """Largest distance from the centroid within each group of terms. Terms ascend within a document, so those of a
        group lie together; a document without any has the centroid's own length there."""
        lengths = np.bincount(groups, centroid * centroid, GROUPS)
        group = groups[where]
        begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
        away = np.add.reduceat(value * (value - 2 * centroid[where]), begins) + lengths[group[begins]]
        largest = lengths.copy()
        np.maximum.at(largest, group[begins], away)
        return np.sqrt(largest + error)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For every node a number that no document below it exceeds."""
        begin, end = np.searchsorted(self.centroid_terms, query), np.searchsorted(self.centroid_terms, query, "right")
        at = np.repeat(begin - np.cumsum(end - begin) + end - begin, end - begin) + np.arange((end - begin).sum())
        near = np.bincount(self.centroid_nodes[at], self.centroid_values[at], len(self.radii))
        query = query[query < self.group_terms * GROUPS]
        groups, terms = np.unique(query // self.group_terms, return_counts=True)
        beyond = np.minimum(math.sqrt(len(query)) * self.radii, np.sqrt(terms) @ self.group_radii[groups])
        return (near + beyond) * (1 + ROUNDING) + 1

    def search(self, query: np.ndarray, wanted: np.ndarray, best: Best) -> int:
        """Add the documents of this tree to ``best``; ``wanted`` marks the terms of ``query``. Returns the leaves visited."""
        bounds, visited = self.bounds(query), 0
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < best.least:
                break
            if node in self.leaves:
                docs, terms, values, starts = self.leaves[node]
                best.add(np.add.reduceat(values * wanted[terms], starts), self.ids[docs])
                visited += 1
            else:
                for child in self.links[node]:
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))
        return visited


class Best:
    """The ``k`` highest scores above 0 and their documents, equal scores by ascending document."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, shard_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Ranks start at 1, and equal scores are ordered by doc_id. Only scores above 0 count, so a query may have fewer rows
    or none. Null texts have no terms. Rows with the same item_id are one query with the terms of all. Repeated rows of
    ``docs`` are ranked one after another; rows without doc_id count in the statistics but are not returned. Other
    columns are ignored.

    Queries are sent to all tasks. More than ``shard_chars`` characters of them are searched for in several passes.
    """
    spark = docs.sparkSession
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    shards = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // shard_chars)
    found = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).collect()
        part = _search(docs, Queries.of([(r.item_id, r.text) for r in rows]), k, run_dir(spark, "search"))
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, queries: Queries, k: int, path: str) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value.codes
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = split_terms(text.as_py())
                numbers = np.fromiter(map(codes.get, words, repeat(-1)), np.int64, len(words))
                own, times = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>").write.parquet(path)
    vectors = spark.read.parquet(path)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.codes), np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "docs"])

    n_docs, all_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(queries.codes), np.int64)
    for term, found_in in vectors.select("terms").mapInArrow(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = term_weight(n_docs, found_in)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, best = np.zeros(len(weights), np.int64), [Best(k) for _ in shared.value.ids]
        for batch in _batches_of(batches, TREE_DOCS):
            lengths = batch.column(2).combine_chunks().value_lengths().to_numpy()
            terms, counts = (batch.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in (2, 3))
            values = weights[terms] * term_shares(counts, np.repeat(batch.column(1).to_numpy(), lengths), n_docs, all_terms)
            tree = BallTree(batch.column(0).to_numpy(), np.append(0, np.cumsum(lengths)), terms, values)
            for query, own in zip(shared.value.terms, best):
                wanted[query] = 1
                tree.search(query, wanted, own)
                wanted[query] = 0
        for item, own in zip(shared.value.ids, best):
            if len(own.docs):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(own.docs), pa.int64()), pa.array(own.docs), pa.array(own.scores)],
                                                 names=["item_id", "doc_id", "score"])

    hits = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
    return top_k_per_group(hits, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def _batches_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` or a little more; the last may be shorter."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)

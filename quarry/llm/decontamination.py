"""Search for benchmark items in training documents with BM25 and block-max bounds.

The test items are indexed, and every passage of every document is a query. An item's BM25 score is divided by the
score of the item's own text, so one threshold serves all items: it is the weighted share of the item's words
that the passage holds.

Items of similar length form blocks, and each word has an upper bound per block. Running sums of these bounds show, for
all passages of a document at once, which blocks can reach the threshold; as in block-max WAND, only there are
postings read. Each hit is verified: the item's question and its answer, the last sentence, must both be there as
runs of five words. Marks around words do not count. A short question or answer is verified together with the words next
to it, so one changed word, which touches five runs, does not hide an item.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worker_state import held

EDGE_MARKS = b".,;:!?\"'()[]{}<>*#&%$|-"
K1, B = 1.2, 0.75
WIDTH = 5
#: Words with so many runs that one changed word touches a fifth of them.
CONTEXT = 6 * WIDTH - 1


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def bare_words(words: list[bytes]) -> list[bytes]:
    """``words`` without the marks around them; marks alone are no words."""
    return [bare for w in words if (bare := w.strip(EDGE_MARKS))]


def shingles(words: list[bytes], width: int = WIDTH) -> set[tuple]:
    """Runs of ``width`` words; a shorter text is one run."""
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _round_up(n: int) -> int:
    step = 1 << max(0, n.bit_length() - 2)
    return -(-n // step) * step


class ItemIndex:
    """Postings, block bounds and the parts to verify, for items (item_id, text) with at least one word."""

    def __init__(self, items: list[tuple], block: int = 8):
        bare = ((bare_words(split_words(t)), i, t) for i, t in items)
        texts = sorted((x for x in bare if x[0]), key=lambda x: (len(x[0]), x[1]))
        self.ids = [i for _, i, _ in texts]
        counts = [Counter(words) for words, _, _ in texts]
        found_in = Counter(w for c in counts for w in c)
        self.terms = {w: n + 1 for n, w in enumerate(found_in)}
        mean = sum(len(w) for w, _, _ in texts) / max(1, len(texts))
        n_blocks = -(-len(texts) // block)
        self.bounds = np.zeros((len(self.terms) + 1, n_blocks), np.float32)
        postings: dict[int, list[tuple]] = defaultdict(list)
        for n, (words, c) in enumerate(zip((w for w, _, _ in texts), counts)):
            norm = K1 * (1 - B + B * len(words) / mean)
            weight = {w: math.log(1 + (len(texts) - found_in[w] + 0.5) / (found_in[w] + 0.5)) * f * (K1 + 1) / (f + norm) for w, f in c.items()}
            total = sum(weight.values())
            for w, x in weight.items():
                t = self.terms[w]
                postings[t].append((n, x / total))
                self.bounds[t, n // block] = max(self.bounds[t, n // block], x / total)
        self.postings = {t: (np.array([n for n, _ in p]), np.array([x for _, x in p])) for t, p in postings.items()}
        # A passage is twice as long as a block's longest item, and starts once per such length: it holds any item whole.
        # Lengths are rounded up to a few steps per power of two, so many blocks share their passages.
        self.reach = [_round_up(len(texts[min(len(texts), (b + 1) * block) - 1][0])) for b in range(n_blocks)]
        self.block = block
        self.checks = []
        for words, _, text in texts:
            answer = len(bare_words(split_words(re.split(r"(?<=[.!?])\s+", text.strip())[-1])))
            question = len(words) - answer
            parts = [(words[:max(question, CONTEXT)], words[:question]), (words[-max(answer, CONTEXT):], words[question:])]
            self.checks.append([(shingles(around), set(own)) for around, own in parts if own])

    def search(self, words: list[bytes], codes: np.ndarray, threshold: float, overlap: float) -> dict[int, tuple]:
        """Items in a document: number of the item to (score, question overlap, answer overlap). ``words`` may have marks
        around them, but none are marks alone."""
        found: dict[int, tuple] = {}
        at = np.flatnonzero(codes)
        if not len(at):
            return found
        sums = np.vstack([np.zeros(self.bounds.shape[1]), np.cumsum(self.bounds[codes[at]], axis=0, dtype=np.float64)])
        for reach in set(self.reach):
            blocks = np.array([b for b, r in enumerate(self.reach) if r == reach])
            starts = np.arange(0, len(words), reach)
            low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + 2 * reach)
            possible = (sums[high][:, blocks] - sums[low][:, blocks]) >= threshold
            for p in np.flatnonzero(possible.any(axis=1)):
                terms = set(codes[at[low[p]:high[p]]].tolist())
                items, scores = (np.concatenate(x) for x in zip(*(self.postings[t] for t in terms)))
                totals = np.bincount(items, scores, len(self.ids))
                hits = [n for n in np.flatnonzero(totals >= threshold) if self.reach[n // self.block] == reach]
                if hits:
                    passage = Passage(words[starts[p]:starts[p] + 2 * reach])
                for n in hits:
                    if totals[n] > found.get(n, (0,))[0] and all(passage.holds(*part, overlap) for part in self.checks[n]):
                        shares = [passage.share(runs) for runs, _ in self.checks[n]]
                        found[n] = (float(totals[n]), shares[0], shares[-1])
        return found


class Passage:
    """A stretch of a document in which parts of items are looked up."""

    def __init__(self, words: list[bytes]):
        bare = bare_words(words)
        self.runs, self.words, self.text = shingles(bare), set(bare), b" ".join(bare)

    def share(self, runs: set[tuple]) -> float:
        return sum(r in self.runs if len(r) == WIDTH else self.words.issuperset(r) for r in runs) / len(runs)

    def holds(self, runs: set[tuple], own: set[bytes], overlap: float) -> bool:
        """Whether enough ``runs`` are there, at least half and all but those that one changed word touches, and half of
        the part's ``own`` words, which may have other characters attached."""
        share = self.share(runs)
        enough = share >= overlap or share >= 0.5 and (1 - share) * len(runs) < WIDTH + 0.5
        return enough and 2 * sum(w in self.text for w in own) >= len(own)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
                         shard_items: int = 2000, shard_chars: int = 4_000_000) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text): doc_id, item_id, score, question_overlap, answer_overlap.

    ``benchmark``: item_id and text. Its index is broadcast; a large benchmark is split by hash into shards of about
    ``shard_items`` items and ``shard_chars`` characters, each searched for in a pass of its own. Items and documents
    without words match nothing. The overlaps are shares of runs of five words, and ``overlap`` is the least for both,
    but for items so short that one changed word takes more. A document with several copies of an item gives one row. Items without an id count.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    shards = max(1, -(-size.n // shard_items), -(-size.chars // shard_chars))
    found = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        part = _search(docs, spark.sparkContext.broadcast(ItemIndex([(r.item_id, r.text) for r in rows])), threshold, overlap)
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, shared, threshold: float, overlap: float) -> DataFrame:
    key = uuid.uuid4().hex

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        codes: dict[bytes, int] = held(key, dict)
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                words = split_words(text.as_py())
                if len(codes) > 1_000_000:
                    codes.clear()
                try:
                    coded = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                except KeyError:
                    codes.update((w, index.terms.get(bare, 0) if (bare := w.strip(EDGE_MARKS)) else -1) for w in set(words) if w not in codes)
                    coded = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                if len(coded) and coded.min() < 0:  # marks alone would stretch a copy beyond its passage
                    words, coded = list(compress(words, coded >= 0)), coded[coded >= 0]
                rows += [(doc.as_py(), index.ids[n], *hit) for n, hit in index.search(words, coded, threshold, overlap).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")

"""Tokens of two tokenizers aligned by the bytes that they cover.

Two tokens are linked if their bytes overlap, and where tokens of both end together, a group ends. To find links, each
document has a pointer to its current token on either side. One NumPy vector of pointers moves all documents of a batch
at once: a step emits a link for every document, marks the groups that end there, and moves on the side that ends first, or
both. Finished documents leave the vector.

Words after a single space begin with a new token on both sides. A long document is therefore cut at such words into
several stretches, which move along with the other documents and don't keep the vector waiting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_tokens import WordEncoder, WordTokens, byte_level_tokenizer, byte_level_words, has_odd_spaces, split_words
from .worker_state import held

SPACE_MARK = "▁"
STRETCH_WORDS = 256
BATCH_CHARS = 2_000_000


class ByteLevelSide:
    """A byte-level tokenizer file; special tokens in texts are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = byte_level_tokenizer(path, plain_specials=True)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, i in vocabulary.items():  # one character for each byte
            self.lengths[i] = len(token)

    @property
    def words(self) -> WordEncoder:
        return byte_level_words(self.tokenizer)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and ``text``."""
        return np.array(self.tokenizer.encode(" " + text, add_special_tokens=False).ids, np.int64)


class SentencePieceSide:
    """A sentence-piece model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(self.size)]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                       else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(p) for p in self.pieces])
        self.spaced = np.array([p.startswith(SPACE_MARK) for p in pieces])

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A word that the pieces don't spell out gets no ids."""
        found, counts = [], []
        for begin in range(0, len(words), 1000):
            part = words[begin:begin + 1000]
            ids = np.array(self._spelled(" ".join(part)), np.int64)
            firsts = np.flatnonzero(self.spaced[ids])
            if len(firsts) != len(part) or any(" " in w for w in part):
                each = [self._spelled(w) for w in part]
                ids, firsts = np.array([i for e in each for i in e], np.int64), np.cumsum([0, *map(len, each)])[:-1]
            found.append(ids)
            counts.append(np.diff(firsts, append=len(ids)))
        return np.concatenate(found), np.concatenate(counts)

    def _spelled(self, text: str) -> list[int]:
        ids = self.model.encode(text)
        return ids if b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode() else []

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and ``text``; none if the pieces don't spell it out."""
        return np.array(self._spelled(text), np.int64)


def move_pointers(a_ends: np.ndarray, b_ends: np.ndarray, a_begins: np.ndarray, b_begins: np.ndarray,
                  a_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens that end at ``a_ends`` and ``b_ends``, and which tokens of either side end a group.

    Each stretch begins with the tokens ``a_begins`` and ``b_begins`` and ends before ``a_stops``. Links are two vectors of
    token numbers.
    """
    a, b, stops = a_begins.astype(np.int32), b_begins.astype(np.int32), a_stops.astype(np.int32)
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a_links, b_links = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    while len(a):
        a_links.append(a)
        b_links.append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        a_cuts[a] = b_cuts[b] = a_end == b_end
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return np.concatenate(a_links), np.concatenate(b_links), a_cuts, b_cuts


class _Digits:
    """Decimal numbers as rows of bytes, each with room for a mark behind it."""

    def __init__(self, size: int):
        texts = [str(i).encode() for i in range(size)]
        self.lengths = np.array([len(t) for t in texts])
        width = int(self.lengths.max()) + 1
        self.rows = np.frombuffer(b"".join(t.ljust(width) for t in texts), np.uint8).reshape(size, width)

    def join(self, ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``ids`` with their marks in one row of bytes, and where each ends."""
        lengths = self.lengths[ids]
        rows = self.rows[ids]
        rows[np.arange(len(ids)), lengths] = marks
        return rows[np.arange(rows.shape[1]) <= lengths[:, None]], np.cumsum(lengths + 1)


class Aligner:
    """Aligns batches of texts. Ids of known words are kept."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelSide(a_path), SentencePieceSide(b_path)
        self.known = WordTokens([self.a.words, self.b.words], max_words=700_000)

    @cached_property
    def digits(self) -> _Digits:
        return _Digits(max(self.a.size, self.b.size))

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of all texts on both sides; for each text the number of ids; and where stretches begin."""
        odd = [has_odd_spaces(" " + t) for t in texts]
        words = [[] if o else split_words(t) for t, o in zip(texts, odd)]
        (a_ids, a_lengths), (b_ids, b_lengths) = self.known.lookup([w for own in words for w in own])
        at = np.cumsum([0, *map(len, words)])
        a_at, b_at = np.append(0, np.cumsum(a_lengths)), np.append(0, np.cumsum(b_lengths))
        a_parts, b_parts, a_begins, b_begins, a_counts, b_counts = [], [], [], [], [], []
        a_done = b_done = 0
        for i, text in enumerate(texts):
            if odd[i]:
                a, b = self.a.encode(text), self.b.encode(text)
                firsts = np.zeros((2, 1), np.int64)
            else:
                begin, end = at[i], at[i + 1]
                a, b = a_ids[a_at[begin]:a_at[end]], b_ids[b_at[begin]:b_at[end]]
                firsts = np.stack([a_at[begin:end:STRETCH_WORDS] - a_at[begin], b_at[begin:end:STRETCH_WORDS] - b_at[begin]])
            if not len(b) or self.b.lengths[b].sum() != self.a.lengths[a].sum():
                a, b, firsts = a[:0], b[:0], firsts[:, :0]
            a_parts.append(a)
            b_parts.append(b)
            a_begins.append(a_done + firsts[0])
            b_begins.append(b_done + firsts[1])
            a_done, b_done = a_done + len(a), b_done + len(b)
            a_counts.append(len(a))
            b_counts.append(len(b))
        return (*(np.concatenate(p).astype(np.int64) for p in (a_parts, b_parts, a_begins, b_begins)), np.array(a_counts), np.array(b_counts))

    def align(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Columns for ``texts``, none of them empty; see ``align_tokens``."""
        a_ids, b_ids, a_begins, b_begins, a_counts, b_counts = self._tokens(texts)
        a_ends, b_ends = np.cumsum(self.a.lengths[a_ids]), np.cumsum(self.b.lengths[b_ids])
        a_links, b_links, a_cuts, b_cuts = move_pointers(a_ends, b_ends, a_begins, b_begins, np.append(a_begins[1:], len(a_ids))[:len(a_begins)])

        owner = np.repeat(np.arange(len(texts)), a_counts)
        pairs = np.sort((owner[a_links] << 32) | (a_ids[a_links] * self.b.size + b_ids[b_links]))
        firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
        each, times = pairs[firsts], np.diff(firsts, append=len(pairs))
        offsets = np.searchsorted(each, np.arange(len(texts) + 1) << 32).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))

        # A group's tokens of the first side come before those of the second.
        a_last, b_last = np.append(-1, np.flatnonzero(a_cuts)), np.append(-1, np.flatnonzero(b_cuts))
        a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
        ids, marks = np.empty(len(a_ids) + len(b_ids), np.int64), np.empty(len(a_ids) + len(b_ids), np.uint8)
        for place, own, cuts, mark in ((np.arange(len(a_ids)) + b_last[a_group] + 1, a_ids, a_cuts, b"|"),
                                       (np.arange(len(b_ids)) + a_last[b_group + 1] + 1, b_ids, b_cuts, b";")):
            ids[place], marks[place] = own, np.where(cuts, mark[0], b","[0])
        text, ends = self.digits.join(ids, marks)
        ends = np.append(0, ends)[np.cumsum(np.append(0, a_counts + b_counts))]
        groups = [text[begin:end - 1].tobytes().decode() if end > begin else "" for begin, end in zip(ends.tolist(), ends[1:].tolist())]
        return {"n_a": a_counts, "n_b": b_counts, "n_groups": np.bincount(owner[a_cuts], minlength=len(texts)),
                "groups": pa.array(groups, pa.string()), "pairs": lists(each & 0xFFFFFFFF), "times": lists(times)}


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align a space and the text of every row of ``docs`` (doc_id, text) between two tokenizers.

    ``a_path`` is a byte-level tokenizer file, ``b_path`` a sentence-piece model; both must exist on every executor.
    Returns doc_id, n_a, n_b (tokens), n_groups, groups (as ``a1,a2|b1;a3|b2,b3``, ids in order), and the distinct linked ids
    ``pairs`` (a * size of b's vocabulary + b), each with its number of links in ``times``.

    Null and empty texts, and those that the second tokenizer can't spell out, have no tokens. Repeated rows stay repeated;
    other columns are ignored.
    """
    sizes = ByteLevelSide(a_path).size * SentencePieceSide(b_path).size
    if sizes >= 1 << 31:
        raise ValueError("pairs of these vocabularies do not fit 32 bits")
    names = ("n_a", "n_b", "n_groups", "groups", "pairs", "times")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(("alignment", a_path, b_path), lambda: Aligner(a_path, b_path))
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy())
            ends = np.append(np.flatnonzero(np.diff(sizes // BATCH_CHARS)) + 1, len(batch)).tolist()
            for begin, end in zip([0, *ends], ends):
                rows = batch.slice(begin, end - begin)
                found = aligner.align([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), *(c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in map(found.get, names))],
                                                 names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<int>, times array<int>")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many rows of ``aligned`` hold each pair: pair, docs, and best: whether no pair with the same first id is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(docs)], names=["pair", "docs"])

    counts = aligned.select("pairs").mapInArrow(count, "pair int, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    first = F.floor(F.col("pair") / b_size)
    highest = counts.groupBy(first.alias("a")).agg(F.max("docs").alias("highest"))
    return counts.withColumn("a", first).join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, max_pairs: int = 8_000_000) -> DataFrame:
    """Add to the rows of ``aligned`` n_links, n_best (links whose pair is a best one) and count_sum (over all links the number
    of documents that hold the pair), and drop pairs and times.

    ``counts`` comes from ``pair_counts``. Up to ``max_pairs`` rows of it are sent to all tasks; a larger table is joined.
    """
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    aligned = aligned.withColumn("n_links", n_links)
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    if counts.count() > max_pairs:
        rows = aligned.withColumn("row", F.monotonically_increasing_id())
        links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*").withColumnRenamed("pairs", "pair")
        sums = links.join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
        return rows.join(sums, "row", "left").select(*kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))

    table = counts.orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = shared.value
        for batch in batches:
            linked, times = batch.column("pairs"), batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pairs, linked.flatten().to_numpy())
            ends = np.append(0, np.cumsum(linked.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(v))[ends]) for v in (times * best[at], times * docs[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long")

"""Harmonic packing of tokenized documents into training sequences.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: ``k`` such pieces always fit one
sequence. Every task keeps one open sequence per class and closes it at exactly ``k`` pieces, so
no task needs to know what another holds and nothing is shuffled.

Harmonic packing wastes space when a piece is much shorter than ``capacity / k``. Documents may be
cut, so each one is first cut into pieces close to such a fraction (``harmonic_cuts``). Sequences
left open at the end of a task are strung together and cut at the capacity, which leaves at most
a few short sequences per task, each as long as a power of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .worker_state import held

PIECES_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
                 "sequence_id long, offset long")


def harmonic_cuts(n: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of an ``n``-token document, in order.

    Full sequences come first. The rest stays whole if a sequence of such pieces is padded by at
    most ``slack`` tokens; else the longest piece of the form ``capacity // k`` is cut off.
    """
    cuts = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        if capacity - (capacity // rest) * rest <= slack:
            cuts.append(rest)
            break
        piece = capacity // -(-capacity // rest)
        cuts.append(piece)
        rest -= piece
    return cuts


class WordCachedTokenizer:
    """Token ids of whole texts, encoding each distinct run between blanks once.

    Exact for tokenizers that drop white space and never join characters across it. The cache is
    emptied when it holds ``max_words`` runs, so memory stays bounded.

    New runs that are plain words, with or without a comma or full stop, are encoded by the tokenizer's
    model alone, as lower-case words that other runs share. This is used only if the tokenizer
    treats such words that way (``_splits_words``).
    """

    def __init__(self, path: str, max_words: int = 1_300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.max_words = max_words
        self.splits_words = self._splits_words()
        self.marks = {m: np.array(self._ids(self.tokenizer, m), np.uint32).tobytes() for m in ("", ",", ".")}
        self._reset()

    @staticmethod
    def _ids(tokenizer, text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def _splits_words(self) -> bool:
        return all(self._ids(self.tokenizer, word + mark) == self._ids(self.words, word.lower()) + self._ids(self.tokenizer, mark)
                   for word in ("Word", "streets", "ÉTÉ", "Größe", "NIÑOS", "unrelatedness", "мир", "東京") for mark in ("", ",", "."))

    def _reset(self) -> None:
        self.index: dict[str, int] = {}
        self.known: dict[str, bytes] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)

    def _learn(self, runs: list[str]) -> None:
        plain, other = [], []
        for run in runs:
            mark = run[-1:] if run[-1:] in (",", ".") else ""
            word = run[:-1] if mark else run
            # Capital sigma has two lower-case forms; compatibility letters change under normalization.
            # A letter whose lower-case form has a mark of its own (İ) is split there.
            if self.splits_words and word.isalpha() and word.lower().isalpha() and (word.isascii() or ("Σ" not in word and is_normalized("NFC", word))):
                plain.append((run, word.lower(), mark))
            else:
                other.append(run)
        new = [w for w in dict.fromkeys(word for _, word, _ in plain) if w not in self.known]
        if new:
            # One call for all words is several times faster than one for each.
            joined = self.words.encode(" ".join(new), add_special_tokens=False)
            ids, begin = np.array(joined.ids, np.uint32).tobytes(), 0
            for word, end in zip(new, (4 * np.cumsum(np.bincount(joined.word_ids, minlength=len(new)))).tolist()):
                self.known[word] = ids[begin:end]
                begin = end
        encoded = [self.known[word] + self.marks[mark] if mark else self.known[word] for _, word, mark in plain]
        encoded += [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch(other, add_special_tokens=False)]
        n, lengths = len(self.index), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        while n + len(encoded) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        begin, total = self.starts[n], int(lengths.sum())
        while begin + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[begin:begin + total] = np.frombuffer(b"".join(encoded), np.uint32)
        self.starts[n + 1:n + 1 + len(encoded)] = begin + np.cumsum(lengths)
        self.index.update(zip((*(run for run, _, _ in plain), *other), range(n, n + len(encoded))))

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if len(self.index) > self.max_words:
            self._reset()
        try:
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        except KeyError:
            self._learn([w for w in dict.fromkeys(words) if w not in self.index])
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        begins = self.starts[at]
        lengths = self.starts[at + 1] - begins
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]


class _Packer:
    """The open sequences of one task and the rows of those already closed."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        """``piece``: document, start, token ids, tokens of the document."""
        k = self.capacity // len(piece[2])
        bin_ = self.open.setdefault(k, [])
        bin_.append(piece)
        if len(bin_) == k:
            self.close(self.open.pop(k))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """String the pieces of all open sequences together and cut them at the capacity, the last
        stretch into powers of two."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        self.open = {}
        left = sum(len(p[2]) for p in pieces)
        room, bin_ = 0, []
        for doc, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                bin_.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self.close(bin_)
                    bin_ = []

    def take(self) -> pa.RecordBatch:
        names = ("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*self.rows) if self.rows else [()] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=list(names))
        self.rows = []
        return batch


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   slack: int = 20) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack every token into sequences of at most ``capacity``.

    Returns one row per piece: the document, the piece's first token there (``start``), its
    ``length``, its ids as little-endian unsigned 32-bit integers (``token_ids``), the document's
    token count, and the sequence and offset it fills. ``end_id`` follows each document's tokens.

    A null or empty text gives the single token ``end_id``. Repeated rows are packed once each.
    Long documents span several sequences. An empty table gives no rows. Other columns are ignored.
    ``tokenizer_path`` must exist on every executor. Sequence ids hold the task's partition number,
    so a task that is run again writes the same ones.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = held(("packing", tokenizer_path), lambda: WordCachedTokenizer(tokenizer_path))
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in harmonic_cuts(len(ids), capacity, slack):
                    packer.add((doc, start, ids[start:start + length].copy(), len(ids)))
                    start += length
                if len(packer.rows) >= 10_000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)

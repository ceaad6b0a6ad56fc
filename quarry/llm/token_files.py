"""Token ids in files, coded by a static range asymmetric numeral system (rANS).

Documents are written in the order of their ids. A stretch of them shares one frequency table, counted over all its
tokens, so a token takes about as many bits as its rarity asks for. The stretch is cut into blocks that are coded
apart from each other. A block interleaves many coder states: state ``i`` codes tokens ``i``, ``i + lanes``, and so
on, and all of them advance together in NumPy.

Each row of the files is a stretch. Its checkpoints give the first token, the first byte and the checksum of every
block, so blocks can be decoded in parallel or one at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .word_tokens import WordTokens, byte_level_tokenizer, byte_level_words, split_words
from .worker_state import held

LANES = 2048
BLOCK_TOKENS = 1 << 20
STRETCH_TOKENS = 4 * BLOCK_TOKENS
#: Frequencies of a table add up to two to this power.
SCALE = 20
#: States stay at or above this value and below its product with two to the 32.
LOW = np.uint64(1 << 31)
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE)

FILES_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, frequencies binary, "
                "checkpoints array<struct<token: long, byte: long, crc32: long>>, data binary")


class FrequencyTable:
    """Shares of the distinct tokens of a stretch, as whole numbers that add up to two to the ``SCALE``."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray):
        self.tokens, self.shares = tokens.astype(np.uint32), shares.astype(np.uint64)
        self.begins = np.cumsum(self.shares) - self.shares

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """Every token that occurs gets a share of at least 1."""
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        if len(tokens) > 1 << SCALE:
            raise ValueError(f"{len(tokens)} distinct tokens do not fit a table of {1 << SCALE} places")
        counts = counts[tokens]
        shares = 1 + counts * ((1 << SCALE) - len(tokens)) // max(1, counts.sum())
        if len(tokens):
            shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
        return cls(tokens, shares)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.tokens, prepend=np.uint32(0)), self.shares.astype(np.uint32)]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        steps, shares = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps), shares)

    def encode(self, ids: np.ndarray, lanes: int = LANES) -> bytes:
        """A block: the final states, then the 32-bit words in the order in which the decoder needs them."""
        places = np.searchsorted(self.tokens, ids) if len(self.tokens) < 256 else self._place()[ids]
        shares, begins = self.shares[places], self.begins[places]
        limits = shares << np.uint64(63 - SCALE)
        states, words = np.full(min(lanes, len(ids)), LOW), []
        for begin in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            share = shares[begin:begin + lanes]
            state = states[:len(share)]
            full = state >= limits[begin:begin + lanes]
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> _WORD, state)
            times = state // share
            states[:len(share)] = (times << _SCALE) + (state - times * share) + begins[begin:begin + lanes]
        return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def _place(self) -> np.ndarray:
        place = np.zeros(int(self.tokens[-1]) + 1, np.int64)
        place[self.tokens] = np.arange(len(self.tokens))
        return place

    def decoder(self) -> BlockDecoder:
        return BlockDecoder(self)


class BlockDecoder:
    """Decodes blocks of one table."""

    def __init__(self, table: FrequencyTable):
        places = np.repeat(np.arange(len(table.tokens)), table.shares.astype(np.int64))
        self.tokens, self.shares = table.tokens[places], table.shares[places]
        self.offsets = np.arange(len(places), dtype=np.uint64) - table.begins[places]

    def decode(self, data: bytes, n: int, lanes: int = LANES) -> np.ndarray:
        """The ``n`` tokens of a block."""
        lanes = min(lanes, n)
        states = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        words, at = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64), 0
        out = np.empty(n, np.uint32)
        for begin in range(0, n, max(1, lanes)):
            state = states[:n - begin]
            slots = (state & np.uint64((1 << SCALE) - 1)).astype(np.int64)
            out[begin:begin + len(slots)] = self.tokens[slots]
            state = self.shares[slots] * (state >> _SCALE) + self.offsets[slots]
            short = np.flatnonzero(state < LOW)
            state[short] = (state[short] << _WORD) | words[at:at + len(short)]
            at += len(short)
            states[:len(slots)] = state
        return out


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _stretch(part: int, first_token: int, docs: list, lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    """One row of a file: the coded ``ids`` of whole documents."""
    table, blocks, checkpoints, size = FrequencyTable.of(ids), [], [], 0
    for begin in range(0, len(ids), BLOCK_TOKENS):
        block = ids[begin:begin + BLOCK_TOKENS]
        blocks.append(table.encode(block))
        checkpoints.append({"token": begin, "byte": size, "crc32": _checksum(block)})
        size += len(blocks[-1])
    row = {"part": part, "first_token": first_token, "n_tokens": len(ids), "doc_ids": docs, "doc_tokens": lengths,
           "frequencies": table.to_bytes(), "checkpoints": checkpoints, "data": b"".join(blocks)}
    number = pa.int64()
    return pa.RecordBatch.from_pylist([row], pa.schema({
        "part": pa.int32(), "first_token": number, "n_tokens": number, "doc_ids": pa.list_(number), "doc_tokens": pa.list_(number),
        "frequencies": pa.binary(), "checkpoints": pa.list_(pa.struct({"token": number, "byte": number, "crc32": number})), "data": pa.binary()}))


class _DocumentEncoder:
    """Token ids of whole texts, each followed by ``end_id``."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end_id = byte_level_tokenizer(path), end_id
        self.words = WordTokens([byte_level_words(self.tokenizer)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` and the number of ids of each."""
        words = [split_words(t or "") for t in texts]
        starts = [e.ids for e in self.tokenizer.encode_batch_fast([w[0] for w in words], add_special_tokens=False)]
        (ids, lengths), = self.words.lookup([w for own in words for w in own[1:]])
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([len(w) - 1 for w in words])]
        parts, begin = [], 0
        for start, end in zip(starts, ends.tolist()):
            parts += [np.array(start, np.uint32), ids[begin:end], np.array([self.end_id], np.uint32)]
            begin = end
        counts = np.diff(ends, prepend=0) + [len(s) + 1 for s in starts]
        return np.concatenate(parts).astype(np.uint32), counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to the new folder ``path``, in ascending order of doc_id.

    ``end_id`` follows the tokens of each document; a null or empty text is that id alone. Strings of special tokens in a
    text become these tokens. Rows with a null doc_id come first, rows with equal ones in the order of their texts.
    Other columns are ignored, and an empty table gives files without rows. The tokenizer file must exist on every
    executor. A task holds one stretch of about four million tokens, or one document if that is longer.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("token files", tokenizer_path, end_id), lambda: _DocumentEncoder(tokenizer_path, end_id))
        part, first, docs, lengths, held_ids, waiting = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            for begin in range(0, len(batch), 64):
                rows = batch.slice(begin, 64)
                ids, counts = encoder.encode(rows.column(1).to_pylist())
                docs += rows.column(0).to_pylist()
                lengths += counts.tolist()
                held_ids.append(ids)
                waiting += len(ids)
                if waiting >= STRETCH_TOKENS:
                    yield _stretch(part, first, docs, lengths, np.concatenate(held_ids))
                    first, docs, lengths, held_ids, waiting = first + waiting, [], [], [], 0
        if docs:
            yield _stretch(part, first, docs, lengths, np.concatenate(held_ids))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(code, FILES_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files of ``path``: doc_id, start (tokens of all documents before it), n_tokens and token_ids
    (little-endian unsigned 32-bit integers). A block whose checksum is wrong raises an error."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, n, docs, lengths, table, checkpoints, data = (c[row] for c in batch.columns)
                decoder, data = FrequencyTable.from_bytes(table.as_py()).decoder(), data.as_buffer()
                points = [*checkpoints.as_py(), {"token": n.as_py(), "byte": len(data)}]
                ids = np.empty(n.as_py(), "<u4")
                for point, after in zip(points, points[1:]):
                    block = decoder.decode(data[point["byte"]:after["byte"]], after["token"] - point["token"])
                    if _checksum(block) != point["crc32"]:
                        raise ValueError(f"damaged block at token {start.as_py() + point['token']} in {path}")
                    ids[point["token"]:after["token"]] = block
                counts = lengths.values.to_numpy()
                ends = np.cumsum(counts)
                offsets = np.append(0, 4 * ends).astype(np.int64)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(start.as_py() + ends - counts), lengths.values, tokens.cast(pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "token_ids"])

    rows = spark.read.parquet(path)
    # One row for each file, however many documents there are.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before.alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "doc_ids", "doc_tokens", "frequencies", "checkpoints",
        "data").mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")

import os
import zlib

import numpy as np
import pytest

from quarry.llm.packing import harmonic_cuts, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 1]


def test_cuts_cover_every_length_and_pad_little():
    for n in range(1, 5000):
        cuts = harmonic_cuts(n, 2048, 20)
        assert sum(cuts) == n and min(cuts) > 0
        assert all(2048 - (2048 // c) * c <= 2048 // c + 20 for c in cuts)


@pytest.mark.parametrize("capacity", [2048, 64])
def test_every_token_lies_in_one_gapless_piece(spark, capacity):
    texts = [None, "", " \n ", "İstanbul DİYARBAKIR. Straße! Don't stop, ΣΑΣ 12½ é", "word " * 5000, "a b\tc d", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sequence_id string")
    rows = pack_documents(docs, TOKENIZER, capacity).collect()
    for i, text in enumerate(texts):
        ids = expected_ids(text)
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in pieces for t in np.frombuffer(r.token_ids, "<u4")] == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= capacity


def test_little_padding_on_a_table(spark, small_dir):
    rows = pack_documents(spark.read.parquet(f"{small_dir}/documents.parquet"), TOKENIZER).collect()
    filled = {}
    for r in rows:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
        assert zlib.crc32(r.token_ids) >= 0
    padding = sum(2048 - n for n in filled.values() if n & (n - 1))
    assert padding < 0.02 * sum(filled.values())


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0

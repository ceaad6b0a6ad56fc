import os

import numpy as np
import pytest

from quarry.llm import token_files
from quarry.llm.token_files import FrequencyTable, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: white space, marks, scripts and special strings that tokenizers treat differently.
TEXTS = [None, "", " ", "  two  spaces ", "a\n b", "tab\tx \n\n y", "don't I'LL, we're 12½ x²", "Größe. ÉTÉ, naïve...", "мир 東京 한국어 🙂🙂",
         "<|endoftext|> mid<|endoftext|>dle </s>", "▁odd blank　wide", "# same", "# same", "word " * 3000, "\x1cx \x85 y﻿"]


@pytest.mark.parametrize("n, kinds", [(1, 1), (5, 2), (2047, 9), (2048, 300), (2049, 300), (20_000, 5000)])
def test_blocks_decode_to_what_was_coded(n, kinds):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), kinds) * 7
    table = FrequencyTable.of(ids)
    again = FrequencyTable.from_bytes(table.to_bytes())
    assert int(again.shares.sum()) == 1 << token_files.SCALE
    for lanes in (1, 64, 2048):
        assert again.decoder().decode(table.encode(ids, lanes), n, lanes).tolist() == ids.tolist()


def test_a_token_takes_as_many_bits_as_its_rarity_asks_for():
    ids = np.random.default_rng(1).choice(4, 1 << 18, p=[0.7, 0.2, 0.09, 0.01])
    entropy = -sum(p * np.log2(p) for p in np.bincount(ids) / len(ids))
    assert 8 * len(FrequencyTable.of(ids).encode(ids, 64)) < 1.01 * entropy * len(ids)


def test_documents_come_back_in_order(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(-i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, start long").repartition(3)
    write_token_files(docs, f"{scratch}/ids", TOKENIZER)
    rows = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted(-i for i in range(len(TEXTS)))
    start = 0
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == [*tokenizer.encode(TEXTS[-r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(r.token_ids) // 4)
        start += r.n_tokens


def test_damage_is_found(spark, scratch):
    from pyspark.sql import functions as F

    write_token_files(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), f"{scratch}/ids", TOKENIZER)
    rows = spark.read.parquet(f"{scratch}/ids")
    other = F.transform("checkpoints", lambda c: c.withField("crc32", c["crc32"] + 1))
    rows.withColumn("checkpoints", other).write.parquet(f"{scratch}/damaged")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, f"{scratch}/damaged").collect()


def test_repeated_and_missing_ids_and_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([(1, "b"), (None, "c"), (1, "a"), (1, "a")], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/odd", TOKENIZER)
    rows = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (1, 2), (1, 4), (1, 6)]
    write_token_files(docs.limit(0), f"{scratch}/none", TOKENIZER)
    assert read_token_files(spark, f"{scratch}/none").count() == 0

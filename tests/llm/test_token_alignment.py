import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest

from quarry.llm.queries import aligned_tokenizers
from quarry.llm.token_alignment import SentencePieceSide, align_tokens, pair_counts, score_links

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: spaces, marks, scripts and special strings that the tokenizers treat differently.
TEXTS = [None, "", " ", "  two  spaces ", "a\n b", "tab\tx \n\n y", "don't I'LL, we're 12½ x²", "Größe. ÉTÉ, naïve... ﬁ", "мир 東京 한국어 🙂🙂",
         "<|endoftext|> mid<|endoftext|>dle </s> <s> <0x0A> [INST]", "has ▁ mark", "same text", "same text", "unrelatedness " * 700,
         "\x00 \x1cx \x85 y﻿", "indistinguishable interoperability"]


@pytest.fixture(scope="module")
def tools():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    return a, byte_of, SentencePieceProcessor(model_file=B)


def groups_and_links(text, tools):
    """Token by token, from the definition."""
    a, byte_of, b = tools
    if not text:
        return "", []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return "", []
    spans = []
    for parts in (a_parts, b_parts):
        ends = accumulate(map(len, parts))
        spans.append([(e - len(p), e) for e, p in zip(ends, parts)])
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups, begin = [], 0
    for cut in cuts:
        own = [",".join(str(i) for i, (s, e) in zip(ids, side) if begin <= s and e <= cut) for ids, side in zip((a_ids, b_ids), spans)]
        groups.append("|".join(own))
        begin = cut
    links = [(i, j) for i, (s, e) in zip(a_ids, spans[0]) for j, (t, f) in zip(b_ids, spans[1]) if s < f and t < e]
    return ";".join(groups), links


@pytest.fixture(scope="module")
def expected(tools):
    texts = [t[:2000] if t else t for t in TEXTS]
    return texts, [groups_and_links(t, tools) for t in texts]


def test_groups_and_links_follow_the_definition(spark, expected):
    texts, known = expected
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(2)
    aligned = align_tokens(docs, A, B)
    size = SentencePieceSide(B).size
    rows = {r.doc_id: r for r in aligned.collect()}
    for i, (groups, links) in enumerate(known):
        assert rows[i].groups == groups, texts[i]
        assert dict(zip(rows[i].pairs, rows[i].times)) == Counter(a * size + b for a, b in links)
    assert sum(bool(groups) for groups, _ in known) > 10

    held_by = Counter(pair for _, links in known for pair in set(links))
    highest = {}
    for (a, _), n in held_by.items():
        highest[a] = max(n, highest.get(a, 0))
    counts = pair_counts(aligned, size)
    for most in (10**6, 0):
        for r in score_links(aligned, counts, most).collect():
            links = known[r.doc_id][1]
            assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(held_by[p] == highest[p[0]] for p in links), sum(held_by[p] for p in links))


def test_digests_of_a_table(spark, small_dir, tools):
    rows = {r.doc_id: r for r in aligned_tokenizers(spark, small_dir).collect()}
    docs = [r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert len(rows) == len(docs)
    for d in sorted((d for d in docs if d.text), key=lambda d: len(d.text))[:25]:
        groups, links = groups_and_links(d.text, tools)
        assert rows[d.doc_id].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert rows[d.doc_id].n_links == len(links)


def test_an_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B)
    assert score_links(aligned, pair_counts(aligned, 32_000)).count() == 0

import math
import random
import re

import numpy as np
import pytest

from quarry.llm import ball_search
from quarry.llm.ball_search import BallTree, Best, search_documents, split_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    """Scores of every pair, straight from the definition."""
    texts = [(d, terms_of(t)) for d, t in docs]
    n_docs, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    rows = []
    for item, text in items:
        scores = []
        for doc, own in texts:
            score = 0
            for term in set(terms_of(text)) & set(own):
                found_in, times = sum(term in t for _, t in texts), own.count(term)
                m = 50 + (50 * len(own) * n_docs) // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in + 1))) * (1000000000 * times // (1000 * times + 20 * m))
            if score:
                scores.append((-score, doc))
        rows += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_terms():
    text = "Don't STOP_me-now; ÉTÉ 3½ x y\x7fz 東京。"
    assert [t.decode() for t in split_terms(text)] == terms_of(text)
    assert split_terms(None) == split_terms(" .,_\n") == []


@pytest.mark.parametrize("k", [1, 50])
def test_same_ranking_as_brute_force(spark, k, monkeypatch):
    rng = random.Random(k)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(5000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(300)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(60)] + [(5000, None), (5001, ""), (5002, "..."), (5003, "W1 " * 9000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(8, docs[0][1]), (9, None), (10, "nowhere"), (11, "")]
    found = search_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items, k))


def test_queries_in_several_passes(spark):
    docs, items = [(1, "a b c"), (2, "b c d"), (3, "e")], [(i, t) for i, t in enumerate(["a", "b d", "e", "c", "zz"])]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
                             shard_chars=3)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items, 50))


def test_trees_prune_without_loss():
    rng = np.random.default_rng(5)
    topic = np.repeat(np.arange(64), 125)
    terms = topic[:, None] * 12 + np.arange(12)
    values = 10**9 + rng.integers(0, 10**8, terms.shape)
    tree = BallTree(np.arange(len(topic)), np.arange(len(topic) + 1) * 12, terms.ravel(), values.ravel())
    query = np.arange(36, 60)
    wanted, best = np.zeros(2000, np.int64), Best(10)
    wanted[query] = 1
    visited = tree.search(query, wanted, best)
    scores = (values * wanted[terms]).sum(axis=1)
    order = np.lexsort((np.arange(len(scores)), -scores))[:10]
    assert best.docs.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()
    assert visited < len(tree.leaves) / 4


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (3, "x"), (3, "a"), (3, "a")], "item_id long, text string")
    rows = search_documents(docs, items).collect()
    assert sorted((str(r.item_id), r["rank"], r.doc_id) for r in rows) == [("3", 1, 1), ("3", 2, 1), ("None", 1, 1), ("None", 2, 1)]
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0

import random

import numpy as np
import pytest

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import near_duplicates, shingle_hashes, sketch


def groups_by_hand(texts, width, percent=80):
    """Size of each shingle set and smallest id of each group, from all pairs."""
    sets = {}
    for i, t in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, width):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "É", 6: "é", 7: "one two", 8: "two one"}
    for _ in range(12):  # families of copies, each with more edits than the last
        words = [rng.choice(vocabulary) for _ in range(rng.randint(15, 150))]
        for _ in range(rng.randint(2, 14)):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 14))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    order = list(texts)
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, texts[i], "x") for i in order], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert got == groups_by_hand(texts, width)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_are_full_and_estimate_similarity():
    words = [f"w{i}" for i in range(1200)]
    a, b = (shingle_hashes(" ".join(words[s:s + 1000]), 1) for s in (0, 111))
    for n in (1, 2, 50, 1000):
        assert len(sketch(a[:n])) == 150 and sketch(a[:n]).max() < np.iinfo(np.uint64).max
    assert abs((sketch(a, 2000) == sketch(b, 2000)).mean() - 889 / 1111) < 0.04


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)] + [(7, 8), (8, 9), (9, 7), (7, 8), (3, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 400 for i in [*range(400, 450), 500]}, 7: 7, 8: 7, 9: 7}

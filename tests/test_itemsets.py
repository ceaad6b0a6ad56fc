"""Frequent itemsets on the divisor baskets and the twelve digit baskets."""

import itertools

import pytest

from quarry.operators import itemsets as its
from quarry.operators.joins import group_pairs


@pytest.fixture(scope="module")
def divisors(spark):
    # Item i is in basket b when i divides b, for baskets 1 to 100.
    rows = [(b, i) for b in range(1, 101) for i in range(1, b + 1) if b % i == 0]
    return its.basket_members(spark.createDataFrame(rows, "basket_id long, item_id long"))


@pytest.fixture(scope="module")
def twelve(spark):
    baskets = ["123", "234", "345", "456", "135", "246", "134", "245", "356", "124", "235", "346"]
    rows = [(b, int(c)) for b, digits in enumerate(baskets, start=1) for c in digits]
    return its.basket_members(spark.createDataFrame(rows, "basket_id long, item_id long"))


def test_divisor_items_pairs_and_sizes(divisors):
    assert sorted(r.item for r in its.frequent_items(divisors, 5).collect()) == list(range(1, 21))
    assert its.frequent_pairs(divisors, 5).count() == 56
    assert its.basket_sizes(divisors).groupBy().sum("items").first()[0] == 482


def test_rule_confidences_with_multi_item_antecedents(divisors):
    sets = its.frequent_itemsets(divisors, 1)
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in its.association_rules(sets, 0.0).collect()}
    assert rules[((5, 7), 2)] == pytest.approx(1 / 2)
    assert rules[((2, 3, 4), 5)] == pytest.approx(1 / 8)


def test_itemsets_equal_brute_force(twelve):
    baskets = {}
    for r in twelve.collect():
        baskets.setdefault(r.basket, set()).add(r.item)
    want = {}
    items = sorted({i for b in baskets.values() for i in b})
    for size in range(1, 4):
        for combo in itertools.combinations(items, size):
            support = sum(1 for b in baskets.values() if set(combo) <= b)
            if support >= 3:
                want[combo] = support
    got = {tuple(r["items"]): r.support for r in its.frequent_itemsets(twelve, 3).collect()}
    assert got == want


def test_pcy_passes_on_twelve_baskets(twelve):
    assert {r.item: r.support for r in its.frequent_items(twelve, 4).collect()} == {1: 4, 2: 6, 3: 8, 4: 8, 5: 6, 6: 4}
    buckets = {r.bucket: (r["count"], r.frequent) for r in its.pair_buckets(twelve, 11, 4).collect()}
    assert [buckets.get(b, (0, False))[0] for b in range(1, 11)] == [5, 5, 3, 6, 1, 3, 2, 6, 3, 2]
    assert sorted(b for b, (_, f) in buckets.items() if f) == [1, 2, 4, 8]
    cands = {(r.item_a, r.item_b): r.support for r in its.pcy_pairs(twelve, 11, 4).collect()}
    assert sorted(cands) == [(1, 2), (1, 4), (2, 4), (2, 6), (3, 4), (3, 5), (4, 6), (5, 6)]
    frequent = {p for p, s in cands.items() if s >= 4}
    assert frequent == {(2, 4), (3, 4), (3, 5)}
    assert frequent == {(r.item_a, r.item_b) for r in its.frequent_pairs(twelve, 4).collect()}


def test_pairs_are_formed_in_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(its, "TASK_PAIRS", 100)
    members = spark.createDataFrame([(b, i) for b in range(100) for i in range(b % 7, b % 7 + 8)], "basket long, item long")
    pairs = its._member_pairs(members)
    assert pairs.rdd.getNumPartitions() >= 28 and pairs.distinct().count() == pairs.count() == 2800


def test_members_are_shuffled_once_for_both_sides_of_their_pairs(spark):
    members = spark.createDataFrame([(b, i) for b in range(50) for i in range(b % 7)] + [(None, 1), (None, 2), (3, None)], "basket long, item long")
    pairs = its._member_pairs(members)
    want = sorted((b, i, j) for b in range(50) for i, j in itertools.combinations(range(b % 7), 2))
    assert sorted(map(tuple, pairs.collect())) == want
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_bucket_pairs_are_the_same_with_known_basket_sizes(spark, twelve, monkeypatch):
    want = sorted(map(tuple, its.pcy_pairs(twelve, 11, 4).collect()))
    sizes = its.basket_sizes(twelve)
    assert sorted(map(tuple, its.pcy_pairs(twelve, 11, 4, sizes).collect())) == want
    # The baskets are large enough to be split now.
    monkeypatch.setattr(its, "group_pairs", lambda *a, **k: group_pairs(*a, **k, chunk_rows=2))
    assert sorted(map(tuple, its.pcy_pairs(twelve, 11, 4, sizes).collect())) == want

"""Recommendation lists and their comparison against brute force, and what the compared models promise."""

import random
from collections import Counter

import pytest

from quarry.operators import recommendations as rec
from quarry.plans import ratings


def _rated(spark, seed=3, users=12, items=15):
    rng = random.Random(seed)
    # The last user has rated everything.
    rows = [(u, i, float(rng.randint(1, 5))) for u in range(users) for i in range(items) if u == users - 1 or rng.random() < 0.4]
    return rows, spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_popular_unseen_equals_brute_force(spark):
    rows, table = _rated(spark)
    counts = Counter(i for _, i, _ in rows)
    order = sorted(counts, key=lambda i: (-counts[i], i))
    expected = set()
    for user in {u for u, _, _ in rows}:
        seen = {i for u, i, _ in rows if u == user}
        expected |= {(user, rank, i) for rank, i in enumerate([i for i in order if i not in seen][:4], 1)}
    assert {tuple(r) for r in rec.popular_unseen(table, 4).collect()} == expected


def test_by_taste_equals_brute_force(spark):
    rows, table = _rated(spark, seed=8)
    rng = random.Random(1)
    # Few labels make many ties; items from 15 on are unrated, some have no label or a repeated one.
    genres = {i: rng.choice([["a"], ["b", "a"], ["a", "b", "a"], ["c", None], [], None, ["d"]]) for i in range(30)}
    genres[29] = ["never rated"]
    items = spark.createDataFrame(list(genres.items()), "movie_id long, genres array<string>")
    labels = {i: {g for g in gs or [] if g} for i, gs in genres.items()}
    mean = lambda x: sum(x) / len(x)
    expected = {}
    for user in {u for u, _, _ in rows}:
        own = {i: r for u, i, r in rows if u == user}
        taste = {g: mean([r for i, r in own.items() if g in labels[i]]) for i in own for g in labels[i]}
        score = {i: mean([taste[g] for g in gs if g in taste]) for i, gs in labels.items() if i not in own and gs & taste.keys()}
        for rank, i in enumerate(sorted(score, key=lambda i: (-round(score[i], 6), i))[:5], 1):
            expected[user, rank, i] = pytest.approx(score[i])
    assert {(r.user_id, r.rank, r.movie_id): r.score for r in rec.by_taste(table, items, 5).collect()} == expected


def test_lists_compared_counts_only_users_with_likes(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    lists = table([("x", 1, 10), ("x", 1, 11), ("x", 2, 10), ("x", 3, 12), ("none", 3, 12)], "method string, user_id long, movie_id long")
    rated = table([(7, 10), (8, 10), (9, 11)], "user_id long, movie_id long")
    likes = table([(1, 10), (1, 99), (2, 11), (4, 10)], "user_id long, movie_id long")
    found = {r.method: tuple(r)[1:] for r in rec.lists_compared(lists, rated, likes).collect()}
    assert found == {"x": (2, 3, 3, 1, 1 / 3, 1 / 3, 2, pytest.approx(5 / 3)), "none": (0, 0, 0, 0, None, None, 0, None)}


def test_trained_models_beat_the_mean(spark, small_dir, scratch):
    found = {r.model: r for r in ratings.rating_models_compared(spark, small_dir, f"{scratch}/models").collect()}
    assert len({(r.train_pairs, r.test_pairs) for r in found.values()}) == 1
    assert max(found["als"].train_mse, found["gradient"].train_mse) < found["mean"].train_mse
    end = spark.read.parquet(f"{scratch}/models/convergence").first()
    assert end.converged and end.end_length <= 0.01 * end.start_length
    assert spark.read.parquet(f"{scratch}/models/factors").count() > 0


def test_both_lists_are_judged_on_the_same_raters(spark, small_dir):
    rows = ratings.recommendation_lists_compared(spark, small_dir).collect()
    assert {r.method for r in rows} == {"factors", "popular"}
    assert len({(r.raters, r.recommended, r.likes) for r in rows}) == 1

"""Gradient factorization, ALS, the polynomial fit and the classifier pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import models
from quarry.plans import ratings as plans


@pytest.fixture(scope="module")
def small_ratings(spark):
    # Six raters, twelve items, about half the cells blank.
    rng = random.Random(11)
    rows = [(u, i, float(rng.randint(1, 5))) for u in range(6) for i in range(12) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_factors_of_much_rated_movies_are_found(spark, scratch):
    ratings = spark.range(40_000).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"), (F.col("id") % 3 + 2.0).alias("rating"),
                                         F.timestamp_seconds(F.lit(0)).alias("rated_at"))
    ratings.write.parquet(f"{scratch}/movie_ratings.parquet")
    rows = plans.gradient_factorization(spark, scratch, max_steps=20)
    assert rows.count() == 40_001 and rows.filter(F.exists("factors", lambda x: x.isNull() | F.isnan(x))).count() == 0
    completed = plans.complete_ratings_matrix(spark, scratch, raters=[1, 2], max_steps=20)
    assert completed.filter("prediction between 0 and 6").count() == 2


def test_polynomial_recovers_a_line_and_refuses_too_few_points(spark):
    pts = spark.createDataFrame([(float(x), 0.2 * x + 5) for x in range(100)], "x double, y double")
    coefs = dict(models.fit_polynomial(pts, "x", "y", 1))
    assert coefs[0] == pytest.approx(5.0) and coefs[1] == pytest.approx(0.2)
    quad = spark.createDataFrame([(float(x), 1 - 2 * x + 0.5 * x * x) for x in range(-5, 6)], "x double, y double")
    c = dict(models.fit_polynomial(quad, "x", "y", 2))
    assert (c[0], c[1], c[2]) == (pytest.approx(1), pytest.approx(-2), pytest.approx(0.5))
    with pytest.raises(ValueError):
        models.fit_polynomial(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "x", "y", 1)


def test_als_beats_the_mean_and_survives_a_round_trip(spark, scratch):
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(60, 3)), rng.normal(size=(40, 3))
    rows = [(u, i, float(users[u] @ items[i] + 3)) for u in range(60) for i in range(40) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    # Rank 3 plus a constant offset is rank 4; ALS has no bias term, so it needs the fourth factor.
    model = models.fit_als(df, rank=4, iterations=10, reg=0.01)
    reloaded = models.model_round_trip(model, scratch + "/als")
    a = models.predict_ratings(model, df).select("user_id", "movie_id", F.col("prediction").alias("p1"))
    b = models.predict_ratings(reloaded, df).select("user_id", "movie_id", F.col("prediction").alias("p2"))
    assert a.join(b, ["user_id", "movie_id"]).filter("abs(p1 - p2) > 1e-9").count() == 0
    mse = models.rating_mse(df, models.predict_ratings(model, df)).first().mse
    mean = df.agg(F.avg("rating")).first()[0]
    baseline = df.agg(F.avg(F.pow(F.col("rating") - mean, 2))).first()[0]
    assert mse < baseline / 10


def test_classifier_fits_once_and_names_every_slot(spark, scratch):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        color, size = rng.choice(["red", "blue", "green"]), rng.choice(["s", "m", None])
        x = rng.random()
        rows.append((i, color, size, x, 1.0 if (color == "red") ^ (x > 0.8) else 0.0))
    df = spark.createDataFrame(rows, "id long, color string, size string, x double, label double")
    model, plan = models.fit_logistic(df, ["color", "size"], ["x"])
    names = plan.slot_names()
    assert len(names) == (3 - 1) + (3 - 1) + 1 and "x" in names
    weights = models.feature_weights(model, plan, spark).collect()
    assert [w.weight for w in weights] == sorted((w.weight for w in weights), reverse=True)
    reloaded = models.model_round_trip(model, scratch + "/clf")
    unseen = spark.createDataFrame([(999, "purple", "xl", 0.5, 0.0)], df.schema)
    assert reloaded.transform(unseen).count() == 1
    acc = reloaded.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.8


def test_top_unseen_items_match_brute_force(spark):
    rng = np.random.default_rng(5)
    # Small whole numbers give many ties; the last user has seen every item.
    users, items = rng.integers(0, 3, (9, 2)).astype(float), rng.integers(0, 3, (14, 2)).astype(float)
    seen = {(u, i) for u in range(9) for i in range(14) if u == 8 or rng.random() < 0.3}
    table = lambda rows: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")
    # Rated pairs without factors are ignored.
    rated = spark.createDataFrame([*seen, (77, 1), (1, 77)], "user long, item long")
    expected = []
    for u in range(9):
        ranked = sorted((-(users[u] @ items[i]), i) for i in range(14) if (u, i) not in seen)[:4]
        expected += [(u, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    for blocks in ((4, 5), (100, 100)):
        assert sorted(map(tuple, models.top_unseen_items(table(users), table(items), rated, 4, *blocks).collect())) == expected

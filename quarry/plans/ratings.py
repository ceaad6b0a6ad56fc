"""Movie-rating jobs over ``movie_ratings(user_id, movie_id, rating, rated_at)``.

The raw log has late rows, re-ratings and exact repeats. ``latest_ratings`` reduces it to one
current rating per (rater, movie); every model and similarity job starts from that table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.operators import factorization as fac
from quarry.operators import models
from quarry.operators import recommendations as rec
from quarry.operators.relational import key_hash_split
from quarry.operators import similarity as sim
from quarry.session import cut_lineage, run_dir
from quarry.sources.delimited import read_csv
from quarry.sources.sinks import stored, write_table
from quarry.sources.tables import read_table, table_version

KEYS = ["user_id", "movie_id"]


def merge_latest(*logs: DataFrame) -> DataFrame:
    """One current row per (user_id, movie_id): the greatest rated_at wins, then the greatest
    rating. NULL ratings are ignored.

    The reduction is associative, commutative and idempotent, so merging a table with itself,
    with older rows or with its own earlier output changes nothing, and merging newer rows
    replaces only their pairs. One partially aggregated shuffle on the key.
    """
    rows = None
    for log in logs:
        part = log.select("user_id", "movie_id", "rating", "rated_at").filter(F.col("rating").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    best = rows.groupBy(*KEYS).agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    return best.select(*KEYS, F.col("_best.rating").alias("rating"), F.col("_best.rated_at").alias("rated_at"))


def upsert_ratings(spark: SparkSession, table: str | None, updates: DataFrame, output: str) -> DataFrame:
    """Merge ``updates`` into the ratings table stored at ``table`` (if any) and write the result
    to ``output``. Writing to a new folder keeps the old version readable until the new one is
    complete, so a stopped run can simply be repeated."""
    current = [spark.read.parquet(table)] if table else []
    write_table(merge_latest(*current, updates), output)
    return spark.read.parquet(output)


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings").select("user_id", "movie_id", "rating", "rated_at")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_latest(raw_ratings(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str, table: str | None = None, output: str | None = None) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at)``: the current rating of every pair, after merging the
    log into the ratings table at ``table`` (if any). See ``upsert_ratings``."""
    return upsert_ratings(spark, table, raw_ratings(spark, data_dir), output or run_dir(spark, "ratings"))


def ratings_split(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The sides of ``split_ratings``, written as one table with a folder for each side."""
    return stored(split_ratings(spark, data_dir), "ratings-split", output, partition_by=["side"])


def split_ratings(spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.5, 0.5), seed: int = 12345) -> DataFrame:
    """``(user_id, movie_id, rating, side)``: each current rating on side 'train' or 'test'.

    The side depends only on the pair and the seed (a hash), never on partitioning or order.
    """
    split = key_hash_split(current_ratings(spark, data_dir), KEYS, weights, seed)
    return split.select(*KEYS, "rating", "side")


def write_split(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write the training and test tables under ``output``."""
    split = split_ratings(spark, data_dir)
    write_table(split.filter(F.col("side") == "train").drop("side"), f"{output}/train", mode)
    write_table(split.filter(F.col("side") == "test").drop("side"), f"{output}/test", mode)
    return f"{output}/train", f"{output}/test"


def ratings_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row profiling the raw log: rows, NULL ratings, raters, movies, rating sum and mean,
    distinct pairs, first and last time."""
    return raw_ratings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull()).alias("null_ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.count_distinct("movie_id").alias("movies"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("rating_mean"),
        F.count_distinct("user_id", "movie_id").alias("pairs"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


# -- ALS ----------------------------------------------------------------------------------

def _side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return split_ratings(spark, data_dir).filter(F.col("side") == side).drop("side")


_ALS_PATHS: dict[tuple, str] = {}


def _model_key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "movie_ratings")


def train_als(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[ALSModel, str]:
    """Fit ALS (rank 10, 5 iterations, regularisation 0.01) on the training side, save it and
    return the reloaded model with its path."""
    model = models.fit_als(_side(spark, data_dir, "train"), rank=10, iterations=5, reg=0.01)
    path = path or f"{run_dir(spark, 'als-model')}/model"
    reloaded = models.model_round_trip(model, path)
    _ALS_PATHS[_model_key(spark, data_dir)] = path
    return reloaded, path


def saved_als(spark: SparkSession, data_dir: str) -> ALSModel:
    """The saved factor model of these ratings, trained on first use in this application."""
    key = _model_key(spark, data_dir)
    if key not in _ALS_PATHS:
        train_als(spark, data_dir)
    return ALSModel.load(_ALS_PATHS[key])


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kind, id, features)``: the learned factors of every training rater and movie."""
    model, _ = train_als(spark, data_dir)
    return models.als_factors(model)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, movie_id, rating, prediction)`` for test pairs whose rater and movie were seen
    in training."""
    model = saved_als(spark, data_dir)
    test = _side(spark, data_dir, "test")
    return models.predict_ratings(model, test).select(*KEYS, "rating", "prediction")


def als_test_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pairs, mse)`` of the factor model on the held-out side."""
    pred = als_predict(spark, data_dir)
    return pred.agg(F.count(F.lit(1)).alias("pairs"),
                    F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))


def als_recommend_top10(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """``(user_id, rank, movie_id, predicted)``: each rater's k best unrated movies.

    Movies the rater rated in training are left out; ties go to the smaller movie id.
    """
    model = saved_als(spark, data_dir)
    rated = _side(spark, data_dir, "train").select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    top = models.top_unseen_items(model.userFactors, model.itemFactors, rated, k).withColumnsRenamed({"user": "user_id", "item": "movie_id"})
    return stored(top, "recommendations", output, mode)


def als_parameter_search(spark: SparkSession, data_dir: str, ranks: Sequence[int] = (5, 10, 20),
                         regs: Sequence[float] = (0.01, 0.1), output: str | None = None) -> DataFrame:
    """``(factors, regularisation, validation_mse, chosen, test_mse)``: one row per candidate model.

    A fifth of the training side validates candidates that are fitted on the rest. The one with the
    lowest error (then fewer factors, then more regularisation) is fitted again on the whole training
    side, saved to ``output`` and measured on the test side, which has no part in the choice.
    """
    sides = cut_lineage(split_ratings(spark, data_dir))
    train, test = (sides.filter(F.col("side") == side).drop("side") for side in ("train", "test"))
    inner = cut_lineage(key_hash_split(train, KEYS, (0.8, 0.2), seed=2024))
    fit, validation = (inner.filter(F.col("side") == side).drop("side") for side in ("train", "test"))

    def error(model: ALSModel, pairs: DataFrame) -> float | None:
        return models.predict_ratings(model, pairs).agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]

    found = {(rank, reg): error(models.fit_als(fit, rank=rank, iterations=5, reg=reg), validation) for rank in ranks for reg in regs}
    best = min(found, key=lambda c: (math.inf if found[c] is None else found[c], c[0], -c[1]))
    model = models.model_round_trip(models.fit_als(train, rank=best[0], iterations=5, reg=best[1]),
                                    output or f"{run_dir(spark, 'als-model')}/model")
    test_mse = error(model, test)
    rows = [(rank, reg, mse, (rank, reg) == best, test_mse if (rank, reg) == best else None) for (rank, reg), mse in found.items()]
    return spark.createDataFrame(rows, "factors int, regularisation double, validation_mse double, chosen boolean, test_mse double")


def rating_models_compared(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``(model, train_pairs, train_mse, test_pairs, test_mse)`` of the mean training rating ('mean'), the saved factor
    model ('als') and gradient factors trained to convergence ('gradient'), all on the same ratings.

    Test pairs count if rater and movie occur in the training side. The gradient factors are written to
    ``output/factors`` and the length of the loss's gradient at start and end to ``output/convergence``.
    """
    folder = output or run_dir(spark, "rating-models")
    sides = cut_lineage(split_ratings(spark, data_dir))
    train = sides.filter("side = 'train'")
    # Averaged steps lead to the same minimum as summed ones, and popular movies don't limit their rate.
    fit = fac.fit_gradient_factors(train, k=2, alpha=0.1, beta=0.02, tol=0.0, max_steps=5000, average=True, flat=0.01)
    write_table(fit.as_rows(), f"{folder}/factors")
    write_table(spark.createDataFrame([(fit.steps, fit.converged, *fit.slopes)], "steps int, converged boolean, start_length double, end_length double"),
                f"{folder}/convergence")
    mean = train.agg(F.avg("rating")).first()[0]
    side = lambda table, key, name: table.select(F.col("id").alias(key), F.array("f0", "f1").alias(name))
    both = sides.join(side(fit.users, "user_id", "p"), "user_id").join(side(fit.items, "movie_id", "q"), "movie_id")
    guesses = {"mean": F.lit(mean), "als": F.col("prediction"), "gradient": F.col("p")[0] * F.col("q")[0] + F.col("p")[1] * F.col("q")[1]}
    error = lambda guess, name: F.avg(F.when(F.col("side") == name, F.pow(F.col("rating") - guess, 2)))
    found = models.predict_ratings(saved_als(spark, data_dir), both).agg(
        *(F.count_if(F.col("side") == name).alias(name) for name in ("train", "test")),
        *(error(guess, name).alias(f"{model}_{name}") for model, guess in guesses.items() for name in ("train", "test"))).first()
    return spark.createDataFrame([(m, found["train"], found[f"{m}_train"], found["test"], found[f"{m}_test"]) for m in guesses],
                                 "model string, train_pairs bigint, train_mse double, test_pairs bigint, test_mse double")


def recommendation_lists_compared(spark: SparkSession, data_dir: str, liked: float = 3.0) -> DataFrame:
    """How well the factor model's top-ten lists ('factors') and plain popularity ('popular') meet what raters like in the
    test side, and how far they reach into the long tail. See ``recommendations.lists_compared``."""
    sides = cut_lineage(split_ratings(spark, data_dir))
    train, likes = sides.filter("side = 'train'"), sides.filter((F.col("side") == "test") & (F.col("rating") >= liked)).select(*KEYS)
    lists = als_recommend_top10(spark, data_dir).select(F.lit("factors").alias("method"), *KEYS).unionByName(
        rec.popular_unseen(train).select(F.lit("popular").alias("method"), *KEYS))
    return rec.lists_compared(cut_lineage(lists), train, likes)


def genre_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: for every rater the k unrated movies of the genres it rates highest, movies that
    nobody has rated yet included. See ``recommendations.by_taste``."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "genres")
    return rec.by_taste(current_ratings(spark, data_dir), movies, k)


# -- movie catalogue ------------------------------------------------------------------------

MOVIE_FIELDS = StructType([StructField("movie_id", LongType()), StructField("title", StringType()), StructField("genres", StringType())])


def import_movies(spark: SparkSession, source: str, output: str) -> DataFrame:
    """``(movie_id, title, genres)`` from the CSV files in ``source``, written to ``output/movies``.

    Titles stay as they are; genres are split at ``|``. Records without exactly three fields and a whole number as id go to
    ``output/quarantine`` with file name and reason.
    """
    rows = cut_lineage(read_csv(spark, source, MOVIE_FIELDS))
    bad = F.col("bad_record").isNotNull() | F.col("movie_id").isNull()
    reason = F.when(F.col("movie_id").isNull(), "movie_id is not a whole number").otherwise("not three fields")
    write_table(rows.filter(bad).select("file_name", F.col("bad_record").alias("record"), reason.alias("reason")), f"{output}/quarantine")
    text = lambda c: F.coalesce(c, F.lit(""))
    genres = F.filter(F.split(text("genres"), r"\|", -1), lambda g: text("genres") != "")
    return stored(rows.filter(~bad).select("movie_id", text("title").alias("title"), genres.alias("genres")), "movies", f"{output}/movies")


# -- gradient factorization -----------------------------------------------------------------

def _fit(spark: SparkSession, data_dir: str, alpha, max_steps: int, seed: int, keep_diverged: bool = False) -> fac.FactorFit:
    """Factors by the summed steps, at the given rate. Very popular movies can make it too high. Then factors come from
    the first half of it, or half of that, whose loss falls; with ``keep_diverged`` the trace is that of the given rate."""
    return fac.fit_gradient_factors(current_ratings(spark, data_dir), k=2, alpha=alpha, beta=0.02, tol=0.001,
                                    max_steps=max_steps, seed=seed, keep_diverged=keep_diverged, halve_rate=not keep_diverged)


def gradient_factorization(spark: SparkSession, data_dir: str, max_steps: int = 1000, seed: int = 7) -> DataFrame:
    """``(kind, id, factors, steps, converged)``: K = 2 factors by full-batch gradient steps."""
    fit = _fit(spark, data_dir, 0.0002, max_steps, seed)
    return fit.as_rows().withColumn("steps", F.lit(fit.steps)).withColumn("converged", F.lit(fit.converged))


def gradient_factor_trace(spark: SparkSession, data_dir: str, max_steps: int = 1000, seed: int = 7) -> DataFrame:
    """``(step, alpha, loss, delta)``: the loss after every gradient step."""
    return fac.training_trace(_fit(spark, data_dir, 0.0002, max_steps, seed, keep_diverged=True), spark)


def decayed_factorization(spark: SparkSession, data_dir: str, max_steps: int = 1000, seed: int = 7) -> DataFrame:
    """``(step, alpha, loss, delta)`` with the rate 0.001 cut by 2% after step 0 and every 100 steps.

    With very popular movies this rate is too high, and the losses grow beyond all bounds. They are reported all the same.
    """
    return fac.training_trace(_fit(spark, data_dir, fac.decayed_rate(0.001, 0.02, 100), max_steps, seed, keep_diverged=True), spark)


def factor_loss(spark: SparkSession, data_dir: str, value: float = 0.1, k: int = 2, beta: float = 0.02) -> DataFrame:
    """``(cells, loss)`` of constant stand-in factors (every entry ``value``) for every rater and
    movie of the current ratings."""
    latest = current_ratings(spark, data_dir)
    users = fac.constant_factors(latest.select("user_id").distinct(), "user_id", k, value)
    items = fac.constant_factors(latest.select("movie_id").distinct(), "movie_id", k, value)
    return fac.factor_loss(latest, users, items, beta)


def most_active_raters(spark: SparkSession, data_dir: str, n: int = 5) -> list[int]:
    rows = (current_ratings(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.col("c").desc(), F.col("user_id")).limit(n).collect())
    return [r["user_id"] for r in rows]


def complete_ratings_matrix(spark: SparkSession, data_dir: str, raters: Sequence[int] | None = None,
                            max_steps: int = 1000, seed: int = 7) -> DataFrame:
    """``(user_id, movie_id, prediction)``: every movie predicted for the chosen raters (by
    default the five most active) from the gradient factors."""
    chosen = list(raters) if raters is not None else most_active_raters(spark, data_dir)
    fit = _fit(spark, data_dir, 0.0002, max_steps, seed)
    ids = spark.createDataFrame([(int(u),) for u in chosen], "id bigint")
    return fac.reconstruct_ratings(fit.users, fit.items, ids)


# -- similarity of raters ----------------------------------------------------------------------

def _set_pairs(latest: DataFrame, threshold: float) -> DataFrame:
    pairs = sim.set_similarity_pairs(latest, "user_id", "movie_id", threshold)
    return pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "shared", "jaccard", "binary_cosine")


def rated_set_similarity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """``(user_a, user_b, shared, jaccard, binary_cosine)`` of rated-movie sets with Jaccard ≥ t."""
    return _set_pairs(current_ratings(spark, data_dir), threshold)


def liked_set_similarity(spark: SparkSession, data_dir: str, threshold: float = 0.3, liked: float = 3.0) -> DataFrame:
    """The same over liked movies (current rating at least ``liked``)."""
    return _set_pairs(current_ratings(spark, data_dir).filter(F.col("rating") >= F.lit(liked)), threshold)


def centered_ratings(spark: SparkSession, data_dir: str, mean_over: str = "all") -> DataFrame:
    """``(user_id, movie_id, centered)``: ratings minus the rater's mean."""
    return sim.center_ratings(current_ratings(spark, data_dir), "user_id", "movie_id", "rating", mean_over)


def centered_cosine_pairs(spark: SparkSession, data_dir: str, queries: Sequence[int] | None = None) -> DataFrame:
    """``(query_id, user_id, score)``: cosine of centered rating vectors of raters sharing a movie."""
    return sim.centered_cosine_pairs(centered_ratings(spark, data_dir, "all"), "user_id", "movie_id", "centered", queries)


# -- reference SQL (DuckDB dialect) over the input tables registered as views ---------------

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rk
  FROM movie_ratings WHERE rating IS NOT NULL) WHERE rk = 1
"""

RATINGS_GLOBAL_STATS_SQL = """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE rating IS NULL)::BIGINT AS null_ratings,
       count(DISTINCT user_id)::BIGINT AS raters, count(DISTINCT movie_id)::BIGINT AS movies,
       sum(rating) AS rating_sum, avg(rating) AS rating_mean,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings))::BIGINT AS pairs,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings
"""

CENTERED_RATINGS_SQL = f"""
WITH l AS ({LATEST_RATINGS_SQL}),
n AS (SELECT count(DISTINCT movie_id)::DOUBLE AS n FROM l),
m AS (SELECT user_id, sum(rating) / (SELECT n FROM n) AS mean FROM l GROUP BY 1)
SELECT l.user_id, l.movie_id, l.rating - m.mean AS centered FROM l JOIN m USING (user_id)
"""

CENTERED_COSINE_PAIRS_SQL = f"""
WITH c AS ({CENTERED_RATINGS_SQL}),
norms AS (SELECT user_id, sqrt(sum(centered * centered)) AS norm FROM c GROUP BY 1),
dots AS (SELECT x.user_id AS a, y.user_id AS b, sum(x.centered * y.centered) AS d
         FROM c x JOIN c y ON x.movie_id = y.movie_id AND x.user_id <> y.user_id GROUP BY 1, 2)
SELECT dots.a AS query_id, dots.b AS user_id,
       CASE WHEN na.norm = 0 OR nb.norm = 0 THEN 0.0 ELSE greatest(-1, least(1, dots.d / (na.norm * nb.norm))) END AS score
FROM dots JOIN norms na ON na.user_id = dots.a JOIN norms nb ON nb.user_id = dots.b
"""


GENRE_RECOMMENDATIONS_SQL = f"""
WITH l AS ({LATEST_RATINGS_SQL}),
g AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL),
t AS (SELECT user_id, genre, avg(rating) AS taste FROM l JOIN g USING (movie_id) GROUP BY 1, 2),
s AS (SELECT user_id, movie_id, avg(taste) AS score FROM t JOIN g USING (genre) GROUP BY 1, 2),
r AS (SELECT user_id, movie_id, score, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)::INT AS rank
      FROM s ANTI JOIN l USING (user_id, movie_id))
SELECT user_id, rank, movie_id, score FROM r WHERE rank <= 10
"""


def _set_similarity_sql(where: str, threshold: float = 0.3) -> str:
    return f"""
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ({LATEST_RATINGS_SQL}) WHERE {where}),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT x.user_id AS a, y.user_id AS b, count(*) AS shared FROM s x JOIN s y
      ON x.movie_id = y.movie_id AND x.user_id < y.user_id GROUP BY 1, 2),
j AS (SELECT c.a, c.b, c.shared, c.shared / (na.n + nb.n - c.shared) AS jaccard, c.shared / sqrt(na.n * nb.n) AS binary_cosine
      FROM c JOIN n na ON na.user_id = c.a JOIN n nb ON nb.user_id = c.b)
SELECT a AS user_a, b AS user_b, shared::BIGINT AS shared, jaccard, binary_cosine FROM j WHERE jaccard >= {threshold}
"""


RATED_SET_SIMILARITY_SQL = _set_similarity_sql("TRUE")
LIKED_SET_SIMILARITY_SQL = _set_similarity_sql("rating >= 3")

FACTOR_LOSS_SQL = f"""
SELECT count(*)::BIGINT AS cells,
       coalesce(sum(pow(rating - 2 * 0.1 * 0.1, 2) + 0.02 / 2 * (2 * 0.1 * 0.1 + 2 * 0.1 * 0.1)), 0) AS loss
FROM ({LATEST_RATINGS_SQL})
"""

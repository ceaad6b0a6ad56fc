"""Feature pipelines, classification, regression and ALS, on Spark ML.

Fitting runs on executors (Spark ML aggregates gradients per partition); only model-sized
results (coefficients, category labels, factor counts) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group

# Text that stands for a missing category, so NULL is indexed as a category of its own.
MISSING_CATEGORY = "NULL"


def _filled(categorical: Sequence[str]) -> SQLTransformer:
    cols = ", ".join(f"coalesce(`{c}`, '{MISSING_CATEGORY}') AS `{c}_cat`" for c in categorical)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def index_categories(df: DataFrame, cols: Sequence[str]):
    """Fitted ``StringIndexerModel``: each category → index, most frequent first (ties by text);
    NULL is a category; unseen categories get the extra index ``len(labels)``."""
    filled = _filled(cols).transform(df)
    indexer = StringIndexer(inputCols=[f"{c}_cat" for c in cols], outputCols=[f"{c}_idx" for c in cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    return indexer.fit(filled)


@dataclass
class FeaturePlan:
    categorical: list[str]
    numeric: list[str]
    labels: list[list[str]]

    def slot_names(self) -> list[str]:
        """Names of the feature slots in order: one-hot slots (last category dropped), then numerics."""
        names = [f"{c}={lab}" for c, labs in zip(self.categorical, self.labels) for lab in labs[:-1]]
        return names + list(self.numeric)


def assemble_features(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> tuple[PipelineModel, FeaturePlan]:
    """Fitted feature stages: index categories, one-hot encode with the last category dropped,
    then concatenate encoded and numeric columns into ``features``.

    Encoders are fitted once, on ``train`` only. A category not seen in training is encoded like
    the dropped last category (all zeros), so every row can be scored.
    """
    categorical, numeric = list(categorical), list(numeric)
    filler = _filled(categorical)
    indexer = index_categories(train, categorical)
    labels = [list(x) for x in indexer.labelsArray]
    clamp = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST(least(`{c}_idx`, {len(labs) - 1}) AS DOUBLE) AS `{c}_code`" for c, labs in zip(categorical, labels)) + " FROM __THIS__")
    staged = clamp.transform(indexer.transform(filler.transform(train)))
    encoder = OneHotEncoder(inputCols=[f"{c}_code" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                            dropLast=True, handleInvalid="error").fit(staged)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    return PipelineModel(stages=[filler, indexer, clamp, encoder, assembler]), FeaturePlan(categorical, numeric, labels)


def one_hot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index and one-hot encode ``cols`` (last category dropped) into ``<col>_vec`` columns."""
    model, _ = assemble_features(df, cols, [])
    return model.transform(df)


def fit_logistic(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str = "label",
                 max_iter: int = 100) -> tuple[PipelineModel, FeaturePlan]:
    """Whole pipeline (feature stages + unregularised logistic regression, at most ``max_iter``
    iterations) fitted on ``train``."""
    features, plan = assemble_features(train, categorical, numeric)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=0.0,
                            elasticNetParam=0.0, standardization=True)
    lr_model = lr.fit(features.transform(train))
    return PipelineModel(stages=list(features.stages) + [lr_model]), plan


def predict_class(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score ``df``: the kept columns plus ``prediction``."""
    return model.transform(df).select(*keep, "prediction")


def feature_weights(model: PipelineModel, plan: FeaturePlan, spark: SparkSession) -> DataFrame:
    """``(slot, name, weight)``: every feature slot with its signed coefficient, largest first."""
    coefs = model.stages[-1].coefficients.toArray().tolist()
    names = plan.slot_names()
    if len(names) != len(coefs):
        raise ValueError(f"model has {len(coefs)} coefficients for {len(names)} named slots")
    rows = [(i, names[i], float(w)) for i, w in enumerate(coefs)]
    df = spark.createDataFrame(rows, "slot int, name string, weight double")
    return df.orderBy(F.col("weight").desc(), F.col("slot"))


def model_round_trip(model, path: str):
    """Save a model and load it back (pipeline or ALS model)."""
    model.write().save(path)
    if isinstance(model, ALSModel):
        return ALSModel.load(path)
    return PipelineModel.load(path)


def fit_polynomial(df: DataFrame, x: str, y: str, degree: int = 2) -> list[tuple[int, float]]:
    """Least-squares polynomial coefficients ``[(power, c_power)]`` for power 0..degree.

    Solved exactly by the normal equations (no regularisation). Fails when there are fewer
    distinct x values than ``degree + 1``, since the fit would not be unique.
    """
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    distinct_x = pts.agg(F.count_distinct("x").alias("d")).first()["d"]
    if distinct_x < degree + 1:
        raise ValueError(f"{distinct_x} distinct x values cannot determine a degree-{degree} polynomial")
    feats = pts.select(array_to_vector(F.array("x")).alias("x1"), "y")
    expanded = PolynomialExpansion(degree=degree, inputCol="x1", outputCol="features").transform(feats)
    lr = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, elasticNetParam=0.0,
                          solver="normal", standardization=False, fitIntercept=True)
    model = lr.fit(expanded)
    return [(0, float(model.intercept))] + [(p + 1, float(c)) for p, c in enumerate(model.coefficients.toArray())]


# -- alternating least squares -----------------------------------------------------------------

def fit_als(ratings: DataFrame, user: str = "user_id", item: str = "movie_id", value: str = "rating",
            rank: int = 10, iterations: int = 5, reg: float = 0.01, seed: int = 42) -> ALSModel:
    """Explicit-feedback ALS. Ids must fit in 32 bits, which is checked rather than assumed."""
    bounds = ratings.agg(F.min(user), F.max(user), F.min(item), F.max(item)).first()
    lo, hi = -(2 ** 31), 2 ** 31 - 1
    if any(v is not None and not (lo <= v <= hi) for v in bounds):
        raise ValueError("ALS needs user and item ids in the 32-bit integer range")
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol=user, itemCol=item, ratingCol=value,
              implicitPrefs=False, coldStartStrategy="drop", nonnegative=False, seed=seed)
    return als.fit(ratings.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item),
                                  F.col(value).cast("float").alias(value)))


def als_factors(model: ALSModel) -> DataFrame:
    """``(kind, id, features)``: user and item factors as double arrays."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").cast("array<double>").alias("features"))
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").cast("array<double>").alias("features"))
    return users.unionByName(items)


def predict_ratings(model: ALSModel, pairs: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Predicted ratings for given pairs; pairs with an unseen user or item give no row."""
    scored = model.transform(pairs.withColumn(user, F.col(user).cast("int")).withColumn(item, F.col(item).cast("int")))
    return scored.withColumn(user, F.col(user).cast("bigint")).withColumn(item, F.col(item).cast("bigint")) \
        .withColumn("prediction", F.col("prediction").cast("double"))


#: Users and items whose scores one task computes at once.
USER_BLOCK, ITEM_BLOCK = 2_000, 4_000


def top_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10,
                     user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """``(user, rank, item, predicted)``: the k items with the highest product of factors for every
    user, without those in ``seen(user, item)``; ties go to the smaller item.

    ``users`` and ``items`` are ``(id, features)``. Each task multiplies one block of users with one
    block of items and drops the seen cells, so at most k rows per user and item block leave it.
    """
    n_users, n_items = (max(1, math.ceil(t.count() / size)) for t, size in ((users, user_block), (items, item_block)))

    def block(col: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.col(col).cast("bigint")), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    factors = F.col("features").cast("array<double>").alias("features")
    ident, none = F.col("id").cast("bigint").alias("id"), F.lit(None)
    rows = users.select(block("id", n_users).alias("bu"), every(n_items).alias("bi"), F.lit(0).alias("side"), ident,
                        none.cast("bigint").alias("item"), factors)
    rows = rows.unionByName(items.select(every(n_users).alias("bu"), block("id", n_items).alias("bi"), F.lit(1).alias("side"), ident,
                                         none.cast("bigint").alias("item"), factors))
    rows = rows.unionByName(seen.select(block("user", n_users).alias("bu"), block("item", n_items).alias("bi"), F.lit(2).alias("side"),
                                        F.col("user").cast("bigint").alias("id"), F.col("item").cast("bigint").alias("item"),
                                        none.cast("array<double>").alias("features")))

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        u, v, cells = (pdf[pdf["side"] == side].sort_values("id") for side in range(3))
        if u.empty or v.empty:
            return pd.DataFrame({"user": [], "item": [], "predicted": []})
        uid, vid = u["id"].to_numpy(), v["id"].to_numpy()
        score = np.stack(u["features"].to_list()) @ np.stack(v["features"].to_list()).T
        cells = cells[cells["id"].isin(uid) & cells["item"].isin(vid)]
        score[np.searchsorted(uid, cells["id"].to_numpy()), np.searchsorted(vid, cells["item"].to_numpy().astype(np.int64))] = -np.inf
        order = np.argsort(-score, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(score, order, axis=1)
        row, place = np.nonzero(top > -np.inf)
        return pd.DataFrame({"user": uid[row], "item": vid[order[row, place]], "predicted": top[row, place]})

    found = rows.groupBy("bu", "bi").applyInPandas(best, "user long, item long, predicted double")
    ranked = top_k_per_group(found, ["user"], [F.col("predicted").desc(), F.col("item")], k)
    return ranked.select("user", F.col("rank").cast("int").alias("rank"), "item", "predicted")


def rating_mse(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = ("user_id", "movie_id"),
               value: str = "rating", prediction: str = "prediction") -> DataFrame:
    """``(pairs, mse)`` over pairs present in both tables."""
    joined = actual.select(*keys, value).join(predicted.select(*keys, prediction), list(keys))
    return joined.agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.pow(F.col(value) - F.col(prediction), 2)).alias("mse"))


def vector_column_to_array(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))

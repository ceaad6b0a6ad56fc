"""Recommendation lists without a trained model, and what lists are worth.

Users number many more than the things that tell items apart here: an item's place in the order of popularity, or its
set of genres. So lists are put together from places in an order, and no user is paired with every item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.ranking import top_k_per_group, with_positions


def _first_free(taken: Column, k: int) -> Column:
    """The first ``k`` numbers from 0 that are not in the array ``taken``."""
    return F.slice(F.array_except(F.sequence(F.lit(0).cast("long"), F.size(taken).cast("long") + F.lit(k - 1)), taken), 1, k)


def popular_unseen(ratings: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """``(user, rank, item)``: for every user the k items with most ``ratings`` that it did not rate itself; ties go to the
    smaller item. ``ratings`` must have one row per pair."""
    counts = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    order = broadcast_if_small(with_positions(counts, [F.col("_n").desc(), F.col(item)]).select(item, F.col("pos").cast("long").alias("pos")))
    taken = ratings.select(user, item).join(order, item).groupBy(user).agg(F.collect_list("pos").alias("taken"))
    free = taken.select(user, F.posexplode(_first_free(F.col("taken"), k)).alias("rank", "pos"))
    return free.join(order, "pos").select(user, (F.col("rank") + 1).alias("rank"), item)


def by_taste(ratings: DataFrame, items: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id",
             value: str = "rating", labels: str = "genres") -> DataFrame:
    """``(user, rank, item, score)``: for every user the k unrated ``items`` whose labels it rates highest.

    A user's taste for a label is the mean of its ratings of items with it. An item's score is the mean taste over its
    distinct labels that have one; items without such a label are left out. Ties (to six decimals) go to the smaller item.

    Items with equal labels have equal scores, so users are scored against sets of labels. A user's k best items lie in
    the k sets with the best first unrated item.
    """
    labelled = items.select(item, F.array_sort(F.array_distinct(F.array_compact(labels))).alias("set")).filter(F.size("set") > 0)
    in_set = Window.partitionBy("set").orderBy(item)
    places = labelled.withColumns({"pos": F.row_number().over(in_set).cast("long") - 1, "first": F.min(item).over(in_set)})
    placed = broadcast_if_small(places.select(F.col("first").alias("set"), "pos", item))
    labels_of = broadcast_if_small(places.filter("pos = 0").select(F.col("first").alias("set"), F.explode("set").alias("label")))

    rated = ratings.select(user, item, value).join(placed, item)
    taste = rated.join(labels_of, "set").groupBy(user, "label").agg(F.avg(value).alias("taste")).repartition(user)
    scored = taste.join(labels_of, "label").select(user, "set", "taste", F.lit(None).cast("long").alias("pos"))
    taken = rated.select(user, "set", F.lit(None).cast("double").alias("taste"), "pos").repartition(user)
    sets = scored.unionByName(taken).groupBy(user, "set").agg(F.avg("taste").alias("score"), F.collect_list("pos").alias("taken"))
    free = sets.select(user, "set", "score", _first_free(F.col("taken"), k).alias("free"))

    best = [F.round("score", 6).desc(), F.col(item)]
    leading = top_k_per_group(free.withColumn("pos", F.col("free")[0]).join(placed, ["set", "pos"]), [user], best, k)
    found = leading.select(user, "set", "score", F.explode("free").alias("pos")).join(placed, ["set", "pos"])
    return top_k_per_group(found, [user], best, k).select(user, "rank", item, "score")


def lists_compared(lists: DataFrame, ratings: DataFrame, likes: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """What the lists of each method are worth: ``(method, raters, recommended, likes, hits, precision, recall, movies,
    mean_popularity)``.

    ``lists`` is (method, user, item) and ``likes`` (user, item) what users turned out to like, without repeats. Users
    without a like don't count. An item's popularity is its number of ``ratings``.
    """
    popularity = broadcast_if_small(ratings.groupBy(item).agg(F.count(F.lit(1)).alias("popularity")))
    liked = likes.groupBy(user).agg(F.count(F.lit(1)).alias("likes"))
    entries = lists.join(liked, user).join(likes.select(user, item, F.lit(1).alias("hit")), [user, item], "left").join(popularity, item, "left")
    users = entries.groupBy("method", user).agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits"), F.first("likes").alias("likes"),
                                                F.sum(F.coalesce("popularity", F.lit(0))).alias("popularity"))
    totals = users.groupBy("method").agg(F.count(F.lit(1)).alias("raters"), *(F.sum(c).alias(c) for c in ("n", "hits", "likes", "popularity")))
    reach = entries.select("method", item).distinct().groupBy("method").agg(F.count(F.lit(1)).alias("movies"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return lists.select("method").distinct().join(totals, "method", "left").join(reach, "method", "left").select(
        "method", number("raters").alias("raters"), number("n").alias("recommended"), number("likes").alias("likes"), number("hits").alias("hits"),
        share("hits", "n").alias("precision"), share("hits", "likes").alias("recall"), number("movies").alias("movies"),
        share("popularity", "n").alias("mean_popularity"))

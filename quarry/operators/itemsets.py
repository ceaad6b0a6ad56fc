"""Frequent itemsets over baskets ``(basket_id, item)``.

Support counts baskets: an item counts once per basket however often it was scanned, and every
threshold is inclusive. Pair counting only ever pairs items inside a basket (a self-join on the
basket id, with very large baskets split across tasks), and candidate pruning is done with
semi-joins against the frequent items or buckets rather than collected sets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import bucket_of_pair
from quarry.operators.joins import broadcast_if_small, group_pairs
from quarry.session import cut_lineage

# Pairs that a task forms and counts in memory.
TASK_PAIRS = 1_000_000


def basket_members(baskets: DataFrame, basket: str = "basket_id", item: str = "item_id") -> DataFrame:
    """Distinct ``(basket, item)`` rows."""
    return baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()


def default_support(members: DataFrame, share: float = 0.01) -> int:
    """``ceil(share · number of baskets)``."""
    n = members.select("basket").distinct().count()
    return max(0, math.ceil(share * n - 1e-9))


def basket_sizes(members: DataFrame) -> DataFrame:
    """``(basket, items)``: distinct items per basket."""
    return members.groupBy("basket").agg(F.count(F.lit(1)).alias("items"))


def frequent_items(members: DataFrame, min_support: int) -> DataFrame:
    """``(item, support)`` with support ≥ min_support."""
    return members.groupBy("item").agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_support)


def _member_pairs(members: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``(basket, a, b)`` for every unordered item pair a < b inside a basket."""
    return group_pairs(members, "basket", "item", task_pairs=TASK_PAIRS, sizes=sizes).select("basket", "a", "b")


def frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """``(item_a, item_b, support)``: A-Priori — only frequent items are paired."""
    frequent = broadcast_if_small(frequent_items(members, min_support).select("item"))
    kept = members.join(frequent, "item", "left_semi")
    return (_member_pairs(kept).groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_support))


def pair_buckets(members: DataFrame, n_buckets: int, min_support: int, sizes: DataFrame | None = None) -> DataFrame:
    """``(bucket, count, frequent)``: first pass of hash-bucket pair mining over all items; every
    pair occurrence is hashed to ``(i·j) mod n_buckets`` and counted (map-side combined)."""
    pairs = _member_pairs(members, sizes)
    return (pairs.groupBy(bucket_of_pair(F.col("a"), F.col("b"), n_buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("frequent", F.col("count") >= F.lit(min_support)))


def pcy_pairs(members: DataFrame, n_buckets: int, min_support: int, sizes: DataFrame | None = None) -> DataFrame:
    """``(item_a, item_b, bucket, support)``: second pass — pairs of frequent items whose bucket
    is frequent; keeping support ≥ min_support gives exactly the frequent pairs.

    Frequent buckets are bits of 64-bit words, a small table even for many buckets. Pairs are tested as they are
    formed, so those of other buckets are never shuffled. ``sizes`` are the ``basket_sizes`` of ``members``, if known.
    """
    frequent = broadcast_if_small(cut_lineage(frequent_items(members, min_support).select("item")))
    mask = F.expr("shiftleft(CAST(1 AS BIGINT), CAST(bucket % 64 AS INT))")
    words = cut_lineage(pair_buckets(members, n_buckets, min_support, sizes).filter("frequent").groupBy(
        F.expr("bucket div 64").alias("word")).agg(F.bit_or(mask).alias("bits")))
    kept = members.join(frequent, "item", "left_semi")
    pairs = _member_pairs(kept, sizes).withColumn("bucket", bucket_of_pair(F.col("a"), F.col("b"), n_buckets))
    return (pairs.withColumn("word", F.expr("bucket div 64")).join(broadcast_if_small(words), "word")
            .filter(F.bit_get("bits", (F.col("bucket") % 64).cast("int")) == 1)
            .groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "bucket")
            .agg(F.count(F.lit(1)).alias("support")))


def frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """``(items, size, support)``: every itemset with support ≥ min_support, items ascending.

    Runs Spark's parallel FP-growth on one item array per basket. FP-growth keeps itemsets whose
    count reaches ``ceil(minSupport · baskets)``, so the fraction is set half a basket below the
    integer threshold.
    """
    n = members.select("basket").distinct().count()
    if n == 0:
        return members.sparkSession.createDataFrame([], "items array<bigint>, size int, support bigint")
    per_basket = members.groupBy("basket").agg(F.collect_list("item").alias("items"))
    fraction = max(min_support - 0.5, 0.0) / n
    model = FPGrowth(itemsCol="items", minSupport=fraction, minConfidence=1.0).fit(per_basket)
    sets = model.freqItemsets
    return sets.select(F.sort_array(F.col("items")).cast("array<bigint>").alias("items"),
                       F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("support")) \
        .filter(F.col("support") >= min_support)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """``(antecedent, consequent, support, confidence)``: for every frequent itemset F of size ≥ 2
    and every j in F, the rule F∖{j} → j with confidence support(F) / support(F∖{j}).

    The antecedent's support is found by an equi-join on the sorted item array, so every
    antecedent size is covered.
    """
    big = itemsets.filter(F.col("size") >= 2).select("items", "support")
    rules = big.select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    lookup = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("ante_support"))
    return (rules.join(lookup, "antecedent")
            .withColumn("confidence", F.col("support") / F.col("ante_support"))
            .filter(F.col("confidence") >= F.lit(min_confidence))
            .select("antecedent", "consequent", "support", "confidence"))


def suggest_items(members: DataFrame, rules: DataFrame) -> DataFrame:
    """``(basket, item, confidence, rules)``: for every basket the consequents of the rules whose
    whole antecedent it holds and whose consequent it lacks.

    A rule meets only the baskets that hold the rarest item of its antecedent.
    """
    support = members.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    parts = rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("item")).join(support, "item")
    anchored = parts.groupBy("antecedent", "consequent", "confidence").agg(F.min_by("item", F.struct("n", "item")).alias("anchor"))
    baskets = members.groupBy("basket").agg(F.collect_list("item").alias("items"))
    applying = baskets.select("basket", "items", F.explode("items").alias("anchor")).join(anchored, "anchor").filter(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent")))
    return applying.groupBy("basket", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))


def multistage_pairs(members: DataFrame, n_buckets: tuple[int, int], min_support: int) -> tuple[list[tuple[str, int, int]], DataFrame]:
    """Pair mining with two hashing passes: per stage its name and the pairs before and after it,
    and the frequent pairs ``(item_a, item_b, support)``.

    The second pass hashes only pairs that the first left, so fewer rare pairs share a bucket with
    frequent ones. Every later pass works on counted pairs, not on their occurrences.
    """
    counted = cut_lineage(_member_pairs(members).groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
                          .agg(F.count(F.lit(1)).alias("support")))
    items = frequent_items(members, min_support)

    def in_hot_buckets(pairs: DataFrame, hashed: DataFrame, buckets: int) -> DataFrame:
        bucket = bucket_of_pair(F.col("item_a"), F.col("item_b"), buckets).alias("bucket")
        hot = hashed.groupBy(bucket).agg(F.sum("support").alias("n")).filter(F.col("n") >= min_support)
        return pairs.select("*", bucket).join(hot, "bucket", "left_semi").drop("bucket")

    left = [counted, counted.join(items.select(F.col("item").alias("item_a")), "item_a", "left_semi")
            .join(items.select(F.col("item").alias("item_b")), "item_b", "left_semi")]
    left.append(cut_lineage(in_hot_buckets(left[1], counted, n_buckets[0])))
    left.append(cut_lineage(in_hot_buckets(left[2], left[2], n_buckets[1])))
    left.append(left[3].filter(F.col("support") >= min_support))
    counts = [pairs.count() for pairs in left]
    names = ("frequent_items", "first_hash", "second_hash", "support")
    return list(zip(names, counts, counts[1:])), left[-1].select("item_a", "item_b", "support")

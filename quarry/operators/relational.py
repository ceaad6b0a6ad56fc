"""Relational steps that several jobs share: splits by key, alias repair, extremes, matrices and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small


def key_hash_split(df: DataFrame, keys: Sequence[str], weights: Sequence[float], seed: int,
                   names: Sequence[str] = ("train", "test"), out: str = "side") -> DataFrame:
    """Label every row with one side by a hash of its key and the seed.

    The side depends only on the key values and the seed, never on partitioning or row order, so
    reruns and recomputed tasks agree. The hash is cut into 2^31 ranges proportional to weights.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(2 ** 31)).cast("double") / float(2 ** 31)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    expr = F.lit(names[len(weights) - 1]) if expr is None else expr.otherwise(F.lit(names[len(weights) - 1]))
    return df.withColumn(out, expr)


def alias_lookup(aliases: DataFrame, bad: str = "bad_id", good: str = "good_id") -> DataFrame:
    """``(_bad, _good)`` lookup for ``map_aliases``; fails if an alias key is listed twice, since
    that would multiply rows. Broadcast only after its size is checked."""
    if aliases.groupBy(bad).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(1).count():
        raise ValueError(f"alias table lists a {bad} more than once")
    return broadcast_if_small(aliases.select(F.col(bad).alias("_bad"), F.col(good).alias("_good")))


def map_aliases(log: DataFrame, lookup: DataFrame, item: str, out: str | None = None) -> DataFrame:
    """Replace ``item`` by its canonical id, one hop; ids that are not aliases stay as they are."""
    return log.join(lookup, F.col(item) == F.col("_bad"), "left").withColumn(
        out or item, F.coalesce(F.col("_good"), F.col(item))).drop("_bad", "_good")


def resolve_aliases(log: DataFrame, aliases: DataFrame, user: str = "user_id", item: str = "artist_id",
                    value: str = "play_count", bad: str = "bad_id", good: str = "good_id",
                    out: str = "plays") -> DataFrame:
    """Replace alias ids by their canonical id (one hop), then sum values per (user, item).

    A canonical id that is itself an alias stays as it is. NULL values are skipped by the sum and
    a pair whose values are all NULL sums to 0. Fails if an alias key is listed twice.
    """
    mapped = map_aliases(log.select(user, item, value), alias_lookup(aliases, bad, good), item)
    return mapped.groupBy(user, item).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(out))


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def group_extremes(df: DataFrame, keys: Sequence[str], level: str, label: str) -> DataFrame:
    """Highest and lowest ``level`` per group, each with a label taken from the data.

    Among the rows at an extreme level the smallest non-NULL label wins (NULL only when all are
    NULL). One partially aggregated pass: ``min_by`` over a struct that orders by level, then
    label presence, then label.
    """
    lvl, lab = F.col(level), F.col(label)
    has = lvl.isNotNull()
    return df.groupBy(*keys).agg(
        F.max(lvl).alias("highest_num"),
        F.min_by(lab, F.when(has, F.struct((-lvl).alias("l"), lab.isNull().alias("n"), lab.alias("t")))).alias("highest_label"),
        F.min(lvl).alias("lowest_num"),
        F.min_by(lab, F.when(has, F.struct(lvl.alias("l"), lab.isNull().alias("n"), lab.alias("t")))).alias("lowest_label"),
    )


def utility_matrix(log: DataFrame, row_key: str, column_key: str, value: str, columns: Sequence, fill=None) -> DataFrame:
    """One row per ``row_key`` and one column per listed ``column_key`` value (blank = NULL).

    The listed columns are passed explicitly, so Spark does not collect the distinct values.
    """
    pivoted = log.filter(F.col(column_key).isin(list(columns))).groupBy(row_key).pivot(column_key, list(columns)).agg(F.sum(value))
    return pivoted if fill is None else pivoted.na.fill(fill)


def group_share(df: DataFrame, group: str, category: str, value, out: str = "percentage") -> DataFrame:
    """Per group: rows whose ``category`` equals ``value``, all rows, and the share in percent.

    Groups without such a row are kept with count 0. One aggregate; no window is needed because
    the share is taken over whole groups.
    """
    return (
        df.groupBy(group)
        .agg(F.count_if(F.col(category) == F.lit(value)).alias("count"), F.count(F.lit(1)).alias("total"))
        .withColumn(out, F.lit(100.0) * F.col("count") / F.col("total"))
    )


# -- set operations ------------------------------------------------------------------------

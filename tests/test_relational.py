"""Relational operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.ranking import first_n, top_n, with_positions
from quarry.operators.joins import broadcast_if_small, group_pairs, table_bytes


def test_first_and_top(spark):
    df = spark.createDataFrame(list(enumerate([10, 12, 11, 100, 90, 67])), "pos int, v int")
    assert [r.v for r in first_n(df, 3, "pos").collect()] == [10, 12, 11]
    assert [r.v for r in top_n(df, "v", 2).collect()] == [100, 90]


def test_resolve_aliases_sums_colliding_rows(spark):
    log = spark.createDataFrame([(1, 100, 29), (1, 7, 1), (2, 7, None)], "user_id long, artist_id long, play_count int")
    aliases = spark.createDataFrame([(7, 100), (100, 100)], "bad_id long, good_id long")
    out = sorted(rel.resolve_aliases(log, aliases).collect())
    assert out == [(1, 100, 30), (2, 100, 0)]


def test_resolve_aliases_rejects_repeated_alias_keys(spark):
    log = spark.createDataFrame([(1, 7, 1)], "user_id long, artist_id long, play_count int")
    aliases = spark.createDataFrame([(7, 100), (7, 101)], "bad_id long, good_id long")
    with pytest.raises(ValueError):
        rel.resolve_aliases(log, aliases)


def test_group_share_keeps_groups_without_the_category(spark):
    df = spark.createDataFrame([("a", "Male"), ("a", "Female"), ("b", "Female"), ("b", None)], "g string, sex string")
    out = {r.g: (r["count"], r.total, r.percentage) for r in rel.group_share(df, "g", "sex", "Male").collect()}
    assert out == {"a": (1, 2, 50.0), "b": (0, 2, 0.0)}


def test_group_extremes_takes_labels_from_data(spark):
    df = spark.createDataFrame([("x", 9, "B"), ("x", 9, "A"), ("x", 2, None), ("x", 2, "Z"), ("y", None, "Q")],
                               "k string, lvl int, lab string")
    out = {r.k: tuple(r)[1:] for r in rel.group_extremes(df, ["k"], "lvl", "lab").collect()}
    assert out == {"x": (9, "A", 2, "Z"), "y": (None, None, None, None)}


def test_key_hash_split_is_stable_and_disjoint(spark):
    df = spark.range(20000).select(F.col("id").alias("u"), (F.col("id") % 7).alias("m"))
    a = rel.key_hash_split(df, ["u", "m"], [0.5, 0.5], 12345)
    b = rel.key_hash_split(df.repartition(13), ["u", "m"], [0.5, 0.5], 12345)
    joined = a.join(b.withColumnRenamed("side", "side2"), ["u", "m"])
    assert joined.filter("side <> side2").count() == 0
    share = a.filter("side = 'train'").count() / 20000
    assert abs(share - 0.5) < 0.01


def test_with_positions_is_dense_and_ordered(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(5)
    out = with_positions(df, [F.col("v")]).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1000))
    assert [r.v for r in out] == list(range(1000))


def test_group_pairs_salting_matches_plain_pairs(spark):
    # One hot group of 300 members plus small groups.
    rows = [(0, i) for i in range(300)] + [(g, m) for g in range(1, 40) for m in range(g % 5 + 1)]
    df = spark.createDataFrame(rows, "g long, m long")
    salted = group_pairs(df, "g", "m", chunk_rows=16).select("g", "a", "b")
    plain = group_pairs(df, "g", "m", chunk_rows=10 ** 9).select("g", "a", "b")
    assert salted.count() == plain.count() == 300 * 299 // 2 + sum(
        (g % 5 + 1) * (g % 5) // 2 for g in range(1, 40))
    assert salted.exceptAll(plain).count() == 0


def test_only_tables_of_a_limited_size_are_broadcast(spark):
    narrow = spark.range(1000).select("id")
    wide = narrow.select("id", F.repeat(F.lit("é"), 500).alias("text"), F.lit(None).cast("string").alias("none"))
    assert table_bytes(narrow) == 1000 * 32
    assert table_bytes(wide) == 1000 * (48 + 1000)
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(broadcast_if_small(narrow, 100_000)) and not hinted(broadcast_if_small(wide, 100_000))

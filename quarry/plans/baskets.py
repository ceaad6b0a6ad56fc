"""Market-basket jobs over ``basket_items(basket_id, item_id)``.

The support threshold defaults to 1% of the baskets, rounded up; pass ``min_support`` to fix it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.session import cut_lineage, run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.basket_members(read_table(spark, data_dir, "basket_items"), "basket_id", "item_id")


def _support(m: DataFrame, min_support: int | None) -> int:
    return min_support if min_support is not None else its.default_support(m)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(basket_id, items)``: distinct items per basket."""
    return its.basket_sizes(members(spark, data_dir)).select(F.col("basket").alias("basket_id"), "items")


def frequent_items(spark: SparkSession, data_dir: str, min_support: int | None = None) -> DataFrame:
    """``(item_id, support)`` for items in at least ``min_support`` baskets."""
    m = members(spark, data_dir)
    return its.frequent_items(m, _support(m, min_support)).select(F.col("item").alias("item_id"), "support")


def frequent_pairs(spark: SparkSession, data_dir: str, min_support: int | None = None) -> DataFrame:
    """``(item_a, item_b, support)`` for pairs in at least ``min_support`` baskets."""
    m = members(spark, data_dir)
    return its.frequent_pairs(m, _support(m, min_support))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: int | None = None) -> DataFrame:
    """``(items, size, support)``: all frequent itemsets of any size."""
    m = members(spark, data_dir)
    return its.frequent_itemsets(m, _support(m, min_support))


def association_rules(spark: SparkSession, data_dir: str, min_support: int | None = None,
                      min_confidence: float = 0.5) -> DataFrame:
    """``(antecedent, consequent, support, confidence)`` from the frequent itemsets."""
    return its.association_rules(cut_lineage(frequent_itemsets(spark, data_dir, min_support)), min_confidence)


def basket_item_suggestions(spark: SparkSession, data_dir: str, min_support: int | None = None,
                            min_confidence: float = 0.5) -> DataFrame:
    """``(basket_id, item_id, confidence, rules)``: items that association rules suggest to each
    basket and it lacks, with the best confidence and the number of rules that say so."""
    m = cut_lineage(members(spark, data_dir))
    rules = its.association_rules(cut_lineage(its.frequent_itemsets(m, _support(m, min_support))), min_confidence)
    return its.suggest_items(m, rules).select(F.col("basket").alias("basket_id"), F.col("item").alias("item_id"), "confidence", "rules")


def pcy_bucket_counts(spark: SparkSession, data_dir: str, n_buckets: int = 1000003,
                      min_support: int | None = None) -> DataFrame:
    """``(bucket, count, frequent)``: pair occurrences per hash bucket ``(i·j) mod n_buckets``."""
    m = members(spark, data_dir)
    return its.pair_buckets(m, n_buckets, _support(m, min_support))


def pcy_candidate_pairs(spark: SparkSession, data_dir: str, n_buckets: int = 1000003,
                        min_support: int | None = None) -> DataFrame:
    """``(item_a, item_b, bucket, support)``: pairs of frequent items in frequent buckets.

    The distinct basket items feed the item counts and both passes, and the basket sizes feed the
    support and both passes, so each is materialised once instead of shuffled for every use."""
    m = cut_lineage(members(spark, data_dir))
    sizes = cut_lineage(its.basket_sizes(m))
    return its.pcy_pairs(m, n_buckets, _support(sizes, min_support), sizes)


def pcy_multistage_pairs(spark: SparkSession, data_dir: str, min_support: int | None = None,
                         output: str | None = None) -> DataFrame:
    """``(stage, name, candidates, removed, remaining)``: what each stage of multistage pair mining
    removes. The frequent pairs left are written to ``output``, or to a fresh shared folder."""
    m = cut_lineage(members(spark, data_dir))
    stages, pairs = its.multistage_pairs(m, (1000003, 999983), _support(m, min_support))
    write_table(pairs, output or f"{run_dir(spark, 'multistage-pairs')}/pairs")
    rows = [(i + 1, name, before, before - after, after) for i, (name, before, after) in enumerate(stages)]
    return spark.createDataFrame(rows, "stage int, name string, candidates bigint, removed bigint, remaining bigint")


# -- reference SQL (DuckDB dialect) over the input tables registered as views ---------------

_BASKETS_SQL = """
m AS (SELECT DISTINCT basket_id, item_id FROM basket_items),
s AS (SELECT ceil(0.01 * (SELECT count(DISTINCT basket_id) FROM m) - 1e-9)::BIGINT AS s),
f AS (SELECT item_id, count(*)::BIGINT AS support FROM m GROUP BY 1 HAVING count(*) >= (SELECT s FROM s)),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*)::BIGINT AS support
      FROM m x JOIN m y ON x.basket_id = y.basket_id AND x.item_id < y.item_id GROUP BY 1, 2)
"""

BASKET_SIZES_SQL = "SELECT basket_id, count(DISTINCT item_id)::BIGINT AS items FROM basket_items GROUP BY 1"

FREQUENT_ITEMS_SQL = f"WITH {_BASKETS_SQL} SELECT item_id, support FROM f"

FREQUENT_PAIRS_SQL = f"WITH {_BASKETS_SQL} SELECT item_a, item_b, support FROM p WHERE support >= (SELECT s FROM s)"

PCY_BUCKET_COUNTS_SQL = f"""
WITH {_BASKETS_SQL},
occ AS (SELECT ((x.item_id::HUGEINT * y.item_id::HUGEINT) % 1000003)::BIGINT AS bucket
        FROM m x JOIN m y ON x.basket_id = y.basket_id AND x.item_id < y.item_id)
SELECT bucket, count(*)::BIGINT AS count, count(*) >= (SELECT s FROM s) AS frequent FROM occ GROUP BY 1
"""

PCY_CANDIDATE_PAIRS_SQL = f"""
WITH {_BASKETS_SQL},
b AS (SELECT ((x.item_id::HUGEINT * y.item_id::HUGEINT) % 1000003)::BIGINT AS bucket, count(*) AS c
      FROM m x JOIN m y ON x.basket_id = y.basket_id AND x.item_id < y.item_id GROUP BY 1)
SELECT p.item_a, p.item_b, ((p.item_a::HUGEINT * p.item_b::HUGEINT) % 1000003)::BIGINT AS bucket, p.support
FROM p
WHERE p.item_a IN (SELECT item_id FROM f) AND p.item_b IN (SELECT item_id FROM f)
  AND ((p.item_a::HUGEINT * p.item_b::HUGEINT) % 1000003)::BIGINT IN (SELECT bucket FROM b WHERE c >= (SELECT s FROM s))
"""

PCY_MULTISTAGE_PAIRS_SQL = f"""
WITH {_BASKETS_SQL},
s1 AS (SELECT *, (item_a::HUGEINT * item_b::HUGEINT) % 1000003 AS b1, (item_a::HUGEINT * item_b::HUGEINT) % 999983 AS b2 FROM p
       WHERE item_a IN (SELECT item_id FROM f) AND item_b IN (SELECT item_id FROM f)),
h1 AS (SELECT (item_a::HUGEINT * item_b::HUGEINT) % 1000003 AS b FROM p GROUP BY 1 HAVING sum(support) >= (SELECT s FROM s)),
s2 AS (SELECT * FROM s1 WHERE b1 IN (SELECT b FROM h1)),
s3 AS (SELECT * FROM s2 WHERE b2 IN (SELECT b2 FROM s2 GROUP BY 1 HAVING sum(support) >= (SELECT s FROM s))),
n AS (SELECT (SELECT count(*) FROM p) AS n0, (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2,
             (SELECT count(*) FROM s3) AS n3, (SELECT count(*) FROM s3 WHERE support >= (SELECT s FROM s)) AS n4)
SELECT 1::INT AS stage, 'frequent_items' AS name, n0 AS candidates, n0 - n1 AS removed, n1 AS remaining FROM n
UNION ALL SELECT 2, 'first_hash', n1, n1 - n2, n2 FROM n
UNION ALL SELECT 3, 'second_hash', n2, n2 - n3, n3 FROM n
UNION ALL SELECT 4, 'support', n3, n3 - n4, n4 FROM n
"""

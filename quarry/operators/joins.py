"""Join building blocks that stay safe when one key holds a large share of the rows.

* ``broadcast_if_small`` broadcasts a side only after measuring it, and falls back to a shuffle
  join beyond the limit.
* ``group_pairs`` emits the unordered member pairs that share a group (an item shared by two
  users, a shingle shared by two documents, a basket holding two items). A hot group is split
  into chunks by a hash of the member, and every chunk meets every other in a task of its own, so
  no task pairs more than one chunk with one other.
* ``block_pairs`` pairs every row of a bounded query side with every row of a table through an
  equi-join on a block number, so the all-pairs work is spread evenly rather than planned as a
  cartesian product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

# Largest size in bytes of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 100_000_000
# What a row takes in a broadcast table besides its values.
ROW_BYTES = 24


def table_bytes(df: DataFrame) -> int:
    """About how much memory ``df`` takes as a broadcast table. Texts, arrays and other values without a fixed
    width are measured as text."""
    fixed = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
    wide = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema if not isinstance(f.dataType, fixed)]
    rows, extra = df.agg(F.count(F.lit(1)), F.sum(sum(wide, F.lit(0)).cast("long"))).first()
    return rows * (ROW_BYTES + 8 * len(df.columns)) + (extra or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it takes at most ``max_bytes``, else ``df`` unchanged.

    Measuring is one cheap job on a catalog-sized input; beyond the limit the join is planned by
    Catalyst and adaptive execution as a shuffle join.
    """
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df


def group_pairs(df: DataFrame, group: str, member: str, carry: list[str] | None = None,
                chunk_rows: int = 5_000, ordered: bool = False, task_pairs: int | None = None,
                sizes: DataFrame | None = None) -> DataFrame:
    """Pairs of distinct members within each group: ``(group, a, b, <carry>_a, <carry>_b)``.

    ``df`` holds one row per (group, member). With ``ordered=False`` only ``a < b`` is emitted.
    Groups with more than ``chunk_rows`` members are salted: both sides are split into
    ``ceil(size / chunk_rows)`` hash chunks, and each chunk is copied once for every chunk it meets.
    With ``task_pairs`` there are enough tasks for each to form about that many pairs at most.
    ``sizes`` holds each group and its number of rows, or more, if the caller has counted them.
    """
    carry = carry or []
    cond = (F.col("a") != F.col("b")) if ordered else (F.col("a") < F.col("b"))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size")) if sizes is None else sizes.toDF(group, "_size")
    if task_pairs is not None:
        # The members are few bytes beside their pairs, so their size would give too few tasks.
        pairs, largest = sizes.agg(F.sum(F.col("_size").cast("double") * (F.col("_size") - 1) / (1 if ordered else 2)), F.max("_size")).first()
        tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((pairs or 0) / task_pairs))
        if (largest or 0) <= chunk_rows:
            # No group is split, so both sides are the same rows and Spark shuffles them once.
            rows = df.select(group, member, *carry).repartition(tasks, group)
            left, right = (rows.select(group, F.col(member).alias(side), *[F.col(c).alias(f"{c}_{side}") for c in carry]) for side in "ab")
            return left.join(right, group).filter(cond)
    hot = (sizes.filter(F.col("_size") > chunk_rows)
           .select(group, F.ceil(F.col("_size") / F.lit(chunk_rows)).cast("int").alias("_chunks")))
    hot = broadcast_if_small(hot)
    tagged = df.join(hot, group, "left").withColumn("_chunks", F.coalesce(F.col("_chunks"), F.lit(1)))
    chunk = F.pmod(F.xxhash64(F.col(member)), F.col("_chunks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    left = tagged.select(
        F.col(group), F.col(member).alias("a"), *[F.col(c).alias(c + "_a") for c in carry],
        chunk.alias("_left"), every.alias("_right"),
    )
    right = tagged.select(
        F.col(group), F.col(member).alias("b"), *[F.col(c).alias(c + "_b") for c in carry],
        every.alias("_left"), chunk.alias("_right"),
    )
    if task_pairs is not None:
        left, right = (side.repartition(tasks, group, "_left", "_right") for side in (left, right))
    joined = left.join(right, [group, "_left", "_right"]).filter(cond)
    return joined.drop("_left", "_right")


def block_pairs(queries: DataFrame, table: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every (query row, table row) combination through an equi-join on a block number.

    ``table`` rows are spread over ``blocks`` hash blocks and every query row is copied once per
    block, so each task joins a slice of the table with the whole (bounded) query side.
    """
    if blocks is None:
        rows = table.count()
        blocks = max(1, math.ceil(rows / 2_000))
    tbl = table.withColumn("_block", F.pmod(F.xxhash64(*[F.col(c) for c in table.columns]), F.lit(blocks)).cast("int"))
    qry = queries.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return qry.join(tbl, "_block").drop("_block")

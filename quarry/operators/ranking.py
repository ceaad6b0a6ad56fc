"""Sorting, limits, top-k and dense global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def first_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows under an explicit order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_n(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` largest values of ``col``, descending, duplicates kept."""
    return df.orderBy(F.col(col).desc()).limit(n)


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """A full distributed sort (range partitioning) on one or more keys."""
    return df.orderBy(*keys)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    A ``row_number`` filter over a window is planned with a per-partition group limit before the
    shuffle, so at most k rows per group and input partition are moved.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` with a dense 0-based position in the global order ``order`` (which must be total).

    The sort is distributed (range partitioning); positions come from each partition's row index
    plus the row count of the partitions before it, so no task ever holds more than its own
    partition. The sorted, tagged rows are checkpointed so positions are stable if a task reruns.
    """
    tagged = cut_lineage(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, so a single-task running sum is fine.
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_first", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )

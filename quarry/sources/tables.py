"""Parquet tables and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps filters and column selections pushed into the scan, so callers select only the
    columns they use and Catalyst prunes the rest.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """Table ``name`` as the source of a stream, whether it is a single file or a folder of files. Streams take a plain
    path for a folder, but a pattern for either."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` in at least as many partitions as there are cores, for work that takes long for each row. A scan of one
    small file is a single partition; larger inputs stay as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(2 * cores)


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Number of rows and files of a table and its last change: differs once its data are replaced."""
    return tuple(read_table(spark, data_dir, name).agg(
        F.count(F.lit(1)), F.count_distinct("_metadata.file_path"), F.max("_metadata.file_modification_time")).first())


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small table from literal rows, for lookups and parameters (query ids, teleport weights)."""
    return spark.createDataFrame(list(rows), schema)

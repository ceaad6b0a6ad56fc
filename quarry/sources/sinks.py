"""Sinks. Every writer takes an explicit save mode; none appends by default, so a rerun never
duplicates its output. New folders appear under their names when they are complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from quarry.session import run_dir


def _write(writer: DataFrameWriter, df: DataFrame, kind: str, path: str, mode: str) -> str:
    """Write a new folder beside ``path`` and rename it once it is complete, so a stopped run leaves nothing at ``path`` that
    would be in the way of the next one. Other modes write in place."""
    if mode not in ("errorifexists", "error"):
        writer.mode(mode).format(kind).save(path)
        return path
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    if files.exists(target):
        raise FileExistsError(path)
    # Readers of the folder above skip names with a leading dot.
    part = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.part")
    writer.format(kind).save(part.toString())
    if files.exists(target) or not files.rename(part, target):
        raise FileExistsError(f"{path}; the new data are in {part}")
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Comma-separated files with a header row, one per partition, no index column."""
    return _write(df.write.option("header", True), df, "csv", path, mode)


def write_text(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> str:
    """One value of ``col`` per line. Newlines inside a value are replaced by spaces, so a line
    is always one value."""
    lines = df.select(F.regexp_replace(F.col(col).cast("string"), r"\r\n|\r|\n", " ").alias("value"))
    return _write(lines.write, lines, "text", path, mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """A Parquet table."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _write(writer, df, "parquet", path, mode)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """The rows of one micro-batch as the folder ``batch=<id>`` of the Parquet table at ``table``.

    A stream that was stopped repeats its last batch under the same number. A batch that is complete is not
    written again, so its rows are neither lost nor repeated.
    """
    path = f"{table.rstrip('/')}/batch={batch_id}"
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(conf).exists(folder):
        return path
    return write_table(df, path, partition_by=partition_by)


def stored(df: DataFrame, name: str, output: str | None = None, mode: str = "errorifexists",
           partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as a Parquet table and read back, from ``output`` or from a fresh folder of the
    shared folder. A stopped run leaves no complete table and can be repeated."""
    path = write_table(df, output or run_dir(df.sparkSession, name), mode, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Documents: one row per file of a folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, text)``: every file below ``folder`` as one row holding the whole file.

    Spark's DataFrame readers leave out empty files, which are added from the reader's own list of files. The RDD
    reader keeps them, but asks for the rights of each file in turn, which takes minutes for a large folder.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    plain = lambda c: F.regexp_replace(c, "^file:/+", "file:/")  # local paths come with one slash or three
    filled = files.select(plain("path").alias("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    listed = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string").select(plain("path").alias("path"))
    return filled.unionByName(listed.join(filled.select("path"), "path", "left_anti").withColumn("text", F.lit("")))

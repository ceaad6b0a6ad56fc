"""A training corpus from raw documents: five stages, each written to shared storage before the next one reads it.

Every stage copes with null, empty and very long texts, repeated rows, other columns and empty tables. Null and empty texts
are never toxic, similar or contaminated, so they stay and are packed as an end mark. Rows with the same doc_id and text
share their fate. Of equal documents the one with the smallest doc_id stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_items
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.repeated_runs import remove_repeated_runs
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.session import run_dir
from quarry.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``ids``."""
    gone = ids.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches their language's threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).where("flagged"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs with 50 words or more. n_chars follows the text."""
    cleaned = remove_repeated_runs(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 percent of its five-word shingles."""
    return _without(docs, near_duplicates(docs, width=5).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2,048, as the pieces that fill them."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label of the documents whose column ``label`` is 0 or 1, each once."""
    return labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def first_of_each_class(known: DataFrame, max_docs: int) -> DataFrame:
    """At most ``max_docs`` rows of each label, those with the smallest hashes of doc_id."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    others, marked = (known.where(F.col("label") == value).orderBy(*order).limit(max_docs) for value in (0, 1))
    return others.unionByName(marked)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int, max_chars: int) -> list[tuple]:
    """At most ``max_docs`` labelled texts of each class, as (text, label, lang) on the driver.

    ``labels`` has doc_id and the column ``label`` (0 or 1; null rows are skipped). The rows with
    the smallest hashes of doc_id are taken, so the same tables give the same sample. Texts of more
    than ``max_chars`` characters are not learned from, which bounds the sample in bytes.
    """
    chosen = first_of_each_class(known_labels(labels, label), max_docs)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", "text", lang.alias("lang")).where(F.length("text") <= max_chars)
    # The chosen ids number at most 2 * max_docs, so this side may always be broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", "lang").collect()
    return [(r.text, r.label, r.lang) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]

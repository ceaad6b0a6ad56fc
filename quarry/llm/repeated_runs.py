"""Removal of repeated runs of lines, in Spark expressions only.

Lines with words are replaced by ids, and the suffixes of each document's id sequence are sorted into classes by prefix
doubling: the class of a run of 2n lines comes from the classes of its two halves. Hashes stand for sorted
ranks, since only equality matters here. A class is one interval of the suffix array, whose suffixes share at least
that many lines. Runs found only once drop out at once, so each doubling handles fewer rows.

Two overlapping classes name a run of any length. From every line the shortest runs with enough words are
named, forwards and backwards. Those that occur earlier are deleted, and together they cover exactly the
maximal repeated runs with that many words. The first copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

from .line_rules import BLANKS


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` whose ``name`` occurs more than once."""
    return rows.join(rows.groupBy(name).count().where("count > 1").select(name), name, "left_semi")


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """Lines with words: seq counts them within the document, line counts all lines."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(x.alias("content"), i.alias("line")))
    rows = docs.select("doc_id", F.posexplode(F.filter(lines, lambda x: x["content"].rlike(f"[^{BLANKS}]"))).alias("seq", "x"))
    return rows.select("doc_id", "seq", "x.line", F.xxhash64("x.content").alias("run"),
                       F.regexp_count("x.content", F.lit(f"[^{BLANKS}]+")).alias("words"))


def _shortest_runs(base: DataFrame, min_words: int) -> DataFrame:
    """From and up to every line, the shortest run of neighbouring rows with ``min_words`` words: doc_id, start, length."""
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("seq"))
    place = Window.partitionBy("doc_id", "stretch").orderBy("seq")
    rows = base.withColumn("stretch", F.col("seq") - row).withColumn("after", F.sum("words").over(place)).withColumn(
        "before", F.col("after") - F.col("words"))
    # Every line has a word, so min_words rows always suffice.
    ahead = F.collect_list("after").over(place.rowsBetween(0, min_words - 1))
    behind = F.collect_list("before").over(place.rowsBetween(1 - min_words, 0))
    rows = rows.select("doc_id", "seq", "before", "after", ahead.alias("ahead"), behind.alias("behind"))
    onward = F.size(F.filter("ahead", lambda x: x < F.col("before") + min_words)) + 1
    back = F.size(F.filter("behind", lambda x: x > F.col("after") - min_words)) + 1
    runs = F.array(F.struct(F.col("seq").alias("start"), onward.alias("length"), (onward <= F.size("ahead")).alias("enough")),
                   F.struct((F.col("seq") - back + 1).alias("start"), back.alias("length"), (back <= F.size("behind")).alias("enough")))
    return rows.select("doc_id", F.explode(runs).alias("r")).where("r.enough").select("doc_id", "r.start", "r.length").distinct()


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines of ``docs`` (doc_id unique, text) to delete, as disjoint ranges: doc_id, first_line, last_line (from 0).

    They belong to a run of lines with at least ``min_words`` words that occurs earlier, in a document with a smaller
    doc_id or further up in the same one. Lines are equal if all their characters are. Lines without words are passed over; between
    deleted lines they go too.
    """
    base = cut_lineage(_repeated(_numbered_lines(docs), "run"))
    wanted = cut_lineage(_shortest_runs(base, min_words))
    level = base.select("doc_id", "seq", "run")
    classes = level.withColumn("level", F.lit(0))
    for k in range(min_words.bit_length() - 1):
        second = level.select("doc_id", (F.col("seq") - 2 ** k).alias("seq"), F.col("run").alias("next"))
        longer = level.join(second, ["doc_id", "seq"]).select("doc_id", "seq", F.xxhash64("run", "next").alias("run"))
        level = cut_lineage(_repeated(longer, "run"))
        classes = classes.unionByName(level.withColumn("level", F.lit(k + 1)))

    ends = wanted.withColumn("level", F.floor(F.log2("length") + 1e-9).cast("int")).withColumn("tail", F.col("start") + F.col("length") - F.pow(F.lit(2), "level").cast("int"))
    named = ends.join(classes.select("doc_id", "level", F.col("seq").alias("start"), F.col("run").alias("head")), ["doc_id", "level", "start"]).join(
        classes.select("doc_id", "level", F.col("seq").alias("tail"), F.col("run").alias("rest")), ["doc_id", "level", "tail"]).select(
        "doc_id", "start", "length", F.xxhash64("length", "head", "rest").alias("name"))
    first = named.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(first, "name").where(F.struct("doc_id", "start") > F.col("first"))

    # Overlapping and touching runs become one range, in numbers of lines with words and then of all lines.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    spans = later.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("part", F.sum("opens").over(order)).groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), (F.max("end") - 1).alias("end"))
    number = lambda name, out: base.select("doc_id", F.col("seq").alias(name), F.col("line").alias(out))
    return spans.join(number("start", "first_line"), ["doc_id", "start"]).join(number("end", "last_line"), ["doc_id", "end"]).select(
        "doc_id", "first_line", "last_line")


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the later copies of repeated line runs taken out of text; see ``repeated_runs``.

    All rows and columns stay. A document that is a copy as a whole keeps an empty text, and null texts stay null.
    """
    ranges = repeated_runs(docs.select("doc_id", "text"), min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("ranges")).select(F.col("doc_id").alias("cut_id"), "ranges")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("doc_id").alias("cut_id")).join(ranges, "cut_id", "left")
    inside = lambda i: F.exists("ranges", lambda r: i.between(r["first_line"], r["last_line"]))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x, i: ~inside(i)), "\n")
    return rows.select(*(F.when(F.col("ranges").isNull(), F.col("doc.text")).otherwise(kept).alias(c) if c == "text" else F.col(f"doc.`{c}`")
                         for c in docs.columns))

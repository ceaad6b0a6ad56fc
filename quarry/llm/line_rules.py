"""Text statistics and line-first cleaning, in Spark expressions only.

Every line is judged by itself. Lines that fail are removed, and a document is rejected if too much of its
text goes with them. Nothing is shuffled: each document is one row from the scan to the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"\x20\x09-\x0D"
#: Characters that ordinary prose hardly uses.
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of page furniture. A line counts as boilerplate if it holds one and has at most 20 words.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "click here", "sign up for our newsletter", "subscribe to our newsletter", "lorem ipsum",
               "skip to content", "back to top", "share this page")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), "")


def repeated_word_count(words: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words found at least twice in the text.

    Runs are compared by 64-bit hashes. Only a text with equal hashes goes through the sort that finds where
    the runs lie.
    """
    hashes = F.when(F.size(words) >= window, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))

        def starts(s: Column) -> Column:
            twin = lambda x, i: (F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                                 | F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["at"]))

        gaps = lambda p: F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        return F.aggregate(_let(_let(ordered, starts), gaps), F.lit(0), lambda a, x: a + x)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs`` (doc_id, text).

    Returns doc_id and, as long: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words. A null or empty text counts zero everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), word_array(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANKS}]")).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_word_count(F.col("words")),
    }
    return rows.select("doc_id", "text", *(c.cast("long").alias(n) for n, c in counts.items()))


def line_passes(line: Column) -> Column:
    """Whether a line is kept. Blank lines are.

    It fails for marks (a symbol or a doubled exclamation mark for every fourth word or more), navigation (three
    or more items between bars, bullets or arrows) or boilerplate phrases.
    """
    n_words = F.size(F.split(F.trim(line), f"[{BLANKS}]+"))
    marks = F.regexp_count(line, F.lit(SYMBOLS + "+|!!+")) * 4 >= n_words
    navigation = F.regexp_count(line, F.lit(r"\s[|•·»›>]\s")) >= 2
    phrase = F.lower(line).rlike("|".join(BOILERPLATE)) & (n_words <= 20)
    return ~line.rlike(f"[^{BLANKS}]") | ~(marks | navigation | phrase)


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Remove failing lines from every document of ``docs`` and judge what is left.

    Adds clean_text, and kept: false where more than ``max_lost`` of the characters went. Null texts become
    empty and are kept; long texts are cleaned whole; all columns of ``docs`` but clean_text and kept stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cleaned = docs.withColumn("clean_text", F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n"))
    return cleaned.withColumn("kept", F.length("clean_text") >= (1 - max_lost) * F.length(text))


def quality_verdicts(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, max_lost: float = 0.5) -> DataFrame:
    """Statistics and verdict of every document.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them in repeated runs.
    kept: not base_failed and not rejected by ``clean_lines``.
    """
    judged = clean_lines(text_statistics(docs), max_lost)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("kept")).alias("kept"))

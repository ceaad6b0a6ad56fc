"""The operators applied to whole tables, with one row of counts and digests for each input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.tables import read_table

from . import (ball_search, decontamination, extraction, line_rules, near_duplicates, packing, quality, repeated_runs, reply_trees,
               token_alignment, token_files, toxicity, warc)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each piece with the CRC-32 of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. A quarter of them is held out: their labels are never learned from."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"),
        "flagged")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality. A fifth of them is held out: their labels are never learned from."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(5) == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.DECISION).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what the archives hold."""
    path = run_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages, path, captured_at)
    return warc.archived_payloads(warc.read_archives(spark, path)).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents, and which of them the line rules keep."""
    return line_rules.quality_verdicts(read_table(spark, data_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format logged conversations (conv_id, turn, role, text) for training and digest what the output says."""
    formatted = reply_trees.format_reply_trees(reply_trees.linear_messages(conversations))
    digests = reply_trees.conversation_digests(formatted)
    return digests.select(F.get_json_object("conversation", "$.root.conv_id").cast("long").alias("conv_id"), "n_turns",
                          "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for the items of the benchmark; one row per document and item found."""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of two-word shingles are similar to at least 80 percent."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more, and how many characters went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("n_chars_before"))
    return repeated_runs.remove_repeated_runs(docs)


def coded_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to coded files and list what the files hold, with the CRC-32 of the ids."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each item of the benchmark best."""
    return ball_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in all documents, and count how common the linked ids are in the whole table."""
    folder, path = tokenizer_dir or os.environ["TOKENIZER_DIR"], run_dir(spark, "alignment")
    a_path, b_path = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), a_path, b_path)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = token_alignment.pair_counts(aligned, token_alignment.SentencePieceSide(b_path).size)
    return token_alignment.score_links(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

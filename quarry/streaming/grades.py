"""Structured Streaming versions of the grade filters.

The filters decide each micro-batch on its own rows: the result after all input is processed is the
same however the input is split into batches. Progress is recorded in a checkpoint folder and every
batch is committed once, so a stopped job restarted on the same checkpoint neither loses nor repeats
rows.

Weekly averages change when late results arrive. Records are kept by week, and a batch computes only
the weeks anew that it has records of. The stream itself keeps no state that would grow with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.text import exam_grade
from quarry.operators import bloom as bl
from quarry.sources.sinks import write_batch

# Declared schema of a grade-record stream: streams never infer their schema.
GRADE_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("university", StringType()),
    StructField("course_id", LongType()), StructField("student_id", LongType()),
    StructField("grade", StringType()), StructField("recorded_at", TimestampType()),
])


def read_grade_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Grade records arriving as Parquet files in the folder ``source`` (only names matching
    ``file_glob`` when given), oldest files first."""
    reader = spark.readStream.schema(GRADE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _writer(rows: DataFrame, checkpoint: str, available_now: bool) -> DataStreamWriter:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


def _append(rows: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _writer(rows, checkpoint, available_now).format("parquet").start(sink)


def _each_batch(rows: DataFrame, work: Callable[[DataFrame, int], object], checkpoint: str, available_now: bool) -> StreamingQuery:
    return _writer(rows, checkpoint, available_now).foreachBatch(lambda batch, number: (work(batch, number), None)[1]).start()


def start_import(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                 file_glob: str | None = None) -> StreamingQuery:
    """Append all arriving grade records to the table at ``sink``."""
    return _append(read_grade_stream(spark, source, file_glob=file_glob), sink, checkpoint, available_now)


def start_bloom_filter(spark: SparkSession, source: str, bloom: bl.BloomFilter, sink: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> StreamingQuery:
    """Append the grade records whose student passes the static filter to the table at ``sink``, a folder for every
    batch. A batch tests each of its students once, however many records they have."""
    stream = read_grade_stream(spark, source, max_files_per_trigger, file_glob)
    keep = lambda batch, number: write_batch(bl.bloom_filter(batch, "student_id", bloom).select(*batch.columns), sink, number)
    return _each_batch(stream, keep, checkpoint, available_now)


def start_course_sample(spark: SparkSession, source: str, sink: str, checkpoint: str, fraction: float = 0.1,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> StreamingQuery:
    """Append the records of sampled (university, course) keys to the table at ``sink``."""
    stream = read_grade_stream(spark, source, max_files_per_trigger, file_glob)
    return _append(bl.sample_by_key(stream, ["university", "course_id"], fraction), sink, checkpoint, available_now)


WEEK = 7 * 86_400_000_000
#: From the Monday before to the start of 1970, a Thursday.
MONDAY = 3 * 86_400_000_000


def week_number(time: Column) -> Column:
    """Weeks from Monday 00:00 UTC, counted from that of 1 January 1970, whatever the session's time zone is."""
    since = F.unix_micros(time) + F.lit(MONDAY)
    return ((since - F.pmod(since, F.lit(WEEK))) / F.lit(WEEK)).cast("bigint")


def start_weekly_averages(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Keep grade averages per university and week in ``output``, to be read with ``read_weekly_averages``.

    Every batch adds its records to those of their weeks, and a new version of these weeks' averages. Copies of a
    record are in the same week and count once. Records without a time belong to no week and are left out.
    """
    records, averages = f"{output}/records", f"{output}/averages"

    def correct(batch: DataFrame, number: int) -> None:
        own = batch.select("record_id", "university", exam_grade(F.col("grade")).alias("grade"), week_number(F.col("recorded_at")).alias("week"))
        session = batch.sparkSession
        fields = "record_id bigint, university string, grade double, week bigint"
        added = session.read.schema(fields).parquet(write_batch(own.dropna(subset=["week"]).repartition("week", "university"), records, number, ["week"]))
        weeks = [row.week for row in added.select("week").distinct().collect()]  # one number for each week
        known = session.read.schema(f"{fields}, batch bigint").parquet(records).filter(F.col("week").isin(weeks) & (F.col("batch") <= number))
        means = known.dropDuplicates(["week", "record_id"]).groupBy("university", "week").agg(
            F.count(F.lit(1)).alias("records"), F.count("grade").alias("grades"), F.avg("grade").alias("mean_grade"))
        write_batch(means, averages, number)

    return _each_batch(read_grade_stream(spark, source, max_files_per_trigger, file_glob), correct, checkpoint, available_now)


def read_weekly_averages(spark: SparkSession, output: str) -> DataFrame:
    """``(university, week_start, records, grades, mean_grade)``: the latest version of every week."""
    versions = spark.read.schema("university string, week bigint, records bigint, grades bigint, mean_grade double, batch bigint").parquet(f"{output}/averages")
    latest = versions.groupBy("university", "week").agg(F.max_by(F.struct("records", "grades", "mean_grade"), "batch").alias("last"))
    return latest.select("university", F.timestamp_micros(F.col("week") * F.lit(WEEK) - F.lit(MONDAY)).alias("week_start"), "last.*")

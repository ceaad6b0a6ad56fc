"""Continuous grade jobs: the Bloom filter and the course sample, run as streams over the
grade-record table and appended to a table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.grades import GRADE_COLUMNS, grade_distribution, write_filter
from quarry.session import run_dir
from quarry.sources.tables import stream_source
from quarry.streaming import grades as gs


def streaming_bloom_filter(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Grade records passing the student filter, produced by a stream that processes all
    available input and stops; the appended table is returned. The filter is written first, so
    micro-batches read it instead of building it again. A call with the ``output`` folder of an
    earlier one goes on where that one stopped."""
    out = output or run_dir(spark, "grade-filter-stream")
    students = write_filter(spark, data_dir, run_dir(spark, "student-filter"))
    query = gs.start_bloom_filter(spark, stream_source(data_dir, "grade_records"), students, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(gs.GRADE_SCHEMA).parquet(f"{out}/table").select(*GRADE_COLUMNS)


def streaming_grade_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, output: str | None = None) -> DataFrame:
    """Records of sampled courses, produced by a stream over all available input. It goes on in an
    ``output`` folder like ``streaming_bloom_filter``."""
    out = output or run_dir(spark, "grade-sample-stream")
    query = gs.start_course_sample(spark, stream_source(data_dir, "grade_records"), f"{out}/table", f"{out}/checkpoint", fraction)
    query.awaitTermination()
    return spark.read.schema(gs.GRADE_SCHEMA).parquet(f"{out}/table").select(*GRADE_COLUMNS)


def grade_distribution_by_course(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Distribution of grades per course in the whole stream and in its sampled courses (see
    ``grade_distribution``), after all available input. Repeated deliveries are told apart in the
    appended table, so the stream keeps no state that would grow with it."""
    out = run_dir(spark, "grade-distribution-stream")
    gs.start_import(spark, stream_source(data_dir, "grade_records"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return grade_distribution(spark.read.schema(gs.GRADE_SCHEMA).parquet(f"{out}/table"), fraction)


def weekly_grade_averages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``(university, week_start, records, grades, mean_grade)``: results per university and week after all available
    input. Late results correct the week they belong to. It goes on in an ``output`` folder like
    ``streaming_bloom_filter``."""
    out = output or run_dir(spark, "weekly-grades")
    gs.start_weekly_averages(spark, stream_source(data_dir, "grade_records"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return gs.read_weekly_averages(spark, f"{out}/table")

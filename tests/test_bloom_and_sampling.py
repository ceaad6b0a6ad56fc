"""Bloom filters, whole-key sampling and their streaming versions."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quarry.operators import bloom as bl
from quarry.plans import grade_streams, grades
from quarry.sources.sinks import write_batch
from quarry.streaming import grades as gs


def test_optimal_hash_count_and_fill(spark):
    assert bl.optimal_hashes(10, 1) == 7
    one = spark.createDataFrame([(42,)], "k long")
    f = bl.bloom_build(one, "k", n_bits=5, k=1)
    bits = sum(bin(r.bits & (2 ** 64 - 1)).count("1") for r in f.words.collect())
    assert bits / f.bits == 0.2


def test_bloom_filter_has_no_false_negatives(spark):
    members = spark.range(0, 3000).select((F.col("id") * 3).alias("k"))
    probes = spark.range(0, 12000).select(F.col("id").alias("k"))
    f = bl.bloom_build(members, "k")
    passed = {r.k for r in bl.bloom_filter(probes, "k", f).collect()}
    assert set(range(0, 9000, 3)) <= passed
    rate = bl.bloom_error_rate(f, probes, "k", members, "k").first()
    assert rate.false_positives == len(passed) - 3000
    assert rate.measured_rate < 3 * rate.predicted_rate


def test_sample_keeps_whole_keys(spark):
    rows = [(u, c, s) for u in ("A", "B") for c in range(50) for s in range(6)]
    df = spark.createDataFrame(rows, "university string, course_id long, student_id long")
    kept = bl.sample_by_key(df, ["university", "course_id"], 0.1)
    per_key = kept.groupBy("university", "course_id").count().collect()
    assert per_key and all(r["count"] == 6 for r in per_key)
    assert bl.sample_by_key(df.repartition(7), ["university", "course_id"], 0.1).exceptAll(kept).count() == 0


@pytest.mark.parametrize("job", ["filter", "sample"])
def test_stream_restart_equals_batch(spark, scratch, job):
    schema = gs.GRADE_SCHEMA
    rows = [(i, "Uni" + str(i % 3), 40000 + i % 17, 3000000 + i % 250, "2,3" if i % 5 else None, None)
            for i in range(600)]
    rows += rows[:40]  # repeated deliveries of the same records
    df = spark.createDataFrame(rows, schema).withColumn("recorded_at", F.current_timestamp())
    source = os.path.join(scratch, "source")
    for part in range(3):
        df.filter(F.col("record_id") % 3 == part).coalesce(1).write.parquet(os.path.join(source, f"part{part}"))
    members = spark.range(3000000, 3000200).select(F.col("id").alias("student_id"))
    f = bl.bloom_build(members, "student_id")
    batch = bl.bloom_filter(df, "student_id", f) if job == "filter" else bl.sample_by_key(df, ["university", "course_id"], 0.1)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        if job == "filter":
            q = gs.start_bloom_filter(spark, source + "/*", f, sink, ckpt, max_files_per_trigger=1)
        else:
            q = gs.start_course_sample(spark, source + "/*", sink, ckpt, max_files_per_trigger=1)
        q.awaitTermination()

    # The first run sees two files; the second, after a stop, picks up only the new one.
    os.rename(os.path.join(source, "part2"), os.path.join(scratch, "later"))
    run()
    os.rename(os.path.join(scratch, "later"), os.path.join(source, "part2"))
    run()
    run()
    streamed = spark.read.schema(schema).parquet(sink)
    cols = [c for c in schema.fieldNames() if c != "recorded_at"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_late_results_correct_their_week(spark, scratch):
    def stamp(text):
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    monday = stamp("2024-03-04T00:00:00")
    before = stamp("2024-02-26T00:00:00")
    batches = [
        [(1, "A", 1, 1, " 2,0 ", stamp("2024-03-04T00:00:00")), (2, "A", 1, 2, "sick", stamp("2024-03-10T23:59:59")), (3, "B", 1, 3, None, stamp("2024-03-03T23:59:59"))],
        [(2, "A", 1, 2, "sick", stamp("2024-03-10T23:59:59")), (4, "A", 2, 1, "3.0", stamp("2024-03-05T10:00:00"))],
        [(5, "B", 2, 1, "1.0", stamp("2024-02-26T00:00:00")), (6, "B", 2, 1, "1.0", None)],
    ]
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    expected = [{("A", monday, 2, 1, 2.0), ("B", before, 1, 0, None)}, {("A", monday, 3, 2, 2.5), ("B", before, 1, 0, None)},
                {("A", monday, 3, 2, 2.5), ("B", before, 2, 1, 1.0)}]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for number, (rows, result) in enumerate(zip(batches, expected)):
            # The session's time zone has no influence, and each run goes on after a stop.
            spark.conf.set("spark.sql.session.timeZone", ["UTC", "Asia/Tokyo", "America/New_York"][number])
            spark.createDataFrame(rows, gs.GRADE_SCHEMA).coalesce(1).write.parquet(f"{source}/part{number}")
            gs.start_weekly_averages(spark, source + "/*", out, out + "-checkpoint").awaitTermination()
            found = gs.read_weekly_averages(spark, out).withColumn("week_start", F.unix_micros("week_start")).collect()
            assert {tuple(r) for r in found} == {(u, int(w.timestamp() * 1e6), *rest) for u, w, *rest in result}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_repeated_batch_is_written_once(spark, scratch):
    table = os.path.join(scratch, "table")
    for _ in range(2):
        write_batch(spark.range(5), table, 0)
    write_batch(spark.range(3), table, 1)
    assert spark.read.parquet(table).count() == 8


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_one_file_or_many(spark, scratch, files):
    rows = [(i, "A", i % 40, i % 50, "2,0", datetime(2024, 3, 4 + i % 20, tzinfo=timezone.utc)) for i in range(200)]
    records = spark.createDataFrame(rows, gs.GRADE_SCHEMA)
    spark.range(30).select(F.col("id").alias("student_id"), F.lit("A").alias("university")).write.parquet(f"{scratch}/students.parquet")
    table = os.path.join(scratch, "grade_records.parquet")
    if files == 1:
        records.toPandas().to_parquet(table, coerce_timestamps="us", index=False)
    else:
        records.repartition(files).write.parquet(table)
    assert grade_streams.weekly_grade_averages(spark, scratch).agg(F.sum("records")).first()[0] == 200
    passed = grade_streams.streaming_bloom_filter(spark, scratch)
    assert passed.count() == grades.bloom_filter_grades(spark, scratch).count() >= 120
    assert grade_streams.streaming_grade_sample(spark, scratch, fraction=1.0).count() == 200
    assert grade_streams.grade_distribution_by_course(spark, scratch).agg(F.sum("whole_count")).first()[0] == 200

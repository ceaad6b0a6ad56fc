"""Grade-record jobs: a Bloom filter of registered students and whole-key samples.

Input tables: ``students(student_id, university, ...)`` and ``grade_records(record_id,
university, course_id, student_id, grade, recorded_at)``. Repeated deliveries of a record are
kept as they are: filters and samples decide per key, so copies share one fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import exam_grade
from quarry.operators import bloom as bl
from quarry.session import run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

GRADE_COLUMNS = ["record_id", "university", "course_id", "student_id", "grade", "recorded_at"]


def grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grade_records").select(*GRADE_COLUMNS)


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select("student_id")


def student_filter(spark: SparkSession, data_dir: str, bits_per_key: int = 10) -> bl.BloomFilter:
    """Bloom filter of the registered student ids: ten bits per key, optimal hash count."""
    return bl.bloom_build(students(spark, data_dir), "student_id", bits_per_key)


def write_filter(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> bl.BloomFilter:
    """Write the student filter (see ``save_filter``)."""
    return save_filter(spark, student_filter(spark, data_dir), output, mode)


def save_filter(spark: SparkSession, f: bl.BloomFilter, output: str, mode: str = "errorifexists") -> bl.BloomFilter:
    """Write the filter words to ``output/words`` and its m, n and k to ``output/params``."""
    write_table(f.words, f"{output}/words", mode)
    params = spark.createDataFrame([(f.keys, f.bits, f.hashes)], "keys bigint, bits bigint, hashes int")
    write_table(params, f"{output}/params", mode)
    return bl.BloomFilter(spark.read.parquet(f"{output}/words"), f.keys, f.bits, f.hashes)


def read_filter(spark: SparkSession, path: str) -> bl.BloomFilter:
    p = spark.read.parquet(f"{path}/params").first()
    return bl.BloomFilter(spark.read.parquet(f"{path}/words"), p["keys"], p["bits"], p["hashes"])


def bloom_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word_index, bits)``: the non-zero 64-bit words of the student filter, which is written to a
    fresh shared folder with its m, n and k."""
    return write_filter(spark, data_dir, run_dir(spark, "student-filter")).words


def bloom_filter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade records whose student passes the filter; registered students always pass."""
    return bl.bloom_filter(grades(spark, data_dir), "student_id", student_filter(spark, data_dir)).select(*GRADE_COLUMNS)


def bloom_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: filter size, fill, and measured beside predicted false-positive rate."""
    return bl.bloom_error_rate(student_filter(spark, data_dir), grades(spark, data_dir), "student_id",
                               students(spark, data_dir), "student_id")


def normalised_address(address: Column) -> Column:
    """Lower-case address without outer spaces, tabs and line breaks; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(address, r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(""))


def bloom_filter_email_keys(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row like ``bloom_error_rate`` for a filter on students' e-mail addresses, probed with the
    addresses of the people in the grade records. The filter is written to ``output``, or to a fresh
    shared folder."""
    keys = read_table(spark, data_dir, "students").select(normalised_address(F.col("email")).alias("email"))
    bloom = save_filter(spark, bl.bloom_build(keys, "email"), output or run_dir(spark, "address-filter"))
    probes = read_table(spark, data_dir, "exam_contacts").join(grades(spark, data_dir).select("student_id"), "student_id", "left_semi")
    report = bl.bloom_error_rate(bloom, probes.select(normalised_address(F.col("email")).alias("email")), "email", keys, "email")
    some = F.col("keys") > 0
    return report.withColumns({"bits": F.when(some, F.col("bits")).otherwise(F.lit(0).cast("bigint")), "fill": F.when(some, F.col("fill")),
                               "predicted_rate": F.when(some, F.col("predicted_rate"))})


def grade_distribution(records: DataFrame, fraction: float = 0.1) -> DataFrame:
    """``(university, course_id, grade, whole_count, whole_share, sample_count, sample_share)``: grades
    per course over all ``records`` and over the sampled courses.

    Decimal commas and outer blanks are cleaned, other texts left out, and records delivered
    repeatedly count once. Courses are sampled whole, so a course has all of its grades or none.
    """
    cleaned = records.dropDuplicates(["record_id"]).select("university", "course_id", exam_grade(F.col("grade")).alias("grade")).dropna(subset=["grade"])
    counts = cleaned.groupBy("university", "course_id", "grade").agg(F.count(F.lit(1)).alias("whole_count"))
    shares = counts.withColumn("whole_share", F.col("whole_count") / F.sum("whole_count").over(Window.partitionBy("university", "course_id")))
    sampled = bl.in_sample(["university", "course_id"], fraction)
    return shares.select("*", F.when(sampled, F.col("whole_count")).otherwise(F.lit(0)).alias("sample_count"),
                         F.when(sampled, F.col("whole_share")).alias("sample_share"))


def sample_grades_by_course(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """All records of a one-in-ten sample of (university, course)."""
    return bl.sample_by_key(grades(spark, data_dir), ["university", "course_id"], fraction)


def sample_grades_by_student(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """All records of a one-in-ten sample of (university, student)."""
    return bl.sample_by_key(grades(spark, data_dir), ["university", "student_id"], fraction)


def sample_grades_by_course_grade(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Records of a one-in-ten sample of (university, course, grade as stored)."""
    return bl.sample_by_key(grades(spark, data_dir), ["university", "course_id", "grade"], fraction)



# -- reference SQL (DuckDB dialect) over the input tables registered as views ---------------

_FILTER_SQL = """
keys AS (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL),
params AS (SELECT count(*) AS m, 10 * count(*) AS n, greatest(1, round(10 * ln(2)))::INT AS k FROM keys),
bits AS (SELECT ((('0x' || substr(md5(student_id::VARCHAR), 1, 8))::BIGINT
                + g.i * ('0x' || substr(md5(student_id::VARCHAR), 9, 8))::BIGINT) % p.n) AS bit
         FROM keys, params p, generate_series(0, p.k - 1) AS g(i)),
words AS (SELECT bit // 64 AS word_index,
                 bit_or(CASE WHEN bit % 64 = 63 THEN (-9223372036854775807 - 1)::BIGINT ELSE (1::BIGINT << (bit % 64)::INT) END) AS bits
          FROM bits GROUP BY 1),
probe AS (SELECT DISTINCT student_id FROM grade_records),
probe_bits AS (SELECT student_id, ((('0x' || substr(md5(student_id::VARCHAR), 1, 8))::BIGINT
                + g.i * ('0x' || substr(md5(student_id::VARCHAR), 9, 8))::BIGINT) % p.n) AS bit
               FROM probe, params p, generate_series(0, p.k - 1) AS g(i)),
passing AS (SELECT pb.student_id FROM probe_bits pb LEFT JOIN words w ON w.word_index = pb.bit // 64
            GROUP BY 1 HAVING bool_and(coalesce(((w.bits >> (pb.bit % 64)::INT) & 1) = 1, FALSE)))
"""

BLOOM_FILTER_BUILD_SQL = f"WITH {_FILTER_SQL} SELECT word_index, bits FROM words"

BLOOM_FILTER_GRADES_SQL = f"""
WITH {_FILTER_SQL}
SELECT record_id, university, course_id, student_id, grade, recorded_at FROM grade_records
WHERE student_id IN (SELECT student_id FROM passing)
"""

BLOOM_ERROR_RATE_SQL = f"""
WITH {_FILTER_SQL},
nm AS (SELECT student_id FROM probe WHERE student_id NOT IN (SELECT student_id FROM keys))
SELECT p.m::BIGINT AS keys, p.n::BIGINT AS bits, p.k AS hashes,
       (SELECT sum(bit_count(bits)) FROM words)::BIGINT AS bits_set,
       (SELECT sum(bit_count(bits)) FROM words) / p.n AS fill,
       (SELECT count(*) FROM nm)::BIGINT AS probes,
       (SELECT count(*) FROM nm WHERE student_id IN (SELECT student_id FROM passing))::BIGINT AS false_positives,
       CASE WHEN (SELECT count(*) FROM nm) > 0
            THEN (SELECT count(*) FROM nm WHERE student_id IN (SELECT student_id FROM passing)) / (SELECT count(*) FROM nm) END AS measured_rate,
       pow(1 - exp(-p.k * p.m / p.n), p.k) AS predicted_rate
FROM params p
"""


def _sample_sql(key: str) -> str:
    return (f"SELECT record_id, university, course_id, student_id, grade, recorded_at FROM grade_records "
            f"WHERE ('0x' || substr(md5({key}), 1, 8))::BIGINT % 100 < 10")


SAMPLE_GRADES_BY_COURSE_SQL = _sample_sql("university || '|' || course_id::VARCHAR")
SAMPLE_GRADES_BY_STUDENT_SQL = _sample_sql("university || '|' || student_id::VARCHAR")
SAMPLE_GRADES_BY_COURSE_GRADE_SQL = _sample_sql("university || '|' || course_id::VARCHAR || '|' || coalesce(grade, '')")

GRADE_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM grade_records),
c AS (SELECT university, course_id, replace(regexp_replace(grade, '^[ \\t]+|[ \\t]+$', '', 'g'), ',', '.') AS g FROM r),
n AS (SELECT university, course_id, g::DOUBLE AS grade, count(*)::BIGINT AS whole_count FROM c
      WHERE regexp_full_match(g, '[0-9]+([.][0-9]+)?') GROUP BY 1, 2, 3),
s AS (SELECT *, whole_count / sum(whole_count) OVER (PARTITION BY university, course_id) AS whole_share,
             ('0x' || substr(md5(university || '|' || course_id::VARCHAR), 1, 8))::BIGINT % 100 < 10 AS sampled FROM n)
SELECT university, course_id, grade, whole_count, whole_share, CASE WHEN sampled THEN whole_count ELSE 0 END AS sample_count,
       CASE WHEN sampled THEN whole_share END AS sample_share FROM s
"""

WEEKLY_GRADE_AVERAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM grade_records),
c AS (SELECT university, date_trunc('week', recorded_at) AS week_start,
             replace(regexp_replace(grade, '^[ \\t]+|[ \\t]+$', '', 'g'), ',', '.') AS g FROM r),
v AS (SELECT *, CASE WHEN regexp_full_match(g, '[0-9]+([.][0-9]+)?') THEN g::DOUBLE END AS grade FROM c)
SELECT university, week_start, count(*)::BIGINT AS records, count(grade)::BIGINT AS grades, avg(grade) AS mean_grade FROM v GROUP BY 1, 2
"""

_ADDRESS_SQL = "nullif(lower(regexp_replace(email, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), '')"

BLOOM_FILTER_EMAIL_KEYS_SQL = f"""
WITH keys AS (SELECT DISTINCT {_ADDRESS_SQL} AS e FROM students WHERE {_ADDRESS_SQL} IS NOT NULL),
m AS (SELECT count(*) AS m, greatest(1, 10 * count(*)) AS n, CASE WHEN count(*) > 0 THEN 7 ELSE 1 END AS k FROM keys),
probes AS (SELECT DISTINCT {_ADDRESS_SQL} AS e FROM exam_contacts WHERE {_ADDRESS_SQL} IS NOT NULL
           AND student_id IN (SELECT student_id FROM grade_records) AND {_ADDRESS_SQL} NOT IN (SELECT e FROM keys)),
places AS (SELECT e, is_key, (('0x' || substr(md5(e), 1, 8))::BIGINT + g.i * ('0x' || substr(md5(e), 9, 8))::BIGINT) % m.n AS bit
           FROM (SELECT e, TRUE AS is_key FROM keys UNION ALL SELECT e, FALSE FROM probes), m, generate_series(0, 6) AS g(i) WHERE g.i < m.k),
b AS (SELECT DISTINCT bit FROM places WHERE is_key),
f AS (SELECT e FROM places WHERE NOT is_key GROUP BY 1 HAVING bool_and(bit IN (SELECT bit FROM b))),
n AS (SELECT (SELECT count(*) FROM b) AS bits_set, (SELECT count(*) FROM probes) AS probes, (SELECT count(*) FROM f) AS hits)
SELECT m.m AS keys, 10 * m.m AS bits, m.k::INT AS hashes, bits_set, CASE WHEN m.m > 0 THEN bits_set / m.n END AS fill, probes,
       hits AS false_positives, CASE WHEN probes > 0 THEN hits / probes END AS measured_rate,
       CASE WHEN m.m > 0 THEN pow(1 - exp(-m.k * m.m / m.n), m.k) END AS predicted_rate
FROM m, n
"""

"""Census jobs over ``census_lines(line_id, source_file, line)``: parsing with quarantine, grouped
reports, a polynomial fit and an income classifier.

Raw lines hold 15 comma-separated fields. Parsing trims spaces and tabs, turns empty fields and
'?' into NULL, removes a final period from the income, and sends malformed lines to a
quarantine table with the reason, so no line is silently lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators import models
from quarry.operators.relational import group_count, group_extremes, group_share
from quarry.session import run_dir
from quarry.sources.delimited import parse_fields, split_trimmed, trim_blanks
from quarry.sources.sinks import write_csv, write_table
from quarry.sources.tables import read_table, table_version

# The 15 fields of a census line, in order.
CENSUS_SCHEMA = StructType([
    StructField("age", IntegerType()), StructField("workclass", StringType()), StructField("fnlwgt", IntegerType()),
    StructField("education", StringType()), StructField("education_num", IntegerType()),
    StructField("marital_status", StringType()), StructField("occupation", StringType()),
    StructField("relationship", StringType()), StructField("race", StringType()), StructField("sex", StringType()),
    StructField("capital_gain", IntegerType()), StructField("capital_loss", IntegerType()),
    StructField("hours_per_week", IntegerType()), StructField("native_country", StringType()),
    StructField("income", StringType()),
])

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TRAIN_FILE = "census_train.txt"
TEST_FILE = "census_test.txt"


@dataclass
class CensusLoad:
    valid: DataFrame        # typed people, one row per valid line
    quarantine: DataFrame   # (line_id, source_file, line, reason)
    blank: DataFrame        # (line_id, source_file) of lines that are empty after trimming


def parse_census(lines: DataFrame) -> CensusLoad:
    """Split and trim every line once; valid, quarantined and blank lines come from the same
    projection."""
    split = lines.select("line_id", "source_file", "line", split_trimmed(F.col("line"), ",").alias("f"),
                         (trim_blanks(F.col("line")) == "").alias("blank"))
    fields, reason = parse_fields(F.col("f"), CENSUS_SCHEMA)
    # Income is the last field; it also loses a final period before the NULL tokens apply.
    income = F.regexp_replace(F.get(F.col("f"), 14), r"\.$", "")
    parsed = split.select("line_id", "source_file", "line", "blank", reason.alias("reason"),
                          *fields[:-1],
                          F.when(~income.isin("", "?"), income).alias("income"))
    valid = parsed.filter(~F.col("blank") & F.col("reason").isNull()).select(
        "line_id", "source_file", *CENSUS_SCHEMA.fieldNames())
    quarantine = parsed.filter(~F.col("blank") & F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")
    blank = parsed.filter(F.col("blank")).select("line_id", "source_file")
    return CensusLoad(valid, quarantine, blank)


def load(spark: SparkSession, data_dir: str) -> CensusLoad:
    return parse_census(read_table(spark, data_dir, "census_lines").select("line_id", "source_file", "line"))


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).valid


def census_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed census people: one row per valid line, repeated people kept. They and the quarantined
    lines are written to ``output``, or to a fresh shared folder (see ``write_census``)."""
    output = output or run_dir(spark, "census")
    write_census(spark, data_dir, output)
    return spark.read.parquet(f"{output}/people")


def write_census(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write the typed table and the quarantine under ``output`` and check that valid +
    quarantined + blank lines equal the input lines."""
    parts = load(spark, data_dir)
    write_table(parts.valid, f"{output}/people", mode)
    write_table(parts.quarantine, f"{output}/quarantine", mode)
    counts = {
        "input": read_table(spark, data_dir, "census_lines").count(),
        "valid": spark.read.parquet(f"{output}/people").count(),
        "quarantined": spark.read.parquet(f"{output}/quarantine").count(),
        "blank": parts.blank.count(),
    }
    if counts["valid"] + counts["quarantined"] + counts["blank"] != counts["input"]:
        raise RuntimeError(f"census line counts do not add up: {counts}")
    return counts


def census_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(marital_status, sex, count)`` over valid people; NULL is a group."""
    return group_count(people(spark, data_dir), ["marital_status", "sex"])


def census_male_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(marital_status, count, total, percentage)``: share of 'Male' per status, 0 when none."""
    return group_share(people(spark, data_dir), "marital_status", "sex", "Male")


def census_female_high_income_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(native_country, avg_hours, people)`` for women with income '>50K'."""
    kept = people(spark, data_dir).filter((F.col("sex") == "Female") & (F.col("income") == ">50K"))
    return kept.groupBy("native_country").agg(
        F.avg("hours_per_week").alias("avg_hours"), F.count(F.lit(1)).alias("people"))


def census_education_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(income, highest_num, highest_label, lowest_num, lowest_label)`` with labels from the data."""
    return group_extremes(people(spark, data_dir), ["income"], "education_num", "education")


def census_high_income_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(education_num, education, people, high_income, percentage)``: share of '>50K' per level.

    Levels are named by their most frequent text, or by their number if they have none.
    """
    rows = people(spark, data_dir).filter(F.col("education_num").isNotNull())
    per_text = rows.groupBy("education_num", "education").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("income") == ">50K").alias("high"), F.count("income").alias("known"))
    label = F.min_by("education", F.when(F.col("education").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("education").alias("t"))))
    levels = per_text.groupBy("education_num").agg(label.alias("education"), F.sum("n").alias("people"),
                                                   F.sum("high").alias("high_income"), F.sum("known").alias("known"))
    return levels.select("education_num", F.coalesce("education", F.col("education_num").cast("string")).alias("education"), "people",
                         "high_income", F.when(F.col("known") > 0, 100.0 * F.col("high_income") / F.col("known")).alias("percentage"))


def census_hours_polynomial(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """``(power, coefficient)``: least-squares polynomial of weekly hours in age."""
    coefs = models.fit_polynomial(people(spark, data_dir), "age", "hours_per_week", degree)
    return spark.createDataFrame(coefs, "power int, coefficient double")


# -- income classifier --------------------------------------------------------------------

def labelled(people: DataFrame, source_file: str) -> DataFrame:
    """Rows of one file with a known income class and no missing numeric feature; label 1 for
    '>50K' and 0 for '<=50K'."""
    rows = people.filter((F.col("source_file") == source_file) & F.col("income").isin(">50K", "<=50K"))
    for c in NUMERIC:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.withColumn("label", F.when(F.col("income") == ">50K", 1.0).otherwise(0.0))


@dataclass
class IncomeModel:
    path: str
    model: PipelineModel
    plan: models.FeaturePlan
    train_rows: int
    train_accuracy: float


def train_income_model(spark: SparkSession, data_dir: str, path: str | None = None) -> IncomeModel:
    """Fit the pipeline on the training file only, save it whole, reload it and check that the
    reloaded pipeline predicts exactly like the fitted one."""
    train = labelled(people(spark, data_dir), TRAIN_FILE)
    fitted, plan = models.fit_logistic(train, CATEGORICAL, NUMERIC, "label")
    path = path or f"{run_dir(spark, 'income-model')}/pipeline"
    reloaded = models.model_round_trip(fitted, path)
    a = fitted.transform(train).select("line_id", F.col("prediction").alias("p1"))
    b = reloaded.transform(train).select("line_id", F.col("prediction").alias("p2"), "label")
    check = a.join(b, "line_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("p1") != F.col("p2")).alias("differ"),
        F.avg((F.col("p2") == F.col("label")).cast("double")).alias("accuracy")).first()
    if check["differ"]:
        raise RuntimeError(f"reloaded income pipeline disagrees on {check['differ']} rows")
    return IncomeModel(path, reloaded, plan, check["rows"], check["accuracy"])


_TRAINED: dict[tuple, IncomeModel] = {}


def _model_key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "census_lines")


def income_model(spark: SparkSession, data_dir: str) -> IncomeModel:
    """The income model of these census lines, trained once per application and reloaded from the
    shared folder."""
    key = _model_key(spark, data_dir)
    if key not in _TRAINED:
        _TRAINED[key] = train_income_model(spark, data_dir)
    trained = _TRAINED[key]
    trained.model = PipelineModel.load(trained.path)
    return trained


def income_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(train_rows, features, train_accuracy)`` for a freshly fitted and saved pipeline."""
    trained = train_income_model(spark, data_dir)
    _TRAINED[_model_key(spark, data_dir)] = trained
    return spark.createDataFrame([(trained.train_rows, len(trained.plan.slot_names()), trained.train_accuracy)],
                                 "train_rows bigint, features int, train_accuracy double")


def income_classifier_predict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``(line_id, label, prediction)`` for the test file, scored by the reloaded pipeline.

    Predictions are exported as CSV with a header to ``output``, or to a fresh folder under the
    shared folder.
    """
    trained = income_model(spark, data_dir)
    test = labelled(people(spark, data_dir), TEST_FILE)
    scored = trained.model.transform(test).select("line_id", "label", F.col("prediction").cast("double").alias("prediction"))
    target = output or f"{run_dir(spark, 'income-predictions')}/csv"
    write_csv(scored, target)
    return spark.read.csv(target, header=True, schema="line_id bigint, label double, prediction double")


def income_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: hits and misses, accuracy, precision, recall and area under the ROC curve of the
    saved income model on the test file. A figure that needs a missing class is NULL."""
    model = income_model(spark, data_dir).model
    scored = model.transform(labelled(people(spark, data_dir), TEST_FILE)).select("label", "prediction", "probability").persist()
    label, prediction = F.col("label") == 1, F.col("prediction") == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("people"), F.count_if(label).alias("high_income"), F.count_if(label & prediction).alias("true_positives"),
        F.count_if(~label & prediction).alias("false_positives"), F.avg((label == prediction).cast("double")).alias("accuracy")).first()
    auc = None
    if 0 < counts["high_income"] < counts["people"]:
        # numBins=0 keeps every distinct probability, so equal ones count half.
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(scored)
    scored.unpersist()
    hits, positives = counts["true_positives"], counts["true_positives"] + counts["false_positives"]
    row = (counts["people"], counts["high_income"], hits, counts["false_positives"], counts["accuracy"],
           hits / positives if positives else None, hits / counts["high_income"] if counts["high_income"] else None, auc)
    return spark.createDataFrame([row], "people bigint, high_income bigint, true_positives bigint, false_positives bigint, "
                                        "accuracy double, precision double, recall double, auc double")


def income_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(slot, name, weight)``: every feature slot of the income model, largest weight first."""
    trained = income_model(spark, data_dir)
    return models.feature_weights(trained.model, trained.plan, spark)


# -- reference SQL (DuckDB dialect) over the input tables registered as views ---------------

_INT_FIELDS = [1, 3, 5, 11, 12, 13]


def _census_valid_sql() -> str:
    """Valid census people: trimmed fields, integer checks, NULL for '' and '?', income period removed."""
    names = CENSUS_SCHEMA.fieldNames()
    checks = " AND ".join(
        f"(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND try_cast(f[{i}] AS INTEGER) IS NOT NULL))" for i in _INT_FIELDS)
    cols = []
    for i, name in enumerate(names, start=1):
        if i in _INT_FIELDS:
            cols.append(f"CASE WHEN f[{i}] = '' THEN NULL ELSE f[{i}]::INTEGER END AS {name}")
        elif name == "income":
            inc = f"regexp_replace(f[{i}], '\\.$', '')"
            cols.append(f"CASE WHEN {inc} IN ('', '?') THEN NULL ELSE {inc} END AS income")
        else:
            cols.append(f"CASE WHEN f[{i}] IN ('', '?') THEN NULL ELSE f[{i}] END AS {name}")
    trim = "regexp_replace(x, '^[ \\t]+|[ \\t]+$', '', 'g')"
    return (
        "SELECT line_id, source_file, " + ", ".join(cols) + " FROM ("
        f" SELECT line_id, source_file, list_transform(string_split(line, ','), lambda x: {trim}) AS f"
        " FROM census_lines WHERE regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') <> ''"
        f") WHERE len(f) = 15 AND {checks}"
    )


CENSUS_LOAD_SQL = _census_valid_sql()

CENSUS_GROUP_COUNTS_SQL = f"SELECT marital_status, sex, count(*)::BIGINT AS count FROM ({CENSUS_LOAD_SQL}) GROUP BY 1, 2"

CENSUS_MALE_SHARE_SQL = f"""
SELECT marital_status, count(*) FILTER (WHERE sex = 'Male')::BIGINT AS count, count(*)::BIGINT AS total,
       100.0 * count(*) FILTER (WHERE sex = 'Male') / count(*) AS percentage
FROM ({CENSUS_LOAD_SQL}) GROUP BY 1
"""

CENSUS_FEMALE_HIGH_INCOME_HOURS_SQL = f"""
SELECT native_country, avg(hours_per_week) AS avg_hours, count(*)::BIGINT AS people
FROM ({CENSUS_LOAD_SQL}) WHERE sex = 'Female' AND income = '>50K' GROUP BY 1
"""

CENSUS_EDUCATION_EXTREMES_SQL = f"""
WITH v AS ({CENSUS_LOAD_SQL}),
g AS (SELECT income, max(education_num) AS hi, min(education_num) AS lo FROM v GROUP BY 1)
SELECT g.income, g.hi::INT AS highest_num,
       (SELECT min(education) FROM v WHERE v.income IS NOT DISTINCT FROM g.income AND v.education_num = g.hi) AS highest_label,
       g.lo::INT AS lowest_num,
       (SELECT min(education) FROM v WHERE v.income IS NOT DISTINCT FROM g.income AND v.education_num = g.lo) AS lowest_label
FROM g
"""

CENSUS_HIGH_INCOME_BY_EDUCATION_SQL = f"""
WITH v AS ({CENSUS_LOAD_SQL}),
t AS (SELECT education_num, education, row_number() OVER (PARTITION BY education_num ORDER BY count(*) DESC, education) AS rk
      FROM v WHERE education IS NOT NULL GROUP BY 1, 2)
SELECT v.education_num, coalesce(any_value(t.education), v.education_num::VARCHAR) AS education, count(*)::BIGINT AS people,
       (count(*) FILTER (WHERE income = '>50K'))::BIGINT AS high_income,
       CASE WHEN count(income) > 0 THEN 100.0 * count(*) FILTER (WHERE income = '>50K') / count(income) END AS percentage
FROM v LEFT JOIN t ON t.education_num = v.education_num AND t.rk = 1 WHERE v.education_num IS NOT NULL GROUP BY v.education_num
"""

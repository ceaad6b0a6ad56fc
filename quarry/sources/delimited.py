"""Headerless delimited text: files on disk or a column of raw lines.

Fields are split without quoting, trimmed of spaces and tabs, and cast to the declared type.
``parse_fields`` works on a column of lines already in a table and reports, per line, why it is
malformed, so callers can keep the good rows and quarantine the rest in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType, StructField, StructType

_INTEGER_TYPES = (IntegerType, LongType, ShortType)
# Numbers with so many digits fit their type, whatever the digits are.
_SAFE_DIGITS = {ShortType: 4, IntegerType: 9, LongType: 18}


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   permissive: bool = False) -> DataFrame:
    """Headerless lines split on ``sep``, every field trimmed and typed.

    Fails on a malformed line unless ``permissive`` is set, in which case bad fields become NULL.
    Note that FAILFAST only checks the columns a query reads.
    """
    return spark.read.csv(
        path, schema=schema, sep=sep, header=False, quote="",
        ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True,
        mode="PERMISSIVE" if permissive else "FAILFAST",
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless comma-separated files under a declared schema: its columns, ``file_name`` and ``bad_record``.

    Text in double quotes may hold commas, line breaks and doubled quotes, and stays as it is. A record with more or fewer
    fields than the schema, or with a value of another type, is in ``bad_record``; it is null for good ones. A file is read by
    one task, since only its beginning tells which line breaks are inside quotes.
    """
    full = StructType([*schema.fields, StructField("bad_record", StringType())])
    rows = spark.read.csv(path, schema=full, header=False, multiLine=True, quote='"', escape='"', mode="PERMISSIVE",
                          columnNameOfCorruptRecord="bad_record", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select("*", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"))


def trim_blanks(col: Column) -> Column:
    """Strip spaces and tabs at both ends (``trim`` alone leaves tabs)."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def split_trimmed(line: Column, sep: str) -> Column:
    """The fields of ``line`` split on ``sep``, each trimmed of spaces and tabs (one array)."""
    return F.transform(F.split(line, sep, -1), trim_blanks)


def parse_fields(fields_col: Column, schema: StructType, null_tokens: tuple[str, ...] = ("", "?")) -> tuple[list[Column], Column]:
    """Typed fields of ``schema`` from an array of trimmed field texts (see ``split_trimmed``).

    Returns the field columns, named as in the schema, and a ``reason`` column that is NULL for a
    valid line and otherwise says what is wrong: a wrong number of fields or an integer field that
    is neither empty nor a whole decimal number. Text values listed in ``null_tokens`` become NULL.
    Callers should project the array once and parse from that column, so each line is split and
    trimmed once.
    """
    n = len(schema.fields)
    fields: list[Column] = []
    bad_numbers: list[Column] = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields_col, i)
        if isinstance(field.dataType, _INTEGER_TYPES):
            typed = raw.try_cast(field.dataType)
            is_int = (raw == "") | (raw.rlike(r"^-?[0-9]+$") & typed.isNotNull())
            bad_numbers.append(F.when(~is_int, F.lit(field.name)))
            value = F.when(is_int & (raw != ""), typed)
        else:
            value = F.when(~raw.isin(*null_tokens), raw).cast(field.dataType)
        fields.append(value.alias(field.name))
    count = F.size(fields_col)
    bad_fields = F.concat_ws(",", *bad_numbers) if bad_numbers else F.lit("")
    reason = (
        F.when(count != n, F.concat(F.lit("expected %d fields, found " % n), count.cast("string")))
        .when(bad_fields != "", F.concat(F.lit("not an integer: "), bad_fields))
    )
    return fields, reason


def has_short_integers(line: Column, schema: StructType) -> Column:
    """Whether ``line`` holds just the integers of ``schema`` between blanks, all too short to overflow their types.

    One pattern tells this without splitting the line, so a filter can pass the usual lines and leave only the others to
    the reason of ``parse_fields``.
    """
    numbers = [f"-?[0-9]{{1,{_SAFE_DIGITS[type(field.dataType)]}}}" for field in schema.fields]
    return line.rlike(rf"^[ \t]*{r'[ \t]+'.join(numbers)}[ \t]*\z")

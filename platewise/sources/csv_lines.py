"""Uploaded order CSV files: parse, validate per file, stage accepted rows.

Lines are parsed with Spark's own CSV parser (``from_csv``) into the 19 feed fields as
text, keeping each line's file and number, and the numeric fields are then checked with
strict patterns: Spark's number parsing alone would accept a decimal comma, exponents
and extra decimal places. A file is accepted only if every data line parses, so one
bad line rejects its whole file.

CSV rules: the first line of a file is its header (a byte-order mark there is
irrelevant); empty lines are skipped; fields are comma-separated and bind by
position; an unquoted empty field is null, a quoted empty field is an empty string,
and a doubled quote inside quotes is one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.schema import FEED_COLUMNS, FEED_NAMES
from platewise.session import materialize

# A character that never occurs in the files stands for null, so that only unquoted
# empty fields become null while a quoted empty field stays an empty string.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

_TEXT_SCHEMA = ", ".join(f"`{n}` STRING" for n in FEED_NAMES) + ", `_corrupt` STRING"

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
PRICE_TEXT = r"\A[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"


def _typed(name: str, dtype: T.DataType, text: Column) -> tuple[Column, Column]:
    """(typed value, ok flag) for one field; null text is a valid null."""
    if isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(text.rlike(PRICE_TEXT), text.try_cast(dtype))
    else:
        return text.alias(name), F.lit(True)
    return value.alias(name), text.isNull() | value.isNotNull()


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse (source_file, line_no, line) rows into typed feed rows with a per-line verdict.

    Returns one row per data line with the 19 typed columns, ``field_count_ok`` and
    ``numbers_ok``. Header lines (line_no 1) and empty lines are left out.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    data = lines.filter(F.col("line_no") > 1).withColumn("_text", text).filter(F.col("_text") != "")
    parsed = data.select("source_file", "line_no", F.from_csv("_text", _TEXT_SCHEMA, CSV_OPTIONS).alias("_r"))
    typed, oks = [], []
    for name, dtype in FEED_COLUMNS:
        value, ok = _typed(name, dtype, F.col(f"_r.{name}"))
        typed.append(value)
        oks.append(ok)
    numbers_ok = oks[0]
    for ok in oks[1:]:
        numbers_ok = numbers_ok & ok
    return parsed.select(
        "source_file",
        "line_no",
        *typed,
        F.col("_r._corrupt").isNull().alias("field_count_ok"),
        numbers_ok.alias("numbers_ok"),
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per rejected file: its first bad line, why, and its number of data lines."""
    bad = ~(F.col("field_count_ok") & F.col("numbers_ok"))
    first_bad = F.min(F.when(bad, F.struct("line_no", F.col("field_count_ok").alias("_fc")))).alias("_first")
    per_file = parsed.groupBy("source_file").agg(first_bad, F.count(F.lit(1)).alias("data_lines"))
    return per_file.filter(F.col("_first").isNotNull()).select(
        "source_file",
        F.col("_first.line_no").alias("first_bad_line"),
        F.when(F.col("_first._fc"), "bad number").otherwise("field count").alias("reason"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the files in which every data line parses."""
    rejected = rejected_files(parsed).select("source_file")
    return parsed.join(rejected, "source_file", "left_anti").select("source_file", "line_no", *FEED_NAMES)


def ingest_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected files) of uploaded CSV lines."""
    parsed = parse_feed_lines(lines)
    return accepted_rows(parsed), rejected_files(parsed)


def read_feed_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read order CSV files at ``path`` with the declared schema, keeping only files that fully parse.

    The files are read as text and go through the same parser as ``feed_csv_lines``. Spark's
    text reader gives no line numbers; only the first line of each file, its header, is told
    apart. Large files split across tasks.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"))
    text = spark.read.option("lineSep", "\n").text(path)
    lines = materialize(text.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"), place.alias("place")))
    headers = lines.groupBy("source_file").agg(F.min("place").alias("header"))
    numbered = lines.join(headers, "source_file").withColumn("line_no", F.when(F.col("place") == F.col("header"), 1).otherwise(2))
    return accepted_rows(parse_feed_lines(numbered)).drop("line_no")

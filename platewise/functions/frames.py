"""Small DataFrames built on the JVM side.

``createDataFrame`` from Python objects ships the rows through Python workers; for
empty tables and the odd bookkeeping row a projection of ``spark.range`` does the same
without them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.range(0).selectExpr(*_ddl_columns(schema)).schema


def _ddl_columns(ddl: str) -> list[str]:
    """``name type`` pairs of a DDL string as typed null columns (commas inside types kept)."""
    parts = re.split(r",(?![^(]*\))", ddl)
    return [f"CAST(NULL AS {p.strip().split(' ', 1)[1]}) AS {p.strip().split(' ', 1)[0]}" for p in parts]


def _literal(value: object, dtype: T.DataType):
    if isinstance(value, dt.datetime) and isinstance(dtype, T.TimestampNTZType):
        # wall-clock text, so no time zone takes part
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dtype)
    return F.lit(value).cast(dtype)


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    struct = _schema(spark, schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of a few literal rows (bookkeeping records, not data)."""
    struct = _schema(spark, schema)
    out = empty_frame(spark, struct)
    for row in rows:
        one = spark.range(1).select(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, struct.fields, strict=True)])
        out = out.unionByName(one)
    return out

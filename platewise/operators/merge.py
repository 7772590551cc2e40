"""Insert-or-ignore and Type 1 upsert on plain Parquet tables, as set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing(existing: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` plus the rows of ``new`` whose key is not stored yet.

    Within ``new`` one row per key is kept: the smallest by all columns, so the
    choice does not depend on row order. Stored rows are never changed.
    """
    others = [c for c in new.columns if c not in keys]
    if others:
        one = new.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")).select(
            *keys, *[F.col(f"_row.{c}").alias(c) for c in others]
        )
    else:
        one = new.distinct()
    one = one.select(*new.columns)
    if existing is None:
        return one
    return existing.unionByName(one.join(existing.select(*keys), keys, "left_anti"))

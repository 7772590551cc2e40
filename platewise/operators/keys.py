"""Surrogate keys that do not depend on how the data is split.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone changes with the partitioning. Instead the rows
are range-partitioned on their natural key and sorted inside each partition, so
partition i holds the i-th slice of the key order. After materializing that layout
(range bounds are sampled, so a recomputation could move rows between partitions),
each partition's row count is collected - one number per partition, never per row -
and a row's key is ``start_after + rows in earlier partitions + its position``.
The result equals the global rank by natural key for any partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: list[str],
    sk_col: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``sk_col`` = start_after + rank of the row by ``order_cols`` (1-based).

    Rows must be unique by ``order_cols``; nulls sort first. The returned DataFrame
    reads a materialized copy of ``df`` in the shared checkpoint folder.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return dense_keys(materialize(ordered), sk_col, start_after)


def dense_keys(positioned: DataFrame, sk_col: str, start_after: int = 0) -> DataFrame:
    """Turn a materialized ``_pos`` column (partition in the high bits, position in the low
    bits) into keys ``start_after + 1 ...`` that follow partition order, then position."""
    counts = (
        positioned.groupBy(F.shiftright("_pos", _LOCAL_BITS).alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    if not counts:
        return positioned.withColumn(sk_col, F.lit(None).cast("bigint")).drop("_pos")
    sizes = {row["_pid"]: row["_n"] for row in counts}
    offsets, running = [], 0
    for pid in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    pid = F.shiftright("_pos", _LOCAL_BITS).cast("int")
    offset_of: Column = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    local: Column = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return positioned.withColumn(sk_col, F.lit(int(start_after)).cast("bigint") + offset_of + local + 1).drop("_pos")


def max_key(df: DataFrame, sk_col: str) -> int:
    """Largest existing key, or 0 for an empty table (one aggregated value reaches the driver)."""
    value = df.agg(F.max(sk_col)).first()[0]
    return int(value) if value is not None else 0

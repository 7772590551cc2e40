"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def workers_import_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package that the driver runs.

    On a cluster the package reaches the executors with ``--py-files`` or an installed wheel.
    """
    path = spark.sparkContext.environment.get("PYTHONPATH", "")
    if PACKAGE_ROOT not in path.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{PACKAGE_ROOT}:{path}".rstrip(":")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` items and the links ``left[i] - right[i]``, the smallest item each one reaches."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    return root

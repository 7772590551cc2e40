"""Spark session settings and the shared checkpoint folder.

Jobs cut long lineages (surrogate-key ranking, file-by-file loads) with reliable
checkpoints written to the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage so a lost executor's work can be re-read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits skewed
# partitions (one catering account holds about a tenth of all orders), and
# ANSI mode makes overflow and bad casts fail instead of silently wrapping.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "platewise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is also registered with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there. Without that setting the folder
    ``_checkpoints`` inside ``spark.sql.warehouse.dir`` is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # no folder named: fall back to one inside the session's warehouse folder,
        # which a cluster keeps on shared storage like the tables themselves
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


# Folders with intermediate data of this process, by application, and how often they were removed.
_work_folders: dict[str, list[str]] = {}
_removals = 0


def work_folder(spark: SparkSession, name: str) -> str:
    """An unused folder for intermediate data in the shared checkpoint folder; ``remove_work`` deletes it."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _work_folders.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def work_id(spark: SparkSession) -> tuple[str, int]:
    """Changes when intermediate data is removed; caches of DataFrames that read such data use it as a key."""
    return spark.sparkContext.applicationId, _removals


def remove_work(spark: SparkSession) -> None:
    """Delete all intermediate data that this process wrote in the session.

    Results returned before read that data, so store or collect them first. Later jobs build
    what they need anew.
    """
    global _removals
    _removals += 1
    for folder in _work_folders.pop(spark.sparkContext.applicationId, []):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Order rows take about twenty times as much memory as in a file. Tasks that read so many bytes,
# from row groups no larger than that, sort and group their rows without spilling them.
READ_BYTES = 16 * 1024 * 1024


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside read at most ``READ_BYTES`` of files in a task, or less if the session says so."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) <= READ_BYTES:
        yield
        return
    spark.conf.set(name, str(READ_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside remove their shuffled rows at their end.

    Otherwise those stay on the executors' disks until the driver happens to collect garbage,
    and the shuffles of a session add up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``, in row groups that small tasks can share out."""
    writer = df.write.option("compression", "zstd").option("parquet.block.size", READ_BYTES)
    with small_reads(df.sparkSession), shuffles_removed(df.sparkSession):
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a DataFrame reading it.

    Used where a result feeds several later steps (so the shuffles behind it run once),
    where a plan must not be recomputed differently (sampled range bounds), and to cut
    lineage. The write is one job; ``DataFrame.checkpoint`` would compute the plan twice
    unless cached. Reading back also gets column pruning and row-group statistics.
    """
    spark = df.sparkSession
    path = work_folder(spark, "table")
    write_parquet(df, path)
    return spark.read.parquet(path)

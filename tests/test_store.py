"""Warehouse storage: snapshots switch readers only when committed; appended batches are added once."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from platewise.plans.store import TableStore
from platewise.session import READ_BYTES, small_reads, write_parquet


def test_snapshots_and_batches(spark, tmp_path):
    root = str(tmp_path / "wh")
    store = TableStore(spark, root)
    first = spark.range(3).withColumn("v", F.lit("a"))
    store.write_snapshot("t", first, note="through=1")
    store.write_snapshot("t", spark.range(2).withColumn("v", F.lit("b")), note="through=2")
    assert sorted(r["v"] for r in store.read("t").collect()) == ["b", "b"]
    assert store.latest_note("t") == "through=2"
    assert store.append_batch("b", spark.range(4), "batch-1") is True
    assert store.append_batch("b", spark.range(4), "batch-1") is False
    assert store.append_batch("b", spark.range(4, 6), "batch-2") is True
    assert sorted(r["id"] for r in store.read("b").collect()) == [0, 1, 2, 3, 4, 5]
    # a new store object reads the same committed state
    again = TableStore(spark, root)
    assert again.committed_batches("b") == {"batch-1", "batch-2"}
    assert sorted(r["v"] for r in again.read("t").collect()) == ["b", "b"]


def test_tasks_that_write_read_little_at_a_time(spark, tmp_path):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with small_reads(spark):
        assert int(spark.conf.get(name)) == READ_BYTES
        spark.conf.set(name, "1m")
        with small_reads(spark):  # a smaller setting of the session is kept
            assert spark.conf.get(name) == "1m"
    assert spark.conf.get(name) == before
    write_parquet(spark.range(6_000_000).select(F.xxhash64("id").alias("hash")).coalesce(1), str(tmp_path / "rows"))
    (file,) = (tmp_path / "rows").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups >= 3


def test_a_written_table_leaves_no_shuffled_rows_on_disk(spark, tmp_path):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split()
        return {b for b in blocks if b.startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("id").alias("n"))
    write_parquet(counts.repartition(3, "n"), str(tmp_path / "rows"))
    assert shuffled() <= before
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 100

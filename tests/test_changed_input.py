"""Loads and checks that run again: grown folders, split files, stopped runs, other people's tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.plans.store import TableStore
from platewise.sources.csv_lines import read_feed_csv_files

SEEDS = ("seed_restaurants", "seed_payment_methods", "seed_delivery_statuses")


@pytest.fixture
def growing(spark, data_dir, tmp_path):
    """A folder with half of the feed, and a function that adds the other half."""
    for name in SEEDS:
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", tmp_path)
    feed = spark.read.parquet(str(data_dir / "sf0.001" / "order_feed.parquet"))
    half = F.pmod(F.xxhash64(*feed.columns), F.lit(2))
    target = str(tmp_path / "order_feed.parquet")
    feed.where(half == 0).write.parquet(target)
    return str(tmp_path), lambda: feed.where(half == 1).write.mode("append").parquet(target), feed


def test_checks_see_rows_added_during_the_session(spark, growing):
    folder, grow, feed = growing
    count = lambda: jobs.duplicate_order_ids(spark, folder).agg(F.sum("row_count")).first()[0] or 0
    before = count()
    grow()
    repeated = feed.where("order_id is not null").groupBy("order_id").count().where("count > 1")
    assert before < count() == repeated.agg(F.sum("count")).first()[0]


def test_stored_tables_take_only_new_rows(spark, growing, tmp_path):
    folder, grow, feed = growing
    root = str(tmp_path / "kept")
    first = jobs.stage_order_feed(spark, folder, root).count()
    orders = jobs.first_arrival_orders(spark, folder, root).count()
    assert jobs.stage_order_feed(spark, folder, root).count() == first
    assert jobs.first_arrival_orders(spark, folder, root).count() == orders
    grow()
    assert jobs.stage_order_feed(spark, folder, root).count() == feed.count()
    assert jobs.first_arrival_orders(spark, folder, root).count() == feed.select("order_id").dropna().distinct().count()


def test_catalog_tables_of_others_stay(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS warehouse")
    spark.sql("DROP TABLE IF EXISTS warehouse.dim_delivery_status")
    spark.range(3).write.saveAsTable("warehouse.dim_delivery_status")
    store = TableStore(spark, str(tmp_path), register_catalog=True)
    store.write_snapshot("dim_delivery_status", spark.range(9))
    assert spark.table("warehouse.dim_delivery_status").count() == 3
    spark.sql("DROP TABLE warehouse.dim_delivery_status")
    for rows in (4, 5):  # own tables follow the latest snapshot
        store.write_snapshot("dim_delivery_status", spark.range(rows))
        assert spark.table("warehouse.dim_delivery_status").count() == rows
    spark.sql("DROP TABLE warehouse.dim_delivery_status")


def test_files_with_a_wrong_number_of_fields_are_rejected(spark, tmp_path):
    # made-up lines: 19 fields, then one too few and one too many
    good = ",".join(["x"] * 9 + ["1", "2.50", "x", "3", "x", "4", "x", "5", "x", "x"])
    for name, line in (("good", good), ("short", good[:-2]), ("long", good + ",x")):
        (tmp_path / f"{name}.csv").write_text(f"header\n{good}\n{line}\n")
    rows = read_feed_csv_files(spark, str(tmp_path)).select("source_file", "quantity").collect()
    assert [(r[0], r[1]) for r in rows] == [("good.csv", 1)] * 2


def test_seeded_dimensions_need_only_the_seeds(spark, data_dir, tmp_path):
    for name in SEEDS:
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", tmp_path)
    assert jobs.dim_restaurant(spark, str(tmp_path)).count() == 8
    assert jobs.dim_payment_method(spark, str(tmp_path)).count() == 3
    assert jobs.dim_delivery_status(spark, str(tmp_path)).count() == 3


def test_calendar_and_quarantine_trend_add_up(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    days = jobs.daily_order_calendar(spark, folder)
    assert days.count() == 884 and days.agg(F.sum("orders")).first()[0] == jobs.fact_orders(spark, folder).count()
    trend = jobs.quarantine_reason_trend(spark, folder).collect()
    assert sum(r["rows"] for r in trend) == jobs.dropped_feed_rows(spark, folder).count()
    assert all(0 < r["pct_of_staged"] <= 100 and r["rows"] <= r["staged_rows"] for r in trend)

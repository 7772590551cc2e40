"""Stored layout: tables and view created in the catalog; the fact split by order month."""

from pyspark.sql import functions as F

from platewise import jobs
from platewise.functions.clustering import bucket_of, interleaved
from platewise.plans.store import TableStore
from platewise.plans.warehouse import build_star, write_fact_by_month
from platewise.sources.feed import read_order_feed
from tests.fixtures import golden_feed, golden_seeds


def test_create_tables_and_quality_view(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    listing = {(r["namespace"], r["table_name"]): r["row_count"] for r in jobs.create_warehouse_tables(spark, folder).collect()}
    assert listing["staging", "stg_orders"] == read_order_feed(spark, folder).count() and listing["staging", "v_data_quality"] == 4
    assert listing["warehouse", "dim_date"] == 884 and listing["warehouse", "fact_orders"] == 0
    assert {"dim_customer", "dim_restaurant", "dim_product", "dim_payment_method", "dim_delivery_status"} <= {t for _, t in listing}


def test_fact_by_month_reads_back_each_month(spark, tmp_path):
    wh = build_star(spark, golden_feed(spark), golden_seeds(spark))
    back = write_fact_by_month(spark, wh, str(tmp_path / "wh"))
    assert back.count() == wh.fact_orders.count()
    store = TableStore(spark, str(tmp_path / "wh"))
    stored = store.read("fact_orders_by_month")
    january = stored.filter(F.col("order_month") == 202401).select("order_id").collect()
    assert sorted(r["order_id"] for r in january) == ["O1", "O2"]


def test_many_facts_are_sorted_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("platewise.plans.warehouse.SORTED_ROWS", 1)
    wh = build_star(spark, golden_feed(spark), golden_seeds(spark))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        write_fact_by_month(spark, wh, str(tmp_path / "wh"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((tmp_path / "wh").rglob("order_month=*/*.parquet"))) == wh.fact_orders.count() == 4


def test_blocks_are_narrow_for_each_lookup(spark):
    rows = spark.range(31 * 64 * 16).select(
        (F.col("id") % 31 + 1).alias("day"), (F.floor(F.col("id") / 31) % 64).alias("customer"), F.floor(F.col("id") / (31 * 64)).alias("restaurant")
    )
    place = interleaved(bucket_of(F.col("day"), 31), bucket_of(F.col("customer"), 63), bucket_of(F.col("restaurant"), 15))

    def blocks_read(order, *columns):
        """Mean share of blocks of 256 rows whose smallest and largest values admit one value of each column."""
        ordered = rows.orderBy(*order).collect()
        blocks = [ordered[i : i + 256] for i in range(0, len(ordered), 256)]
        widths = [[max(r[c] for r in b) - min(r[c] for r in b) + 1 for b in blocks] for c in columns]
        spans = [max(r[c] for r in ordered) - min(r[c] for r in ordered) + 1 for c in columns]
        return sum(a * b for a, b in zip(*widths)) / (spans[0] * spans[1] * len(blocks))

    plain = ["customer", "day", "restaurant"]
    assert blocks_read([place], "restaurant", "day") < 0.25 * blocks_read(plain, "restaurant", "day")
    assert blocks_read([place], "customer", "day") < 0.1

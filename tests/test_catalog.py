"""The warehouse as named SQL tables: layouts, defaults, two batches, and the withdrawal of a file."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.operators.staging import stage_order_feed
from platewise.operators.star_sql import FACT_ORDERS_SQL
from platewise.plans.catalog import PARTITIONS, CatalogWarehouse
from platewise.sources.feed import read_order_feed, read_seeds
from tests.fixtures import feed_from_rows, golden_feed, golden_seeds
from tests.oracle import duck

NOW = dt.datetime(2024, 3, 2)


def _warehouse(spark, tmp_path, **options):
    return CatalogWarehouse(spark, str(tmp_path / "wh"), f"_{uuid.uuid4().hex}", **options)


def _files(warehouse, table):
    return {f for f in warehouse.spark.table(warehouse.name(table)).inputFiles()}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    """Loaded once; no test changes which rows its tables have."""
    warehouse = _warehouse(spark, tmp_path_factory.mktemp("golden"), buckets=16)
    warehouse.create_tables(golden_seeds(spark), NOW)
    warehouse.stage(golden_feed(spark), NOW)
    warehouse.load(golden_feed(spark), NOW)
    return warehouse


def test_an_upsert_leaves_other_partitions_alone(spark, golden):
    before, keys = _files(golden, "dim_customer"), {r[0]: r[1] for r in golden.read("dim_customer").select("customer_id", "customer_sk").collect()}
    row = ["C2", "Male", "Senior", "Moved", "O9", "2/6/24", "KFC", "Burger", "Fast Food", 1, None, "Card", 1, None, 11, "Active", 1, None, "Delivered"]
    versions = feed_from_rows(spark, [row]).selectExpr("customer_id", "gender", "age_category", "city", "loyalty_points", "churned")
    touched = golden.upsert_customers(versions, NOW + dt.timedelta(days=1))
    after = _files(golden, "dim_customer")
    assert len(touched) == 1 and before - after and all(f"customer_bucket={touched[0]}/" in f for f in before ^ after)
    rows = {r["customer_id"]: r for r in golden.read("dim_customer").collect()}
    assert {c: r["customer_sk"] for c, r in rows.items()} == keys and rows["C2"]["city"] == "Moved" and rows["C1"]["city"] == "Alton"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_stored_orders_are_checked_without_a_shuffle(spark, golden):
    batch = golden_feed(spark).select("order_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = batch.join(golden.stored_orders(), "order_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    stored = plan[plan.index("SortMergeJoin") :].split("\n:")[-1]  # the second side comes last
    assert plan.count("Exchange") == 1 and "Exchange" not in stored[stored.index("+- ") :]


def test_omitted_columns_take_their_defaults(spark, tmp_path):
    empty = _warehouse(spark, tmp_path, buckets=2)
    empty.create_tables(golden_seeds(spark), NOW)
    spark.sql(f"INSERT INTO {empty.name('dim_restaurant')} (restaurant_sk, restaurant_name) VALUES (77, 'New Place')")
    spark.sql(f"INSERT INTO {empty.name('stg_orders')} (order_id, load_month) VALUES ('X1', 202403)")
    spark.sql(f"INSERT INTO {empty.name('dim_customer')} (customer_sk, customer_id, customer_bucket) VALUES (99, 'C99', 1)")
    new = empty.read("dim_restaurant").where("restaurant_sk = 77").first()
    assert new["is_active"] is True and new["created_at"] is not None
    assert empty.read("stg_orders").where("order_id = 'X1'").first()["loaded_at"] is not None
    customer = empty.read("dim_customer").where("customer_sk = 99").first()
    assert (customer["current_loyalty_points"], customer["is_active"], customer["end_date"]) == (0, True, dt.date(9999, 12, 31))


def test_batches_load_once_and_show_under_the_same_names(spark, golden):
    first = {r[0]: r[1] for r in golden.counts().collect()}
    assert (first["stg_orders"], first["fact_orders"], first["dim_customer"]) == (5, 4, 3)
    golden.stage(golden_feed(spark), NOW)
    assert golden.load(golden_feed(spark), NOW).count() == 0
    assert {r[0]: r[1] for r in golden.counts().collect()} == first and golden.read("quarantine").count() == 1
    quality = {r[0]: r[1] for r in spark.table(golden.name("stg_orders").replace("stg_orders", "v_data_quality")).collect()}
    assert quality == {"Null customer_id": 0, "Null order_id": 0, "Duplicate orders": 0, "Invalid dates": 0}


def test_both_batches_match_their_loads(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {r[0]: r[1:] for r in jobs.sql_warehouse(spark, folder).collect()}
    star = jobs._star(spark, folder)
    sizes = {name: df.count() for name, df in star.tables().items()}
    assert {t: n[0] for t, n in got.items() if t != "stg_orders"} == {t: sizes[t] for t in got if t != "stg_orders"}
    staged, uploaded = (f(spark, folder).count() for f in (lambda s, d: read_order_feed(s, d), jobs.ingest_order_csv))
    assert got["stg_orders"] == (staged, staged + uploaded)
    assert got["fact_orders"][1] - got["fact_orders"][0] == jobs.load_csv_uploads(spark, folder).count()


def _facts(folder: Path, without: str | None = None):
    con = duck(folder)
    if without:
        con.sql(f"CREATE OR REPLACE VIEW order_feed AS SELECT * FROM '{folder}/order_feed.parquet' WHERE source_file <> '{without}'")
    facts = con.sql(f"SELECT order_id, order_total FROM ({FACT_ORDERS_SQL.strip().rstrip(';')})").fetchall()
    files = dict(con.sql("SELECT order_id, arg_min(source_file, loaded_at) FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id").fetchall())
    return {order: (files[order], total) for order, total in facts}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_withdrawn_file_matches_a_load_without_it(spark, data_dir, scale):
    folder = data_dir / scale
    sizes = duck(folder).sql("SELECT source_file FROM order_feed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1")
    file = sizes.fetchall()[0][0]
    before, after = _facts(folder), _facts(folder, file)
    want = set()
    for order in before.keys() | after.keys():
        (old_file, old), (new_file, new) = before.get(order, (None, None)), after.get(order, (None, None))
        if old_file != new_file:
            want.add((order, "removed" if new_file is None else "added" if old_file is None else "replaced", old_file, new_file, old, new))
    assert {tuple(r) for r in jobs.withdraw_feed_file(spark, str(folder)).collect()} == want and want


def test_a_withdrawal_leaves_the_tables_of_a_load_without_the_file(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    feed, seeds = read_order_feed(spark, folder), read_seeds(spark, folder)
    file = feed.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    whole, rest = _warehouse(spark, tmp_path / "a"), _warehouse(spark, tmp_path / "b")
    for warehouse, rows in ((whole, feed), (rest, feed.where(F.col("source_file") != file))):
        warehouse.create_tables(seeds, NOW)
        warehouse.stage(rows, NOW)
        warehouse.load(rows, NOW)
    names = {"dim_customer": ["customer_id"], "dim_product": ["dish_name", "restaurant_sk"], "fact_orders": ["order_id"]}
    keys = {t: {tuple(r)[1:]: r[0] for r in whole.read(t).select(c, *names[t]).collect()} for t, c in zip(names, ("customer_sk", "product_sk", "order_sk"))}
    assert whole.withdraw_file(file, NOW).count() > 0

    def content(warehouse, table):
        drop = ["customer_sk", "product_sk", "order_sk", "created_at", "updated_at", "effective_date"]
        rows = warehouse.read(table)
        if table == "fact_orders":
            rows = rows.join(warehouse.read("dim_customer").select("customer_sk", "customer_id"), "customer_sk")
            rows = rows.join(warehouse.read("dim_product").select("product_sk", "dish_name"), "product_sk")
        return sorted(map(repr, rows.drop(*drop).collect()))

    for table in ("fact_orders", "dim_product", "dim_customer", "quarantine", "stg_orders"):
        assert content(whole, table) == content(rest, table), table
    for table, key in zip(names, ("customer_sk", "product_sk", "order_sk")):
        left = {tuple(r)[1:]: r[0] for r in whole.read(table).select(key, *names[table]).collect()}
        assert len(set(left.values())) == len(left) and all(keys[table].get(k, v) == v for k, v in left.items())
    assert whole.withdraw_file(file, NOW).count() == 0
    assert set(PARTITIONS) == {"stg_orders", "dim_customer", "fact_orders"}


def test_filled_tables_leave_no_shuffled_rows_on_disk(spark, tmp_path):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split()
        return {b for b in blocks if b.startswith("shuffle_")}

    warehouse = _warehouse(spark, tmp_path, buckets=4)
    warehouse.create_tables(golden_seeds(spark), NOW)
    staged = stage_order_feed(golden_feed(spark))
    before = shuffled()
    warehouse._add("stg_orders", staged, NOW)
    assert shuffled() <= before
    assert warehouse.read("stg_orders").count() == golden_feed(spark).count()


def test_rows_are_dealt_to_partitions_without_their_fingerprints(spark, golden, monkeypatch):
    added = []
    monkeypatch.setattr(golden, "_add", lambda table, rows, load_time: added.append(rows))
    golden.stage(golden_feed(spark), NOW)
    plan = added[0]._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "md5(" in above and "md5(" not in below

"""Uploaded order files as a second batch, and the removal of intermediate data."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.operators.star_sql import UPLOADED_ORDERS_SQL
from platewise.plans.conform import conform
from platewise.plans.store import TableStore
from platewise.plans.uploads import load_second_batch
from platewise.session import checkpoint_dir, remove_work
from tests.fixtures import feed_from_rows
from tests.oracle import duck, rows, same_rows

UPLOADED = dt.datetime(2026, 1, 2)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_uploaded_orders_match_reference_sql(spark, data_dir, scale):
    folder = data_dir / scale
    con = duck(folder)
    con.register("uploads", jobs.ingest_order_csv(spark, str(folder)).toArrow())
    ok, why = same_rows(rows(jobs.load_csv_uploads(spark, str(folder)).collect()), rows(con.sql(UPLOADED_ORDERS_SQL).fetchall()))
    assert ok, why


def _content(root, spark):
    store = TableStore(spark, root)
    return {t: sorted(map(repr, store.read(t).collect())) for t in ("fact_orders", "dim_product", "dim_customer", "quarantine", "stg_orders")}


def test_a_second_batch_keeps_what_is_stored_and_loads_once(spark, data_dir, tmp_path):
    folder, root = str(data_dir / "sf0.001"), str(tmp_path / "warehouse")
    first = jobs._star(spark, folder)
    added = jobs.load_csv_uploads(spark, folder, root).count()
    store = TableStore(spark, root)
    facts = store.read("fact_orders")
    assert added > 0 and facts.count() == first.fact_orders.count() + added == facts.select("order_sk").distinct().count()
    assert first.stored_fact().select("order_id", "order_sk", "product_sk").exceptAll(facts.select("order_id", "order_sk", "product_sk")).isEmpty()
    keys = ["customer_id", "customer_sk"]
    assert first.dim_customer.select(*keys).exceptAll(store.read("dim_customer").select(*keys)).isEmpty()
    # every uploaded row is a fact or in the quarantine
    uploaded = store.read("quarantine").where(F.col("source_file") == "uploaded order files").count()
    assert uploaded + added == store.read("stg_orders").count()

    before = _content(root, spark)
    assert jobs.load_csv_uploads(spark, folder, root).count() == 0
    assert _content(root, spark) == before


def test_two_uploads_and_a_stopped_first_load(spark, data_dir, tmp_path):
    """A first load that stopped before its last table is finished; a later upload finds the customers of the one before."""
    folder, root = str(data_dir / "sf0.001"), str(tmp_path / "warehouse")
    star, store = jobs._star(spark, folder), TableStore(spark, root)
    store.write_snapshot("fact_orders", conform(star.fact_orders, "fact_orders", UPLOADED))
    assert jobs.load_csv_uploads(spark, folder, root).count() > 0

    known = star.fact_orders.select("restaurant_name", "dish_name", "category", "payment_method", "delivery_status").first()

    def upload(name, *orders):  # orders made up for the test
        rest = [*known[:3], 1, Decimal("2.50"), known[3], 1, None, 1, "Active", 1, None, known[4]]
        rows = [[customer, "F", "Adult", "Alton", order, "1/5/24", *rest] for customer, order in orders]
        batch = feed_from_rows(spark, rows).drop("loaded_at", "source_file")
        return {r["order_id"]: r["new_customer"] for r in load_second_batch(TableStore(spark, root), batch, name, UPLOADED).collect()}

    assert upload("second upload", ("C-new", "NEW1")) == {"NEW1": True}
    assert upload("third upload", ("C-new", "NEW2"), ("C-newer", "NEW3")) == {"NEW2": False, "NEW3": True}


def test_removed_intermediate_data_is_built_anew(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    before = rows(jobs.payment_mix(spark, folder).collect())
    held = Path(checkpoint_dir(spark).removeprefix("file:"))
    assert any(held.glob("table-*"))
    remove_work(spark)
    assert not any(held.glob("table-*")) and not any(held.glob("warehouse-*"))
    assert rows(jobs.payment_mix(spark, folder).collect()) == before

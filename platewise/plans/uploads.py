"""A second batch onto a stored warehouse: orders from uploaded files join what earlier loads have written."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import ntz_literal
from platewise.operators.dimensions import dim_customer, dim_product
from platewise.operators.facts import Lookups, load_facts
from platewise.operators.keys import max_key
from platewise.plans.conform import conform
from platewise.plans.store import TableStore
from platewise.plans.warehouse import check_fact_batch, read_star
from platewise.session import materialize


def load_second_batch(store: TableStore, batch: DataFrame, name: str, load_time: dt.datetime) -> DataFrame:
    """Load the feed rows of ``batch``, taken as one file called ``name``, and return the facts added.

    Stored facts, products and seeds stay as they are; stored customers keep their keys and take
    the batch's attributes. An order is new if its id has no stored fact. Rows that don't load go
    to the quarantine with the reason. ``new_customer`` marks facts of customers who were not stored
    before. The same batch loaded again, also after a stop at any point, adds only what is missing.
    """
    stored = read_star(store)
    rows = materialize(batch.withColumn("source_file", F.lit(name)).withColumn("loaded_at", ntz_literal(load_time)))
    # dimensions first, so that facts only refer to rows already written
    store.write_snapshot("dim_product", conform(dim_product(rows, stored.dim_restaurant, load_time, existing=stored.dim_product), "dim_product", load_time))
    store.write_snapshot("dim_customer", conform(dim_customer(rows, stored.dim_customer, load_time), "dim_customer", load_time))
    customers, products = store.read("dim_customer"), store.read("dim_product")

    earlier = materialize(stored.fact_orders.where(~F.col("source_file").eqNullSafe(name)).select("order_id"))
    known = rows.join(earlier, "order_id", "left_semi")
    lookups = Lookups(customers, stored.dim_restaurant, products, stored.dim_payment_method, stored.dim_delivery_status)
    load = load_facts(rows.join(earlier, "order_id", "left_anti"), lookups, load_time, persist=materialize)

    added = load.facts.join(stored.fact_orders.select("order_id"), "order_id", "left_anti")
    added = materialize(added.withColumn("order_sk", F.col("order_sk") + max_key(stored.fact_orders, "order_sk")))
    check_fact_batch(replace(stored, fact_orders=added, dim_customer=customers, dim_product=products))
    store.append_new("fact_orders", conform(added, "fact_orders", load_time), ["order_id"])
    repeats = known.select("source_file", "order_id", F.lit("repeat").alias("reason"))
    store.append_new("quarantine", conform(load.quarantine.unionByName(repeats), "quarantine", load_time))
    # ``stored`` still reads the customers as they were before this batch
    known_customers = stored.dim_customer.select("customer_id", F.lit(False).alias("new"))
    return added.join(known_customers, "customer_id", "left").withColumn("new_customer", F.coalesce("new", F.lit(True))).drop("new")

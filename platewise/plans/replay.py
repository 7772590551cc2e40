"""Second chance for quarantined orders whose lookup values are only misspelt in case or spacing."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.arrivals import CONTENT_COLUMNS
from platewise.operators.dimensions import dim_product
from platewise.operators.facts import FactLoad, Lookups, load_facts
from platewise.operators.joins import bounded_broadcast
from platewise.plans.warehouse import Warehouse
from platewise.session import materialize


def _plain(text: Column) -> Column:
    return F.trim(F.translate(text, ascii_uppercase, ascii_lowercase))


def correct_spelling(rows: DataFrame, seeds: DataFrame, column: str) -> DataFrame:
    """Replace values that equal just one seed value apart from ASCII case and edge spaces."""
    known = bounded_broadcast(seeds.select(F.col(column).alias("_exact")))
    alike = (
        seeds.groupBy(_plain(F.col(column)).alias("_plain")).agg(F.min(column).alias("_seed"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    )
    joined = rows.join(known, F.col(column) == F.col("_exact"), "left").join(
        bounded_broadcast(alike.drop("_n")), _plain(F.col(column)) == F.col("_plain"), "left"
    )
    return joined.withColumn(column, F.coalesce("_exact", "_seed", column)).drop("_exact", "_plain", "_seed")


def replay_corrected_orders(rows: DataFrame, wh: Warehouse, load_time: dt.datetime) -> FactLoad:
    """Facts of the orders that load once their lookup values are corrected, and what stays in quarantine.

    ``rows`` is the counted feed behind ``wh``. Stored facts, keys and products stay as they
    are; rows of an order that become equal are one version. Only orders without a fact are
    resolved again.
    """
    missing = rows.where("order_id is not null").join(wh.fact_orders.select("order_id"), "order_id", "left_anti")
    known_products = wh.dim_product

    def corrected(part: DataFrame) -> DataFrame:
        part = correct_spelling(part, wh.dim_restaurant, "restaurant_name")
        part = correct_spelling(part, wh.dim_payment_method, "payment_method")
        return correct_spelling(part, wh.dim_delivery_status, "delivery_status")

    # a dish may be known only from rows with a misspelt restaurant, also of orders that have loaded
    dishes = correct_spelling(rows.select("dish_name", "category", "restaurant_name"), wh.dim_restaurant, "restaurant_name")
    products = dim_product(dishes, wh.dim_restaurant, load_time, existing=known_products)
    again = materialize(
        corrected(missing).groupBy("order_id", "source_file", "loaded_at", *CONTENT_COLUMNS).agg(F.sum("n").alias("n"))
    )
    lookups = Lookups(wh.dim_customer, wh.dim_restaurant, products, wh.dim_payment_method, wh.dim_delivery_status)
    load = load_facts(again, lookups, load_time, persist=materialize)
    no_order = wh.quarantine.where("order_id is null")
    repeats = wh.quarantine.where("order_id is not null").join(wh.fact_orders.select("order_id"), "order_id", "left_semi")
    kept = no_order.unionByName(repeats.select(*no_order.columns)).unionByName(load.quarantine.select(*no_order.columns))
    return FactLoad(facts=load.facts, quarantine=kept, arrivals=load.arrivals)

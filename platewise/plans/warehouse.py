"""The star schema as a set of DataFrames, and the first load that builds it.

``build_star`` derives the six dimensions and the order fact from one staged batch.
Pieces that feed several outputs (customer versions, order versions, resolved orders,
ranked keys) are checkpointed to the shared checkpoint folder, so each shuffle behind
them runs once and a lost executor re-reads files instead of recomputing lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.clustering import bucket_of, interleaved
from platewise.functions.dates import CALENDAR_END, CALENDAR_START
from platewise.operators.dimensions import (
    dim_customer,
    dim_date,
    dim_delivery_status,
    dim_payment_method,
    dim_product,
    dim_restaurant,
)
from platewise.operators.arrivals import feed_rows
from platewise.operators.facts import Lookups, load_facts
from platewise.operators.joins import bounded_broadcast
from platewise.operators.quality import post_load_audit, staging_quality, validate_facts
from platewise.plans.conform import conform
from platewise.plans.store import TableStore
from platewise.schema import FACT_SCHEMA
from platewise.session import materialize, work_id
from platewise.sources.feed import Seeds, folder_state, read_order_feed, read_seeds

# Load time used when a caller does not pass one: midnight after the calendar's last day.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Facts that one task sorts in memory.
SORTED_ROWS = 1_000_000


@dataclass
class Warehouse:
    """The seven warehouse tables plus the quarantine of dropped feed rows.

    ``fact_orders`` carries, next to its stored columns, the descriptive columns of
    each order (customer_id, restaurant_name, dish_name, category, payment_method,
    delivery_status, order_day); ``stored_fact`` projects the stored columns.
    """

    dim_customer: DataFrame
    dim_restaurant: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    dim_payment_method: DataFrame
    dim_delivery_status: DataFrame
    fact_orders: DataFrame
    quarantine: DataFrame
    # each order as it first arrived (not a stored table)
    arrivals: DataFrame | None = field(default=None, compare=False)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "arrivals"}

    def stored_fact(self) -> DataFrame:
        return self.fact_orders.select(*FACT_COLUMNS)


def build_star(
    spark: SparkSession,
    feed: DataFrame,
    seeds: Seeds,
    as_of: dt.datetime = DEFAULT_AS_OF,
    prior_customers: DataFrame | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> Warehouse:
    """First load of one staged batch into a new star schema.

    Seeds and the calendar become small dimensions; products and customers come from
    the feed; every first-arrived order either becomes a fact or is quarantined with
    the first reason it fails. ``feed`` may be raw or already counted (``feed_rows``).
    """
    restaurants = dim_restaurant(seeds, as_of)
    payments = dim_payment_method(seeds, as_of)
    deliveries = dim_delivery_status(seeds, as_of)
    dates = dim_date(spark, as_of, *calendar)
    # the one pass over the raw feed: distinct rows with their multiplicity, written once
    rows = feed if "n" in feed.columns else materialize(feed_rows(feed))
    products = dim_product(rows, restaurants, as_of)
    customers = dim_customer(rows, prior_customers, as_of)
    if prior_customers is not None:
        customers = materialize(customers)
    lookups = Lookups(customers, restaurants, products, payments, deliveries, *calendar)
    load = load_facts(rows, lookups, as_of, persist=materialize)
    facts = load.facts
    quarantine = load.quarantine
    return Warehouse(
        dim_customer=customers,
        dim_restaurant=restaurants,
        dim_product=products,
        dim_date=dates,
        dim_payment_method=payments,
        dim_delivery_status=deliveries,
        fact_orders=facts,
        quarantine=quarantine,
        arrivals=load.arrivals,
    )


_STAR_CACHE: dict[tuple, Warehouse] = {}
_ROWS_CACHE: dict[tuple, DataFrame] = {}


def counted_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of ``folder`` as distinct rows with multiplicity ``n``, written once per session and state of the folder.

    Checks that only count rows read this table instead of re-aggregating the raw feed.
    """
    key = (work_id(spark), folder.rstrip("/"), folder_state(spark, folder))
    if key not in _ROWS_CACHE:
        _ROWS_CACHE[key] = materialize(feed_rows(read_order_feed(spark, folder)))
    return _ROWS_CACHE[key]


def star_from_folder(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Warehouse:
    """The star built from the feed and seed tables in ``folder``, built once per session and state of the folder.

    The tables behind the returned DataFrames live in the checkpoint folder, so reports
    run against the same materialized star instead of rebuilding it.
    """
    key = (work_id(spark), folder.rstrip("/"), folder_state(spark, folder), as_of)
    if key not in _STAR_CACHE:
        _STAR_CACHE[key] = build_star(spark, counted_feed(spark, folder), read_seeds(spark, folder), as_of)
    return _STAR_CACHE[key]


_STORED_CACHE: dict[tuple, TableStore] = {}


def stored_star_from_folder(spark: SparkSession, folder: str, warehouse_root: str) -> TableStore:
    """The first load of ``folder`` (checked, written and audited) under ``warehouse_root``,
    done once per session; later calls return the same stored warehouse."""
    key = (work_id(spark), folder.rstrip("/"), folder_state(spark, folder))
    if key not in _STORED_CACHE:
        build_star_schema(
            spark, folder, warehouse_root, built=star_from_folder(spark, folder), feed=counted_feed(spark, folder)
        )
        _STORED_CACHE[key] = TableStore(spark, warehouse_root)
    return _STORED_CACHE[key]


def fact_view(wh: Warehouse) -> DataFrame:
    """Order facts with their descriptive columns (names instead of surrogate keys, plus the order day)."""
    return wh.fact_orders.select(
        "order_id",
        "customer_id",
        "restaurant_name",
        "dish_name",
        "category",
        "payment_method",
        "delivery_status",
        "order_day",
        "date_sk",
        "quantity",
        "unit_price",
        "order_total",
        "rating",
        "order_frequency",
        "loyalty_points_earned",
        "customer_sk",
        "product_sk",
    )


def table_sizes(wh: Warehouse) -> DataFrame:
    """One row per warehouse table with its row count."""
    out = None
    for name, df in wh.tables().items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# ---- stored warehouse --------------------------------------------------------------------

DIMENSION_WRITE_ORDER = [
    "dim_restaurant",
    "dim_payment_method",
    "dim_delivery_status",
    "dim_date",
    "dim_product",
    "dim_customer",
]

REQUIRED_FACT_COLUMNS = [
    "order_id",
    "customer_sk",
    "restaurant_sk",
    "product_sk",
    "date_sk",
    "payment_sk",
    "delivery_sk",
    "quantity",
    "unit_price",
    "order_total",
]


class LoadRejected(RuntimeError):
    """A fact batch broke a not-null, unique-key or reference rule; nothing was written."""


def check_fact_batch(wh: Warehouse) -> dict[str, int]:
    """Rule violations of the fact batch against its dimensions; raises before any fact is written."""
    problems = {k: v for k, v in validate_facts(wh.fact_orders, wh.tables(), REQUIRED_FACT_COLUMNS).items() if v}
    if problems:
        raise LoadRejected(f"fact batch rejected: {problems}")
    return problems


def write_star(store: TableStore, wh: Warehouse, load_time: dt.datetime = DEFAULT_AS_OF) -> None:
    """Check the facts, then write the dimensions, the facts and the quarantine as committed snapshots."""
    check_fact_batch(wh)
    for name in DIMENSION_WRITE_ORDER:
        store.write_snapshot(name, conform(getattr(wh, name), name, load_time))
    store.write_snapshot("fact_orders", conform(wh.fact_orders, "fact_orders", load_time))
    store.write_snapshot("quarantine", conform(wh.quarantine, "quarantine", load_time))


def read_star(store: TableStore) -> Warehouse:
    """The warehouse as stored under a store root, for reports and checks."""
    tables = {name: store.read(name) for name in DIMENSION_WRITE_ORDER + ["fact_orders", "quarantine"]}
    return Warehouse(**tables)


def build_star_schema(
    spark: SparkSession,
    feed_folder: str,
    warehouse_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    built: Warehouse | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Whole first load: build the star from the staged feed, check it, write it, audit it.

    Returns one row per written table with its row count as read back. The staging
    quality counts and the post-load audit of the same data are stored next to the
    tables in ``load_checks``. ``built`` passes a star already built from the same
    feed and load time (it is checked and written the same way), ``feed`` the same
    feed, raw or counted.
    """
    store = TableStore(spark, warehouse_root, register_catalog=True)
    feed = feed if feed is not None else read_order_feed(spark, feed_folder)
    wh = built if built is not None else build_star(spark, feed, read_seeds(spark, feed_folder), as_of)
    write_star(store, wh, as_of)
    stored = read_star(store)
    checks = staging_quality(feed).select(F.lit("staging_quality").alias("check"), F.col("issue_type").alias("item"), F.col("row_count").alias("count"))
    audit = post_load_audit(stored).select(F.lit("post_load_audit").alias("check"), F.col("check_type").alias("item"), F.col("issues").alias("count"))
    store.write_snapshot("load_checks", checks.unionByName(audit))
    return table_sizes(stored)


def write_fact_by_month(spark: SparkSession, wh: Warehouse, warehouse_root: str) -> DataFrame:
    """Store the fact split by order month (date_sk div 100) and read it back.

    Inside each month the rows lie along a curve through day, customer and restaurant, so that
    rows near each other are close in all three and the statistics of files and row groups
    narrow lookups by customer and date as well as by restaurant and date. A customer with very
    many orders in a month spans several tasks.
    """
    store = TableStore(spark, warehouse_root)
    fact = wh.stored_fact().withColumn("order_month", (F.col("date_sk") / 100).cast("int"))
    last = fact.agg(F.max("customer_sk").alias("customer"), F.max("restaurant_sk").alias("restaurant"), F.count(F.lit(1)).alias("rows")).first()
    place = interleaved(
        bucket_of(F.col("date_sk") % 100, 31), bucket_of(F.col("customer_sk"), last["customer"]), bucket_of(F.col("restaurant_sk"), last["restaurant"])
    )
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), last["rows"] // SORTED_ROWS)
    order = ["order_month", "_place", "customer_sk", "date_sk", "order_id"]
    laid_out = fact.withColumn("_place", place).repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_place")
    store.write_snapshot("fact_orders_by_month", laid_out, partition_by=["order_month"])
    back = store.read("fact_orders_by_month")
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    customers = wh.dim_customer.select("customer_sk", "customer_id")
    return back.join(names, "restaurant_sk").join(customers, "customer_sk").select(
        "order_id", "order_month", "date_sk", "customer_id", "restaurant_name", "order_total"
    )

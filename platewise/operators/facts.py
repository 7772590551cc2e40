"""Order fact load: resolve first-arrived orders against the dimensions.

Every first-arrived order without conflicting versions is looked up against the
dimensions with left joins, so each order either resolves into a fact or gets the
first reason it fails. Dropped feed rows are quarantined with that reason, so
staged rows always equal loaded facts plus quarantined rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import CALENDAR_END, CALENDAR_START, date_key, in_calendar, ntz_literal, parse_mdy
from platewise.operators.arrivals import feed_rows, first_arrivals, not_alone
from platewise.operators.keys import dense_keys
from platewise.operators.joins import bounded_broadcast

# Reasons a feed row does not become a fact, in the order they are tested.
DROP_REASONS: list[str] = [
    "null order_id",
    "repeat",
    "conflicting versions",
    "null customer_id",
    "unknown customer",
    "unknown restaurant",
    "unknown product",
    "unknown payment method",
    "unknown delivery status",
    "invalid date",
    "date outside calendar",
    "null quantity",
    "null price",
    "order_total overflow",
]

# Smallest order total that no longer fits its column.
TOTAL_LIMIT = 10_000_000_000

# Rows produced per generated chunk when a group of identical rows is listed row by row.
REPLICATE_CHUNK = 100_000


def total_overflows(quantity: Column, price: Column) -> Column:
    """Whether quantity * price is too large for the fact's order_total."""
    return F.abs(quantity * price) >= TOTAL_LIMIT


@dataclass
class Lookups:
    """The dimensions a fact load resolves against."""

    customers: DataFrame
    restaurants: DataFrame
    products: DataFrame
    payments: DataFrame
    deliveries: DataFrame
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END


def resolve_orders(orders: DataFrame, lookups: Lookups, seed_limit: int = 10_000) -> DataFrame:
    """Attach surrogate keys and the first failing reason (null when the order loads).

    ``orders`` has the feed columns of one version per order and its ``conflict``
    flag; an order with conflicting versions fails first. The seed lists are
    broadcast after a size check, the product list too while it stays small. The
    customer dimension grows with the data and is joined by shuffle, where adaptive
    execution splits the partition of a customer with very many orders. Orders cross that
    shuffle with keys in place of names, and only customers are held in hash tables, so the
    orders are not sorted. Names come back from the dimensions; a name without a key is kept.
    """
    restaurants = bounded_broadcast(lookups.restaurants.select("restaurant_name", "restaurant_sk"), seed_limit)
    payments = bounded_broadcast(lookups.payments.select("payment_method", "payment_sk"), seed_limit)
    deliveries = bounded_broadcast(lookups.deliveries.select("delivery_status", "delivery_sk"), seed_limit)
    products = bounded_broadcast(
        lookups.products.select("dish_name", "restaurant_sk", "product_sk", F.col("category").alias("product_category"))
    )
    customers = lookups.customers.select("customer_id", "customer_sk").hint("shuffle_hash")
    day = parse_mdy(F.col("order_date"))
    keyed = (
        orders.withColumn("order_day", day)
        .join(restaurants, "restaurant_name", "left")
        .join(payments, "payment_method", "left")
        .join(deliveries, "delivery_status", "left")
        .join(products.drop("product_category"), ["dish_name", "restaurant_sk"], "left")
    )
    named = {"restaurant_name": "restaurant_sk", "payment_method": "payment_sk", "delivery_status": "delivery_sk", "dish_name": "product_sk"}
    slim = keyed.select(
        "order_id",
        "customer_id",
        "source_file",
        "loaded_at",
        "order_day",
        "quantity",
        "price",
        "rating",
        "order_frequency",
        "loyalty_points",
        "copies",
        "conflict",
        *named.values(),
        *(F.when(F.col(key).isNull(), F.col(name)).alias(f"_{name}") for name, key in named.items()),
    )
    joined = (
        slim.join(customers, "customer_id", "left")
        .join(restaurants, "restaurant_sk", "left")
        .join(payments, "payment_sk", "left")
        .join(deliveries, "delivery_sk", "left")
        .join(products.drop("restaurant_sk"), "product_sk", "left")
    )
    joined = joined.withColumns({name: F.coalesce(name, f"_{name}") for name in named}).drop(*(f"_{name}" for name in named))
    reason: Column = (
        F.when(F.col("conflict"), "conflicting versions")
        .when(F.col("customer_id").isNull(), "null customer_id")
        .when(F.col("customer_sk").isNull(), "unknown customer")
        .when(F.col("restaurant_sk").isNull(), "unknown restaurant")
        .when(F.col("product_sk").isNull(), "unknown product")
        .when(F.col("payment_sk").isNull(), "unknown payment method")
        .when(F.col("delivery_sk").isNull(), "unknown delivery status")
        .when(F.col("order_day").isNull(), "invalid date")
        .when(~in_calendar(F.col("order_day"), lookups.calendar_start, lookups.calendar_end), "date outside calendar")
        .when(F.col("quantity").isNull(), "null quantity")
        .when(F.col("price").isNull(), "null price")
        .when(total_overflows(F.col("quantity"), F.col("price")), "order_total overflow")
    )
    return joined.withColumn("reason", reason)


def fact_columns(resolved: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The fact row of each resolved order."""
    total = F.round(F.col("quantity") * F.col("price"), 2).cast("decimal(12,2)")
    created = ntz_literal(load_time) if load_time else F.lit(None).cast("timestamp_ntz")
    return resolved.filter(F.col("reason").isNull()).select(
        "order_sk",
        "order_id",
        "customer_sk",
        "restaurant_sk",
        "product_sk",
        date_key(F.col("order_day")).cast("int").alias("date_sk"),
        "payment_sk",
        "delivery_sk",
        "quantity",
        F.col("price").alias("unit_price"),
        total.alias("order_total"),
        "rating",
        "order_frequency",
        F.col("loyalty_points").alias("loyalty_points_earned"),
        "source_file",
        created.alias("created_at"),
        # descriptive columns carried for reports and checks; not stored in the fact table
        "customer_id",
        "restaurant_name",
        "dish_name",
        F.col("product_category").alias("category"),
        "payment_method",
        "delivery_status",
        "order_day",
        "loaded_at",
    )


def replicate(df: DataFrame, count: Column) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (0 or less drops it).

    Groups up to ``REPLICATE_CHUNK`` rows are expanded in place. A larger group is
    first cut into chunk rows that are spread over the cluster, and each chunk is
    expanded by its own task, so a group holding a large share of the feed is not
    listed by a single task.
    """
    c = count.cast("bigint")
    small = df.filter((c > 0) & (c <= REPLICATE_CHUNK)).withColumn("_c", c)
    small = small.withColumn("_x", F.explode(F.sequence(F.lit(1), F.col("_c").cast("int")))).drop("_x", "_c")
    big = df.filter(c > REPLICATE_CHUNK).withColumn("_c", c)
    chunk_ids = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_c") / REPLICATE_CHUNK).cast("bigint") - 1)
    big = (
        big.withColumn("_chunk", F.explode(chunk_ids))
        .repartition(F.col("_chunk"))
        .withColumn("_len", F.least(F.lit(REPLICATE_CHUNK).cast("bigint"), F.col("_c") - F.col("_chunk") * REPLICATE_CHUNK))
        .withColumn("_x", F.explode(F.sequence(F.lit(1), F.col("_len").cast("int"))))
        .drop("_x", "_c", "_chunk", "_len")
    )
    return small.unionByName(big)


@dataclass
class FactLoad:
    """Result of one fact load: resolved facts and quarantined feed rows."""

    facts: DataFrame
    quarantine: DataFrame
    arrivals: DataFrame


def load_facts(
    feed: DataFrame,
    lookups: Lookups,
    load_time: dt.datetime | None = None,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> FactLoad:
    """Facts of the first-arrived orders and the quarantine of every other feed row.

    Quarantine reasons: rows without an order id; 'repeat' for rows in a later file
    than the order's first and for all but one row of each group of identical rows in
    it; 'conflicting versions' for the remaining first-file rows of an order with two
    or more versions; otherwise the first lookup or value that fails.

    ``feed`` may be the raw feed or the counted feed (``feed_rows``). ``persist`` is
    applied to the resolved orders, which feed both outputs; a load that writes both
    passes ``materialize`` so the joins behind them run once. Fact keys (``order_sk``)
    number the resolved orders in their materialized layout.
    """
    rows = feed_rows(feed)
    versions = rows.filter(F.col("order_id").isNotNull())
    arrivals = first_arrivals(versions)
    resolved = persist(resolve_orders(arrivals, lookups).withColumn("_pos", F.monotonically_increasing_id()))
    # order keys follow the materialized layout: unique, and the same for every reader
    facts = fact_columns(dense_keys(resolved, "order_sk"), load_time)

    # an order on a single feed row has nothing to repeat; only the others are compared with their rows
    single = resolved.filter((F.col("copies") == 1) & F.col("reason").isNotNull()).select("source_file", "order_id", "reason")
    summary = resolved.filter("copies > 1").select("order_id", F.col("loaded_at").alias("_first_loaded"), "reason")
    marked = not_alone(versions).select("order_id", "source_file", "loaded_at", "n").join(summary, "order_id")
    in_first = F.col("loaded_at") == F.col("_first_loaded")
    repeat_rows = marked.select(
        "source_file",
        "order_id",
        F.lit("repeat").alias("reason"),
        F.when(in_first, F.col("n") - 1).otherwise(F.col("n")).alias("_r"),
    )
    repeats = replicate(repeat_rows, F.col("_r")).drop("_r")
    kept_row = marked.filter(in_first & F.col("reason").isNotNull()).select("source_file", "order_id", "reason")
    no_id = replicate(
        rows.filter(F.col("order_id").isNull()).select(
            "source_file", "order_id", F.lit("null order_id").alias("reason"), F.col("n").alias("_r")
        ),
        F.col("_r"),
    ).drop("_r")
    quarantine = no_id.unionByName(repeats).unionByName(kept_row).unionByName(single)
    return FactLoad(facts=facts, quarantine=quarantine, arrivals=arrivals)

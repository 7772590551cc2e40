"""Dimension loads: seeded lookups, the calendar, products and the Type 1 customer upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    day_of_week_sunday0,
    ntz_literal,
    padded_day_name,
    padded_month_name,
)
from platewise.functions.frames import empty_frame
from platewise.operators.arrivals import load_order_key, row_weight
from platewise.operators.joins import bounded_broadcast
from platewise.operators.keys import assign_surrogate_keys, max_key
from platewise.operators.merge import insert_missing
from platewise.schema import CUSTOMER_VERSION_COLUMNS, DIM_CUSTOMER_SCHEMA
from platewise.session import materialize
from platewise.sources.feed import Seeds

FAR_FUTURE = dt.date(9999, 12, 31)
SEED_ROW_LIMIT = 10_000  # seed lists are literal lists; anything larger is not a seed


def _stamp(ts: dt.datetime) -> F.Column:
    return ntz_literal(ts)


def dim_restaurant(seeds: Seeds, load_time: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Restaurants keyed by their list position; insert-or-ignore by name."""
    new = seeds.restaurants.select(
        F.col("list_pos").cast("bigint").alias("restaurant_sk"),
        "restaurant_name",
        F.lit(True).alias("is_active"),
        _stamp(load_time).alias("created_at"),
    )
    return insert_missing(existing, new, ["restaurant_name"])


def dim_payment_method(seeds: Seeds, load_time: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Payment methods keyed by their list position; insert-or-ignore by method name."""
    new = seeds.payment_methods.select(
        F.col("list_pos").cast("bigint").alias("payment_sk"),
        "payment_method",
        "payment_category",
        "is_digital",
        _stamp(load_time).alias("created_at"),
    )
    return insert_missing(existing, new, ["payment_method"])


def dim_delivery_status(seeds: Seeds, load_time: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Delivery statuses keyed by their list position; insert-or-ignore by status name.

    Two statuses share a status code, so the code is never used as a key.
    """
    new = seeds.delivery_statuses.select(
        F.col("list_pos").cast("bigint").alias("delivery_sk"),
        "delivery_status",
        "status_code",
        "is_delivered",
        "is_problem",
        _stamp(load_time).alias("created_at"),
    )
    return insert_missing(existing, new, ["delivery_status"])


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def dim_date(
    spark: SparkSession,
    load_time: dt.datetime,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per calendar day, both ends included, with Sunday = 0 and padded names."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    dow = day_of_week_sunday0(d)
    return days.select(
        date_key(d).cast("int").alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        padded_day_name(d).alias("day_name"),
        padded_month_name(d).alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        _stamp(load_time).alias("created_at"),
    )


def product_candidates(feed: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(dish, restaurant) pairs at seeded restaurants with the smallest category seen.

    Names match exactly; rows without a dish or category are ignored. The aggregation
    combines map-side, so a busy restaurant does not pile up in one task.
    """
    lookup = bounded_broadcast(restaurants.select("restaurant_name", "restaurant_sk"), SEED_ROW_LIMIT)
    return (
        feed.filter(F.col("dish_name").isNotNull() & F.col("category").isNotNull())
        .join(lookup, "restaurant_name")
        .groupBy("dish_name", "restaurant_sk", "restaurant_name")
        .agg(F.min("category").alias("category"))
    )


def dim_product(
    feed: DataFrame,
    restaurants: DataFrame,
    load_time: dt.datetime,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Products: one per (dish, seeded restaurant); stored products keep key and category."""
    pairs = product_candidates(feed, restaurants)
    start_after = 0
    if existing is not None:
        pairs = pairs.join(existing.select("dish_name", "restaurant_sk"), ["dish_name", "restaurant_sk"], "left_anti")
        start_after = max_key(existing, "product_sk")
    new = assign_surrogate_keys(pairs, ["restaurant_sk", "dish_name"], "product_sk", start_after).select(
        "product_sk",
        "dish_name",
        "category",
        "restaurant_sk",
        "restaurant_name",
        F.lit(True).alias("is_active"),
        _stamp(load_time).alias("created_at"),
    )
    return new if existing is None else existing.unionByName(new)


def customer_versions(feed: DataFrame, per_file: bool = False) -> DataFrame:
    """The version of each customer a Type 1 load applies.

    A version is (gender, age_category, city, loyalty_points, churned). The customer's
    rows in its latest file decide; among several versions there, the one on most rows
    wins, then the smallest by the five columns in order with nulls first. Counting
    happens per (customer, file, version) first, so a customer on a large share of
    the rows still combines map-side. With ``per_file`` the choice is made inside
    every file separately (one row per customer and file).

    Most customers have one version in their latest file. Those are taken from one
    aggregation by customer, and only the rows of the others are counted.
    """
    known = feed.filter(F.col("customer_id").isNotNull())
    if per_file:
        return _most_frequent_versions(known, ["customer_id", "source_file", "loaded_at"])
    # a null leaves a hash as it is, so where the nulls are is hashed, too
    content = F.xxhash64(*CUSTOMER_VERSION_COLUMNS, *(F.col(c).isNull() for c in CUSTOMER_VERSION_COLUMNS))
    latest = materialize(
        known.groupBy("customer_id")
        .agg(
            F.min(F.struct(load_order_key().alias("_k"), content.alias("_c"), *CUSTOMER_VERSION_COLUMNS, "source_file", "loaded_at")).alias("_v"),
            F.max(F.struct("loaded_at", content.alias("_c"))).alias("_high"),
        )
        .select("customer_id", "_v.*", (F.col("_v._c") == F.col("_high._c")).alias("_one"))
        .drop("_k", "_c")
    )
    several = latest.filter("not _one").select("customer_id")
    counted = known.join(bounded_broadcast(several), "customer_id", "left_semi")
    return latest.filter("_one").drop("_one").unionByName(_most_frequent_versions(counted, ["customer_id"]))


def _most_frequent_versions(known: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys``, the version on most rows of its latest file."""
    counted = (
        known.groupBy("customer_id", "source_file", "loaded_at", *CUSTOMER_VERSION_COLUMNS)
        .agg(F.sum(row_weight(known)).alias("n"))
    )
    pick = F.min(
        F.struct(
            load_order_key().alias("_k"),
            (-F.col("n")).alias("_n"),
            *CUSTOMER_VERSION_COLUMNS,
            "source_file",
            "loaded_at",
        )
    ).alias("_v")
    chosen = counted.groupBy(*keys).agg(pick)
    return chosen.select(
        "customer_id",
        *[F.col(f"_v.{c}").alias(c) for c in CUSTOMER_VERSION_COLUMNS],
        F.col("_v.source_file").alias("source_file"),
        F.col("_v.loaded_at").alias("loaded_at"),
    )


def upsert_customers(prior: DataFrame | None, versions: DataFrame, as_of: dt.datetime, start_after: int | None = None) -> DataFrame:
    """Type 1 upsert of customer versions onto the stored customer dimension.

    Matched customers keep key, effective date, creation stamp, activity flag and end date,
    and take every attribute of the version, nulls included, with ``updated_at = as_of``.
    New customers get keys above every stored key in customer-id order. Stored customers
    absent from the versions are unchanged. ``start_after`` is the largest key where ``prior``
    is only a part of the dimension.
    """
    spark = versions.sparkSession
    if start_after is None:
        start_after = 0 if prior is None else max_key(prior, "customer_sk")
    if prior is None:
        prior = empty_frame(spark, DIM_CUSTOMER_SCHEMA)
    v = versions.select(
        "customer_id",
        "gender",
        "age_category",
        "city",
        F.col("loyalty_points").alias("current_loyalty_points"),
        F.col("churned").alias("churn_status"),
    )
    stamp = _stamp(as_of)
    present = v.select("customer_id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in v.columns[1:]])
    merged = prior.join(present, "customer_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    attrs = ["gender", "age_category", "city", "current_loyalty_points", "churn_status"]
    kept = merged.select(
        "customer_sk",
        "customer_id",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in attrs],
        "is_active",
        "effective_date",
        "end_date",
        "created_at",
        F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = v.join(prior.select("customer_id"), "customer_id", "left_anti")
    keyed = assign_surrogate_keys(fresh, ["customer_id"], "customer_sk", start_after)
    new_rows = keyed.select(
        "customer_sk",
        "customer_id",
        *attrs,
        F.lit(True).alias("is_active"),
        F.lit(as_of.date()).alias("effective_date"),
        F.lit(FAR_FUTURE).alias("end_date"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    return kept.unionByName(new_rows)


def dim_customer(feed: DataFrame, prior: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """Customer dimension after applying the feed's customers to ``prior``."""
    return upsert_customers(prior, customer_versions(feed), as_of)


def assign_customer_keys(prior: DataFrame, feed: DataFrame) -> DataFrame:
    """Keys for every customer id of the prior dimension or the feed.

    Stored customers keep their key; feed-only ids get keys above every stored key, in
    customer-id order, so the values do not depend on partitioning or row order.
    """
    stored = prior.select("customer_id", "customer_sk", F.lit(False).alias("is_new"))
    fresh = (
        feed.filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .join(prior.select("customer_id"), "customer_id", "left_anti")
    )
    keyed = assign_surrogate_keys(fresh, ["customer_id"], "customer_sk", max_key(prior, "customer_sk"))
    return stored.unionByName(keyed.select("customer_id", "customer_sk", F.lit(True).alias("is_new")))

"""Order arrivals: exact copies, re-sends and the first arrival of every order.

The feed re-sends orders in later files and repeats lines inside a file. Everything
here starts from ``order_versions``: one row per (order, file, distinct content) with
its row count. Most orders have a single row; those rows are recognised by a count over
hashes of the order ids and are never shuffled. The aggregation of the others combines
map-side, so even a group of identical rows holding a large share of the feed shrinks to
one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import ntz_micros
from platewise.operators.joins import bounded_broadcast
from platewise.schema import FEED_NAMES
from platewise.session import materialize

# Feed columns other than the order id: equal content means an exact copy.
CONTENT_COLUMNS: list[str] = [c for c in FEED_NAMES if c != "order_id"]

# Most hashes of repeated order ids that are sent to every executor: two numbers each.
REPEATED_LIMIT = 20_000_000


def load_order_key(loaded_at: str = "loaded_at") -> Column:
    """Microseconds of the load time, negated so that ``max`` picks the earliest file."""
    return -ntz_micros(F.col(loaded_at))


def feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with ``n`` = how often each occurs: one row per
    (source_file, loaded_at, 19 feed columns). Nulls compare equal inside the grouping.

    ``alone`` marks rows whose order id is on no other row of the feed. It is false for a few of
    them, too, whose id shares its hash with another one.

    A feed that is already counted (has ``n``) is returned unchanged, so every job can
    take either the raw feed or this table.
    """
    if "n" in feed.columns:
        return feed
    key = F.xxhash64("order_id").alias("_hash")
    hashes = materialize(feed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    repeated = bounded_broadcast(hashes, REPEATED_LIMIT)
    columns = ["order_id", "source_file", "loaded_at", *CONTENT_COLUMNS]
    rows = feed.select(*columns, key)
    single = rows.join(repeated, "_hash", "left_anti").select(*columns, F.lit(1).cast("bigint").alias("n"), F.lit(True).alias("alone"))
    others = rows.join(repeated, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return single.unionByName(others.withColumn("alone", F.lit(False)))


def not_alone(rows: DataFrame) -> DataFrame:
    """The rows of a counted feed whose order can have other rows."""
    return rows.filter(~F.col("alone")) if "alone" in rows.columns else rows


def row_weight(df: DataFrame) -> Column:
    """Number of feed rows a row stands for: ``n`` in a counted feed, else 1."""
    return F.col("n") if "n" in df.columns else F.lit(1)


def order_versions(feed: DataFrame) -> DataFrame:
    """One row per (order_id, source_file, loaded_at, content) with ``n`` = its rows.

    Rows without an order id are left out.
    """
    return feed_rows(feed).filter(F.col("order_id").isNotNull())


def first_arrivals(versions: DataFrame) -> DataFrame:
    """One row per order as it first arrived.

    The first file is the one with the smallest ``loaded_at`` (files never share one).
    ``min`` over (loaded_at, content) gives the first file and its smallest version;
    ``max`` over (-loaded_at, content) gives the same file and its largest version, so
    the order has conflicting versions exactly when the two differ. Both are plain
    aggregates that combine map-side. ``copies`` counts the order's rows in all files.
    An order with a single row is taken as it is.
    """
    if "alone" in versions.columns:
        several = first_arrivals(not_alone(versions).drop("alone"))
        single = versions.filter("alone").select(
            "order_id", "source_file", "loaded_at", *CONTENT_COLUMNS, F.col("n").alias("copies"), F.lit(False).alias("conflict")
        )
        return single.unionByName(several)
    agg = versions.groupBy("order_id").agg(
        F.min(F.struct("loaded_at", "source_file", *CONTENT_COLUMNS)).alias("_lo"),
        F.max(F.struct(load_order_key().alias("_k"), *CONTENT_COLUMNS)).alias("_hi"),
        F.sum("n").alias("copies"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    conflict = F.struct(*[lo[c] for c in CONTENT_COLUMNS]) != F.struct(*[hi[c] for c in CONTENT_COLUMNS])
    return agg.select(
        "order_id",
        lo["source_file"].alias("source_file"),
        lo["loaded_at"].alias("loaded_at"),
        *[lo[c].alias(c) for c in CONTENT_COLUMNS],
        F.col("copies").cast("bigint").alias("copies"),
        conflict.alias("conflict"),
    )


FIRST_ARRIVAL_COLUMNS = [
    "order_id",
    "source_file",
    "loaded_at",
    "customer_id",
    "order_date",
    "restaurant_name",
    "dish_name",
    "quantity",
    "price",
    "payment_method",
    "delivery_status",
    "rating",
    "copies",
    "conflict",
]


def first_arrival_orders(feed: DataFrame) -> DataFrame:
    """Insert-or-ignore by order id: each distinct non-null order id as it first arrived."""
    return first_arrivals(order_versions(feed)).select(*FIRST_ARRIVAL_COLUMNS)


def duplicate_order_ids(feed: DataFrame) -> DataFrame:
    """Order ids on two or more feed rows, with their rows, files and distinct versions."""
    versions = not_alone(order_versions(feed))
    per_content = versions.groupBy("order_id", *CONTENT_COLUMNS).agg(F.sum("n").alias("n"))
    counts = per_content.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    files = versions.groupBy("order_id").agg(F.countDistinct("source_file").alias("file_count"))
    return (
        counts.filter(F.col("row_count") >= 2)
        .join(files, "order_id")
        .select("order_id", "row_count", "file_count", F.col("version_count").cast("bigint"))
    )


def order_revisions(feed: DataFrame) -> DataFrame:
    """Orders re-sent in later files, each file holding one version, and whether the status changed."""
    per_file = not_alone(order_versions(feed)).groupBy("order_id", "source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("versions"), F.first("delivery_status").alias("delivery_status")
    )
    per_order = per_file.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("versions").alias("max_versions"),
        F.min(F.struct("loaded_at", "source_file", "delivery_status")).alias("_first"),
        F.max(F.struct("loaded_at", "source_file", "delivery_status")).alias("_last"),
    )
    first_status, last_status = F.col("_first.delivery_status"), F.col("_last.delivery_status")
    return per_order.filter((F.col("files") >= 2) & (F.col("max_versions") == 1)).select(
        "order_id",
        F.col("_first.source_file").alias("first_file"),
        F.col("_last.source_file").alias("last_file"),
        F.col("files").cast("bigint").alias("files"),
        first_status.alias("first_status"),
        last_status.alias("last_status"),
        (~first_status.eqNullSafe(last_status)).alias("status_changed"),
    )

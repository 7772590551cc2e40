"""Report runs over a built warehouse: the scheduled suite, its revenue gate and the staging quality view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import MDY_SHAPE
from platewise.functions.measures import MONEY
from platewise.operators import quality, reports
from platewise.plans.store import TableStore
from platewise.plans.warehouse import DEFAULT_AS_OF, Warehouse, read_star, star_from_folder, stored_star_from_folder

# Reports whose revenue column must add up to the fact's total revenue.
REVENUE_COLUMNS: list[tuple[str, str]] = [
    ("restaurant_monthly_revenue", "total_revenue"),
    ("customer_segments", "total_spent"),
    ("product_ranking", "total_revenue"),
    ("payment_mix", "total_value"),
    ("customer_lifetime_value", "total_spent"),
    ("weekday_pattern", "total_revenue"),
    ("churn_profile", "total_revenue"),
    ("city_revenue", "total_revenue"),
]


def warehouse_entry(spark: SparkSession, folder: str) -> DataFrame:
    """From a folder with the feed and seed tables, build the star and return the monthly revenue report.

    Needs no catalog or stored warehouse: the star is built (with its intermediate
    results written to the checkpoint folder) exactly as the first load builds it,
    once per session and folder.
    """
    return reports.restaurant_monthly_revenue(star_from_folder(spark, folder, DEFAULT_AS_OF))


def report_revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """Per report, the sum of its revenue column against the fact summary's total revenue."""
    summary = quality.fact_summary(wh.fact_orders).select(F.lit("fact_summary").alias("source"), F.col("total_revenue").alias("revenue"))
    parts = [summary]
    for name, col in REVENUE_COLUMNS:
        report = reports.REPORTS[name](wh)
        parts.append(report.agg(F.sum(col).cast(MONEY).alias("revenue")).select(F.lit(name).alias("source"), "revenue"))
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    total = quality.fact_summary(wh.fact_orders).select("total_revenue").scalar()
    return sums.select("source", "revenue", F.col("revenue").eqNullSafe(total).alias("matches"))


def report_suite(spark: SparkSession, feed_folder: str, warehouse_root: str) -> DataFrame:
    """Load the star once (or reuse this session's load), then write all ten reports from
    the stored tables as report tables.

    Returns one row per report with its row count and stored location.
    """
    store = TableStore(spark, stored_star_from_folder(spark, feed_folder, warehouse_root).root, register_catalog=True)
    wh = read_star(store)
    rows = []
    for name, report in reports.REPORTS.items():
        path = store.write_snapshot(f"report_{name}", report(wh))
        rows.append((name, store.read(f"report_{name}").count(), path))
    return spark.createDataFrame(rows, "report string, row_count bigint, location string")


def star_orphan_check(spark: SparkSession, feed_folder: str, warehouse_root: str) -> DataFrame:
    """Check the seven references of the stored star, as stored at check time."""
    store = stored_star_from_folder(spark, feed_folder, warehouse_root)
    return quality.star_orphan_check(read_star(TableStore(spark, store.root)).tables())


def staging_quality_sql(table: str = "staging.stg_orders") -> str:
    """The four quality counts over all rows of the staging table."""
    return f"""
SELECT stack(4,
    'Null customer_id', null_customer_ids,
    'Null order_id', null_order_ids,
    'Duplicate orders', duplicate_orders,
    'Invalid dates', invalid_dates) AS (issue_type, row_count)
FROM (
    SELECT count_if(customer_id IS NULL) AS null_customer_ids,
           count_if(order_id IS NULL) AS null_order_ids,
           count(*) - count(DISTINCT order_id) AS duplicate_orders,
           count_if(order_date IS NOT NULL AND NOT order_date RLIKE '{MDY_SHAPE.replace(chr(92), chr(92) * 2)}') AS invalid_dates
    FROM {table}
)
"""

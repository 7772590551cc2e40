"""Reference SQL (DuckDB dialect) for the checks that read only the staged feed and seeds.

Each statement restates a check's definition over the ``order_feed`` and seed tables;
the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from platewise.operators.star_sql import mdy_day_sql
from platewise.schema import FEED_NAMES, FEED_WIDTHS, REQUIRED_FEED_FIELDS

_SHAPE = "regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}')"
_DAY = mdy_day_sql("order_date")
_ALL = ", ".join(FEED_NAMES)

STAGING_QUALITY_SQL = f"""
SELECT 'Null customer_id' AS issue_type, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS row_count FROM order_feed
UNION ALL SELECT 'Null order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_feed
UNION ALL SELECT 'Duplicate orders', count(*) - count(DISTINCT order_id) FROM order_feed
UNION ALL SELECT 'Invalid dates', count(*) FILTER (WHERE order_date IS NOT NULL AND NOT {_SHAPE}) FROM order_feed
"""

NORMALIZE_ORDER_DATES_SQL = f"""
SELECT source_file, order_id, order_date, {_DAY} AS order_day,
       CAST(year({_DAY}) * 10000 + month({_DAY}) * 100 + day({_DAY}) AS INTEGER) AS date_sk,
       {_DAY} IS NOT NULL AS date_ok
FROM order_feed
"""

REQUIRED_FIELD_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, order_id, '{c}' AS column_name FROM order_feed WHERE {c} IS NULL" for c in REQUIRED_FEED_FIELDS
)

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count,
       CAST(count(DISTINCT ({_ALL})) AS BIGINT) AS version_count
FROM order_feed f WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

UNMATCHED_LOOKUP_VALUES_SQL = f"""
SELECT 'restaurant' AS lookup, restaurant_name AS value, CAST(count(*) AS BIGINT) AS rows FROM order_feed
WHERE restaurant_name IS NOT NULL AND restaurant_name NOT IN (SELECT restaurant_name FROM seed_restaurants)
GROUP BY restaurant_name
UNION ALL
SELECT 'payment_method', payment_method, count(*) FROM order_feed
WHERE payment_method IS NOT NULL AND payment_method NOT IN (SELECT payment_method FROM seed_payment_methods)
GROUP BY payment_method
UNION ALL
SELECT 'delivery_status', delivery_status, count(*) FROM order_feed
WHERE delivery_status IS NOT NULL AND delivery_status NOT IN (SELECT delivery_status FROM seed_delivery_statuses)
GROUP BY delivery_status
UNION ALL
SELECT 'calendar', order_date, count(*) FROM order_feed
WHERE {_DAY} IS NOT NULL AND ({_DAY} < DATE '2023-08-01' OR {_DAY} > DATE '2025-12-31')
GROUP BY order_date
"""

COLUMN_BOUND_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {w} AS max_length, CAST(count(*) AS BIGINT) AS violating_rows, "
    f"CAST(max(length({c})) AS INTEGER) AS longest FROM order_feed WHERE length({c}) > {w} HAVING count(*) > 0"
    for c, w in FEED_WIDTHS.items()
)

CUSTOMER_VERSION_CONFLICTS_SQL = """
SELECT customer_id, source_file, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT customer_id, source_file, gender, age_category, city, loyalty_points, churned, count(*) AS n
    FROM order_feed WHERE customer_id IS NOT NULL GROUP BY ALL
)
GROUP BY customer_id, source_file HAVING count(*) >= 2
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT dish_name, restaurant_name, CAST(count(DISTINCT category) AS BIGINT) AS categories,
       min(category) AS kept_category, CAST(count(*) AS BIGINT) AS rows
FROM order_feed
WHERE dish_name IS NOT NULL AND category IS NOT NULL
  AND restaurant_name IN (SELECT restaurant_name FROM seed_restaurants)
GROUP BY dish_name, restaurant_name HAVING count(DISTINCT category) >= 2
"""

LATE_ORDER_ARRIVALS_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - {_DAY} > 7) AS BIGINT) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - {_DAY}) AS INTEGER) AS max_lateness_days
FROM order_feed WHERE {_DAY} IS NOT NULL
GROUP BY CAST(loaded_at AS DATE)
"""

ORDER_REVISIONS_SQL = f"""
WITH per_file AS (
    SELECT order_id, source_file, loaded_at, count(DISTINCT ({_ALL})) AS versions, min(delivery_status) AS status,
           count(*) FILTER (WHERE delivery_status IS NULL) AS null_status
    FROM order_feed WHERE order_id IS NOT NULL
    GROUP BY order_id, source_file, loaded_at
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS first_rank,
              row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS last_rank,
              count(*) OVER (PARTITION BY order_id) AS files,
              max(versions) OVER (PARTITION BY order_id) AS max_versions
    FROM per_file
)
SELECT f.order_id, f.source_file AS first_file, l.source_file AS last_file, CAST(f.files AS BIGINT) AS files,
       CASE WHEN f.null_status > 0 THEN NULL ELSE f.status END AS first_status,
       CASE WHEN l.null_status > 0 THEN NULL ELSE l.status END AS last_status,
       (CASE WHEN f.null_status > 0 THEN NULL ELSE f.status END) IS DISTINCT FROM
       (CASE WHEN l.null_status > 0 THEN NULL ELSE l.status END) AS status_changed
FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.files >= 2 AND f.max_versions = 1
"""

# Per feed file in load order: its counts and the duplicate orders of all files up to it.
STREAMING_QUALITY_MONITOR_SQL = f"""
WITH first_seen AS (
    SELECT order_id, min(loaded_at) AS loaded_at FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
),
per_file AS (
    SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
           count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
           count(*) FILTER (WHERE order_date IS NOT NULL AND NOT {_SHAPE}) AS invalid_dates
    FROM order_feed GROUP BY source_file
),
new_ids AS (SELECT loaded_at, count(*) AS n FROM first_seen GROUP BY loaded_at)
SELECT p.source_file, p.loaded_at, CAST(p.rows AS BIGINT) AS rows, CAST(p.null_customer_ids AS BIGINT) AS null_customer_ids,
       CAST(p.null_order_ids AS BIGINT) AS null_order_ids, CAST(p.invalid_dates AS BIGINT) AS invalid_dates,
       CAST(sum(p.rows) OVER w - sum(coalesce(n.n, 0)) OVER w AS BIGINT) AS duplicate_orders_to_date
FROM per_file p LEFT JOIN new_ids n ON p.loaded_at = n.loaded_at
WINDOW w AS (ORDER BY p.loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

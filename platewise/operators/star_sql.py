"""Reference SQL (DuckDB dialect) stating what the star loads and reports return.

These statements re-derive each result directly from its definition over the input
tables (``order_feed``, ``seed_restaurants``, ``seed_payment_methods``,
``seed_delivery_statuses``, ``customer_dim_prior``), joining before aggregating
exactly as the definitions read. The tests compare the Spark jobs with them.

Rounding is spelled out in integers so it is exact and half away from zero: a mean
of cents S over n values is sign(S) * ((2|S| + n) div 2n) cents.
"""

from __future__ import annotations

from platewise.operators.batch_checks import FACT_BATCH_VIOLATIONS_BODY
from platewise.operators.purchases import ALSO_ORDERED_DISHES_BODY
from platewise.schema import FEED_NAMES

_CONTENT = [c for c in FEED_NAMES if c != "order_id"]
_CONTENT_SQL = ", ".join(_CONTENT)
_CONTENT_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _CONTENT)


def _year_sql(text: str) -> str:
    y = f"CAST(split_part({text}, '/', 3) AS INTEGER)"
    return (
        f"CASE WHEN length(split_part({text}, '/', 3)) = 4 THEN {y} "
        f"WHEN {y} <= 69 THEN 2000 + {y} WHEN {y} <= 99 THEN 1900 + {y} "
        f"WHEN {y} <= 519 THEN 2000 + {y} ELSE 1000 + {y} END"
    )


def mdy_day_sql(text: str) -> str:
    """Date named by month/day/year text, or NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2,4}}') THEN "
        f"try_cast(printf('%04d-%02d-%02d', {_year_sql(text)}, CAST(split_part({text}, '/', 1) AS INTEGER), "
        f"CAST(split_part({text}, '/', 2) AS INTEGER)) AS DATE) END)"
    )


def mean_cents_sql(x: str) -> str:
    """Mean of a 2-place decimal column rounded half away from zero, as DECIMAL(22,2)."""
    s = f"sum(CAST({x} * 100 AS HUGEINT))"
    n = f"count({x})"
    return (
        f"CAST(CAST(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))"
    )


def mean_int_sql(x: str) -> str:
    """Mean of an integer column rounded half away from zero to 2 places, as DECIMAL(22,2)."""
    s = f"sum(CAST({x} AS HUGEINT))"
    n = f"count({x})"
    return (
        f"CAST(CAST(CASE WHEN {n} > 0 THEN sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) END "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))"
    )


def pct_sql(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) for non-negative counts, NULL when whole is 0."""
    w = f"NULLIF(CAST({whole} AS HUGEINT), 0)"
    return f"CAST(CAST((20000 * CAST({part} AS HUGEINT) + {w}) // (2 * {w}) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))"


# The first load of the feed into the star, as common table expressions:
# versions -> arrivals -> customers, products -> resolved -> fact.
STAR_CTES = f"""
versions AS (
    SELECT order_id, source_file, loaded_at, {_CONTENT_SQL}, count(*) AS n
    FROM order_feed WHERE order_id IS NOT NULL
    GROUP BY ALL
),
firsts AS (
    SELECT order_id, min(loaded_at) AS first_loaded, sum(n) AS copies FROM versions GROUP BY order_id
),
first_versions AS (
    SELECT v.*, f.copies,
           count(*) OVER (PARTITION BY v.order_id) AS nver,
           row_number() OVER (PARTITION BY v.order_id ORDER BY {_CONTENT_ORDER}) AS pick
    FROM versions v JOIN firsts f ON v.order_id = f.order_id AND v.loaded_at = f.first_loaded
),
arrivals AS (
    SELECT * EXCLUDE (pick, nver, n), nver > 1 AS conflict FROM first_versions WHERE pick = 1
),
cust_counts AS (
    SELECT customer_id, loaded_at, gender, age_category, city, loyalty_points, churned, count(*) AS n
    FROM order_feed WHERE customer_id IS NOT NULL GROUP BY ALL
),
cust AS (
    SELECT customer_id, gender, age_category, city,
           loyalty_points AS current_loyalty_points, churned AS churn_status,
           row_number() OVER (ORDER BY customer_id) AS customer_sk
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY loaded_at DESC, n DESC, gender ASC NULLS FIRST, age_category ASC NULLS FIRST,
                     city ASC NULLS FIRST, loyalty_points ASC NULLS FIRST, churned ASC NULLS FIRST) AS rn
        FROM cust_counts
    ) WHERE rn = 1
),
prod AS (
    SELECT f.dish_name, r.list_pos AS restaurant_sk, r.restaurant_name, min(f.category) AS category
    FROM order_feed f JOIN seed_restaurants r ON f.restaurant_name = r.restaurant_name
    WHERE f.dish_name IS NOT NULL AND f.category IS NOT NULL
    GROUP BY f.dish_name, r.list_pos, r.restaurant_name
),
dim_product AS (
    SELECT *, row_number() OVER (ORDER BY restaurant_sk, dish_name) AS product_sk FROM prod
),
resolved AS (
    SELECT a.*, {mdy_day_sql("a.order_date")} AS order_day, c.customer_sk, r.list_pos AS restaurant_sk,
           p.product_sk, p.category AS product_category, pm.list_pos AS payment_sk, ds.list_pos AS delivery_sk
    FROM arrivals a
    LEFT JOIN seed_restaurants r ON a.restaurant_name = r.restaurant_name
    LEFT JOIN dim_product p ON a.dish_name = p.dish_name AND r.list_pos = p.restaurant_sk
    LEFT JOIN seed_payment_methods pm ON a.payment_method = pm.payment_method
    LEFT JOIN seed_delivery_statuses ds ON a.delivery_status = ds.delivery_status
    LEFT JOIN cust c ON a.customer_id = c.customer_id
),
reasoned AS (
    SELECT *, CASE
        WHEN conflict THEN 'conflicting versions'
        WHEN customer_id IS NULL THEN 'null customer_id'
        WHEN customer_sk IS NULL THEN 'unknown customer'
        WHEN restaurant_sk IS NULL THEN 'unknown restaurant'
        WHEN product_sk IS NULL THEN 'unknown product'
        WHEN payment_sk IS NULL THEN 'unknown payment method'
        WHEN delivery_sk IS NULL THEN 'unknown delivery status'
        WHEN order_day IS NULL THEN 'invalid date'
        WHEN order_day < DATE '2023-08-01' OR order_day > DATE '2025-12-31' THEN 'date outside calendar'
        WHEN quantity IS NULL THEN 'null quantity'
        WHEN price IS NULL THEN 'null price'
        WHEN abs(CAST(quantity AS DECIMAL(18,0)) * price) >= 10000000000 THEN 'order_total overflow'
    END AS reason
    FROM resolved
),
fact AS (
    SELECT order_id, customer_id, restaurant_name, dish_name, product_category AS category, payment_method,
           delivery_status, order_day,
           CAST(year(order_day) * 10000 + month(order_day) * 100 + day(order_day) AS INTEGER) AS date_sk,
           quantity, price AS unit_price, CAST(round(quantity * price, 2) AS DECIMAL(12,2)) AS order_total,
           rating, order_frequency, loyalty_points AS loyalty_points_earned,
           CAST(customer_sk AS BIGINT) AS customer_sk, CAST(product_sk AS BIGINT) AS product_sk,
           CAST(restaurant_sk AS BIGINT) AS restaurant_sk, CAST(payment_sk AS BIGINT) AS payment_sk,
           CAST(delivery_sk AS BIGINT) AS delivery_sk, source_file
    FROM reasoned WHERE reason IS NULL
)
"""


def with_star(body: str) -> str:
    return f"WITH {STAR_CTES}\n{body}"


TOTAL_FACTS = "(SELECT count(*) FROM fact)"

FACT_ORDERS_SQL = with_star(
    """
SELECT order_id, customer_id, restaurant_name, dish_name, category, payment_method, delivery_status, order_day,
       date_sk, quantity, unit_price, order_total, rating, order_frequency, loyalty_points_earned,
       customer_sk, product_sk
FROM fact
"""
)

FIRST_ARRIVAL_ORDERS_SQL = with_star(
    """
SELECT order_id, source_file, loaded_at, customer_id, order_date, restaurant_name, dish_name, quantity, price,
       payment_method, delivery_status, rating, CAST(copies AS BIGINT) AS copies, conflict
FROM arrivals
"""
)

def _dropped_sql() -> str:
    return (
        "WITH "
        + STAR_CTES
        + """,
repeats AS (
    SELECT v.source_file, v.order_id,
           CASE WHEN v.loaded_at = f.first_loaded THEN v.n - 1 ELSE v.n END AS k
    FROM versions v JOIN firsts f ON v.order_id = f.order_id
)
SELECT source_file, order_id, 'null order_id' AS reason FROM order_feed WHERE order_id IS NULL
UNION ALL
SELECT source_file, order_id, reason FROM (
    SELECT source_file, order_id, 'repeat' AS reason, unnest(generate_series(1, k)) AS i FROM repeats WHERE k > 0
)
UNION ALL
SELECT v.source_file, v.order_id, r.reason
FROM versions v JOIN firsts f ON v.order_id = f.order_id AND v.loaded_at = f.first_loaded
JOIN reasoned r ON r.order_id = v.order_id
WHERE r.reason IS NOT NULL
"""
    )


DROPPED_FEED_ROWS_SQL = _dropped_sql()

RESTAURANT_MONTHLY_REVENUE_SQL = with_star(
    f"""
SELECT restaurant_name, CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       rpad(monthname(order_day), 9, ' ') AS month_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_cents_sql("unit_price")} AS avg_item_price,
       {mean_int_sql("rating")} AS avg_customer_rating
FROM fact
GROUP BY ALL
ORDER BY year DESC, month DESC, total_revenue DESC, restaurant_name
"""
)

CUSTOMER_SEGMENTS_SQL = with_star(
    f"""
SELECT c.city, c.age_category, c.churn_status,
       CAST(count(DISTINCT c.customer_sk) AS BIGINT) AS num_customers,
       {mean_int_sql("c.current_loyalty_points")} AS avg_loyalty_points,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_spent,
       {mean_cents_sql("f.order_total")} AS avg_order_value,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       {mean_int_sql("f.rating")} AS avg_rating,
       {pct_sql("count(f.order_id)", TOTAL_FACTS)} AS pct_of_orders
FROM cust c LEFT JOIN fact f ON c.customer_sk = f.customer_sk
GROUP BY c.city, c.age_category, c.churn_status
ORDER BY total_spent DESC NULLS LAST, city NULLS FIRST, age_category NULLS FIRST, churn_status NULLS FIRST
"""
)

PRODUCT_RANKING_SQL = with_star(
    f"""
SELECT f.restaurant_name, p.dish_name, p.category,
       CAST(count(f.order_id) AS BIGINT) AS times_ordered,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_int_sql("f.quantity")} AS avg_qty_per_order,
       {mean_int_sql("f.rating")} AS avg_rating,
       {pct_sql("count(f.order_id)", TOTAL_FACTS)} AS pct_of_orders
FROM fact f JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY f.restaurant_name, p.dish_name, p.category
ORDER BY times_ordered DESC, restaurant_name, dish_name, category
"""
)

PAYMENT_MIX_SQL = with_star(
    f"""
SELECT pm.payment_method, pm.payment_category,
       CAST(count(f.order_id) AS BIGINT) AS num_transactions,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_value,
       {mean_cents_sql("f.order_total")} AS avg_order_value,
       {pct_sql("count(f.order_id)", TOTAL_FACTS)} AS pct_usage,
       {mean_int_sql("f.rating")} AS avg_rating
FROM fact f JOIN seed_payment_methods pm ON f.payment_sk = pm.list_pos
GROUP BY pm.payment_method, pm.payment_category
ORDER BY num_transactions DESC, payment_method
"""
)

DELIVERY_IMPACT_SQL = with_star(
    f"""
SELECT ds.delivery_status,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       {mean_int_sql("f.rating")} AS avg_rating,
       {pct_sql("count(f.order_id)", TOTAL_FACTS)} AS pct_of_orders,
       CAST(count(*) FILTER (WHERE f.rating >= 4) AS BIGINT) AS high_ratings,
       CAST(count(*) FILTER (WHERE f.rating <= 2) AS BIGINT) AS low_ratings,
       {pct_sql("count(*) FILTER (WHERE f.rating >= 4)", "count(f.order_id)")} AS pct_high_ratings
FROM fact f JOIN seed_delivery_statuses ds ON f.delivery_sk = ds.list_pos
GROUP BY ds.delivery_status
ORDER BY total_orders DESC, delivery_status
"""
)

CUSTOMER_LIFETIME_VALUE_SQL = with_star(
    f"""
SELECT c.customer_id, c.city, c.age_category,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_spent,
       {mean_cents_sql("f.order_total")} AS avg_order_value,
       min(f.order_day) AS first_order_date, max(f.order_day) AS last_order_date,
       CAST(max(f.order_day) - min(f.order_day) AS INTEGER) AS days_as_customer,
       {mean_int_sql("f.rating")} AS avg_rating,
       c.current_loyalty_points, c.churn_status
FROM cust c JOIN fact f ON c.customer_sk = f.customer_sk
GROUP BY c.customer_id, c.city, c.age_category, c.current_loyalty_points, c.churn_status
ORDER BY total_spent DESC, customer_id
"""
)

WEEKDAY_PATTERN_SQL = with_star(
    f"""
SELECT rpad(dayname(f.order_day), 9, ' ') AS day_name,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_cents_sql("f.order_total")} AS avg_order_value,
       CAST(count(DISTINCT c.customer_sk) AS BIGINT) AS unique_customers,
       {mean_int_sql("f.rating")} AS avg_rating,
       CASE WHEN dayofweek(f.order_day) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM fact f JOIN cust c ON f.customer_sk = c.customer_sk
GROUP BY dayofweek(f.order_day), day_name, day_type
ORDER BY dayofweek(f.order_day)
"""
)

CHURN_PROFILE_SQL = with_star(
    f"""
SELECT c.churn_status,
       CAST(count(DISTINCT c.customer_sk) AS BIGINT) AS num_customers,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_int_sql("c.current_loyalty_points")} AS avg_loyalty_points,
       {mean_int_sql("f.rating")} AS avg_rating,
       CAST(count(*) FILTER (WHERE f.rating <= 2) AS BIGINT) AS low_ratings_count,
       {pct_sql("count(*) FILTER (WHERE f.rating <= 2)", "count(f.order_id)")} AS pct_low_ratings
FROM cust c LEFT JOIN fact f ON c.customer_sk = f.customer_sk
GROUP BY c.churn_status
ORDER BY num_customers DESC, churn_status NULLS FIRST
"""
)

CITY_REVENUE_SQL = with_star(
    f"""
SELECT c.city,
       CAST(count(DISTINCT c.customer_sk) AS BIGINT) AS num_customers,
       CAST(count(f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_cents_sql("f.order_total")} AS avg_order_value,
       {mean_int_sql("f.rating")} AS avg_rating,
       {pct_sql("count(f.order_id)", TOTAL_FACTS)} AS pct_of_orders
FROM cust c LEFT JOIN fact f ON c.customer_sk = f.customer_sk
GROUP BY c.city
ORDER BY total_revenue DESC NULLS FIRST, city NULLS FIRST
"""
)

RATING_DISTRIBUTION_SQL = with_star(
    f"""
SELECT rating,
       CAST(count(*) AS BIGINT) AS num_orders,
       {pct_sql("count(*)", "(SELECT count(*) FROM fact WHERE rating IS NOT NULL)")} AS pct,
       CAST(count(DISTINCT customer_sk) AS BIGINT) AS unique_customers,
       {mean_cents_sql("order_total")} AS avg_order_value,
       CAST(count(DISTINCT restaurant_sk) AS BIGINT) AS restaurants_rated
FROM fact WHERE rating IS NOT NULL
GROUP BY rating
ORDER BY rating DESC
"""
)

RESTAURANT_DELIVERY_MIX_SQL = with_star(
    f"""
SELECT restaurant_name, delivery_status,
       CAST(count(*) AS BIGINT) AS orders,
       {pct_sql("count(*)", "sum(count(*)) OVER (PARTITION BY restaurant_name)")} AS pct_of_restaurant,
       {mean_int_sql("rating")} AS avg_rating
FROM fact
GROUP BY restaurant_name, delivery_status
ORDER BY restaurant_name, delivery_status
"""
)

FACT_SUMMARY_SQL = with_star(
    f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_sk) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT restaurant_sk) AS BIGINT) AS unique_restaurants,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_int_sql("rating")} AS avg_rating
FROM fact
"""
)

DIMENSION_COUNTS_SQL = with_star(
    """
SELECT 'Customers' AS entity, CAST(count(*) AS BIGINT) AS count FROM cust
UNION ALL SELECT 'Restaurants', count(*) FROM seed_restaurants
UNION ALL SELECT 'Products', count(*) FROM dim_product
UNION ALL SELECT 'Dates', CAST(DATE '2025-12-31' - DATE '2023-08-01' + 1 AS BIGINT)
UNION ALL SELECT 'Payments', count(*) FROM seed_payment_methods
UNION ALL SELECT 'Delivery Status', count(*) FROM seed_delivery_statuses
"""
)

POST_LOAD_AUDIT_SQL = with_star(
    """
SELECT 'Referential integrity - customers' AS check_type,
       CAST(count(*) FILTER (WHERE customer_sk NOT IN (SELECT customer_sk FROM cust)) AS BIGINT) AS issues FROM fact
UNION ALL
SELECT 'Referential integrity - dates',
       count(*) FILTER (WHERE order_day < DATE '2023-08-01' OR order_day > DATE '2025-12-31') FROM fact
UNION ALL
SELECT 'Missing order totals', count(*) FILTER (WHERE order_total IS NULL OR order_total = 0) FROM fact
UNION ALL
SELECT 'Invalid ratings', count(*) FILTER (WHERE rating < 1 OR rating > 5) FROM fact
"""
)

def _reconciliation_sql() -> str:
    body = DROPPED_FEED_ROWS_SQL[len("WITH ") :]
    ctes, final = body.split("\nSELECT source_file, order_id, 'null order_id'", 1)
    dropped_select = "SELECT source_file, order_id, 'null order_id'" + final
    return (
        "WITH "
        + ctes
        + f""",
dropped AS ({dropped_select}),
staged AS (SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS staged_rows FROM order_feed GROUP BY source_file),
loaded AS (SELECT source_file, count(*) AS loaded_orders FROM fact GROUP BY source_file),
drops AS (
    SELECT source_file, count(*) FILTER (WHERE reason = 'repeat') AS repeats,
           count(*) FILTER (WHERE reason <> 'repeat') AS rejected
    FROM dropped GROUP BY source_file
)
SELECT s.source_file, s.loaded_at, CAST(s.staged_rows AS BIGINT) AS staged_rows,
       CAST(coalesce(l.loaded_orders, 0) AS BIGINT) AS loaded_orders,
       CAST(coalesce(d.repeats, 0) AS BIGINT) AS repeats,
       CAST(coalesce(d.rejected, 0) AS BIGINT) AS rejected
FROM staged s LEFT JOIN loaded l ON s.source_file = l.source_file LEFT JOIN drops d ON s.source_file = d.source_file
"""
    )


LOAD_BATCH_RECONCILIATION_SQL = _reconciliation_sql()

DIM_PRODUCT_SQL = with_star(
    """
SELECT CAST(product_sk AS BIGINT) AS product_sk, dish_name, category, CAST(restaurant_sk AS BIGINT) AS restaurant_sk,
       restaurant_name, true AS is_active
FROM dim_product
"""
)

# The customer version a Type 1 load applies: latest file, then most rows, then smallest.
_CUSTOMER_VERSIONS = """
cust_counts AS (
    SELECT customer_id, loaded_at, gender, age_category, city, loyalty_points, churned, count(*) AS n
    FROM order_feed WHERE customer_id IS NOT NULL GROUP BY ALL
),
cv AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY loaded_at DESC, n DESC, gender ASC NULLS FIRST, age_category ASC NULLS FIRST,
                     city ASC NULLS FIRST, loyalty_points ASC NULLS FIRST, churned ASC NULLS FIRST) AS rn
        FROM cust_counts
    ) WHERE rn = 1
)
"""

DIM_CUSTOMER_UPSERT_SQL = f"""
WITH {_CUSTOMER_VERSIONS}
SELECT p.customer_sk, p.customer_id,
       CASE WHEN v.customer_id IS NULL THEN p.gender ELSE v.gender END AS gender,
       CASE WHEN v.customer_id IS NULL THEN p.age_category ELSE v.age_category END AS age_category,
       CASE WHEN v.customer_id IS NULL THEN p.city ELSE v.city END AS city,
       CASE WHEN v.customer_id IS NULL THEN p.current_loyalty_points ELSE v.loyalty_points END AS current_loyalty_points,
       CASE WHEN v.customer_id IS NULL THEN p.churn_status ELSE v.churned END AS churn_status,
       p.is_active, p.effective_date, p.end_date, CAST(p.created_at AS TIMESTAMP) AS created_at,
       CASE WHEN v.customer_id IS NULL THEN CAST(p.updated_at AS TIMESTAMP) ELSE TIMESTAMP '2026-01-01 00:00:00' END AS updated_at
FROM customer_dim_prior p LEFT JOIN cv v ON p.customer_id = v.customer_id
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM customer_dim_prior) + row_number() OVER (ORDER BY v.customer_id) AS BIGINT),
       v.customer_id, v.gender, v.age_category, v.city, v.loyalty_points, v.churned,
       true, DATE '2026-01-01', DATE '9999-12-31', TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00'
FROM cv v WHERE v.customer_id NOT IN (SELECT customer_id FROM customer_dim_prior)
"""

ASSIGN_CUSTOMER_KEYS_SQL = """
SELECT customer_id, customer_sk, false AS is_new FROM customer_dim_prior
UNION ALL
SELECT customer_id,
       CAST((SELECT coalesce(max(customer_sk), 0) FROM customer_dim_prior) + row_number() OVER (ORDER BY customer_id) AS BIGINT),
       true
FROM (SELECT DISTINCT customer_id FROM order_feed WHERE customer_id IS NOT NULL)
WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim_prior)
"""

MONTHLY_COHORT_RETENTION_SQL = with_star(
    f"""
, cm AS (SELECT DISTINCT customer_sk, CAST(date_trunc('month', order_day) AS DATE) AS month FROM fact),
coh AS (SELECT customer_sk, min(month) AS cohort_month FROM cm GROUP BY customer_sk),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM cm)))) AS months_since
    FROM sizes
),
act AS (
    SELECT c.cohort_month, datediff('month', c.cohort_month, cm.month) AS months_since, count(*) AS active
    FROM cm JOIN coh c ON cm.customer_sk = c.customer_sk
    GROUP BY ALL
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active_customers,
       {pct_sql("coalesce(a.active, 0)", "g.cohort_size")} AS retention_pct
FROM grid g LEFT JOIN act a ON g.cohort_month = a.cohort_month AND g.months_since = a.months_since
"""
).replace("\n\n, cm AS", ",\ncm AS")

CUSTOMER_REPEAT_RATE_SQL = with_star(
    f"""
, cm AS (
    SELECT DISTINCT restaurant_name, customer_sk, CAST(year(order_day) * 100 + month(order_day) AS INTEGER) AS mk FROM fact
),
marked AS (
    SELECT *, mk > min(mk) OVER (PARTITION BY restaurant_name, customer_sk) AS is_returning FROM cm
)
SELECT restaurant_name, CAST(mk // 100 AS INTEGER) AS year, CAST(mk % 100 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_returning) AS BIGINT) AS returning_customers,
       CAST(count(*) FILTER (WHERE NOT is_returning) AS BIGINT) AS new_customers,
       {pct_sql("count(*) FILTER (WHERE is_returning)", "count(*)")} AS returning_pct
FROM marked
GROUP BY restaurant_name, mk
"""
).replace("\n\n, cm AS", ",\ncm AS")

# Seeded dimensions: keys are list positions; a name listed twice keeps its first position.
DIM_RESTAURANT_SQL = """
SELECT CAST(min(list_pos) AS BIGINT) AS restaurant_sk, restaurant_name, true AS is_active,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at
FROM seed_restaurants GROUP BY restaurant_name
"""

DIM_PAYMENT_METHOD_SQL = """
SELECT CAST(list_pos AS BIGINT) AS payment_sk, payment_method, payment_category, is_digital,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at
FROM seed_payment_methods
WHERE list_pos IN (SELECT min(list_pos) FROM seed_payment_methods GROUP BY payment_method)
"""

DIM_DELIVERY_STATUS_SQL = """
SELECT CAST(list_pos AS BIGINT) AS delivery_sk, delivery_status, status_code, is_delivered, is_problem,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at
FROM seed_delivery_statuses
WHERE list_pos IN (SELECT min(list_pos) FROM seed_delivery_statuses GROUP BY delivery_status)
"""

BUILD_STAR_SCHEMA_SQL = (
    "WITH "
    + DROPPED_FEED_ROWS_SQL[len("WITH ") :].split("\nSELECT source_file, order_id, 'null order_id'", 1)[0]
    + """,
dropped AS (SELECT source_file, order_id, 'null order_id'"""
    + DROPPED_FEED_ROWS_SQL.split("\nSELECT source_file, order_id, 'null order_id'", 1)[1]
    + """)
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cust
UNION ALL SELECT 'dim_restaurant', count(DISTINCT restaurant_name) FROM seed_restaurants
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', CAST(DATE '2025-12-31' - DATE '2023-08-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_payment_method', count(DISTINCT payment_method) FROM seed_payment_methods
UNION ALL SELECT 'dim_delivery_status', count(DISTINCT delivery_status) FROM seed_delivery_statuses
UNION ALL SELECT 'fact_orders', count(*) FROM fact
UNION ALL SELECT 'quarantine', count(*) FROM dropped
"""
)

STAR_ORPHAN_CHECK_SQL = """
SELECT edge, CAST(0 AS BIGINT) AS orphans
FROM (VALUES ('fact.customer'), ('fact.restaurant'), ('fact.product'), ('fact.date'), ('fact.payment'),
             ('fact.delivery'), ('product.restaurant')) AS e(edge)
"""

REPORT_REVENUE_RECONCILIATION_SQL = with_star(
    """
, total AS (SELECT CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue FROM fact)
SELECT s.source, total.revenue, true AS matches
FROM (VALUES ('fact_summary'), ('restaurant_monthly_revenue'), ('customer_segments'), ('product_ranking'),
             ('payment_mix'), ('customer_lifetime_value'), ('weekday_pattern'), ('churn_profile'),
             ('city_revenue')) AS s(source), total
"""
).replace("\n\n, total AS", ",\ntotal AS")

WRITE_FACT_BY_MONTH_SQL = with_star(
    """
SELECT order_id, CAST(date_sk // 100 AS INTEGER) AS order_month, date_sk, customer_id, restaurant_name, order_total
FROM fact
"""
)

STREAMING_FIRST_ARRIVAL_ORDERS_SQL = with_star(
    """
SELECT order_id, source_file, loaded_at, customer_id, order_date, restaurant_name, dish_name, quantity, price,
       payment_method, delivery_status, rating, conflict
FROM arrivals
"""
)

# File-by-file load: an order loads from the earliest file in which its rows form one
# version and it resolves, with a product visible from the first file that lists it.
_INCREMENTAL_CTES = f"""
pfv AS (
    SELECT order_id, source_file, loaded_at, {_CONTENT_SQL}, count(*) AS n
    FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL
),
single AS (
    SELECT order_id, source_file, loaded_at FROM pfv GROUP BY order_id, source_file, loaded_at HAVING count(*) = 1
),
cand AS (
    SELECT v.* FROM pfv v JOIN single s
    ON v.order_id = s.order_id AND v.source_file = s.source_file AND v.loaded_at = s.loaded_at
),
prod_first AS (
    SELECT f.dish_name, f.restaurant_name, min(f.loaded_at) AS available_from
    FROM order_feed f JOIN seed_restaurants r ON f.restaurant_name = r.restaurant_name
    WHERE f.dish_name IS NOT NULL AND f.category IS NOT NULL
    GROUP BY f.dish_name, f.restaurant_name
),
resolvable AS (
    SELECT c.*, {mdy_day_sql("c.order_date")} AS order_day
    FROM cand c
    JOIN seed_payment_methods pm ON c.payment_method = pm.payment_method
    JOIN seed_delivery_statuses ds ON c.delivery_status = ds.delivery_status
    JOIN prod_first p ON c.dish_name = p.dish_name AND c.restaurant_name = p.restaurant_name
                      AND p.available_from <= c.loaded_at
    WHERE c.customer_id IS NOT NULL AND c.quantity IS NOT NULL AND c.price IS NOT NULL
),
loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn
        FROM resolvable
        WHERE order_day IS NOT NULL AND order_day BETWEEN DATE '2023-08-01' AND DATE '2025-12-31'
    ) WHERE rn = 1
),
inc_fact AS (
    SELECT order_id, customer_id, restaurant_name, dish_name, order_day, quantity, price AS unit_price,
           CAST(round(quantity * price, 2) AS DECIMAL(12,2)) AS order_total, rating, delivery_status,
           source_file, loaded_at
    FROM loaded
)
"""

INCREMENTAL_WAREHOUSE_LOAD_SQL = f"""
WITH {_INCREMENTAL_CTES}
SELECT order_id, customer_id, restaurant_name, dish_name, order_day, quantity, unit_price, order_total, rating,
       delivery_status, source_file
FROM inc_fact
"""

STREAMING_DAILY_RESTAURANT_REVENUE_SQL = f"""
WITH {_INCREMENTAL_CTES}
SELECT restaurant_name, order_day, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue
FROM inc_fact GROUP BY restaurant_name, order_day
"""

INCREMENTAL_MONTHLY_REVENUE_SQL = f"""
WITH {_INCREMENTAL_CTES}
SELECT restaurant_name, CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       rpad(monthname(order_day), 9, ' ') AS month_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS total_revenue,
       {mean_cents_sql("unit_price")} AS avg_item_price,
       {mean_int_sql("rating")} AS avg_customer_rating
FROM inc_fact
GROUP BY ALL
ORDER BY year DESC, month DESC, total_revenue DESC, restaurant_name
"""

STREAMING_WATERMARKED_REVENUE_SQL = f"""
WITH {_INCREMENTAL_CTES},
files AS (SELECT loaded_at, max(order_day) AS file_max FROM inc_fact GROUP BY loaded_at),
progress AS (
    SELECT loaded_at,
           max(file_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM files
),
marked AS (
    SELECT f.*, (p.max_before IS NULL OR f.order_day >= p.max_before - 30) AS on_time
    FROM inc_fact f JOIN progress p ON f.loaded_at = p.loaded_at
)
SELECT restaurant_name, CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS orders,
       CAST(coalesce(sum(order_total) FILTER (WHERE on_time), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_orders
FROM marked
GROUP BY ALL
"""

# Each file upserts its customers with its own load time as the clock.
STREAMING_CUSTOMER_UPSERT_SQL = f"""
WITH {_CUSTOMER_VERSIONS},
stamps AS (
    SELECT customer_id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_sk, p.customer_id,
       CASE WHEN v.customer_id IS NULL THEN p.gender ELSE v.gender END AS gender,
       CASE WHEN v.customer_id IS NULL THEN p.age_category ELSE v.age_category END AS age_category,
       CASE WHEN v.customer_id IS NULL THEN p.city ELSE v.city END AS city,
       CASE WHEN v.customer_id IS NULL THEN p.current_loyalty_points ELSE v.loyalty_points END AS current_loyalty_points,
       CASE WHEN v.customer_id IS NULL THEN p.churn_status ELSE v.churned END AS churn_status,
       p.is_active, p.effective_date, p.end_date, CAST(p.created_at AS TIMESTAMP) AS created_at,
       CASE WHEN v.customer_id IS NULL THEN CAST(p.updated_at AS TIMESTAMP) ELSE s.last_loaded END AS updated_at
FROM customer_dim_prior p LEFT JOIN cv v ON p.customer_id = v.customer_id
LEFT JOIN stamps s ON p.customer_id = s.customer_id
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM customer_dim_prior) + row_number() OVER (ORDER BY v.customer_id) AS BIGINT),
       v.customer_id, v.gender, v.age_category, v.city, v.loyalty_points, v.churned,
       true, CAST(s.first_loaded AS DATE), DATE '9999-12-31', s.first_loaded, s.last_loaded
FROM cv v JOIN stamps s ON v.customer_id = s.customer_id
WHERE v.customer_id NOT IN (SELECT customer_id FROM customer_dim_prior)
"""

ALSO_ORDERED_DISHES_SQL = f"WITH {STAR_CTES}{ALSO_ORDERED_DISHES_BODY}"
FACT_BATCH_VIOLATIONS_SQL = f"WITH {STAR_CTES}" + FACT_BATCH_VIOLATIONS_BODY.replace("DAY_OF_ORDER", mdy_day_sql("f.order_date"))


def _replay_sql() -> str:
    """The star over the feed with corrected lookup values, less the orders that load without the correction."""
    fixed = {
        c: f"CASE WHEN f.{c} IN (SELECT {c} FROM {t}) THEN f.{c} ELSE coalesce((SELECT min({c}) FROM {t} "
        f"WHERE lower(trim({t}.{c}, ' ')) = lower(trim(f.{c}, ' ')) HAVING count(*) = 1), f.{c}) END AS {c}"
        for c, t in (
            ("restaurant_name", "seed_restaurants"),
            ("payment_method", "seed_payment_methods"),
            ("delivery_status", "seed_delivery_statuses"),
        )
    }
    corrected = f"corrected AS (SELECT f.* REPLACE ({', '.join(fixed.values())}) FROM order_feed f)"
    star = STAR_CTES.replace("order_feed", "corrected")
    return f"""
WITH {corrected}, {star}
SELECT order_id, source_file, customer_id, restaurant_name, dish_name, payment_method, delivery_status, order_day,
       quantity, order_total
FROM fact WHERE order_id NOT IN (SELECT order_id FROM (WITH {STAR_CTES} SELECT order_id FROM fact))
"""


REPLAY_CORRECTED_ORDERS_SQL = _replay_sql()

# Facts that uploaded rows (table ``uploads``, the 19 feed columns) add to the star of the feed.
UPLOADED_ORDERS_SQL = with_star(
    f""",
fresh AS (
    SELECT order_id, {_CONTENT_SQL}, count(*) OVER (PARTITION BY order_id) AS versions
    FROM (SELECT DISTINCT order_id, {_CONTENT_SQL} FROM uploads)
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact)
),
all_products AS (
    SELECT dish_name, restaurant_name, category FROM prod
    UNION ALL
    SELECT u.dish_name, u.restaurant_name, min(u.category)
    FROM uploads u
    WHERE u.dish_name IS NOT NULL AND u.category IS NOT NULL
      AND u.restaurant_name IN (SELECT restaurant_name FROM seed_restaurants)
      AND NOT EXISTS (SELECT 1 FROM prod p WHERE p.dish_name = u.dish_name AND p.restaurant_name = u.restaurant_name)
    GROUP BY u.dish_name, u.restaurant_name
),
dated AS (SELECT *, {mdy_day_sql("order_date")} AS order_day FROM fresh WHERE versions = 1)
SELECT d.order_id, d.customer_id, d.customer_id NOT IN (SELECT customer_id FROM cust) AS new_customer,
       d.restaurant_name, d.dish_name, p.category, d.payment_method, d.delivery_status, d.order_day,
       CAST(strftime(d.order_day, '%Y%m%d') AS INTEGER) AS date_sk, d.quantity, d.price AS unit_price,
       CAST(round(d.quantity * d.price, 2) AS DECIMAL(12,2)) AS order_total, d.rating
FROM dated d JOIN all_products p ON d.dish_name = p.dish_name AND d.restaurant_name = p.restaurant_name
WHERE d.customer_id IS NOT NULL AND d.quantity IS NOT NULL AND d.price IS NOT NULL
  AND d.payment_method IN (SELECT payment_method FROM seed_payment_methods)
  AND d.delivery_status IN (SELECT delivery_status FROM seed_delivery_statuses)
  AND d.order_day BETWEEN DATE '2023-08-01' AND DATE '2025-12-31'
"""
)

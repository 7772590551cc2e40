"""The history of customer attributes as dated versions (a Type 2 dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.operators.dimensions import FAR_FUTURE, customer_versions

TRACKED = ["gender", "age_category", "city", "churn_status"]


def customer_history(feed: DataFrame, prior: DataFrame) -> DataFrame:
    """One row per customer and version of the tracked attributes, with the days it was valid.

    The stored customer comes first, then what each feed file says, in load order. Files that
    change nothing add no version. A version ends on the day the next one starts. A customer
    has at most one state per file, so even the busiest one stays small in the window.
    """
    stored = prior.where("customer_id is not null").select(
        "customer_id", *TRACKED, F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.col("effective_date").alias("day")
    )
    seen = customer_versions(feed, per_file=True).withColumnRenamed("churned", "churn_status")
    states = stored.unionByName(seen.select("customer_id", *TRACKED, "loaded_at", F.to_date("loaded_at").alias("day")))
    in_order = Window.partitionBy("customer_id").orderBy(F.col("loaded_at").asc_nulls_first())
    state = F.struct(*TRACKED)
    changes = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("not same")
    return changes.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        *TRACKED,
        F.col("day").alias("effective_date"),
        F.coalesce(F.lead("day").over(in_order), F.lit(FAR_FUTURE)).alias("end_date"),
    )


CUSTOMER_HISTORY_SQL = """
WITH counted AS (
    SELECT customer_id, loaded_at, gender, age_category, city, loyalty_points, churned, count(*) AS n
    FROM order_feed WHERE customer_id IS NOT NULL GROUP BY ALL
),
chosen AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, loaded_at
        ORDER BY n DESC, gender ASC NULLS FIRST, age_category ASC NULLS FIRST, city ASC NULLS FIRST,
                 loyalty_points ASC NULLS FIRST, churned ASC NULLS FIRST) AS pick
    FROM counted
),
states AS (
    SELECT customer_id, gender, age_category, city, churn_status, 0 AS part, NULL AS loaded_at, effective_date AS day
    FROM customer_dim_prior
    UNION ALL
    SELECT customer_id, gender, age_category, city, churned, 1, loaded_at, CAST(loaded_at AS DATE) FROM chosen WHERE pick = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1
        OR gender IS DISTINCT FROM lag(gender) OVER w OR age_category IS DISTINCT FROM lag(age_category) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w OR churn_status IS DISTINCT FROM lag(churn_status) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY part, loaded_at)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, gender, age_category, city, churn_status,
       day AS effective_date, coalesce(lead(day) OVER w, DATE '9999-12-31') AS end_date
FROM marked WHERE changed WINDOW w AS (PARTITION BY customer_id ORDER BY part, loaded_at)
"""

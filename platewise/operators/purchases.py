"""What customers buy together, and how much each restaurant will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.functions.measures import pct
from platewise.operators.joins import bounded_broadcast
from platewise.session import materialize


def also_ordered_dishes(wh, most: int = 5) -> DataFrame:
    """For each dish, up to ``most`` other dishes of its restaurant that share the most buyers with it.

    Customers with the same dishes at a restaurant are counted together first, and only the
    dishes of one basket are paired, so the work depends on the different baskets and the
    length of a menu, not on the number of orders. Ties go to the smaller dish name.
    """
    bought = wh.fact_orders.select("customer_sk", "restaurant_sk", "product_sk").distinct()
    baskets = materialize(
        bought.groupBy("customer_sk", "restaurant_sk")
        .agg(F.sort_array(F.collect_list("product_sk")).alias("dishes"))
        .groupBy("dishes")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    one = baskets.select(F.explode("dishes").alias("product_sk"), "dishes", "customers")
    buyers = one.groupBy("product_sk").agg(F.sum("customers").alias("buyers"))
    pairs = one.where(F.size("dishes") > 1).select("product_sk", F.explode("dishes").alias("other_sk"), "customers")
    shared = pairs.where("product_sk <> other_sk").groupBy("product_sk", "other_sk").agg(F.sum("customers").alias("shared_buyers"))
    names = wh.dim_product.select("product_sk", "restaurant_name", "dish_name")
    others = wh.dim_product.select(F.col("product_sk").alias("other_sk"), F.col("dish_name").alias("also_ordered"))
    by_rank = Window.partitionBy("product_sk").orderBy(F.desc("shared_buyers"), "also_ordered")
    return (
        shared.join(bounded_broadcast(others), "other_sk")
        .withColumn("rank", F.row_number().over(by_rank))
        .where(F.col("rank") <= most)
        .join(buyers, "product_sk")
        .join(bounded_broadcast(names), "product_sk")
        .select(
            "restaurant_name",
            "dish_name",
            "rank",
            "also_ordered",
            "buyers",
            "shared_buyers",
            pct(F.col("shared_buyers"), F.col("buyers")).alias("pct_of_buyers"),
        )
    )


ALSO_ORDERED_DISHES_BODY = """
, bought AS (SELECT DISTINCT customer_id, restaurant_name, dish_name FROM fact),
buyers AS (SELECT restaurant_name, dish_name, count(*) AS buyers FROM bought GROUP BY ALL),
shared AS (
    SELECT a.restaurant_name, a.dish_name, b.dish_name AS also_ordered, count(*) AS shared_buyers
    FROM bought a JOIN bought b
      ON a.customer_id = b.customer_id AND a.restaurant_name = b.restaurant_name AND a.dish_name <> b.dish_name
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY restaurant_name, dish_name ORDER BY shared_buyers DESC, also_ordered) AS rank
    FROM shared
)
SELECT restaurant_name, dish_name, CAST(rank AS INTEGER) AS rank, also_ordered, buyers, shared_buyers,
       CAST(CAST((20000 * CAST(shared_buyers AS HUGEINT) + buyers) // (2 * buyers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
FROM ranked JOIN buyers USING (restaurant_name, dish_name)
WHERE rank <= 5
"""


# ---- demand ------------------------------------------------------------------------------

#: Lengths of history, in weeks, among which the forecast chooses.
HISTORY_WEEKS = (1, 4, 8, 13, 26)
#: The same weekdays a year earlier.
YEAR_DAYS = 364


def _days(first: Column, count: int) -> Column:
    return F.explode(F.sequence(first, F.date_add(first, count - 1), F.expr("INTERVAL 1 DAY")))


def daily_orders(wh) -> DataFrame:
    """(restaurant_name, order_day, orders) for every day with orders."""
    counts = wh.fact_orders.groupBy("restaurant_sk", "order_day").agg(F.count(F.lit(1)).alias("orders"))
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    return materialize(counts.join(names, "restaurant_sk").select("restaurant_name", "order_day", "orders"))


def _spans(firsts: list[dt.date]) -> tuple[Column, Column]:
    return F.explode(F.array(*map(F.lit, firsts))).alias("first"), F.explode(F.array(*map(F.lit, HISTORY_WEEKS))).alias("weeks")


def weekday_means(daily: DataFrame, restaurants: DataFrame, firsts: list[dt.date]) -> DataFrame:
    """(first, weeks, restaurant_name, weekday, mean_orders): mean of each weekday over the last weeks before ``first``.

    Days without orders count as zero, and every restaurant has a row for each weekday.
    """
    first, weeks = _spans(firsts)
    past = daily.select("*", first).withColumn("age", F.datediff("first", "order_day")).where(F.col("age").between(1, 7 * max(HISTORY_WEEKS)))
    keys = ["first", "weeks", "restaurant_name", "weekday"]
    sums = past.select("*", weeks, F.dayofweek("order_day").alias("weekday")).where("age <= 7 * weeks").groupBy(keys).agg(F.sum("orders").alias("orders"))
    grid = restaurants.select("restaurant_name", first).select("*", weeks).select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    return grid.join(sums, keys, "left").select(*keys, (F.coalesce("orders", F.lit(0)) / F.col("weeks")).alias("mean_orders"))


def seasonal_changes(daily: DataFrame, firsts: list[dt.date], days: int) -> DataFrame:
    """(first, weeks, change): how orders changed a year earlier from the last weeks to the ``days`` days that followed.

    The change is that of all restaurants together; it is 1 where one of the two periods has no orders.
    """
    first, weeks = _spans(firsts)
    totals = daily.groupBy("order_day").agg(F.sum("orders").alias("orders")).select("*", first).select("*", weeks)
    age = F.datediff("first", "order_day") - YEAR_DAYS
    after = F.sum(F.when(age.between(1 - days, 0), F.col("orders"))) / days
    before = F.sum(F.when(age.between(1, 7 * F.col("weeks")), F.col("orders"))) / (7 * F.first("weeks"))
    return totals.groupBy("first", "weeks").agg(F.coalesce(after / before, F.lit(1.0)).alias("change"))


def demand_models(daily: DataFrame, restaurants: DataFrame, firsts: list[dt.date], days: int) -> DataFrame:
    """Expected orders of each restaurant and weekday in the ``days`` days from each ``first``, by every model.

    A model has a length of history, and is ``seasonal`` if its means follow last year's change.
    """
    means = weekday_means(daily, restaurants, firsts).join(F.broadcast(seasonal_changes(daily, firsts, days)), ["first", "weeks"], "left")
    kinds = F.explode(F.array(F.lit(False), F.lit(True))).alias("seasonal")
    expected = F.col("mean_orders") * F.when(F.col("seasonal"), F.coalesce("change", F.lit(1.0))).otherwise(1.0)
    return means.select("*", kinds).select("first", "weeks", "seasonal", "restaurant_name", "weekday", expected.alias("expected"))


def compared(models: DataFrame, daily: DataFrame, days: int) -> DataFrame:
    """Expected and actual orders of each model, restaurant and day."""
    ahead = models.select("*", _days(F.col("first"), days).alias("order_day")).where(F.dayofweek("order_day") == F.col("weekday"))
    return ahead.join(daily, ["restaurant_name", "order_day"], "left").withColumn("actual_orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def restaurant_demand_forecast(wh, first: dt.date, days: int = 28) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forecast of daily orders for ``days`` days from ``first``, the model, and its error.

    The model is the mean of each weekday over the last weeks, with or without the change that
    followed a year earlier. Which one is chosen by forecasting every ``days`` days of the year
    before ``first`` from what came before them, so that all seasons count and nothing from the
    forecast days takes part. The error table sets the sum of absolute errors next to that of
    repeating the last known week.
    """
    daily = daily_orders(wh)
    restaurants = wh.dim_restaurant.select("restaurant_name")
    error = F.sum(F.abs(F.col("expected") - F.col("actual_orders"))).alias("absolute_error")
    trials = [first - dt.timedelta(days=days * k) for k in range(1, max(1, YEAR_DAYS // days) + 1)]
    scores = compared(demand_models(daily, restaurants, trials, days), daily, days).groupBy("weeks", "seasonal").agg(error).collect()
    best = min(scores, key=lambda r: (round(r["absolute_error"], 6), r["seasonal"], -r["weeks"]), default={"weeks": 1, "seasonal": False})
    models = materialize(demand_models(daily, restaurants, [first], days))
    chosen = (F.col("weeks") == best["weeks"]) & (F.col("seasonal") == best["seasonal"])
    ahead = compared(models, daily, days)
    errors = ahead.where(chosen | (F.col("weeks") == 1) & ~F.col("seasonal")).groupBy("weeks", "seasonal").agg(error)
    forecast = ahead.where(chosen).select("restaurant_name", "order_day", F.col("expected").alias("forecast_orders"), "actual_orders")
    return forecast, models.where(chosen), errors

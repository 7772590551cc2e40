"""The business reports over the star schema.

Each report first aggregates the fact on its surrogate keys - a partial aggregate that
combines map-side, so a customer or restaurant with a large share of the orders never
lands whole in one task - and only then joins the small aggregated result to
dimension names. Shares of all orders divide by a scalar subquery over the fact
rather than a window without partitions. Means and shares are exact decimals
rounded half away from zero to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import MONEY, mean2, money_sum, pct, r2_ratio
from platewise.operators.joins import bounded_broadcast


def _day_of_key(col: str) -> F.Column:
    """Calendar day of a yyyymmdd key."""
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def _n(name: str = "n") -> F.Column:
    return F.count(F.lit(1)).alias(name)


def _total_facts(fact: DataFrame, where: F.Column | None = None) -> F.Column:
    """Number of facts (optionally filtered) as a scalar subquery column."""
    src = fact if where is None else fact.filter(where)
    return src.select(F.count(F.lit(1))).scalar()


def restaurant_monthly_revenue(wh) -> DataFrame:
    """Revenue, items, price and rating per restaurant and calendar month."""
    f = wh.fact_orders
    agg = f.groupBy(
        "restaurant_sk", (F.col("date_sk") / 10000).cast("int").alias("year"), (F.col("date_sk") / 100 % 100).cast("int").alias("month")
    ).agg(
        # order ids are unique in the fact (checked before it is written), so a plain count is the distinct count
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        money_sum("order_total").alias("total_revenue"),
        mean2("unit_price").alias("avg_item_price"),
        mean2("rating").alias("avg_customer_rating"),
    )
    months = bounded_broadcast(wh.dim_date.select("year", "month", "month_name").distinct(), 100_000)
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    out = agg.join(names, "restaurant_sk").join(months, ["year", "month"])
    return out.select(
        "restaurant_name",
        "year",
        "month",
        "month_name",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_item_price",
        "avg_customer_rating",
    ).orderBy(F.desc("year"), F.desc("month"), F.desc("total_revenue"), "restaurant_name")


def _per_customer(fact: DataFrame) -> DataFrame:
    """Per-customer sums that the customer reports combine (one row per ordering customer)."""
    return fact.groupBy("customer_sk").agg(
        _n("orders"),
        F.sum("order_total").alias("spent"),
        F.count("order_total").alias("totals"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.count_if(F.col("rating") <= 2).alias("low"),
    )


def _customers_with_orders(wh) -> DataFrame:
    """Every customer of the dimension with its order sums (zero orders for none).

    The left join is one row per customer on both sides, so no key is skewed.
    """
    per = _per_customer(wh.fact_orders)
    c = wh.dim_customer.select("customer_sk", "city", "age_category", "churn_status", "current_loyalty_points")
    joined = c.join(per, "customer_sk", "left")
    return joined.withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")).withColumn(
        # a customer counts once per order, or once when it has none, in the points mean
        "_w",
        F.greatest(F.col("orders"), F.lit(1)),
    )


def _segment_measures() -> list[F.Column]:
    points = F.col("current_loyalty_points")
    points_sum = F.sum(points.cast("bigint") * F.col("_w"))
    points_n = F.sum(F.when(points.isNotNull(), F.col("_w")))
    return [
        F.count("customer_sk").alias("num_customers"),
        r2_ratio(points_sum, points_n).cast(MONEY).alias("avg_loyalty_points"),
        F.sum("spent").cast(MONEY).alias("total_spent"),
        r2_ratio(F.sum("spent"), F.sum("totals")).cast(MONEY).alias("avg_order_value"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        r2_ratio(F.sum("rating_sum"), F.sum("rated")).cast(MONEY).alias("avg_rating"),
        F.coalesce(F.sum("low"), F.lit(0)).cast("bigint").alias("low_ratings_count"),
    ]


def customer_segments(wh) -> DataFrame:
    """Customers, spend, orders and ratings per city, age category and churn status."""
    total = _total_facts(wh.fact_orders)
    g = _customers_with_orders(wh).groupBy("city", "age_category", "churn_status").agg(*_segment_measures())
    return g.select(
        "city",
        "age_category",
        "churn_status",
        "num_customers",
        "avg_loyalty_points",
        "total_spent",
        "avg_order_value",
        "total_orders",
        "avg_rating",
        pct(F.col("total_orders"), total).alias("pct_of_orders"),
    ).orderBy(
        F.col("total_spent").desc_nulls_last(),
        F.col("city").asc_nulls_first(),
        F.col("age_category").asc_nulls_first(),
        F.col("churn_status").asc_nulls_first(),
    )


def product_ranking(wh) -> DataFrame:
    """Order count, quantity, revenue and rating of every product, with its share of all orders."""
    total = _total_facts(wh.fact_orders)
    agg = wh.fact_orders.groupBy("product_sk").agg(
        _n("times_ordered"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("order_total").alias("total_revenue"),
        mean2("quantity").alias("avg_qty_per_order"),
        mean2("rating").alias("avg_rating"),
    )
    products = bounded_broadcast(wh.dim_product.select("product_sk", "dish_name", "category", "restaurant_sk"))
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    out = agg.join(products, "product_sk").join(names, "restaurant_sk")
    return out.select(
        "restaurant_name",
        "dish_name",
        "category",
        "times_ordered",
        "total_quantity",
        "total_revenue",
        "avg_qty_per_order",
        "avg_rating",
        pct(F.col("times_ordered"), total).alias("pct_of_orders"),
    ).orderBy(F.desc("times_ordered"), "restaurant_name", "dish_name", "category")


def payment_mix(wh) -> DataFrame:
    """Transactions, value, share and rating per payment method."""
    total = _total_facts(wh.fact_orders)
    agg = wh.fact_orders.groupBy("payment_sk").agg(
        _n("num_transactions"),
        money_sum("order_total").alias("total_value"),
        mean2("order_total").alias("avg_order_value"),
        mean2("rating").alias("avg_rating"),
    )
    methods = bounded_broadcast(wh.dim_payment_method.select("payment_sk", "payment_method", "payment_category"))
    return (
        agg.join(methods, "payment_sk")
        .select(
            "payment_method",
            "payment_category",
            "num_transactions",
            "total_value",
            "avg_order_value",
            pct(F.col("num_transactions"), total).alias("pct_usage"),
            "avg_rating",
        )
        .orderBy(F.desc("num_transactions"), "payment_method")
    )


def delivery_impact(wh) -> DataFrame:
    """Orders, mean rating and high and low rating counts per delivery status."""
    total = _total_facts(wh.fact_orders)
    agg = wh.fact_orders.groupBy("delivery_sk").agg(
        _n("total_orders"),
        mean2("rating").alias("avg_rating"),
        F.count_if(F.col("rating") >= 4).alias("high_ratings"),
        F.count_if(F.col("rating") <= 2).alias("low_ratings"),
    )
    statuses = bounded_broadcast(wh.dim_delivery_status.select("delivery_sk", "delivery_status"))
    return (
        agg.join(statuses, "delivery_sk")
        .select(
            "delivery_status",
            "total_orders",
            "avg_rating",
            pct(F.col("total_orders"), total).alias("pct_of_orders"),
            "high_ratings",
            "low_ratings",
            pct(F.col("high_ratings"), F.col("total_orders")).alias("pct_high_ratings"),
        )
        .orderBy(F.desc("total_orders"), "delivery_status")
    )


def customer_lifetime_value(wh) -> DataFrame:
    """Past value of every ordering customer: orders, spend, first and last days, tenure, rating."""
    per = wh.fact_orders.groupBy("customer_sk").agg(
        _n("total_orders"),
        money_sum("order_total").alias("total_spent"),
        mean2("order_total").alias("avg_order_value"),
        F.min("date_sk").alias("_first_sk"),
        F.max("date_sk").alias("_last_sk"),
        mean2("rating").alias("avg_rating"),
    )
    per = per.withColumn("first_order_date", _day_of_key("_first_sk")).withColumn("last_order_date", _day_of_key("_last_sk"))
    c = wh.dim_customer.select("customer_sk", "customer_id", "city", "age_category", "current_loyalty_points", "churn_status")
    return (
        per.join(c, "customer_sk")
        .select(
            "customer_id",
            "city",
            "age_category",
            "total_orders",
            "total_spent",
            "avg_order_value",
            "first_order_date",
            "last_order_date",
            F.datediff("last_order_date", "first_order_date").alias("days_as_customer"),
            "avg_rating",
            "current_loyalty_points",
            "churn_status",
        )
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def weekday_pattern(wh) -> DataFrame:
    """Orders, revenue, customers and rating per day of the week, Sunday first."""
    days = bounded_broadcast(wh.dim_date.select("date_sk", "day_of_week", "day_name", "is_weekend"), 1_000_000)
    # every fact's customer is in the customer dimension (checked before writing), so the
    # fact's own customer key counts customers without joining the dimension
    agg = (
        wh.fact_orders.select("date_sk", "customer_sk", "order_total", "rating")
        .join(days, "date_sk")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            _n("total_orders"),
            money_sum("order_total").alias("total_revenue"),
            mean2("order_total").alias("avg_order_value"),
            F.countDistinct("customer_sk").alias("unique_customers"),
            mean2("rating").alias("avg_rating"),
        )
    )
    return agg.orderBy("day_of_week").select(
        "day_name",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "unique_customers",
        "avg_rating",
        F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type"),
    )


def churn_profile(wh) -> DataFrame:
    """Customers, orders, revenue, points, ratings and low-rating share per churn group."""
    g = _customers_with_orders(wh).groupBy("churn_status").agg(*_segment_measures())
    return g.select(
        "churn_status",
        "num_customers",
        "total_orders",
        F.col("total_spent").alias("total_revenue"),
        "avg_loyalty_points",
        "avg_rating",
        "low_ratings_count",
        pct(F.col("low_ratings_count"), F.col("total_orders")).alias("pct_low_ratings"),
    ).orderBy(F.desc("num_customers"), F.col("churn_status").asc_nulls_first())


def daily_order_calendar(wh) -> DataFrame:
    """Every calendar day with its orders and revenue; days without orders have 0 and null."""
    per_day = wh.fact_orders.groupBy("date_sk").agg(_n("orders"), F.sum("order_total").cast("decimal(22,2)").alias("revenue"))
    days = wh.dim_date.drop("created_at")
    columns = ["calendar_date", "date_sk", *[c for c in days.columns if c not in ("calendar_date", "date_sk")]]
    return days.join(per_day, "date_sk", "left").select(*columns, F.coalesce("orders", F.lit(0)).alias("orders"), "revenue")


def city_revenue(wh) -> DataFrame:
    """Customers, orders, revenue, order value, rating and share of orders per city."""
    total = _total_facts(wh.fact_orders)
    g = _customers_with_orders(wh).groupBy("city").agg(*_segment_measures())
    return g.select(
        "city",
        "num_customers",
        "total_orders",
        F.col("total_spent").alias("total_revenue"),
        "avg_order_value",
        "avg_rating",
        pct(F.col("total_orders"), total).alias("pct_of_orders"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("city").asc_nulls_first())


def rating_distribution(wh) -> DataFrame:
    """Orders, share, customers, order value and restaurants per rating value."""
    rated = F.col("rating").isNotNull()
    total = _total_facts(wh.fact_orders, rated)
    agg = (
        wh.fact_orders.filter(rated)
        .groupBy("rating")
        .agg(
            _n("num_orders"),
            F.countDistinct("customer_sk").alias("unique_customers"),
            mean2("order_total").alias("avg_order_value"),
            F.countDistinct("restaurant_sk").alias("restaurants_rated"),
        )
    )
    return agg.select(
        "rating",
        "num_orders",
        pct(F.col("num_orders"), total).alias("pct"),
        "unique_customers",
        "avg_order_value",
        "restaurants_rated",
    ).orderBy(F.desc("rating"))


def restaurant_delivery_mix(wh) -> DataFrame:
    """Per restaurant, the share of its orders in each delivery outcome and their mean rating."""
    agg = wh.fact_orders.groupBy("restaurant_sk", "delivery_sk").agg(_n("orders"), mean2("rating").alias("avg_rating"))
    per_restaurant = wh.fact_orders.groupBy("restaurant_sk").agg(_n("restaurant_orders"))
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    statuses = bounded_broadcast(wh.dim_delivery_status.select("delivery_sk", "delivery_status"))
    return (
        agg.join(per_restaurant, "restaurant_sk")
        .join(names, "restaurant_sk")
        .join(statuses, "delivery_sk")
        .select(
            "restaurant_name",
            "delivery_status",
            "orders",
            pct(F.col("orders"), F.col("restaurant_orders")).alias("pct_of_restaurant"),
            "avg_rating",
        )
        .orderBy("restaurant_name", "delivery_status")
    )


REPORTS = {
    "restaurant_monthly_revenue": restaurant_monthly_revenue,
    "customer_segments": customer_segments,
    "product_ranking": product_ranking,
    "payment_mix": payment_mix,
    "delivery_impact": delivery_impact,
    "customer_lifetime_value": customer_lifetime_value,
    "weekday_pattern": weekday_pattern,
    "churn_profile": churn_profile,
    "city_revenue": city_revenue,
    "rating_distribution": rating_distribution,
}

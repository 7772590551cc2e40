"""Analytics over the order fact: sketches, cohorts, customer segments and churn scoring.

Distinct counts and quantiles use Spark's mergeable sketches (the DataSketches HLL
behind ``hll_sketch_agg`` and the Greenwald-Khanna summary behind
``percentile_approx``), which combine map-side, so a
busy restaurant or day is summarised in every task before the shuffle. Clustering and
classification use Spark ML over one row of features per customer; only model
parameters (five centres, coefficients) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import PCT, r2_ratio
from platewise.operators.joins import bounded_broadcast
from platewise.session import materialize

# log2 of the HLL sketch's register count: about 0.8% relative standard error for large
# groups, while small groups stay in the sketch's exact list mode; rows must stay within 5%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _order_day(fact: DataFrame) -> Column:
    return F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")


def approx_unique_customers_monthly(wh) -> DataFrame:
    """Estimated distinct customers per restaurant and month, with the exact order count."""
    f = wh.fact_orders
    agg = f.groupBy(
        "restaurant_sk",
        (F.col("date_sk") / 10000).cast("int").alias("year"),
        (F.col("date_sk") / 100 % 100).cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_sk", HLL_LG_K)).alias("_approx"),
    )
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    return agg.join(names, "restaurant_sk").select(
        "restaurant_name",
        "year",
        "month",
        "orders",
        F.least(F.col("_approx"), F.col("orders")).cast("bigint").alias("approx_customers"),
    )


def approx_daily_unique_customers(wh) -> DataFrame:
    """Estimated distinct customers per order day, with the exact order count."""
    agg = wh.fact_orders.groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_sk", HLL_LG_K)).alias("_approx"),
    )
    return agg.select(
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("order_day"),
        "orders",
        F.least(F.col("_approx"), F.col("orders")).cast("bigint").alias("approx_customers"),
    )


def approx_order_value_quantiles(wh) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per restaurant."""
    agg = wh.fact_orders.groupBy("restaurant_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    return agg.join(names, "restaurant_sk").select(
        "restaurant_name",
        "orders",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    )


def monthly_cohort_retention(wh) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    Every cohort gets one row per month from its own month to the fact's latest month,
    months without activity included. The grid is built per cohort from a sequence, so
    its size is cohorts x months, never customers x months.
    """
    f = wh.fact_orders.select("customer_sk", F.trunc(_order_day(wh.fact_orders), "month").alias("month"))
    active = f.groupBy("customer_sk", "month").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    cohort = active.groupBy("customer_sk").agg(F.min("month").alias("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    activity = (
        active.join(cohort, "customer_sk")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    last_month = f.select(F.max("month")).scalar()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn(
        "months_since",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))),
    )
    return grid.join(activity, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        r2_ratio(F.coalesce("active_customers", F.lit(0)) * 100, F.col("cohort_size")).cast(PCT).alias("retention_pct"),
    )


# ---- customer segments -----------------------------------------------------------------

RFM_REFERENCE_DAY = dt.date(2025, 12, 31)
RFM_FEATURES = ["z_recency", "z_frequency", "z_monetary"]


def rfm_features(wh, reference_day: dt.date = RFM_REFERENCE_DAY) -> DataFrame:
    """Recency, frequency and spend per ordering customer, standardised over customers."""
    per = wh.fact_orders.groupBy("customer_sk").agg(
        F.max("date_sk").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_total").cast("decimal(22,2)").alias("monetary"),
    )
    per = per.withColumn(
        "recency_days", F.datediff(F.lit(reference_day), F.to_date(F.col("_last").cast("string"), "yyyyMMdd"))
    )
    raw = {"z_recency": F.col("recency_days").cast("double"), "z_frequency": F.col("frequency").cast("double"), "z_monetary": F.col("monetary").cast("double")}
    stats = per.agg(*[F.avg(v).alias(f"{k}_mu") for k, v in raw.items()], *[F.stddev_pop(v).alias(f"{k}_sd") for k, v in raw.items()])
    row = stats.first()
    scaled = per
    for k, v in raw.items():
        mu, sd = row[f"{k}_mu"] or 0.0, row[f"{k}_sd"] or 0.0
        scaled = scaled.withColumn(k, (v - F.lit(mu)) / F.lit(sd) if sd > 0 else F.lit(0.0))
    customers = wh.dim_customer.select("customer_sk", "customer_id")
    return scaled.join(customers, "customer_sk").select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), "monetary", *RFM_FEATURES
    )


def _distances(centers: list[list[float]]) -> Column:
    """Squared Euclidean distance to each centre."""
    return F.array(*[sum((F.col(c) - F.lit(float(ctr[i]))) ** 2 for i, c in enumerate(RFM_FEATURES)) for ctr in centers])


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = _distances(centers)
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def customer_rfm_clusters(wh, k: int = 5, seed: int = 7, tolerance: float = 1e-6) -> DataFrame:
    """Five k-means segments of customers by recency, frequency and spend.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd rounds then
    continue until every customer is, within ``tolerance``, nearest to the mean of its own
    cluster. A cluster that runs empty starts anew at the customer farthest from all
    centres. An assignment is a projection of the materialized features by the centres, so
    each round is one aggregation plus one existence check; only the centres reach the driver.
    """
    features = materialize(rfm_features(wh))
    assembled = VectorAssembler(inputCols=RFM_FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centers) < k:
        raise ValueError(f"fewer than {k} different customers")
    while True:
        own = _nearest(centers)
        means = features.groupBy(own.alias("cluster")).agg(*[F.avg(c).alias(c) for c in RFM_FEATURES]).collect()
        by_id = {r["cluster"]: [r[c] for c in RFM_FEATURES] for r in means}
        if len(by_id) < k:
            farthest = features.agg(F.max_by(F.struct(*RFM_FEATURES), F.array_min(_distances(centers)))).first()[0]
            centers[min(set(range(k)) - set(by_id))] = list(farthest)
            continue
        new_centers = [by_id[j] for j in range(k)]
        dists = _distances(new_centers)
        if features.filter(F.element_at(dists, own + 1) > F.array_min(dists) * (1 + tolerance)).isEmpty():
            return features.select("customer_id", "recency_days", "frequency", "monetary", own.alias("cluster"))
        centers = new_centers


# ---- churn ---------------------------------------------------------------------------------

CHURN_LABELS = ("Active", "Inactive")


def churn_features(wh, reference_day: dt.date = RFM_REFERENCE_DAY) -> DataFrame:
    """Order-history features per labelled ordering customer (the churn label itself excluded)."""
    f = wh.fact_orders
    statuses = bounded_broadcast(wh.dim_delivery_status.select("delivery_sk", "is_problem"), 10_000)
    day = _order_day(f)
    per = (
        f.join(statuses, "delivery_sk", "left")
        .groupBy("customer_sk")
        .agg(
            F.count(F.lit(1)).cast("double").alias("orders"),
            F.sum("order_total").cast("double").alias("spent"),
            F.avg(F.col("order_total").cast("double")).alias("avg_total"),
            F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
            F.avg(F.when(F.col("rating") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
            F.avg(F.when(F.col("is_problem"), 1.0).otherwise(0.0)).alias("problem_share"),
            F.countDistinct("restaurant_sk").cast("double").alias("restaurants"),
            F.min(day).alias("_first"),
            F.max(day).alias("_last"),
            F.avg(F.col("order_frequency").cast("double")).alias("avg_frequency"),
            F.max(F.col("loyalty_points_earned").cast("double")).alias("points"),
        )
    )
    per = per.withColumn("recency", F.datediff(F.lit(reference_day), "_last").cast("double")).withColumn(
        "tenure", F.datediff("_last", "_first").cast("double")
    )
    customers = wh.dim_customer.filter(F.col("churn_status").isin(*CHURN_LABELS)).select(
        "customer_sk",
        "customer_id",
        F.coalesce("gender", F.lit("?")).alias("gender"),
        F.coalesce("age_category", F.lit("?")).alias("age_category"),
        F.coalesce(F.col("current_loyalty_points").cast("double"), F.lit(0.0)).alias("current_points"),
        (F.col("churn_status") == "Inactive").cast("double").alias("label"),
    )
    return per.join(customers, "customer_sk").fillna(0.0)


NUMERIC_CHURN_FEATURES = [
    "orders",
    "spent",
    "avg_total",
    "avg_quantity",
    "avg_rating",
    "low_share",
    "problem_share",
    "restaurants",
    "avg_frequency",
    "points",
    "current_points",
    "recency",
    "tenure",
]


def held_out_flag(seed: int) -> Column:
    """A deterministic fifth of customers, by a seeded hash of the id (not of the row position)."""
    return F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(5)) == 0


def train_churn_classifier(wh, seed: int = 42, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Fit a logistic regression on four fifths of the labelled customers; score all of them.

    Returns (scores, held-out ROC AUC). The fitted pipeline is saved to ``model_path``.
    """
    data = materialize(churn_features(wh).withColumn("held_out", held_out_flag(seed)))
    stages = [
        StringIndexer(inputCols=["gender", "age_category"], outputCols=["gender_i", "age_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["gender_i", "age_i"], outputCols=["gender_v", "age_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_CHURN_FEATURES, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_z", withMean=True, withStd=True),
        VectorAssembler(inputCols=["numeric_z", "gender_v", "age_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.filter(~F.col("held_out")))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(data)
    probability = vector_to_array("probability")[1]
    held = scored.filter(F.col("held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(held)
    scores = scored.select("customer_id", probability.alias("churn_probability"), "held_out")
    return scores, (auc if not math.isnan(auc) else 0.0)


def customer_repeat_rate(wh) -> DataFrame:
    """Per restaurant and month: ordering customers, how many had ordered there in an earlier
    month, and that share.

    Facts are first reduced to (restaurant, customer, month) - a map-side-combined
    aggregation, so a customer with very many orders is one row per month - and each
    customer's first month at a restaurant comes from a window over those few rows.
    """
    months = wh.fact_orders.groupBy(
        "restaurant_sk", "customer_sk", (F.col("date_sk") / 100).cast("int").alias("month_key")
    ).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("month_key").over(Window.partitionBy("restaurant_sk", "customer_sk"))
    marked = months.withColumn("returning", F.col("month_key") > first)
    agg = marked.groupBy("restaurant_sk", "month_key").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("returning").alias("returning_customers")
    )
    names = bounded_broadcast(wh.dim_restaurant.select("restaurant_sk", "restaurant_name"))
    return agg.join(names, "restaurant_sk").select(
        "restaurant_name",
        (F.col("month_key") / 100).cast("int").alias("year"),
        (F.col("month_key") % 100).cast("int").alias("month"),
        F.col("customers").cast("bigint"),
        F.col("returning_customers").cast("bigint"),
        (F.col("customers") - F.col("returning_customers")).cast("bigint").alias("new_customers"),
        r2_ratio(F.col("returning_customers") * 100, F.col("customers")).cast(PCT).alias("returning_pct"),
    )

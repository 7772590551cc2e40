"""Sketch-based and model-based analytics against exact or stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from platewise.operators import analytics
from platewise.plans.warehouse import star_from_folder


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return star_from_folder(spark, str(data_dir / "odd"))


def _exact_distinct(star, keys):
    f = star.fact_orders.withColumn("year", (F.col("date_sk") / 10000).cast("int")).withColumn(
        "month", (F.col("date_sk") / 100 % 100).cast("int")
    )
    return {tuple(r[:-1]): r[-1] for r in f.groupBy(*keys).agg(F.countDistinct("customer_sk")).collect()}


def test_monthly_distinct_customers_within_five_percent(star):
    exact = _exact_distinct(star, ["restaurant_name", "year", "month"])
    rows = analytics.approx_unique_customers_monthly(star).collect()
    assert len(rows) == len(exact)
    for r in rows:
        true = exact[(r["restaurant_name"], r["year"], r["month"])]
        assert abs(r["approx_customers"] - true) <= 0.05 * true
        assert r["approx_customers"] <= r["orders"]
    again = {tuple(r) for r in analytics.approx_unique_customers_monthly(star).collect()}
    assert again == {tuple(r) for r in rows}


def test_daily_distinct_customers_within_five_percent(star):
    exact = _exact_distinct(star, ["order_day"])
    rows = analytics.approx_daily_unique_customers(star).collect()
    assert len(rows) == len(exact)
    for r in rows:
        true = exact[(r["order_day"],)]
        assert abs(r["approx_customers"] - true) <= 0.05 * true


def test_quantiles_within_rank_error(star):
    values = {}
    for r in star.fact_orders.select("restaurant_name", "order_total").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = analytics.approx_order_value_quantiles(star).collect()
    assert {r["restaurant_name"] for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r["restaurant_name"]])
        n = len(xs)
        assert r["orders"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v) + 1  # ranks the value spans, 1-based
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            best = min(abs(k - target) for k in range(lo, hi + 1))
            assert best <= 0.01 * n + 1


def test_rfm_clusters_are_a_kmeans_fixed_point(star):
    out = analytics.customer_rfm_clusters(star).collect()
    feats = {r["customer_id"]: r for r in analytics.rfm_features(star).collect()}
    assert len(out) == len(feats)
    pts = {r["customer_id"]: [feats[r["customer_id"]][c] for c in analytics.RFM_FEATURES] for r in out}
    members = {}
    for r in out:
        members.setdefault(r["cluster"], []).append(pts[r["customer_id"]])
    assert sorted(members) == [0, 1, 2, 3, 4]
    means = {c: [sum(p[i] for p in ps) / len(ps) for i in range(3)] for c, ps in members.items()}
    for r in out:
        p = pts[r["customer_id"]]
        d = {c: math.dist(p, m) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-6) + 1e-12


def test_churn_classifier_held_out_auc(star):
    scores, auc = analytics.train_churn_classifier(star)
    assert auc >= 0.70
    rows = scores.collect()
    held = [r for r in rows if r["held_out"]]
    assert 0.1 * len(rows) < len(held) < 0.3 * len(rows)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    labelled = star.dim_customer.filter(F.col("churn_status").isin("Active", "Inactive")).select("customer_sk")
    ordering = star.fact_orders.select("customer_sk").distinct().join(labelled, "customer_sk").count()
    assert len(rows) == ordering

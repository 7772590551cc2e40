"""Customer history, dish recommendations, demand forecast, checks before a load and replayed orders."""

import datetime as dt
import decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.operators import history, star_sql
from platewise.operators.purchases import restaurant_demand_forecast
from platewise.plans.replay import replay_corrected_orders
from platewise.plans.warehouse import DEFAULT_AS_OF, build_star, counted_feed, star_from_folder
from tests.fixtures import feed_from_rows, golden_seeds
from tests.oracle import duck, rows, same_rows

CASES = {
    "customer_history": history.CUSTOMER_HISTORY_SQL,
    "also_ordered_dishes": star_sql.ALSO_ORDERED_DISHES_SQL,
    "fact_batch_violations": star_sql.FACT_BATCH_VIOLATIONS_SQL,
    "replay_corrected_orders": star_sql.REPLAY_CORRECTED_ORDERS_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = data_dir / scale
    got = rows(getattr(jobs, name)(spark, str(folder)).collect())
    ok, why = same_rows(got, rows(duck(folder).sql(CASES[name]).fetchall()))
    assert ok, why


def test_replay_keeps_every_feed_row(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    star, feed = star_from_folder(spark, folder), counted_feed(spark, folder)
    load = replay_corrected_orders(feed, star, DEFAULT_AS_OF)
    assert load.facts.count() > 0
    staged = feed.agg(F.sum("n")).first()[0]
    assert star.fact_orders.count() + load.facts.count() + load.quarantine.count() == staged


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = jobs.restaurant_demand_forecast(spark, folder).collect()
    assert len(got) == 8 * 28 and all(r["forecast_orders"] >= 0 for r in got)
    facts = jobs.fact_orders(spark, folder).where("order_day >= '2025-11-27'").groupBy("restaurant_name", "order_day").count()
    orders = {(r[0], r[1]): r[2] for r in facts.collect()}
    error = simple = 0
    for r in got:
        name, day = r["restaurant_name"], r["order_day"]
        assert r["actual_orders"] == orders.get((name, day), 0)
        last = dt.date(2025, 11, 27) + dt.timedelta(days=(day - dt.date(2025, 12, 4)).days % 7)
        error += abs(r["forecast_orders"] - r["actual_orders"])
        simple += abs(orders.get((name, last), 0) - r["actual_orders"])
    assert error <= simple


def test_forecast_follows_the_season_and_ignores_later_orders(spark):
    # made-up demand: two orders a day, four in every December
    first, days = dt.date(2025, 12, 4), [dt.date(2023, 8, 1) + dt.timedelta(days=i) for i in range(883)]
    rows_ = [("KFC", 1, day) for day in days for _ in range(4 if day.month == 12 else 2)]

    def forecast(facts):
        star = SimpleNamespace(
            fact_orders=spark.createDataFrame(facts, "restaurant_name string, restaurant_sk int, order_day date"),
            dim_restaurant=spark.createDataFrame([("KFC", 1), ("New", 2)], "restaurant_name string, restaurant_sk int"),
        )
        got = restaurant_demand_forecast(star, first)[0].collect()
        return {(r["restaurant_name"], r["order_day"]): r["forecast_orders"] for r in got}

    whole = forecast(rows_)
    assert whole == forecast([r for r in rows_ if r[2] < first])
    assert len(whole) == 56 and all(whole["New", day] == 0 for day in days if day >= first)
    assert all(3 < whole["KFC", day] <= 4.2 for day in days if first <= day)
    assert set(forecast([]).values()) == {0.0}


def test_an_order_too_large_for_the_fact_is_quarantined(spark):
    def row(order, quantity):  # made-up orders for the test
        return ["C1", "Female", "Adult", "Alton", order, "1/5/24", "KFC", "Burger", "Fast Food", quantity, decimal.Decimal("99999.00"), "Card", 3, None, 1, "Active", 5, None, "Delivered"]

    star = build_star(spark, feed_from_rows(spark, [row("O1", 2), row("O2", 2_000_000)]), golden_seeds(spark))
    assert [r["order_id"] for r in star.fact_orders.collect()] == ["O1"]
    assert [(r["order_id"], r["reason"]) for r in star.quarantine.collect()] == [("O2", "order_total overflow")]

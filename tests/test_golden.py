"""The five-order batch: every report's rows, values and order, computed by hand."""

from decimal import Decimal as D

import pytest

from platewise.operators import quality, reports
from platewise.plans.warehouse import build_star
from tests.fixtures import golden_feed, golden_seeds


@pytest.fixture(scope="module")
def star(spark):
    return build_star(spark, golden_feed(spark), golden_seeds(spark))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_loads(star):
    assert star.fact_orders.count() == 4
    assert _rows(star.quarantine) == [("orders_20240301.csv", "O5", "unknown payment method")]
    counts = dict(_rows(quality.dimension_counts(star)))
    assert counts == {"Customers": 3, "Restaurants": 5, "Products": 4, "Dates": 884, "Payments": 3, "Delivery Status": 3}
    assert _rows(quality.fact_summary(star.fact_orders)) == [(4, 2, 3, D("55.51"), D("3.33"))]
    assert [r[1] for r in _rows(quality.post_load_audit(star))] == [0, 0, 0, 0]


def test_restaurant_monthly_revenue(star):
    assert _rows(reports.restaurant_monthly_revenue(star)) == [
        ("Subway", 2024, 2, "February ", 1, 3, D("16.50"), D("5.50"), None),
        ("McDonald's", 2024, 2, "February ", 1, 4, D("9.00"), D("2.25"), D("1.00")),
        ("KFC", 2024, 1, "January  ", 2, 3, D("30.01"), D("10.01"), D("4.50")),
    ]


def test_customer_segments(star):
    assert _rows(reports.customer_segments(star)) == [
        ("Alton", "Adult", "Active", 1, D("100.00"), D("46.51"), D("15.50"), 3, D("4.50"), D("75.00")),
        ("Brook", "Senior", "Active", 1, D("10.00"), D("9.00"), D("9.00"), 1, D("1.00"), D("25.00")),
        ("Cliff", "Teen", "Inactive", 1, D("40.00"), None, None, 0, None, D("0.00")),
    ]


def test_product_ranking(star):
    assert _rows(reports.product_ranking(star)) == [
        ("KFC", "Burger", "Fast Food", 2, 3, D("30.01"), D("1.50"), D("4.50"), D("50.00")),
        ("McDonald's", "Fries", "Fast Food", 1, 4, D("9.00"), D("4.00"), D("1.00"), D("25.00")),
        ("Subway", "Wrap", "Fast Food", 1, 3, D("16.50"), D("3.00"), None, D("25.00")),
    ]


def test_payment_mix(star):
    assert _rows(reports.payment_mix(star)) == [
        ("Card", "Digital", 2, D("29.00"), D("14.50"), D("50.00"), D("3.00")),
        ("Cash", "Physical", 1, D("10.01"), D("10.01"), D("25.00"), D("4.00")),
        ("Wallet", "Digital", 1, D("16.50"), D("16.50"), D("25.00"), None),
    ]


def test_delivery_impact(star):
    assert _rows(reports.delivery_impact(star)) == [
        ("Delivered", 2, D("5.00"), D("50.00"), 1, 0, D("50.00")),
        ("Cancelled", 1, D("1.00"), D("25.00"), 0, 1, D("0.00")),
        ("Delayed", 1, D("4.00"), D("25.00"), 1, 0, D("100.00")),
    ]


def test_customer_lifetime_value(star):
    import datetime as dt

    assert _rows(reports.customer_lifetime_value(star)) == [
        ("C1", "Alton", "Adult", 3, D("46.51"), D("15.50"), dt.date(2024, 1, 5), dt.date(2024, 2, 4), 30, D("4.50"), 100, "Active"),
        ("C2", "Brook", "Senior", 1, D("9.00"), D("9.00"), dt.date(2024, 2, 4), dt.date(2024, 2, 4), 0, D("1.00"), 10, "Active"),
    ]


def test_weekday_pattern(star):
    assert _rows(reports.weekday_pattern(star)) == [
        ("Sunday   ", 2, D("25.50"), D("12.75"), 2, D("1.00"), "Weekend"),
        ("Friday   ", 1, D("20.00"), D("20.00"), 1, D("5.00"), "Weekday"),
        ("Saturday ", 1, D("10.01"), D("10.01"), 1, D("4.00"), "Weekend"),
    ]


def test_churn_profile(star):
    assert _rows(reports.churn_profile(star)) == [
        ("Active", 2, 4, D("55.51"), D("77.50"), D("3.33"), 1, D("25.00")),
        ("Inactive", 1, 0, None, D("40.00"), None, 0, None),
    ]


def test_city_revenue(star):
    assert _rows(reports.city_revenue(star)) == [
        ("Cliff", 1, 0, None, None, None, D("0.00")),
        ("Alton", 1, 3, D("46.51"), D("15.50"), D("4.50"), D("75.00")),
        ("Brook", 1, 1, D("9.00"), D("9.00"), D("1.00"), D("25.00")),
    ]


def test_rating_distribution(star):
    assert _rows(reports.rating_distribution(star)) == [
        (5, 1, D("33.33"), 1, D("20.00"), 1),
        (4, 1, D("33.33"), 1, D("10.01"), 1),
        (1, 1, D("33.33"), 1, D("9.00"), 1),
    ]


def test_fact_batch_with_dangling_key_is_rejected_before_writing(star, tmp_path):
    from pyspark.sql import functions as F

    from platewise.plans.store import TableStore
    from platewise.plans.warehouse import LoadRejected, Warehouse, write_star

    broken = Warehouse(**{**star.tables(), "dim_customer": star.dim_customer.filter(F.col("customer_id") != "C2")})
    store = TableStore(star.fact_orders.sparkSession, str(tmp_path / "wh"))
    with pytest.raises(LoadRejected):
        write_star(store, broken)
    assert not store.exists("fact_orders") and not store.exists("dim_customer")


def test_quarantine_reasons_are_known_and_rows_balance(spark, data_dir):
    from pyspark.sql import functions as F

    from platewise.operators.facts import DROP_REASONS
    from platewise.plans.warehouse import star_from_folder
    from platewise.sources.feed import read_order_feed

    folder = str(data_dir / "odd")
    wh = star_from_folder(spark, folder)
    reasons = {r["reason"] for r in wh.quarantine.select("reason").distinct().collect()}
    assert reasons <= set(DROP_REASONS)
    assert wh.fact_orders.count() + wh.quarantine.count() == read_order_feed(spark, folder).count()
    assert wh.quarantine.filter(F.col("reason") == "repeat").count() > 0

"""Rows that have nothing to be compared with stay where they are."""

import datetime as dt
from decimal import Decimal

from platewise.operators import dimensions
from platewise.operators.arrivals import feed_rows, first_arrivals
from platewise.operators.dimensions import customer_versions
from platewise.schema import FEED_NAMES, FEED_SCHEMA


def _feed(spark, rows):
    """Made-up feed rows; the columns that a row does not name are null."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FEED_SCHEMA)}, loaded_at timestamp_ntz, source_file string"
    filled = [[row.get(c) for c in FEED_NAMES] + [dt.datetime(2024, 1, row["day"]), f"day{row['day']}.csv"] for row in rows]
    return spark.createDataFrame(filled, schema)


def test_single_rows_are_not_shuffled(spark):
    feed = _feed(spark, [{"order_id": f"O{i}", "day": 1} for i in range(20)] + [{"order_id": "O3", "day": 2}, {"day": 1}, {"day": 1}])
    rows = feed_rows(feed)
    assert {r["order_id"] for r in rows.filter("alone").collect()} == {f"O{i}" for i in range(20)} - {"O3"}
    assert "Exchange hashpartitioning" not in rows.filter("alone")._jdf.queryExecution().executedPlan().toString()
    assert {(r["order_id"], r["source_file"], r["n"]) for r in rows.filter("not alone").collect()} == {
        ("O3", "day1.csv", 1), ("O3", "day2.csv", 1), (None, "day1.csv", 2)
    }
    firsts = {r["order_id"]: (r["source_file"], r["copies"]) for r in first_arrivals(rows.filter("order_id is not null")).collect()}
    assert len(firsts) == 20 and firsts["O3"] == ("day1.csv", 2) and firsts["O4"] == ("day1.csv", 1)


def test_customers_with_one_version_are_not_counted(spark):
    rows = [{"customer_id": "one", "city": "Old", "day": 1}] * 3 + [{"customer_id": "one", "city": "New", "day": 2}]
    # the same value in another column is another version, and the one on most rows counts
    rows += [{"customer_id": "two", "age_category": "x", "day": 2}] + [{"customer_id": "two", "city": "x", "day": 2}] * 2
    rows += [{"customer_id": "two", "city": "Later", "day": 1}] * 5 + [{"city": "x", "day": 2}]
    found = {r["customer_id"]: (r["age_category"], r["city"], r["source_file"]) for r in customer_versions(_feed(spark, rows)).collect()}
    assert found == {"one": (None, "New", "day2.csv"), "two": (None, "x", "day2.csv")}


def test_a_customer_takes_little_room_in_a_shuffle(spark, monkeypatch):
    # one attribute set, the load time and a hash are enough to tell whether a customer has several versions
    plans = []
    monkeypatch.setattr(dimensions, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    customer_versions(_feed(spark, [{"customer_id": "one", "city": "New", "day": 2}]))
    assert plans[0].count("min(") == plans[0].count("max(") == 1

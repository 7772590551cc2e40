"""Small feeds built by the tests themselves (all names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import FEED_NAMES, FEED_SCHEMA
from platewise.sources.feed import Seeds

FEED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)

# A five-order batch: O5 pays with an unknown method, so it is dropped and C3 has no orders.
GOLDEN_CSV = """\
C1,Female,Adult,Alton,O1,1/5/24,KFC,Burger,Fast Food,2,10.00,Card,3,2/4/24,100,Active,5,1/6/24,Delivered
C1,Female,Adult,Alton,O2,01/06/2024,KFC,Burger,Fast Food,1,10.01,Cash,3,2/4/24,100,Active,4,1/7/24,Delayed
C1,Female,Adult,Alton,O3,2/4/24,Subway,Wrap,Fast Food,3,5.50,Wallet,3,2/4/24,100,Active,,,Delivered
C2,Male,Senior,Brook,O4,2/4/24,McDonald's,Fries,Fast Food,4,2.25,Card,1,2/4/24,10,Active,1,2/5/24,Cancelled
C3,Other,Teen,Cliff,O5,2/5/24,Pizza Hut,Pizza,Italian,1,12.00,Voucher,1,2/5/24,40,Inactive,3,2/6/24,Delivered
"""


def _value(name: str, text: str):
    if text == "":
        return None
    dtype = FEED_SCHEMA[name].dataType.simpleString()
    if dtype == "int":
        return int(text)
    if dtype.startswith("decimal"):
        import decimal

        return decimal.Decimal(text)
    return text


def feed_from_rows(
    spark: SparkSession, rows: list[list], source_file: str = "orders_20240301.csv", loaded_at: dt.datetime | None = None
) -> DataFrame:
    """A feed DataFrame from rows of the 19 feed values (plus optional source_file and loaded_at)."""
    stamp = loaded_at or dt.datetime(2024, 3, 1, 2, 0, 0)
    full = []
    for r in rows:
        values = list(r[:19])
        file = r[19] if len(r) > 19 else source_file
        at = r[20] if len(r) > 20 else stamp
        full.append(values + [at, file])
    return spark.createDataFrame(full, FEED_DDL + ", loaded_at timestamp_ntz, source_file string")


def golden_feed(spark: SparkSession) -> DataFrame:
    rows = []
    for line in GOLDEN_CSV.strip().splitlines():
        parts = line.split(",")
        rows.append([_value(n, v) for n, v in zip(FEED_NAMES, parts, strict=True)])
    return feed_from_rows(spark, rows)


def golden_seeds(spark: SparkSession) -> Seeds:
    return Seeds(
        restaurants=spark.createDataFrame(
            [(1, "McDonald's"), (2, "KFC"), (3, "Pizza Hut"), (4, "Subway"), (5, "Burger King")],
            "list_pos int, restaurant_name string",
        ),
        payment_methods=spark.createDataFrame(
            [(1, "Cash", "Physical", False), (2, "Card", "Digital", True), (3, "Wallet", "Digital", True)],
            "list_pos int, payment_method string, payment_category string, is_digital boolean",
        ),
        delivery_statuses=spark.createDataFrame(
            [(1, "Delivered", "DEL", True, False), (2, "Cancelled", "CAN", False, True), (3, "Delayed", "DEL", False, True)],
            "list_pos int, delivery_status string, status_code string, is_delivered boolean, is_problem boolean",
        ),
    )

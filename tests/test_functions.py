"""Date parsing, fingerprints, surrogate keys and row replication on small inputs built here."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.functions.dates import parse_mdy
from platewise.functions.fingerprint import row_hash
from platewise.operators.facts import REPLICATE_CHUNK, replicate
from platewise.operators.keys import assign_surrogate_keys


def test_century_rule_and_invalid_dates(spark):
    cases = {
        "1/5/69": dt.date(2069, 1, 5),
        "1/5/70": dt.date(1970, 1, 5),
        "1/5/024": dt.date(2024, 1, 5),
        "1/5/2024": dt.date(2024, 1, 5),
        "12/31/99": dt.date(1999, 12, 31),
        "2/29/24": dt.date(2024, 2, 29),
        "1/5/520": dt.date(1520, 1, 5),
        "1/5/519": dt.date(2519, 1, 5),
        "2/30/24": None,
        "2/29/23": None,
        "13/1/24": None,
        "0/12/25": None,
        "2024-01-05": None,
        "1/5/24 ": None,
        "1/5/24\n": None,
        "1/5/2": None,
        "１/5/24": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_mdy(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_row_hash_groups_exactly_equal_rows(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a", "", 1), ("A", None, 1), ("a ", None, 1), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z int").select(
        "x", "y", "z", row_hash(["x", "y", "z"]).alias("h")
    )
    out = df.collect()
    for a in out:
        assert len(a["h"]) == 32 and a["h"] == a["h"].lower()
        for b in out:
            same = (a["x"], a["y"], a["z"]) == (b["x"], b["y"], b["z"])
            assert (a["h"] == b["h"]) == same


def test_surrogate_keys_equal_global_rank_for_any_split(spark):
    ids = [f"C{i:05d}" for i in range(0, 3000, 7)] + ["", " C1", "c00007"]
    expected = {k: 100 + rank for rank, k in enumerate(sorted(ids), start=1)}
    for parts in (1, 3, 16):
        df = spark.createDataFrame([(k,) for k in reversed(ids)], "customer_id string").repartition(5)
        keyed = assign_surrogate_keys(df, ["customer_id"], "customer_sk", start_after=100, num_partitions=parts)
        assert {r["customer_id"]: r["customer_sk"] for r in keyed.collect()} == expected


def test_replicate_splits_large_groups(spark):
    big = REPLICATE_CHUNK * 2 + 17
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", big), ("d", 1)], "k string, n long")
    counts = {r["k"]: r["count"] for r in replicate(df, F.col("n")).groupBy("k").count().collect()}
    assert counts == {"a": 3, "c": big, "d": 1}


def test_conform_fills_defaults_only_for_omitted_columns(spark):
    import datetime as dt

    from platewise.plans.conform import conform

    at = dt.datetime(2026, 1, 1, 6, 30)
    omitted = spark.createDataFrame([(1, "C1")], "customer_sk bigint, customer_id string")
    row = conform(omitted, "dim_customer", at).first()
    assert row["current_loyalty_points"] == 0 and row["is_active"] is True
    assert row["effective_date"] == dt.date(2026, 1, 1) and row["end_date"] == dt.date(9999, 12, 31)
    assert row["created_at"] == at and row["gender"] is None
    explicit = spark.createDataFrame([(1, "C1", None)], "customer_sk bigint, customer_id string, current_loyalty_points int")
    assert conform(explicit, "dim_customer", at).first()["current_loyalty_points"] is None


def test_stamps_and_load_order_ignore_the_session_time_zone(spark):
    import datetime as dt

    from platewise.functions.dates import ntz_literal, ntz_micros

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        stamps = ["2024-03-10 02:30:00.123456", "2024-03-10 03:30:00.5", "2023-06-07 02:12:34"]
        df = spark.createDataFrame([(s,) for s in stamps], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        got = [r[0] for r in df.select(ntz_micros(F.col("t"))).collect()]
        epoch = dt.datetime(1970, 1, 1)
        assert got == [round((dt.datetime.fromisoformat(s) - epoch) / dt.timedelta(microseconds=1)) for s in stamps]
        assert spark.range(1).select(ntz_literal(dt.datetime(2026, 1, 1))).first()[0] == dt.datetime(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Staging transforms: date normalisation and row fingerprints over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import date_key, parse_mdy
from platewise.functions.fingerprint import row_hash
from platewise.schema import FEED_NAMES


def normalize_order_dates(feed: DataFrame) -> DataFrame:
    """Every feed row's order_date as a date and a yyyymmdd key, flagging text that does not convert."""
    parsed = feed.select("source_file", "order_id", "order_date", parse_mdy(F.col("order_date")).alias("order_day"))
    day = F.col("order_day")
    return parsed.select(
        "source_file",
        "order_id",
        "order_date",
        day,
        date_key(day).cast("int").alias("date_sk"),
        day.isNotNull().alias("date_ok"),
    )


def stage_order_feed(feed: DataFrame) -> DataFrame:
    """Feed rows as the staging table stores them: the 19 columns, load stamps and a row fingerprint.

    Rows equal in all 19 feed columns get the same ``row_hash``; the load stamps do
    not take part, so a re-sent identical line groups with the original.
    """
    return feed.select(*FEED_NAMES, "loaded_at", "source_file", row_hash(FEED_NAMES).alias("row_hash"))

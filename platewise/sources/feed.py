"""Readers for the warehouse's raw inputs, given the folder that holds them.

Every reader declares the columns it needs so Parquet scans prune to them; nothing
is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.schema import FEED_NAMES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def folder_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when a file under ``folder`` is added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order rows: the 19 feed columns plus loaded_at and source_file."""
    df = read_table(spark, folder, "order_feed")
    return df.select(*FEED_NAMES, F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "source_file")


@dataclass
class Seeds:
    """The three literal lists that seed the small dimensions."""

    restaurants: DataFrame
    payment_methods: DataFrame
    delivery_statuses: DataFrame


def read_seeds(spark: SparkSession, folder: str) -> Seeds:
    return Seeds(
        restaurants=read_table(spark, folder, "seed_restaurants").select("list_pos", "restaurant_name"),
        payment_methods=read_table(spark, folder, "seed_payment_methods").select(
            "list_pos", "payment_method", "payment_category", "is_digital"
        ),
        delivery_statuses=read_table(spark, folder, "seed_delivery_statuses").select(
            "list_pos", "delivery_status", "status_code", "is_delivered", "is_problem"
        ),
    )


def read_prior_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension from an earlier warehouse load."""
    df = read_table(spark, folder, "customer_dim_prior")
    return df.select(
        "customer_sk",
        "customer_id",
        "gender",
        "age_category",
        "city",
        "current_loyalty_points",
        "churn_status",
        "is_active",
        "effective_date",
        "end_date",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )

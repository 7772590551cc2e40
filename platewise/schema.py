"""Table descriptions of the order warehouse: feed columns, stored schemas and widths.

Each table is described once here; loads, DDL and validation read these descriptions
instead of restating column lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a daily order export, in file order. CSV fields bind by position.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("gender", T.StringType()),
    ("age_category", T.StringType()),
    ("city", T.StringType()),
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("restaurant_name", T.StringType()),
    ("dish_name", T.StringType()),
    ("category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", T.DecimalType(10, 2)),
    ("payment_method", T.StringType()),
    ("order_frequency", T.IntegerType()),
    ("last_order_date", T.StringType()),
    ("loyalty_points", T.IntegerType()),
    ("churned", T.StringType()),
    ("rating", T.IntegerType()),
    ("rating_date", T.StringType()),
    ("delivery_status", T.StringType()),
]
FEED_NAMES: list[str] = [name for name, _ in FEED_COLUMNS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

# Declared widths (in characters) of the text columns of the staging table.
FEED_WIDTHS: dict[str, int] = {
    "customer_id": 50,
    "gender": 20,
    "age_category": 50,
    "city": 100,
    "order_id": 50,
    "order_date": 20,
    "restaurant_name": 100,
    "dish_name": 100,
    "category": 50,
    "payment_method": 50,
    "last_order_date": 20,
    "churned": 20,
    "rating_date": 20,
    "delivery_status": 50,
}

# Feed fields an order needs before it can become a fact.
REQUIRED_FEED_FIELDS: list[str] = [
    "order_id",
    "customer_id",
    "order_date",
    "restaurant_name",
    "dish_name",
    "quantity",
    "price",
    "payment_method",
    "delivery_status",
]

# The customer attributes that make up one version of a customer in a feed file.
CUSTOMER_VERSION_COLUMNS: list[str] = ["gender", "age_category", "city", "loyalty_points", "churned"]

STAGING_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("row_hash", T.StringType(), True),
    ]
)

DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_sk", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("gender", T.StringType(), True),
        T.StructField("age_category", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("current_loyalty_points", T.IntegerType(), True),
        T.StructField("churn_status", T.StringType(), True),
        T.StructField("is_active", T.BooleanType(), True),
        T.StructField("effective_date", T.DateType(), False),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

DIM_RESTAURANT_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_sk", T.LongType(), False),
        T.StructField("restaurant_name", T.StringType(), False),
        T.StructField("is_active", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_sk", T.LongType(), False),
        T.StructField("dish_name", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("restaurant_sk", T.LongType(), False),
        T.StructField("restaurant_name", T.StringType(), True),
        T.StructField("is_active", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_sk", T.IntegerType(), False),
        T.StructField("calendar_date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("is_holiday", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

DIM_PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_sk", T.LongType(), False),
        T.StructField("payment_method", T.StringType(), False),
        T.StructField("payment_category", T.StringType(), True),
        T.StructField("is_digital", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

DIM_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_sk", T.LongType(), False),
        T.StructField("delivery_status", T.StringType(), False),
        T.StructField("status_code", T.StringType(), True),
        T.StructField("is_delivered", T.BooleanType(), True),
        T.StructField("is_problem", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_sk", T.LongType(), False),
        T.StructField("order_id", T.StringType(), False),
        T.StructField("customer_sk", T.LongType(), False),
        T.StructField("restaurant_sk", T.LongType(), False),
        T.StructField("product_sk", T.LongType(), False),
        T.StructField("date_sk", T.IntegerType(), False),
        T.StructField("payment_sk", T.LongType(), False),
        T.StructField("delivery_sk", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("unit_price", T.DecimalType(10, 2), False),
        T.StructField("order_total", T.DecimalType(12, 2), False),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("order_frequency", T.IntegerType(), True),
        T.StructField("loyalty_points_earned", T.IntegerType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("reason", T.StringType(), False),
    ]
)

# Stored tables of the warehouse and their schemas, by namespace.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_restaurant": DIM_RESTAURANT_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_payment_method": DIM_PAYMENT_SCHEMA,
    "dim_delivery_status": DIM_DELIVERY_SCHEMA,
    "fact_orders": FACT_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}
STAGING_TABLES: dict[str, T.StructType] = {"stg_orders": STAGING_SCHEMA}

# Natural keys of the stored tables.
NATURAL_KEYS: dict[str, list[str]] = {
    "dim_customer": ["customer_id"],
    "dim_restaurant": ["restaurant_name"],
    "dim_product": ["dish_name", "restaurant_sk"],
    "dim_date": ["calendar_date"],
    "dim_payment_method": ["payment_method"],
    "dim_delivery_status": ["delivery_status"],
    "fact_orders": ["order_id"],
}

# Foreign keys of the star: (edge name, child table, child column, parent table, parent column).
STAR_REFERENCES: list[tuple[str, str, str, str, str]] = [
    ("fact.customer", "fact_orders", "customer_sk", "dim_customer", "customer_sk"),
    ("fact.restaurant", "fact_orders", "restaurant_sk", "dim_restaurant", "restaurant_sk"),
    ("fact.product", "fact_orders", "product_sk", "dim_product", "product_sk"),
    ("fact.date", "fact_orders", "date_sk", "dim_date", "date_sk"),
    ("fact.payment", "fact_orders", "payment_sk", "dim_payment_method", "payment_sk"),
    ("fact.delivery", "fact_orders", "delivery_sk", "dim_delivery_status", "delivery_sk"),
    ("product.restaurant", "dim_product", "restaurant_sk", "dim_restaurant", "restaurant_sk"),
]

# Column defaults of the stored tables, applied when a load leaves a column out.
# 'load_time' and 'load_date' stand for the load's clock; an explicit null stays null.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "stg_orders": {"loaded_at": "load_time"},
    "dim_customer": {
        "current_loyalty_points": 0,
        "is_active": True,
        "effective_date": "load_date",
        "end_date": "9999-12-31",
        "created_at": "load_time",
        "updated_at": "load_time",
    },
    "dim_restaurant": {"is_active": True, "created_at": "load_time"},
    "dim_product": {"is_active": True, "created_at": "load_time"},
    "dim_date": {"is_weekend": False, "is_holiday": False, "created_at": "load_time"},
    "dim_payment_method": {"is_digital": False, "created_at": "load_time"},
    "dim_delivery_status": {"is_problem": False, "created_at": "load_time"},
    "fact_orders": {"loyalty_points_earned": 0, "created_at": "load_time"},
}

"""Data quality and integrity checks over the staged feed and the loaded star.

Checks over the feed are single passes: one aggregation computes every count, and
the result is turned into labelled rows afterwards, instead of scanning once per
label. Integrity checks use anti joins against the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import CALENDAR_END, CALENDAR_START, in_calendar, mdy_shape_ok, parse_mdy
from platewise.functions.measures import MONEY, mean2
from platewise.operators.arrivals import row_weight
from platewise.operators.facts import replicate
from platewise.operators.joins import bounded_broadcast
from platewise.schema import CUSTOMER_VERSION_COLUMNS, FEED_WIDTHS, NATURAL_KEYS, REQUIRED_FEED_FIELDS, STAR_REFERENCES
from platewise.sources.feed import Seeds


def _rows_where(feed: DataFrame, cond: Column) -> Column:
    """Feed rows meeting ``cond`` (a counted feed contributes its multiplicity)."""
    return F.coalesce(F.sum(F.when(cond, row_weight(feed))), F.lit(0))


def _rows(feed: DataFrame) -> Column:
    return F.coalesce(F.sum(row_weight(feed)), F.lit(0))


def _labelled(df: DataFrame, label_col: str, value_col: str, items: list[tuple[str, Column]]) -> DataFrame:
    """Turn one aggregated row into one row per (label, value)."""
    pairs = F.array(*[F.struct(F.lit(label).alias("l"), value.cast("bigint").alias("v")) for label, value in items])
    return df.select(F.inline(pairs)).select(F.col("l").alias(label_col), F.col("v").alias(value_col))


def staging_quality(feed: DataFrame) -> DataFrame:
    """Four counts over the staged feed: null customer ids, null order ids, duplicates, bad date shapes.

    'Duplicate orders' is all rows minus the distinct non-null order ids, so null ids
    and repeats both count. 'Invalid dates' counts non-null text that is not
    1-2 digits / 1-2 digits / 2-4 digits as a whole; impossible days are not counted.
    """
    date = F.col("order_date")
    orders = F.countDistinct("order_id")
    if "alone" in feed.columns:  # orders on a single row need no comparison
        orders = F.countDistinct(F.when(~F.col("alone"), F.col("order_id"))) + F.count_if(F.col("alone"))
    agg = feed.agg(
        _rows_where(feed, F.col("customer_id").isNull()).alias("a"),
        _rows_where(feed, F.col("order_id").isNull()).alias("b"),
        (_rows(feed) - orders).alias("c"),
        _rows_where(feed, date.isNotNull() & ~mdy_shape_ok(date)).alias("d"),
    )
    return _labelled(
        agg,
        "issue_type",
        "row_count",
        [
            ("Null customer_id", F.col("a")),
            ("Null order_id", F.col("b")),
            ("Duplicate orders", F.col("c")),
            ("Invalid dates", F.col("d")),
        ],
    )


def dimension_counts(wh) -> DataFrame:
    """Row counts of the six dimensions."""
    parts = [
        ("Customers", wh.dim_customer),
        ("Restaurants", wh.dim_restaurant),
        ("Products", wh.dim_product),
        ("Dates", wh.dim_date),
        ("Payments", wh.dim_payment_method),
        ("Delivery Status", wh.dim_delivery_status),
    ]
    out = None
    for label, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("entity"), "count")
        out = one if out is None else out.unionByName(one)
    return out


def fact_summary(fact: DataFrame) -> DataFrame:
    """Orders, distinct customers and restaurants, revenue and mean rating of the fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_sk").alias("unique_customers"),
        F.countDistinct("restaurant_sk").alias("unique_restaurants"),
        F.sum("order_total").cast(MONEY).alias("total_revenue"),
        mean2("rating").alias("avg_rating"),
    )


def post_load_audit(wh) -> DataFrame:
    """Orphan customers and dates, missing order totals and out-of-range ratings of the fact."""
    f = wh.fact_orders
    orphan_customers = f.select("customer_sk").join(wh.dim_customer.select("customer_sk"), "customer_sk", "left_anti")
    dates = bounded_broadcast(wh.dim_date.select("date_sk"), 1_000_000)
    orphan_dates = f.select("date_sk").join(dates, "date_sk", "left_anti")
    checks = f.agg(
        F.count_if(F.col("order_total").isNull() | (F.col("order_total") == 0)).alias("t"),
        F.count_if((F.col("rating") < 1) | (F.col("rating") > 5)).alias("r"),
    )
    first = orphan_customers.agg(F.count(F.lit(1)).alias("issues")).select(
        F.lit("Referential integrity - customers").alias("check_type"), "issues"
    )
    second = orphan_dates.agg(F.count(F.lit(1)).alias("issues")).select(
        F.lit("Referential integrity - dates").alias("check_type"), "issues"
    )
    rest = _labelled(checks, "check_type", "issues", [("Missing order totals", F.col("t")), ("Invalid ratings", F.col("r"))])
    return first.unionByName(second).unionByName(rest)


def star_orphan_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans on the seven declared references of the star (null keys count as orphans)."""
    out = None
    for edge, child, col, parent, pcol in STAR_REFERENCES:
        parent_keys = tables[parent].select(F.col(pcol).alias(col))
        if parent != "dim_customer":
            parent_keys = bounded_broadcast(parent_keys)
        orphans = tables[child].select(col).join(parent_keys, col, "left_anti")
        one = orphans.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(edge).alias("edge"), "orphans")
        out = one if out is None else out.unionByName(one)
    return out


def required_field_nulls(feed: DataFrame) -> DataFrame:
    """One row per feed row and required field that is null."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FEED_FIELDS]), lambda x: x.isNotNull()
    )
    found = feed.select("source_file", "order_id", F.explode(missing).alias("column_name"), row_weight(feed).alias("_r"))
    return replicate(found, F.col("_r")).drop("_r")


def unmatched_lookup_values(feed: DataFrame, seeds: Seeds) -> DataFrame:
    """Feed values that match no seeded restaurant, payment method, delivery status or calendar day."""
    parts = []
    lookups = [
        ("restaurant", "restaurant_name", seeds.restaurants.select("restaurant_name")),
        ("payment_method", "payment_method", seeds.payment_methods.select("payment_method")),
        ("delivery_status", "delivery_status", seeds.delivery_statuses.select("delivery_status")),
    ]
    for lookup, col, known in lookups:
        counts = (
            feed.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.sum(row_weight(feed)).cast("bigint").alias("rows"))
        )
        known_values = bounded_broadcast(known.select(F.col(col).alias("value")), 10_000)
        parts.append(counts.join(known_values, "value", "left_anti").select(F.lit(lookup).alias("lookup"), "value", "rows"))
    day = parse_mdy(F.col("order_date"))
    outside = (
        feed.filter(day.isNotNull() & ~in_calendar(day, CALENDAR_START, CALENDAR_END))
        .groupBy(F.col("order_date").alias("value"))
        .agg(F.sum(row_weight(feed)).cast("bigint").alias("rows"))
        .select(F.lit("calendar").alias("lookup"), "value", "rows")
    )
    parts.append(outside)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_bound_violations(feed: DataFrame, widths: dict[str, int] = FEED_WIDTHS) -> DataFrame:
    """Text values longer than the declared widths, per column (length in code points)."""
    aggs = []
    for col, width in widths.items():
        length = F.char_length(F.col(col))
        aggs.append(_rows_where(feed, length > width).alias(f"{col}__n"))
        aggs.append(F.max(length).alias(f"{col}__max"))
    agg = feed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(width).alias("max_length"),
                F.col(f"{col}__n").cast("bigint").alias("violating_rows"),
                F.col(f"{col}__max").cast("int").alias("longest"),
            )
            for col, width in widths.items()
        ]
    )
    return agg.select(F.inline(rows)).filter(F.col("violating_rows") > 0)


def customer_version_conflicts(feed: DataFrame) -> DataFrame:
    """Customers whose attributes disagree within one feed file."""
    versions = (
        feed.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "source_file", *CUSTOMER_VERSION_COLUMNS)
        .agg(F.sum(row_weight(feed)).alias("n"))
    )
    return (
        versions.groupBy("customer_id", "source_file")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
        .filter(F.col("versions") >= 2)
    )


def product_category_conflicts(feed: DataFrame, seeds: Seeds) -> DataFrame:
    """Dishes listed under more than one category at one seeded restaurant, and the kept category."""
    names = bounded_broadcast(seeds.restaurants.select("restaurant_name"), 10_000)
    per_category = (
        feed.filter(F.col("dish_name").isNotNull() & F.col("category").isNotNull())
        .join(names, "restaurant_name", "left_semi")
        .groupBy("dish_name", "restaurant_name", "category")
        .agg(F.sum(row_weight(feed)).alias("n"))
    )
    return (
        per_category.groupBy("dish_name", "restaurant_name")
        .agg(
            F.count(F.lit(1)).alias("categories"),
            F.min("category").alias("kept_category"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .filter(F.col("categories") >= 2)
    )


def load_batch_reconciliation(feed: DataFrame, facts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per feed file: staged rows against loaded orders, repeats and other rejected rows."""
    staged = feed.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"), _rows(feed).alias("staged_rows"))
    loaded = facts.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_orders"))
    dropped = quarantine.groupBy("source_file").agg(
        F.count_if(F.col("reason") == "repeat").alias("repeats"),
        F.count_if(F.col("reason") != "repeat").alias("rejected"),
    )
    return (
        staged.join(loaded, "source_file", "left")
        .join(dropped, "source_file", "left")
        .select(
            "source_file",
            "loaded_at",
            "staged_rows",
            F.coalesce("loaded_orders", F.lit(0)).cast("bigint").alias("loaded_orders"),
            F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


def late_order_arrivals(feed: DataFrame) -> DataFrame:
    """Per load day: rows with a valid order date, rows more than a week late, and the worst delay."""
    day = parse_mdy(F.col("order_date"))
    rows = feed.select(
        F.to_date("loaded_at").alias("load_date"), day.alias("order_day"), row_weight(feed).alias("n")
    ).filter(F.col("order_day").isNotNull())
    lateness = F.datediff("load_date", "order_day")
    return rows.groupBy("load_date").agg(
        _rows(rows).cast("bigint").alias("rows"),
        _rows_where(rows, lateness > 7).cast("bigint").alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


def quarantine_reason_trend(feed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per load day and reason: quarantined rows, all rows staged that day, and their share in percent."""
    # every file has one load time
    files = feed.groupBy("source_file").agg(F.to_date(F.max("loaded_at")).alias("load_date"), _rows(feed).alias("n"))
    staged = files.groupBy("load_date").agg(F.sum("n").cast("bigint").alias("staged_rows"))
    per_file = quarantine.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
    dropped = per_file.join(files.select("source_file", "load_date"), "source_file").groupBy("load_date", "reason")
    dropped = dropped.agg(F.sum("n").alias("rows"))
    share = F.round(F.lit(100).cast("decimal(3,0)") * F.col("rows").cast("decimal(15,0)") / F.col("staged_rows").cast("decimal(15,0)"), 2)
    return dropped.join(staged, "load_date").select("load_date", "reason", "rows", "staged_rows", share.cast("decimal(5,2)").alias("pct_of_staged"))


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur on more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def natural_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table, how many natural-key values occur on more than one row."""
    out = None
    for table, keys in NATURAL_KEYS.items():
        if table not in tables:
            continue
        dupes = check_unique(tables[table], keys).agg(F.count(F.lit(1)).alias("duplicate_keys"))
        one = dupes.select(F.lit(table).alias("table_name"), "duplicate_keys")
        out = one if out is None else out.unionByName(one)
    return out


def validate_facts(facts: DataFrame, tables: dict[str, DataFrame], required: list[str]) -> dict[str, int]:
    """Counts of rule violations before a fact batch is written (all zero when valid):
    nulls in required fact columns, repeated natural keys in the fact and every
    dimension, and fact keys missing from their dimension."""
    nulls = facts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
    dupes = {
        f"duplicate {r['table_name']} key": r["duplicate_keys"]
        for r in natural_key_duplicates({**tables, "fact_orders": facts}).collect()
    }
    refs = {
        row["edge"]: row["orphans"]
        for row in star_orphan_check({**tables, "fact_orders": facts}).filter(F.col("edge").startswith("fact.")).collect()
    }
    return {**{f"null {k}": v for k, v in nulls.items()}, **dupes, **{f"orphan {k}": v for k, v in refs.items()}}

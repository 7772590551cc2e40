"""The warehouse as named SQL tables, which batches fill and SQL users query.

Tables are Spark's own catalog tables, laid out so that a batch touches only what it
changes. Customers lie in hash partitions, of which an upsert rewrites those it has
customers for. Facts lie in month partitions and in buckets of order ids, so that a batch
is compared with all stored orders without shuffling them. Staged rows lie in partitions
by load month.

Every step can be repeated after a stop: a file that is staged or quarantined already is
not added again, stored orders are left out, and an upsert gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import CALENDAR_END, CALENDAR_START, ntz_literal
from platewise.operators import dimensions
from platewise.operators.facts import Lookups, load_facts
from platewise.operators.joins import bounded_broadcast
from platewise.operators.keys import max_key
from platewise.operators.staging import stage_order_feed
from platewise.plans.conform import conform
from platewise.plans.reporting import staging_quality_sql
from platewise.plans.store import NAMESPACES, namespace_of
from platewise.plans.warehouse import Warehouse, check_fact_batch
from platewise.schema import COLUMN_DEFAULTS, FEED_NAMES, STAGING_TABLES, WAREHOUSE_TABLES
from platewise.session import materialize, shuffles_removed
from platewise.sources.feed import Seeds

#: The tables that SQL users are told about; the quarantine lies beside them.
TABLES = ["stg_orders", *(t for t in WAREHOUSE_TABLES if t != "quarantine")]
PARTITIONS = {"stg_orders": "load_month", "dim_customer": "customer_bucket", "fact_orders": "order_month"}
_DEFAULTS = {"load_time": "localtimestamp()", "load_date": "current_date()", "9999-12-31": "DATE'9999-12-31'"}


def _column(table: str, name: str, type_: str) -> str:
    default = COLUMN_DEFAULTS.get(table, {}).get(name)
    return f"`{name}` {type_}" + ("" if default is None else f" DEFAULT {_DEFAULTS.get(default, default)}")


class CatalogWarehouse:
    """The databases ``staging`` and ``warehouse``, with ``suffix`` behind their names, stored under ``root``.

    ``buckets`` is the number of hash partitions of customers and of buckets of orders; it is fixed
    when the tables are created and defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = "", buckets: int | None = None):
        self.spark, self.root, self.suffix = spark, root.rstrip("/"), suffix
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def name(self, table: str) -> str:
        return f"{namespace_of(table)}{self.suffix}.{table}"

    def read(self, table: str) -> DataFrame:
        """The declared columns of a table."""
        return self.spark.table(self.name(table)).select(*{**WAREHOUSE_TABLES, **STAGING_TABLES}[table].fieldNames())

    # ---- tables ------------------------------------------------------------------------

    def create_tables(self, seeds: Seeds, load_time: dt.datetime, calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> None:
        """Create the missing tables with their declared columns, types and defaults, and the view
        ``v_data_quality`` over all staged rows; fill the small dimensions where a row is missing."""
        for space, tables in NAMESPACES.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {space}{self.suffix} LOCATION '{self.root}/{space}'")
            for table, schema in tables.items():
                columns = [_column(table, f.name, f.dataType.simpleString()) for f in schema.fields]
                layout = ""
                if table in PARTITIONS:
                    columns.append(f"{PARTITIONS[table]} int")
                    layout = f"PARTITIONED BY ({PARTITIONS[table]})"
                if table == "fact_orders":
                    layout += f" CLUSTERED BY (order_id) INTO {self.buckets} BUCKETS"
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({', '.join(columns)}) USING parquet {layout}")
        view = staging_quality_sql(self.name("stg_orders"))
        self.spark.sql(f"CREATE OR REPLACE VIEW staging{self.suffix}.v_data_quality AS {view}")
        seeded = {
            "dim_restaurant": (dimensions.dim_restaurant(seeds, load_time), "restaurant_name"),
            "dim_payment_method": (dimensions.dim_payment_method(seeds, load_time), "payment_method"),
            "dim_delivery_status": (dimensions.dim_delivery_status(seeds, load_time), "delivery_status"),
            "dim_date": (dimensions.dim_date(self.spark, load_time, *calendar), "calendar_date"),
        }
        for table, (rows, key) in seeded.items():
            self._add(table, rows.join(self.read(table).select(key), key, "left_anti"), load_time)

    def _placed(self, table: str, rows: DataFrame, load_time: dt.datetime) -> DataFrame:
        """``rows`` with the table's columns in order, and its partition column last."""
        out = conform(rows, table, load_time)
        return out.withColumn(PARTITIONS[table], self._place(table)) if table in PARTITIONS else out

    def _place(self, table: str) -> Column:
        """The partition of a row."""
        return {
            "stg_orders": F.year("loaded_at") * 100 + F.month("loaded_at"),
            "dim_customer": self._bucket(),
            "fact_orders": F.floor(F.col("date_sk") / 100).cast("int"),
        }[table]

    def _dealt(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` shuffled so that a partition gets few files; a large one is split."""
        column = PARTITIONS[table]
        return rows.withColumn(column, self._place(table)).hint("rebalance", column)

    def _bucket(self) -> Column:
        return F.pmod(F.hash("customer_id"), F.lit(self.buckets))

    def _add(self, table: str, rows: DataFrame, load_time: dt.datetime) -> None:
        placed = self._placed(table, rows, load_time)
        if table == "fact_orders":  # the tasks that write are the buckets
            placed = placed.repartition(self.buckets, "order_id")
        with shuffles_removed(self.spark):
            placed.write.insertInto(self.name(table))

    @contextmanager
    def _only_given_partitions(self) -> Iterator[None]:
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(mode, before)

    def _replace(self, table: str, partitions: list[int], rows: DataFrame, load_time: dt.datetime) -> None:
        """Let ``rows`` be the content of ``partitions``; other partitions keep their files."""
        column = PARTITIONS[table]
        placed = materialize(self._placed(table, rows, load_time))
        held = {r[0] for r in placed.select(column).distinct().collect()}
        ready = placed.repartition(self.buckets, "order_id") if table == "fact_orders" else placed.hint("rebalance", column)
        with self._only_given_partitions(), shuffles_removed(self.spark):
            ready.write.mode("overwrite").insertInto(self.name(table))
        for left in set(partitions) - held:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = {left})")

    def _overwrite(self, table: str, rows: DataFrame, load_time: dt.datetime) -> None:
        materialize(self._placed(table, rows, load_time)).write.mode("overwrite").insertInto(self.name(table))

    # ---- batches -----------------------------------------------------------------------

    def _new_files(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows of the files that ``table`` has no row of; a file goes into a table in one job."""
        known = bounded_broadcast(self.read(table).select("source_file").distinct())
        return rows.join(known, "source_file", "left_anti")

    def stage(self, feed: DataFrame, load_time: dt.datetime) -> None:
        """Append the rows of new files to ``stg_orders``, repeated rows included.

        Rows are dealt to partitions before they get their fingerprint, which takes more room than
        the rest of a row once both are compressed.
        """
        rows = self._new_files("stg_orders", feed)
        self._add("stg_orders", stage_order_feed(self._dealt("stg_orders", rows)), load_time)

    def load(self, feed: DataFrame, load_time: dt.datetime) -> DataFrame:
        """Load a batch of feed rows into products, customers and facts; returns the facts added.

        Stored facts and products stay as they are. Stored customers keep their keys and take the
        batch's attributes. Rows that do not become a fact go to the quarantine with the reason.
        """
        restaurants, products = self.read("dim_restaurant"), self.read("dim_product")
        last = max_key(products, "product_sk")
        offered = dimensions.dim_product(feed, restaurants, load_time, existing=products)
        self._add("dim_product", offered.where(F.col("product_sk") > last), load_time)
        self.upsert_customers(dimensions.customer_versions(feed), load_time)

        own = bounded_broadcast(feed.select("source_file").distinct())
        elsewhere = self.stored_orders().join(own, "source_file", "left_anti").select("order_id")
        known = materialize(feed.select("source_file", "order_id").join(elsewhere, "order_id", "left_semi"))
        orders = bounded_broadcast(known.select("order_id").distinct())
        load = load_facts(feed.join(orders, "order_id", "left_anti"), self._lookups(), load_time, persist=materialize)
        added = self._add_facts(load.facts, load_time)
        repeats = known.select("source_file", "order_id", F.lit("repeat").alias("reason"))
        self._add("quarantine", self._new_files("quarantine", load.quarantine.unionByName(repeats)), load_time)
        return added

    def stored_orders(self) -> DataFrame:
        """(order_id, source_file) of all facts, in buckets by order id; a join with them shuffles only its other side."""
        return self.read("fact_orders").select("order_id", "source_file").hint("merge")

    def _lookups(self) -> Lookups:
        names = ("dim_customer", "dim_restaurant", "dim_product", "dim_payment_method", "dim_delivery_status")
        first, last = self.read("dim_date").agg(F.min("calendar_date"), F.max("calendar_date")).first()
        return Lookups(*map(self.read, names), first, last)

    def _star(self, facts: DataFrame) -> Warehouse:
        return Warehouse(**{t: self.read(t) for t in WAREHOUSE_TABLES if t != "fact_orders"}, fact_orders=facts)

    def _add_facts(self, facts: DataFrame, load_time: dt.datetime) -> DataFrame:
        """Store the facts whose order is not stored yet, after their checks."""
        new = facts.join(self.stored_orders().drop("source_file"), "order_id", "left_anti")
        new = materialize(new.withColumn("order_sk", F.col("order_sk") + max_key(self.read("fact_orders"), "order_sk")))
        check_fact_batch(self._star(new))
        self._add("fact_orders", new, load_time)
        return new

    def upsert_customers(self, versions: DataFrame, load_time: dt.datetime) -> list[int]:
        """Type 1 upsert that reads and writes only the hash partitions of the customers in ``versions``; returns those."""
        versions = materialize(versions)
        touched = [r[0] for r in versions.select(self._bucket()).distinct().collect()]
        if touched:
            stored = self.spark.table(self.name("dim_customer")).where(F.col("customer_bucket").isin(touched)).drop("customer_bucket")
            last = max_key(self.read("dim_customer"), "customer_sk")
            self._replace("dim_customer", touched, dimensions.upsert_customers(stored, versions, load_time, last), load_time)
        return touched

    def counts(self) -> DataFrame:
        """(table_name, row_count) as SQL users find them."""
        return self.spark.sql(" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {self.name(t)}" for t in TABLES))

    def listing(self) -> DataFrame:
        """(namespace, table_name, columns, row_count) of the tables and the quality view."""
        names = [(namespace_of(t), self.name(t)) for t in (*TABLES, "quarantine")]
        names.append(("staging", f"staging{self.suffix}.v_data_quality"))
        queries = [
            f"SELECT '{space}' AS namespace, '{name.split('.')[1]}' AS table_name, "
            f"{len(self.spark.table(name).columns)} AS columns, count(*) AS row_count FROM {name}"
            for space, name in names
        ]
        return self.spark.sql(" UNION ALL ".join(queries))

    # ---- withdrawal --------------------------------------------------------------------

    def withdraw_file(self, file: str, load_time: dt.datetime) -> DataFrame:
        """Take a staged file out of the warehouse and repair what it touched from the other staged rows.

        Afterwards facts, products and customers are those of a load without the file; rows that
        remain keep their keys. Returns one row for each order whose fact changed: ``removed``,
        ``added``, or ``replaced`` by that of another file, with both files and totals.
        """
        staged = self.read("stg_orders")
        taken = materialize(staged.where(F.col("source_file") == file))
        rest = staged.where(~F.col("source_file").eqNullSafe(file)).select(*FEED_NAMES, "source_file", "loaded_at")
        gone = self._withdraw_products(taken, rest, load_time)
        self._withdraw_customers(taken, rest, load_time)

        stored = self.read("fact_orders")
        without_product = stored.join(bounded_broadcast(gone), "product_sk", "left_semi").select("order_id")
        touched = materialize(taken.where("order_id is not null").select("order_id").union(without_product).distinct())
        before = materialize(stored.join(touched, "order_id", "left_semi"))
        load = load_facts(rest.join(touched, "order_id", "left_semi"), self._lookups(), load_time, persist=materialize)
        last = max_key(stored, "order_sk")
        old = before.select("order_id", F.col("order_sk").alias("old_sk"), F.col("source_file").alias("file_before"), F.col("order_total").alias("total_before"))
        after = materialize(
            load.facts.join(old.select("order_id", "old_sk"), "order_id", "left")
            .withColumn("order_sk", F.coalesce("old_sk", F.col("order_sk") + last))
            .drop("old_sk")
        )
        check_fact_batch(self._star(after))
        month = F.floor(F.col("date_sk") / 100).cast("int")
        months = [r[0] for r in before.select(month).union(after.select(month)).distinct().collect()]
        if months:
            kept = self.spark.table(self.name("fact_orders")).where(F.col("order_month").isin(months)).drop("order_month")
            kept = kept.join(touched, "order_id", "left_anti")
            self._replace("fact_orders", months, kept.unionByName(conform(after, "fact_orders", load_time)), load_time)
        self._withdraw_rows(file, taken, touched, load.quarantine, load_time)

        new = after.select("order_id", F.col("source_file").alias("file_after"), F.col("order_total").alias("total_after"))
        change = F.when(F.col("file_after").isNull(), "removed").when(F.col("file_before").isNull(), "added").otherwise("replaced")
        both = old.drop("old_sk").join(new, "order_id", "full").where("file_before is distinct from file_after")
        return both.select("order_id", change.alias("change"), "file_before", "file_after", "total_before", "total_after")

    def _withdraw_products(self, taken: DataFrame, rest: DataFrame, load_time: dt.datetime) -> DataFrame:
        """Drop products that only the file listed, and choose the category of its others anew; returns the dropped keys."""
        products, restaurants = self.read("dim_product"), self.read("dim_restaurant")
        pairs = bounded_broadcast(taken.select("dish_name", "restaurant_name").distinct())
        listed = dimensions.product_candidates(rest.join(pairs, ["dish_name", "restaurant_name"], "left_semi"), restaurants)
        category = listed.select("dish_name", "restaurant_name", F.col("category").alias("listed"))
        touched = materialize(products.join(pairs, ["dish_name", "restaurant_name"], "left_semi").join(category, ["dish_name", "restaurant_name"], "left"))
        other = products.join(bounded_broadcast(touched.select("product_sk")), "product_sk", "left_anti")
        kept = touched.where("listed is not null").withColumn("category", F.col("listed")).drop("listed")
        self._overwrite("dim_product", other.unionByName(kept.select(*products.columns)), load_time)
        return touched.where("listed is null").select("product_sk")

    def _withdraw_customers(self, taken: DataFrame, rest: DataFrame, load_time: dt.datetime) -> None:
        """Drop customers that only the file named, and take the attributes of its others from the latest other file."""
        named = materialize(taken.where("customer_id is not null").select("customer_id").distinct())
        versions = materialize(dimensions.customer_versions(rest.join(named, "customer_id", "left_semi")))
        touched = [r[0] for r in named.select(self._bucket()).distinct().collect()]
        if touched:
            stored = self.spark.table(self.name("dim_customer")).where(F.col("customer_bucket").isin(touched)).drop("customer_bucket")
            lost = named.join(versions, "customer_id", "left_anti")
            kept = stored.join(lost, "customer_id", "left_anti")
            self._replace("dim_customer", touched, dimensions.upsert_customers(kept, versions, load_time), load_time)

    def _withdraw_rows(self, file: str, taken: DataFrame, touched: DataFrame, dropped: DataFrame, load_time: dt.datetime) -> None:
        """Take the file's rows out of the quarantine and, last, out of staging, so that a stopped withdrawal can be repeated."""
        held = self.read("quarantine").where(~F.col("source_file").eqNullSafe(file)).join(touched, "order_id", "left_anti")
        self._overwrite("quarantine", held.unionByName(dropped), load_time)
        month = F.year("loaded_at") * 100 + F.month("loaded_at")
        months = [r[0] for r in taken.select(month).distinct().collect()]
        if months:
            staged = self.spark.table(self.name("stg_orders")).where(F.col("load_month").isin(months)).drop("load_month")
            self._replace("stg_orders", months, staged.where(~F.col("source_file").eqNullSafe(file)), load_time)


def load_both_batches(
    warehouse: CatalogWarehouse, seeds: Seeds, feed: DataFrame, uploads: DataFrame, load_time: dt.datetime, upload_time: dt.datetime
) -> DataFrame:
    """Stage and load the feed, then uploaded rows as one more file; returns each table's rows after both steps."""
    warehouse.create_tables(seeds, load_time)
    warehouse.stage(feed, load_time)
    warehouse.load(feed, load_time)
    first = materialize(warehouse.counts().withColumnRenamed("row_count", "after_feed"))
    stamped = uploads.withColumn("loaded_at", ntz_literal(upload_time))
    warehouse.stage(stamped, upload_time)
    warehouse.load(stamped.withColumn("source_file", F.lit("uploaded order files")), upload_time)
    return first.join(warehouse.counts().withColumnRenamed("row_count", "after_uploads"), "table_name")

"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``order_feed``, the three seed lists, ``customer_dim_prior`` and
``feed_csv_lines`` as Parquet tables. Jobs that report on the star build it once per
session and folder (see ``star_from_folder``) with a fixed load time, so results do
not depend on the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import ntz_literal
from platewise.operators import analytics, arrivals, batch_checks, dimensions, history, purchases, quality, reports, staging
from platewise.operators.keys import max_key
from platewise.plans import catalog, incremental, replay, reporting, uploads
from platewise.plans import warehouse as wh_plan
from platewise.plans.conform import conform
from platewise.plans.store import TableStore
from platewise.schema import WAREHOUSE_TABLES
from platewise.session import materialize, work_folder
from platewise.streaming import feed_stream
from platewise.sources import csv_lines
from platewise.sources.feed import read_order_feed, read_prior_customers, read_seeds, read_table


def _star(spark: SparkSession, folder: str) -> wh_plan.Warehouse:
    return wh_plan.star_from_folder(spark, folder)


# ---- reports -------------------------------------------------------------------------


def restaurant_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restaurant_monthly_revenue(_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segments(_star(spark, folder))


def product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_ranking(_star(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix(_star(spark, folder))


def delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_impact(_star(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifetime_value(_star(spark, folder))


def weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_pattern(_star(spark, folder))


def churn_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_profile(_star(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_revenue(_star(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_distribution(_star(spark, folder))


def restaurant_delivery_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restaurant_delivery_mix(_star(spark, folder))


# ---- loads ---------------------------------------------------------------------------


def _stored(spark: SparkSession, folder: str) -> TableStore:
    """The star of ``folder`` written (after its checks) to a warehouse folder of this session."""
    return wh_plan.stored_star_from_folder(spark, folder, scratch_warehouse_root(spark))


def first_arrival_orders(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Insert-or-ignore by order id into the table stored under ``warehouse`` (default: a new folder)."""
    store = TableStore(spark, warehouse or scratch_warehouse_root(spark))
    arrivals_df = _star(spark, folder).arrivals.select(*arrivals.FIRST_ARRIVAL_COLUMNS)
    store.append_new("first_arrivals", arrivals_df, ["order_id"])
    return store.read("first_arrivals").select(*arrivals.FIRST_ARRIVAL_COLUMNS)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the stored star: validated, then written after the dimensions."""
    _stored(spark, folder)
    return wh_plan.fact_view(_star(spark, folder))


def dropped_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder).read("quarantine")


def _seeded(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write a seeded dimension and read it back; only its seed list is needed."""
    store = TableStore(spark, scratch_warehouse_root(spark))
    store.write_snapshot(table, conform(rows, table, wh_plan.DEFAULT_AS_OF))
    return store.read(table)


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return _seeded(spark, "dim_restaurant", dimensions.dim_restaurant(read_seeds(spark, folder), wh_plan.DEFAULT_AS_OF))


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return _seeded(spark, "dim_payment_method", dimensions.dim_payment_method(read_seeds(spark, folder), wh_plan.DEFAULT_AS_OF))


def dim_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return _seeded(spark, "dim_delivery_status", dimensions.dim_delivery_status(read_seeds(spark, folder), wh_plan.DEFAULT_AS_OF))


def daily_order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the stored calendar with its orders and revenue."""
    return reports.daily_order_calendar(replace(_star(spark, folder), dim_date=_stored(spark, folder).read("dim_date")))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder).read("dim_product").select(
        "product_sk", "dish_name", "category", "restaurant_sk", "restaurant_name", "is_active"
    )


# ---- checks --------------------------------------------------------------------------


def staging_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.staging_quality(read_order_feed(spark, folder))


def dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_counts(_star(spark, folder))


def fact_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_summary(_star(spark, folder).fact_orders)


def post_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.post_load_audit(_star(spark, folder))


def normalize_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_order_dates(read_order_feed(spark, folder))


def required_field_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_field_nulls(read_order_feed(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.duplicate_order_ids(wh_plan.counted_feed(spark, folder))


def unmatched_lookup_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_lookup_values(read_order_feed(spark, folder), read_seeds(spark, folder))


def column_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_bound_violations(read_order_feed(spark, folder))


def customer_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_version_conflicts(read_order_feed(spark, folder))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_category_conflicts(read_order_feed(spark, folder), read_seeds(spark, folder))


def late_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_order_arrivals(read_order_feed(spark, folder))


def order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.order_revisions(wh_plan.counted_feed(spark, folder))


def load_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.load_batch_reconciliation(wh_plan.counted_feed(spark, folder), star.fact_orders, star.quarantine)


def quarantine_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per load day and reason, next to all rows staged that day."""
    return quality.quarantine_reason_trend(read_order_feed(spark, folder), _star(spark, folder).quarantine)


def stage_order_feed(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append the feed's new rows with fingerprints to the staging table under ``warehouse`` (default: a new folder)."""
    store = TableStore(spark, warehouse or scratch_warehouse_root(spark))
    store.append_new("stg_orders", staging.stage_order_feed(read_order_feed(spark, folder)))
    return store.read("stg_orders").drop("batch")


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the upserted customer snapshot, switch readers to it, and read it back."""
    store = TableStore(spark, scratch_warehouse_root(spark))
    store.write_snapshot("dim_customer", read_prior_customers(spark, folder))
    upserted = dimensions.dim_customer(read_order_feed(spark, folder), store.read("dim_customer"), wh_plan.DEFAULT_AS_OF)
    store.write_snapshot("dim_customer", upserted)
    return store.read("dim_customer")


def assign_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.assign_customer_keys(read_prior_customers(spark, folder), read_order_feed(spark, folder))


# ---- uploaded CSV files ----------------------------------------------------------------


def ingest_order_csv(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Parse uploaded CSV lines, record rejected files, and append new accepted rows to staging."""
    store = TableStore(spark, warehouse or scratch_warehouse_root(spark))
    parsed = materialize(csv_lines.parse_feed_lines(read_table(spark, folder, "feed_csv_lines")))
    store.write_snapshot("rejected_csv_files", csv_lines.rejected_files(parsed))
    accepted = csv_lines.accepted_rows(parsed)
    staged = accepted.withColumn("loaded_at", ntz_literal(wh_plan.DEFAULT_AS_OF))
    store.append_new("stg_orders", staging.stage_order_feed(staged))
    return accepted


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    _, rejected = csv_lines.ingest_csv_lines(read_table(spark, folder, "feed_csv_lines"))
    return rejected


UPLOAD_TIME = wh_plan.DEFAULT_AS_OF + dt.timedelta(days=1)


def load_csv_uploads(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the uploaded CSV files as a second batch onto the warehouse built from the feed; returns the facts added.

    ``warehouse`` names a stored warehouse to load into; where a table is missing, as after a load
    that was stopped, or none is named, the feed is loaded first.
    """
    root = warehouse or scratch_warehouse_root(spark)
    store = TableStore(spark, root)
    if not all(map(store.exists, WAREHOUSE_TABLES)):
        wh_plan.write_star(store, _star(spark, folder))
    accepted = ingest_order_csv(spark, folder, root)
    return uploads.load_second_batch(store, accepted.drop("line_no"), "uploaded order files", UPLOAD_TIME).select(
        "order_id",
        "customer_id",
        "new_customer",
        "restaurant_name",
        "dish_name",
        "category",
        "payment_method",
        "delivery_status",
        "order_day",
        "date_sk",
        "quantity",
        "unit_price",
        "order_total",
        "rating",
    )


# ---- named SQL tables ------------------------------------------------------------------


def _own_tables(spark: SparkSession) -> catalog.CatalogWarehouse:
    """A warehouse of SQL tables in databases of its own."""
    root = scratch_warehouse_root(spark)
    return catalog.CatalogWarehouse(spark, root, "_" + root.rsplit("-", 1)[1])


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the SQL tables and the quality view, fill the seeded dimensions and staging; returns every table with its size."""
    warehouse = _own_tables(spark)
    warehouse.create_tables(read_seeds(spark, folder), wh_plan.DEFAULT_AS_OF)
    warehouse.stage(read_order_feed(spark, folder), wh_plan.DEFAULT_AS_OF)
    return warehouse.listing()


def sql_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then the uploaded files, into named SQL tables; returns each table's rows after both batches."""
    parsed = csv_lines.parse_feed_lines(read_table(spark, folder, "feed_csv_lines"))
    uploaded = materialize(csv_lines.accepted_rows(parsed).drop("line_no"))
    return catalog.load_both_batches(
        _own_tables(spark), read_seeds(spark, folder), read_order_feed(spark, folder), uploaded, wh_plan.DEFAULT_AS_OF, UPLOAD_TIME
    )


def withdraw_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Take the largest feed file out of the loaded warehouse; returns the orders whose fact changed."""
    warehouse, feed = _own_tables(spark), read_order_feed(spark, folder)
    warehouse.create_tables(read_seeds(spark, folder), wh_plan.DEFAULT_AS_OF)
    warehouse.stage(feed, wh_plan.DEFAULT_AS_OF)
    warehouse.load(feed, wh_plan.DEFAULT_AS_OF)
    largest = feed.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
    return warehouse.withdraw_file(largest["source_file"] if largest else "", UPLOAD_TIME)


# ---- stored warehouse ------------------------------------------------------------------


def scratch_warehouse_root(spark: SparkSession) -> str:
    """A new warehouse folder under the shared checkpoint folder, one per call."""
    return work_folder(spark, "warehouse")


def warehouse_entry(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.warehouse_entry(spark, folder)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return wh_plan.build_star_schema(
        spark, folder, scratch_warehouse_root(spark), built=_star(spark, folder), feed=wh_plan.counted_feed(spark, folder)
    )


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.report_suite(spark, folder, scratch_warehouse_root(spark))


def report_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.report_revenue_reconciliation(_star(spark, folder))


def star_orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.star_orphan_check(spark, folder, scratch_warehouse_root(spark))


def write_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return wh_plan.write_fact_by_month(spark, _star(spark, folder), scratch_warehouse_root(spark))


# ---- analytics -----------------------------------------------------------------------


def approx_unique_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_unique_customers_monthly(_star(spark, folder))


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_unique_customers(_star(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_star(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_cohort_retention(_star(spark, folder))


def customer_rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm_clusters(_star(spark, folder))


def churn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_warehouse_root(spark)
    scores, auc = analytics.train_churn_classifier(_star(spark, folder), model_path=f"{root}/models/churn")
    spark.createDataFrame([("held_out_auc", float(auc))], "metric string, value double").write.parquet(
        f"{root}/models/churn_metrics"
    )
    return scores


# ---- file-by-file loads ----------------------------------------------------------------

# Files applied per commit: the result is the same for any value; fewer, larger commits
# spend less time on per-commit bookkeeping jobs.
FILES_PER_COMMIT = 256


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    loader = incremental.IncrementalLoader(
        spark, scratch_warehouse_root(spark), read_seeds(spark, folder), read_prior_customers(spark, folder)
    )
    loader.run(read_order_feed(spark, folder), files_per_commit=FILES_PER_COMMIT)
    return incremental.incremental_fact_view(loader.facts())


def incremental_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    loader = incremental.IncrementalLoader(
        spark, scratch_warehouse_root(spark), read_seeds(spark, folder), read_prior_customers(spark, folder)
    )
    report = incremental.MonthlyRevenueMaintainer(loader)
    report.refresh()  # what a stopped run has committed but not reported
    loader.run(read_order_feed(spark, folder), files_per_commit=FILES_PER_COMMIT, on_commit=report.refresh)
    return report.current()


# ---- streams ---------------------------------------------------------------------------


def _stream_of(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.read_feed_stream(spark, feed_stream.feed_source_path(folder))


def streaming_feed_staging(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_warehouse_root(spark)
    sink = f"{root}/staging/stg_orders"
    query = feed_stream.start_feed_staging(_stream_of(spark, folder), sink, f"{root}/_streams/staging")
    feed_stream.run_to_end(query)
    return feed_stream.read_staged(spark, sink).select(
        "order_id", "customer_id", "order_date", "source_file", "loaded_at", "row_hash"
    )


def streaming_first_arrival_orders(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_warehouse_root(spark)
    job = feed_stream.FirstArrivalStream(spark, root)
    feed_stream.run_to_end(job.start(_stream_of(spark, folder), f"{root}/_streams/first_arrivals"))
    return job.result().select(*[c for c in arrivals.FIRST_ARRIVAL_COLUMNS if c != "copies"])


def streaming_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_warehouse_root(spark)
    job = feed_stream.QualityMonitorStream(spark, root)
    feed_stream.run_to_end(job.start(_stream_of(spark, folder), f"{root}/_streams/quality"))
    return job.result()


def streaming_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_warehouse_root(spark)
    job = feed_stream.CustomerUpsertStream(spark, root, read_prior_customers(spark, folder))
    feed_stream.run_to_end(job.start(_stream_of(spark, folder), f"{root}/_streams/customers"))
    return job.result()


def _warehouse_stream(spark: SparkSession, folder: str) -> feed_stream.WarehouseStream:
    root = scratch_warehouse_root(spark)
    loader = incremental.IncrementalLoader(spark, root, read_seeds(spark, folder), read_prior_customers(spark, folder))
    job = feed_stream.WarehouseStream(spark, root, loader)
    feed_stream.run_to_end(job.start(_stream_of(spark, folder), f"{root}/_streams/warehouse"))
    return job


def streaming_daily_restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse_stream(spark, folder).daily_revenue()


def streaming_watermarked_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse_stream(spark, folder).watermarked_revenue()


def customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_repeat_rate(_star(spark, folder))


# ---- customers, dishes and demand --------------------------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dated versions of every customer's attributes and read them back."""
    store = TableStore(spark, scratch_warehouse_root(spark))
    store.write_snapshot("customer_history", history.customer_history(read_order_feed(spark, folder), read_prior_customers(spark, folder)))
    return store.read("customer_history")


def also_ordered_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.also_ordered_dishes(_star(spark, folder))


FORECAST_START = dt.date(2025, 12, 4)


def restaurant_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last four weeks of the calendar; the model and its error are stored next to the forecast."""
    store = TableStore(spark, scratch_warehouse_root(spark))
    forecast, model, errors = purchases.restaurant_demand_forecast(_star(spark, folder), FORECAST_START)
    store.write_snapshot("demand_model", model)
    store.write_snapshot("demand_forecast_errors", errors)
    store.write_snapshot("demand_forecast", forecast)
    return store.read("demand_forecast")


# ---- before and after a load -------------------------------------------------------------


def fact_batch_violations(spark: SparkSession, folder: str) -> DataFrame:
    return batch_checks.fact_batch_violations(wh_plan.counted_feed(spark, folder), _star(spark, folder))


def replay_corrected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append orders that load after a spelling correction to the stored fact and take them out of the quarantine."""
    star = _star(spark, folder)
    load = replay.replay_corrected_orders(wh_plan.counted_feed(spark, folder), star, wh_plan.DEFAULT_AS_OF)
    store = TableStore(spark, scratch_warehouse_root(spark))
    store.write_snapshot("fact_orders", conform(star.fact_orders, "fact_orders", wh_plan.DEFAULT_AS_OF))
    recovered = load.facts.withColumn("order_sk", F.col("order_sk") + max_key(star.fact_orders, "order_sk"))
    store.append_new("fact_orders", conform(recovered, "fact_orders", wh_plan.DEFAULT_AS_OF), ["order_id"])
    store.write_snapshot("quarantine", conform(load.quarantine, "quarantine", wh_plan.DEFAULT_AS_OF))
    return load.facts.select(
        "order_id",
        "source_file",
        "customer_id",
        "restaurant_name",
        "dish_name",
        "payment_method",
        "delivery_status",
        "order_day",
        "quantity",
        "order_total",
    )

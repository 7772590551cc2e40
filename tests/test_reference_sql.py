"""Every job with reference SQL returns the same rows as that SQL, on clean and dirty tables."""

import pytest

from platewise import jobs
from platewise.operators import feed_sql, star_sql
from tests.oracle import duck, rows, same_rows

CASES = {
    "first_arrival_orders": star_sql.FIRST_ARRIVAL_ORDERS_SQL,
    "fact_orders": star_sql.FACT_ORDERS_SQL,
    "dropped_feed_rows": star_sql.DROPPED_FEED_ROWS_SQL,
    "load_batch_reconciliation": star_sql.LOAD_BATCH_RECONCILIATION_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_customer_upsert": star_sql.DIM_CUSTOMER_UPSERT_SQL,
    "assign_customer_keys": star_sql.ASSIGN_CUSTOMER_KEYS_SQL,
    "dimension_counts": star_sql.DIMENSION_COUNTS_SQL,
    "fact_summary": star_sql.FACT_SUMMARY_SQL,
    "post_load_audit": star_sql.POST_LOAD_AUDIT_SQL,
    "restaurant_monthly_revenue": star_sql.RESTAURANT_MONTHLY_REVENUE_SQL,
    "customer_segments": star_sql.CUSTOMER_SEGMENTS_SQL,
    "product_ranking": star_sql.PRODUCT_RANKING_SQL,
    "payment_mix": star_sql.PAYMENT_MIX_SQL,
    "delivery_impact": star_sql.DELIVERY_IMPACT_SQL,
    "customer_lifetime_value": star_sql.CUSTOMER_LIFETIME_VALUE_SQL,
    "weekday_pattern": star_sql.WEEKDAY_PATTERN_SQL,
    "churn_profile": star_sql.CHURN_PROFILE_SQL,
    "city_revenue": star_sql.CITY_REVENUE_SQL,
    "rating_distribution": star_sql.RATING_DISTRIBUTION_SQL,
    "restaurant_delivery_mix": star_sql.RESTAURANT_DELIVERY_MIX_SQL,
    "monthly_cohort_retention": star_sql.MONTHLY_COHORT_RETENTION_SQL,
    "customer_repeat_rate": star_sql.CUSTOMER_REPEAT_RATE_SQL,
    "dim_restaurant": star_sql.DIM_RESTAURANT_SQL,
    "dim_payment_method": star_sql.DIM_PAYMENT_METHOD_SQL,
    "dim_delivery_status": star_sql.DIM_DELIVERY_STATUS_SQL,
    "build_star_schema": star_sql.BUILD_STAR_SCHEMA_SQL,
    "star_orphan_check": star_sql.STAR_ORPHAN_CHECK_SQL,
    "report_revenue_reconciliation": star_sql.REPORT_REVENUE_RECONCILIATION_SQL,
    "write_fact_by_month": star_sql.WRITE_FACT_BY_MONTH_SQL,
    "streaming_first_arrival_orders": star_sql.STREAMING_FIRST_ARRIVAL_ORDERS_SQL,
    "streaming_quality_monitor": feed_sql.STREAMING_QUALITY_MONITOR_SQL,
    "staging_quality": feed_sql.STAGING_QUALITY_SQL,
    "normalize_order_dates": feed_sql.NORMALIZE_ORDER_DATES_SQL,
    "required_field_nulls": feed_sql.REQUIRED_FIELD_NULLS_SQL,
    "duplicate_order_ids": feed_sql.DUPLICATE_ORDER_IDS_SQL,
    "unmatched_lookup_values": feed_sql.UNMATCHED_LOOKUP_VALUES_SQL,
    "column_bound_violations": feed_sql.COLUMN_BOUND_VIOLATIONS_SQL,
    "customer_version_conflicts": feed_sql.CUSTOMER_VERSION_CONFLICTS_SQL,
    "product_category_conflicts": feed_sql.PRODUCT_CATEGORY_CONFLICTS_SQL,
    "late_order_arrivals": feed_sql.LATE_ORDER_ARRIVALS_SQL,
    "order_revisions": feed_sql.ORDER_REVISIONS_SQL,
}

# File-by-file loads: slower (one commit per group of files), checked on the dirty tables.
FILE_BY_FILE = {
    "incremental_warehouse_load": star_sql.INCREMENTAL_WAREHOUSE_LOAD_SQL,
    "incremental_monthly_revenue": star_sql.INCREMENTAL_MONTHLY_REVENUE_SQL,
    "streaming_daily_restaurant_revenue": star_sql.STREAMING_DAILY_RESTAURANT_REVENUE_SQL,
    "streaming_watermarked_revenue": star_sql.STREAMING_WATERMARKED_REVENUE_SQL,
    "streaming_customer_upsert": star_sql.STREAMING_CUSTOMER_UPSERT_SQL,
}

# Reports whose row order is part of the result.
ORDERED = {
    "restaurant_monthly_revenue",
    "customer_segments",
    "product_ranking",
    "payment_mix",
    "delivery_impact",
    "customer_lifetime_value",
    "weekday_pattern",
    "churn_profile",
    "city_revenue",
    "rating_distribution",
    "restaurant_delivery_mix",
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = data_dir / scale
    got = rows(getattr(jobs, name)(spark, str(folder)).collect())
    expected = rows(duck(folder).sql(CASES[name]).fetchall())
    ok, why = same_rows(got, expected)
    assert ok, why
    if name in ORDERED:
        assert got == expected


@pytest.mark.parametrize("name", sorted(FILE_BY_FILE))
def test_file_by_file_job_matches_reference_sql(spark, data_dir, name):
    folder = data_dir / "odd"
    got = rows(getattr(jobs, name)(spark, str(folder)).collect())
    expected = rows(duck(folder).sql(FILE_BY_FILE[name]).fetchall())
    ok, why = same_rows(got, expected)
    assert ok, why

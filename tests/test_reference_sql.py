"""Jobs against reference SQL run in DuckDB over the same landed tables (sf0.01)."""

import os

import pytest

from duck import assert_same_rows, duck_rows
from quayside.plans import jobs
from quayside.plans import reference_sql as ref

CASES = [
    # (job, reference SQL, whether row order is fully defined)
    (jobs.monthly_revenue_job, ref.MONTHLY_REVENUE_SQL, True),
    (jobs.monthly_revenue_from_sources_job, ref.MONTHLY_REVENUE_FROM_SOURCES_SQL, True),
    (jobs.top_products_job, ref.TOP_PRODUCTS_SQL, True),
    (jobs.customer_lifetime_value_job, ref.CUSTOMER_LIFETIME_VALUE_SQL, True),
    (jobs.category_quarterly_revenue_job, ref.CATEGORY_QUARTERLY_REVENUE_SQL, True),
    (jobs.payment_method_analysis_job, ref.PAYMENT_METHOD_ANALYSIS_SQL, True),
    (jobs.store_comparison_job, ref.STORE_COMPARISON_SQL, True),
    (jobs.weekend_vs_weekday_job, ref.WEEKEND_VS_WEEKDAY_SQL, False),
    (jobs.order_total_reconciliation_job, ref.ORDER_TOTAL_RECONCILIATION_SQL, False),
    (jobs.extract_full_job, ref.EXTRACT_FULL_SQL, False),
    (jobs.watermark_lookup_job, ref.WATERMARK_LOOKUP_SQL, False),
    (jobs.extract_incremental_job, ref.EXTRACT_INCREMENTAL_SQL, False),
    (jobs.load_history_job, ref.LOAD_HISTORY_SQL, False),
    (jobs.cdm_rename_job, ref.CDM_RENAME_SQL, False),
    (jobs.surrogate_key_job, ref.SURROGATE_KEY_SQL, False),
    (jobs.drop_columns_job, ref.DROP_COLUMNS_SQL, False),
    (jobs.union_sources_job, ref.UNION_SOURCES_SQL, False),
    (jobs.quarantine_required_job, ref.QUARANTINE_REQUIRED_SQL, False),
    (jobs.quarantine_rules_job, ref.QUARANTINE_RULES_SQL, False),
    (jobs.duplicate_item_lines_job, ref.DUPLICATE_ITEM_LINES_SQL, False),
    (jobs.orphan_foreign_keys_job, ref.ORPHAN_FOREIGN_KEYS_SQL, False),
    (jobs.quarantine_counts_job, ref.QUARANTINE_COUNTS_SQL, False),
    (jobs.scd2_version_counts_job, ref.SCD2_VERSION_COUNTS_SQL, False),
    (jobs.table_row_counts_job, ref.TABLE_ROW_COUNTS_SQL, False),
    (jobs.fact_orders_job, ref.FACT_ORDERS_SQL, False),
    (jobs.dim_customer_job, ref.DIM_CUSTOMER_SQL, False),
    (jobs.dim_product_job, ref.DIM_PRODUCT_SQL, False),
    (jobs.dim_product_category_job, ref.DIM_PRODUCT_CATEGORY_SQL, False),
    (jobs.silver_product_categories_job, ref.SILVER_PRODUCT_CATEGORIES_SQL, False),
    (jobs.publish_gold_job, ref.PUBLISH_GOLD_SQL, False),
    (jobs.expectation_report_job, ref.EXPECTATION_REPORT_SQL, False),
    (jobs.scd2_key_history_job, ref.SCD2_KEY_HISTORY_SQL, True),
    (jobs.customer_version_as_of_job, ref.CUSTOMER_VERSION_AS_OF_SQL, False),
    (jobs.silver_customers_job, ref.SILVER_CUSTOMERS_SQL, False),
    (jobs.silver_products_job, ref.SILVER_PRODUCTS_SQL, False),
    (jobs.silver_orders_job, ref.SILVER_ORDERS_SQL, False),
    (jobs.silver_order_items_job, ref.SILVER_ORDER_ITEMS_SQL, False),
    (jobs.ingest_by_config_job, ref.INGEST_BY_CONFIG_SQL, False),
    (jobs.archive_snapshot_job, ref.ARCHIVE_SNAPSHOT_SQL, False),
    (jobs.late_arriving_lines_job, ref.LATE_ARRIVING_LINES_SQL, False),
    (jobs.top_products_approx_job, ref.TOP_PRODUCTS_APPROX_SQL, True),
    (jobs.category_tree_job, ref.CATEGORY_TREE_SQL, False),
    (jobs.foreign_keys_job, ref.FOREIGN_KEYS_SQL, False),
    (jobs.normalize_discount_job, ref.NORMALIZE_DISCOUNT_SQL, False),
    (jobs.cast_columns_job, ref.CAST_COLUMNS_SQL, False),
    (jobs.audit_columns_job, ref.AUDIT_COLUMNS_SQL, False),
    (jobs.bronze_roundtrip_job, ref.BRONZE_ROUNDTRIP_SQL, False),
    (jobs.table_overwrite_job, ref.TABLE_OVERWRITE_SQL, False),
    (jobs.current_clean_rows_job, ref.CURRENT_CLEAN_ROWS_SQL, False),
    (jobs.expect_or_drop_job, ref.EXPECT_OR_DROP_SQL, False),
    (jobs.expect_warn_job, ref.EXPECT_WARN_SQL, False),
    (jobs.refresh_rerun_after_failure_job, ref.REFRESH_RERUN_AFTER_FAILURE_SQL, False),
    (jobs.silver_product_reviews_job, ref.SILVER_PRODUCT_REVIEWS_SQL, False),
    (jobs.product_rating_summary_job, ref.PRODUCT_RATING_SUMMARY_SQL, False),
    (jobs.quarantine_summary_job, ref.QUARANTINE_SUMMARY_SQL, False),
    (jobs.load_log_append_job, ref.LOAD_LOG_APPEND_SQL, False),
    (jobs.products_bought_together_job, ref.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (jobs.revenue_by_state_when_ordered_job, ref.REVENUE_BY_STATE_WHEN_ORDERED_SQL, False),
    (jobs.cross_store_customers_job, ref.CROSS_STORE_CUSTOMERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql, ordered, folder):
    """At sf0.01 and on the small copy with NULLs, repeated rows and repeated keys."""
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables in this data folder")
    result = job(spark, data_dir)
    cols, want = duck_rows(data_dir, sql)
    assert result.columns == cols
    assert_same_rows(result.collect(), want, ordered=ordered)

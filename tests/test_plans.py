"""Plan shape of the reports: pruned scans, no Python, no Cartesian products."""

import os

import pytest

from quayside.plans import jobs

REPORTS = [jobs.monthly_revenue_job, jobs.top_products_job, jobs.customer_lifetime_value_job,
           jobs.category_quarterly_revenue_job, jobs.payment_method_analysis_job,
           jobs.store_comparison_job, jobs.weekend_vs_weekday_job,
           jobs.monthly_revenue_from_sources_job, jobs.orphan_foreign_keys_job,
           jobs.expectation_report_job, jobs.duplicate_item_lines_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_monthly_revenue_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(jobs.monthly_revenue_job(spark, os.path.join(data_root, "sf0.001")))
    items_scan = [line for line in plan.splitlines() if "a_order_items.parquet" in line][0]
    assert "UnitPrice" not in items_scan and "Discount" not in items_scan
    assert "customers" not in plan and "products" not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.dedup_latest_job(spark, os.path.join(data_root, "sf0.001")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    assert partial >= 0


def test_top_k_per_store_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_products_approx_job(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_join_over_stored_silver_does_not_shuffle(spark, data_root):
    from quayside.plans import gold as G, silver as S
    from quayside.session import utc
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = jobs.two_day_silver(spark, os.path.join(data_root, "sf0.001"),
                                 ["orders", "order_items"], "plan-fact")
        silver = S.SilverTables.stored(wh)
        plan = _plan(G.fact_orders(silver.order_items, silver.orders, utc(2026, 1, 1, 3)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert plan.count("Bucketed: true") == 2


def test_type2_merge_reads_only_current_rows(spark, data_root):
    from quayside.operators.merge import merge_scd2_current
    from quayside.plans import silver as S
    from quayside.session import utc
    from quayside.sources.store import SourceSystem
    d = os.path.join(data_root, "sf0.001")
    wh = jobs.two_day_silver(spark, d, ["customers"], "plan-merge")
    batch = S.customers_batch(SourceSystem(spark, d).entity("customers"))
    plan = _plan(merge_scd2_current(S.current_rows(wh, "customers"), batch, "customer_key",
                                    S.CUSTOMER_TRACKED, utc(2027, 1, 1)))
    assert "PartitionFilters: [isnotnull(version_state" in plan
    assert "(version_state#" in plan and "= current)" in plan

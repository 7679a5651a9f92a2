"""Approximate reports stay inside their stated error bounds (sf0.01)."""

import math
import os

from pyspark.sql import functions as F

from quayside.plans import analytics, jobs, monitoring


def test_monthly_order_counts_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {(r.year, r.month_name): r for r in jobs.monthly_orders_approx_job(spark, d).collect()}
    exact = {(r.year, r.month_name): r for r in jobs.monthly_revenue_job(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k].total_revenue == e.total_revenue
        assert abs(approx[k].total_orders - e.total_orders) <= 0.05 * e.total_orders


def test_percentiles_are_order_totals_within_one_percent_of_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    orders = jobs.first_load_silver(spark, d).orders.filter(~F.col("is_quarantined"))
    got = {r.datasource: r for r in monitoring.order_value_percentiles(orders).collect()}
    for ds, row in got.items():
        values = sorted(r[0] for r in orders.filter(F.col("datasource") == ds)
                        .select("TotalAmount").collect())
        n = len(values)
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_products_by_lines_are_exact_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    gold = jobs.first_load_gold(spark, d)
    top = analytics.top_products_by_lines(gold).collect()
    exact = {(r.datasource, r.FK_ProductKey): r["count"] for r in
             gold.fact_orders.groupBy("datasource", "FK_ProductKey").count().collect()}
    assert all(exact[(r.datasource, r.product_key)] == r.lines for r in top)
    assert len({r.datasource for r in top}) == 2 and len(top) == 20

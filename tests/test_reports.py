"""Quarantine lists and the parts of a type-2 history, against laws they must keep."""

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_list_has_every_quarantined_row_and_its_faults(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables in this data folder")
    listed = jobs.quarantine_review_list_job(spark, data_dir).cache()
    assert listed.filter("faulty_columns = ''").count() == 0
    counted = {(r.table_name, r.datasource): r["count"]
               for r in listed.groupBy("table_name", "datasource").count().collect()}
    summary = jobs.quarantine_summary_job(spark, data_dir).filter("quarantined_rows > 0")
    assert counted == {(r.table_name, r.datasource): r.quarantined_rows for r in summary.collect()}


def test_repeated_run_keeps_every_expired_version(spark, data_root):
    parts = jobs.silver_history_partitions_job(spark, os.path.join(data_root, "sf0.001")).cache()
    assert parts.filter("lost_rows <> 0").count() == 0
    assert parts.filter(F.col("expired_at").isNull()).count() == 2
    assert parts.filter(F.col("expired_at").isNotNull()).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_and_all_revenue_have_an_outcome(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables in this data folder")
    rows = jobs.revenue_trace_job(spark, data_dir).collect()
    for store, table, amount in (("store-a", "a_order_items", "LineTotal"), ("store-b", "b_order_details", "Amount")):
        source = spark.read.parquet(f"{data_dir}/{table}.parquet").agg(F.count(F.lit(1)), F.sum(amount)).first()
        own = [r for r in rows if r.datasource == store]
        assert (sum(r.line_rows for r in own), sum(r.amount for r in own)) == tuple(source)
    counted = sum(r.amount for r in rows if r.outcome in ("reported", "repeated"))
    assert counted == jobs.monthly_revenue_job(spark, data_dir).agg(F.sum("total_revenue")).first()[0]
    assert {"reported", "repeated", "order_missing", "line_quarantined"} <= {r.outcome for r in rows}

"""Laws: incremental results equal full rebuilds; results do not depend on partitioning."""

import os
from datetime import date

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from quayside.operators.dedup import dedup_latest
from quayside.operators.merge import merge_insert_only, merge_scd2
from quayside.plans import gold as G, jobs, silver as S
from quayside.session import utc


def _rows(df, drop=()):
    return sorted(repr(tuple(r)) for r in df.drop(*drop).collect())


def test_incremental_fact_equals_full_rebuild_from_two_run_silver(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    grown = jobs.fact_orders_incremental_job(spark, d)
    wh = jobs.two_day_silver(spark, d, ["orders", "order_items"], "law-fact")
    full = G.fact_orders(S.stored_table(wh, "order_items"), S.stored_table(wh, "orders"),
                         utc(2026, 1, 1, 3))
    assert _rows(grown, ["refreshed_at"]) == _rows(full, ["refreshed_at"])
    stamps = {r[0] for r in grown.select("refreshed_at").distinct().collect()}
    assert len(stamps) == 2  # rows added by each refresh keep their own time


keys = st.sampled_from(["k1", "k2", "k3", None])
days = st.one_of(st.none(), st.dates(min_value=date(2024, 1, 1), max_value=date(2024, 1, 5)))
values = st.sampled_from(["a", "b", None])
rows = st.lists(st.tuples(keys, days, values, values), min_size=0, max_size=25)
SCHEMA = "key string, d date, city string, phone string"


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(min_value=1, max_value=5))
def test_dedup_does_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA)
    one = dedup_latest(df.coalesce(1), ["key"], "d")
    many = dedup_latest(df.repartition(parts), ["key"], "d")
    assert _rows(one) == _rows(many)
    assert one.count() == df.select("key").distinct().count()


@settings(max_examples=10, deadline=None)
@given(rows, rows)
def test_merges_replay_cleanly_and_keep_one_current_row(spark, first, second):
    def batch(data):
        df = spark.createDataFrame(data, SCHEMA).filter(F.col("key").isNotNull())
        return dedup_latest(df, ["key"], "d").drop("d")

    history = merge_scd2(None, batch(first), "key", ["city", "phone"], utc(2025, 1, 1))
    history = merge_scd2(history, batch(second), "key", ["city", "phone"], utc(2025, 2, 1))
    history = history.checkpoint()
    again = merge_scd2(history, batch(second), "key", ["city", "phone"], utc(2025, 3, 1))
    assert _rows(again) == _rows(history)
    per_key = history.groupBy("key").agg(F.count_if("is_current").alias("n")).collect()
    assert all(r.n == 1 for r in per_key)

    target = spark.createDataFrame(first, SCHEMA)
    inserted = merge_insert_only(target, spark.createDataFrame(second, SCHEMA), ["key"])
    known = {r[0] for r in first if r[0] is not None}
    assert all(r.key not in known for r in inserted.collect())


@settings(max_examples=8, deadline=None)
@given(rows, rows, rows)
def test_expired_versions_never_change(spark, first, second, third):
    def batch(data):
        df = spark.createDataFrame(data, SCHEMA).filter(F.col("key").isNotNull())
        return dedup_latest(df, ["key"], "d").drop("d")

    history = None
    expired_so_far = set()
    for i, data in enumerate([first, second, third]):
        history = merge_scd2(history, batch(data), "key", ["city", "phone"],
                             utc(2025, 1 + i, 1)).checkpoint()
        expired = set(_rows(history.filter("NOT is_current")))
        assert expired_so_far <= expired
        expired_so_far = expired

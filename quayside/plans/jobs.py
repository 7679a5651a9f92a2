"""Runnable jobs: each takes ``(spark, source_dir)`` and returns its result DataFrame.

``source_dir`` holds the landed store tables (``a_customers.parquet`` ...), the
review feed (``review_landing.parquet``) and the load log (``load_log.parquet``).
Jobs that keep state write under a fresh folder below the session's
``spark.checkpoint.dir`` (see :mod:`quayside.session`).

Run clocks are fixed per job so results are reproducible: a first load runs at
2026-01-01 02:00 UTC with gold at 03:00; a two-day refresh runs at 2025-01-01 and
2026-01-01 02:00 UTC, the first day seeing rows dated up to 2025-01-01.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import conform, quality
from quayside.model import (
    CUSTOMER_INFO_TO_CDM, ORDER_DETAILS_TO_CDM, ORDER_LOG_TO_CDM, SILVER_TABLES, STORE_A,
    STORE_B)
from quayside.operators.bitemporal import two_time_history
from quayside.operators.compare import compared
from quayside.operators.dedup import dedup_earliest, dedup_latest, deduplicate
from quayside.operators.merge import scd2_replay, version_as_of
from quayside.plans import (
    activity, analytics, demand, gold as G, maintenance, monitoring, persons, refresh, silver as S)
from quayside.session import new_work_folder, utc
from quayside.sources import extract, ingest, load_log as LL
from quayside.sources.store import SourceSystem, read_landed
from quayside.warehouse import Warehouse

FIRST_LOAD_TS = utc(2026, 1, 1, 2)
FIRST_LOAD_GOLD_TS = utc(2026, 1, 1, 3)
DAY1_TS = utc(2025, 1, 1, 2)
DAY2_TS = utc(2026, 1, 1, 2)
DAY_BOUNDARY = date(2025, 1, 1)
FORECAST_DATE = date(2025, 11, 3)


def _sources(spark: SparkSession, source_dir: str) -> SourceSystem:
    return SourceSystem(spark, source_dir)


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review feed as bronze holds it: all text, empty text as NULL."""
    return S.reviews_from_landing_table(read_landed(spark, source_dir, "review_landing"))


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_folder(spark, purpose))


# ---- first-load silver and gold (lazy, nothing written) --------------------------------
def first_load_silver(spark: SparkSession, source_dir: str) -> S.SilverTables:
    batches = refresh.source_batches(_sources(spark, source_dir),
                                     lambda: _reviews(spark, source_dir))
    return S.first_load_silver(batches, FIRST_LOAD_TS)


def first_load_gold(spark: SparkSession, source_dir: str) -> G.Gold:
    return G.build_gold(first_load_silver(spark, source_dir), FIRST_LOAD_GOLD_TS)


# ---- business queries ------------------------------------------------------------------
def monthly_revenue_job(spark, source_dir):
    return analytics.monthly_revenue(first_load_gold(spark, source_dir))


def top_products_job(spark, source_dir):
    return analytics.top_products(first_load_gold(spark, source_dir))


def customer_lifetime_value_job(spark, source_dir):
    return analytics.customer_lifetime_value(first_load_gold(spark, source_dir))


def category_quarterly_revenue_job(spark, source_dir):
    return analytics.category_quarterly_revenue(first_load_gold(spark, source_dir))


def payment_method_analysis_job(spark, source_dir):
    return analytics.payment_method_analysis(first_load_gold(spark, source_dir))


def store_comparison_job(spark, source_dir):
    return analytics.store_comparison(first_load_gold(spark, source_dir))


def weekend_vs_weekday_job(spark, source_dir):
    return analytics.weekend_vs_weekday(first_load_gold(spark, source_dir))


def monthly_orders_approx_job(spark, source_dir):
    return analytics.monthly_orders_approx(first_load_gold(spark, source_dir))


def top_products_approx_job(spark, source_dir):
    return analytics.top_products_by_lines(first_load_gold(spark, source_dir))


def order_total_reconciliation_job(spark, source_dir):
    return analytics.order_total_reconciliation(first_load_gold(spark, source_dir))


def products_bought_together_job(spark, source_dir):
    return analytics.products_bought_together(first_load_gold(spark, source_dir))


def revenue_by_state_when_ordered_job(spark, source_dir):
    return analytics.revenue_by_state_when_ordered(
        first_load_gold(spark, source_dir),
        S.customer_versions(_sources(spark, source_dir).entity("customers")))


def cross_store_customers_job(spark, source_dir):
    return analytics.cross_store_customers(
        S.customer_versions(_sources(spark, source_dir).entity("customers")), STORE_A, STORE_B)


def order_value_percentiles_job(spark, source_dir):
    return monitoring.order_value_percentiles(first_load_silver(spark, source_dir).orders)


def monthly_revenue_from_sources_job(spark, source_dir):
    """Monthly revenue straight from raw orders and lines, in one job."""
    src = _sources(spark, source_dir)
    orders = conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.orders"), STORE_A),
        conform.tag_source(conform.cdm_rename(src.read(STORE_B, "dbo.order_log"),
                                              ORDER_LOG_TO_CDM), STORE_B)])
    orders = dedup_latest(orders, ["datasource", "OrderID"], "ModifiedDate")
    orders = orders.filter(~(quality.is_blank("OrderID") | quality.is_blank("CustomerID")
                             | quality.is_blank("OrderDate")))
    lines = conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.order_items"), STORE_A),
        conform.tag_source(conform.cdm_rename(src.read(STORE_B, "dbo.order_details"),
                                              ORDER_DETAILS_TO_CDM), STORE_B)])
    lines = lines.filter(~(quality.is_blank("OrderItemID") | quality.is_blank("OrderID")
                           | quality.is_blank("ProductID") | quality.is_blank("Quantity"))
                         & (F.col("Quantity") > 0))
    joined = lines.select("datasource", "OrderID", "LineTotal").join(
        orders.select("datasource", "OrderID", "OrderDate"), ["datasource", "OrderID"])
    in_range = joined.filter(F.col("OrderDate").between(F.lit(G.CALENDAR_START),
                                                        F.lit(G.CALENDAR_END)))
    agg = in_range.groupBy(F.year("OrderDate").alias("year"),
                           F.month("OrderDate").alias("month_number"),
                           F.date_format("OrderDate", "MMMM").alias("month_name")).agg(
        F.count_distinct("datasource", "OrderID").alias("total_orders"),
        analytics.revenue().alias("total_revenue"))
    return agg.orderBy("year", "month_number").select(
        "year", "month_name", "total_orders", "total_revenue")


# ---- silver tables ------------------------------------------------------------------------
def two_day_silver(spark, source_dir, entities, purpose) -> Warehouse:
    """A fresh warehouse holding the silver ``entities`` after the two daily runs."""
    wh = _warehouse(spark, purpose)
    reviews = _reviews(spark, source_dir) if "product_reviews" in entities else None
    refresh.apply_two_runs(wh, _sources(spark, source_dir), reviews, DAY1_TS, DAY2_TS,
                           DAY_BOUNDARY, entities)
    return wh


def silver_customers_job(spark, source_dir):
    wh = two_day_silver(spark, source_dir, ["customers"], "silver-customers")
    return S.stored_table(wh, "customers")


def silver_products_job(spark, source_dir):
    wh = two_day_silver(spark, source_dir, ["products"], "silver-products")
    return S.stored_table(wh, "products")


def silver_orders_job(spark, source_dir):
    return two_day_silver(spark, source_dir, ["orders"], "silver-orders") \
        .table(S.SILVER, "orders")


def silver_order_items_job(spark, source_dir):
    return two_day_silver(spark, source_dir, ["order_items"], "silver-order-items") \
        .table(S.SILVER, "order_items")


def silver_product_categories_job(spark, source_dir):
    return two_day_silver(spark, source_dir, ["product_categories"], "silver-categories") \
        .table(S.SILVER, "product_categories")


def silver_product_reviews_job(spark, source_dir):
    wh = _warehouse(spark, "silver-reviews")
    S.run_silver(wh, S.SilverBatches(product_reviews=_reviews(spark, source_dir)),
                 FIRST_LOAD_TS)
    return wh.table(S.SILVER, "product_reviews")


def table_row_counts_job(spark, source_dir):
    wh = two_day_silver(spark, source_dir, list(SILVER_TABLES), "row-counts")
    return monitoring.table_row_counts({t: S.stored_table(wh, t) for t in SILVER_TABLES})


def quarantine_counts_job(spark, source_dir):
    wh = two_day_silver(spark, source_dir, ["customers"], "quarantine-counts")
    return monitoring.quarantine_counts(S.stored_table(wh, "customers"))


def scd2_version_counts_job(spark, source_dir):
    wh = two_day_silver(spark, source_dir, ["customers"], "version-counts")
    return monitoring.version_counts(S.stored_table(wh, "customers"))


def scd2_key_history_job(spark, source_dir, prefix: str = "A-CU-000000000"):
    wh = two_day_silver(spark, source_dir, ["customers"], "key-history")
    return monitoring.key_history(S.stored_table(wh, "customers"), prefix)


def customer_version_as_of_job(spark, source_dir, as_of=utc(2026, 1, 1, 1)):
    wh = two_day_silver(spark, source_dir, ["customers"], "customer-as-of")
    return monitoring.customer_as_of(version_as_of(S.stored_table(wh, "customers"), as_of))


def silver_history_partitions_job(spark, source_dir):
    """Versions per run after two days, the second one repeated when the source had moved on."""
    wh, src = _warehouse(spark, "history-partitions"), _sources(spark, source_dir)
    entities = ["customers", "products"]
    runs = [(src.at(DAY_BOUNDARY), None, DAY1_TS), (src.at(date(2025, 7, 1)), DAY_BOUNDARY, DAY2_TS),
            (src.at(None), DAY_BOUNDARY, DAY2_TS)]
    for seen, since, run_ts in runs:
        for name in entities:
            if wh.exists(S.SILVER, name):
                wh.replace(ingest.AUDIT, f"{name}_expired",
                           S.stored_table(wh, name).filter(~F.col("is_current")))
        S.run_silver(wh, refresh.source_batches(seen, None, since, entities), run_ts)
    customers, products = [
        monitoring.history_parts(name, S.stored_table(wh, name),
                                 wh.table(ingest.AUDIT, f"{name}_expired")) for name in entities]
    return customers.unionByName(products)


# ---- gold tables ----------------------------------------------------------------------------
def _publish_one(spark, source_dir, name):
    wh = _warehouse(spark, f"gold-{name}")
    silver = first_load_silver(spark, source_dir)
    G.publish_table(wh, name, G.gold_inputs(silver, FIRST_LOAD_GOLD_TS)[name],
                    G.GOLD_RULES[name], FIRST_LOAD_GOLD_TS)
    return wh.table(G.GOLD, name)


def dim_customer_job(spark, source_dir):
    return _publish_one(spark, source_dir, "dim_customer")


def dim_product_job(spark, source_dir):
    return _publish_one(spark, source_dir, "dim_product")


def dim_product_category_job(spark, source_dir):
    return _publish_one(spark, source_dir, "dim_product_category")


def fact_orders_job(spark, source_dir):
    return _publish_one(spark, source_dir, "fact_orders")


def publish_gold_job(spark, source_dir):
    wh = _warehouse(spark, "publish-gold")
    return G.publish_gold(wh, first_load_silver(spark, source_dir), FIRST_LOAD_GOLD_TS)


def expectation_report_job(spark, source_dir):
    return G.expectation_report(first_load_silver(spark, source_dir), FIRST_LOAD_GOLD_TS)


def fact_orders_incremental_job(spark, source_dir):
    wh = _warehouse(spark, "fact-incremental")
    src, reviews = _sources(spark, source_dir), None
    entities = ["orders", "order_items"]
    S.run_silver(wh, refresh.source_batches(src.at(DAY_BOUNDARY), reviews, None, entities),
                 DAY1_TS)
    refresh.grow_fact_orders(wh, S.SilverTables.stored(wh), utc(2025, 1, 1, 3))
    S.run_silver(wh, refresh.source_batches(src.at(None), reviews, DAY_BOUNDARY, entities),
                 DAY2_TS)
    refresh.grow_fact_orders(wh, S.SilverTables.stored(wh), utc(2026, 1, 1, 3))
    return wh.table(G.GOLD, "fact_orders")


# ---- conforming operators on one landed table ------------------------------------------------
def cdm_rename_job(spark, source_dir):
    mapping = {**CUSTOMER_INFO_TO_CDM, "Fax": "FaxNumber"}
    return conform.cdm_rename(_sources(spark, source_dir).read(STORE_B, "dbo.customer_info"),
                              mapping)


def surrogate_key_job(spark, source_dir):
    src = _sources(spark, source_dir)
    orders = conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.orders").select("OrderID"), STORE_A),
        conform.tag_source(src.read(STORE_B, "dbo.order_log")
                           .select(F.col("OrdID").alias("OrderID")), STORE_B)])
    return orders.withColumn("order_key", conform.entity_key("OrderID"))


def standardize_strings_job(spark, source_dir):
    return conform.standardize_strings(_sources(spark, source_dir).read(STORE_A, "dbo.customers"),
                                       ["FirstName", "LastName", "City", "Nickname"])


def quarantine_required_job(spark, source_dir):
    return quality.quarantine_required(read_landed(spark, source_dir, "review_landing"),
                                       ["ReviewID", "ProductID", "CustomerID", "Rating"])


def quarantine_rules_job(spark, source_dir):
    products = _sources(spark, source_dir).read(STORE_A, "dbo.products")
    flagged = quality.quarantine_required(products, ["ProductID", "ProductName", "Price"])
    return quality.quarantine_rules(flagged, F.col("Price") <= 0)


def drop_columns_job(spark, source_dir):
    customers = _sources(spark, source_dir).read(STORE_A, "dbo.customers")
    return customers.select(conform.columns_without(customers, {"Email", "Phone", "Secret"}))


def dedup_latest_job(spark, source_dir):
    return dedup_latest(_sources(spark, source_dir).read(STORE_A, "dbo.orders"),
                        ["OrderID"], "ModifiedDate")


def dedup_earliest_job(spark, source_dir):
    return dedup_earliest(_sources(spark, source_dir).read(STORE_B, "dbo.order_log"),
                          ["OrdID"], "UpdateDt")


def union_sources_job(spark, source_dir):
    src = _sources(spark, source_dir)
    return conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.customers"), STORE_A),
        conform.tag_source(conform.cdm_rename(src.read(STORE_B, "dbo.customer_info"),
                                              CUSTOMER_INFO_TO_CDM), STORE_B)])


# ---- ingestion ----------------------------------------------------------------------------------
def extract_full_job(spark, source_dir):
    return extract.extract_full(_sources(spark, source_dir).read(STORE_A, "dbo.order_items"),
                                STORE_A)


INCREMENTAL_SPECS = [
    (STORE_A, "dbo.customers"), (STORE_A, "dbo.products"), (STORE_A, "dbo.orders"),
    (STORE_A, "dbo.order_items"), (STORE_B, "dbo.customer_info"),
    (STORE_B, "dbo.product_catalog"), (STORE_B, "dbo.order_log"),
    (STORE_B, "dbo.order_details")]


def watermark_lookup_job(spark, source_dir):
    specs = spark.createDataFrame(INCREMENTAL_SPECS, "datasource string, tablename string")
    return LL.watermark_lookup(read_landed(spark, source_dir, "load_log"), specs)


def extract_incremental_job(spark, source_dir):
    since = LL.since_date(read_landed(spark, source_dir, "load_log"), STORE_B, "dbo.order_log")
    return extract.extract_incremental(_sources(spark, source_dir).read(STORE_B, "dbo.order_log"),
                                       STORE_B, "UpdateDt", since)


def load_history_job(spark, source_dir):
    return LL.load_history(read_landed(spark, source_dir, "load_log"))


def _warehouse_with_log(spark, source_dir, purpose) -> Warehouse:
    """A warehouse whose stored load log starts as the landed log."""
    wh = _warehouse(spark, purpose)
    log = read_landed(spark, source_dir, "load_log")
    wh.replace(ingest.AUDIT, "load_log", log.withColumn(
        "numberofrowscopied", F.col("numberofrowscopied").cast("bigint")))
    return wh


def _log_rows(wh: Warehouse) -> DataFrame:
    """The stored load log with its row counts as the landed log has them (``int``)."""
    return wh.table(ingest.AUDIT, "load_log").withColumn(
        "numberofrowscopied", F.col("numberofrowscopied").cast("int"))


def ingest_by_config_job(spark, source_dir):
    wh = _warehouse_with_log(spark, source_dir, "ingest")
    new_rows = ingest.ingest_by_config(wh, _sources(spark, source_dir),
                                       ingest.read_load_config(spark), FIRST_LOAD_TS)
    ids = new_rows.select("id")
    return _log_rows(wh).join(ids, "id", "left_semi")


def load_log_append_job(spark, source_dir):
    wh = _warehouse_with_log(spark, source_dir, "load-log-append")
    config = ingest.read_load_config(spark).filter(
        ((F.col("datasource") == STORE_A) & (F.col("tablename") == "dbo.orders"))
        | ((F.col("datasource") == STORE_B) & (F.col("tablename") == "dbo.order_details")))
    ingest.ingest_by_config(wh, _sources(spark, source_dir), config, FIRST_LOAD_TS)
    return _log_rows(wh)


def archive_snapshot_job(spark, source_dir):
    """Three extracts of store A customers on one day; the archive after the third."""
    wh = _warehouse(spark, "archive")
    table = _sources(spark, source_dir).read(STORE_A, "dbo.customers")
    runs = [(utc(2026, 1, 1, 1), date(2025, 12, 1)), (utc(2026, 1, 1, 2), date(2025, 12, 15)),
            (utc(2026, 1, 1, 3), date(2025, 12, 20))]
    for run_ts, since in runs:
        ingest.archive_snapshot(wh, "store_a__customers", run_ts)
        ingest.write_bronze(wh, "store_a__customers",
                            extract.extract_incremental(table, STORE_A, "ModifiedDate", since))
    return wh.table(ingest.BRONZE, "store_a__customers_archive")


def _counts(wh: Warehouse, layer: str, names) -> DataFrame:
    return monitoring.table_row_counts({n: wh.table(layer, n) for n in names})


def refresh_end_to_end_job(spark, source_dir):
    wh = _warehouse(spark, "refresh")
    src, reviews = _sources(spark, source_dir), _reviews(spark, source_dir)
    refresh.refresh_day(wh, src.at(DAY_BOUNDARY), reviews, DAY1_TS, utc(2025, 1, 1, 2, 30))
    refresh.refresh_day(wh, src.at(None), reviews, DAY2_TS, utc(2026, 1, 1, 2, 30))
    return _counts(wh, S.SILVER, SILVER_TABLES) \
        .unionByName(_counts(wh, G.GOLD, ["dim_customer", "dim_product",
                                          "dim_product_category", "dim_date", "fact_orders"])) \
        .unionByName(_counts(wh, ingest.AUDIT, ["load_log"]))


REBUILD_RUNS = {date(2025, 1, 1): utc(2025, 1, 1, 2), date(2025, 7, 1): utc(2025, 7, 1, 2),
                None: utc(2026, 1, 1, 2)}


def silver_rebuild_from_archive_job(spark, source_dir):
    """How silver rebuilt from the archived extracts differs from the silver that was lost."""
    wh, rebuilt = _warehouse(spark, "archived"), _warehouse(spark, "rebuilt")
    config = ingest.read_load_config(spark)
    for seen_until, run_ts in REBUILD_RUNS.items():
        ingest.ingest_by_config(wh, _sources(spark, source_dir).at(seen_until), config, run_ts)
        S.run_silver(wh, refresh.bronze_batches(wh, config), run_ts)
    refresh.rebuild_silver(wh, rebuilt, config)
    names = [n for n in SILVER_TABLES if n != "product_reviews"]  # reviews are not archived
    return reduce(DataFrame.unionByName, [
        compared(S.stored_table(rebuilt, n), S.stored_table(wh, n)).select(
            F.lit(n).alias("table_name"), "row_count", "differing_rows") for n in names])


def active_customers_job(spark, source_dir):
    """Orders and buying customers of the week, month, quarter and year up to every day."""
    wh = _warehouse(spark, "activity")
    wh.replace(G.GOLD, "daily_activity", activity.daily_activity(
        first_load_gold(spark, source_dir).fact_orders))
    return activity.activity_of_periods(wh.table(G.GOLD, "daily_activity"), G.CALENDAR_START,
                                        G.CALENDAR_END, [7, 30, 90, 365])


def single_customer_view_job(spark, source_dir):
    """One row per person, across both stores, with their orders and revenue."""
    wh = _warehouse(spark, "persons")
    wh.replace(G.GOLD, "customer_person", persons.person_of_customers(
        S.customer_versions(_sources(spark, source_dir).entity("customers"))))
    return persons.person_totals(wh.table(G.GOLD, "customer_person"),
                                 first_load_gold(spark, source_dir).fact_orders)


def demand_forecast_job(spark, source_dir):
    """Units that each product will sell in the eight weeks from 2025-11-03, beside those it sold."""
    silver = first_load_silver(spark, source_dir)
    fact = G.fact_orders(silver.order_items, silver.orders, FIRST_LOAD_GOLD_TS, ("src_insert_date",))
    wh = _warehouse(spark, "demand")
    wh.replace(G.GOLD, "product_demand", demand.units_by_window(fact, FORECAST_DATE))
    return demand.forecast(wh.table(G.GOLD, "product_demand"))


def customer_history_two_times_job(spark, source_dir):
    """Customer versions by source date and by load date.

    The sources keep no load dates. A version counts as loaded a day after its source date, and
    one dated to the first five days of a month, when offices hand in old forms, after 60 days.
    """
    versions = S.customer_versions(_sources(spark, source_dir).entity("customers"))
    delay = F.when(F.dayofmonth("ModifiedDate") <= 5, 60).otherwise(1)
    versions = deduplicate(versions, ["customer_key", "ModifiedDate"], "CreatedDate").withColumn(
        "loaded", F.date_add("ModifiedDate", delay))
    return two_time_history(versions, "customer_key", "ModifiedDate", "loaded").select(
        "customer_key", "valid_from", "valid_to", "known_from", "known_to", *S.CUSTOMER_TRACKED)


def revenue_trace_job(spark, source_dir):
    """The outcome of every source order line after a first load."""
    silver = first_load_silver(spark, source_dir)
    return monitoring.revenue_trace(silver.order_items, silver.orders, G.CALENDAR_START, G.CALENDAR_END)


def load_volume_alerts_job(spark, source_dir):
    """Missing and unusually small or large loads in the whole load log."""
    return LL.load_volume_alerts(read_landed(spark, source_dir, "load_log"),
                                 ingest.read_load_config(spark))


def unreferenced_folders_job(spark, source_dir):
    """The folders that a two-day refresh left behind."""
    wh = _warehouse(spark, "refresh")
    src, reviews = _sources(spark, source_dir), _reviews(spark, source_dir)
    refresh.refresh_day(wh, src.at(DAY_BOUNDARY), reviews, DAY1_TS, utc(2025, 1, 1, 2, 30))
    refresh.refresh_day(wh, src.at(None), reviews, DAY2_TS, utc(2026, 1, 1, 2, 30))
    return maintenance.unreferenced_folders(wh, datetime.now(timezone.utc))


def refresh_rerun_after_failure_job(spark, source_dir):
    wh = _warehouse(spark, "refresh-rerun")
    src, reviews = _sources(spark, source_dir), _reviews(spark, source_dir)
    refresh.refresh_day(wh, src.at(DAY_BOUNDARY), reviews, DAY1_TS, utc(2025, 1, 1, 2, 30))
    refresh.refresh_day(wh, src.at(None), reviews, DAY2_TS, utc(2026, 1, 1, 2, 30),
                        stop_after_bronze=True)
    refresh.refresh_day(wh, src.at(None), reviews, DAY2_TS, utc(2026, 1, 1, 2, 30))
    return _counts(wh, S.SILVER, SILVER_TABLES)


def daily_refresh_replay_job(spark, source_dir, first_night=date(2024, 1, 2),
                             last_night=date(2026, 1, 1)):
    wh = _warehouse(spark, "nightly-backfill")
    src = _sources(spark, source_dir)
    silver = refresh.nightly_backfill(src, _reviews(spark, source_dir), first_night,
                                      last_night)
    for name, table in silver.as_dict().items():
        if name in ("customers", "products"):
            S.write_history(wh, name, table,
                            expired_label=f"expired-through-{last_night:%Y%m%d}")
        elif name in S.BUCKETS:
            wh.append(S.SILVER, name, table, **S.BUCKETS[name])
        else:
            wh.replace(S.SILVER, name, table)
    wh.replace(ingest.AUDIT, "load_log", refresh.nightly_load_log(src, first_night, last_night))
    return _counts(wh, S.SILVER, SILVER_TABLES)


# ---- history replays ----------------------------------------------------------------------------
def _replay_by_date(batch: DataFrame, key: str, tracked) -> DataFrame:
    run = F.timestamp_seconds(F.unix_date(F.col("batch_date")).cast("bigint") * 86400
                              + F.lit(23 * 3600))
    return scd2_replay(batch.withColumn("run_ts", run), key, tracked, "batch_date", "run_ts")


def scd2_replay_customers_job(spark, source_dir):
    frames = {ds: df.withColumn("batch_date", F.col(
        "ModifiedDate" if ds == STORE_A else "UpdateDt"))
        for ds, df in _sources(spark, source_dir).entity("customers").items()}
    batch = S.customers_batch(frames, per=("batch_date",))
    return _replay_by_date(batch, "customer_key", S.CUSTOMER_TRACKED) \
        .select(*S.CUSTOMER_COLUMNS, *S.AUDIT)


def scd2_replay_products_job(spark, source_dir):
    frames = {ds: df.withColumn("batch_date", F.col(
        "ModifiedDate" if ds == STORE_A else "UpdateDt"))
        for ds, df in _sources(spark, source_dir).entity("products").items()}
    batch = S.products_batch(frames, per=("batch_date",))
    return _replay_by_date(batch, "product_key", S.PRODUCT_TRACKED) \
        .select(*S.PRODUCT_COLUMNS, *S.AUDIT)


# ---- monitoring --------------------------------------------------------------------------------
def quarantine_summary_job(spark, source_dir):
    return monitoring.quarantine_summary(first_load_silver(spark, source_dir))


def quarantine_review_list_job(spark, source_dir):
    return monitoring.quarantine_review_list(first_load_silver(spark, source_dir))


def orphan_foreign_keys_job(spark, source_dir):
    return monitoring.orphan_foreign_keys(first_load_silver(spark, source_dir))


def _conformed_lines(src: SourceSystem) -> DataFrame:
    return conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.order_items"), STORE_A),
        conform.tag_source(conform.cdm_rename(src.read(STORE_B, "dbo.order_details"),
                                              ORDER_DETAILS_TO_CDM), STORE_B)])


def _conformed_orders(src: SourceSystem) -> DataFrame:
    return conform.union_sources([
        conform.tag_source(src.read(STORE_A, "dbo.orders"), STORE_A),
        conform.tag_source(conform.cdm_rename(src.read(STORE_B, "dbo.order_log"),
                                              ORDER_LOG_TO_CDM), STORE_B)])


def duplicate_item_lines_job(spark, source_dir):
    return monitoring.duplicate_item_lines(_conformed_lines(_sources(spark, source_dir)))


def latest_order_status_job(spark, source_dir):
    return monitoring.latest_order_status(_conformed_orders(_sources(spark, source_dir)))


def late_arriving_lines_job(spark, source_dir):
    src = _sources(spark, source_dir)
    return monitoring.late_arriving_lines(_conformed_lines(src), _conformed_orders(src))


def product_rating_summary_job(spark, source_dir):
    return monitoring.product_rating_summary(first_load_silver(spark, source_dir).product_reviews)


def category_tree_job(spark, source_dir):
    frames = _sources(spark, source_dir).entity("product_categories")
    return monitoring.category_tree(S.product_categories_batch(frames))


def product_category_check_job(spark, source_dir):
    silver = first_load_silver(spark, source_dir)
    return monitoring.product_category_check(silver.products, silver.product_categories)


# ---- single operators on the landed tables ------------------------------------------------
def foreign_keys_job(spark, source_dir):
    """Both stores' order lines with their computed order and product keys."""
    lines = _conformed_lines(_sources(spark, source_dir))
    out = lines.withColumns({"FK_OrderKey": conform.entity_key("OrderID"),
                             "FK_ProductKey": conform.entity_key("ProductID")})
    return out.select("OrderItemID", "OrderID", "ProductID", "datasource", "FK_OrderKey",
                      "FK_ProductKey")


def normalize_discount_job(spark, source_dir):
    """Store B's percentage discounts as exact fractions, beside the original."""
    details = _sources(spark, source_dir).read(STORE_B, "dbo.order_details")
    renamed = conform.cdm_rename(details.withColumn("DiscountPct_source", F.col("DiscountPct")),
                                 ORDER_DETAILS_TO_CDM)
    return conform.normalize_discount(renamed).select(
        "OrderItemID", F.col("DiscountPct_source").alias("DiscountPct"), "Discount")


def cast_columns_job(spark, source_dir):
    """The review feed with Rating as int and ReviewDate as date (bad values NULL)."""
    return conform.type_reviews(_reviews(spark, source_dir))


def audit_columns_job(spark, source_dir):
    """Store A customers stamped with the first-load run time."""
    return conform.add_audit_columns(_sources(spark, source_dir).read(STORE_A, "dbo.customers"),
                                     FIRST_LOAD_TS)


def bronze_roundtrip_job(spark, source_dir):
    """Store A customers landed as a bronze Parquet extract and read back by name."""
    wh = _warehouse(spark, "bronze-roundtrip")
    table = extract.extract_full(_sources(spark, source_dir).read(STORE_A, "dbo.customers"),
                                 STORE_A)
    ingest.write_bronze(wh, "store_a__customers", table)
    return wh.table(ingest.BRONZE, "store_a__customers")


def table_overwrite_job(spark, source_dir):
    """The category list written twice as a named table: the second write replaces the first."""
    wh = _warehouse(spark, "table-overwrite")
    batch = S.product_categories_batch(_sources(spark, source_dir).entity("product_categories"))
    wh.replace(S.SILVER, "product_categories", batch)
    wh.replace(S.SILVER, "product_categories", wh.table(S.SILVER, "product_categories"))
    return wh.table(S.SILVER, "product_categories")


def current_clean_rows_job(spark, source_dir):
    """Current, non-quarantined customers of the two-day history, projected for gold."""
    wh = two_day_silver(spark, source_dir, ["customers"], "current-clean")
    return G.dim_customer_input(S.stored_table(wh, "customers"))


def _rule_outcomes(spark, source_dir, action: str) -> DataFrame:
    silver = first_load_silver(spark, source_dir)
    inputs = G.gold_inputs(silver, FIRST_LOAD_GOLD_TS)
    parts = [quality.rule_outcomes(inputs[name], name, rules, action)
             for name, rules in G.GOLD_RULES.items() if any(r.action == action for r in rules)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expect_or_drop_job(spark, source_dir):
    """Per drop rule: input rows, rows breaking it, and rows the table keeps after all rules."""
    return _rule_outcomes(spark, source_dir, "drop")


def expect_warn_job(spark, source_dir):
    """Per warn rule: input rows, rows breaking it (kept and only counted), rows kept."""
    return _rule_outcomes(spark, source_dir, "warn")

"""The end-to-end refresh and its history-wide variants.

* :func:`refresh_day` is one nightly refresh: ingest every active source table to
  bronze, land the review file, update the six silver tables, append the load log,
  then rebuild gold. The log is appended only after silver is written, so a
  refresh that stops early is simply run again: extracts repeat from the same
  watermark and every merge is replay-safe.
* :func:`rebuild_silver` recovers lost silver tables from bronze and the load log.
* :func:`apply_two_runs` applies two silver runs straight from the sources.
* :func:`nightly_backfill` computes what a nightly refresh run every night over a
  date range would leave in silver, in one set-based job instead of one job per
  night: each row is assigned to the night that would have extracted it and the
  merges are replayed per key.
* :func:`grow_fact_orders` appends to the fact only the line-order pairs that
  became joinable since the last refresh.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.model import SOURCE_TABLES
from quayside.operators.merge import scd2_replay
from quayside.plans import silver as S
from quayside.plans.gold import GOLD, fact_orders, publish_gold
from quayside.plans.silver import SilverBatches, SilverTables, run_silver
from quayside.session import run_concurrently, utc
from quayside.sources.ingest import (
    AUDIT, BRONZE, REVIEWS_BRONZE, LoadSpec, archived_extract, by_entity, ingest_by_config,
    latest_extracts, load_specs, read_load_config)
from quayside.sources.load_log import not_logged
from quayside.sources.store import SourceSystem
from quayside.warehouse import Warehouse


def land_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Land the review feed (all text, empty text as NULL) as bronze, whole."""
    warehouse.replace(BRONZE, REVIEWS_BRONZE, reviews)
    return warehouse.table(BRONZE, REVIEWS_BRONZE)


def bronze_batches(warehouse: Warehouse, config: DataFrame) -> SilverBatches:
    """Silver's input: the bronze extracts that the config names, and the landed reviews."""
    return SilverBatches(product_reviews=warehouse.table_or_none(BRONZE, REVIEWS_BRONZE),
                         **by_entity(latest_extracts(warehouse, load_specs(config))))


def refresh_day(warehouse: Warehouse, sources: SourceSystem, reviews: DataFrame,
                run_ts: datetime, gold_ts: datetime, config: DataFrame | None = None,
                stop_after_bronze: bool = False) -> DataFrame | None:
    """One refresh; returns the published gold row counts.

    ``stop_after_bronze`` ends the run once bronze is written (as a crash between
    layers would), leaving the load log untouched.
    """
    config = config if config is not None else read_load_config(warehouse.spark)
    warehouse.ensure_layers(BRONZE)
    log_rows, _ = run_concurrently([
        lambda: ingest_by_config(warehouse, sources, config, run_ts, append_log=False),
        lambda: land_reviews(warehouse, reviews)], 2)
    if stop_after_bronze:
        return None
    run_silver(warehouse, bronze_batches(warehouse, config), run_ts)
    logged = warehouse.table_or_none(AUDIT, "load_log")
    warehouse.append(AUDIT, "load_log",
                     log_rows if logged is None else not_logged(log_rows, logged))
    return publish_gold(warehouse, SilverTables.stored(warehouse), gold_ts)


def extract_places(runs: list[datetime]) -> dict[datetime, date | None]:
    """Where each run's extract lies: the day it was archived, or None if it is the latest.

    A run archives the extract before it under its own date, in place of what an earlier run
    of that day archived; an extract lost that way is left out.
    """
    runs = sorted(runs)
    archived = {later.date(): earlier for earlier, later in zip(runs, runs[1:])}
    return {run: day for day, run in archived.items()} | {run: None for run in runs[-1:]}


def rebuild_silver(bronze: Warehouse, silver: Warehouse, config: DataFrame) -> None:
    """Write silver anew by replaying every run from the archived and current extracts.

    ``bronze`` holds the extracts and the load log, ``silver`` has no silver tables yet; both
    may be the same warehouse. No source is read. Every run is applied at its original time
    with the extracts that it found, so all versions, flags and times come out as they were.
    Only the log's run times pass through this function, one per spec and run.
    """
    specs = load_specs(config)
    log = bronze.table(AUDIT, "load_log").select(
        "data_source", "tablename", F.unix_micros("loaddate").alias("micros")).distinct().collect()
    instant = lambda micros: datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
    places = {(s.datasource, s.tablename): extract_places([
        instant(r["micros"]) for r in log if tuple(r)[:2] == (s.datasource, s.tablename)])
        for s in specs}

    def extract(spec: LoadSpec, run: datetime) -> DataFrame | None:
        """What the run found: its own extract of the table, or the latest before it."""
        known = places[spec.datasource, spec.tablename]
        found = max((r for r in known if r <= run), default=None)
        if found is None:
            return None
        if known[found] is None:
            return bronze.table(BRONZE, spec.bronze_table).drop("datasource")
        return archived_extract(bronze, spec, known[found])

    for run in sorted({instant(r["micros"]) for r in log}):
        extracts: dict[str, list[DataFrame]] = {}
        for spec in specs:
            if (rows := extract(spec, run)) is not None:
                extracts.setdefault(spec.datasource, []).append(rows)
        run_silver(silver, SilverBatches(**by_entity(extracts)), run)


def source_batches(sources: SourceSystem, reviews: DataFrame | None,
                   since: date | None = None, entities=None) -> SilverBatches:
    """Silver input read straight from the sources (rows on or after ``since``)."""
    wanted = set(entities or S.SilverBatches.FIELDS)

    def frames(entity):
        if entity not in wanted:
            return None
        out = {}
        for t in SOURCE_TABLES:
            if t.entity == entity:
                df = sources.read(t.datasource, t.tablename)
                if since is not None and t.watermark:
                    df = df.filter(F.col(t.watermark) >= F.lit(since))
                out[t.datasource] = df
        return out

    parts = {e: (lambda e: lambda: frames(e))(e) for e in S.SilverBatches.FIELDS
             if e != "product_reviews" and e in wanted}
    if "product_reviews" in wanted and reviews is not None:
        parts["product_reviews"] = reviews
    return SilverBatches(**parts)


def apply_two_runs(warehouse: Warehouse, sources: SourceSystem, reviews: DataFrame | None,
                   first_run: datetime, second_run: datetime, boundary: date,
                   entities=None) -> None:
    """Run 1 over rows dated on or before ``boundary``, run 2 over rows on or after it."""
    run_silver(warehouse, source_batches(sources.at(boundary), reviews, None, entities),
               first_run)
    run_silver(warehouse, source_batches(sources.at(None), reviews, boundary, entities),
               second_run)


# ---- nightly backfill ------------------------------------------------------------
def _night_of(watermark: str, first_night: date) -> F.Column:
    """The night whose extract reads a row: the day after its watermark date, or the
    first night for rows dated before it; NULL (never read) without a watermark."""
    return F.when(F.col(watermark).isNotNull(),
                  F.greatest(F.lit(first_night), F.date_add(F.col(watermark), 1)))


def _run_time(night_col: str, hour: int) -> F.Column:
    """``night`` at ``hour``:00 UTC as a timestamp (independent of the session zone)."""
    return F.timestamp_seconds(F.unix_date(F.col(night_col)).cast("bigint") * 86400
                               + F.lit(hour * 3600))


def _nights_after(first_night: date, last_night: date) -> F.Column:
    """The nights after the first one, as an array of dates (empty if none)."""
    if last_night <= first_night:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first_night + timedelta(days=1)), F.lit(last_night))


def _with_nights(frames: dict[str, DataFrame], entity: str, first_night: date,
                 last_night: date) -> dict[str, DataFrame]:
    out = {}
    for t in SOURCE_TABLES:
        if t.entity == entity:
            df = frames[t.datasource].withColumn("night", _night_of(t.watermark, first_night))
            out[t.datasource] = df.filter(F.col("night") <= F.lit(last_night))
    return out


def nightly_backfill(sources: SourceSystem, reviews: DataFrame, first_night: date,
                     last_night: date, run_hour: int = 2) -> SilverTables:
    """Silver as nightly refreshes from ``first_night`` to ``last_night`` leave it.

    Night N extracts rows dated from the previous night's date up to, not
    including, N (everything before ``first_night`` on the first night); category
    lists and reviews are read whole each night. Per night: deduplicate within the
    batch, then type-2 merge, insert-only, or replace, at N ``run_hour``:00 UTC.
    """
    entity = sources.entity
    run = _run_time("night", run_hour)

    customers = S.customers_batch(_with_nights(entity("customers"), "customers",
                                               first_night, last_night), per=("night",))
    customers = scd2_replay(customers.withColumn("run_ts", run), "customer_key",
                            S.CUSTOMER_TRACKED, "night", "run_ts") \
        .select(*S.CUSTOMER_COLUMNS, *S.AUDIT)

    products = S.products_batch(_with_nights(entity("products"), "products",
                                             first_night, last_night), per=("night",))
    products = scd2_replay(products.withColumn("run_ts", run), "product_key",
                           S.PRODUCT_TRACKED, "night", "run_ts") \
        .select(*S.PRODUCT_COLUMNS, *S.AUDIT)

    # Insert-only: a key is inserted by the first night that extracts it.
    orders = S.orders_batch(_with_nights(entity("orders"), "orders", first_night,
                                         last_night), per=("night",))
    orders = (orders.withColumn("__first", F.min("night").over(Window.partitionBy("order_key")))
        .filter(F.col("night") == F.col("__first"))
        .withColumns({"inserted_date": run, "modified_date": run, "is_current": F.lit(True)})
        .select(*S.ORDER_COLUMNS, *S.AUDIT))

    items = S.order_items_batch(_with_nights(entity("order_items"), "order_items",
                                             first_night, last_night), per=("night",))
    items = (items.withColumn("__first", F.min("night").over(
        Window.partitionBy("order_item_key")))
             .filter(F.col("night") == F.col("__first"))
             .withColumns({"inserted_date": run, "modified_date": run,
                           "is_current": F.lit(True)})
             .select(*S.ORDER_ITEM_COLUMNS, *S.AUDIT))

    categories = S.product_categories_batch(entity("product_categories"))

    # The whole review file each night: night 1 inserts every ID; later nights
    # only insert the NULL-ID row again, since a NULL ID never matches.
    first_ts = utc_day(first_night, run_hour)
    nightly = S.product_reviews_batch(reviews, first_ts)
    repeats = (nightly.filter(F.col("ReviewID").isNull())
               .drop("inserted_date", "modified_date")
               .withColumn("night", F.explode(_nights_after(first_night, last_night)))
               .withColumns({"inserted_date": run, "modified_date": run})
               .select(*S.REVIEW_COLUMNS, *S.AUDIT))
    return SilverTables(customers, products, orders, items, categories,
                        nightly.unionByName(repeats))


def nightly_load_log(sources: SourceSystem, first_night: date, last_night: date,
                     run_hour: int = 2) -> DataFrame:
    """The load-log rows of the nightly backfill: one per spec per night."""
    spark = sources.spark
    nights = (spark.range((last_night - first_night).days + 1)
              .select(F.date_add(F.lit(first_night), F.col("id").cast("int")).alias("night")))
    parts = []
    for t in SOURCE_TABLES:
        df = sources.read(t.datasource, t.tablename)
        if t.watermark:
            counted = (df.select(_night_of(t.watermark, first_night).alias("night"))
                       .groupBy("night").agg(F.count(F.lit(1)).alias("n")))
            per_night = nights.join(counted, "night", "left") \
                .select("night", F.coalesce("n", F.lit(0)).alias("n"))
        else:
            per_night = (df.agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("night", F.explode(F.sequence(
                             F.lit(first_night), F.lit(last_night)))))
        parts.append(per_night.select(
            F.lit(t.datasource).alias("data_source"), F.lit(t.tablename).alias("tablename"),
            F.col("n").alias("numberofrowscopied"),
            F.lit(t.watermark or "").alias("watermarkcolumnname"),
            _run_time("night", run_hour).alias("loaddate")))
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    order = Window.orderBy("loaddate", "data_source", "tablename")
    return log.withColumn("id", F.row_number().over(order).cast("bigint")).select(
        "id", "data_source", "tablename", "numberofrowscopied", "watermarkcolumnname",
        "loaddate")


# ---- incremental fact ------------------------------------------------------------
def grow_fact_orders(warehouse: Warehouse, silver: SilverTables,
                     refreshed_at: datetime) -> None:
    """Append fact rows for the line-order pairs that the fact does not hold yet.

    Silver is insert-only, and all rows of a line key arrive together, so the rows of a
    pair become joinable together too: a pair is wholly in the fact or wholly missing.
    The fact itself says what is done, whatever the run times were. A rerun adds nothing,
    and existing rows are never rewritten. Orders, lines and the fact are bucketed on the
    order key, and both joins use it as their only key (the fact's lines are gathered per
    order), so they read bucket by bucket without a shuffle.
    """
    rows = fact_orders(silver.order_items, silver.orders, refreshed_at)
    existing = warehouse.table_or_none(GOLD, "fact_orders")
    if existing is not None:
        done = existing.groupBy("order_key").agg(F.collect_set("order_item_key").alias("done"))
        held = F.array_contains("done", F.col("order_item_key"))
        rows = rows.join(done, "order_key", "left").filter(
            ~F.coalesce(held, F.lit(False))).select(*existing.columns)
    warehouse.append(GOLD, "fact_orders", rows, bucket_by="order_key")


def utc_day(d: date, hour: int = 0, minute: int = 0) -> datetime:
    """``d`` at ``hour:minute`` UTC."""
    return utc(d.year, d.month, d.day, hour, minute)


__all__ = ["refresh_day", "rebuild_silver", "apply_two_runs", "nightly_backfill", "nightly_load_log",
           "grow_fact_orders", "land_reviews", "source_batches"]

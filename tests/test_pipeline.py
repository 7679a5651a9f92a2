"""Ingestion, silver, gold and the refresh on small built rows.

The store rows below are made up for the tests; they follow the landed layout
(``a_<table>.parquet`` / ``b_<table>.parquet``) so the real readers are used.
"""

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import model
from quayside.plans import analytics, gold as G, monitoring, refresh, silver as S
from quayside.session import utc
from quayside.sources import ingest
from quayside.sources.store import SourceSystem
from quayside.warehouse import Warehouse

D = date


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


CUST_A = ("CustomerID string, FirstName string, LastName string, Email string, Phone string, "
          "Address string, City string, State string, ZipCode string, CreatedDate date, "
          "ModifiedDate date")
CUST_B = ("CustID string, FName string, LName string, EmailAddr string, PhoneNum string, "
          "Street string, Town string, Region string, PostalCode string, CreateDt date, "
          "UpdateDt date")
PROD_A = ("ProductID string, ProductName string, Category string, SubCategory string, "
          "Price decimal(10,2), StockQty int, Supplier string, CreatedDate date, ModifiedDate date")
PROD_B = ("ProdID string, ProdName string, Cat string, SubCat string, ListPrice decimal(10,2), "
          "AvailableQty int, VendorName string, CreateDt date, UpdateDt date")
ORD_A = ("OrderID string, CustomerID string, OrderDate date, ShipDate date, Status string, "
         "TotalAmount decimal(12,2), PaymentMethod string, ShippingAddress string, "
         "InsertDate date, ModifiedDate date")
ORD_B = ("OrdID string, CustID string, OrdDate date, ShipDt date, OrdStatus string, "
         "GrandTotal decimal(12,2), PayMode string, ShipAddr string, CreateDt date, UpdateDt date")
ITEM_A = ("OrderItemID string, OrderID string, ProductID string, Quantity int, "
          "UnitPrice decimal(10,2), Discount decimal(5,2), LineTotal decimal(12,2), InsertDate date")
ITEM_B = ("DetailID string, OrdID string, ProdID string, Qty int, Price decimal(10,2), "
          "DiscountPct decimal(5,1), Amount decimal(12,2), CreateDt date")
CAT_A = "CategoryID string, CategoryName string, ParentCategory string"
CAT_B = "CatID string, CatName string, ParentCat string"
REVIEWS = ("ReviewID string, ProductID string, CustomerID string, Rating string, "
           "ReviewText string, ReviewDate string, datasource string")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two stores' tables: day-1 rows up to 2025-01-01, day-2 changes after it."""
    folder = str(tmp_path_factory.mktemp("landed"))
    _write(spark, folder, "a_customers", [
        ("C1", "  ann ", "LEE", "ann@x", None, "1 Road", "paris", "P", "00100", D(2024, 1, 1), D(2024, 6, 1)),
        ("C1", "ann", "lee", "ann@x", "555", "1 Road", "PARIS", "P", "00100", D(2024, 1, 1), D(2024, 6, 2)),
        ("C1", "ann", "lee", "ann@x", "555", "9 Avenue", "miami", "F", "00100", D(2024, 1, 1), D(2025, 3, 15)),
        ("C2", " ", "blank", "b@x", None, "2 Road", "rome", "R", "00200", D(2024, 1, 1), D(2024, 2, 1)),
        ("C3", "new", "person", "n@x", None, "3 Road", "oslo", "O", "00300", D(2025, 3, 16), D(2025, 3, 16)),
    ], CUST_A)
    _write(spark, folder, "b_customer_info", [
        ("C1", "bo", "ray", "bo@y", "1", "5 St", "dallas", "T", "75001", D(2024, 1, 1), D(2024, 5, 1)),
    ], CUST_B)
    _write(spark, folder, "a_products", [
        ("P1", "widget", "home", "rugs", Decimal("10.00"), 5, "S", D(2024, 1, 1), D(2024, 1, 1)),
        ("P1", "widget", "home", "rugs", Decimal("12.00"), 5, "S", D(2024, 1, 1), D(2025, 3, 20)),
        ("P2", "free", "home", "rugs", Decimal("0.00"), 1, "S", D(2024, 1, 1), D(2024, 1, 1)),
    ], PROD_A)
    _write(spark, folder, "b_product_catalog", [
        ("P1", "gadget", "tech", "audio", Decimal("20.00"), 3, "V", D(2024, 1, 1), D(2024, 1, 1)),
    ], PROD_B)
    _write(spark, folder, "a_orders", [
        ("O1", "C1", D(2024, 3, 30), None, "Received", Decimal("100.00"), "Card", None, D(2024, 3, 30), D(2024, 3, 30)),
        ("O1", "C1", D(2024, 3, 30), None, "Completed", Decimal("100.00"), "Card", None, D(2024, 3, 30), D(2024, 4, 2)),
        ("O2", "C1", D(2024, 4, 1), None, "Received", Decimal("200.00"), "Card", None, D(2024, 4, 1), D(2024, 4, 1)),
        ("O3", " ", D(2024, 4, 1), None, "Received", Decimal("50.00"), "Card", None, D(2024, 4, 1), D(2024, 4, 1)),
        ("O4", "C1", D(2025, 3, 21), None, "Received", Decimal("70.00"), "Card ", None, D(2025, 3, 21), D(2025, 3, 21)),
    ], ORD_A)
    _write(spark, folder, "b_order_log", [
        ("O1", "C1", D(2024, 5, 5), None, "NEW", Decimal("30.00"), "CC", None, D(2024, 5, 5), D(2024, 5, 5)),
    ], ORD_B)
    _write(spark, folder, "a_order_items", [
        ("I1", "O1", "P1", 1, Decimal("10.00"), None, Decimal("10.00"), D(2024, 3, 30)),
        ("I2", "O1", "P1", 2, Decimal("10.00"), Decimal("0.10"), Decimal("18.00"), D(2024, 3, 30)),
        ("I3", "O1", "P1", 1, Decimal("10.00"), None, Decimal("10.00"), D(2024, 3, 30)),
        ("I4", "O2", "P1", 1, Decimal("0.00"), None, Decimal("0.00"), D(2024, 4, 1)),
        ("I4", "O2", "P1", 1, Decimal("0.00"), None, Decimal("0.00"), D(2024, 4, 1)),
        ("I5", "O3", "P1", 1, Decimal("10.00"), None, Decimal("10.00"), D(2024, 4, 1)),
        ("I6", "O9", "P1", 1, Decimal("10.00"), None, Decimal("10.00"), D(2024, 4, 1)),
        ("I7", "O2", "P1", -1, Decimal("10.00"), None, Decimal("-10.00"), D(2024, 4, 1)),
        ("I8", "O4", "P1", 1, Decimal("70.00"), None, Decimal("70.00"), D(2025, 3, 21)),
    ], ITEM_A)
    _write(spark, folder, "b_order_details", [
        ("I1", "O1", "P1", 2, Decimal("15.00"), Decimal("15.5"), Decimal("25.35"), D(2024, 5, 5)),
    ], ITEM_B)
    _write(spark, folder, "a_product_categories", [
        ("R1", "Home ", None), ("K1", "rugs", "R1"), ("K2", "  ", None), ("K3", "Clearance", "R9"),
    ], CAT_A)
    _write(spark, folder, "b_product_categories", [("R1", "tech", None), ("K1", "audio", "R1")],
           CAT_B)
    _write(spark, folder, "review_landing", [
        ("V1", "P1", "C1", "5", "good", "2024-05-01", "store-a"),
        ("V1", "P1", "C1", "2", "changed my mind", "2024-06-01", "store-a"),
        ("V2", "P1", "C1", "abc", "?", "2024-13-01", "store-a"),
        (None, "P1", "C1", "4", "no id", "2024-01-01", "store-b"),
        ("V3", "P1", "", "3", "", "2024-02-02", "store-b"),
    ], REVIEWS)
    return folder


def test_two_day_refresh_history_and_rerun(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    src = SourceSystem(spark, landed)
    reviews = S.reviews_from_landing_table(spark.read.parquet(f"{landed}/review_landing.parquet"))
    refresh.refresh_day(wh, src.at(D(2025, 1, 1)), reviews, utc(2025, 1, 1, 2), utc(2025, 1, 1, 3))
    refresh.refresh_day(wh, src, reviews, utc(2026, 1, 1, 2), utc(2026, 1, 1, 3))
    customers = wh.table(S.SILVER, "customers")
    c1 = customers.filter("customer_key = 'C1-store-a'").orderBy("inserted_date").collect()
    assert [(r.City, r.is_current) for r in c1] == [("Paris", False), ("Miami", True)]
    assert customers.filter("is_current").count() == 4  # C1, C2, C3 of A and C1 of B
    # the blank first name is flagged, not dropped
    assert customers.filter("customer_key = 'C2-store-a'").first().is_quarantined
    products = wh.table(S.SILVER, "products")
    assert products.filter("product_key = 'P1-store-a'").count() == 2
    orders = wh.table(S.SILVER, "orders")
    # the first loaded version of O1 is permanent
    assert orders.filter("order_key = 'O1-store-a'").first().Status == "Completed"
    items = wh.table(S.SILVER, "order_items")
    assert items.filter("order_item_key = 'I4-store-a'").count() == 2
    b_discount = items.filter("order_item_key = 'I1-store-b'").first().Discount
    assert b_discount == Decimal("0.155000")
    log = wh.table(ingest.AUDIT, "load_log")
    assert log.count() == 20 and log.select("id").distinct().count() == 20

    stored = [(S.SILVER, n) for n in S.SILVER_NAMES] + [
        ("gold", n) for n in ("dim_customer", "dim_product", "dim_product_category",
                              "fact_orders", "expectation_log")] + [(ingest.AUDIT, "load_log")]

    def contents():
        return {t: sorted(map(repr, wh.table(*t).collect())) for t in stored}

    before = contents()
    refresh.refresh_day(wh, src, reviews, utc(2026, 1, 1, 2), utc(2026, 1, 1, 3))
    assert contents() == before  # repeating a day changes no table


def test_a_repeated_run_keeps_the_versions_it_expired_before(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    frames = SourceSystem(spark, landed).at(D(2025, 1, 1)).entity("customers")
    moved = lambda condition: {**frames, "store-a": frames["store-a"].withColumn(
        "Town", F.when(F.expr(condition), "Turin").otherwise(F.col("City"))).withColumn(
        "City", F.col("Town")).drop("Town")}
    S.run_silver(wh, S.SilverBatches(customers=frames), utc(2025, 1, 1, 2))
    S.run_silver(wh, S.SilverBatches(customers=moved("CustomerID = 'C1'")), utc(2025, 1, 2, 2))
    S.run_silver(wh, S.SilverBatches(customers=moved("true")), utc(2025, 1, 2, 2))
    history = wh.table(S.SILVER, "customers").filter("datasource = 'store-a'")
    expired = {r.customer_key for r in history.filter("not is_current").collect()}
    assert expired == {"C1-store-a", "C2-store-a"} and history.count() == 4


def test_no_number_of_attempts_loses_a_version(spark, landed, tmp_path, monkeypatch):
    """One run is attempted again and again while the source moves on."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    frames = SourceSystem(spark, landed).at(D(2025, 1, 1)).entity("customers")

    def attempt(city, run):
        moved = frames["store-a"].filter("CustomerID = 'C1'").withColumn("City", F.lit(city))
        S.run_silver(wh, S.SilverBatches(customers={"store-a": moved}), run)

    def cities(state):
        rows = wh.table(S.SILVER, "customers").filter(state).collect()
        return sorted(r.City for r in rows)

    attempt("Rome", utc(2025, 1, 1, 2))
    for city in ("Paris", "Oslo", "Bern", "Oslo"):
        attempt(city, utc(2025, 1, 2, 2))
    assert cities("is_current") == ["Oslo"] and cities("not is_current") == ["Bern", "Paris", "Rome"]

    # The next run stops after its expired versions are in place, before the current ones are.
    point = Warehouse._point_partitions
    monkeypatch.setattr(Warehouse, "_point_partitions",
                        lambda self, layer, table, column, targets: point(self, layer, table, column, targets[:-1]))
    attempt("Turin", utc(2025, 1, 3, 2))
    monkeypatch.undo()
    attempt("Oslo", utc(2025, 1, 3, 2))  # nothing has changed after all
    assert cities("is_current") == ["Oslo"] and cities("not is_current") == ["Bern", "Paris", "Rome"]
    attempt("Turin", utc(2025, 1, 3, 2))
    assert cities("is_current") == ["Turin"]
    assert cities("not is_current") == ["Bern", "Oslo", "Paris", "Rome"]


def test_rerun_after_a_stop_between_bronze_and_silver(spark, landed, tmp_path):
    src = SourceSystem(spark, landed)
    reviews = S.reviews_from_landing_table(spark.read.parquet(f"{landed}/review_landing.parquet"))
    counts = []
    for stop in (False, True):
        wh = Warehouse(spark, str(tmp_path / f"wh{stop}"))
        refresh.refresh_day(wh, src.at(D(2025, 1, 1)), reviews, utc(2025, 1, 1, 2), utc(2025, 1, 1, 3))
        if stop:
            refresh.refresh_day(wh, src, reviews, utc(2026, 1, 1, 2), utc(2026, 1, 1, 3),
                                stop_after_bronze=True)
            assert wh.table(ingest.AUDIT, "load_log").count() == 10
        refresh.refresh_day(wh, src, reviews, utc(2026, 1, 1, 2), utc(2026, 1, 1, 3))
        counts.append({n: wh.table(S.SILVER, n).count() for n in S.SILVER_NAMES})
        assert wh.table(ingest.AUDIT, "load_log").count() == 20
    assert counts[0] == counts[1]


def test_gold_rules_fact_and_reports(spark, landed):
    src = SourceSystem(spark, landed)
    reviews = S.reviews_from_landing_table(spark.read.parquet(f"{landed}/review_landing.parquet"))
    silver = S.first_load_silver(refresh.source_batches(src, reviews), utc(2026, 1, 1, 2))
    gold = G.build_gold(silver, utc(2026, 1, 1, 3))
    fact = gold.fact_orders.collect()
    keys = sorted(r.order_item_key for r in fact)
    # orphan I6 and quarantined order O3 / line I7 are absent; repeated I4 twice, kept at 0
    assert keys == ["I1-store-a", "I1-store-b", "I2-store-a", "I3-store-a", "I4-store-a",
                    "I4-store-a", "I8-store-a"]
    report = {(r.table_name, r.rule_name): r.violations for r in
              G.expectation_report(silver, utc(2026, 1, 1, 3)).collect()}
    assert report[("fact_orders", "positive_amount")] == 2
    assert report[("dim_product", "positive_price")] == 0  # P2 is already quarantined
    assert {r.src_product_id for r in gold.dim_product.collect()} == {"P1"}
    names = {r.CategoryName for r in gold.dim_product_category.collect()}
    assert "  " not in names and "Clearance" in names


def test_payment_average_weighs_orders_by_line_count(spark, landed):
    rows = [("O1", "Card", Decimal("100.00"))] * 3 + [("O2", "Card", Decimal("200.00"))]
    fact = spark.createDataFrame(rows, "order_key string, PaymentMethod string, "
                                       "OrderTotalAmount decimal(12,2)")
    out = analytics.payment_method_analysis(G.Gold(fact_orders=lambda: fact)).first()
    assert (out.orders, out.avg_order_value) == (2, Decimal("125.00"))


def test_calendar_fiscal_labels_and_weekends(spark):
    cal = {r.full_date: r for r in G.dim_date(spark, D(2024, 3, 31), D(2024, 4, 1)).collect()}
    a, b = cal[D(2024, 3, 31)], cal[D(2024, 4, 1)]
    assert (a.fiscal_quarter, a.fiscal_year, a.is_weekend, a.day_of_week, a.day_name) == \
        ("FQ1", 2024, True, 1, "Sunday")
    assert (b.fiscal_quarter, b.fiscal_year, b.is_weekend, b.date_key, b.month_name) == \
        ("FQ2", 2025, False, 20240401, "April")
    assert G.dim_date(spark).count() == 1461


def test_inactive_specs_are_skipped_and_archives_keep_the_last_run_of_a_day(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    src = SourceSystem(spark, landed)
    config = ingest.read_load_config(spark).withColumn(
        "is_active", F.when(F.col("tablename") == "dbo.orders", "1").otherwise("0"))
    archived = []
    for hour in (1, 2, 3):
        rows = ingest.ingest_by_config(wh, src, config, utc(2026, 1, 1, hour)).collect()
        # later runs read from the first run's date, and no order is dated 2026
        assert [(r.tablename, r.numberofrowscopied) for r in rows] == [
            ("dbo.orders", 5 if hour == 1 else 0)]
        if hour > 1:
            archived.append(wh.table(ingest.BRONZE, "store_a__orders_archive").count())
    # run 2 archived run 1's 5 rows; run 3 replaced that day's archive with run 2's extract
    assert archived == [5, 0]
    parts = spark.sql(f"SHOW PARTITIONS {wh.ident(ingest.BRONZE, 'store_a__orders_archive')}")
    assert [r[0] for r in parts.collect()] == ["archive_date=2026-01-01"]
    assert not wh.exists(ingest.BRONZE, "store_b__order_log")


def test_category_fit_and_tree(spark, landed):
    src = SourceSystem(spark, landed)
    silver = S.first_load_silver(refresh.source_batches(src, None, entities=[
        "products", "product_categories"]), utc(2026, 1, 1, 2))
    misfits = {r.product_key: r.reason for r in monitoring.product_category_check(
        silver.products, silver.product_categories).collect()}
    assert misfits == {}
    wrong = spark.createDataFrame(
        [("X1-store-a", "store-a", "Tech", "Rugs", True), ("X2-store-a", "store-a", "Home", "Nope", True)],
        "product_key string, datasource string, Category string, SubCategory string, is_current boolean")
    out = {r.product_key: r.reason for r in
           monitoring.product_category_check(wrong, silver.product_categories).collect()}
    assert out == {"X1-store-a": "wrong_parent", "X2-store-a": "no_subcategory"}
    tree = {r.category_key: (r.root_key, r.depth, r.broken) for r in
            monitoring.category_tree(silver.product_categories).collect()}
    assert tree["K1-store-a"] == ("R1-store-a", 1, False)
    assert tree["K3-store-a"] == ("K3-store-a", 0, True)


def test_reviews_are_typed_flagged_and_deduplicated(spark, landed):
    reviews = S.reviews_from_landing_table(spark.read.parquet(f"{landed}/review_landing.parquet"))
    out = {r.ReviewID: r for r in S.product_reviews_batch(reviews, utc(2026, 1, 1, 2)).collect()}
    assert out["V1"].Rating == 2 and out["V1"].ReviewDate == D(2024, 6, 1)
    assert out["V2"].Rating is None and out["V2"].ReviewDate is None and out["V2"].is_quarantined
    assert out["V3"].is_quarantined and out["V3"].CustomerID is None
    assert out[None].is_quarantined  # a missing ID is a required field


def test_tables_are_told_by_their_columns():
    for table in model.SOURCE_TABLES:
        other = {t.entity: t for t in model.SOURCE_TABLES if t.to_cdm}[table.entity]
        columns = list(table.to_cdm or other.to_cdm.values())
        assert model.table_layout(columns + ["night"]) == table
        assert model.table_layout(columns[:2], table.entity) == table
    with pytest.raises(KeyError):
        model.table_layout(["Colour"])


def test_refresh_follows_the_load_config(spark, landed, tmp_path):
    """An inactive table, another target folder and a third store that looks like store A."""
    config = ingest.read_load_config(spark)
    config = config.unionByName(config.filter("datasource = 'store-a'")
                                .withColumn("datasource", F.lit("store-c"))
                                .withColumn("targetpath", F.lit("shop3")))
    config = config.withColumn("is_active", F.when(
        F.col("tablename") == "dbo.customer_info", "0").otherwise("1"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    sources = SourceSystem(spark, landed, prefixes={"store-a": "a_", "store-b": "b_", "store-c": "a_"})
    reviews = S.reviews_from_landing_table(spark.read.parquet(f"{landed}/review_landing.parquet"))
    refresh.refresh_day(wh, sources, reviews, utc(2026, 1, 1, 2), utc(2026, 1, 1, 3), config)
    assert wh.exists(ingest.BRONZE, "shop3__orders")

    def stores(name):
        counts = S.stored_table(wh, name).groupBy("datasource").count().collect()
        return {r.datasource: r["count"] for r in counts}

    assert set(stores("customers")) == {"store-a", "store-c"}
    assert set(stores("orders")) == {"store-a", "store-b", "store-c"}
    assert stores("order_items")["store-c"] == stores("order_items")["store-a"]


def test_lines_stored_under_an_earlier_run_time_reach_the_fact(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    source = SourceSystem(spark, landed)
    batches = refresh.source_batches(source, None, entities=["orders", "order_items"])
    S.run_silver(wh, refresh.source_batches(source, None, entities=["orders"]), utc(2026, 1, 1, 2))
    silver = S.SilverTables.lazy(
        orders=lambda: S.stored_table(wh, "orders"),
        order_items=lambda: S.first_load_silver(batches, utc(2026, 1, 1, 2)).order_items.limit(0))
    refresh.grow_fact_orders(wh, silver, utc(2026, 1, 1, 3))
    S.run_silver(wh, batches, utc(2025, 1, 1, 2))
    stored = S.SilverTables.stored(wh)
    for _ in range(2):  # the second call adds nothing
        refresh.grow_fact_orders(wh, stored, utc(2026, 1, 1, 4))
        want = G.fact_orders(stored.order_items, stored.orders, utc(2026, 1, 1, 4)).count()
        assert wh.table(G.GOLD, "fact_orders").count() == want > 0


def test_growing_the_fact_shuffles_neither_silver_nor_the_fact(spark, landed, tmp_path, capsys, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    S.run_silver(wh, refresh.source_batches(SourceSystem(spark, landed), None,
                                            entities=["orders", "order_items"]), utc(2026, 1, 1, 2))
    stored = S.SilverTables.stored(wh)
    refresh.grow_fact_orders(wh, stored, utc(2026, 1, 1, 3))
    monkeypatch.setattr(wh, "append", lambda layer, table, rows, **_: rows.explain())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the fact were large
    try:
        capsys.readouterr()
        refresh.grow_fact_orders(wh, stored, utc(2026, 1, 1, 4))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan

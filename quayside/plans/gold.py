"""Gold: a star schema of four dimensions and one order-line fact.

Each gold table is a function of silver only (no gold table reads another). Its
input is the current, non-quarantined silver rows; named expectations then drop
(or, for ``warn`` rules, only count) rows, and every rule is counted on the input
before anything is removed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.quality import (
    Expectation, apply_expectations, expectation_counts, expectation_metrics)
from quayside.plans.silver import SilverTables, TableSet
from quayside.session import run_concurrently
from quayside.warehouse import MICRO_BATCH, Warehouse

GOLD = "gold"

# The reporting calendar.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)

DIM_CUSTOMER_RULES = [
    Expectation("valid_key", "customer_key IS NOT NULL", "drop"),
    Expectation("valid_email", "Email IS NOT NULL", "drop"),
]
DIM_PRODUCT_RULES = [
    Expectation("valid_key", "product_key IS NOT NULL", "drop"),
    Expectation("positive_price", "Price > 0", "drop"),
]
DIM_PRODUCT_CATEGORY_RULES = [
    Expectation("valid_key", "category_key IS NOT NULL", "drop"),
]
FACT_ORDERS_RULES = [
    Expectation("valid_order", "order_key IS NOT NULL", "drop"),
    Expectation("valid_customer", "FK_CustomerKey IS NOT NULL", "drop"),
    Expectation("positive_amount", "LineTotal > 0", "warn"),
]
GOLD_RULES = {
    "dim_customer": DIM_CUSTOMER_RULES,
    "dim_product": DIM_PRODUCT_RULES,
    "dim_product_category": DIM_PRODUCT_CATEGORY_RULES,
    "fact_orders": FACT_ORDERS_RULES,
}

DIM_CUSTOMER_COLUMNS = ["customer_key", "src_customer_id", "FirstName", "LastName", "Email",
                        "Phone", "Address", "City", "State", "ZipCode", "datasource"]
DIM_PRODUCT_COLUMNS = ["product_key", "src_product_id", "ProductName", "Category",
                       "SubCategory", "Price", "StockQty", "Supplier", "datasource"]
DIM_PRODUCT_CATEGORY_COLUMNS = ["category_key", "src_category_id", "CategoryName",
                                "ParentCategory", "datasource"]
FACT_ORDERS_COLUMNS = ["order_item_key", "order_key", "FK_CustomerKey", "FK_ProductKey",
                       "FK_DateKey", "Quantity", "UnitPrice", "Discount", "LineTotal",
                       "OrderTotalAmount", "PaymentMethod", "OrderStatus", "datasource",
                       "refreshed_at"]


def _clean(df: DataFrame, versioned: bool) -> DataFrame:
    keep = ~F.col("is_quarantined")
    if versioned:
        keep = keep & F.col("is_current")
    return df.filter(keep)


# ---- inputs (before expectations) -------------------------------------------------
def dim_customer_input(customers: DataFrame) -> DataFrame:
    return _clean(customers, versioned=True).select(
        "customer_key", F.col("CustomerID").alias("src_customer_id"), "FirstName",
        "LastName", "Email", "Phone", "Address", "City", "State", "ZipCode", "datasource")


def dim_product_input(products: DataFrame) -> DataFrame:
    return _clean(products, versioned=True).select(
        "product_key", F.col("ProductID").alias("src_product_id"), "ProductName",
        "Category", "SubCategory", "Price", "StockQty", "Supplier", "datasource")


def dim_product_category_input(categories: DataFrame) -> DataFrame:
    return _clean(categories, versioned=False).select(
        "category_key", F.col("CategoryID").alias("src_category_id"), "CategoryName",
        "ParentCategory", "datasource")


def fact_orders_input(order_items: DataFrame, orders: DataFrame, refreshed_at: datetime,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean lines inner-joined to clean orders: one row per joined line row.

    ``carry`` names further columns of the lines to keep.
    """
    items = _clean(order_items, versioned=False).select(
        "order_item_key", "FK_OrderKey", "FK_ProductKey", "Quantity", "UnitPrice",
        "Discount", "LineTotal", *carry)
    heads = _clean(orders, versioned=False).select(
        "order_key", "FK_CustomerKey", "OrderDate",
        F.col("TotalAmount").alias("OrderTotalAmount"), "PaymentMethod",
        F.col("Status").alias("OrderStatus"), "datasource")
    joined = items.join(heads, items["FK_OrderKey"] == heads["order_key"], "inner")
    return joined.select(
        "order_item_key", "order_key", "FK_CustomerKey", "FK_ProductKey",
        F.date_format("OrderDate", "yyyyMMdd").cast("int").alias("FK_DateKey"),
        "Quantity", "UnitPrice", "Discount", "LineTotal", "OrderTotalAmount",
        "PaymentMethod", "OrderStatus", "datasource",
        F.lit(refreshed_at).cast("timestamp").alias("refreshed_at"), *carry)


# ---- published tables ---------------------------------------------------------------
def dim_customer(customers: DataFrame) -> DataFrame:
    """Current, clean customers that pass the customer rules."""
    return apply_expectations(dim_customer_input(customers), DIM_CUSTOMER_RULES)


def dim_product(products: DataFrame) -> DataFrame:
    """Current, clean products with a positive price."""
    return apply_expectations(dim_product_input(products), DIM_PRODUCT_RULES)


def dim_product_category(categories: DataFrame) -> DataFrame:
    """Clean categories of both stores; parents stay natural IDs."""
    return apply_expectations(dim_product_category_input(categories),
                              DIM_PRODUCT_CATEGORY_RULES)


def fact_orders(order_items: DataFrame, orders: DataFrame, refreshed_at: datetime,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """The order-line fact; rows with ``LineTotal <= 0`` are kept and only counted."""
    return apply_expectations(fact_orders_input(order_items, orders, refreshed_at, carry),
                              FACT_ORDERS_RULES)


def dim_date(spark: SparkSession, start: date = CALENDAR_START,
             end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``day_of_week`` counts from Sunday = 1; the weekend is Saturday and Sunday;
    ``fiscal_year`` is the calendar year plus one from April; ``fiscal_quarter``
    is ``FQ`` plus the calendar quarter.
    """
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError(f"the calendar ends on {end}, before it starts on {start}")
    d = F.col("full_date")
    return (spark.range(days)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
            .select(
                d,
                F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
                F.dayofweek(d).alias("day_of_week"),
                F.date_format(d, "EEEE").alias("day_name"),
                F.month(d).alias("month_number"),
                F.date_format(d, "MMMM").alias("month_name"),
                F.quarter(d).alias("quarter"),
                F.year(d).alias("year"),
                F.dayofweek(d).isin(1, 7).alias("is_weekend"),
                F.concat(F.lit("FQ"), F.quarter(d).cast("string")).alias("fiscal_quarter"),
                (F.year(d) + F.when(F.month(d) >= 4, 1).otherwise(0)).alias("fiscal_year"),
            ))


GOLD_NAMES = ("dim_customer", "dim_product", "dim_product_category", "dim_date",
              "fact_orders")


def fact_rank() -> Column:
    """Ranks the pairs of an order line in a streamed fact: the smallest counts.

    A pair without an order comes after those of the same row of the line.
    """
    return F.struct("line_version", F.col("order_version").isNull(), "order_version")


def first_version_facts(pairs: DataFrame) -> DataFrame:
    """The fact among ``pairs`` of any row of a line and any version of its order.

    Each line's kept row goes with its order's first version, and is left out when either is
    quarantined or there is no order. ``line_version`` and ``order_version`` rank them; a pair
    without an order stands for the row of a line alone.
    """
    flags = ["line_quarantined", "order_quarantined"]
    rest = [c for c in FACT_ORDERS_COLUMNS if c != "order_item_key"] + flags
    first = pairs.groupBy("order_item_key").agg(
        F.min_by(F.struct(*rest), fact_rank()).alias("row"))
    # The flags of a line without an order are null, so it is left out too.
    return first.select("order_item_key", "row.*").filter(
        ~F.col("line_quarantined") & ~F.col("order_quarantined")).select(*FACT_ORDERS_COLUMNS)


def stored_table(warehouse: Warehouse, name: str) -> DataFrame:
    """A stored gold table; a fact that a stream appends to is read by first order version."""
    table = warehouse.table(GOLD, name)
    return first_version_facts(table) if MICRO_BATCH in table.columns else table


class Gold(TableSet):
    """The star schema as DataFrames, each planned on first use."""

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Gold":
        return cls(**{n: (lambda n: lambda: stored_table(warehouse, n))(n) for n in GOLD_NAMES})


def build_gold(silver: SilverTables, refreshed_at: datetime,
               calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
               spark: SparkSession | None = None) -> Gold:
    """The star schema over silver, lazily."""
    session = spark or SparkSession.getActiveSession()
    return Gold(
        dim_customer=lambda: dim_customer(silver.customers),
        dim_product=lambda: dim_product(silver.products),
        dim_product_category=lambda: dim_product_category(silver.product_categories),
        dim_date=lambda: dim_date(session, *calendar),
        fact_orders=lambda: fact_orders(silver.order_items, silver.orders, refreshed_at),
    )


def gold_inputs(silver: SilverTables, refreshed_at: datetime) -> dict[str, DataFrame]:
    """Each rule-checked gold table's input, before its rules are applied."""
    return {
        "dim_customer": dim_customer_input(silver.customers),
        "dim_product": dim_product_input(silver.products),
        "dim_product_category": dim_product_category_input(silver.product_categories),
        "fact_orders": fact_orders_input(silver.order_items, silver.orders, refreshed_at),
    }


def expectation_report(silver: SilverTables, refreshed_at: datetime) -> DataFrame:
    """Per gold table and rule: input rows and violations, counted before any drop."""
    inputs = gold_inputs(silver, refreshed_at)
    parts = [expectation_counts(inputs[name], name, rules) for name, rules in GOLD_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_checked(warehouse: Warehouse, name: str, table_input: DataFrame,
                   rules: list[Expectation]) -> tuple[int, list[tuple]]:
    """Apply ``rules`` and replace gold ``name``; returns rows written and rule counts.

    The input's rule counts and the written rows are observed during the write
    itself, so the table is not scanned a second time.
    """
    before, after = Observation(f"{name}_rules"), Observation(f"{name}_rows")
    table = table_input
    if rules:
        table = apply_expectations(table_input.observe(before, *expectation_metrics(rules)),
                                   rules)
    warehouse.replace(GOLD, name, table.observe(after, F.count(F.lit(1)).alias("n")))
    counts = []
    if rules:
        metrics = before.get
        counts = [(name, r.name, r.action, int(metrics["input_rows"]),
                   int(metrics[f"violations__{r.name}"])) for r in rules]
    return int(after.get["n"]), counts


def _log_rules(warehouse: Warehouse, counts: list[tuple], refreshed_at: datetime) -> None:
    if not counts:
        return
    log = warehouse.spark.createDataFrame(
        counts, "table_name string, rule_name string, action string, input_rows bigint, "
                "violations bigint").withColumn("refreshed_at",
                                                F.lit(refreshed_at).cast("timestamp"))
    logged = warehouse.table_or_none(GOLD, "expectation_log")
    if logged is not None:  # a repeated refresh keeps its first counts
        log = log.join(logged, ["table_name", "rule_name", "refreshed_at"], "left_anti").select(
            *log.columns)
    warehouse.append(GOLD, "expectation_log", log)


def publish_table(warehouse: Warehouse, name: str, table_input: DataFrame,
                  rules: list[Expectation], refreshed_at: datetime) -> int:
    """Apply ``rules`` to ``table_input`` and fully replace gold table ``name``.

    The rule counts are appended to ``gold.expectation_log``. Returns the number
    of rows written.
    """
    rows, counts = _write_checked(warehouse, name, table_input, rules)
    _log_rules(warehouse, counts, refreshed_at)
    return rows


def publish_gold(warehouse: Warehouse, silver: SilverTables, refreshed_at: datetime,
                 calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
                 max_concurrent: int = 5) -> DataFrame:
    """Rebuild and fully replace the five gold tables; returns ``table_name, row_count``.

    No gold table reads another, so they are written concurrently. Every rule is
    counted on its table's input in the same pass as the write, and the counts are
    kept in ``gold.expectation_log`` with the refresh time.
    """
    inputs = gold_inputs(silver, refreshed_at)
    inputs["dim_date"] = dim_date(warehouse.spark, *calendar)
    names = ["dim_customer", "dim_product", "dim_product_category", "dim_date", "fact_orders"]
    warehouse.ensure_layers(GOLD)
    results = run_concurrently(
        [(lambda n: lambda: _write_checked(warehouse, n, inputs[n], GOLD_RULES.get(n, [])))(n)
         for n in names], max_concurrent)
    _log_rules(warehouse, [c for _, counts in results for c in counts], refreshed_at)
    rows = [(n, r[0]) for n, r in zip(names, results)]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")

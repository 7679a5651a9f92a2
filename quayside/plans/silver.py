"""Silver: both stores conformed into one table per entity.

Each entity has a pure ``*_batch`` function (bronze rows of both stores -> the
conformed, flagged batch) and an ``update_*`` function that applies a batch to the
existing table (type-2 history, insert-only, or full replacement). The step order
differs between entities on purpose and is part of their semantics, e.g. customers
are standardized before deduplication, and order lines are never deduplicated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.conform import (
    add_audit_columns, blank_to_null, cdm_rename, entity_key, normalize_discount,
    standardize_strings, tag_source, type_reviews, union_sources)
from quayside.functions.quality import quarantine_required, quarantine_rules
from quayside.model import table_layout
from quayside.operators.dedup import deduplicate
from quayside.operators.merge import merge_insert_only, merge_scd2, merge_scd2_current
from quayside.session import run_concurrently
from quayside.warehouse import MICRO_BATCH, Warehouse

SILVER = "silver"

CUSTOMER_COLUMNS = [
    "CustomerID", "FirstName", "LastName", "Email", "Phone", "Address", "City", "State",
    "ZipCode", "src_created_date", "src_modified_date", "datasource", "customer_key",
    "is_quarantined"]
CUSTOMER_TRACKED = ["FirstName", "LastName", "Email", "Phone", "Address", "City", "State",
                    "ZipCode"]

PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "Category", "SubCategory", "Price", "StockQty", "Supplier",
    "src_created_date", "src_modified_date", "datasource", "product_key", "is_quarantined"]
PRODUCT_TRACKED = ["ProductName", "Category", "SubCategory", "Price", "StockQty", "Supplier"]

ORDER_COLUMNS = [
    "OrderID", "CustomerID", "OrderDate", "ShipDate", "Status", "TotalAmount",
    "PaymentMethod", "ShippingAddress", "src_insert_date", "src_modified_date",
    "datasource", "order_key", "FK_CustomerKey", "is_quarantined"]

ORDER_ITEM_COLUMNS = [
    "OrderItemID", "OrderID", "ProductID", "Quantity", "UnitPrice", "Discount",
    "LineTotal", "src_insert_date", "datasource", "order_item_key", "FK_OrderKey",
    "FK_ProductKey", "is_quarantined"]

CATEGORY_COLUMNS = ["CategoryID", "CategoryName", "ParentCategory", "datasource",
                    "category_key", "is_quarantined"]

REVIEW_COLUMNS = ["ReviewID", "ProductID", "CustomerID", "Rating", "ReviewText",
                  "ReviewDate", "datasource", "is_quarantined"]

AUDIT = ["inserted_date", "modified_date", "is_current"]

# A row is quarantined when a required column is blank or a value is out of range.
REQUIRED = {
    "customers": ["CustomerID", "Email", "FirstName"],
    "products": ["ProductID", "ProductName", "Price"],
    "orders": ["OrderID", "CustomerID", "OrderDate"],
    "order_items": ["OrderItemID", "OrderID", "ProductID", "Quantity"],
    "product_categories": ["CategoryID", "CategoryName"],
    "product_reviews": ["ReviewID", "ProductID", "CustomerID", "Rating"],
}
OUT_OF_RANGE = {
    "products": {"Price": "Price <= 0"},
    "order_items": {"Quantity": "Quantity <= 0"},
    "product_reviews": {"Rating": "Rating NOT BETWEEN 1 AND 5"},
}


def _flagged(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``is_quarantined`` by the rules of the silver ``table``."""
    df = quarantine_required(df, REQUIRED[table])
    for bad in OUT_OF_RANGE.get(table, {}).values():
        df = quarantine_rules(df, F.expr(bad))
    return df


def _conformed(frames: dict[str, DataFrame], entity: str) -> DataFrame:
    """Every store's rows under the common column names, tagged with the store and stacked."""
    stores = []
    for store, rows in frames.items():
        layout = table_layout(rows.columns, entity)
        rows = tag_source(cdm_rename(rows, layout.to_cdm), store)
        stores.append(normalize_discount(rows) if layout.percent_discount else rows)
    return union_sources(stores)


# ---- customers: type-2 history ------------------------------------------------
def customer_versions(frames: dict[str, DataFrame]) -> DataFrame:
    """Every source row of both stores' customers under the common names, with its key."""
    return _conformed(frames, "customers").withColumn("customer_key", entity_key("CustomerID"))


def customers_batch(frames: dict[str, DataFrame], per: tuple[str, ...] = ()) -> DataFrame:
    """``per`` names extra columns (such as a batch date) kept and deduplicated within."""
    df = customer_versions(frames)
    df = standardize_strings(df, ["FirstName", "LastName", "City"])
    df = deduplicate(df, ["customer_key", *per], "ModifiedDate")
    df = _flagged(df, "customers")
    df = cdm_rename(df, {"CreatedDate": "src_created_date",
                         "ModifiedDate": "src_modified_date"})
    return df.select(*CUSTOMER_COLUMNS, *per)


def update_customers(current: DataFrame | None, batch: DataFrame, run_ts: datetime,
                     null_safe: bool = False) -> DataFrame:
    return merge_scd2(current, batch, "customer_key", CUSTOMER_TRACKED, run_ts, null_safe) \
        .select(*CUSTOMER_COLUMNS, *AUDIT)


# ---- products: type-2 history -------------------------------------------------
def products_batch(frames: dict[str, DataFrame], per: tuple[str, ...] = ()) -> DataFrame:
    df = _conformed(frames, "products")
    df = df.withColumn("product_key", entity_key("ProductID"))
    df = standardize_strings(df, ["ProductName", "Category", "SubCategory"])
    df = deduplicate(df, ["product_key", *per], "ModifiedDate")
    df = _flagged(df, "products")
    df = cdm_rename(df, {"CreatedDate": "src_created_date",
                         "ModifiedDate": "src_modified_date"})
    return df.select(*PRODUCT_COLUMNS, *per)


def update_products(current: DataFrame | None, batch: DataFrame, run_ts: datetime,
                    null_safe: bool = False) -> DataFrame:
    return merge_scd2(current, batch, "product_key", PRODUCT_TRACKED, run_ts, null_safe) \
        .select(*PRODUCT_COLUMNS, *AUDIT)


# ---- orders: insert-only, first loaded version is permanent --------------------
def orders_batch(frames: dict[str, DataFrame], per: tuple[str, ...] = ()) -> DataFrame:
    df = _conformed(frames, "orders")
    df = df.withColumn("order_key", entity_key("OrderID"))
    df = deduplicate(df, ["order_key", *per], "ModifiedDate")
    return _order_rows(df).select(*ORDER_COLUMNS, *per)


def _order_rows(df: DataFrame) -> DataFrame:
    df = _flagged(df, "orders")
    df = df.withColumn("FK_CustomerKey", entity_key("CustomerID"))
    return cdm_rename(df, {"InsertDate": "src_insert_date", "ModifiedDate": "src_modified_date"})


def order_versions(frames: dict[str, DataFrame]) -> DataFrame:
    """Every conformed, flagged order version (no dedup); usable on streams."""
    df = _conformed(frames, "orders").withColumn("order_key", entity_key("OrderID"))
    return _order_rows(df).select(*ORDER_COLUMNS)


def update_orders(current: DataFrame | None, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """The rows to append: batch orders whose key silver does not hold yet."""
    return merge_insert_only(current, add_audit_columns(batch, run_ts), ["order_key"]) \
        .select(*ORDER_COLUMNS, *AUDIT)


# ---- order items: insert-only, no deduplication ---------------------------------
def order_items_batch(frames: dict[str, DataFrame], per: tuple[str, ...] = ()) -> DataFrame:
    df = _conformed(frames, "order_items")
    df = df.withColumn("Discount", F.col("Discount").cast("decimal(10,6)"))
    df = df.withColumns({"order_item_key": entity_key("OrderItemID"),
                         "FK_OrderKey": entity_key("OrderID"),
                         "FK_ProductKey": entity_key("ProductID")})
    df = _flagged(df, "order_items")
    df = cdm_rename(df, {"InsertDate": "src_insert_date"})
    return df.select(*ORDER_ITEM_COLUMNS, *per)


def update_order_items(current: DataFrame | None, batch: DataFrame,
                       run_ts: datetime) -> DataFrame:
    """The rows to append: every batch line whose key silver does not hold yet."""
    return merge_insert_only(current, add_audit_columns(batch, run_ts), ["order_item_key"],
                             store_known=True) \
        .select(*ORDER_ITEM_COLUMNS, *AUDIT)


# ---- product categories: replaced on every run ----------------------------------
def product_categories_batch(frames: dict[str, DataFrame]) -> DataFrame:
    df = _conformed(frames, "product_categories")
    df = df.withColumn("category_key", entity_key("CategoryID"))
    df = _flagged(df, "product_categories")
    return df.select(*CATEGORY_COLUMNS)


# ---- product reviews: typed, checked, insert-only by review ID -------------------
def review_rows(landed: DataFrame) -> DataFrame:
    """Typed, flagged review rows (no dedup); usable on streams."""
    return _flagged(type_reviews(landed), "product_reviews").select(*REVIEW_COLUMNS)


def product_reviews_batch(landed: DataFrame, run_ts: datetime) -> DataFrame:
    """Reviews as bronze holds them (empty text already NULL) -> typed, flagged batch."""
    df = add_audit_columns(review_rows(landed), run_ts)
    df = deduplicate(df, ["ReviewID"], "ReviewDate")
    return df.select(*REVIEW_COLUMNS, *AUDIT)


def reviews_from_landing_table(landing: DataFrame) -> DataFrame:
    """The review feed read from a Parquet copy: empty text becomes NULL, as in CSV."""
    return blank_to_null(landing)


def update_product_reviews(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The reviews to append. One without an ID is new in every run, but not when the same
    run is repeated."""
    if current is not None:
        written = current.filter(F.col("ReviewID").isNull()).select(
            F.col("inserted_date").alias("written_at")).distinct()
        batch = batch.join(written, F.col("ReviewID").isNull()
                           & (F.col("inserted_date") == F.col("written_at")), "left_anti")
    return merge_insert_only(current, batch, ["ReviewID"])


# ---- persisting -------------------------------------------------------------------
# Insert-only tables are bucketed on the key of the fact join, so building the fact
# joins orders and lines bucket by bucket without a shuffle, and the insert-only
# merge of orders shuffles only the incoming batch.
BUCKETS = {"orders": {"bucket_by": "order_key"}, "order_items": {"bucket_by": "FK_OrderKey"}}
# Type-2 tables are partitioned by version state: "current" holds every current row
# and "expired-<run>" the versions that run expired. A merge reads only "current".
VERSION_STATE = "version_state"
CURRENT = "current"


def expired_label(run_time: F.Column) -> F.Column:
    """The partition of the versions that a run expired, named by its UTC time in microseconds."""
    return F.concat(F.lit("expired-"), F.unix_micros(run_time).cast("string"))


def version_state(run_column: str = "modified_date") -> F.Column:
    """``current``, or the label of the run that expired the version."""
    return F.when(F.col("is_current"), F.lit(CURRENT)).otherwise(expired_label(F.col(run_column)))


def write_history(warehouse: Warehouse, name: str, history_rows: DataFrame,
                  expired_label: str | None = None, also_empty: list[str] | None = None) -> None:
    """Store rows of a type-2 table into their version-state partitions.

    Only the partitions present in ``history_rows`` are replaced; "current" is
    re-pointed last, so a run that stops early is recomputed from the unchanged
    current rows and rewrites the same partitions. ``expired_label`` puts every
    expired row into one partition of that name (used when a backfill writes the
    history of many runs at once). Partitions in ``also_empty`` are replaced even without rows.
    """
    state = version_state() if expired_label is None else F.when(
        F.col("is_current"), F.lit(CURRENT)).otherwise(F.lit(expired_label))
    rows = history_rows.withColumn(VERSION_STATE, state)
    warehouse.replace_partitions(SILVER, name, rows, VERSION_STATE, point_last=CURRENT,
                                 also_empty=also_empty)


# Keys whose rows a stream may send again in a later micro-batch.
STREAM_KEYS = {"orders": "order_key", "order_items": "order_item_key", "product_reviews": "ReviewID"}


def stored_table(warehouse: Warehouse, name: str) -> DataFrame:
    """A stored silver table with its columns only (no storage partition column).

    In a table that a stream appends to, the latest micro-batch holding a key has its row.
    """
    table = warehouse.table(SILVER, name)
    if MICRO_BATCH in table.columns and name in STREAM_KEYS:
        key = STREAM_KEYS[name]
        rest = [c for c in table.columns if c not in (key, MICRO_BATCH)]
        newest = table.groupBy(key).agg(F.max_by(F.struct(*rest), MICRO_BATCH).alias("row"))
        return newest.select(key, "row.*").select(*[c for c in table.columns if c != MICRO_BATCH])
    return table.drop(VERSION_STATE, MICRO_BATCH)


def current_rows(warehouse: Warehouse, name: str) -> DataFrame | None:
    """The current rows of a stored type-2 table, read from its "current" partition."""
    if not warehouse.exists(SILVER, name):
        return None
    return warehouse.table(SILVER, name).filter(F.col(VERSION_STATE) == CURRENT) \
        .drop(VERSION_STATE)


def _update_history(warehouse: Warehouse, name: str, batch: DataFrame, key: str,
                    tracked: list[str], columns: list[str], run_ts: datetime,
                    null_safe: bool) -> None:
    changes = merge_scd2_current(current_rows(warehouse, name), batch, key, tracked, run_ts,
                                 null_safe).select(*columns, *AUDIT)
    rewritten: list[str] = []
    if warehouse.exists(SILVER, name):
        run_time = F.lit(run_ts).cast("timestamp")
        before = warehouse.table(SILVER, name).filter(F.col(VERSION_STATE) == expired_label(run_time))
        if (attempted := before.select(VERSION_STATE).first()) is not None:
            # An earlier attempt of this run expired versions too. They stay in its partition,
            # once each, unless they are current: an attempt may have ended between the two.
            version = [*columns, "inserted_date"]
            missing = before.select(*version).subtract(changes.select(*version))
            changes = changes.unionByName(missing.select(
                *version, run_time.alias("modified_date"), F.lit(False).alias("is_current")))
            rewritten = [attempted[0]]
    write_history(warehouse, name, changes, also_empty=rewritten)


class SilverBatches:
    """One run's input: both stores' bronze rows per entity, and the review feed.

    Each part is a DataFrame (reviews), a ``{datasource: DataFrame}`` dict, a
    zero-argument function returning one (read on first use), or absent.
    """

    FIELDS = ("customers", "products", "orders", "order_items", "product_categories",
              "product_reviews")

    def __init__(self, **parts):
        unknown = set(parts) - set(self.FIELDS)
        if unknown:
            raise TypeError(f"unknown silver inputs: {sorted(unknown)}")
        self._parts = dict(parts)

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in self.FIELDS:
            raise AttributeError(name)
        value = self._parts.get(name)
        if callable(value):
            value = value()
            self._parts[name] = value
        return value


def run_silver(warehouse: Warehouse, batches: SilverBatches, run_ts: datetime,
               null_safe: bool = False, max_concurrent: int = 6) -> None:
    """Apply one run's batches to the stored silver tables.

    Type-2 tables merge the batch into their "current" partition and add one
    partition of the versions the run expired; insert-only tables append only
    their new keys (orders and lines into their buckets); categories are replaced.
    Tables that others refer to come first: customers, products and categories, then orders
    and reviews, then order lines; each of these groups is written concurrently. Repeating
    a run changes nothing.
    """
    def current(name):
        return warehouse.table_or_none(SILVER, name)

    first, second, third = [], [], []
    if batches.customers is not None:
        first.append(lambda: _update_history(
            warehouse, "customers", customers_batch(batches.customers), "customer_key",
            CUSTOMER_TRACKED, CUSTOMER_COLUMNS, run_ts, null_safe))
    if batches.products is not None:
        first.append(lambda: _update_history(
            warehouse, "products", products_batch(batches.products), "product_key",
            PRODUCT_TRACKED, PRODUCT_COLUMNS, run_ts, null_safe))
    if batches.product_categories is not None:
        first.append(lambda: warehouse.replace(
            SILVER, "product_categories", product_categories_batch(batches.product_categories)))
    if batches.orders is not None:
        second.append(lambda: warehouse.append(SILVER, "orders", update_orders(
            current("orders"), orders_batch(batches.orders), run_ts), **BUCKETS["orders"]))
    if batches.order_items is not None:
        third.append(lambda: warehouse.append(SILVER, "order_items", update_order_items(
            current("order_items"), order_items_batch(batches.order_items), run_ts),
            **BUCKETS["order_items"]))
    if batches.product_reviews is not None:
        second.append(lambda: warehouse.append(SILVER, "product_reviews", update_product_reviews(
            current("product_reviews"), product_reviews_batch(batches.product_reviews, run_ts))))
    warehouse.ensure_layers(SILVER)
    for tasks in (first, second, third):
        run_concurrently(tasks, max_concurrent)


class TableSet:
    """Named DataFrames built on first use, so a job only plans the tables it reads."""

    def __init__(self, **factories):
        self._factories = factories
        self._built = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._factories:
            raise AttributeError(name)
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def names(self) -> list[str]:
        return list(self._factories)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self._factories}


SILVER_NAMES = ("customers", "products", "orders", "order_items", "product_categories",
                "product_reviews")


class SilverTables(TableSet):
    """The six silver tables (stored, or computed lazily)."""

    def __init__(self, customers=None, products=None, orders=None, order_items=None,
                 product_categories=None, product_reviews=None):
        given = dict(zip(SILVER_NAMES, (customers, products, orders, order_items,
                                        product_categories, product_reviews)))
        super().__init__(**{n: (lambda d: lambda: d)(df) for n, df in given.items()
                            if df is not None})

    @classmethod
    def lazy(cls, **factories) -> "SilverTables":
        tables = cls.__new__(cls)
        TableSet.__init__(tables, **factories)
        return tables

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "SilverTables":
        return cls.lazy(**{n: (lambda n: lambda: stored_table(warehouse, n))(n)
                           for n in SILVER_NAMES})


def first_load_silver(batches: SilverBatches, run_ts: datetime) -> SilverTables:
    """Silver as one run into empty tables leaves it, as lazy DataFrames (no writes)."""
    return SilverTables.lazy(
        customers=lambda: update_customers(None, customers_batch(batches.customers), run_ts),
        products=lambda: update_products(None, products_batch(batches.products), run_ts),
        orders=lambda: update_orders(None, orders_batch(batches.orders), run_ts),
        order_items=lambda: update_order_items(None, order_items_batch(batches.order_items),
                                               run_ts),
        product_categories=lambda: product_categories_batch(batches.product_categories),
        product_reviews=lambda: update_product_reviews(
            None, product_reviews_batch(batches.product_reviews, run_ts)))

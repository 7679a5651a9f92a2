"""Reports that watch source quality and what the warehouse keeps or loses.

Counts over silver tables, orphaned computed keys, duplicated lines, order status
history, late lines, rating summaries, the category hierarchy and its fit with
product attributes.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import deduplicate
from quayside.operators.hierarchy import resolve_hierarchy
from quayside.functions.quality import is_blank
from quayside.plans.silver import OUT_OF_RANGE, REQUIRED, SilverTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, every version and flag included."""
    return _union([t.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, t in tables.items()])


def rows_by_store(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, datasource, row_count``: each store's rows, without expired versions."""
    kept = {name: t.filter("is_current") if "is_current" in t.columns else t
            for name, t in tables.items()}
    return _union([t.groupBy("datasource").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "datasource", "row_count")
                   for name, t in kept.items()])


def quarantine_counts(table: DataFrame) -> DataFrame:
    """``is_quarantined, cnt`` over all rows of a silver table."""
    return table.groupBy("is_quarantined").agg(F.count(F.lit(1)).alias("cnt")) \
        .orderBy("is_quarantined")


def version_counts(table: DataFrame) -> DataFrame:
    """``is_current, cnt``: current rows against expired versions."""
    return table.groupBy("is_current").agg(F.count(F.lit(1)).alias("cnt")) \
        .orderBy("is_current")


def key_history(customers: DataFrame, prefix: str) -> DataFrame:
    """Every version of the customers whose key starts with ``prefix``, oldest first."""
    return (customers.filter(F.col("customer_key").startswith(prefix))
            .select("customer_key", "City", "is_current", "inserted_date", "modified_date")
            .orderBy("customer_key", "inserted_date"))


def quarantine_summary(silver: SilverTables) -> DataFrame:
    """Per silver table and store: total rows and quarantined rows."""
    return _union([
        t.groupBy("datasource").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("is_quarantined")).alias("quarantined_rows"))
        .select(F.lit(name).alias("table_name"), "datasource", "total_rows",
                "quarantined_rows")
        for name, t in silver.as_dict().items()])


# The column that names a row of each silver table.
ROW_KEYS = {"customers": "customer_key", "products": "product_key", "orders": "order_key",
            "order_items": "order_item_key", "product_categories": "category_key",
            "product_reviews": "ReviewID"}


def quarantine_review_list(silver: SilverTables) -> DataFrame:
    """Every quarantined silver row with the columns at fault, in the table's column order."""
    def faulty(name: str, table: DataFrame) -> F.Column:
        ranges = OUT_OF_RANGE.get(name, {})
        return F.concat_ws(", ", *[
            F.when(is_blank(c) | F.expr(ranges.get(c, "false")), F.lit(c))
            for c in table.columns if c in REQUIRED[name]])

    return _union([
        table.filter("is_quarantined").select(
            F.lit(name).alias("table_name"), F.col(ROW_KEYS[name]).alias("row_key"), "datasource",
            faulty(name, table).alias("faulty_columns"))
        for name, table in silver.as_dict().items()])


def history_parts(name: str, table: DataFrame, expired_before: DataFrame) -> DataFrame:
    """Rows per part of a type-2 table: the current versions, and those each run expired.

    ``expired_before`` holds versions that earlier merges expired; ``lost_rows`` counts those
    of them that ``table`` no longer holds unchanged.
    """
    def part(rows: DataFrame, count: int, lost: int) -> DataFrame:
        return rows.select(F.when(~F.col("is_current"), F.col("modified_date")).alias("expired_at"),
                           F.lit(count).alias("count"), F.lit(lost).alias("lost"))

    rows = part(table, 1, 0).unionByName(part(expired_before.exceptAll(table), 0, 1))
    return rows.groupBy("expired_at").agg(
        F.sum("count").alias("row_count"), F.sum("lost").alias("lost_rows")).select(
        F.lit(name).alias("table_name"), "expired_at", "row_count", "lost_rows")


def _orphans(name: str, referring: DataFrame, fk: str, target: DataFrame,
             key: str) -> DataFrame:
    """Referring rows and distinct keys whose ``fk`` matches no ``key`` of ``target``.

    References are first counted per key (a map-side-combined aggregate), so the
    anti-join sees one row per key however many rows share a hot key.
    """
    refs = referring.groupBy(F.col(fk).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    lost = refs.join(target.select(F.col(key).alias("k")).distinct(), "k", "left_anti")
    return lost.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.count(F.lit(1)).alias("orphan_keys")) \
        .select(F.lit(name).alias("check_name"), "orphan_rows", "orphan_keys")


def orphan_foreign_keys(silver: SilverTables) -> DataFrame:
    """Computed foreign keys that point at no row, by check."""
    return _union([
        _orphans("item_order", silver.order_items, "FK_OrderKey", silver.orders, "order_key"),
        _orphans("item_product", silver.order_items, "FK_ProductKey", silver.products,
                 "product_key"),
        _orphans("order_customer", silver.orders, "FK_CustomerKey", silver.customers,
                 "customer_key"),
    ])


def duplicate_item_lines(lines: DataFrame) -> DataFrame:
    """Lines (``datasource, OrderItemID``) that arrive more than once.

    Two aggregations, both map-side combined: identical rows first collapse into
    one counted row, then each line ID sums its copies and counts its variants.
    """
    whole = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = whole.groupBy("datasource", "OrderItemID").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.filter(F.col("copies") > 1)


def latest_order_status(orders: DataFrame) -> DataFrame:
    """Per order and store: first and latest status, last change date, versions."""
    versions = orders.dropDuplicates()
    return versions.groupBy("datasource", "OrderID").agg(
        F.min_by("Status", "ModifiedDate").alias("first_status"),
        F.max_by("Status", "ModifiedDate").alias("latest_status"),
        F.max("ModifiedDate").alias("last_modified"),
        F.count(F.lit(1)).alias("versions"))


def late_arriving_lines(lines: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Distinct line rows that landed more than ``days`` days after their order date."""
    latest = deduplicate(orders, ["datasource", "OrderID"], "ModifiedDate") \
        .select("datasource", "OrderID", "OrderDate")
    lag = F.datediff("InsertDate", "OrderDate")
    # Each order has one row here, so deduplicating line rows after the join and
    # the filter is the same as before them, and shuffles only the late lines.
    late = lines.join(latest, ["datasource", "OrderID"]).filter(lag > days)
    return late.dropDuplicates(lines.columns).select(
        "datasource", "OrderItemID", "OrderID", "OrderDate", "InsertDate",
        lag.cast("int").alias("lag_days"))


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per store and product, over clean reviews: count, mean, min, max, latest date."""
    return (reviews.filter(~F.col("is_quarantined"))
            .groupBy("datasource", "ProductID")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("Rating").cast("double").alias("avg_rating"),
                 F.min("Rating").alias("min_rating"),
                 F.max("Rating").alias("max_rating"),
                 F.max("ReviewDate").alias("last_review")))


def category_tree(categories: DataFrame) -> DataFrame:
    """Each category's root, depth, path from the root and whether its chain broke.

    ``categories`` are silver categories (``category_key`` and both stores).
    """
    return resolve_hierarchy(categories, "datasource", "CategoryID", "ParentCategory",
                             "category_key", "CategoryName")


def _norm(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def product_category_check(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products whose (Category, SubCategory) does not fit the store's tree.

    A pair fits when a category named SubCategory has a parent named Category
    (names compared trimmed and case-insensitively).
    """
    cats = categories.select("datasource", "CategoryID", "ParentCategory",
                             _norm("CategoryName").alias("name"))
    parents = cats.select(F.col("datasource").alias("p_ds"),
                          F.col("CategoryID").alias("p_id"), F.col("name").alias("p_name"))
    pairs = cats.join(parents, (cats["datasource"] == parents["p_ds"])
                      & (cats["ParentCategory"] == parents["p_id"])) \
        .select("datasource", F.col("name").alias("sub"), F.col("p_name").alias("cat")) \
        .distinct()
    names = cats.select("datasource", F.col("name").alias("sub")).distinct()
    current = products.filter(F.col("is_current")).select(
        "product_key", "datasource", "Category", "SubCategory",
        _norm("Category").alias("cat"), _norm("SubCategory").alias("sub"))
    misfits = current.join(pairs, ["datasource", "sub", "cat"], "left_anti")
    named = misfits.join(names.withColumn("known", F.lit(True)),
                         ["datasource", "sub"], "left")
    return named.select(
        "product_key", "Category", "SubCategory",
        F.when(F.col("known").isNull(), F.lit("no_subcategory"))
         .otherwise(F.lit("wrong_parent")).alias("reason"))


def order_value_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact order count and approximate p50, p90, p99 of ``TotalAmount``.

    Each percentile is an actual order total whose rank is within ``1/accuracy``
    of the exact rank.
    """
    clean = orders.filter(~F.col("is_quarantined"))
    q = F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], accuracy)
    agg = clean.groupBy("datasource").agg(F.count(F.lit(1)).alias("orders"),
                                          q.alias("q"))
    return agg.select("datasource", "orders",
                      *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])]).orderBy("datasource")


def customer_as_of(history: DataFrame) -> DataFrame:
    """Project a customer history (already filtered to one instant) for display."""
    return history.select("customer_key", "FirstName", "LastName", "Email", "Phone",
                          "Address", "City", "State", "ZipCode", "is_quarantined",
                          "inserted_date")


def revenue_trace(order_items: DataFrame, orders: DataFrame, first: date, last: date) -> DataFrame:
    """Where the money of every order line ends: ``datasource, outcome, line_rows, amount``.

    ``outcome`` is the first that fits: the line is quarantined, its order is missing or
    quarantined, or dated outside the calendar from ``first`` to ``last``. Of equal rows that
    get further, one is ``reported`` and the others are ``repeated``; revenue counts both.
    """
    # Equal rows are counted first, so a line that is repeated very often joins its order once.
    lines = order_items.drop("inserted_date", "modified_date", "is_current")
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("rows"))
    dated = orders.select(F.col("order_key").alias("FK_OrderKey"), "OrderDate",
                          F.col("is_quarantined").alias("order_quarantined"))
    lost = (F.when(F.col("is_quarantined"), "line_quarantined")
            .when(F.col("order_quarantined").isNull(), "order_missing")
            .when(F.col("order_quarantined"), "order_quarantined")
            .when(~F.col("OrderDate").between(F.lit(first), F.lit(last)), "outside_calendar"))
    end = lambda outcome, rows: F.struct(outcome.alias("outcome"), rows.cast("long").alias("line_rows"))
    ends = F.when(lost.isNotNull(), F.array(end(lost, F.col("rows")))).otherwise(F.array(
        end(F.lit("reported"), F.lit(1)), end(F.lit("repeated"), F.col("rows") - 1)))
    return counted.join(dated, "FK_OrderKey", "left").select(
        "datasource", "LineTotal", F.inline(ends)).filter("line_rows > 0").groupBy("datasource", "outcome").agg(
        F.sum("line_rows").alias("line_rows"),
        F.sum(F.col("LineTotal") * F.col("line_rows")).cast("decimal(22,2)").alias("amount"))

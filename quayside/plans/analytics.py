"""Business questions answered over the gold star schema.

"Revenue" is ``ROUND(SUM(LineTotal), 2)`` and "orders" is an exact distinct count
of ``order_key``. None of the reports filters on order status: cancelled and
returned orders count.

Plans are shaped for skewed data: one product sits on about a tenth of all lines
and one customer places about a twentieth of the orders. Where a report groups by
a dimension attribute, the fact is first aggregated by its foreign key (a
map-side-combined hash aggregate), so the join to the dimension sees one row per
key instead of one per line, and no hot key reaches a join. Spark broadcasts the
calendar and other dimensions only where their known or measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.plans.gold import Gold

REVENUE = "decimal(23,2)"


def revenue(column: str = "LineTotal") -> F.Column:
    return F.round(F.sum(column), 2).cast(REVENUE)


def _calendar(gold: Gold, *columns: str) -> DataFrame:
    return gold.dim_date.select("date_key", *columns)


def _fact_on_calendar(gold: Gold, *columns: str) -> DataFrame:
    cal = _calendar(gold, *columns)
    return gold.fact_orders.join(cal, gold.fact_orders["FK_DateKey"] == cal["date_key"])


def monthly_revenue(gold: Gold) -> DataFrame:
    """``year, month_name, total_orders, total_revenue`` by calendar month, in order."""
    agg = (_fact_on_calendar(gold, "year", "month_number", "month_name")
           .groupBy("year", "month_number", "month_name")
           .agg(F.count_distinct("order_key").alias("total_orders"),
                revenue().alias("total_revenue")))
    return agg.orderBy("year", "month_number").select(
        "year", "month_name", "total_orders", "total_revenue")


def monthly_orders_approx(gold: Gold, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`monthly_revenue`, with HyperLogLog++ order counts (exact revenue).

    A sketch per month replaces the exact distinct count, whose shuffle of
    ``(month, order_key)`` pairs grows with the number of orders.
    """
    agg = (_fact_on_calendar(gold, "year", "month_number", "month_name")
           .groupBy("year", "month_number", "month_name")
           .agg(F.approx_count_distinct("order_key", relative_sd).alias("total_orders"),
                revenue().alias("total_revenue")))
    return agg.orderBy("year", "month_number").select(
        "year", "month_name", F.col("total_orders").cast("bigint"), "total_revenue")


def top_products(gold: Gold, k: int = 10) -> DataFrame:
    """The ``k`` (ProductName, Category) pairs with the most revenue.

    Equal names merge across stores and products. Ties are broken by name, then
    category.
    """
    per_product = (gold.fact_orders.groupBy("FK_ProductKey")
                   .agg(F.sum("Quantity").alias("qty"), F.sum("LineTotal").alias("amount")))
    named = per_product.join(gold.dim_product,
                             per_product["FK_ProductKey"] == gold.dim_product["product_key"])
    agg = named.groupBy("ProductName", "Category").agg(
        F.sum("qty").cast("bigint").alias("qty_sold"), revenue("amount").alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("ProductName").asc(),
                       F.col("Category").asc()).limit(k)


def customer_lifetime_value(gold: Gold, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most revenue, with their distinct order counts."""
    per_customer = (gold.fact_orders.groupBy("FK_CustomerKey")
                    .agg(F.count_distinct("order_key").alias("orders"),
                         F.sum("LineTotal").alias("amount")))
    dim = gold.dim_customer
    joined = per_customer.join(dim, per_customer["FK_CustomerKey"] == dim["customer_key"])
    out = joined.select(
        "customer_key",
        F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("name"),
        "State", "orders", F.round(F.col("amount"), 2).cast(REVENUE).alias("clv"))
    return out.orderBy(F.col("clv").desc(), F.col("customer_key").asc()).limit(k)


def category_quarterly_revenue(gold: Gold) -> DataFrame:
    """Revenue per product category, calendar year and ``FQ`` quarter label."""
    per_product = (_fact_on_calendar(gold, "year", "fiscal_quarter")
                   .groupBy("FK_ProductKey", "year", "fiscal_quarter")
                   .agg(F.sum("LineTotal").alias("amount")))
    dim = gold.dim_product.select("product_key", "Category")
    joined = per_product.join(dim, per_product["FK_ProductKey"] == dim["product_key"])
    agg = joined.groupBy("Category", "year", "fiscal_quarter").agg(
        revenue("amount").alias("revenue"))
    return agg.orderBy("year", "fiscal_quarter", "Category")


def payment_method_analysis(gold: Gold) -> DataFrame:
    """Orders and line-weighted average order value per exact payment text."""
    agg = gold.fact_orders.groupBy("PaymentMethod").agg(
        F.count_distinct("order_key").alias("orders"),
        F.round(F.avg("OrderTotalAmount"), 2).cast("decimal(13,2)").alias("avg_order_value"))
    return agg.orderBy(F.col("orders").desc(), F.col("PaymentMethod").asc())


def store_comparison(gold: Gold) -> DataFrame:
    """Revenue per store and calendar year."""
    agg = (_fact_on_calendar(gold, "year").groupBy("datasource", "year")
           .agg(revenue().alias("revenue")))
    return agg.orderBy("year", "datasource").select("datasource", "year", "revenue")


def weekend_vs_weekday(gold: Gold) -> DataFrame:
    """Orders and revenue on Saturdays and Sundays against other days."""
    day_type = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (_fact_on_calendar(gold, "is_weekend")
            .groupBy(day_type.alias("day_type"))
            .agg(F.count_distinct("order_key").alias("orders"), revenue().alias("revenue")))


def top_products_by_lines(gold: Gold, k: int = 10) -> DataFrame:
    """The ``k`` products on the most fact rows per store: ``datasource, product_key, lines``.

    Counts are exact (their error is zero, inside any approximation bound): a
    partial aggregate per product is already small. The top-k per store then keeps
    at most ``k`` rows per store and input partition before its shuffle, so no
    store's products are gathered into one task.
    """
    counts = (gold.fact_orders.groupBy("datasource", "FK_ProductKey")
              .agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("datasource").orderBy(F.col("lines").desc(),
                                                 F.col("FK_ProductKey").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("datasource", F.col("FK_ProductKey").alias("product_key"), "lines")
            .orderBy("datasource", F.col("lines").desc(), "product_key"))


def order_total_reconciliation(gold: Gold) -> DataFrame:
    """Per order: recorded total, sum of its fact lines, and the exact difference."""
    agg = gold.fact_orders.groupBy("order_key").agg(
        F.max("OrderTotalAmount").alias("TotalAmount"),
        F.sum("LineTotal").cast("decimal(22,2)").alias("lines_total"))
    return agg.select("order_key", "TotalAmount", "lines_total",
                      (F.col("TotalAmount") - F.col("lines_total")).cast("decimal(23,2)")
                      .alias("difference"))


def products_bought_together(gold: Gold, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products that most orders hold together with it.

    An order counts once per pair, however often its lines repeat. The join makes each pair
    of an order once; the counted pairs are then listed from both sides. Ties rank by key.
    """
    bought = gold.fact_orders.select("order_key", F.col("FK_ProductKey").alias("product")).distinct()
    other = bought.select("order_key", F.col("product").alias("partner"))
    pairs = (bought.join(other, "order_key").filter(F.col("product") < F.col("partner"))
             .groupBy("product", "partner").agg(F.count(F.lit(1)).alias("shared_orders")))
    both = F.explode(F.array(
        F.struct(F.col("product").alias("product_key"), F.col("partner").alias("other_product_key")),
        F.struct(F.col("partner").alias("product_key"), F.col("product").alias("other_product_key"))))
    best_first = Window.partitionBy("product_key").orderBy(
        F.col("shared_orders").desc(), F.col("other_product_key").asc())
    return (pairs.select(both.alias("pair"), "shared_orders").select("pair.*", "shared_orders")
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("product_key", "rank", "other_product_key", "shared_orders"))


def revenue_by_state_when_ordered(gold: Gold, customer_versions: DataFrame) -> DataFrame:
    """Orders and revenue per year and the state in which the customer lived when ordering.

    ``customer_versions`` holds every source row of a customer (``customer_key``, ``State``,
    ``ModifiedDate``). A version holds from its date until the next one's, the earliest also
    before its date; of versions with one date, the smallest state counts. Orders of unknown
    customers have a NULL state.
    """
    dated = customer_versions.groupBy("customer_key", "ModifiedDate").agg(F.min("State").alias("state"))
    by_date = Window.partitionBy("customer_key").orderBy(F.col("ModifiedDate").asc_nulls_last())
    lived = dated.select(
        "customer_key", "state",
        F.when(F.row_number().over(by_date) > 1, F.col("ModifiedDate"))
         .otherwise(F.lit("0001-01-01").cast("date")).alias("since"),
        F.coalesce(F.lead("ModifiedDate").over(by_date), F.lit("9999-12-31").cast("date")).alias("until"))
    orders = gold.fact_orders.groupBy("order_key", "FK_CustomerKey", "FK_DateKey").agg(
        F.sum("LineTotal").alias("amount")).withColumn(
        "ordered", F.to_date(F.col("FK_DateKey").cast("string"), "yyyyMMdd"))
    placed = orders.join(lived, (F.col("FK_CustomerKey") == F.col("customer_key"))
                         & (F.col("ordered") >= F.col("since"))
                         & (F.col("ordered") < F.col("until")), "left")
    return placed.groupBy(F.year("ordered").alias("year"), "state").agg(
        F.count(F.lit(1)).alias("total_orders"), revenue("amount").alias("total_revenue"))


def cross_store_customers(customers: DataFrame, store: str, other_store: str) -> DataFrame:
    """Pairs of customers of two stores who have used the same email address.

    ``customers`` holds every source row of both stores (``datasource``, ``customer_key``,
    ``Email``). Addresses are compared without surrounding spaces and letter case; blank ones
    match nothing.
    """
    address = F.lower(F.trim("Email"))
    used = customers.select("datasource", "customer_key", address.alias("address")).filter(
        F.col("address") != "").distinct()

    def keys(name: str, column: str) -> DataFrame:
        return used.filter(F.col("datasource") == name).select(
            F.col("customer_key").alias(column), "address")

    return keys(store, "store_a_key").join(keys(other_store, "store_b_key"), "address").groupBy(
        "store_a_key", "store_b_key").agg(F.count(F.lit(1)).alias("shared_emails"))

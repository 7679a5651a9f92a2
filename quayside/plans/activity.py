"""Orders and active customers of any period, from a summary that does not grow with sales.

Counting distinct customers over many overlapping periods would read the fact again for each.
Instead, every day on which a customer buys is stored with the next such day: in a period,
exactly one of a customer's days is followed by none within it, the last one. Customers with
the same two days are counted together, so the summary has at most one row for each store and
pair of days, and its counts are exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_activity(fact: DataFrame) -> DataFrame:
    """The summary: ``datasource, measure, day, until, number``.

    Measure ``orders`` counts each day's orders. Measure ``customers`` counts the day's buyers
    by the next day on which they bought again, null if they did not.
    """
    dated = fact.withColumn("day", F.to_date(F.col("FK_DateKey").cast("string"), "yyyyMMdd"))
    orders = dated.select("datasource", "day", "order_key").distinct().groupBy("datasource", "day").agg(
        F.count("order_key").alias("number")).select(
        "datasource", F.lit("orders").alias("measure"), "day", F.lit(None).cast("date").alias("until"), "number")
    # Few days remain for each customer, however many orders they place.
    days = dated.select("datasource", "FK_CustomerKey", "day").filter("FK_CustomerKey IS NOT NULL").distinct()
    following = F.lead("day").over(Window.partitionBy("datasource", "FK_CustomerKey").orderBy("day"))
    customers = days.withColumn("until", following).groupBy("datasource", "day", "until").agg(
        F.count(F.lit(1)).alias("number")).select(
        "datasource", F.lit("customers").alias("measure"), "day", "until", "number")
    return orders.unionByName(customers)


def activity_of_periods(summary: DataFrame, first: date, last: date, lengths: list[int]) -> DataFrame:
    """Orders and active customers of every period that ends from ``first`` to ``last``.

    One row per ``datasource``, ``period_end`` and length in ``days`` whose period holds an
    order, with ``total_orders`` and ``active_customers``. Each row of the summary counts from
    its own day until it leaves the period or its customers buy again; running sums of these
    changes are the counts.
    """
    counted = summary.withColumn("days", F.explode(F.lit(lengths)))
    end = F.least(F.expr("date_add(day, days)"), "until")
    changes = counted.select("datasource", "days", "measure", F.inline(F.array(
        F.struct(F.col("day").alias("period_end"), F.col("number").alias("change")),
        F.struct(end.alias("period_end"), (-F.col("number")).alias("change")))))
    calendar = summary.select("datasource").distinct().select(
        "datasource", F.explode(F.lit(lengths)).alias("days"), F.lit("orders").alias("measure"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("period_end"),
        F.lit(0).cast("long").alias("change"))
    number = lambda measure: F.sum(F.when(F.col("measure") == measure, F.col("change")).otherwise(0))
    daily = changes.unionByName(calendar).groupBy("datasource", "days", "period_end").agg(
        number("orders").alias("orders"), number("customers").alias("customers"))
    so_far = Window.partitionBy("datasource", "days").orderBy("period_end")
    return daily.select(
        "datasource", "period_end", "days", F.sum("orders").over(so_far).alias("total_orders"),
        F.sum("customers").over(so_far).alias("active_customers")).filter(
        F.col("period_end").between(F.lit(first), F.lit(last)) & (F.col("total_orders") > 0))

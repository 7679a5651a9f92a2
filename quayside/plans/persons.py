"""Persons behind the customer keys of all stores.

A person may register several times, in one store or in both. Keys that ever used the same email
address belong to one person, and so do keys that are connected over others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import component_roots


def person_of_customers(versions: DataFrame) -> DataFrame:
    """``customer_key, datasource, person_key`` for every key in ``versions``, old rows included.

    ``person_key`` is the person's smallest customer key. Addresses are compared in lower case and
    without surrounding white space; missing and blank ones connect nothing. Each key is linked
    only to the smallest key of its address, so an address that many share adds one link for each.
    """
    address = F.lower(F.regexp_replace("Email", r"^\s+|\s+$", ""))
    used = versions.select("customer_key", address.alias("address")).filter("address <> ''").distinct()
    first = used.groupBy("address").agg(
        F.min("customer_key").alias("b"), F.count(F.lit(1)).alias("keys")).filter("keys > 1")
    roots = component_roots(used.join(first, "address").select(F.col("customer_key").alias("a"), "b"))
    keys = versions.select("customer_key", "datasource").filter("customer_key IS NOT NULL").distinct()
    return keys.join(roots.withColumnRenamed("node", "customer_key"), "customer_key", "left").select(
        "customer_key", "datasource", F.coalesce("root", "customer_key").alias("person_key"))


def person_totals(persons: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per person: keys, stores, distinct orders and revenue over all their keys.

    An order has one customer, so orders are counted per key before keys are brought together.
    """
    # Orders first: a customer with very many orders is then added up in many tasks.
    orders = fact.groupBy("FK_CustomerKey", "order_key").agg(F.sum("LineTotal").alias("amount"))
    bought = orders.groupBy(F.col("FK_CustomerKey").alias("customer_key")).agg(
        F.count("order_key").alias("orders"), F.sum("amount").alias("amount"))
    return persons.join(bought, "customer_key", "left").groupBy("person_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("datasource").cast("int").alias("stores"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))

"""Resolve a parent-pointer hierarchy: root, depth and path of every node.

Pointer jumping: each round joins every unresolved node with the node its chain
has reached so far, doubling the resolved chain length, so a hierarchy of depth
``d`` needs about ``log2(d)`` rounds whatever its size. Each round is cut from the
previous one's lineage with a reliable checkpoint, so plans stay small and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_hierarchy(nodes: DataFrame, group_col: str, id_col: str, parent_col: str,
                      key_col: str, name_col: str, separator: str = " > ") -> DataFrame:
    """For each node: ``root_key, depth, path, broken``.

    Parents are looked up by ``id_col`` within the same ``group_col``. ``path``
    joins ``name_col`` from the root down to the node. A chain that reaches a
    parent ID naming no node stops there (``broken``, root = last node found); a
    chain caught in a cycle has NULL ``root_key``, ``depth`` and ``path`` and is
    ``broken``. Node IDs must be unique within a group.
    """
    base = nodes.select(
        F.col(group_col).alias("g"), F.col(id_col).alias("id"),
        F.col(parent_col).alias("parent"), F.col(key_col).alias("key"),
        F.col(name_col).alias("name"))
    # state: top = farthest node reached; nxt = top's parent id; status open/root/broken
    state = base.select(
        "g", "id", "key",
        F.col("key").alias("top_key"),
        F.col("parent").alias("nxt"),
        F.lit(0).alias("hops"),
        F.col("name").alias("path"),
        F.when(F.col("parent").isNull(), F.lit("root")).otherwise(F.lit("open")).alias("status"))
    state = state.checkpoint()
    node_count = state.count()
    max_rounds = max(1, math.ceil(math.log2(node_count + 1)) + 1)

    for _ in range(max_rounds):
        if state.filter(F.col("status") == "open").limit(1).count() == 0:
            break
        ahead = state.select(
            F.col("g").alias("a_g"), F.col("id").alias("a_id"),
            F.col("top_key").alias("a_top"), F.col("nxt").alias("a_nxt"),
            F.col("hops").alias("a_hops"), F.col("path").alias("a_path"),
            F.col("status").alias("a_status"))
        stepped = state.join(
            ahead, (F.col("status") == "open") & (F.col("g") == F.col("a_g"))
            & (F.col("nxt") == F.col("a_id")), "left")
        is_open = F.col("status") == "open"
        found = F.col("a_id").isNotNull()
        state = stepped.select(
            "g", "id", "key",
            F.when(is_open & found, F.col("a_top")).otherwise(F.col("top_key")).alias("top_key"),
            F.when(is_open & found, F.col("a_nxt")).otherwise(F.col("nxt")).alias("nxt"),
            F.when(is_open & found, F.col("hops") + 1 + F.col("a_hops"))
             .otherwise(F.col("hops")).alias("hops"),
            F.when(is_open & found, F.concat_ws(separator, F.col("a_path"), F.col("path")))
             .otherwise(F.col("path")).alias("path"),
            F.when(is_open & ~found, F.lit("broken"))
             .when(is_open, F.col("a_status"))
             .otherwise(F.col("status")).alias("status"),
        ).checkpoint()

    cyclic = (F.col("status") == "open") | (F.col("hops") >= F.lit(node_count))
    return state.select(
        "key",
        F.when(cyclic, F.lit(None).cast("string")).otherwise(F.col("top_key")).alias("root_key"),
        F.when(cyclic, F.lit(None).cast("int")).otherwise(F.col("hops").cast("int")).alias("depth"),
        F.when(cyclic, F.lit(None).cast("string")).otherwise(F.col("path")).alias("path"),
        (cyclic | (F.col("status") == "broken")).alias("broken"),
    ).withColumnRenamed("key", key_col)

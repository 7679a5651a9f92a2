"""Merges without a transactional table format.

* :func:`merge_insert_only` inserts batch rows whose key the target lacks.
* :func:`merge_scd2` applies one batch to a type-2 history as a single plan.
* :func:`scd2_replay` builds the history that applying many dated batches one
  after another would leave, in one set-based job.
* :func:`version_as_of` reads a history as it stood at a processing time.

The caller persists the result (see :class:`quayside.warehouse.Warehouse`).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.conform import add_audit_columns
from quayside.session import stored

AUDIT_COLUMNS = ("inserted_date", "modified_date", "is_current")


def merge_insert_only(target: DataFrame | None, batch: DataFrame,
                      key_columns: list[str], store_known: bool = False) -> DataFrame:
    """The batch rows to insert: those whose key occurs in no target row.

    Existing rows are never updated. Every copy of a new key is inserted, repeats
    included. NULL keys never match, so they are always inserted. Only the key
    columns of the target are read.

    The stored keys are first reduced to those the batch mentions (a semi-join
    with the batch's distinct keys, which adaptive execution broadcasts when the
    batch is small, so the stored side is scanned without a shuffle); the final
    anti-join then pairs two small inputs.

    ``store_known`` suits a large batch of mostly new keys that no earlier step shuffles
    by key. The few stored keys it mentions are written below ``spark.checkpoint.dir``
    first, so Spark knows their size and broadcasts them instead of shuffling the batch.
    """
    if target is None:
        return batch
    mentioned = batch.select(*key_columns).distinct()
    known = target.select(*key_columns).join(mentioned, on=key_columns, how="left_semi")
    if store_known:
        known = stored(known.distinct(), "known-keys")
    return batch.join(known, on=key_columns, how="left_anti")


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def merge_scd2(target: DataFrame | None, batch: DataFrame, key_column: str,
               compare_columns: list[str], run_ts: datetime,
               null_safe: bool = False) -> DataFrame:
    """Apply ``batch`` (one row per key) to a type-2 history; returns the new table.

    For a key with a current row and a batch row, if any compared column differs,
    the current row expires (``is_current`` false, ``modified_date`` = run time)
    and the batch row is inserted; otherwise the current row stays and changes to
    other columns are ignored. New keys are inserted; current rows missing from the
    batch and expired rows are kept as they are. By default a comparison with NULL
    is no difference (SQL ``<>``); ``null_safe`` counts a change to or from NULL.

    One full outer join of current rows and batch emits one or two rows per key;
    expired history passes through without a shuffle.
    """
    if target is None:
        return add_audit_columns(batch, run_ts)
    history = target.filter(~F.col("is_current")).select(*batch.columns, *AUDIT_COLUMNS)
    changes = merge_scd2_current(target.filter(F.col("is_current")), batch, key_column,
                                 compare_columns, run_ts, null_safe)
    return history.unionByName(changes)


def merge_scd2_current(current: DataFrame | None, batch: DataFrame, key_column: str,
                       compare_columns: list[str], run_ts: datetime,
                       null_safe: bool = False) -> DataFrame:
    """The merge's effect on the current rows: every row that is current afterwards,
    plus the rows this run expires. Expired history is neither read nor needed.

    Current rows whose key the batch does not mention pass through unchanged; only
    those it mentions (found with a semi-join on the batch's distinct keys, which
    adaptive execution broadcasts for an incremental batch) enter the full outer
    join, so the bulk of the current rows is scanned but never shuffled.
    """
    stamped = add_audit_columns(batch, run_ts)
    if current is None:
        return stamped
    columns = list(stamped.columns)
    current = current.select(*columns)
    mentioned = stamped.select(key_column).distinct()
    untouched = current.join(mentioned, key_column, "left_anti")
    current = current.join(mentioned, key_column, "left_semi")
    current = current.select(
        *[F.col(f"`{c}`").alias(f"t__{c}") for c in columns], F.lit(True).alias("t__hit"))
    incoming = stamped.select(
        *[F.col(f"`{c}`").alias(f"b__{c}") for c in columns], F.lit(True).alias("b__hit"))
    joined = current.join(incoming, F.col(f"t__{key_column}") == F.col(f"b__{key_column}"),
                          "full_outer")

    has_old = F.col("t__hit").isNotNull()
    has_new = F.col("b__hit").isNotNull()
    changed = has_old & has_new & reduce(
        lambda a, b: a | b,
        [_differs(F.col(f"t__{c}"), F.col(f"b__{c}"), null_safe) for c in compare_columns])
    now = F.lit(run_ts).cast("timestamp")

    def old_value(c: str) -> Column:
        if c == "is_current":
            return F.when(changed, F.lit(False)).otherwise(F.col("t__is_current"))
        if c == "modified_date":
            return F.when(changed, now).otherwise(F.col("t__modified_date"))
        return F.col(f"t__{c}")

    old_row = F.struct(*[old_value(c).alias(c) for c in columns])
    new_row = F.struct(*[F.col(f"b__{c}").alias(c) for c in columns])
    emitted = F.filter(
        F.array(F.when(has_old, old_row), F.when(has_new & (~has_old | changed), new_row)),
        lambda r: r.isNotNull())
    merged = joined.select(F.explode(emitted).alias("r")).select("r.*")
    return untouched.select(*columns).unionByName(merged)


def _version_flags(key_column: str, compare_columns: list[str]):
    """A per-partition fold marking the rows that start a new version.

    Rows arrive sorted by key and batch order; the state is the key's current row,
    carried across Arrow batches, so no group is ever collected into memory.
    """
    def differs(old, new) -> bool:
        return old is not None and new is not None and old != new

    def fold(batches):
        last_key, current = object(), None
        for pdf in batches:
            keys = pdf[key_column].tolist()
            values = pdf[compare_columns].astype(object).where(
                pdf[compare_columns].notna(), None).values.tolist()
            flags = []
            for key, row in zip(keys, values):
                if key != last_key:
                    last_key, current = key, row
                    flags.append(True)
                elif any(differs(o, n) for o, n in zip(current, row)):
                    current = row
                    flags.append(True)
                else:
                    flags.append(False)
            yield pdf.assign(__starts_version=pd.Series(flags, index=pdf.index, dtype=bool))
    return fold


def scd2_replay(batches: DataFrame, key_column: str, compare_columns: list[str],
                batch_column: str, run_ts_column: str, null_safe: bool = False,
                tie_breakers: list[str] | None = None) -> DataFrame:
    """The history left by applying dated batches one after another with :func:`merge_scd2`.

    ``batches`` holds one row per key and batch; ``batch_column`` orders the
    batches and ``run_ts_column`` is each batch's run time. A row starts a version
    when a compared column differs from the key's current row (whose values are
    those of the last row that started a version); such a row is inserted at its
    run time and expires at the run time of the key's next version.

    A row equal to its predecessor never starts a version, and is dropped first. When NULLs
    count as values, and for keys without NULLs, every other row does start one. Where a
    comparison with NULL is no difference, a row must be held against the key's current
    row, which may lie far back: only the keys with NULLs are folded in Python for this.
    """
    order = [batch_column] + list(tie_breakers or [])
    by_key = Window.partitionBy(key_column)
    in_order = by_key.orderBy(*order)
    compared = F.struct(*compare_columns)
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in compare_columns])
    changed = (batches.withColumns({
        "__changed": ~compared.eqNullSafe(F.lag(compared).over(in_order)),
        "__nulls": F.max(has_null).over(by_key)})
        .filter("__changed").drop("__changed"))

    def dated(versions: DataFrame) -> DataFrame:
        started, ended = F.col(run_ts_column).cast("timestamp"), F.col("__next_run")
        return versions.withColumn(
            "__next_run", F.lead(F.col(run_ts_column)).over(in_order).cast("timestamp")
        ).withColumns({
            "inserted_date": started,
            "modified_date": F.coalesce(ended, started),
            "is_current": ended.isNull(),
        }).drop("__next_run")

    if null_safe:
        return dated(changed.drop("__nulls"))
    flagged_schema = T.StructType(batches.schema.fields + [
        T.StructField("__starts_version", T.BooleanType(), False)])
    folded = (changed.filter("__nulls").drop("__nulls").repartition(key_column)
              .sortWithinPartitions(key_column, *order)
              .mapInPandas(_version_flags(key_column, compare_columns),
                           flagged_schema)
              .filter("__starts_version").drop("__starts_version"))
    return dated(changed.filter("NOT __nulls").drop("__nulls")).unionByName(dated(folded))


def version_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """The versions valid at processing time ``as_of``: one per key at most.

    A version is valid when it was inserted at or before ``as_of`` and is still
    current or expired after it.
    """
    ts = F.lit(as_of).cast("timestamp")
    return history.filter((F.col("inserted_date") <= ts)
                          & (F.col("is_current") | (F.col("modified_date") > ts)))

"""Keep one row per key: the latest or the earliest by an order column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, key_columns: list[str], order_column: str,
                ascending: bool = False, tie_breakers: list[str] | None = None) -> DataFrame:
    """One whole row per key, the greatest (or, ascending, smallest) ``order_column``.

    NULL order values lose when descending and win when ascending; NULL keys form
    one group. Ties are broken by ``tie_breakers`` (default: every other column),
    so the same input always keeps the same row and a replayed batch is a no-op.

    Planned as ``row_number() == 1``, which Spark runs as a partial top-1 per key
    before the shuffle (``WindowGroupLimit``), so a hot key sends at most one row
    per input partition across the network.
    """
    order = F.col(order_column).asc_nulls_first() if ascending \
        else F.col(order_column).desc_nulls_last()
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in key_columns and c != order_column]
    window = Window.partitionBy(*key_columns).orderBy(
        order, *[F.col(f"`{c}`").asc_nulls_first() for c in tie_breakers])
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(window)).filter(F.col(rn) == 1).drop(rn)


def dedup_latest(df: DataFrame, key_columns: list[str], order_column: str) -> DataFrame:
    """The latest row per key."""
    return deduplicate(df, key_columns, order_column, ascending=False)


def dedup_earliest(df: DataFrame, key_columns: list[str], order_column: str) -> DataFrame:
    """The earliest row per key, such as the first version of an order."""
    return deduplicate(df, key_columns, order_column, ascending=True)

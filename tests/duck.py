"""Run reference SQL in DuckDB over the landed tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    return ("s", v)


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck, ordered: bool = False) -> None:
    got = norm_rows(spark_rows)
    want = norm_rows(duck)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}"

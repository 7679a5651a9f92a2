"""Dedup, merges, history replay and hierarchy resolution (on rows made up for the tests)."""

import random
from datetime import date

from pyspark.sql import functions as F
from quayside.operators.dedup import dedup_earliest, dedup_latest
from quayside.operators.hierarchy import resolve_hierarchy
from quayside.operators.merge import merge_insert_only, merge_scd2, scd2_replay
from quayside.session import utc

T0, T1, T2, T3 = utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 3, 1), utc(2025, 4, 1)


def test_dedup_keeps_one_whole_row_per_key(spark):
    days = [(dock, date(2024, 5, day), f"{dock}{day}") for dock in "NS" for day in (9, 3, 27)]
    df = spark.createDataFrame(days, "dock string, day date, ship string")
    assert {r.ship for r in dedup_latest(df, ["dock"], "day").collect()} == {"N27", "S27"}
    assert {r.ship for r in dedup_earliest(df, ["dock"], "day").collect()} == {"N3", "S3"}


def test_dedup_nulls_lose_descending_win_ascending_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("k", None, "a"), ("k", date(2024, 1, 1), "b"), (None, date(2024, 1, 1), "c"),
         (None, date(2024, 2, 1), "d")], "key string, d date, v string")
    latest = {r.key: r.v for r in dedup_latest(df, ["key"], "d").collect()}
    earliest = {r.key: r.v for r in dedup_earliest(df, ["key"], "d").collect()}
    assert latest == {"k": "b", None: "d"}
    assert earliest == {"k": "a", None: "c"}


def test_dedup_ties_are_broken_the_same_way_every_time(spark):
    rows = [("k", date(2024, 1, 1), v) for v in ["z", "m", "a", "q"]]
    df = spark.createDataFrame(rows, "key string, d date, v string")
    picks = {dedup_latest(df.repartition(3), ["key"], "d").collect()[0].v for _ in range(3)}
    assert picks == {"a"}


def test_merge_insert_only_keeps_target_and_inserts_new_keys_with_repeats(spark):
    target = spark.createDataFrame([("O1", "NEW")], "OrderID string, Status string")
    batch = spark.createDataFrame([("O1", "DONE"), ("O2", "NEW"), ("O2", "NEW"), ("O3", "X")],
                                  "OrderID string, Status string")
    inserted = sorted(tuple(r) for r in merge_insert_only(target, batch, ["OrderID"]).collect())
    assert inserted == [("O2", "NEW"), ("O2", "NEW"), ("O3", "X")]
    assert merge_insert_only(None, batch, ["OrderID"]).count() == 4


def test_merge_insert_only_shuffles_no_batch_of_mostly_new_keys(spark, capsys):
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "OrderID string")
    merged = merge_insert_only(rows("O1"), rows("O1", "O2", None), ["OrderID"], store_known=True)
    capsys.readouterr()
    merged.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert {r.OrderID for r in merged.collect()} == {"O2", None}


SCHEMA = "key string, city string, phone string, note string"
TRACKED = ["city", "phone"]


def _by_key(df):
    return sorted(((r.key, r.city, r.phone, r.note, r.is_current, r.inserted_date,
                    r.modified_date) for r in df.collect()), key=repr)


def _sequential(spark, batches):
    """Apply dated batches one by one with merge_scd2 (the brute-force reference)."""
    history = None
    for ts, rows in batches:
        batch = spark.createDataFrame(rows, SCHEMA)
        history = merge_scd2(history, batch, "key", TRACKED, ts).checkpoint()
    return history


def test_scd2_replay_equals_applying_batches_one_by_one(spark):
    rnd = random.Random(7)
    runs = [utc(2025, 1, d) for d in range(1, 9)]
    batches = []
    for ts in runs:
        rows = []
        for key in ["k1", "k2", "k3", "k4"]:
            if rnd.random() < 0.7:
                rows.append((key, rnd.choice(["Paris", "Lyon", None]),
                             rnd.choice(["1", "2", None]), rnd.choice(["a", "b"])))
        batches.append((ts, rows))
    want = _by_key(_sequential(spark, batches))
    flat = [(r + (ts.date(), ts)) for ts, rows in batches for r in rows]
    dated = spark.createDataFrame(flat, SCHEMA + ", night date, run_ts timestamp")
    got = scd2_replay(dated, "key", TRACKED, "night", "run_ts").drop("night", "run_ts")
    assert _by_key(got) == want


def test_resolve_hierarchy_roots_depths_paths_broken_and_cycles(spark):
    rows = [("s", "R", None, "Root"), ("s", "C", "R", "Child"), ("s", "G", "C", "Grand"),
            ("s", "O", "MISSING", "Orphan"), ("s", "X", "Y", "X"), ("s", "Y", "X", "Y"),
            ("t", "C", None, "Other store root")]
    df = spark.createDataFrame(rows, "g string, id string, parent string, name string") \
        .withColumn("key", F.concat_ws("-", "id", "g"))
    out = {r.key: (r.root_key, r.depth, r.path, r.broken) for r in
           resolve_hierarchy(df, "g", "id", "parent", "key", "name").collect()}
    assert out["R-s"] == ("R-s", 0, "Root", False)
    assert out["G-s"] == ("R-s", 2, "Root > Child > Grand", False)
    assert out["O-s"] == ("O-s", 0, "Orphan", True)
    assert out["X-s"] == (None, None, None, True)
    assert out["C-t"] == ("C-t", 0, "Other store root", False)

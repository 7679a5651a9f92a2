"""How document filters interact: what each one removes after others have run.

A table-driven transducer reads a text's UTF-8 bytes once. It counts words, capitals, code
points and symbols, and its word spans go into a hash table that compares words in full.
Five filters judge these numbers and whether a text is a copy. An order of filters keeps what
passes all of them, so the 32 sets of filters, not the 120 orders, are what has to be counted.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import stored

# Short texts, repetitive texts, shouting, symbols that prose rarely has, and copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

OUTSIDE, INSIDE = 0, 1  # of a word
STARTS, ENDS, CAPITAL, SYMBOL, POINT = 1, 2, 4, 8, 16
WINDOW_BYTES = 1 << 20


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state that each byte leads to, and the output for each state and byte."""
    byte = np.arange(256)
    space = np.isin(byte, list(b" \t\n\v\f\r"))
    always = (POINT * (byte & 0xC0 != 0x80) + CAPITAL * ((byte >= 65) & (byte <= 90))
              + SYMBOL * np.isin(byte, list(b"#$%&*|")))
    output = np.concatenate([always + STARTS * ~space, always + ENDS * space])
    return np.where(space, OUTSIDE, INSIDE).astype(np.uint16), output.astype(np.uint8)


LEADS_TO, OUTPUT = _transducer()


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals, code points and symbols of a UTF-8 text."""
    words: set[bytes] = set()
    seen = np.zeros(32, np.int64)
    state, open_words = OUTSIDE, []
    for first in range(0, len(text), WINDOW_BYTES):
        window = np.frombuffer(text, np.uint8, min(WINDOW_BYTES, len(text) - first), first)
        states = LEADS_TO[window]
        before = np.concatenate([[state], states[:-1]])
        output = OUTPUT[before * 256 + window]
        seen += np.bincount(output, minlength=32)
        starts = open_words + (np.flatnonzero(output & STARTS) + first).tolist()
        ends = (np.flatnonzero(output & ENDS) + first).tolist()
        words.update(map(text.__getitem__, map(slice, starts, ends)))
        state, open_words = states[-1], starts[len(ends):]
    words.update(text[start:] for start in open_words)

    def total(signal: int) -> int:
        return int(seen[np.arange(32) & signal > 0].sum())

    return total(STARTS), len(words), total(CAPITAL), total(POINT), total(SYMBOL)


COUNTS = ("words", "different_words", "capitals", "code_points", "symbols")


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    found = np.array([text_counts(t.as_py() or b"") for t in texts], np.int64).reshape(-1, 5)
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], COUNTS)


def _failed(counts: str) -> Column:
    """The filters that a text fails by its counts, one bit each."""
    words, different, capitals, points, symbols = (F.col(f"{counts}.{name}") for name in COUNTS)
    failures = [words < 200, 100 * different < 50 * words, 100 * capitals > 2 * points, symbols > 0]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))


def failure_patterns(docs: DataFrame, labels: DataFrame, part_col: str = "source",
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` per part, set of failed filters (``failed``, one bit each) and label.

    Every text but the first of its copies fails the filter for copies. Rows are counted as
    copies first and the first ones then taken out, so no group of copies has to meet again.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    judged = docs.select(
        F.col(id_col).alias("own_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), counts_of(text).alias("counts")).select(
        "own_id", "part", "digest", _failed("counts").alias("failed"))
    known = labels.groupBy(F.col("doc_id").alias("own_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    key = ["part", "failed", "good", "toxic"]
    rows = stored(judged.join(known, "own_id", "left").select(
        "own_id", "digest", "part", "failed",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]), "filter-audit")

    first = rows.groupBy("digest").agg(F.min_by(
        F.struct(*key), F.struct(F.col("own_id").isNull(), "own_id")).alias("row")).select("row.*")
    first = first.groupBy(*key).agg(F.count(F.lit(1)).alias("documents"))
    copies = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("documents")).unionByName(
        first.withColumn("documents", -F.col("documents")))
    return copies.withColumn("failed", F.col("failed").bitwiseOR(COPY)).unionByName(first).groupBy(
        *key).agg(F.sum("documents").alias("documents"))


def filter_interactions(patterns: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``patterns`` is the result of ``failure_patterns``. Columns: ``part``, ``filter_order``,
    ``step``, ``filter``, documents ``kept`` and ``removed``, ``redundant`` (they fail the
    filter, but an earlier one removed them), ``unique_fails`` (they fail no other filter),
    ``good_lost``, ``toxic_lost``, and ``shapley``, the filter's removals over all orders.
    """
    sets = range(1 << len(FILTERS))
    # A part has few patterns, whatever its size: one for each set of filters and label.
    parts = patterns.groupBy("part").agg(F.collect_list(F.struct(
        "failed", "documents", F.when(F.col("good"), F.col("documents")).otherwise(0).alias("good"),
        F.when(F.col("toxic"), F.col("documents")).otherwise(0).alias("toxic"))).alias("patterns"))

    def passing(number: str) -> Column:
        """For every set of filters, how many documents pass all of them."""
        return F.transform(F.lit(list(sets)), lambda chosen: F.aggregate(
            F.filter("patterns", lambda p: p["failed"].bitwiseAND(chosen) == 0),
            F.lit(0).cast("long"), lambda total, p: total + p[number])).alias(number)

    parts = parts.select("part", *[passing(n) for n in ("documents", "good", "toxic")])
    order, step, name = F.col("filter_order"), F.col("step"), F.col("filter")
    steps = (parts.withColumn("filter_order", F.explode(F.lit(["".join(o) for o in permutations(FILTERS)])))
             .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
             .withColumn("filter", F.substring(order, step, F.lit(1))))
    own = sum((F.when(name == f, 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    earlier = sum((F.when(F.instr(order, f) < step, 1 << i).otherwise(0)
                   for i, f in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"own": own, "earlier": earlier})

    def lost(column: str, before: Column) -> Column:
        """How many documents of the column pass the filters in ``before``, but not this one."""
        return F.get(column, before) - F.get(column, before.bitwiseOR(F.col("own")))

    others = F.lit(len(sets) - 1) - F.col("own")
    removed = lost("documents", F.col("earlier"))
    return steps.select(
        "part", "filter_order", "step", "filter",
        F.get("documents", F.col("earlier") + F.col("own")).alias("kept"), removed.alias("removed"),
        (lost("documents", F.lit(0)) - removed).alias("redundant"),
        lost("documents", others).alias("unique_fails"),
        lost("good", F.col("earlier")).alias("good_lost"),
        lost("toxic", F.col("earlier")).alias("toxic_lost")).withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))

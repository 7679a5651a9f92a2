"""How the words of a language's sources diverge from each other and from the language.

The words compared are those in enough documents of their language. They are found by
iceberg refinement of byte prefixes: a prefix in too few documents cannot begin a kept word,
so each level counts only longer prefixes of the frequent ones, until whole words remain.
Rare words, most of any large vocabulary, are dropped after their first few bytes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

# Bytes of a term: letters, capitals as small ones, and everything outside ASCII.
LETTERS = bytes(b | 0x20 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
                for b in range(256))
FIRST_PREFIX, GROWTH = 8, 4
# Frequent prefixes are marked in a filter of 4 MB, however many there are. Prefixes that
# share a slot by chance only cause more counting.
FILTER_BITS = 1 << 25
BUCKET_BITS = 1 << 15
# Counts that a task holds before it passes them on.
HELD_COUNTS = 300_000
SCALE = 1_000_000_000


def _prefix_counts(docs: DataFrame, known: int, until: int, frequent: bytes | None) -> DataFrame:
    """Documents and occurrences of the terms that go on after ``known`` bytes.

    Terms of fewer than ``until`` bytes are counted whole, per source; of the others only
    the first ``until`` bytes are (``whole`` is false, ``source`` null). Only terms whose
    first ``known`` bytes are marked in ``frequent`` count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: defaultdict = defaultdict(lambda: (Counter(), Counter()))
        prefixes: defaultdict = defaultdict(Counter)

        def held() -> pa.RecordBatch:
            rows = [(lang, source, term, True, n, occurrences[term])
                    for (lang, source), (documents, occurrences) in words.items()
                    for term, n in documents.items()]
            rows += [(lang, None, prefix, False, n, 0)
                     for lang, counts in prefixes.items() for prefix, n in counts.items()]
            words.clear()
            prefixes.clear()
            columns = zip(*rows) if rows else [[]] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter(text.translate(LETTERS).split())
                if known:
                    start = crc32(lang.encode() + b"\0")
                    slots = {t: crc32(t[:known], start) % FILTER_BITS for t in terms if len(t) >= known}
                    terms = {t: terms[t] for t, slot in slots.items() if frequent[slot >> 3] >> (slot & 7) & 1}
                documents, occurrences = words[lang, source]
                size -= len(documents) + len(prefixes[lang])
                short = {t: n for t, n in terms.items() if len(t) < until}
                documents.update(short.keys())
                occurrences.update(short)
                prefixes[lang].update({t[:until] for t in terms if len(t) >= until})
                size += len(documents) + len(prefixes[lang])
                if size > HELD_COUNTS:
                    yield held()
                    size = 0
        yield held()

    names = ["lang", "source", "term", "whole", "documents", "occurrences"]
    kinds = [pa.string(), pa.string(), pa.binary(), pa.bool_(), pa.int64(), pa.int64()]
    return docs.mapInArrow(count, "lang string, source string, term binary, whole boolean, "
                                  "documents long, occurrences long")


def _marked(prefixes: DataFrame) -> bytes | None:
    """The filter that marks each ``lang`` and ``term``, or None if there are none."""
    slot = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term")) % FILTER_BITS + 1
    buckets = prefixes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    size = BUCKET_BITS // 8
    marked = bytearray(FILTER_BITS // 8)
    for bucket, bits in buckets:
        marked[(bucket - 1) * size:bucket * size] = bits
    return bytes(marked) if buckets else None


def frequent_terms(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``lang``, ``term`` and its ``counts`` per source, for terms in enough documents.

    ``docs`` has ``lang``, ``source`` and ``text`` (binary) without nulls. A term is a run of
    letters and characters outside ASCII, with A-Z in lower case.
    """
    levels, known, until, frequent = [], 0, FIRST_PREFIX, None
    while not levels or frequent:
        counts = _prefix_counts(docs, known, until, frequent).groupBy(
            "lang", "term", "whole", "source").agg(
            F.sum("documents").alias("documents"), F.sum("occurrences").alias("n"))
        level = stored(counts.groupBy("lang", "term", "whole").agg(
            F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("counts")).filter(
            F.col("documents") >= min_documents), "frequent-terms")
        levels.append(level.filter("whole"))
        frequent = _marked(level.filter("not whole"))
        known, until = until, until * GROWTH
    terms = levels[0]
    for level in levels[1:]:
        terms = terms.unionByName(level)
    return terms.select("lang", F.col("term").cast("string").alias("term"), "counts")


def _share(count: Column, size: Column, terms: Column) -> Column:
    """A smoothed share of ``count`` in ``size``, in billionths, without rounding errors."""
    exact = lambda number: number.cast("decimal(20,0)")
    return F.call_function("div", (exact(count) + 2) * SCALE, exact(size) + 2 * terms) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language, summed over its terms.

    ``shares`` has one row per term, with a share for each source of the language.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.asarray(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = batch.column(1).filter(pa.array(langs == lang))
                p = np.asarray(rows.flatten()).reshape(len(rows), -1)
                totals = [((p - q[:, None]) ** 2 // (p + q[:, None])).sum(axis=0) for q in p.T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(totals)), pa.array(range(len(totals)), pa.int32()),
                     pa.array([t.tolist() for t in totals], pa.list_(pa.int64()))],
                    ["lang", "position", "values"])

    return shares.select("lang", "shares").mapInArrow(
        sums, "lang string, position int, values array<long>").select(
        "lang", "position", F.posexplode("values").alias("other", "value")).groupBy(
        "lang", "position", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10,
                      lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """Ranks each source's divergence from the others of its language, and its telling terms.

    One row per ``lang``, ``source`` and ``item``. In part ``pair`` the item is another source
    of the language and ``value`` their divergence over all kept terms (0 without any). In part
    ``term`` it is one of the ``top_terms`` terms that the source uses more than its language
    does, by how much they add to its divergence from the language. ``rank`` starts at 1, ties
    go to the smaller item. Null texts, languages and sources count as empty ones, repeated
    rows as documents of their own; an empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = stored(frequent_terms(named.withColumn("text", F.col("text").cast("binary")),
                                  min_documents), "kept-terms")
    by_source = terms.select("lang", "term", F.inline("counts"))
    sizes = by_source.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(
        F.sum("size").alias("lang_size"), F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources")
    ).join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0)
    langs = stored(langs, "languages")

    of_source = F.map_from_entries("counts")
    shares = terms.join(langs, "lang").select("lang", F.transform("sources", lambda s: _share(
        F.coalesce(of_source[s["source"]], F.lit(0)), s["size"], F.col("terms"))).alias("shares"))
    sources = langs.select("lang", F.posexplode("sources").alias("position", "own"))
    others = langs.select("lang", F.posexplode("sources").alias("other", "its"))
    pairs = sources.join(others, "lang").filter("position <> other").join(
        _pair_sums(shares), ["lang", "position", "other"], "left").select(
        "lang", "own.source", F.lit("pair").alias("part"), F.col("its.source").alias("item"),
        F.coalesce("value", F.lit(0)).alias("value"))

    in_lang = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"])
    telling = (terms.withColumn("in_lang", in_lang).join(langs.drop("sources"), "lang")
               .select("lang", "term", F.inline("counts"), "terms",
                       _share(F.col("in_lang"), F.col("lang_size"), F.col("terms")).alias("q"))
               .join(sizes, ["lang", "source"])
               .withColumn("p", _share(F.col("n"), F.col("size"), F.col("terms"))).filter("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _divergence(F.col("p"), F.col("q")).alias("value")))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(
        telling.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top_terms))

"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

One pass over the texts yields each one's length and a hash of its first characters.
Only texts that share both with another one are read in full and hashed whole. Texts
never enter a shuffle; lengths and hashes do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored

# Slots of the filter that marks repeated keys: 2^25 bits are 4 MB, whatever the input.
FILTER_BITS = 1 << 25


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the normalised text."""
    return F.sha2(normalised_text(text).cast("binary"), 256)


def _slot(length: Column, prefix_hash: Column) -> Column:
    return F.pmod(F.xxhash64(length, prefix_hash), F.lit(FILTER_BITS))


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """A bitmap over the slots of all (length, prefix hash) pairs that occur twice or more.

    It has at most FILTER_BITS bits in rows of 4 KB. Pairs that share a slot by chance
    only cause some more full hashes.
    """
    slot = _slot(F.col("length"), F.col("prefix_hash"))
    return (keys.groupBy("length", "prefix_hash").count().filter("count > 1")
            .groupBy(F.bitmap_bucket_number(slot).alias("filter_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("filter_bits")))


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))),
                  16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(1)
    return F.coalesce(bit == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[Column] = (), prefix_chars: int = 128) -> DataFrame:
    """One row per document with the copy that stays for its text.

    Columns: ``id_col``, the aliased columns in ``carry`` (computed from ``docs`` in the
    same pass), ``keep_id`` (smallest id among equal texts), ``group_size`` and ``kept``.
    Texts are equal when their normalised forms are. A null text equals an empty one.
    Rows that repeat an id count as rows of the group, and all rows with the smallest id
    are kept; rows without an id never represent a group that has ids. Other columns of
    ``docs`` are ignored, whatever their names. An empty table gives an empty result.
    """
    text = normalised_text(F.col(text_col))
    length = F.length(text)
    prefix_hash = F.xxhash64(F.substring(text, 1, prefix_chars))
    repeated = _repeated_keys(docs.select(length.alias("length"),
                                          prefix_hash.alias("prefix_hash")))

    slot = _slot(length, prefix_hash)
    named = [F.col(id_col).alias("own_id"), *carry]
    keyed = docs.select(*named, F.col(text_col).alias("own_text"),
                        F.bitmap_bucket_number(slot).alias("filter_bucket"),
                        F.bitmap_bit_position(slot).alias("filter_position"))
    marked = keyed.join(F.broadcast(repeated), "filter_bucket", "left")
    hashed = marked.withColumn("full_hash", F.when(
        _bit_is_set(F.col("filter_bits"), F.col("filter_position")),
        text_digest(F.col("own_text")))).drop(
        "filter_bucket", "filter_position", "filter_bits", "own_text")
    rows = stored(hashed, "exact-dedup")

    single = rows.filter(F.col("full_hash").isNull()).select(
        "*", F.col("own_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    candidates = rows.filter(F.col("full_hash").isNotNull())
    groups = candidates.groupBy("full_hash").agg(
        F.min("own_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = candidates.join(groups, "full_hash").select(*single.columns)
    return (single.unionByName(grouped).drop("full_hash")
            .withColumn("kept", F.col("own_id").eqNullSafe(F.col("keep_id")))
            .withColumnRenamed("own_id", id_col))

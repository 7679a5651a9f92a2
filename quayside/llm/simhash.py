"""Near-duplicates by SimHash: fingerprints within a few differing bits are linked.

Fingerprints that differ in at most r bits agree in at least b - r of b blocks of bits, so
every link lies inside a shard of fingerprints that agree in b - r blocks. Each shard's
fingerprints form a BK-tree (children keyed by their Hamming distance to the parent), in
which a search follows only edges within r of the distance at hand. The number of blocks
grows with the table, which keeps ordinary shards small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import component_roots
from quayside.session import stored

BITS = 64
HASH_SEED = 42
# Fingerprints that a shard should hold when they are spread evenly.
SHARD_SIZE = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*runs))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles),
                         np.dtype("<u8"), count)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, count, 1 << 16):
        block = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and the text's ``fingerprint`` as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_py() or b"", shingle_words) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return docs.select(id_col, simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all ``values`` reachable by steps of at most ``radius`` bits.

    Each value is searched in the BK-tree of those before it and then added. A subtree
    whose members are all known to be connected with the value is not searched again, so
    a dense group costs few comparisons for each member.
    """
    leader = list(range(len(values)))
    children: list[dict[int, int]] = [{} for _ in values]
    uniform = [True] * len(values)  # a subtree whose members all have one leader

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for new in range(1, len(values)):
        value, to_visit = values[new], [0]
        while to_visit:
            node = to_visit.pop()
            if uniform[node] and find(node) == find(new):
                continue
            distance = (values[node] ^ value).bit_count()
            if distance <= radius and (other := find(node)) != (own := find(new)):
                leader[max(other, own)] = min(other, own)
                yield values[node], value
            to_visit += [child for edge, child in children[node].items()
                         if abs(edge - distance) <= radius]
        node = 0
        while True:
            uniform[node] = uniform[node] and find(node) == find(new)
            distance = (values[node] ^ value).bit_count()
            if distance not in children[node]:
                children[node][distance] = new
                break
            node = children[node][distance]


def _block_masks(rows: int, radius: int) -> list[int]:
    """Bit masks of the agreeing blocks: as few masks as keep shards near SHARD_SIZE."""
    blocks = radius + 1
    while rows >> (BITS * (blocks - radius) // blocks) > SHARD_SIZE and blocks < 2 * radius + 2:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - radius)]


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other."""
    masks = [m - (1 << BITS) * (m >> (BITS - 1)) for m in _block_masks(distinct.count(), radius)]
    shard = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits"))
        for i, m in enumerate(masks)])).alias("shard")
    sharded = (distinct.select(shard, "fingerprint").select("shard.*", "fingerprint")
               .repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            found = [pair for start, end in zip(starts, ends) if end - start > 1
                     for pair in tree_links(rows[start:end, 2].view(np.uint64).tolist(), radius)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([np.asarray(c, np.int64) for c in batch.columns])
            rows = np.concatenate([held, rows])
            new_shard = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            bounds = np.concatenate([[0], np.flatnonzero(new_shard) + 1])
            yield links(rows, bounds[:-1], bounds[1:])
            held = rows[bounds[-1]:]  # the last shard may go on in the next batch
        yield links(held, np.array([0]), np.array([len(held)]))

    return sharded.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group: ``id_col``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id that can be reached by links of at most
    ``max_bits`` differing bits, the document's own id included. Null texts count as
    empty; all texts without words have fingerprint 0 and are linked. Rows that repeat an
    id are rows of the same group. Ids that are null never name a group that has others.
    Other columns are ignored, and an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col)
                  .withColumnRenamed(id_col, "own_id"), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("own_id").alias("first_id"))
    roots = component_roots(linked_fingerprints(distinct, max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select(
        "fingerprint", "root", "first_id")
    groups = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
                         "root").select("fingerprint", "component_id")
    alone = distinct.join(roots, distinct.fingerprint == roots.node, "left_anti").select(
        "fingerprint", F.col("first_id").alias("component_id"))
    return rows.join(groups.unionByName(alone), "fingerprint").select(
        F.col("own_id").alias(id_col), "fingerprint", "component_id")


def _read_from_files(docs: DataFrame) -> DataFrame:
    """``docs``, stored first if its rows don't come straight from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs, "documents")
    return docs


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by their place in their files, so of repeated rows one stays, rows
    without an id are compared like any other, and a text is not dropped because its id also
    belongs to a copy. Rows without an id stay only if no other row of the group has one.
    """
    docs = _read_from_files(docs)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = docs.withColumn("own_place", place)
    ranked = docs.withColumn("own_rank", F.struct(
        F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), place.alias("place")))
    dropped = near_duplicates(ranked, id_col="own_rank", **settings).filter(
        F.col("own_rank.place") != F.col("component_id.place")).select(
        F.col("own_rank.place").alias("dropped_place"))
    return placed.join(dropped, placed.own_place == dropped.dropped_place, "left_anti").drop("own_place")


def hex_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

"""Packing token sequences into fixed-length training sequences by harmonic classes.

A piece of length n belongs to the class of 1/k of the capacity, k = capacity // n, and
k such pieces fill one sequence. Classes are filled independently: a piece's place in
its class alone decides its sequence. Documents are first cut so that almost all their
tokens lie in pieces of exactly 1/1, 1/2, 1/4 ... of the capacity, which leave no gap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

END_OF_DOCUMENT = 0
# Remainders below this length are left whole; larger ones are cut at powers of two.
SHORTEST_CUT = 32
PIECES_PER_GROUP = 100_000

# The split pattern published with the byte-level vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# The pattern's look-ahead needs a stack as deep as a run of white space is long.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")

# The vocabulary's tokens that stand for a whole marker, wherever a text holds it.
MARKERS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encodings(ranks_path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary with its split pattern, and with none."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return (tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens=MARKERS),
            tiktoken.Encoding("unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}))


def token_ids(text: str, ranks_path: str) -> list[int]:
    """The text's tokens in the byte-level vocabulary."""
    encoding, unsplit = _encodings(ranks_path)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        # The pattern takes a run whole at the end or before a marker, else all but the last.
        whole = run.end() == len(text) or text.startswith(tuple(MARKERS), run.end())
        end = run.end() - (not whole)
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += unsplit.encode_ordinary(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full sequences, then falling powers of two, then the rest."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    size = 1 << (capacity.bit_length() - 1)
    while rest >= SHORTEST_CUT:
        if size <= rest:
            lengths.append(size)
            rest -= size
        size >>= 1
    return lengths + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document's tokens, an end-of-document token included.

    Columns: ``id_col``, ``start`` (tokens before the piece), ``length``, ``doc_tokens``
    and ``token_ids`` (little-endian unsigned 32-bit numbers). ``ranks_path`` names a
    byte-level vocabulary that every executor can open. A null or empty text is one
    piece that holds only the end token. Markers in a text become their single tokens.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                source, start, length, total, ids = [], [], [], [], []
                for row, text in enumerate(batch.column(1)):
                    tokens = token_ids(text.as_py(), ranks_path)
                    tokens.append(END_OF_DOCUMENT)
                    raw = np.array(tokens, "<u4").tobytes()
                    at = 0
                    for size in cut_lengths(len(tokens), capacity):
                        source.append(row)
                        start.append(at)
                        length.append(size)
                        total.append(len(tokens))
                        ids.append(raw[4 * at:4 * (at + size)])
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source, pa.int64())),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "token_ids"])

    schema = (f"id {id_type.simpleString()}, start long, length long, doc_tokens long, "
              "token_ids binary")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that holds each one and its ``offset`` there.

    ``pieces`` needs ``id_col``, ``start`` and ``length`` (1 to ``capacity``). It is read
    several times, so pass a stored table. Pieces are numbered within groups of bounded
    size, and group totals turn these numbers into places in the class, so no task sees
    a whole class. The pieces left over in the classes below SHORTEST_CUT, fewer than
    ``capacity`` per class, share sequences in the order of their running length.
    """
    groups = 1 + pieces.count() // PIECES_PER_GROUP
    own = pieces.columns
    numbered = pieces.select(
        F.struct(*own).alias("piece"),
        (F.lit(capacity) / F.col("length")).cast("long").alias("per_bin"),
        F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)).alias("part")).withColumn(
        "number", F.row_number().over(
            Window.partitionBy("per_bin", "part").orderBy(f"piece.{id_col}", "piece.start")) - 1)
    sizes = numbered.groupBy("per_bin", "part").agg(F.count(F.lit(1)).alias("size"))
    of_class = Window.partitionBy("per_bin")
    before = sizes.select(
        "per_bin", "part",
        F.sum("size").over(of_class).alias("class_size"),
        (F.sum("size").over(of_class.orderBy("part")) - F.col("size")).alias("earlier"))
    placed = numbered.join(before, ["per_bin", "part"]).withColumn(
        "place", F.col("number") + F.col("earlier"))

    full = F.col("class_size") - F.col("class_size") % F.col("per_bin")
    left_over = (F.col("place") >= full) & (F.col("piece.length") < SHORTEST_CUT)
    bins = _offsets(placed.filter(~left_over), id_col,
                    (F.col("place") / F.col("per_bin")).cast("long"))
    running = Window.orderBy("per_bin", "place")
    shared = placed.filter(left_over).withColumn(
        "through", F.sum("piece.length").over(running)).withColumn("per_bin", F.lit(0))
    shared = _offsets(shared, id_col, (
        (F.col("through") - F.col("piece.length")) / (capacity - SHORTEST_CUT)).cast("long"))
    return bins.unionByName(shared).select(
        *[F.col(f"piece.{c}").alias(c) for c in own],
        (F.col("bin") * (capacity + 1) + F.col("per_bin")).alias("sequence_id"), "offset")


def _offsets(placed: DataFrame, id_col: str, number: Column) -> DataFrame:
    """Where each piece starts in its sequence: the length of the pieces before it."""
    order = Window.partitionBy("per_bin", "bin").orderBy(f"piece.{id_col}", "piece.start")
    return placed.withColumn("bin", number).select(
        "piece", "per_bin", "bin",
        (F.sum("piece.length").over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.col("piece.length")).alias("offset"))


def packed_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their token ids, sequences and offsets."""
    pieces = stored(token_pieces(docs, ranks_path, capacity, id_col, text_col)
                    .withColumn("piece_number", F.monotonically_increasing_id()), "packing")
    # Places are found without the token ids, which cross a single shuffle.
    places = pack(pieces.select("piece_number", "start", "length"), capacity, "piece_number")
    return pieces.join(places.select("piece_number", "sequence_id", "offset"),
                       "piece_number").drop("piece_number")

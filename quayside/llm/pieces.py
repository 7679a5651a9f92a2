"""SentencePiece encoding and decoding with a unigram model.

The Viterbi search over a double-array trie of pieces finds the segmentation with the
greatest sum of log scores; characters outside the vocabulary fall back to byte pieces, and
a marker stands for every space. The vocabulary is a published piece model. Where it ranks
its pieces by merge order, Zipf's law turns ranks into log scores; nothing is trained.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIGRAM, MERGE_RANKS, NORMAL_PIECE = 1, 2, 1  # values of the model format
BATCH = 256


@lru_cache(maxsize=2)
def unigram_processor(model_path: str):
    """The model's pieces as a unigram processor."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type == MERGE_RANKS:
        for piece in model.pieces:
            if piece.type == NORMAL_PIECE:
                piece.score = -math.log(2 - piece.score)
        model.trainer_spec.model_type = UNIGRAM
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def encoded(text: Column, model_path: str) -> Column:
    """The piece ids of each text; null stays null, and an empty text has none."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        processor, parts = unigram_processor(model_path), []
        for first in range(0, len(texts), BATCH):
            part = texts.slice(first, BATCH).to_pylist()
            ids = iter(processor.encode([t for t in part if t is not None], num_threads=1))
            parts.append(pa.array([None if t is None else next(ids) for t in part],
                                  pa.list_(pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded(piece_ids: Column, model_path: str) -> Column:
    """The text behind each list of piece ids; null stays null."""
    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        processor = unigram_processor(model_path)
        return pa.array([None if not ids.is_valid else processor.decode(ids.as_py())
                         for ids in lists], pa.string())

    return decode(piece_ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``piece_ids`` and ``restored``: whether decoding gives the text back.

    Whole texts are encoded. Every text is restored exactly unless it holds the marker
    character U+2581 itself, which decodes to a space. A null text has null results. Rows
    are independent, so repeated rows give repeated results; other columns are ignored.
    """
    ids = docs.select(F.col(id_col), F.col(text_col).alias("own_text"),
                      encoded(F.col(text_col), model_path).alias("piece_ids"))
    return ids.select(id_col, "piece_ids",
                      (decoded(F.col("piece_ids"), model_path) == F.col("own_text")).alias("restored"))

import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import best_fit_packing as packing

TEXTS = [None, "", " ", "Hello  world \t\n x ", "日本語 𐍈 ​", "a\u0000b \x1cc\x85d", "it's I'LL ''s 1234",
         "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|><|", "ΟΔΟΣ σς ǅ İstanbul ﬁ é é ́x",
         "🎉🎉 ‍ a", "word " * 300, "same", "same", "x" * 5000, "-" * 3000, "\n" * 3000, "1" * 200]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_piece(documents, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = documents(TEXTS)
    pieces = packing.document_pieces(docs.union(docs.limit(1)), vocabulary, 64)
    rows = packing.pack_whole(pieces, 64).collect()
    for i, text in enumerate(TEXTS[1:], 1):
        own = sorted((r.piece, r.start, r.length, bytes(r.token_ids)) for r in rows if r.doc_id == i)
        tokens = np.frombuffer(b"".join(ids for *_, ids in own), "<u4").tolist()
        assert tokens == tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert [(n, s) for n, s, *_ in own] == [(n, 64 * n) for n in range(len(own))]
        assert all(length == 64 for *_, length, _ in own[:-1])
    assert [r.length for r in rows if r.doc_id == 0] == [1, 1]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_whole(pieces.limit(0), 64).count() == 0


def _fewest(lengths, capacity):
    """The fewest sequences, by trying every assignment."""
    for count in range(1, len(lengths) + 1):
        for places in product(range(count), repeat=len(lengths)):
            if max(np.bincount(places, lengths, count)) <= capacity:
                return count


def test_packing_is_optimal_for_few_documents():
    random = np.random.default_rng(4)
    for _ in range(60):
        lengths = random.integers(1, 21, random.integers(1, 7)).tolist()
        found = packing.packed_lengths(lengths, 20)
        assert sorted(sum(found, [])) == sorted(lengths)
        assert max(map(sum, found)) <= 20
        assert packing.fewest_sequences(np.array(lengths), 20) <= len(found) == _fewest(lengths, 20)


def test_search_beats_best_fit():
    # Falling lengths pair 6 with 3 and leave 4 + 4; 6 + 4 twice and 3 + 3 + 3 fill three.
    lengths = [6, 6, 4, 4, 3, 3, 3]
    assert len(packing.packed_lengths(lengths, 10)) == 3
    random = np.random.default_rng(5)
    lengths = random.integers(250, 600, 3000).tolist()
    assert len(packing.packed_lengths(lengths, 1000)) < len(packing.best_fit(lengths, 1000))


def test_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 300)
    table = spark.range(3000).select("id", (1 + F.col("id") * 7 % 50).alias("length"))
    filled = packing.pack_whole(table, 64).groupBy("sequence_id").agg(
        F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.used == r.end <= 64 for r in filled)
    assert sum(r.used for r in filled) == 76500 and len(filled) <= 76500 / 64 + 12

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import packing, pieces, quality

TEXTS = [None, "", " ", "Hello  world \t\n x ", "日本語 𐍈 ​", "a\u0000b", "<|endoftext|>",
         "one <|endoftext|><|endoftext|>\n\n two<|endoftext|",
         "word " * 9000, "same", "same", "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_round_trip(documents, vocabulary):
    model = os.path.join(vocabulary, "piece_bpe_32k.model")
    rows = pieces.encode_documents(documents(TEXTS + ["▁"]), model).orderBy("doc_id").collect()
    assert [r.restored for r in rows] == [None] + [True] * (len(TEXTS) - 1) + [False]
    assert rows[0].piece_ids is None and rows[1].piece_ids == []


def test_segmentation_has_the_greatest_score(vocabulary):
    processor = pieces.unigram_processor(os.path.join(vocabulary, "piece_bpe_32k.model"))
    score = {processor.id_to_piece(i): processor.get_score(i)
             for i in range(processor.get_piece_size()) if not processor.is_byte(i)}
    for word in ("unbelievable", "tokenisation", "aaaaab"):
        text = "▁" + word
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score.get(text[start:end], -np.inf)
                            for start in range(end))
        found = sum(processor.get_score(i) for i in processor.encode(word))
        assert found == pytest.approx(best[-1], abs=1e-3)


def test_packing_keeps_every_token_once(documents, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    docs = documents(TEXTS)
    rows = packing.packed_documents(
        docs, os.path.join(vocabulary, "byte_bpe_50k.tiktoken"), 64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r.start, r.length, bytes(r.token_ids)) for r in rows if r.doc_id == i)
        tokens = np.frombuffer(b"".join(ids for _, _, ids in own), "<u4").tolist()
        assert tokens == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [s for s, _, _ in own] == np.cumsum([0, *(n for _, n, _ in own[:-1])]).tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_long_white_space(vocabulary, monkeypatch):
    import regex
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    ranks = os.path.join(vocabulary, "byte_bpe_50k.tiktoken")
    assert len(packing.token_ids("a" + " " * 3_000_000 + "b", ranks)) > 2
    # The same cuts at shorter runs, which the slower library can check.
    monkeypatch.setattr(packing, "LONG_SPACE", regex.compile(r"\p{White_Space}{20,}"))
    filler = "word " * 2100
    for space in (" " * 40, "\n" * 40, " \n" * 30, "\t" * 25 + "\u3000", " " * 19):
        for text in (f"{filler}{space}b", f"{filler}{space}", f"{space}{filler}{space}\nB{space}!",
                     f"{filler}{space}<|endoftext|>{space}1"):
            assert packing.token_ids(text, ranks) == tokenizer.encode(text, add_special_tokens=False).ids


def test_pack_many_pieces_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"),
                                     (1 + F.col("id") % 20).alias("length"))
    filled = packing.pack(table, 64).groupBy("sequence_id").agg(
        F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.used == r.end <= 64 for r in filled)
    assert sum(r.used for r in filled) == 10500 and len(filled) < 1.15 * 10500 / 64
    assert packing.pack(table.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    random = np.random.default_rng(1)
    words = ["the", "river", "runs", "past", "old", "houses", "and", "quiet", "fields"]

    def text(good):
        chosen = random.choice(words, random.integers(20, 80))
        return " ".join(chosen) + "." if good else " ".join(w.upper() + "!!" for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(600, None, None), (601, "", 0)],
                                  "id int, text string, label int")
    measured = table.withColumn("statistics", quality.statistics(F.col("text"))).withColumn(
        "fold", F.col("id") % 5)
    model = quality.train(measured.filter("fold < 4"))
    scored = measured.filter("fold = 4 or id > 599").select(
        "id", "label", model.score(F.col("statistics")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    known = [r for r in scored if r.id < 600]
    assert sum((r.score >= 0.5) == r.label for r in known) >= 0.97 * len(known)
    assert quality.train(measured.limit(0)) is None

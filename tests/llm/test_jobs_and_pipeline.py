"""The corpus jobs and the pipeline over small tables with odd rows.

Secrets, addresses and numbers in the texts are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import jobs, simhash
from quayside.session import stored

WORDS = ["river", "stone", "light", "garden", "winter", "bridge", "paper", "morning", "silver", "road"]


def _prose(seed, words=120):
    chosen = np.random.default_rng(seed).choice(WORDS, words)
    return " ".join(f"{w}{i % 7}" if i % 5 else w.title() + "." for i, w in enumerate(chosen))


TEXTS = [*map(_prose, range(60)), _prose(1), _prose(1) + " end", None, "", " ",
         _prose(90) + "\nthe password = hunter2hunter2 stays\nmail a.b@example.com from 10.0.0.1",
         *[("BUY NOW!!! $$$ " * (20 + i)) for i in range(30)]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 66), 0) for i in range(0, len(TEXTS)) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _by_id(table):
    return {r.doc_id: r for r in table.collect()}


def test_digests_and_flags(spark, corpus):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    exact = _by_id(jobs.exact_duplicates_job(spark, corpus))
    near = _by_id(jobs.near_duplicates_job(spark, corpus))
    secrets = _by_id(jobs.find_secrets_job(spark, corpus))
    quality = _by_id(jobs.quality_scores_job(spark, corpus))
    assert set(exact) == set(near) == set(secrets) == set(quality) == set(range(len(TEXTS)))
    for i, text in enumerate(map(lambda t: t or "", TEXTS)):
        assert exact[i].text_sha256 == sha(re.sub(r"[ \t-\r]+", " ", text))
        assert near[i].fingerprint == f"{simhash.text_fingerprint(text.encode(), 3):016x}"
        assert quality[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert quality[i].predicted == (quality[i].score >= 0.3)
    at = TEXTS[65].index("password")
    assert secrets[65].base_sha256 == sha(f"assign:{at}:{at + 25}") and secrets[65].n_assign == 1
    assert secrets[0].base_sha256 == sha("") and secrets[0].spans == ""


@pytest.mark.parametrize("job, vocabulary, end, capacity", [
    (jobs.packed_documents_job, "byte_bpe_50k.json", 0, 1024),
    (jobs.whole_document_packing_job, "word_bpe_49k.json", 1, 4096)])
def test_packed_pieces_carry_the_tokens(spark, corpus, job, vocabulary, end, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    rows = job(spark, corpus).collect()
    used = Counter()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
            used[r.sequence_id] += r.length
    assert max(used.values()) <= capacity


def test_stages_keep_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, corpus), "stage")
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(60)) <= set(texts) and not {60, *range(66, len(TEXTS))} & set(texts)
    assert "hunter2" not in texts[65] and texts[2] == TEXTS[2]
    pieces = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(texts)
    assert pieces.filter(F.length("token_ids") != 4 * F.col("length")).count() == 0

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm import exact_dedup, line_templates, simhash
from quayside.operators.components import component_roots

LONG = "many words go by and " * 4000
TEXTS = ["a  b", "a b", "a\t\nb", None, "", "a b ", LONG, LONG, LONG + "x", "ä b", "a b", " "]


def test_exact_duplicates_match_plain_grouping(documents):
    rows = exact_dedup.exact_duplicates(documents(TEXTS), prefix_chars=4).collect()
    plain = [re.sub(r"[ \t-\r]+", " ", t or "") for t in TEXTS]
    expected = {i: (plain.index(t), plain.count(t), plain.index(t) == i)
                for i, t in enumerate(plain)}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_exact_duplicates_of_repeated_rows_and_nothing(documents):
    docs = documents(["same", "other"])
    rows = exact_dedup.exact_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in rows) == [
        (0, 2, True), (0, 2, True), (1, 2, True), (1, 2, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def _fingerprint(text, width=3):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä ö ß Über A b c", LONG[:900]])
def test_fingerprint_matches_definition(text):
    assert simhash.text_fingerprint((text or "").encode(), 3) == _fingerprint(text)


def _groups(values, radius):
    """The smallest index reachable from each value, by comparing all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_all_pairs(documents):
    random.seed(3)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(random.choices(words, k=200)) for _ in range(6)]
    texts = [b.replace(" ", "  ", n) + f" end{n}" * (n % 3) for b in base for n in range(6)]
    texts += [None, "", "\n", "short", "SHORT", LONG]
    rows = simhash.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(
        enumerate(_groups([_fingerprint(t) for t in texts], 3)))
    kept = simhash.keep_one_of_each_group(documents(texts))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert kept.columns == documents(texts).columns
    assert simhash.near_duplicates(documents(texts).limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copy, other = "the same words in every copy", "a text of its own that nobody copied"
    rows = [(1, copy), (1, copy), (2, copy), (None, copy), (2, other), (None, "nameless twins here"),
            (None, "nameless twins here"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, copy), (2, other), (None, "nameless twins here"), (3, None)], key=str)


@pytest.mark.parametrize("shard_size", [64, 0])
def test_links_connect_every_pair_within_the_radius(spark, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)  # 0 forces the finest shards
    random.seed(5)
    values = {random.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(4):
            value ^= sum(1 << b for b in random.sample(range(64), random.choice([1, 2, 3, 4])))
            values.add(value)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    found = [roots.get(v, v) for v in signed]
    expected = _groups(values, 3)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = component_roots(links).collect()
    assert len(rows) == 201 and {r.root for r in rows} == {0}


def test_recurring_lines_are_dropped_but_for_the_first(documents):
    note = "Read more news from our {} office every day at number {} in town"
    # Own lines differ in more than one token, or they would be a template too.
    own = [f"own {chr(97 + i)} line of {chr(97 + i)} text" for i in range(12)]
    texts = [f"{own[i]}\n" + note.format("north" if i % 2 else "south", i)
             + "\n\nend" for i in range(12)] + [None, "", own[0], "end\nonly"]
    docs = documents(texts)
    rows = {r.doc_id: r for r in line_templates.without_repeated_lines(docs, 10).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[0].dropped_lines == 0
    assert all(rows[i].text == f"{own[i]}\n" for i in range(1, 12))
    assert [rows[i].text for i in range(12, 16)] == [None, "", own[0], "only"]
    assert line_templates.without_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_are_dropped_from_the_second_document_on(documents):
    def prose(name, lines):
        return [" ".join(f"{name}{chr(97 + i)}{chr(97 + j)}" for j in range(20)) for i in range(lines)]

    passage = " ".join(f"passage{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(55))
    original = [*prose("o", 8), passage]
    texts = ["\n".join(t) for t in (
        original, [*prose("p", 9), passage], original, [*original, "one more line"], prose("q", 3),
        [passage], *[[*prose("c", 5), "short end"]] * 12)]
    rows = {r.doc_id: r.text for r in line_templates.without_repeated_lines(documents(texts)).collect()}
    changed = {1: "\n".join(prose("p", 9)), 5: ""}
    assert rows == {i: changed.get(i, t) for i, t in enumerate(texts)}


def test_short_lines_may_vary_in_one_field(documents):
    names = [f"name{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    texts = [f"Posted by {name} in News\nthe {name} of {names[-i]} stays\n{name} went home" for i, name
             in enumerate(names)]
    rows = {r.doc_id: r.text for r in line_templates.without_repeated_lines(documents(texts)).collect()}
    assert rows == {i: t if i == 0 else t.split("\n", 1)[1] for i, t in enumerate(texts)}


def test_needed_documents_fall_evenly_with_length(spark):
    sizes = spark.range(1, 60).select(
        line_templates.documents_needed(F.col("id"), 10).alias("ten"),
        line_templates.documents_needed(F.col("id"), 2).alias("two")).collect()
    ten = [r.ten for r in sizes]
    assert ten[:10] == [10] * 10 and set(ten[29:]) == {2}
    assert all(0 <= a - b <= 1 for a, b in zip(ten, ten[1:]))
    assert {r.two for r in sizes} == {2}


def test_text_with_very_many_recurring_lines(documents):
    text = "\n".join(f"line {'x' * (i % 50)}{'y' * (i // 50 % 40)} z" for i in range(100_000))
    rows = line_templates.without_repeated_lines(documents([text, text + "\nend", None]), 1).collect()
    assert {r.doc_id: r.dropped_lines for r in rows}[1] >= 98_000


def test_lines_with_other_words_stay(documents):
    texts = [f"The very same start but word{chr(97 + i)} then {chr(97 + i)}x or {chr(98 + i)}y "
             f"and {chr(99 + i)}z" for i in range(12)]
    rows = line_templates.without_repeated_lines(documents(texts), 2).collect()
    assert sorted(r.text for r in rows) == sorted(texts)

import re
from collections import Counter
from itertools import permutations

import pytest

from quayside.llm import filter_audit, source_divergence

LONG = " ".join(f"word{i}" for i in range(250))
# Made-up texts around the limits of the filters.
TEXTS = [LONG, LONG, None, "", "", LONG + " $", "SHOUT " * 300, "word " * 400, LONG + " A" * 20,
         "ä b \x0bc d" * 80, "%", LONG.upper(), LONG + "\t", LONG, "é" * 5, "x y z"]


@pytest.mark.parametrize("window", [1, 3, 1 << 20])
def test_text_counts_match_definition(monkeypatch, window):
    monkeypatch.setattr(filter_audit, "WINDOW_BYTES", window)
    for text in map(lambda t: (t or "")[:900], TEXTS):
        words = re.findall(r"[^ \t-\r]+", text)
        assert filter_audit.text_counts(text.encode()) == (
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
            len(re.findall(r"[#$%&*|]", text)))


def _plain_audit(rows, labels):
    """One dictionary entry per part, order and step, by running every order."""
    seen, judged = set(), []
    for doc_id, text, source in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        judged.append((source or "", {f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    result, removals = {}, Counter()
    for part in {r[0] for r in judged}:
        own = [r for r in judged if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            kept, gone = own, []
            for step, name in enumerate(order, 1):
                lost = [r for r in kept if name in r[1]]
                kept = [r for r in kept if name not in r[1]]
                result[part, order, step] = (
                    len(kept), len(lost), sum(name in r[1] for r in gone), sum(r[1] == {name} for r in own),
                    sum(r[2][0] for r in lost), sum(r[2][1] for r in lost))
                gone += lost
                removals[part, name] += len(lost)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_filter_audit_matches_running_every_order(spark):
    rows = [(i, text, ["a", "b", None][i % 3]) for i, text in enumerate(TEXTS)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(TEXTS) + 3, 2)}
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows],
                                 "doc_id long, text string, source string, part string, failed int")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(filter_audit.failure_patterns(docs, known)).collect()
    assert {tuple(r[:3]): tuple(r[4:]) for r in found} == _plain_audit(rows, labels)
    assert len(found) == 3 * 600
    nothing = filter_audit.failure_patterns(docs.limit(0), known)
    assert filter_audit.filter_interactions(nothing).count() == 0


def _plain_divergence(rows, least, top):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts = {}, {}
    for lang, source, text in rows:
        terms = [t.translate(small) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents.setdefault(lang or "", Counter()).update(set(terms))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
    result = {}
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {g: c for g, c in counts.items() if g[0] == lang}
        groups[lang, None] = sum(groups.values(), Counter())
        share = {g: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
                 for g, c in groups.items()}
        value = lambda p, q: (p - q) ** 2 // (p + q)
        for own in groups:
            if own[1] is None:
                continue
            pairs = [(-sum(value(share[own][t], share[other][t]) for t in kept), other[1].encode())
                     for other in groups if other[1] is not None and other != own]
            whole = share[lang, None]
            terms = [(-value(share[own][t], whole[t]), t.encode()) for t in kept
                     if groups[own][t] and share[own][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, own[1], part, item.decode()): (-worth, rank)
                           for rank, (worth, item) in enumerate(found, 1)}
    return result


def test_source_divergence_matches_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 20)
    stem = "donaudampfschifffahrtsgesellschaft"
    rows = [(["de", "en", None][i % 3], f"s{i % 4}" if i % 7 else None,
             f"Ab AB c{i % 5} {stem * (i % 3)} {stem}{'x' * (i % 2)} ÄÖ äö{'日本' * (i % 4)} _{i}_ q")
            for i in range(60)] + [("fr", "s1", None), ("fr", "s2", "one"), ("de", "empty", "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "lang string, source string, text string, term string")
    found = source_divergence.source_divergence(docs, min_documents=5, top_terms=3).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == _plain_divergence(rows, 5, 3)
    assert len({r.item for r in found if r.part == "term" and len(r.item) > 32}) > 0
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0

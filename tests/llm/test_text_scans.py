"""All personal data, keys and tokens here are made up for the tests."""

import base64
import json
import re

import pytest
from pyspark.sql import functions as F

from quayside.llm import licences, personal_data, secret_scan

# Made-up key: the DER layout of a private key around bytes without meaning.
KEY = bytes([0x30, 70, 2, 1, 0, 2, 32, *range(1, 33), 2, 31, *range(1, 32)])
TOKEN = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in (
    json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":"nobody"}', b"not a signature"))


@pytest.mark.parametrize("text, found", [
    (None, []), ("", []), ("no secret here", []),
    ('Token = "abcdef1"', [("assign", 0, 16)]), ("token: abc", []),
    ("secret=token:abcdefgh", []),  # the first match is too short and is not retried
    ("ä AKIA" + "Q7" * 8, [("access", 2, 22)]), ("AKIA" + "Q" * 15, []),
    ("x" + "0a" * 12, [("hex", 1, 25)]), ("0a" * 11, []),
    (TOKEN, [("signed_token", 0, len(TOKEN))]),
    (TOKEN.replace("e", "f", 1), []),
    (base64.b64encode(KEY).decode(), [("private_key", 0, 96)]),
    (KEY.hex().upper(), [("hex", 0, 33), ("private_key", 0, 144)]),
    (base64.b64encode(KEY[:-1]).decode(), []),  # the outer length no longer fits
])
def test_secrets(text, found):
    assert secret_scan.secrets_in(text) == found


@pytest.mark.parametrize("line_break", ["\n", "\r\n", " ", "", "\\n", "\\r\\n", "\\\\n"])
@pytest.mark.parametrize("width", [64, 100])
def test_armoured_keys_with_any_line_breaks(line_break, width):
    encoded = base64.b64encode(KEY).decode()
    lines = [encoded[i:i + width] for i in range(0, len(encoded), width)]
    body = line_break.join(["", *lines, ""])
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    assert secret_scan.secrets_in(f'{{"key": "{begin}{body}{end}"}}') == [
        ("private_key", 9 + len(begin), 9 + len(begin) + len(body))]
    assert secret_scan.secrets_in(f"{begin}{body[:-20]}{end}") == []


def test_secrets_of_a_table(documents):
    text = "the password = hunter2hunter2 and more"
    docs = documents([text, None, "", "clean " * 20000])
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    assert [tuple(s) for s in rows[0]] == [("assign", 4, 29)]
    assert rows[1] == rows[2] == rows[3] == []
    hidden = {r.doc_id: r.text for r in docs.select(
        "doc_id", secret_scan.redacted(docs.text).alias("text")).collect()}
    assert hidden == {0: "the [secret] and more", 1: None, 2: "", 3: "clean " * 20000}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _expected(text):
    """The exact patterns written with Python's regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+",
         lambda s: 14 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_patterns(documents):
    texts = [
        None, "", "nothing", "mail a.b@c.example.com_x@d.example.org, ä@b.co", "@@a@b a@b.c.",
        "10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 or 1.2.3", "card 4111 1111 1111 1111!",
        "4111-1111-1111-1112 4111111111111111", "call +1 (017) 555-7713. or +12 34", "9" * 30000,
        "1 " * 9000, "a" * 50000 + "@", "+1 234 567 8901 +44 20 7946 0018", "٣٣٣٣ ４１１１",
    ] + [f"ring +1 (0{i}) 555-77{i} or write to p{i}@example.com" for i in range(10, 60)]
    docs = documents(texts)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == _expected(text), text and text[:60]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_loosely_written_personal_data_is_added(documents):
    names = [f"{first}{dot}{last}" for first in ("anna", "bo", "carla", "dmitri", "eve")
             for last in ("kim", "lopez", "meyer", "novak", "okoro") for dot in (".", "_")]
    known = [sentence.format(i, name) for i, name in enumerate(names, 10) for sentence in (
        "you can call +1 (0{0}) 555-77{0} at noon", "Phone: +1 (0{0}) 555-77{0}",
        "+1 (0{0}) 555-77{0}, {1}@mail{0}.example.com", "ask {1}@example.com about it")]
    loose = ["please call (017) 555-7713 today", "write to jane.doe [at] example.com please"]
    plain = ["order 20240017734 was sent", "item 4711-0017734 is sold out", "someone@localhost",
             "on 2024-05-17 at noon", "build 9f00175557713ab", "from 10.20.30.40 it came"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(
        documents(loose + plain + known)).collect()}
    assert [tuple(s) for s in rows[0].added] == [("phone", 12, 26)]
    assert [tuple(s) for s in rows[1].added] == [("email", 9, 34)]
    for i in range(2, len(rows)):
        assert rows[i].added == [], i


def test_every_candidate_is_an_example(documents):
    rows = documents(["order 20240017734, " * 60_000, "item 4711-0017734 " * 60_000]).select(
        F.col("doc_id").alias("row"), "text")
    examples = personal_data._examples(personal_data._candidates(rows)).collect()
    assert sum(e.rows for e in examples) == 120_000 and len(examples) < 20


def test_texts_with_very_many_numbers(documents):
    texts = ["+12345678901, " * 200_000, "1 " * 500_000]
    rows = {r.doc_id: r.base for r in documents(texts).select(
        "doc_id", personal_data.exact_spans(F.col("text")).alias("base")).collect()}
    assert [tuple(s) for s in rows[0]] == [
        ("phone", i * 14, i * 14 + 12) for i in range(200_000)]
    assert rows[1] == []


def test_licence_notices(documents):
    ordinary = [f"plain paragraph {i} about the weather\nand a second one" for i in range(60)]
    texts = ["Intro\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.",
             "the GNU General Public License, version 3", "He lost his driving license in May.",
             None, "", "© All rights reserved",
             "This work has been dedicated to the public domain under CC0 1.0.", "CC BY-SA 4.0",
             *ordinary]
    rows = licences.find_licences(documents(texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {
        (0, 1, "mit"), (1, 0, "cc-by-nc"), (2, 0, "gpl"), (6, 0, "all-rights-reserved"),
        (7, 0, "public-domain"), (8, 0, "cc-by-sa")}
    assert licences.find_licences(documents(texts).limit(0)).count() == 0

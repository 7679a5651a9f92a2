"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

Assignments to secret-like names, access key ids and long hexadecimal strings are found
by pattern. Long base64 or hexadecimal strings are decoded too and reported only when the
bytes parse as a private key (nested DER lengths, or the length-prefixed fields of an
OpenSSH key) or as the JSON header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.spans import SPANS_TYPE

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}(?:\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*)?")
# Line breaks and slashes of a key inside a JSON or source string may be escaped.
ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                      r"([A-Za-z0-9+/=\s]*(?:\\+[nrt/][A-Za-z0-9+/=\s]*)*)-----END")
NOT_ENCODED = re.compile(r"\s|\\+[nrt]|\\")
SHORTEST_KEY = 32  # bytes

DER_INTEGER, DER_OCTETS, DER_OBJECT_ID, DER_SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH_MAGIC = b"openssh-key-v1\0"


def _der_element(raw: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value of the DER element at ``at``, if it fits in ``raw``."""
    if at + 2 > len(raw):
        return None
    tag, size, start = raw[at], raw[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4:
            return None
        size, start = int.from_bytes(raw[start:start + width], "big"), start + width
    return (tag, start, start + size) if start + size <= len(raw) else None


def is_private_key(raw: bytes) -> bool:
    """Whether the bytes are laid out as a private key, in DER or OpenSSH's own format."""
    if raw.startswith(OPENSSH_MAGIC):
        at = len(OPENSSH_MAGIC)
        for _ in ("cipher", "key derivation"):
            size = int.from_bytes(raw[at:at + 4], "big")
            if not 1 <= size <= 64 or at + 4 + size > len(raw):
                return False
            at += 4 + size
        return True
    outer = _der_element(raw, 0)
    if outer is None or outer[0] != DER_SEQUENCE or outer[2] != len(raw):
        return False
    version = _der_element(raw, outer[1])
    if version is None or version[0] != DER_INTEGER or raw[version[1]:version[2]] not in (
            b"\0", b"\1"):
        return False
    body = _der_element(raw, version[2])
    if body is None:
        return False
    if body[0] == DER_SEQUENCE:
        algorithm = _der_element(raw, body[1])
        return algorithm is not None and algorithm[0] == DER_OBJECT_ID
    return body[0] in (DER_INTEGER, DER_OCTETS) and body[2] - body[1] >= 16


def _decoded(text: str) -> bytes:
    """The bytes behind a hexadecimal or base64 string, empty if it is neither."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        pass
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether ``header.payload.signature`` has a JSON header that names an algorithm."""
    parts = text.split(".")
    if len(parts) != 3:
        return False
    try:
        header = json.loads(_decoded(parts[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _found(text: str) -> Iterator[tuple[str, int, int]]:
    for match in ASSIGN.finditer(text):
        if len(match[1]) >= 6:
            yield "assign", match.start(), match.end()
    for match in ACCESS.finditer(text):
        yield "access", match.start(), match.end()
    for match in HEX.finditer(text):
        yield "hex", match.start(), match.end()
    armoured = [match.span(1) for match in ARMOURED.finditer(text)
                if is_private_key(_decoded(NOT_ENCODED.sub("", match[1])))]
    for start, end in armoured:
        yield "private_key", start, end
    for match in ENCODED.finditer(text):
        earlier = bisect_right(armoured, (match.start(), len(text)))
        if earlier and match.start() < armoured[earlier - 1][1]:
            continue  # a part of an armoured key
        if "." in match[0] and is_signed_token(match[0]):
            yield "signed_token", match.start(), match.end()
        elif is_private_key(raw := _decoded(match[0].split(".")[0])) and len(raw) >= SHORTEST_KEY:
            yield "private_key", match.start(), match.start() + len(match[0].split(".")[0])


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start and kind."""
    return sorted(_found(text or ""), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS_TYPE)
def secret_spans(texts: pa.Array) -> pa.Array:
    """The secrets of each text; a null text has none."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(t.as_py())]
                     for t in texts], pa.list_(kind))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``secrets`` of every row's whole text.

    Null and empty texts have an empty list. Each row is scanned by itself, so repeated
    rows give repeated results; other columns are ignored.
    """
    return docs.select(id_col, secret_spans(text_col).alias("secrets"))


def redacted(text: Column, placeholder: str = "[secret]") -> Column:
    """``text`` with every stretch of secrets replaced by ``placeholder``; null stays null."""
    def without_secrets(text: str) -> str:
        kept, at = [], 0
        for _, start, end in secrets_in(text):
            if start >= at:
                kept += [text[at:start], placeholder]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_secrets(t) for t in texts.to_pylist()],
                        pa.string())

    return redact(text)

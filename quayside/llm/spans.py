"""Marked stretches of a text: ``array<struct<kind, start, end>>`` in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS_TYPE = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans whose kind is one of ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column) -> Column:
    """Lowercase hex SHA-256 of the joined spans."""
    return F.sha2(joined(spans).cast("binary"), 256)

"""Data-quality flags and named expectations.

Silver never drops a row: it flags it with ``is_quarantined``. Gold applies named
expectations; ``drop`` rules remove failing rows, ``warn`` rules keep them, and
both are counted on the input before anything is removed. A rule whose predicate
evaluates to NULL counts as broken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_blank(column: str) -> Column:
    """True when the value is NULL or empty after trimming spaces (U+0020)."""
    c = F.col(column)
    return c.isNull() | (F.trim(c.cast("string")) == "")


def quarantine_required(df: DataFrame, not_null_columns: list[str],
                        output_col: str = "is_quarantined") -> DataFrame:
    """Flag rows whose required columns are missing or blank; never NULL."""
    if not not_null_columns:
        raise ValueError("quarantine_required needs at least one required column")
    flag = reduce(lambda a, b: a | b, [is_blank(c) for c in not_null_columns])
    return df.withColumn(output_col, flag)


def quarantine_rules(df: DataFrame, bad: Column,
                     output_col: str = "is_quarantined") -> DataFrame:
    """Also flag rows for which ``bad`` is true; a false or NULL rule keeps the flag."""
    return df.withColumn(output_col, F.when(bad, F.lit(True)).otherwise(F.col(output_col)))


@dataclass(frozen=True)
class Expectation:
    """A named SQL predicate a published table must satisfy."""

    name: str
    predicate: str
    action: str = "drop"  # "drop" removes failing rows, "warn" only counts them

    def __post_init__(self):
        if self.action not in ("drop", "warn"):
            raise ValueError(f"unknown expectation action {self.action!r}")


def violated(rule: Expectation) -> Column:
    """True when a row breaks the rule, NULL predicates included."""
    return ~F.coalesce(F.expr(rule.predicate), F.lit(False))


def apply_expectations(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Remove rows that break any ``drop`` rule; ``warn`` rules keep their rows."""
    drops = [F.coalesce(F.expr(r.predicate), F.lit(False)) for r in rules
             if r.action == "drop"]
    if not drops:
        return df
    return df.filter(reduce(lambda a, b: a & b, drops))


def expectation_metrics(rules: list[Expectation]) -> list[Column]:
    """Aggregate columns counting input rows and each rule's violations.

    Used both by :func:`expectation_counts` and with ``DataFrame.observe`` so a
    table write records its rule counts in the same pass.
    """
    return [F.count(F.lit(1)).alias("input_rows")] + [
        F.count_if(violated(r)).alias(f"violations__{r.name}") for r in rules]


def expectation_counts(df: DataFrame, table_name: str,
                       rules: list[Expectation]) -> DataFrame:
    """One row per rule: ``table_name, rule_name, action, input_rows, violations``.

    All rules of a table are counted in a single aggregation over its input.
    """
    agg = df.agg(*expectation_metrics(rules))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 F.col(f"violations__{r.name}").alias("violations"))
        for r in rules]))
    return agg.select(F.lit(table_name).alias("table_name"), "input_rows",
                      stacked.alias("r")).select(
        "table_name", "r.rule_name", "r.action", "input_rows",
        F.col("r.violations").cast("bigint").alias("violations"))


def rule_outcomes(df: DataFrame, table_name: str, rules: list[Expectation],
                  action: str) -> DataFrame:
    """Per rule of ``action``: ``table_name, rule_name, input_rows, violations, kept_rows``.

    ``kept_rows`` counts the rows that pass every drop rule of the table, i.e. the
    rows the published table keeps. One aggregation over the input computes all.
    """
    chosen = [r for r in rules if r.action == action]
    drops = [F.coalesce(F.expr(r.predicate), F.lit(False)) for r in rules if r.action == "drop"]
    keep = reduce(lambda a, b: a & b, drops) if drops else F.lit(True)
    agg = df.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(keep).alias("kept_rows"),
                 *[F.count_if(violated(r)).alias(f"violations__{r.name}") for r in chosen])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"),
                 F.col(f"violations__{r.name}").alias("violations")) for r in chosen]))
    return agg.select(F.lit(table_name).alias("table_name"), "input_rows", "kept_rows",
                      stacked.alias("r")).select(
        "table_name", "r.rule_name", "input_rows",
        F.col("r.violations").cast("bigint").alias("violations"), "kept_rows")

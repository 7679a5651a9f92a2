"""Column helpers: ordinary and odd values (blank text, tabs, NULLs, decimals).

All rows are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import (
    Expectation, apply_expectations,
    expectation_counts, quarantine_required, quarantine_rules,
    )
from quayside.session import utc


def strings(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_quarantine_required_blank_means_spaces_only(spark):
    df = strings(spark, ["v"], [("",), ("   ",), ("\t",), (None,), ("x",)])
    out = {r.v: r.is_quarantined for r in quarantine_required(df, ["v"]).collect()}
    assert out == {"": True, "   ": True, "\t": False, None: True, "x": False}


def test_quarantine_required_needs_a_column(spark):
    with pytest.raises(ValueError):
        quarantine_required(strings(spark, ["v"], [("x",)]), [])


def test_quarantine_rules_never_clears_a_flag(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.00")), ("b", Decimal("-5.00")), ("c", Decimal("0.01")), (" ", Decimal("9")),
         ("d", None)], "name string, price decimal(10,2)")
    flagged = quarantine_required(df, ["name", "price"])
    out = {r.name: r.is_quarantined for r in
           quarantine_rules(flagged, F.col("price") <= 0).collect()}
    assert out == {"a": True, "b": True, "c": False, " ": True, "d": True}


def test_expectations_count_before_drop_and_null_is_a_violation(spark):
    df = spark.createDataFrame([("k1", 1), (None, 2), ("k3", None), ("k4", -1)],
                               "k string, amount int")
    rules = [Expectation("valid_key", "k IS NOT NULL", "drop"),
             Expectation("positive", "amount > 0", "warn")]
    counts = {r.rule_name: (r.input_rows, r.violations)
              for r in expectation_counts(df, "t", rules).collect()}
    assert counts == {"valid_key": (4, 1), "positive": (4, 2)}
    assert sorted(r.k for r in apply_expectations(df, rules).collect()) == ["k1", "k3", "k4"]

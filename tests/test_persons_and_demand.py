"""Persons across stores and the demand forecast, on small rows made up for the tests."""

import random
from datetime import date, timedelta
from decimal import Decimal

from quayside.plans import demand, persons


def _plain_persons(rows):
    """Merge sets of keys that share an address until nothing changes."""
    groups = {key: {key} for key, _, _ in rows}
    for key, _, address in rows:
        for other, _, same in rows:
            if address and same and address.strip() and address.strip().lower() == same.strip().lower() \
                    and groups[key] is not groups[other]:
                groups[key] |= groups[other]
                for member in groups[key]:
                    groups[member] = groups[key]
    return {key: min(group) for key, group in groups.items()}


def test_persons_match_plain_merging(spark):
    random.seed(3)
    chain = [(f"k{i:02}-a", "a", f"m{j}@x.org") for i in range(12) for j in (i, i + 1)]
    loose = [(f"r{random.randrange(60):02}-b", "b", random.choice([" R{}@y.org", "r{}@Y.ORG "]).format(
        random.randrange(50))) for _ in range(70)]
    odd = [("s1-a", "a", None), ("s2-a", "a", "  "), ("s3-b", "b", " "), ("t1-a", "a", "ÉVA@x.org"),
           ("t1-b", "b", "éva@x.org"), ("t2-b", "b", "eva@x.org"), ("t2-b", "b", "eva@x.org")]
    rows = chain + loose + odd
    random.shuffle(rows)
    versions = spark.createDataFrame(rows, "customer_key string, datasource string, Email string")
    found = persons.person_of_customers(versions)
    assert {r.customer_key: r.person_key for r in found.collect()} == _plain_persons(rows)
    assert found.count() == len({key for key, _, _ in rows})

    fact = spark.createDataFrame(
        [("k00-a", "o1", Decimal("1.50")), ("k00-a", "o1", Decimal("1.50")), ("k11-a", "o2", Decimal("4.00")),
         ("unknown", "o3", Decimal("9.00"))], "FK_CustomerKey string, order_key string, LineTotal decimal(12,2)")
    totals = {r.person_key: tuple(r)[1:] for r in persons.person_totals(found, fact).collect()}
    assert totals["k00-a"] == (12, 1, 2, Decimal("7.00"))
    assert totals["t1-a"] == (2, 2, 0, Decimal("0.00"))
    assert persons.person_of_customers(versions.limit(0)).count() == 0


def _sales(on, units):
    """One line a day over two years; in the season, the eight weeks from ``on``, twice the units."""
    rows = []
    for back in range(-56, 700):
        day = on - timedelta(back)
        season = back <= 0 or 364 - 56 < back <= 364
        rows.append(("p", int(f"{day:%Y%m%d}"), units * (1 + season), day + timedelta(back % 3)))
    return rows


def test_forecast_follows_the_season_and_ignores_later_lines(spark):
    on, schema = date(2025, 11, 3), "FK_ProductKey string, FK_DateKey int, Quantity int, src_insert_date date"
    rows = _sales(on, 5)
    row = demand.forecast(demand.units_by_window(spark.createDataFrame(rows, schema), on)).first()
    assert row.year_ago_units == row.actual_units == 56 * 10
    assert abs(row.forecast_units - 560) < 10
    later = [("p", 20251001, 900, on), ("new", 20251110, 3, on)]
    again = demand.forecast(demand.units_by_window(spark.createDataFrame(rows + later, schema), on)).collect()
    assert [tuple(r) for r in again] == [tuple(row)]
    nothing = demand.units_by_window(spark.createDataFrame([], schema), on)
    assert demand.forecast(nothing).count() == 0

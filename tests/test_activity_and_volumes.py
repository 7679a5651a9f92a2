"""Active customers of overlapping periods and unusual load volumes, against plain Python."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest

from quayside.plans import activity, jobs


def test_activity_matches_counting_every_period(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.first_load_gold(spark, data_dir).fact_orders.select(
        "datasource", "order_key", "FK_CustomerKey", "FK_DateKey").distinct().collect()
    bought = defaultdict(set)
    for store, order, customer, day in rows:
        bought[store, datetime.strptime(str(day), "%Y%m%d").date()].add((order, customer))
    first, last, lengths = date(2023, 1, 1), date(2025, 3, 31), [7, 365]
    expected = {}
    for store in {s for s, _ in bought}:
        for n in range((last - first).days + 1):
            for length in lengths:
                end = first + timedelta(n)
                own = set().union(*(bought.get((store, end - timedelta(d)), ()) for d in range(length)))
                if own:
                    expected[store, end, length] = (len({o for o, _ in own}), len({c for _, c in own}))
    fact = spark.createDataFrame(rows + rows[:50])  # repeated lines change nothing
    found = activity.activity_of_periods(activity.daily_activity(fact), first, last, lengths).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def _plain_alerts(log, specs):
    dates = [r[4].date() for r in log]
    found = {}
    for spec in specs:
        volumes = defaultdict(list)
        day = min(dates)
        while day <= max(dates):
            own = sorted((r[4], r[0], r[3]) for r in log if r[1:3] == spec and r[4].date() == day)
            before = volumes[day.weekday()]
            middle = median(before) if len(before) >= 8 else None
            spread = None if middle is None else median(abs(v - middle) for v in before)
            volume = own[-1][2] if own else None
            if not own:
                found[*spec, day] = ("missing", None, middle, spread)
            elif volume is not None and middle is not None and abs(volume - middle) > 6 * spread:
                found[*spec, day] = ("low" if volume < middle else "high", volume, middle, spread)
            if volume is not None:
                before.append(volume)
            day += timedelta(1)
    return found


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_longer_periods_hold_no_fewer_orders(spark, data_root, folder):
    rows = jobs.active_customers_job(spark, os.path.join(data_root, folder)).collect()
    totals = {tuple(r)[:3]: r.total_orders for r in rows}
    assert totals and all(totals[s, e, longer] >= n for (s, e, d), n in totals.items()
                          for longer in (7, 30, 90, 365) if longer > d)

"""What was true on one day, as known on another, against a replay of every pair of days."""

import os
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from quayside.operators.bitemporal import two_time_history
from quayside.plans import jobs


def _covering(rows, valid, known):
    return [r for r in rows if r.valid_from <= valid and (r.valid_to is None or valid < r.valid_to)
            and r.known_from <= known and (r.known_to is None or known < r.known_to)]


def test_every_pair_of_days_has_the_version_known_then(spark):
    random.seed(6)
    start, versions = date(2025, 1, 1), []
    for key in range(12):
        for day in random.sample(range(25), random.randint(1, 7)):
            versions.append((key, start + timedelta(day), start + timedelta(day + random.choice([0, 1, 1, 9, 15])),
                             f"{key}-{day}", None))
    table = spark.createDataFrame(versions, "key int, dated date, loaded date, name string, Phone string")
    found = two_time_history(table, "key", "dated", "loaded").collect()
    days = [start + timedelta(n) for n in range(-1, 45)]
    for key in range(12):
        rows = [r for r in found if r.key == key]
        for valid in days:
            for known in days:
                then = [v for v in versions if v[0] == key and v[1] <= valid and v[2] <= known]
                expected = [max(then, key=lambda v: v[1])[3]] if then else []
                assert [r.name for r in _covering(rows, valid, known)] == expected
    assert two_time_history(table.limit(0), "key", "dated", "loaded").count() == 0


def test_customer_history_has_one_row_per_key_and_periods(spark, data_root):
    history = jobs.customer_history_two_times_job(spark, os.path.join(data_root, "sf0.001")).cache()
    keys = history.groupBy("customer_key", "valid_from", "known_from").count()
    assert history.count() > 0 and keys.filter("count > 1").count() == 0
    latest = history.filter("valid_to IS NULL AND known_to IS NULL")
    assert latest.count() == history.select("customer_key").distinct().count()
    assert history.filter(F.col("known_to") <= F.col("known_from")).count() == 0

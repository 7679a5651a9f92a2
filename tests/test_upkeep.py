"""Recovery from archived extracts, folders no longer in use, and comparing tables."""

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F
from quayside.plans import jobs, maintenance, monitoring, refresh
from quayside.session import utc
from quayside.sources import ingest
from quayside.warehouse import Warehouse


def test_places_of_extracts():
    first, second, again, last = (utc(2025, 1, 1, 2), utc(2025, 1, 2, 2), utc(2025, 1, 2, 9), utc(2025, 1, 5, 2))
    assert refresh.extract_places([first]) == {first: None}
    assert refresh.extract_places([last, first, second]) == {
        first: date(2025, 1, 2), second: date(2025, 1, 5), last: None}
    # The second run of a day replaces what the first one archived.
    assert refresh.extract_places([first, second, again, last]) == {
        second: date(2025, 1, 2), again: date(2025, 1, 5), last: None}
    assert refresh.extract_places([]) == {}


def test_silver_is_rebuilt_as_it_was(spark, data_root):
    rows = jobs.silver_rebuild_from_archive_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 5 and all(r.row_count > 0 and r.differing_rows == 0 for r in rows)


def test_only_replaced_folders_are_unreferenced(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = spark.range(5).withColumn("part", F.col("id").cast("string"))
    old = wh.replace("silver", "numbers", table)
    archived = wh.replace(ingest.BRONZE, "shop__extract", table)
    ingest.archive_snapshot(wh, "shop__extract", utc(2025, 1, 1))
    wh.replace(ingest.BRONZE, "shop__extract", table)
    wh.replace("silver", "numbers", table)
    wh.replace_partitions("silver", "parts", table, "part", also_empty=["none"])
    wh.replace_partition("silver", "parts", table.drop("part"), "part", "3", "string")
    wh.append("silver", "buckets", table, bucket_by="id", buckets=2)
    later = datetime.now(timezone.utc) + timedelta(minutes=1)
    found = [r.folder.removeprefix("file:") for r in maintenance.unreferenced_folders(wh, later).collect()]
    assert old in found and archived not in found
    assert len(found) == 2 and any(f.endswith("part=3") for f in found)
    assert maintenance.unreferenced_folders(wh, later - timedelta(hours=1)).count() == 0


def test_first_and_latest_status_match_a_plain_scan(spark):
    rows = [("store-a", "O1", "Packed", date(2024, 1, 2)), ("store-a", "O1", "Received", date(2024, 1, 1)),
            ("store-a", "O1", "Packed", date(2024, 1, 2)), ("store-b", "O1", "NEW", date(2024, 5, 1)),
            ("store-a", "O2", "Received", date(2024, 1, 1)), ("store-a", "O2", "Completed", date(2024, 3, 1))]
    table = spark.createDataFrame(rows, "datasource string, OrderID string, Status string, ModifiedDate date")
    expected = {}
    for key in {r[:2] for r in rows}:
        own = sorted({r[3:] + r[2:3] for r in rows if r[:2] == key})
        expected[key] = (own[0][1], own[-1][1], own[-1][0], len(own))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.latest_order_status(table).collect()} == expected

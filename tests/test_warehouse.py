"""Tables are replaced by re-pointing, never by deleting; appends only add files."""

import os

from pyspark.sql import functions as F

from quayside.warehouse import Warehouse


def _files(root):
    return {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs
            if f.endswith(".parquet")}


def test_replace_repoints_and_keeps_old_folders(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.replace("silver", "t", spark.range(3).withColumn("v", F.lit("a")))
    first = _files(workdir)
    # a job may read the table it replaces
    wh.replace("silver", "t", wh.table("silver", "t").withColumn("v", F.lit("b")))
    assert first <= _files(workdir)
    assert {r.v for r in wh.table("silver", "t").collect()} == {"b"}
    wh.append("silver", "t", spark.range(3, 5).withColumn("v", F.lit("c")))
    assert wh.table("silver", "t").count() == 5


def test_partitions_are_replaced_one_by_one_even_when_empty(spark, workdir):
    wh = Warehouse(spark, workdir)
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "id int, p string")
    assert wh.replace_partitions("silver", "h", rows, "p") == ["x", "y"]
    before = _files(workdir)
    again = spark.createDataFrame([(3, "y")], "id int, p string")
    wh.replace_partitions("silver", "h", again, "p", also_empty=["x"])
    assert before <= _files(workdir)
    assert sorted((r.id, r.p) for r in wh.table("silver", "h").collect()) == [(3, "y")]
    wh.replace_partition("silver", "a", spark.range(2), "archive_date", "2026-01-01")
    wh.replace_partition("silver", "a", spark.range(0), "archive_date", "2026-01-01")
    assert wh.table("silver", "a").count() == 0


def test_bucketed_appends_keep_the_bucket_spec(spark, workdir):
    wh = Warehouse(spark, workdir)
    rows = spark.range(20).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    wh.append("silver", "b", rows, bucket_by="key", buckets=4)
    wh.append("silver", "b", rows, bucket_by="key", buckets=4)
    info = {r[0]: r[1] for r in spark.sql(
        f"DESCRIBE TABLE EXTENDED {wh.ident('silver', 'b')}").collect()}
    assert info["Num Buckets"] == "4" and wh.table("silver", "b").count() == 40


def test_bucket_count_is_kept_by_appends_and_can_be_changed(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.append("silver", "orders", spark.range(50), bucket_by="id", buckets=3)
    wh.append("silver", "orders", spark.range(50, 60), bucket_by="id", buckets=7)
    assert wh.bucketing("silver", "orders") == ("id", 3)
    wh.rebucket("silver", "orders", 5)
    assert wh.bucketing("silver", "orders") == ("id", 5)
    wh.append("silver", "orders", spark.range(60, 70))
    assert sorted(r.id for r in wh.table("silver", "orders").collect()) == list(range(70))


def test_archiving_writes_no_files_and_outlives_a_replacement(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.replace("bronze", "t", spark.range(4))
    before = _files(workdir)
    wh.archive("bronze", "t", "t_archive", "archive_date", "2026-01-01")
    assert _files(workdir) == before
    wh.replace("bronze", "t", spark.range(1))
    assert wh.table("bronze", "t_archive").count() == 4
